"""Segment users by the volume, frequency and recency of their page views."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, datediff, lit, log, size, struct

from footfall.operators.timeline import collect_days, distinct_days, last_day_literal
from footfall.session import run_concurrently
from footfall.sources.dataset import load
from footfall.workspace import checkpoint

_ACTIVITY_FEATURES = ["views", "active_days", "idle_days"]


def compute_activity_features(views: DataFrame) -> DataFrame:
    """Compute per-user ``views``, ``active_days`` and ``idle_days`` as of the data's latest date."""
    day = col("process_date")
    days = distinct_days(views)
    return (
        views.dropna(subset="email")
        .groupBy("email")
        .agg(
            count("*").alias("views"),
            size(collect_days(day, days)).alias("active_days"),
            datediff(last_day_literal(days), F.max(day)).alias("idle_days"),
        )
    )


def segment_users(views: DataFrame, n_segments: int = 5, n_init: int = 4) -> DataFrame:
    """Return :func:`compute_activity_features` with a k-means ``segment``; 0 has the fewest views.

    Counts are log-transformed, and all three features are standardized. Many users share the same
    integer features, so k-means runs on the distinct combinations, weighted by user count. That
    table barely grows with the number of users, which makes it cheap to keep the best of
    ``n_init`` runs; a single run can waste a segment on an outlier.
    """
    user_features = checkpoint(compute_activity_features(views))
    feature_counts = checkpoint(
        user_features.groupBy(*_ACTIVITY_FEATURES).agg(count("*").alias("users"))
    )
    k = min(n_segments, feature_counts.count())
    if k < 2:
        return user_features.withColumn("segment", lit(0))
    feature_vector = _standardize_features(
        feature_counts, [log("views"), log("active_days"), col("idle_days")]
    )
    training_df = feature_counts.withColumn("features", feature_vector)

    def fit(seed: int) -> KMeansModel:
        kmeans = KMeans(k=k, weightCol="users", maxIter=50, tol=5e-3, seed=seed)
        return kmeans.fit(training_df)

    models = run_concurrently(views.sparkSession, fit, range(n_init))
    best_model = min(models, key=lambda model: model.summary.trainingCost)

    centroids = [tuple(centroid) for centroid in best_model.clusterCenters()]
    cluster_to_segment = lit(
        [sorted(centroids).index(centroid) for centroid in centroids]
    )
    return best_model.transform(
        user_features.withColumn("features", feature_vector)
    ).select(
        *user_features.columns, cluster_to_segment[col("prediction")].alias("segment")
    )


def _standardize_features(
    feature_counts: DataFrame, feature_cols: list[Column]
) -> Column:
    """Build a vector scaled to zero mean and unit variance across users; constant features are 0."""
    weight = col("users")
    moments = feature_counts.agg(
        *[
            struct(
                F.sum(value * weight) / F.sum(weight),
                F.sum(F.pow(value, 2) * weight) / F.sum(weight),
                F.min(value) < F.max(value),
            )
            for value in feature_cols
        ]
    ).first()
    scaled = [
        (value - mean) / (mean_square - mean**2) ** 0.5 if has_variance else lit(0.0)
        for value, (mean, mean_square, has_variance) in zip(feature_cols, moments)
    ]
    return array_to_vector(array(*scaled))


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster the dataset's users into five segments."""
    return segment_users(load(spark, data_dir, "page_views"))
