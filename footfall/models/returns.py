"""Predict the probability that a user returns within a week.

The model is trained on the week before the prediction week. Features are computed as of the start
of the training week, and the label is whether the user returned during it.
"""

import datetime

from pyspark.ml import Pipeline
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    bool_or,
    call_function,
    col,
    count,
    count_if,
    datediff,
    greatest,
    inline,
    lit,
    log,
    log1p,
    struct,
    when,
)

from footfall import schemas
from footfall.functions.dates import DateLike, date_literal
from footfall.functions.numbers import null_as_zero
from footfall.operators.joins import union_all
from footfall.operators.merge import history_agg_columns
from footfall.sources.dataset import get_latest_process_date, load
from footfall.workspace import checkpoint

HORIZON_DAYS = 7

# Lookback windows for counting a user's active days before the cutoff. The longest must fit in a
# 64-bit bitmap.
_LOOKBACK_DAYS = (3, 7, 14, 28, 63)


def predict_returns(views: DataFrame, history: DataFrame, as_of: DateLike) -> DataFrame:
    """Predict the ``probability`` of a view in the week after ``as_of`` for each user seen by then.

    Views after ``as_of`` do not leak into features or training. They only populate ``returned``,
    so that predictions for a past week can be evaluated.
    """
    examples = checkpoint(_build_examples(views, history, date_literal(as_of)))
    training_df = examples.filter("is_training")
    scoring_df = examples.filter(~col("is_training"))
    n_examples, n_returned = training_df.agg(count("*"), count_if("returned")).first()
    if n_returned in (0, n_examples):
        # A classifier cannot be trained on a single class, so fall back to the smoothed base rate.
        scored_df = scoring_df.withColumn(
            "probability", lit((n_returned + 1) / (n_examples + 2))
        )
    else:
        regression = GeneralizedLinearRegression(
            family="binomial", regParam=1e-3, tol=1e-3, predictionCol="probability"
        )
        assembler = VectorAssembler(
            inputCols=list(_feature_columns()), outputCol="features"
        )
        labelled_df = training_df.withColumn("label", col("returned").cast("double"))
        scored_df = (
            Pipeline(stages=[assembler, regression])
            .fit(labelled_df)
            .transform(scoring_df)
        )
    return scored_df.select("email", "probability", "returned")


def _build_examples(views: DataFrame, history: DataFrame, as_of: Column) -> DataFrame:
    """Build each user's features and label at ``as_of``, and a week earlier for training.

    A single aggregation covers both cutoffs and the stored history, so only one shuffle is needed.
    """

    def aggregate_at_cutoff(days_back: int) -> Column:
        age = col("age") - days_back
        past_age = when(age >= 0, age)
        day_bit = call_function("shiftleft", lit(1).cast("bigint"), age)
        return struct(
            lit(days_back > 0).alias("is_training"),
            bool_or(age.between(-HORIZON_DAYS, -1)).alias("returned"),
            count(past_age).alias("views"),
            F.min(past_age).alias("idle_days"),
            F.max(past_age).alias("days_known"),
            bit_or(when(past_age < max(_LOOKBACK_DAYS), day_bit)).alias("active_days"),
        )

    view_ages = views.select("email", datediff(as_of, "process_date").alias("age"))
    return (
        union_all([view_ages, history.select(*schemas.HISTORY.names)])
        .dropna(subset="email")
        .groupBy("email")
        .agg(
            array(aggregate_at_cutoff(0), aggregate_at_cutoff(HORIZON_DAYS)).alias(
                "at"
            ),
            *history_agg_columns(),
        )
        .select("*", inline("at"))
        .filter(col("views") > 0)
        .select(
            "email",
            "returned",
            "is_training",
            *[
                null_as_zero(value).cast("double").alias(name)
                for name, value in _feature_columns().items()
            ],
        )
    )


def _feature_columns() -> dict[str, Column]:
    history_days = (
        greatest(datediff("last_active", "created_date"), lit(0)) + HORIZON_DAYS
    )
    history_views = greatest(col("page_view"), lit(0))
    active_days = {
        lookback: bit_count(col("active_days").bitwiseAND(2**lookback - 1))
        for lookback in _LOOKBACK_DAYS
    }
    return {
        "idle": log1p("idle_days"),
        "tenure": log1p("days_known"),
        "volume": log("views"),
        **{
            f"frequency_{lookback}d": log1p(days)
            for lookback, days in active_days.items()
        },
        "is_stored": col("created_date").isNotNull().cast("int"),
        "stored_pace": log1p(log1p(history_views / history_days)),
    }


def return_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hold out the dataset's last week and return its predictions alongside the actual outcomes."""
    views = load(spark, data_dir, "page_views")
    history = load(spark, data_dir, "user_pageviews")
    return predict_returns(
        views,
        history,
        get_latest_process_date(views) - datetime.timedelta(HORIZON_DAYS),
    )
