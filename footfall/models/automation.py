"""Detect automated traffic such as crawlers, probes and shared kiosks.

There are no labels, so the model estimates a human baseline from the median and upper tail of each
signal across all users, weighted by the amount of data per user. It uses percentiles because
automated traffic would skew the mean and variance.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count_if,
    greatest,
    least,
    lit,
    log,
    percentile,
    sqrt,
    struct,
    var_pop,
    when,
)

from footfall.functions.numbers import total
from footfall.operators.joins import join_lookup, union_all
from footfall.sources.dataset import load
from footfall.workspace import checkpoint

# The z-score of the 90th percentile of a normal distribution.
_DECILE_Z_SCORE = 1.2816

# Signals are log-scaled. This floor keeps a 20% difference from being anomalous at low variance.
_MIN_STDDEV = 0.2

# Quantization variance of integer counts; keeps the variance of constant counts above zero.
_COUNTING_NOISE = 1 / 12

# Any user can look consistent over a few days, so the precision of the consistency signals grows
# quadratically with active days. It reaches 1 at about nine days.
_BEHAVIOUR_NOISE = 60

# A user's weight grows steeply with views and is capped here so that no bot dominates the baseline.
_FULL_WEIGHT_VIEWS = 100


def score_automation(
    views: DataFrame, history: DataFrame, threshold: float = 4.5
) -> DataFrame:
    """Compute each user's ``anomaly_score`` and set ``is_automated`` if it exceeds ``threshold``.

    The score is the Euclidean norm of the user's positive z-scores against the human baseline on
    five signals. For flagged users, ``main_signal`` names the largest contributor:

    - ``daily_volume``: unusually many views per active day;
    - ``lifetime_volume``: an implausibly high historical view count;
    - ``steady_pace``: the same number of views every day, whereas human traffic is bursty;
    - ``scattered_pages``: no favourite pages, typical of a crawler or shared account;
    - ``repeated_page``: repeated views of the same page, typical of a probe.

    Every user is scored. Signals based on few views or days are down-weighted, so fetching one page
    on twenty days is anomalous, but twenty fetches on a single day are not.
    """
    features = checkpoint(_compute_behaviour_features(views, history))
    view_count = col("views")
    active_days = col("active_days")
    consistency_precision = F.pow(active_days - 1, 2) / _BEHAVIOUR_NOISE
    # Map each signal to its value and precision (the inverse of its sampling variance).
    signals = {
        "daily_volume": (log(view_count / active_days), active_days),
        "lifetime_volume": (log("stored_views"), col("stored_views")),
        "steady_pace": (-log("burstiness"), consistency_precision),
        "scattered_pages": (-log("same_page_chance"), (view_count - 1) / 4),
        "repeated_page": (log("same_page_chance"), consistency_precision),
    }
    weight = F.pow(least(view_count, lit(_FULL_WEIGHT_VIEWS)), 3).cast("bigint")
    # Rounding logs to two decimals leaves a few thousand distinct values, which bounds the memory
    # needed for exact percentiles.
    baselines = features.agg(
        *[
            percentile(F.round(value, 2), [0.5, 0.9], weight)
            for value, _ in signals.values()
        ]
    ).first()
    z_scores = {
        name: _positive_z_score(*signals[name], baseline)
        for name, baseline in zip(signals, baselines)
    }

    score = sqrt(sum(F.pow(name, 2) for name in signals))
    signal_structs = [
        struct(col(name).alias("excess"), lit(name).alias("name")) for name in signals
    ]
    return features.withColumns(z_scores).select(
        "email",
        "views",
        "active_days",
        "distinct_pages",
        score.alias("anomaly_score"),
        (score > threshold).alias("is_automated"),
        when(score > threshold, greatest(*signal_structs)["name"]).alias("main_signal"),
    )


def split_traffic(views: DataFrame, scores: DataFrame) -> DataFrame:
    """Count daily users and views separately for human and automated traffic."""
    flagged = scores.filter("is_automated").select("email", "is_automated")
    visits = views.select("email", "process_date").dropna(subset="email")
    is_human = col("is_automated").isNull()
    return (
        join_lookup(visits, flagged, "email", "left")
        .groupBy("email", "is_automated", "process_date")
        .count()
        .groupBy("process_date")
        .agg(
            count_if(is_human).alias("human_users"),
            total(when(is_human, col("count"))).alias("human_views"),
            count_if(~is_human).alias("automated_users"),
            total(when(~is_human, col("count"))).alias("automated_views"),
        )
    )


def _compute_behaviour_features(views: DataFrame, history: DataFrame) -> DataFrame:
    """Summarize each user's view distribution over pages and days, plus their historical count."""
    by_page = views.groupBy("email", "pages").agg(F.count("*").alias("of_page"))
    by_page = by_page.select(
        "email", "of_page", col("pages").isNotNull().alias("is_page")
    )
    by_day = views.groupBy("email", "process_date").agg(F.count("*").alias("of_day"))

    # The probability that two of a user's views are of the same page. Smooth with one extra matching
    # pair so the logarithm is defined for users who never repeat a page.
    count = col("of_page").cast("double")
    same_page_prob = (F.sum(count * (count - 1)) + 2) / (
        F.sum(count) * (F.sum(count) - 1) + 2
    )
    return (
        union_all([by_page, by_day, history.select("email", "page_view")])
        .dropna(subset="email")
        .groupBy("email")
        .agg(
            F.sum("of_page").alias("views"),
            count_if("is_page").alias("distinct_pages"),
            same_page_prob.alias("same_page_chance"),
            F.count("of_day").alias("active_days"),
            ((var_pop("of_day") + _COUNTING_NOISE) / avg("of_day")).alias("burstiness"),
            F.sum("page_view").alias("stored_views"),
        )
        .dropna(subset="views")
    )


def _positive_z_score(
    value: Column, sampling_precision: Column, baseline: list[float] | None
) -> Column:
    """Return the z-score of ``value`` relative to the median, or 0 if negative or unknown.

    The standard deviation combines between-user variance and sampling variance.
    """
    if baseline is None:
        return lit(0.0)
    median, p90 = baseline
    stddev = max((p90 - median) / _DECILE_Z_SCORE, _MIN_STDDEV)
    precision = when(sampling_precision > 0, 1 / (stddev**2 + 1 / sampling_precision))
    return greatest((value - median) * sqrt(precision), lit(0.0))


def automated_traffic_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every user with page views in the dataset for automated behaviour."""
    views = load(spark, data_dir, "page_views")
    history = load(spark, data_dir, "user_pageviews")
    return score_automation(views, history)


def human_daily_traffic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dataset's daily user and view counts, split into human and automated traffic."""
    scores = automated_traffic_detection(spark, data_dir)
    return split_traffic(load(spark, data_dir, "page_views"), scores)
