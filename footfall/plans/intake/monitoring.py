"""Detect fully or partially duplicated batches and daily volume anomalies."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    ceil,
    col,
    collect_list,
    count,
    floor,
    get,
    least,
    size,
    sort_array,
    struct,
    weekday,
    when,
)

from footfall import schemas
from footfall.functions.digests import digest
from footfall.functions.numbers import null_as_zero, total
from footfall.operators.joins import join_lookup
from footfall.operators.timeline import distinct_days, fill_calendar
from footfall.sources.dataset import load
from footfall.workspace import checkpoint


def find_duplicate_batches(views: DataFrame) -> DataFrame:
    """Map each batch to the earliest-arriving batch with identical views, as ``original_id``.

    Batches are compared by a digest of their emails and pages. This takes a single scan, with no
    shuffle of the raw views and no pairwise comparison of batches.
    """
    batches = views.groupBy("batch_id").agg(
        count("*").alias("views"),
        digest(schemas.BATCH).alias("content"),
        F.min("arrived_at").alias("arrived_at"),
    )
    earliest = F.min(struct("arrived_at", "batch_id")).over(
        Window.partitionBy("content")
    )
    return batches.select(
        "batch_id", "views", earliest["batch_id"].alias("original_id")
    ).withColumn("is_repeat", col("original_id") != col("batch_id"))


def drop_duplicate_batches(views: DataFrame) -> DataFrame:
    """Drop the views of any batch that is an exact duplicate of an earlier one."""
    duplicates = find_duplicate_batches(views).filter("is_repeat").select("batch_id")
    return join_lookup(views, duplicates, "batch_id", "left_anti").select(
        *views.columns
    )


def measure_redelivery(views: DataFrame, overlap_threshold: float = 0.9) -> DataFrame:
    """Count the views in each batch that an earlier batch for the same date already delivered.

    This detects truncated or modified redeliveries, which a digest comparison misses. Views have no
    IDs, so some overlap is expected; ``is_suspect`` is set when the overlapping fraction is at
    least ``overlap_threshold``. Only views on dates with multiple batches are shuffled.
    """
    deliveries = checkpoint(
        views.groupBy("batch_id", "process_date").agg(
            count("*").alias("views"), F.min("arrived_at").alias("arrived_at")
        )
    )
    multi_batch_days = distinct_days(
        deliveries.groupBy("process_date").count().filter("count > 1")
    )
    arrivals = deliveries.groupBy("batch_id").agg(
        F.min("arrived_at").alias("first_arrival")
    )
    candidate_views = views.filter(col("process_date").isin(multi_batch_days))

    # Each window partition has at most one row per batch for that date.
    key_cols = ["process_date", "email", "pages"]
    order_cols = ["first_arrival", "batch_id"]
    window = (
        Window.partitionBy(key_cols)
        .orderBy(order_cols)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    redelivered_count = least("count", null_as_zero(F.max("count").over(window)))
    return (
        join_lookup(candidate_views, arrivals, "batch_id", "inner")
        .groupBy(*key_cols, *order_cols)
        .count()
        .select("batch_id", redelivered_count.alias("redelivered"))
        .unionByName(deliveries.select("batch_id", "views"), allowMissingColumns=True)
        .groupBy("batch_id")
        .agg(total("views").alias("views"), total("redelivered").alias("redelivered"))
        .withColumn(
            "is_suspect", col("redelivered") / col("views") >= overlap_threshold
        )
    )


def check_daily_volume(
    views: DataFrame, lookback_weeks: int = 4, tolerance: float = 1.5
) -> DataFrame:
    """Compare each day's view count with that weekday's median over the prior ``lookback_weeks``.

    ``verdict`` is ``missing`` if there are no views, ``unknown`` if there is no baseline, ``low``
    or ``high`` if the count deviates by more than a factor of ``tolerance``, and otherwise ``ok``.
    """
    day = col("process_date")
    actual = col("views")
    expected = col("expected_views")
    weekday_window = (
        Window.partitionBy(weekday(day)).orderBy(day).rowsBetween(-lookback_weeks, -1)
    )
    prior_counts = sort_array(
        array_remove(collect_list(actual).over(weekday_window), 0)
    )
    median_index = (size("past") - 1) / 2
    middle_values = [
        get("past", round_fn(median_index).cast("int")) for round_fn in (floor, ceil)
    ]
    verdict = (
        when(actual == 0, "missing")
        .when(expected.isNull(), "unknown")
        .when(actual * tolerance < expected, "low")
        .when(actual > expected * tolerance, "high")
        .otherwise("ok")
    )
    return (
        fill_calendar(
            views.groupBy(day).agg(count("*").alias("views")), distinct_days(views)
        )
        .withColumn("past", prior_counts)
        .withColumn("expected_views", sum(middle_values) / 2)
        .select(day, actual, expected, verdict.alias("verdict"))
    )


def repeated_batch_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the dataset's batches that duplicate an earlier batch under a new ID."""
    return find_duplicate_batches(load(spark, data_dir, "page_views"))


def redelivered_views(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the redelivered views in each of the dataset's batches."""
    return measure_redelivery(load(spark, data_dir, "page_views"))


def daily_volume_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag the dataset's days with no views or with unusually low or high volume."""
    return check_daily_volume(load(spark, data_dir, "page_views"))
