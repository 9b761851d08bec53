"""Approximate reports that avoid shuffling all users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, inline, lit, struct, year

from footfall.functions.dates import week_start
from footfall.operators.sketches import (
    approximate_percentiles,
    combined_distinct_estimate,
    distinct_sketch,
    heavy_hitters,
    build_bloom_filter,
    probe_bloom_filter,
)
from footfall.sources.dataset import load
from footfall.sources.files import write_snapshot
from footfall.workspace import new_folder


def build_daily_sketches(views: DataFrame) -> DataFrame:
    """Aggregate to one compact row per day with a ``views`` count and a distinct-user ``sketch``.

    Rows built from new or late-arriving views can be appended, since they are merged on read.
    """
    return views.groupBy("process_date").agg(
        count("*").alias("views"), distinct_sketch(col("email")).alias("sketch")
    )


def estimate_active_users(daily_sketches: DataFrame) -> DataFrame:
    """Sum views and estimate distinct users at the ``day``, ``week`` and ``all`` grains."""
    day = col("process_date")
    start_by_grain = {
        "day": day,
        "week": week_start(day),
        "all": lit(None).cast("date"),
    }
    periods = [
        struct(lit(grain).alias("grain"), start.alias("start"))
        for grain, start in start_by_grain.items()
    ]
    return (
        daily_sketches.select("*", inline(array(*periods)))
        .groupBy("grain", "start")
        .agg(
            coalesce("start", F.min(day)).alias("period_start"),
            F.sum("views").alias("views"),
            combined_distinct_estimate("sketch").alias("users"),
        )
        .drop("start")
    )


def write_known_users_filter(history: DataFrame, path: str) -> DataFrame:
    """Write a Bloom filter of history emails (about 2 bytes per row) to ``path`` and return it."""
    # Rebalance so a small filter fits in one file; otherwise file footers would dominate its size.
    return write_snapshot(
        build_bloom_filter(history, "email").hint("rebalance", "_block"), path
    )


def probe_known_users(batch: DataFrame, bloom_filter: DataFrame) -> DataFrame:
    """Count views per batch user and add a ``maybe_known`` flag; false means definitely new."""
    users = batch.dropna(subset="email").groupBy("email").agg(count("*").alias("views"))
    return probe_bloom_filter(users, "email", bloom_filter, "maybe_known")


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, weekly and overall distinct users from stored daily sketches."""
    sketches = build_daily_sketches(load(spark, data_dir, "page_views"))
    return estimate_active_users(
        write_snapshot(sketches, new_folder(spark, "daily_sketches"))
    )


def approx_view_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quartiles and upper percentiles of history view counts by year of first visit."""
    history = load(spark, data_dir, "user_pageviews")
    history = history.withColumn("created_year", year("created_date"))
    return approximate_percentiles(
        history, "created_year", "page_view", (25, 50, 75, 90, 99)
    )


def approx_heavy_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the emails that account for at least 0.1% of views by identified users."""
    heavy_users = heavy_hitters(
        load(spark, data_dir, "page_views"), "email", share=0.001
    )
    return heavy_users.toDF("email", "views", "total_views")


def approx_known_user_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the users in the dataset's page views against a stored Bloom filter of its history."""
    history = load(spark, data_dir, "user_pageviews")
    bloom_filter = write_known_users_filter(history, new_folder(spark, "known_users"))
    return probe_known_users(load(spark, data_dir, "page_views"), bloom_filter)
