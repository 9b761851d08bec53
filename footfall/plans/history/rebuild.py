"""Build current and point-in-time history tables from the retained views."""

import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import asc_nulls_first, col, lead, lit

from footfall import schemas
from footfall.functions.dates import DateLike, date_literal
from footfall.functions.numbers import total
from footfall.operators.merge import summarize_views
from footfall.sources.catalog import BucketSpec, scratch_table_name, save_table
from footfall.sources.dataset import get_latest_process_date, load


def rebuild_history(
    views: DataFrame, table: str, buckets: int | None = None
) -> DataFrame:
    """Create or replace the history ``table`` from the views alone, and return it.

    With ``buckets``, the table is bucketed by email, so later merges do not shuffle it. It has one
    row per email, so the buckets are evenly sized.
    """
    bucket_spec = BucketSpec(["email"], buckets) if buckets else None
    return save_table(summarize_views(views).to(schemas.HISTORY), table, bucket_spec)


def running_totals(history: DataFrame, views: DataFrame) -> DataFrame:
    """Return each user's running total after every active day, as SCD Type 2 rows.

    A version is valid from ``valid_from`` (inclusive) to ``valid_to`` (exclusive). The stored total
    has a null start, and the current version has a null end. Null emails are excluded.
    """
    increments = views.select(
        "email", col("process_date").alias("valid_from"), lit(1).alias("page_view")
    ).unionByName(history.select("email", "page_view"), allowMissingColumns=True)
    # The window processes one row per user and day, regardless of the number of views.
    window = Window.partitionBy("email").orderBy(asc_nulls_first("valid_from"))
    return (
        increments.filter(col("email").isNotNull())
        .groupBy("email", "valid_from")
        .agg(total("page_view").alias("gain"))
        .select(
            "email",
            "valid_from",
            lead("valid_from").over(window).alias("valid_to"),
            F.sum("gain").over(window).alias("page_view"),
        )
    )


def totals_as_of(versions: DataFrame, day: DateLike) -> DataFrame:
    """Return each user's total at the end of ``day`` from the output of :func:`running_totals`."""
    as_of_date = date_literal(day)
    start = col("valid_from")
    end = col("valid_to")
    is_effective = (start.isNull() | (start <= as_of_date)) & (
        end.isNull() | (end > as_of_date)
    )
    return versions.filter(is_effective).select("email", "page_view")


def history_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new history table from all retained views."""
    views = load(spark, data_dir, "page_views")
    return rebuild_history(views, scratch_table_name(spark, "user_pageviews"))


def history_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a new table of per-user running totals for point-in-time lookups."""
    history = load(spark, data_dir, "user_pageviews")
    views = load(spark, data_dir, "page_views")
    return save_table(
        running_totals(history, views), scratch_table_name(spark, "history_versions")
    )


def history_as_of(
    spark: SparkSession, data_dir: str, day: DateLike | None = None
) -> DataFrame:
    """Return each user's total as of ``day``, which defaults to a week before the latest views."""
    history = load(spark, data_dir, "user_pageviews")
    views = load(spark, data_dir, "page_views")
    day = day or get_latest_process_date(views) - datetime.timedelta(weeks=1)
    views_to_date = views.filter(col("process_date") <= date_literal(day))
    increments = history.select("email", "page_view").union(
        views_to_date.select("email", lit(1))
    )
    return (
        increments.dropna(subset="email")
        .groupBy("email")
        .agg(total("page_view").alias("page_view"))
    )
