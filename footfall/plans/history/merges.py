"""Merge parsed views into a history table, and report and reconcile the resulting changes."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count_if,
    greatest,
    inline,
    lit,
    struct,
    when,
)

from footfall import schemas
from footfall.functions.columns import all_of
from footfall.functions.dates import DateLike
from footfall.functions.numbers import total
from footfall.operators.codes import DictionaryEncoder
from footfall.operators.merge import (
    ORDER_INDEPENDENT_RULES,
    ORDER_DEPENDENT_RULES,
    join_history_and_summary,
    merge_batch,
    merge_summary,
    build_merge_expressions,
    summarize_batch,
    summarize_views,
)
from footfall.plans.intake.monitoring import drop_duplicate_batches
from footfall.sources.dataset import DEFAULT_PROCESS_DATE, get_latest_process_date, load


def merge_late_views(history: DataFrame, views: DataFrame) -> DataFrame:
    """Merge views from any dates without ever narrowing a user's date range."""
    return merge_summary(history, summarize_views(views), rules=ORDER_INDEPENDENT_RULES)


def merge_by_page(
    history: DataFrame, views: DataFrame, process_date: DateLike
) -> DataFrame:
    """Merge a batch into a history keyed by user and page.

    Few views share both keys, so pre-aggregation barely reduces the shuffle. Most views are of a
    few popular pages, though, so pages that are frequent in the history are dictionary-encoded.
    """
    encoder = DictionaryEncoder(history, "pages")
    keys = [*encoder.columns, "email"]
    merged = merge_batch(
        encoder.shorten(history), encoder.shorten(views), process_date, keys
    )
    return encoder.restore(merged).select(*schemas.PAGE_HISTORY.names)


def build_change_feed(history: DataFrame, summary: DataFrame) -> DataFrame:
    """Return only the rows that merging ``summary`` would add or change, for downstream upserts.

    ``change_kind`` is ``insert`` or ``update``. The ``old_`` columns hold the stored values, and
    the history's own columns hold the new ones. A count changing from null to 0 is also an update.
    The summary's size is checked first; if small, inactive users are scanned but not shuffled.
    """
    new_values = build_merge_expressions(ORDER_DEPENDENT_RULES)
    is_unchanged = all_of(
        value.eqNullSafe(col(f"stored_{name}")) for name, value in new_values.items()
    )
    return (
        join_history_and_summary(
            history, summary, "email", new_values, expect_small=True
        )
        .filter(~col("in_history") | ~is_unchanged)
        .select(
            "email",
            when(col("in_history"), "update").otherwise("insert").alias("change_kind"),
            *[col(f"stored_{name}").alias(f"old_{name}") for name in new_values],
            *[value.alias(name) for name, value in new_values.items()],
        )
    )


def reconcile_merge(history: DataFrame, batch: DataFrame) -> DataFrame:
    """Count rows and views for ``returning``, ``idle`` and ``new`` users before and after a merge.

    ``overcounted`` is the number of extra views caused by join fan-out: every history row with a
    duplicate email receives all of that email's views. The counts come from a single aggregation
    by email, without running the merge.
    """
    from_batch = col("from_batch")
    combined = history.select(
        "email", "page_view", lit(False).alias("from_batch")
    ).unionByName(
        batch.select("email", lit(True).alias("from_batch")), allowMissingColumns=True
    )
    # Null emails never match, so group the batch's nulls separately from the history's.
    user_counts = combined.groupBy("email", from_batch & col("email").isNull()).agg(
        count_if(~from_batch).alias("history_rows"),
        total("page_view").alias("stored_views"),
        count_if(from_batch).alias("batch_views"),
    )
    history_rows = col("history_rows")
    stored_views = col("stored_views")
    batch_views = col("batch_views")
    snapshot_rows = greatest(history_rows, lit(1))
    metrics = {
        "history_rows": history_rows,
        "stored_views": stored_views,
        "batch_views": batch_views,
        "snapshot_rows": snapshot_rows,
        "snapshot_views": stored_views + batch_views * snapshot_rows,
        "overcounted": batch_views * (snapshot_rows - 1),
    }
    status_conditions = {
        "returning": (history_rows > 0) & (batch_views > 0),
        "idle": batch_views == 0,
        "new": history_rows == 0,
    }
    status_totals = [
        struct(
            lit(status).alias("status"),
            *[
                total(when(condition, value)).alias(name)
                for name, value in metrics.items()
            ],
        )
        for status, condition in status_conditions.items()
    ]
    return user_counts.select(inline(array(*status_totals)))


def batch_summary(
    spark: SparkSession, data_dir: str, process_date: str = DEFAULT_PROCESS_DATE
) -> DataFrame:
    """Count views per user, treating all retained views as one batch dated ``process_date``."""
    return summarize_batch(load(spark, data_dir, "page_views"), process_date).drop(
        "created_date"
    )


def incremental_merge(
    spark: SparkSession, data_dir: str, process_date: str = DEFAULT_PROCESS_DATE
) -> DataFrame:
    """Merge all retained views as one batch and return the full updated history."""
    history = load(spark, data_dir, "user_pageviews")
    views = load(spark, data_dir, "page_views")
    return merge_batch(history, views, process_date)


def composite_key_merge(
    spark: SparkSession, data_dir: str, process_date: str = DEFAULT_PROCESS_DATE
) -> DataFrame:
    """Merge all retained views as one batch into the history keyed by user and page."""
    history = load(spark, data_dir, "user_page_history")
    views = load(spark, data_dir, "page_views")
    return merge_by_page(history, views, process_date)


def late_safe_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all retained views into the history using their own dates, regardless of order."""
    history = load(spark, data_dir, "user_pageviews")
    views = load(spark, data_dir, "page_views")
    return merge_late_views(history, views)


def deduplicated_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the late-safe merge after dropping duplicate batches redelivered under a new ID."""
    history = load(spark, data_dir, "user_pageviews")
    views = load(spark, data_dir, "page_views")
    return merge_late_views(history, drop_duplicate_batches(views))


def snapshot_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change feed for the nightly merge of the latest day's views."""
    history = load(spark, data_dir, "user_pageviews")
    views = load(spark, data_dir, "page_views")
    latest_views = views.filter(col("process_date") == get_latest_process_date(views))
    return build_change_feed(history, summarize_views(latest_views))


def merge_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the reconciliation report for merging all retained views as one batch."""
    history = load(spark, data_dir, "user_pageviews")
    views = load(spark, data_dir, "page_views")
    return reconcile_merge(history, views)
