"""Daily incremental updates to the history table, each building on the previous snapshot.

Every snapshot is published with the deliveries it includes, identified by process date and batch
ID. This makes runs idempotent: a rerun or restart skips deliveries that are already recorded. A
late-arriving batch for a previously merged day is not yet recorded, so it is still counted.
"""

import datetime
import logging
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, struct, when

from footfall.functions.dates import DateLike, parse_process_date
from footfall.operators.merge import (
    ORDER_INDEPENDENT_RULES,
    ORDER_DEPENDENT_RULES,
    MergeRules,
    merge_summary,
    summarize_batch,
    summarize_views,
)
from footfall.operators.skew import HotKeys
from footfall.sources.catalog import BucketSpec, scratch_table_name
from footfall.sources.dataset import get_latest_process_date, load, table_path
from footfall.sources.versions import PublishedTable
from footfall.workspace import new_folder

log = logging.getLogger(__name__)


class Delivery(NamedTuple):
    """Identifies one batch of views on one day. A null ID denotes the day's regular batch."""

    day: datetime.date
    batch_id: int | None


def list_deliveries(views: DataFrame) -> set[Delivery]:
    """Collect the distinct deliveries with non-null dates. Their number does not grow with traffic."""
    deliveries = (
        views.select("process_date", "batch_id")
        .dropna(subset="process_date")
        .distinct()
    )
    return {Delivery(*row) for row in deliveries.collect()}


def in_deliveries(deliveries: Iterable[Delivery]) -> Column:
    """Build a predicate for views in ``deliveries``. Its date filter is pushed down to the scan."""
    days, delivery_keys = set(), []
    for day, batch_id in deliveries:
        days.add(day)
        delivery_keys.append(
            expr(
                f"struct(DATE '{day}', bigint({'NULL' if batch_id is None else batch_id}))"
            )
        )
    matches_delivery = struct("process_date", col("batch_id").cast("bigint")).isin(
        delivery_keys
    )
    return col("process_date").isin(sorted(days)) & matches_delivery


def merged_deliveries(history: PublishedTable) -> set[Delivery]:
    """Return the deliveries already merged into the published history."""
    batch_ids_by_day = history.versions.notes.get("merged_batches", {})
    return {
        Delivery(day, batch_id)
        for day in merged_days(history)
        for batch_id in batch_ids_by_day.get(day.isoformat(), [None])
    }


def merged_days(history: PublishedTable) -> set[datetime.date]:
    """Return the process dates already merged into the published history."""
    return set(
        map(datetime.date.fromisoformat, history.versions.notes.get("merged_dates", ()))
    )


def update_history(
    history: PublishedTable,
    batch: DataFrame,
    process_date: DateLike,
    buckets: int | None = None,
    batch_id: int | None = None,
) -> DataFrame:
    """Merge one day's pending deliveries and return the updated table.

    Deliveries are identified by the ``batch_id`` column if present, otherwise by the argument. A new
    one for a merged day is late: it counts in full, but never moves ``last_active`` backward.

    With ``buckets``, snapshots are stored in that many buckets by email. From the second such run
    on, the history is never shuffled, regardless of batch size. Bucketing is skipped if an email is
    a hot key, since one task would have to read all of that email's rows.
    """
    day = parse_process_date(process_date)
    batch = batch.withColumn("process_date", lit(day))
    incoming = (
        list_deliveries(batch)
        if "batch_id" in batch.columns
        else {Delivery(day, batch_id)}
    )
    pending = incoming - merged_deliveries(history)
    is_late = day in merged_days(history)
    if "batch_id" in batch.columns:
        pending = _filter_unmerged_deliveries(history, pending)
    if is_late and not pending:
        log.warning(
            "%s already includes this batch of %s; nothing is merged", history.name, day
        )
        return history.read()

    pending_views = (
        batch if pending == incoming else batch.filter(in_deliveries(pending))
    )
    current_history = history.read()
    summary = summarize_batch(pending_views, day)
    rules = ORDER_INDEPENDENT_RULES if is_late else ORDER_DEPENDENT_RULES
    bucket_spec = (
        BucketSpec(["email"], buckets)
        if buckets and not HotKeys(current_history, "email")
        else None
    )
    if buckets and not bucket_spec:
        log.warning("%s has a hot email, so it is not stored in buckets", history.name)
    if (
        bucket_spec
        and (bucketed_history := history.read_buckets(bucket_spec)) is not None
    ):
        snapshot = merge_summary(
            bucketed_history, bucket_spec.arrange(summary), rules=rules
        )
    else:
        snapshot = merge_summary(
            current_history, summary, rules=rules, expect_small=True
        )
        snapshot = bucket_spec.arrange(snapshot) if bucket_spec else snapshot
    publish_merged(history, snapshot, pending, [day], bucket_spec)
    return history.read()


def catch_up(
    history: PublishedTable,
    views: DataFrame,
    late_rules: MergeRules = ORDER_INDEPENDENT_RULES,
) -> DataFrame:
    """Backfill all pending deliveries in ``views``, as if day by day, and return the table.

    However many days were missed, the history is joined and written once: for each user, a series
    of runs reduces to their total views and their first and last day. Deliveries dated on or before
    the last merged day are late, and are merged first using ``late_rules``.
    """
    incoming = list_deliveries(views)
    pending = _filter_unmerged_deliveries(
        history, incoming - merged_deliveries(history)
    )
    last_merged_day = max(merged_days(history), default=None)
    late_deliveries = {
        delivery
        for delivery in pending
        if last_merged_day and delivery.day <= last_merged_day
    }

    def merge_and_publish(
        deliveries: set[Delivery], rules: MergeRules, expect_small: bool
    ) -> None:
        has_date = col("process_date").isNotNull()
        delivery_filter = (
            has_date if deliveries == incoming else in_deliveries(deliveries)
        )
        # Null emails never match, so each daily run would have inserted a separate row for them.
        null_email_date = when(col("email").isNull(), col("process_date"))
        summary = summarize_views(
            views.filter(delivery_filter).withColumn("anonymous_on", null_email_date),
            ["email", "anonymous_on"],
        )
        snapshot = merge_summary(
            history.read(), summary, rules=rules, expect_small=expect_small
        )
        publish_merged(history, snapshot, deliveries)

    if late_deliveries and late_rules != ORDER_DEPENDENT_RULES:
        merge_and_publish(late_deliveries, late_rules, expect_small=True)
        pending -= late_deliveries
    if pending or history.versions.number == 0:
        merge_and_publish(pending, ORDER_DEPENDENT_RULES, expect_small=False)
    return history.read()


def publish_merged(
    history: PublishedTable,
    snapshot: DataFrame,
    deliveries: set[Delivery],
    days: Iterable[datetime.date] = (),
    buckets: BucketSpec | None = None,
) -> None:
    """Publish a snapshot and record ``deliveries`` and ``days`` (even empty ones) as merged."""
    all_deliveries = merged_deliveries(history) | deliveries
    dates = merged_days(history).union(
        days, (delivery.day for delivery in all_deliveries)
    )
    batch_ids_by_day = {day.isoformat(): [] for day in sorted(dates)}
    for day, batch_id in sorted(all_deliveries, key=str):
        batch_ids_by_day[day.isoformat()].append(batch_id)
    metadata = {
        "merged_dates": list(batch_ids_by_day),
        "last_date": max(batch_ids_by_day, default=None),
    }
    history.publish(
        snapshot, buckets=buckets, merged_batches=batch_ids_by_day, **metadata
    )
    log.info("published %s with %d more deliveries", history.name, len(deliveries))


def _filter_unmerged_deliveries(
    history: PublishedTable, candidates: set[Delivery]
) -> set[Delivery]:
    """Exclude deliveries for days merged without a batch ID, as any of them may be merged already."""
    days_without_id = {
        day for day, batch_id in merged_deliveries(history) if batch_id is None
    }
    if skipped_days := sorted(
        {str(day) for day, _ in candidates if day in days_without_id}
    ):
        log.warning(
            "%s: skipping %s, merged without batch ids",
            history.name,
            ", ".join(skipped_days),
        )
    return {delivery for delivery in candidates if delivery.day not in days_without_id}


def create_scratch_history(spark: SparkSession, data_dir: str) -> PublishedTable:
    """Create a history table initially backed by the dataset's files, which it never modifies."""
    return PublishedTable(
        spark,
        scratch_table_name(spark, "user_pageviews"),
        new_folder(spark, "history"),
        initial_path=table_path(data_dir, "user_pageviews"),
    )


def history_update_in_place(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly update for the latest day of retained views and return the history table."""
    views = load(spark, data_dir, "page_views")
    day = get_latest_process_date(views)
    batch = views.filter(col("process_date") == day)
    return update_history(create_scratch_history(spark, data_dir), batch, day)


def daily_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill every day of retained views and return the history table."""
    return catch_up(
        create_scratch_history(spark, data_dir), load(spark, data_dir, "page_views")
    )
