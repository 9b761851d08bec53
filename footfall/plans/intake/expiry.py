"""Enforce the archive's retention period, keeping the aggregates needed to rebuild the history."""

import datetime
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from footfall.functions.dates import DateLike, parse_process_date
from footfall.functions.numbers import total
from footfall.operators.joins import union_all
from footfall.operators.merge import history_agg_columns, views_to_history_rows
from footfall.plans.history.nightly import (
    Delivery,
    in_deliveries,
    merged_deliveries,
    publish_merged,
)
from footfall.plans.intake.deliveries import (
    archive_batches,
    list_partitions,
    retire_partitions,
)
from footfall.sources.catalog import scratch_table_name, read_table, table_location
from footfall.sources.dataset import get_latest_process_date, load
from footfall.sources.storage import ManagedFolders, StoragePath
from footfall.sources.versions import PublishedTable
from footfall.workspace import new_folder, shared_folder

log = logging.getLogger(__name__)

RETENTION_DAYS = 28


def expired_totals(spark: SparkSession, table: str, root: str) -> PublishedTable:
    """Return the initially empty table that aggregates expired views to one history row per email."""
    empty_path = StoragePath(spark, f"{root}/empty")
    empty_path.make_folder()
    return PublishedTable(spark, table, root, initial_path=str(empty_path))


def expire_views(
    spark: SparkSession,
    archive_table: str,
    totals: PublishedTable,
    as_of_date: DateLike,
    days: int = RETENTION_DAYS,
) -> list[StoragePath]:
    """Roll up views older than the retention window into ``totals`` and drop their partitions.

    The window spans ``days`` days and ends on ``as_of_date``. Only expired partitions are read.
    The totals are committed first, along with the deliveries they include, so a restart or a
    re-archived batch causes no double counting.

    Return the expired date folders still in storage. No table references them any longer, and the
    archive's owner is responsible for deleting them.
    """
    if days < 1:
        raise ValueError("the retention period must be at least one day")
    cutoff = parse_process_date(as_of_date) - datetime.timedelta(days - 1)
    expired = {
        part
        for part in list_partitions(spark, archive_table)
        if part.day < cutoff.isoformat()
    }
    unmerged = {
        Delivery(parse_process_date(day), batch_id) for day, batch_id in expired
    }
    if unmerged := unmerged - merged_deliveries(totals):
        new_rows = views_to_history_rows(
            read_table(spark, archive_table).filter(in_deliveries(unmerged))
        )
        updated_totals = (
            totals.read().union(new_rows).groupBy("email").agg(*history_agg_columns())
        )
        publish_merged(totals, updated_totals, unmerged)
    retire_partitions(spark, archive_table, expired)

    root = StoragePath(spark, table_location(spark, archive_table))
    expired_folders = sorted(
        name
        for name in root.names()
        if "process_date=" < name < f"process_date={cutoff}"
    )
    log.info(
        "%d expired day(s) of %s are ready to be deleted",
        len(expired_folders),
        archive_table,
    )
    return [root / name for name in expired_folders]


def summarize_view_retention(archived_views: DataFrame, totals: DataFrame) -> DataFrame:
    """Return the count and date range of expired and retained views for each email."""
    return (
        union_all([totals, archived_views.select("email", "process_date")])
        .groupBy("email")
        .agg(
            total("page_view").alias("expired_views"),
            F.min("created_date").alias("first_expired"),
            F.max("last_active").alias("last_expired"),
            count("process_date").alias("kept_views"),
            F.min("process_date").alias("first_kept"),
            F.max("process_date").alias("last_kept"),
        )
    )


def view_archive_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the dataset, apply a four-week retention period and summarize the views per email."""
    views = load(spark, data_dir, "page_views")
    archive_table = scratch_table_name(spark, "view_archive")
    folders = ManagedFolders(StoragePath(spark, shared_folder(spark)))
    archive_batches(views, archive_table, folders.new("view_archive"))
    totals = expired_totals(
        spark, f"{archive_table}_expired", new_folder(spark, "expired_totals")
    )
    for folder in expire_views(
        spark, archive_table, totals, get_latest_process_date(views)
    ):
        folders.remove_within(folder)
    return summarize_view_retention(read_table(spark, archive_table), totals.read())
