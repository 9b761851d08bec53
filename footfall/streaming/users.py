"""Streaming jobs that track new, lapsed and returning users."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, lit
from pyspark.sql.streaming import StreamingQuery

from footfall.operators.joins import join_lookup
from footfall.operators.timeline import merge_intervals
from footfall.sources.dataset import load, load_stream
from footfall.streaming.sinks import AppendedTable, UpsertedTable, start
from footfall.workspace import checkpoint, new_folder

# A user who is inactive for more than this many days has lapsed.
LAPSE_DAYS = 7

_INTERVALS_SCHEMA = "email string, first_date date, last_date date, views bigint"


def open_new_user_feed(spark: SparkSession, root: str) -> AppendedTable:
    """Open the feed of new users, one row each. Consumers can resume from a ``micro_batch``."""
    return AppendedTable(spark, root, "email string, micro_batch bigint")


def start_new_user_feed(
    views_df: DataFrame,
    history_df: DataFrame,
    root: str,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append users not in ``history_df`` to :func:`open_new_user_feed` when first seen."""
    feed = open_new_user_feed(views_df.sparkSession, root)

    def append_new_users(batch_df: DataFrame, micro_batch_id: int) -> None:
        known_users_df = history_df.select("email").union(feed.read().select("email"))
        # All known users are scanned, but only those present in the micro-batch are shuffled.
        batch_users_df = checkpoint(batch_df.distinct())
        returning_users_df = join_lookup(
            known_users_df, batch_users_df, "email", "left_semi", is_stored=True
        ).distinct()
        new_users_df = batch_users_df.join(returning_users_df, "email", "left_anti")
        new_users_df = new_users_df.withColumn(
            "micro_batch", lit(micro_batch_id).cast("bigint")
        )
        feed.append(new_users_df, micro_batch_id)

    return start(
        views_df.select("email").dropna().writeStream.foreachBatch(append_new_users),
        root,
        trigger_interval,
    )


def open_activity_intervals(spark: SparkSession, root: str) -> UpsertedTable:
    """Open the table of per-user activity intervals (periods without a lapse) and view counts."""

    def merge_activity(df: DataFrame) -> DataFrame:
        grouped = df.groupBy("email", "first_date", "last_date")
        return merge_intervals(
            grouped.agg(F.sum("views").alias("views")), "email", LAPSE_DAYS
        )

    return UpsertedTable(spark, root, _INTERVALS_SCHEMA, "email", merge_activity)


def start_activity_intervals(
    views_df: DataFrame, root: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert views into :func:`open_activity_intervals`. Late views may extend or merge intervals.

    Views with a null email are kept as separate intervals because they also count towards the
    latest date in the stream. :func:`flag_lapsed` filters them out.
    """
    updates_df = views_df.select(
        "email",
        col("process_date").alias("first_date"),
        col("process_date").alias("last_date"),
        lit(1).cast("bigint").alias("views"),
    )
    table = open_activity_intervals(views_df.sparkSession, root)
    return start(
        updates_df.writeStream.foreachBatch(table.upsert), root, trigger_interval
    )


def flag_lapsed(intervals_df: DataFrame) -> DataFrame:
    """Flag intervals that had ``lapsed`` by the latest date in the stream, dropping null emails."""
    latest_date = intervals_df.agg(F.max("last_date")).scalar()
    return intervals_df.dropna(subset="email").withColumn(
        "lapsed", datediff(latest_date, "last_date") > LAPSE_DAYS
    )


def stream_new_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all views in the dataset and return the emails of new users."""
    views_df = load_stream(spark, data_dir, "page_views")
    root = new_folder(spark, "new_users")
    history_df = load(spark, data_dir, "user_pageviews")
    start_new_user_feed(views_df, history_df, root).awaitTermination()
    return open_new_user_feed(spark, root).read().select("email")


def stream_activity_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all views in the dataset and return each user's activity intervals."""
    root = new_folder(spark, "activity_spells")
    start_activity_intervals(
        load_stream(spark, data_dir, "page_views"), root
    ).awaitTermination()
    return flag_lapsed(open_activity_intervals(spark, root).read())
