"""Streaming traffic jobs: daily page view counts and routing of late-arriving views."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from footfall import schemas
from footfall.functions.dates import days_late
from footfall.sources.dataset import load_stream
from footfall.sources.files import read_snapshot
from footfall.streaming.sinks import UpsertedTable, start
from footfall.workspace import new_folder

_PAGE_COUNTS_SCHEMA = (
    "process_date date, pages string, views bigint, anonymous_views bigint, "
    "last_arrival timestamp_ntz"
)


def open_page_counts(spark: SparkSession, root: str) -> UpsertedTable:
    """Open the table of view counts per day and page."""

    def aggregate_counts(df: DataFrame) -> DataFrame:
        return df.groupBy("process_date", "pages").agg(
            F.sum("views").alias("views"),
            F.sum("anonymous_views").alias("anonymous_views"),
            F.max("last_arrival").alias("last_arrival"),
        )

    return UpsertedTable(
        spark, root, _PAGE_COUNTS_SCHEMA, ["process_date", "pages"], aggregate_counts
    )


def start_page_counts(
    views_df: DataFrame, root: str, trigger_interval: str | None = None
) -> StreamingQuery:
    """Upsert view counts into :func:`open_page_counts`. Late views update their original date."""
    updates_df = views_df.select(
        "process_date",
        "pages",
        lit(1).cast("bigint").alias("views"),
        col("email").isNull().cast("bigint").alias("anonymous_views"),
        col("arrived_at").alias("last_arrival"),
    )
    table = open_page_counts(views_df.sparkSession, root)
    return start(
        updates_df.writeStream.foreachBatch(table.upsert), root, trigger_interval
    )


def start_late_routing(
    views_df: DataFrame, root: str, trigger_interval: str | None = None
) -> list[StreamingQuery]:
    """Append each view, unchanged, to the ``on_time`` or the ``late`` output under ``root``.

    Late views missed their nightly run and need a backfill. Each output is a file sink with its
    own query, so downstream jobs can read either one as a stream.
    """
    is_late = days_late("process_date", "arrived_at") > 0
    return [
        start(
            views_df.filter(condition)
            .writeStream.format("parquet")
            .option("path", _route_output_path(root, route)),
            f"{root}/{route}",
            trigger_interval,
        )
        for route, condition in (("on_time", ~is_late), ("late", is_late))
    ]


def read_routed_views(spark: SparkSession, root: str, route: str) -> DataFrame:
    """Read the committed rows of the ``on_time`` or the ``late`` output."""
    return read_snapshot(spark, _route_output_path(root, route), schemas.VIEWS)


def lateness_by_day(spark: SparkSession, root: str) -> DataFrame:
    """Return daily counts of on-time views, late views and late batches, with the maximum delay."""
    late_df = read_routed_views(spark, root, "late").select(
        "process_date",
        "batch_id",
        days_late("process_date", "arrived_at").alias("delay"),
    )
    return (
        read_routed_views(spark, root, "on_time")
        .select("process_date", lit(0).alias("delay"))
        .unionByName(late_df, allowMissingColumns=True)
        .groupBy("process_date")
        .agg(
            count_if(col("delay") == 0).alias("on_time_views"),
            count_if(col("delay") > 0).alias("late_views"),
            count_distinct("batch_id").alias("late_batches"),
            F.max("delay").alias("max_days_late"),
        )
    )


def _route_output_path(root: str, route: str) -> str:
    return f"{root}/{route}/rows"


def stream_daily_page_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all views in the dataset and return the final counts per day and page."""
    root = new_folder(spark, "page_counts")
    start_page_counts(
        load_stream(spark, data_dir, "page_views"), root
    ).awaitTermination()
    return open_page_counts(spark, root).read()


def stream_late_row_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route all views in the dataset and return the daily on-time and late counts."""
    root = new_folder(spark, "routed_views")
    for query in start_late_routing(load_stream(spark, data_dir, "page_views"), root):
        query.awaitTermination()
    return lateness_by_day(spark, root)
