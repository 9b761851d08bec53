"""Streaming jobs that update the history as page views arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, from_json, inline, struct, to_json
from pyspark.sql.streaming import StreamingQuery

from footfall import schemas
from footfall.functions.dates import DateLike, parse_process_date, today
from footfall.operators.merge import (
    history_agg_columns,
    merge_summary,
    views_to_history_rows,
)
from footfall.session import create_literal_df
from footfall.sources.catalog import read_table, table_location
from footfall.sources.dataset import load, load_stream
from footfall.sources.files import (
    Options,
    has_files,
    stream_batch_lines,
    parse_micro_batch,
)
from footfall.sources.versions import PublishedTable
from footfall.streaming.sinks import UpsertedTable, is_committed, start
from footfall.workspace import checkpoint, new_folder


def start_snapshot_stream(
    spark: SparkSession,
    page_views_path: str,
    history_table: str,
    snapshot_table: str,
    root: str,
    process_date: DateLike | None = None,
    every: str | None = None,
    options: Options | None = None,
) -> StreamingQuery:
    """Run the main job continuously over the CSV files that arrive in ``page_views_path``.

    After each micro-batch, ``snapshot_table`` matches the output of a single run of the main job
    over the history table and all files received so far. Views are dated ``process_date``, which
    defaults to the day they are processed.

    Each micro-batch is merged into the latest snapshot; users with no new views are copied without
    a shuffle. Views with a null email would add a row on every merge, so their aggregate row is
    stored in the version's notes and re-added each time. The result is therefore independent of
    how files are grouped into micro-batches.
    """
    if snapshot_table.lower() == history_table.lower():
        raise ValueError(
            "the snapshot table must not be the history table that it starts from"
        )
    fixed_date = None if process_date is None else parse_process_date(process_date)
    initial_path = table_location(spark, history_table)
    snapshot = PublishedTable(spark, snapshot_table, root, initial_path)
    is_anonymous = col("email").isNull()

    def merge_and_publish(views: DataFrame, **notes: int) -> None:
        changes = views_to_history_rows(views, fixed_date or today(spark))
        json_df = create_literal_df(
            spark, snapshot.versions.notes.get("anonymous", []), "row string"
        )
        anonymous_df = json_df.select(inline(array(from_json("row", schemas.HISTORY))))
        summary = checkpoint(_aggregate_by_email(changes.unionByName(anonymous_df)))
        notes["anonymous"] = (
            summary.filter(is_anonymous).select(to_json(struct("*"))).collect()
        )
        null_key_df = read_table(spark, history_table).filter(is_anonymous)
        history = (
            snapshot.read()
            .filter(~is_anonymous)
            .union(null_key_df.select(summary.columns))
        )
        snapshot.publish(merge_summary(history, summary, expect_small=True), **notes)

    def process_batch(lines: DataFrame, micro_batch: int) -> None:
        if not is_committed(snapshot.versions, micro_batch):
            merge_and_publish(parse_micro_batch(lines), micro_batch=micro_batch)

    # Spark runs no micro-batch until a file arrives, but even an empty run sets null counts to 0.
    if snapshot.versions.number == 0 and not has_files(spark, page_views_path):
        merge_and_publish(create_literal_df(spark, [], schemas.BATCH))
    lines = stream_batch_lines(spark, page_views_path, options)
    return start(lines.writeStream.foreachBatch(process_batch), root, every)


def open_live_history(
    spark: SparkSession, root: str, initial: DataFrame | None = None
) -> UpsertedTable:
    """Open a history table with exactly one row per email, treating null as a regular key."""
    return UpsertedTable(
        spark, root, schemas.HISTORY, "email", _aggregate_by_email, initial
    )


def start_history_upsert(
    views: DataFrame, history: DataFrame, root: str, every: str | None = None
) -> StreamingQuery:
    """Upsert a stream of views into an :func:`open_live_history` table seeded with ``history``."""
    table = open_live_history(
        views.sparkSession, root, history.select(*schemas.HISTORY.names)
    )
    return start(
        views_to_history_rows(views).writeStream.foreachBatch(table.upsert), root, every
    )


def _aggregate_by_email(rows: DataFrame) -> DataFrame:
    return rows.groupBy("email").agg(*history_agg_columns())


def stream_history_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream all of the dataset's views into the live history and return the result."""
    views = load_stream(spark, data_dir, "page_views")
    root = new_folder(spark, "live_history")
    history = load(spark, data_dir, "user_pageviews")
    start_history_upsert(views, history, root).awaitTermination()
    return open_live_history(spark, root, history).read()
