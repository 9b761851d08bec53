"""Read text files as one row per line. Large files are read in splits, without shuffling lines."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    ltrim,
    min_by,
    monotonically_increasing_id,
)

from footfall.functions.records import is_non_blank
from footfall.operators.joins import join_lookup
from footfall.workspace import checkpoint

# Lines never contain a carriage return, so these options make Spark's CSV reader keep them intact.
_WHOLE_LINE_OPTIONS = {"sep": "\r", "quote": "\r", "escape": "\r", "header": True}

# Spark's CSV reader treats a line of only spaces and control characters as blank.
_SPACE_OR_CONTROL = r"\A[\x00-\x20]*+\z"


def read_filled_lines(
    spark: SparkSession,
    path: str,
    *,
    skip_headers: bool,
    listing: Mapping | None = None
) -> DataFrame:
    """Read every non-blank ``line``, dropping the first in each file if ``skip_headers`` is set.

    ``listing`` holds Spark's file discovery options. A byte-order mark at the start of a file is
    stripped.

    Only Spark's CSV reader can skip a header per file during the scan, but it also skips tab-only
    lines and looks for the header only in a file's first split. A preliminary scan finds the
    affected files (usually none), and only their lines are checkpointed with positions.
    """
    text_df = spark.read.options(**listing or {}).text(path)
    lines = lines_with_file_metadata(text_df).filter(is_non_blank(col("line")))
    if not skip_headers:
        return lines.select("line")

    is_skipped_by_csv = (ltrim("line") < " ") & col("line").rlike(_SPACE_OR_CONTROL)
    fallback_files = (
        lines.groupBy("file_name")
        .agg((bool_or(is_skipped_by_csv) | (F.min("split") > 0)).alias("is_odd"))
        .filter("is_odd")
    )
    csv_df = spark.read.options(**listing or {}, **_WHOLE_LINE_OPTIONS).csv(
        path, "line string"
    )
    if fallback_files.isEmpty():
        return csv_df.select("line")
    fallback_files = checkpoint(fallback_files)
    csv_df = csv_df.select(col("_metadata.file_path").alias("file_name"), "line")
    regular_df = join_lookup(
        csv_df, fallback_files, "file_name", "left_anti", is_stored=True
    )
    fallback_df = join_lookup(
        with_positions(lines), fallback_files, "file_name", "left_semi", is_stored=True
    )
    return regular_df.select("line").union(drop_headers(checkpoint(fallback_df)))


def read_numbered_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read ``file_name``, 1-based ``line_no`` and ``line``, for checks that report line numbers.

    Only per-split line counts are shuffled, so no file has to pass through a single task.
    """
    lines = checkpoint(with_positions(lines_with_file_metadata(spark.read.text(path))))
    cumulative_count = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("split")
    )
    split_offsets = (
        lines.groupBy("file_name", "split")
        .agg(count("*").alias("lines"), F.max("position").alias("last_position"))
        .select(
            "file_name",
            "split",
            (cumulative_count - col("last_position")).alias("shift"),
        )
    )
    return join_lookup(lines, split_offsets, ["file_name", "split"], "inner").select(
        "file_name", (col("position") + col("shift")).alias("line_no"), "line"
    )


def lines_with_file_metadata(text_df: DataFrame) -> DataFrame:
    """Select each ``line`` of a text scan with its ``file_name`` and ``split`` start offset."""
    lines = text_df.select("_metadata.file_path", "_metadata.file_block_start", "value")
    return lines.toDF("file_name", "split", "line")


def with_positions(lines: DataFrame) -> DataFrame:
    """Add a unique ``position`` that increases monotonically within each split.

    Positions depend on how splits are assigned to tasks; a checkpoint or micro-batch makes them
    stable.
    """
    return lines.withColumn("position", monotonically_increasing_id())


def drop_headers(lines: DataFrame) -> DataFrame:
    """Drop the first ``line`` of each file. The input must have stable positions."""
    headers = (
        lines.groupBy("file_name", "split")
        .agg(F.min("position").alias("position"))
        .groupBy("file_name")
        .agg(min_by("position", "split").alias("position"))
    )
    return join_lookup(
        lines, headers.select("position"), "position", "left_anti"
    ).select("line")
