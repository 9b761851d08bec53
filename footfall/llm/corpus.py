"""Corpus table schemas and helpers for loading, sampling and hashing rows."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    crc32,
    lit,
    sha2,
    shiftrightunsigned,
    struct,
    substring,
    unhex,
    xxhash64,
)

from footfall.functions.columns import column
from footfall.sources.dataset import table_path
from footfall.sources.storage import StoragePath

TABLES = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "pages": "page_id bigint, url string, html string",
    "benchmark": "item_id bigint, text string",
    "labels": "doc_id bigint, quality int, toxic int",
}

_NUM_FOLDS = 5
_ROW_GROUP_BYTES = 2**27
_TASK_BYTES = 2**18


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Load a corpus table from a dataset directory using its declared schema.

    A small single-file table has one row group, which only one task can read. Text processing
    costs more than the shuffle, so such tables are repartitioned to increase parallelism.
    """
    path = table_path(data_dir, table)
    df = spark.read.schema(TABLES[table]).parquet(path)
    storage_path = StoragePath(spark, path)
    if (
        not storage_path.is_file()
        or not 2 * _TASK_BYTES <= storage_path.size() <= _ROW_GROUP_BYTES
    ):
        return df
    return df.repartition(
        min(spark.sparkContext.defaultParallelism, storage_path.size() // _TASK_BYTES)
    )


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> Path:
    """Return the path of a vocabulary file in ``directory``, defaulting to ``$TOKENIZER_DIR``."""
    return Path(directory or os.environ["TOKENIZER_DIR"], filename)


def is_held_out(key_col: str = "doc_id") -> Column:
    """Check whether a row is in the 20% holdout set. Rows with a null key are never held out."""
    checksum = crc32(column(key_col).cast("string").cast("binary"))
    return coalesce(checksum % _NUM_FOLDS == 0, lit(False))


def hash_to_unit_interval(hash_col: Column) -> Column:
    """Map a 64-bit hash to a float in [0, 1)."""
    return shiftrightunsigned(hash_col, 11) / float(2**53)


def bounded_sample(df: DataFrame, max_rows: int, *projections: Column) -> DataFrame:
    """Sample at most ``max_rows`` distinct rows from the whole table by hashing their values.

    The sample is independent of row order and partitioning, and duplicates count as one row. If
    ``projections`` are given, they are applied to the sampled rows before the shuffle.
    """

    def sampling_key(input_df: DataFrame) -> Column:
        return hash_to_unit_interval(xxhash64(*map(column, input_df.columns)))

    sampled_df = df.filter(sampling_key(df) < 2 * max_rows / max(df.count(), 1))
    sampled_df = sampled_df.select(*projections) if projections else sampled_df
    return sampled_df.distinct().orderBy(sampling_key(sampled_df)).limit(max_rows)


def text_digest(text_col: str) -> Column:
    """Hash a text column to a 16-byte join key. Null and empty texts have the same digest."""
    return unhex(substring(sha2(coalesce(column(text_col), lit("")), 256), 1, 32))


def pack_row(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with temporary columns."""
    return struct(*map(column, df.columns)).alias("row")


def with_struct_fields(
    df: DataFrame, struct_col: Column, field_names: list[str]
) -> DataFrame:
    """Add struct fields as top-level columns, overwriting existing columns of the same name."""
    return df.withColumns({name: struct_col[name] for name in field_names})
