"""Detect and mitigate data skew caused by keys with too many rows for one task.

Partial aggregation reduces a hot key's rows before the shuffle. A join or a window sends all of
them to one task, and adaptive query execution cannot split a full outer join or a window.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    lit,
    pmod,
    spark_partition_id,
)
from pyspark.sql.types import StringType

from footfall.functions.columns import ColumnNames, all_of, to_column_names, column
from footfall.functions.digests import row_hash
from footfall.session import shuffle_partitions

# Up to this many rows, processing them in one task is faster than redistributing them.
FEW_ROWS = 50_000

# A key is hot above half of an average task's row count, which is about 100 rows in the sample.
_HOT_SHARE = 0.5
_SAMPLED_PER_TASK = 200

# Salt buckets are hash-partitioned, so they must be much smaller than a task to balance the load.
_SPLITS_PER_TASK = 16

# Number of narrow rows that a task can sort or aggregate without spilling.
ROWS_PER_TASK = 500_000


class HotKeys:
    """The hot keys of a table, including null keys. Evaluates to false if there are none.

    The constructor counts the table and, unless it is small, scans its key columns for a fixed-size
    sample. Sampling only affects partitioning, never which rows are kept. There are at most about
    two hot keys per shuffle partition, which bounds the broadcast size.

    Pass the table's row count as ``size`` to skip the first scan. Pass ``counts``, with one row
    per key and a ``count`` column, to skip the second.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: ColumnNames,
        size: int | None = None,
        counts: DataFrame | None = None,
    ):
        self._names = {
            key: f"_hot_{index}" for index, key in enumerate(to_column_names(keys))
        }
        self._hot = None
        size = rows.count() if size is None else size
        if size <= FEW_ROWS:
            return
        rows_per_task = size / shuffle_partitions(rows.sparkSession)
        aliased_keys = [column(key).alias(name) for key, name in self._names.items()]
        if counts is None:
            fraction = min(1.0, _SAMPLED_PER_TASK / rows_per_task)
            sample = rows.select(*aliased_keys).sample(fraction=fraction, seed=0)
            counts = sample.groupBy(*sample.columns).count()
            rows_per_key = col("count") / fraction
        else:
            counts = counts.select(*aliased_keys, "count")
            rows_per_key = col("count")
        self._found = (
            counts.filter(rows_per_key > max(_HOT_SHARE * rows_per_task, FEW_ROWS))
            .withColumn("count", ceil(rows_per_key / rows_per_task * _SPLITS_PER_TASK))
            .withColumnRenamed("count", "_pieces")
            .toArrow()
        )
        if self._found.num_rows:
            self._hot = broadcast(rows.sparkSession.createDataFrame(self._found))

    def __bool__(self) -> bool:
        return self._hot is not None

    def mark(self, rows: DataFrame) -> DataFrame:
        """Add ``_pieces``, the number of salt buckets for each row's key (1 unless it is hot)."""
        if not self:
            return rows.withColumn("_pieces", lit(1))
        is_hot = all_of(
            column(key).eqNullSafe(col(alias)) for key, alias in self._names.items()
        )
        return rows.join(self._hot, is_hot, "left").select(
            *map(column, rows.columns), coalesce("_pieces", lit(1)).alias("_pieces")
        )

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the rows with non-hot keys and the rows with hot keys, in that order."""
        marked = self.mark(rows)
        is_hot = col("_pieces") > 1
        hot_rows = marked.filter(is_hot)
        # Unlike the join, a filter is pushed down, so the scan can skip data without hot keys.
        for key in self._names:
            if self and rows.schema[key].dataType == StringType():
                hot_rows = hot_rows.filter(self._has_hot_text(key))
        return marked.filter(~is_hot).drop("_pieces"), hot_rows.drop("_pieces")

    def salt(self, rows: DataFrame) -> DataFrame:
        """Apply :meth:`mark` and add ``_piece``, each row's zero-based salt bucket.

        The salt is deterministic, because a random one could change on a task retry and lose or
        duplicate rows. Identical rows are distributed by input partition ID, so each bucket
        receives at most a few input partitions' worth of them.
        """
        marked = self.mark(rows.withColumn("_origin", spark_partition_id()))
        salt_bucket = pmod(
            pmod(row_hash(rows.schema), "_pieces") + col("_origin"), "_pieces"
        )
        return marked.withColumn("_piece", salt_bucket).drop("_origin")

    def _has_hot_text(self, key: str) -> Column:
        """Match a string column against its hot values, passed as bytes in case of invalid UTF-8."""
        hot_values = self._found[self._names[key]].cast(pa.binary())
        literals = [
            lit(value).cast("string") for value in hot_values.drop_null().to_pylist()
        ]
        return column(key).isin(literals) | (
            column(key).isNull() & lit(hot_values.null_count > 0)
        )


def estimate_task_count(rows: DataFrame, size: int | None = None) -> int:
    """Estimate the number of tasks needed to use every core and fit each partition in memory.

    The table is counted unless its ``size`` is given.
    """
    size = rows.count() if size is None else size
    return max(rows.sparkSession.sparkContext.defaultParallelism, size // ROWS_PER_TASK)


def repartition_unless_skewed(rows: DataFrame, keys: ColumnNames) -> DataFrame:
    """Repartition by ``keys`` so groupings that include them share a shuffle, unless a key is hot.

    This suits tables with few rows per key, where partial aggregation saves little. With a hot key
    the input is returned unchanged, and each grouping reduces or redistributes it in its own shuffle.
    """
    return (
        rows
        if HotKeys(rows, keys)
        else rows.repartition(*map(column, to_column_names(keys)))
    )


def count_row_occurrences(
    rows: DataFrame, keys: ColumnNames, count_col: str, size: int | None = None
) -> DataFrame:
    """Return the distinct rows of a materialized table, with occurrence counts in ``count_col``.

    Rows that share a non-hot key end up adjacent, so long keys compress well in files and later
    shuffles. Rows with a hot key are partially aggregated and distributed across tasks.
    The table is counted first unless its ``size`` is given.
    """
    size = rows.count() if size is None else size
    columns = list(map(column, rows.columns))
    key_columns = list(map(column, to_column_names(keys)))

    def count_occurrences(df: DataFrame) -> DataFrame:
        return df.groupBy(*columns).agg(count("*").alias(count_col))

    non_hot_rows, hot_rows = HotKeys(rows, keys, size).split(rows)
    repartitioned = non_hot_rows.repartition(
        estimate_task_count(rows, size), *key_columns
    )
    return (
        count_occurrences(repartitioned)
        .union(count_occurrences(hot_rows))
        .sortWithinPartitions(*key_columns, *columns)
    )
