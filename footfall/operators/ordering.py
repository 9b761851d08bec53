"""Global sorting and row numbering without moving a whole table or large group to one partition."""

from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    lit,
    monotonically_increasing_id,
    shiftright,
    spark_partition_id,
    struct,
)

from footfall.functions.columns import ColumnNames, to_column_names, column
from footfall.operators import skew
from footfall.session import shuffle_partitions
from footfall.workspace import checkpoint

# monotonically_increasing_id() puts the row index in this many low bits and the partition ID above.
_ROW_BITS = 33


def sort_canonically(df: DataFrame) -> DataFrame:
    """Sort ascending by every column from left to right, nulls last and strings by code point."""
    return (
        _with_source_partition_id(df)
        .orderBy(*_ascending(df.columns), "_origin")
        .drop("_origin")
    )


def number_rows(df: DataFrame, name: str, order_by: ColumnNames = None) -> DataFrame:
    """Add a consecutive, 1-based row number as column ``name``, ordered by ``order_by``.

    Rows are ordered as in :func:`sort_canonically`, by all columns unless some are given. The data
    is sorted in range partitions of roughly equal size. Each partition numbers its own rows, offset
    by the total size of the preceding partitions.
    """
    sort_cols = _ascending(to_column_names(order_by) or df.columns)
    num_partitions = min(
        shuffle_partitions(df.sparkSession), 2 + df.count() // skew.FEW_ROWS
    )
    # Range bounds are sampled and may differ between evaluations, so checkpoint the partitions.
    partitioned = checkpoint(
        _with_source_partition_id(df)
        .repartitionByRange(num_partitions, *sort_cols, "_origin")
        .drop("_origin")
        .sortWithinPartitions(*sort_cols)
        .withColumn("_id", monotonically_increasing_id())
    )
    partition_id = shiftright("_id", _ROW_BITS).cast("int")
    sizes = dict(partitioned.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(index, 0) for index in range(num_partitions)), initial=1
    )
    row_number = lit(list(offsets))[partition_id] + col("_id") % 2**_ROW_BITS
    return partitioned.select(row_number.alias(name), *map(column, df.columns))


def number_rows_within(
    df: DataFrame,
    name: str,
    keys: ColumnNames,
    order_by: ColumnNames,
    subgroups: ColumnNames = None,
) -> DataFrame:
    """Add a ``row_number`` over a window partitioned by ``keys``, spreading hot keys across tasks.

    Numbering restarts for each value of ``subgroups``, which must be low-cardinality columns.
    Without hot keys, the result is partitioned by ``keys``, so grouping it needs no extra shuffle.
    """
    keys, order_by = to_column_names(keys), to_column_names(order_by)
    group_cols = keys + to_column_names(subgroups)
    row_number = F.row_number().over(
        Window.partitionBy(*map(column, group_cols)).orderBy(*_ascending(order_by))
    )

    def number_with_window(unskewed_df: DataFrame) -> DataFrame:
        return unskewed_df.repartition(*map(column, keys)).withColumn(
            name, row_number.cast("bigint")
        )

    hot_keys = skew.HotKeys(df, keys)
    if not hot_keys:
        return number_with_window(df)

    # Number the hot groups globally, then offset each to start at 1. There are few hot groups,
    # which bounds the broadcast size.
    marked = hot_keys.mark(df)
    is_hot = col("_pieces") > 1
    numbered = number_rows(marked.filter(is_hot), name, group_cols + order_by)
    numbered = numbered.withColumn("_group", struct(*map(column, group_cols)))
    offsets = numbered.groupBy("_group").agg(F.min(column(name)).alias("_start"))
    renumbered = numbered.join(broadcast(offsets), "_group").select(
        *map(column, df.columns), (column(name) - col("_start") + 1).alias(name)
    )
    return number_with_window(marked.filter(~is_hot).drop("_pieces")).unionByName(
        renumbered
    )


def _ascending(names: list[str]) -> list[Column]:
    return [column(name).asc_nulls_last() for name in names]


def _with_source_partition_id(df: DataFrame) -> DataFrame:
    """Add the source partition ID, to spread heavily duplicated rows across range partitions.

    Unlike a random salt, it is stable across task retries.
    """
    return df.withColumn("_origin", spark_partition_id())
