"""Joins between a large, arbitrarily skewed table and a lookup table.

The lookup has one or a few rows per key. These are plain equi-joins, so null keys never match, and
``how`` is ``inner``, ``left``, ``full``, ``left_semi`` or ``left_anti``.
"""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    col,
    explode,
    lit,
    octet_length,
    sequence,
    when,
)
from pyspark.sql.types import ArrayType, BinaryType, MapType, StringType, StructType

from footfall.functions.columns import ColumnNames, all_of, to_column_names, column
from footfall.functions.numbers import null_as_zero, total
from footfall.operators.sketches import (
    bloom_filter_block_count,
    build_bloom_filter,
    probe_bloom_filter,
)
from footfall.operators.skew import HotKeys
from footfall.workspace import checkpoint

BROADCAST_BYTES = 64 * 2**20

# Hash table bytes per row and per field, excluding variable-width data.
_ROW_BYTES = 32
_FIELD_BYTES = 8
_FILTER_ROW_BYTES = _ROW_BYTES + 10 * _FIELD_BYTES
_VARIABLE_WIDTH_TYPES = (StringType, BinaryType, ArrayType, MapType, StructType)


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: ColumnNames,
    how: str,
    *,
    is_stored: bool = False
) -> DataFrame:
    """Join with the strategy that minimizes shuffling of ``rows``, based on the lookup's size.

    A small lookup is broadcast. For a larger one, a Bloom filter of its keys is broadcast and only
    the rows that pass it are shuffled. If the filter is also too large, :func:`join_evenly`
    shuffles all rows.

    The lookup is read several times, so it is checkpointed first unless ``is_stored`` is set. It is
    measured up front because Spark would only learn its size after starting to shuffle ``rows``.
    """
    keys, lookup = to_column_names(keys), lookup if is_stored else checkpoint(lookup)
    if fits_broadcast(lookup):
        return _join_broadcast(rows, lookup, keys, how)
    key_types_match = all(
        rows.schema[key].dataType == lookup.schema[key].dataType for key in keys
    )
    if (
        key_types_match
        and bloom_filter_block_count(lookup.count()) * _FILTER_ROW_BYTES
        <= BROADCAST_BYTES
    ):
        return _join_prefiltered(rows, lookup, keys, how)
    return join_evenly(rows, lookup, keys, how)


def fits_broadcast(rows: DataFrame) -> bool:
    """Return whether the DataFrame is small enough to broadcast, scanning it to estimate its size.

    Row count and file size are both unreliable, as strings can be long and compress well.
    """
    row_bytes = lit(_ROW_BYTES + _FIELD_BYTES * len(rows.columns))
    for field in rows.schema:
        if isinstance(field.dataType, _VARIABLE_WIDTH_TYPES):
            row_bytes += null_as_zero(octet_length(column(field.name).cast("string")))
    return rows.agg(total(row_bytes)).first()[0] <= BROADCAST_BYTES


def join_evenly(
    rows: DataFrame, lookup: DataFrame, keys: ColumnNames, how: str
) -> DataFrame:
    """Perform a skew-aware join that spreads the hot keys of ``rows`` across tasks.

    Hot keys are detected eagerly, so ``rows`` should be materialized or cheap to compute. Without
    hot keys, this is a regular Spark join that reuses any existing partitioning. Otherwise, the hot
    keys are salted and their lookup rows are replicated for each salt value.
    """
    return _join_shuffled(rows, lookup, to_column_names(keys), how, HotKeys(rows, keys))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union one or more DataFrames by column name, filling missing columns with null.

    Grouping the union can replace a join, and partially aggregates hot keys before the shuffle.
    """
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def _join_broadcast(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    if how != "full":
        return rows.join(broadcast(lookup), keys, how)
    # Spark cannot broadcast either side of a full outer join. Find the unmatched lookup rows with
    # a second scan of just the join keys, which yields no more keys than the lookup has.
    matched_keys = (
        rows.select(*map(column, keys))
        .join(broadcast(lookup), keys, "left_semi")
        .distinct()
    )
    unmatched = lookup.join(broadcast(matched_keys), keys, "left_anti")
    return union_all([rows.join(broadcast(lookup), keys, "left"), unmatched])


def _join_prefiltered(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str
) -> DataFrame:
    bloom_filter = broadcast(checkpoint(build_bloom_filter(lookup, keys)))
    probed = probe_bloom_filter(rows, keys, bloom_filter, "_may_match")
    may_match = col("_may_match")
    candidates = probed.filter(may_match).drop("_may_match")
    joined = _join_shuffled(candidates, lookup, keys, how, HotKeys(rows, keys))
    if how in ("inner", "left_semi"):
        return joined
    return union_all([joined, probed.filter(~may_match).drop("_may_match")])


def _join_shuffled(
    rows: DataFrame, lookup: DataFrame, keys: list[str], how: str, hot: HotKeys
) -> DataFrame:
    if not hot:
        return rows.join(lookup, keys, how)

    keys_not_null = all_of(column(key).isNotNull() for key in keys)
    replicated_lookup = (
        hot.mark(lookup)
        .withColumn("_copies", when(keys_not_null, col("_pieces")).otherwise(1))
        .withColumn("_piece", explode(sequence(lit(0), col("_copies") - 1)))
        .drop("_pieces")
    )
    joined = hot.salt(rows).join(replicated_lookup, [*keys, "_piece"], how)
    if how == "full":
        # Hot keys are known to exist in ``rows``, so a replica for an unused salt value must not
        # be reported as unmatched.
        joined = joined.filter(col("_pieces").isNotNull() | (col("_copies") == 1))
    return joined.drop("_piece", "_pieces", "_copies")
