"""Bounded-size sketches for approximate queries over large datasets."""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_or,
    call_function,
    col,
    count,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    shiftright,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from footfall.functions.columns import ColumnNames, all_of, to_column_names, column
from footfall.workspace import checkpoint

# 2^15 registers: at most 32 KiB per sketch, with a standard error of 0.6%.
_DISTINCT_PRECISION = 15

# The maximum error of a frequent-items sketch that tracks m keys is this constant divided by m, as
# a fraction of its row count.
_FREQUENCY_ERROR = 2.625
_PARTITIONS_PER_SKETCH = 64

# A key sets one bit in each word of one Bloom filter block. This uses 2 bytes per key and gives a
# false positive rate of about 0.1%.
_FILTER_WORDS = [f"_word_{index}" for index in range(8)]
_KEYS_PER_BLOCK = 32


def distinct_sketch(value: Column) -> Column:
    """Aggregate the non-null values into a HyperLogLog sketch that can be stored and merged."""
    # Hash the value first, because the sketch would otherwise skip empty strings.
    return hll_sketch_agg(when(value.isNotNull(), xxhash64(value)), _DISTINCT_PRECISION)


def combined_distinct_estimate(sketch: Column | str) -> Column:
    """Return an aggregate that merges the sketches and estimates their overall distinct count."""
    return hll_sketch_estimate(hll_union_agg(sketch))


def approximate_percentiles(
    df: DataFrame,
    group_cols: ColumnNames,
    value_col: str,
    percents: Sequence[int],
    accuracy: int = 10_000,
) -> DataFrame:
    """Return the approximate percentile and non-null ``row_count`` for each group and ``pct``.

    The rank error is at most ``row_count / accuracy``.
    """
    group_cols = list(map(column, to_column_names(group_cols)))
    estimates = percentile_approx(
        column(value_col), [pct / 100 for pct in percents], accuracy
    )
    percentile_structs = [
        struct(
            lit(pct).alias("pct"),
            "row_count",
            col("_estimates")[index].alias(value_col),
        )
        for index, pct in enumerate(percents)
    ]
    return (
        df.filter(column(value_col).isNotNull())
        .groupBy(*group_cols)
        .agg(count("*").alias("row_count"), estimates.alias("_estimates"))
        .select(*group_cols, inline(array(*percentile_structs)))
    )


def heavy_hitters(df: DataFrame, key: str, share: float) -> DataFrame:
    """Find the keys that account for at least ``share`` of the rows with a non-null key.

    Uses one scan and bounded memory. Each key is returned with ``estimated_rows``, whose error is
    less than a quarter of that share, and the exact ``total_rows``. Keys below half of the share
    are never reported.

    Each range of input partitions has its own sketch, so no single task merges them all. A sketch
    may overestimate a key by its error bound, or omit one with up to twice that count, and these
    bounds add up across sketches. The error is therefore set to ``share / 8`` and the threshold to
    ``share - 2 * error``.
    """
    error = share / 8
    num_counters = lit(math.ceil(_FREQUENCY_ERROR / error))
    top_k = call_function("approx_top_k", column(key), num_counters, num_counters)
    sketches = checkpoint(
        df.filter(column(key).isNotNull())
        .withColumn("_sketch", floor(spark_partition_id() / _PARTITIONS_PER_SKETCH))
        .groupBy("_sketch")
        .agg(count("*").alias("rows"), top_k.alias("frequent"))
    )
    return (
        sketches.select(inline("frequent"))
        .groupBy(col("item").alias(key))
        .agg(F.sum("count").alias("estimated_rows"))
        .withColumn("total_rows", sketches.agg(F.sum("rows")).scalar())
        .filter(col("estimated_rows") >= col("total_rows") * (share - 2 * error))
    )


def bloom_filter_block_count(key_count: int) -> int:
    """Return the maximum number of rows :func:`build_bloom_filter` produces for this many keys."""
    return key_count // _KEYS_PER_BLOCK + 1


def build_bloom_filter(df: DataFrame, keys: ColumnNames) -> DataFrame:
    """Build a blocked Bloom filter with one row per block, skipping keys that contain a null.

    As a DataFrame, it is built, stored and probed in parallel and never has to fit on one machine.
    """
    keys = list(map(column, to_column_names(keys)))
    num_blocks = lit(bloom_filter_block_count(df.count())).cast("bigint")
    return (
        df.filter(all_of(key.isNotNull() for key in keys))
        .groupBy(_filter_block(keys, num_blocks).alias("_block"))
        .agg(*[bit_or(mask).alias(word) for word, mask in _filter_bits(keys).items()])
        .withColumn("_blocks", num_blocks)
    )


def probe_bloom_filter(
    df: DataFrame, keys: ColumnNames, bloom_filter: DataFrame, name: str
) -> DataFrame:
    """Add a boolean column ``name``: false if the key is definitely absent, true otherwise."""
    keys = list(map(column, to_column_names(keys)))
    [num_blocks] = bloom_filter.select("_blocks").first() or [1]
    bit_checks = [
        col(word).bitwiseAND(mask) != 0 for word, mask in _filter_bits(keys).items()
    ]
    might_contain = all_of(
        [*(key.isNotNull() for key in keys), *bit_checks]
    ).eqNullSafe(True)
    # The filter's bits do not compress, so Spark can use its stored size to pick the join strategy.
    probed = df.join(
        bloom_filter, _filter_block(keys, lit(num_blocks)) == col("_block"), "left"
    )
    return probed.select(*map(column, df.columns), might_contain.alias(name))


def _filter_block(keys: list[Column], num_blocks: Column) -> Column:
    return pmod(xxhash64(*keys), num_blocks)


def _filter_bits(keys: list[Column]) -> dict[str, Column]:
    """Return the key's single-bit mask for each word, selected by six bits of a second hash."""
    bit_hash = xxhash64(lit("bits"), *keys)
    one = lit(1).cast("bigint")
    return {
        word: call_function(
            "shiftleft", one, shiftright(bit_hash, 6 * index).bitwiseAND(63).cast("int")
        )
        for index, word in enumerate(_FILTER_WORDS)
    }
