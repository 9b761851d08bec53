"""Mix sources to target weights with Poisson sampling, in pure Spark SQL.

A source's repetition rate is its target size in the mix divided by its actual size. Each of its
documents is replicated a Poisson-distributed number of times with that mean, which both downsamples
large sources and upsamples small ones. All randomness comes from row hashes, so the mix and its
order are deterministic across runs and partitionings, including recomputation after executor loss.
"""

import math
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    ceil,
    coalesce,
    col,
    concat,
    exp,
    explode,
    floor,
    greatest,
    lit,
    octet_length,
    posexplode,
    sequence,
    sqrt,
    struct,
    when,
    xxhash64,
)

from footfall.functions.columns import column
from footfall.llm.corpus import pack_row, hash_to_unit_interval
from footfall.operators.joins import join_lookup
from footfall.session import shuffle_partitions, create_literal_df
from footfall.workspace import checkpoint

# Larger means are sampled as a sum of smaller draws to avoid losing precision in exp(-mean).
_MEAN_PER_PART = 32.0


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, float] | None = None,
    *,
    temperature: float = 1.0,
    epochs: float = 1.0,
    seed: int = 0,
    size: Column | None = None,
    key: str = "doc_id",
    text: str = "text",
    source: str = "source",
) -> DataFrame:
    """Resample documents to the target source weights and return them in a global random order.

    ``weights`` are the sources' relative shares of the mix; unlisted sources are dropped. If
    omitted, each source is weighted by its size to the power ``1 / temperature``. The expected size
    of the mix is ``epochs`` times that of the corpus. Size is measured in bytes of text unless
    ``size`` provides another measure, such as a token count.

    Adds the source's ``target_share`` and ``repetition_rate``, a zero-based ``copy_no`` and a
    ``shuffle_key`` by which rows are sorted ascending. Null is treated as a regular source. Null
    and empty texts have size 0 and are sampled at their source's rate; a source with only such
    texts is dropped. Exact duplicate rows are sampled once with their rates summed, and share one
    ``copy_no`` sequence. ``docs`` is scanned twice, so it should be materialized.
    """
    size = greatest(octet_length(column(text)) if size is None else size, lit(0))
    row_hash = xxhash64(lit(seed), column(key), column(source), column(text))
    keyed_df = docs.select(
        _null_safe_source_key(column(source)), row_hash, size, pack_row(docs)
    )
    keyed_df = keyed_df.toDF("source", "identity", "size", "row")
    counts_df = checkpoint(
        keyed_df.groupBy("source", "identity").agg(
            F.count("*").alias("rows"), F.sum("size").alias("size")
        )
    )
    sizes_df = counts_df.groupBy("source").agg(
        F.sum("size").cast("double").alias("size")
    )
    rates_df = _compute_sampling_rates(sizes_df, weights, temperature, epochs)
    max_rows_per_hash = counts_df.agg(F.max("rows")).first()[0] or 0
    deduped_df = (
        _deduplicate_with_counts(keyed_df, counts_df)
        if max_rows_per_hash > 1
        else keyed_df.withColumn("rows", lit(1))
    )

    mean = col("rate") * col("rows")
    parts_df = (
        join_lookup(deduped_df, rates_df, "source", "inner", is_stored=True)
        .withColumn("parts", ceil(mean / _MEAN_PER_PART))
        .withColumn("part", explode(sequence(lit(0), col("parts") - 1)))
    )
    num_partitions = shuffle_partitions(docs.sparkSession)
    if not rates_df.filter(col("rate") * max_rows_per_hash > _MEAN_PER_PART).isEmpty():
        # Spread heavily replicated documents across tasks to avoid skew.
        repartitioned_df = parts_df.filter(col("parts") > 1).repartition(
            num_partitions, "identity", "part"
        )
        parts_df = parts_df.filter(col("parts") == 1).unionByName(repartitioned_df)

    num_copies = poisson_quantile(
        hash_to_unit_interval(xxhash64("identity", "part")), mean / col("parts")
    )
    added_columns = {
        "target_share": col("share"),
        "repetition_rate": col("rate"),
        "copy_no": col("copy_no"),
        "shuffle_key": hash_to_unit_interval(xxhash64("copy_no", "identity")),
    }
    sampled_df = (
        parts_df.select(
            "*", posexplode(array_repeat(lit(True), num_copies)).alias("drawn", "_")
        )
        .withColumn("copy_no", F.expr("drawn * parts + part"))
        .select(
            *(
                col("row")[name].alias(name)
                for name in docs.columns
                if name.lower() not in added_columns
            ),
            *(expr.alias(name) for name, expr in added_columns.items()),
        )
    )
    # Keys are uniform, so partition boundaries are known without the sampling pass of a global sort.
    partition_id = floor(col("shuffle_key") * num_partitions).cast("int")
    return sampled_df.repartitionById(
        num_partitions, partition_id
    ).sortWithinPartitions("shuffle_key")


def poisson_quantile(probability: Column, mean: Column) -> Column:
    """Return the smallest count whose Poisson CDF exceeds ``probability``, for means below 700."""
    # The tail probability beyond this count is negligible at double precision.
    max_count = ceil(mean + 9 * sqrt(mean) + 12).cast("int")

    def build_state(count: Column, mass: Column, remaining: Column) -> Column:
        return struct(
            count.alias("count"), mass.alias("mass"), (remaining - mass).alias("rest")
        )

    def update_state(acc: Column, count: Column) -> Column:
        next_state = build_state(count, acc["mass"] * mean / count, acc["rest"])
        return when(acc["rest"] >= 0, next_state).otherwise(acc)

    initial_state = build_state(lit(0), exp(-mean), probability)
    return aggregate(sequence(lit(1), max_count), initial_state, update_state)["count"]


def _null_safe_source_key(source: Column) -> Column:
    """Build a null-safe join key from the source column."""
    return coalesce(concat(lit("="), source.cast("string")), lit(""))


def _compute_sampling_rates(
    sizes_df: DataFrame,
    weights: Mapping[str | None, float] | None,
    temperature: float,
    epochs: float,
) -> DataFrame:
    """Compute the target ``share`` and sampling ``rate`` of each source included in the mix."""
    params = [temperature, epochs, *(weights or {}).values()]
    if not temperature or not all(0 <= value < math.inf for value in params):
        raise ValueError(
            "weights and epochs must not be negative, and temperature must be positive"
        )
    sizes_df = checkpoint(sizes_df.filter(col("size") > 0))
    total_size, max_size = sizes_df.agg(F.sum("size"), F.max("size")).first()
    if weights is None:
        weighted_df = sizes_df.withColumn(
            "weight", F.pow(col("size") / (max_size or 1), 1 / temperature)
        )
    else:
        weight_rows = [(name, float(weight)) for name, weight in weights.items()]
        weights_df = create_literal_df(
            sizes_df.sparkSession, weight_rows, "name string, weight double"
        )
        weights_df = weights_df.select(
            _null_safe_source_key(col("name")).alias("source"), "weight"
        )
        weighted_df = join_lookup(
            sizes_df, weights_df, "source", "inner", is_stored=True
        )
    total_weight = weighted_df.agg(F.sum("weight")).first()[0]
    share = col("weight") / (total_weight or 1)
    rate = share * (epochs * (total_size or 0)) / col("size")
    return weighted_df.select(
        "source", share.alias("share"), rate.alias("rate")
    ).filter("rate > 0")


def _deduplicate_with_counts(df: DataFrame, counts_df: DataFrame) -> DataFrame:
    """Deduplicate rows and add each one's count as ``rows``. Only duplicates are shuffled."""
    duplicate_keys_df = checkpoint(
        counts_df.filter(col("rows") > 1).select("identity").distinct()
    )
    unique_df = join_lookup(
        df, duplicate_keys_df, "identity", "left_anti", is_stored=True
    )
    duplicates_df = join_lookup(
        df, duplicate_keys_df, "identity", "left_semi", is_stored=True
    )
    deduped_df = duplicates_df.groupBy(*df.columns).agg(F.count("*").alias("rows"))
    return deduped_df.unionByName(unique_df.withColumn("rows", lit(1)))
