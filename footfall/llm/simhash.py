"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get similar hashes."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct

from footfall.functions.columns import column
from footfall.llm.blocks import map_blocks, sanitize_text
from footfall.llm.corpus import pack_row, text_digest
from footfall.llm.popcount_join import MAX_CELL_POINTS, find_spanning_edges
from footfall.operators.components import connected_components
from footfall.operators.joins import join_lookup
from footfall.workspace import checkpoint, materialize

SHINGLE_WORDS = 4
MAX_DISTANCE = 4

_SEED = 42
_SHINGLE_BATCH_SIZE = 2**15


def fingerprint(text: str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute a 64-bit SimHash: the bits set in over half of the word shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased. Repeated shingles count
    each time. Text shorter than a shingle forms a single shingle; null or blank text yields zero.
    """
    return map_blocks(
        sanitize_text(text), partial(_fingerprints, width=shingle_words), "long"
    )


def near_duplicate_groups(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_points: int = MAX_CELL_POINTS,
) -> DataFrame:
    """Return each row's key, ``fingerprint`` and the ``component_id`` of its near-duplicate group.

    Groups are the connected components formed by linking fingerprints within Hamming distance
    ``max_distance``. A group's ID is its smallest key, and is null only if all its keys are null.
    All texts without words share one group. Rows with duplicate keys are grouped independently by
    their text. Other columns are ignored, and the text is never shuffled.
    """
    fingerprints_df = docs.select(column(key), fingerprint(text, shingle_words)).toDF(
        "key", "fingerprint"
    )
    grouped_df = _with_group_representatives(
        materialize(fingerprints_df), max_distance, cell_points
    )
    return grouped_df.select("key", "fingerprint", "leader").toDF(
        key, "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    *,
    key: str = "doc_id",
    text: str = "text",
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each of the :func:`near_duplicate_groups`.

    The row with the smallest key is kept, with nulls last. Ties are broken by a digest of the text,
    then arbitrarily. ``docs`` is read three times, so materialize it first if it is expensive to
    compute.
    """
    row_key = struct(
        column(key).isNull().alias("is_null"),
        column(key).alias("key"),
        text_digest(text).alias("digest"),
    ).alias("key")
    fingerprints_df = materialize(
        docs.select(row_key, fingerprint(text, shingle_words).alias("fingerprint"))
    )
    # Most rows are in singleton groups and do not appear in this lookup table.
    duplicate_keys_df = checkpoint(
        _with_group_representatives(fingerprints_df, max_distance, MAX_CELL_POINTS)
        .filter("has_company")
        .groupBy("key", (col("key") == col("leader")).alias("leads"))
        .count()
        .filter(~col("leads") | (col("count") > 1))
        .drop("count")
    )
    keyed_df = docs.select(row_key, pack_row(docs))
    deduplicated_df = join_lookup(
        keyed_df, duplicate_keys_df, "key", "left_anti", is_stored=True
    )
    tied_keys_df = duplicate_keys_df.filter("leads")
    if not tied_keys_df.isEmpty():
        tied_rows_df = join_lookup(
            keyed_df, tied_keys_df, "key", "left_semi", is_stored=True
        )
        deduplicated_df = deduplicated_df.unionByName(
            tied_rows_df.dropDuplicates(["key"])
        )
    return deduplicated_df.select("row.*")


def _with_group_representatives(
    fingerprints_df: DataFrame, max_distance: int, cell_points: int
) -> DataFrame:
    """Add ``leader`` (the group's smallest ``key``) and ``has_company`` (group size exceeds 1)."""
    # Partial aggregation collapses any number of duplicate fingerprints before the shuffle.
    distinct_df = materialize(
        fingerprints_df.groupBy("fingerprint").agg(
            F.min("key").alias("first"), count("*").alias("rows")
        )
    )
    edges_df = checkpoint(
        find_spanning_edges(
            distinct_df.select("fingerprint"), max_distance, cell_points
        )
    )
    components_df = connected_components(edges_df, "one", "other").toDF(
        "fingerprint", "component"
    )
    members_df = checkpoint(
        join_lookup(distinct_df, components_df, "fingerprint", "left", is_stored=True)
        .filter(col("component").isNotNull() | (col("rows") > 1))
        .select(
            "fingerprint",
            "first",
            coalesce("component", "fingerprint").alias("component"),
        )
    )
    representatives_df = members_df.groupBy("component").agg(
        F.min("first").alias("leader")
    )
    assignments_df = join_lookup(
        members_df, representatives_df, "component", "inner"
    ).drop("first")
    return join_lookup(fingerprints_df, assignments_df, "fingerprint", "left").select(
        "key",
        "fingerprint",
        coalesce("leader", "key").alias("leader"),
        col("component").isNotNull().alias("has_company"),
    )


def _fingerprints(texts: pa.Array, width: int) -> pa.Array:
    votes = np.zeros((len(texts), 64), np.int64)
    for row_votes, text in zip(votes, texts.cast(pa.large_binary()).to_pylist()):
        # On bytes, lower() and split() only recognize ASCII letters and whitespace.
        words = text.lower().split()
        shifted = (
            islice(words, shift, None) for shift in range(min(width, len(words)))
        )
        hashes = map(
            xxhash.xxh64_intdigest, map(b" ".join, zip(*shifted)), repeat(_SEED)
        )
        while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
            bits = np.unpackbits(batch.view(np.uint8), bitorder="little").reshape(
                -1, 64
            )
            row_votes += 2 * bits.sum(axis=0, dtype=np.uint16).astype(np.int64) - len(
                batch
            )
    return pa.array(np.packbits(votes > 0, bitorder="little").view("<i8"))
