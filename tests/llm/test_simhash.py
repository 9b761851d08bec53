"""Test SimHash fingerprints and near-duplicate groups against an all-pairs comparison."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from footfall.llm import popcount_join
from footfall.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    make_documents_df_with_ids,
    generate_prose,
)
from tests.support import row_multiset, settings, table


def generate_clustered_fingerprints(
    count: int, mutable_bits: list[int], seed: int
) -> list[int]:
    """Generate distinct fingerprints, most by flipping 1-6 mutable bits of an earlier one."""
    rng, fingerprints = random.Random(seed), [0]
    while len(fingerprints) < count:
        num_flips = rng.randint(1, 6) if rng.random() < 0.7 else len(mutable_bits) // 2
        fingerprints.append(
            rng.choice(fingerprints)
            ^ sum(1 << bit for bit in rng.sample(mutable_bits, num_flips))
        )
    return list(dict.fromkeys(fingerprints))


def test_popcount_manhattan_distance_is_lower_bound_on_hamming_distance():
    left, right = np.random.default_rng(0).integers(0, 2**64, (2, 1000), np.uint64)
    counts = [
        np.bitwise_count(x[:, None] >> np.arange(0, 64, 2, "u8") & 3)
        for x in (left, right)
    ]
    manhattan = np.abs(counts[0].astype(int) - counts[1]).sum(axis=1)
    packed = popcount_join.embed(left) ^ popcount_join.embed(right)
    assert (np.bitwise_count(packed) == manhattan).all()
    assert (manhattan <= np.bitwise_count(left ^ right)).all()


# Varying only the bits outside the first grid puts all points in a single cell of that grid.
SKEW_INDUCING_BITS = [bit for bit in range(64) if bit // 2 % 6 >= 2]


@pytest.mark.parametrize(
    "count, free_bits, distance, cell_points, usual_points",
    [
        (3000, range(64), 4, 2**18, 2**14),
        (1000, range(64), 4, 2**18, 0),
        (3000, SKEW_INDUCING_BITS, 4, 2**18, 2**14),
        (3000, SKEW_INDUCING_BITS[:22], 2, 2**18, 2**14),
        (1000, SKEW_INDUCING_BITS, 4, 100, 2**14),
        (500, range(64), 1, 2**18, 2**14),
        (500, range(64), 6, 2**18, 2**14),
    ],
)
def test_spanning_edges_match_all_pairs_connected_components(
    spark, monkeypatch, count, free_bits, distance, cell_points, usual_points
):
    monkeypatch.setattr(popcount_join, "_USUAL_CELL_POINTS", usual_points)
    fingerprints = generate_clustered_fingerprints(count, list(free_bits), seed=count)
    signed = np.array(fingerprints, np.uint64).view(np.int64).tolist()
    fingerprints_df = table(spark, zip(signed), "fingerprint long")
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 777}):
        edges = popcount_join.find_spanning_edges(
            fingerprints_df, distance, cell_points
        ).collect()

    node_index = {value: n for n, value in enumerate(signed)}
    components = np.arange(len(fingerprints))
    for src, dst in set(edges):
        low, high = sorted(components[[node_index[src], node_index[dst]]])
        components[components == high] = low
    assert components.tolist() == brute_force.hamming_groups(fingerprints, distance)


def test_dense_cluster_yields_spanning_edges_instead_of_all_pairs(spark):
    cluster_df = spark.range(1024).toDF("fingerprint")
    assert 1023 <= popcount_join.find_spanning_edges(cluster_df, 4).count() < 15 * 1024


def test_edge_case_and_near_duplicate_groups_match_brute_force(spark):
    long_text = generate_prose(40_000, 0)
    near_duplicates = [
        f"{generate_prose(600, 1)} {generate_prose(extra, extra)}"
        for extra in range(0, 60, 4)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        "Two Words",
        "two  words",
        "TWO wörds",
        "two WÖRDS",
        long_text,
        f"{long_text} x",
        *near_duplicates,
    ]
    groups_df = near_duplicate_groups(
        make_documents_df(spark, texts).withColumn("fingerprint", lit("x"))
    )
    expected = list(map(brute_force.simhash, texts))
    assert [
        value % 2**64 for value in collect_by_doc_id(groups_df, "fingerprint")
    ] == expected
    assert collect_by_doc_id(groups_df, "component_id") == brute_force.hamming_groups(
        expected, 4
    )


def test_deduplication_keeps_exactly_one_row_per_group(spark):
    a, b, c, d, e = (generate_prose(2000, seed) for seed in range(5))
    near_duplicates = [(None, a), (7, a), (3, f"{a} more"), *[(9, a)] * 50]
    exact_duplicates = [(1, b), (1, b), (2, b), (None, c), (None, c)]
    key_collisions = [(3, d), (7, e), (5, None), (6, "")]
    docs_df = make_documents_df_with_ids(
        spark, near_duplicates + exact_duplicates + key_collisions
    )
    colliding_columns = {name: lit(name) for name in ("key", "row", "leads", "count")}
    deduplicated_df = drop_near_duplicates(docs_df.withColumns(colliding_columns))
    expected = [(3, f"{a} more"), (1, b), (None, c), (3, d), (7, e), (5, None)]
    assert row_multiset(deduplicated_df) == row_multiset(
        (*row, *colliding_columns) for row in expected
    )
    component_ids_df = (
        near_duplicate_groups(docs_df)
        .filter(col("doc_id").isNull())
        .select("component_id")
    )
    assert row_multiset(component_ids_df) == row_multiset([(3,), (None,), (None,)])
