"""Tests for source mixing by Poisson replication, checked against the expected distribution."""

import itertools
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from footfall.llm.mixing import mix_sources, poisson_quantile
from tests.support import settings, table

SCHEMA = "doc_id long, text string, source string"


def make_corpus_df(spark, source_sizes: dict):
    sources = [source for source, size in source_sizes.items() for _ in range(size)]
    return table(
        spark, [(n, f"{n:05d}", source) for n, source in enumerate(sources)], SCHEMA
    )


def test_poisson_quantile_inverts_cdf(spark):
    def expected_quantile(probability: float, mean: float) -> int:
        pmf = (
            math.exp(k * math.log(mean) - mean - math.lgamma(k + 1))
            for k in itertools.count()
        )
        return next(
            k for k, cdf in enumerate(itertools.accumulate(pmf)) if cdf > probability
        )

    cases = list(
        itertools.product(
            [0.0, 0.01, 0.3, 0.5, 0.9, 0.999999], [1e-9, 0.4, 1.0, 7.5, 32.0]
        )
    )
    cases_df = table(spark, cases, "chance double, mean double")
    actual_rows = cases_df.select(
        poisson_quantile(col("chance"), col("mean"))
    ).collect()
    assert [count for (count,) in actual_rows] == list(
        itertools.starmap(expected_quantile, cases)
    )


def test_source_shares_match_weights_with_poisson_copy_counts(spark):
    docs_df = make_corpus_df(
        spark, {"hot": 8000, "small": 1000, None: 990, "tiny": 5, "unwanted": 5}
    )
    weights = {"hot": 2, "small": 4, None: 1, "tiny": 3, "absent": 5}
    mixed_rows = mix_sources(docs_df, weights, epochs=2).collect()
    expected = {"hot": 4000, "small": 8000, None: 2000, "tiny": 6000}
    assert Counter(row.source for row in mixed_rows) == pytest.approx(
        expected, rel=0.07
    )
    assert {row.source: row.repetition_rate for row in mixed_rows} == pytest.approx(
        {"hot": 0.5, "small": 8, None: 2000 / 990, "tiny": 1200}
    )
    assert {row.target_share for row in mixed_rows} == {0.1, 0.2, 0.3, 0.4}
    copy_counts = np.bincount([row.doc_id for row in mixed_rows])
    assert copy_counts[8000:9000].var() == pytest.approx(8, rel=0.15)
    assert np.mean(copy_counts[:8000] == 0) == pytest.approx(math.exp(-0.5), abs=0.02)
    assert len({(row.doc_id, row.copy_no) for row in mixed_rows}) == len(mixed_rows)


def test_row_order_is_shuffled_and_independent_of_partitioning(spark):
    docs_df = make_corpus_df(spark, {"large": 1600, "small": 100})
    mixed_rows = mix_sources(docs_df, temperature=2).collect()
    with settings(spark, {"spark.sql.shuffle.partitions": 3}):
        repartitioned_rows = mix_sources(
            docs_df.repartition(5), temperature=2
        ).collect()
    assert repartitioned_rows == mixed_rows
    assert mix_sources(docs_df, temperature=2, seed=1).collect() != mixed_rows
    assert np.mean([row.source == "small" for row in mixed_rows]) == pytest.approx(
        0.2, abs=0.04
    )
    assert (
        abs(
            np.corrcoef([row.doc_id for row in mixed_rows], range(len(mixed_rows)))[
                0, 1
            ]
        )
        < 0.1
    )
    assert sorted(mixed_rows, key=lambda row: row.shuffle_key) == mixed_rows


def test_handles_duplicate_rows_nulls_and_column_name_collisions(spark):
    rows = [
        *[(None, "same", "a")] * 3000,
        *((n, None, "a") for n in range(500)),
        (1, "", "hollow"),
    ]
    colliding_columns = {name: lit(name) for name in ("rate", "row", "copy_no")}
    mixed_df = mix_sources(table(spark, rows, SCHEMA).withColumns(colliding_columns))
    added_columns = ["target_share", "repetition_rate", "copy_no", "shuffle_key"]
    assert mixed_df.columns[3:] == ["rate", "row", *added_columns]
    mixed_rows = mixed_df.collect()
    assert Counter(row.text for row in mixed_rows) == pytest.approx(
        {"same": 3000, None: 500}, rel=0.15
    )
    assert len({row.shuffle_key for row in mixed_rows}) == len(mixed_rows)


def test_rejects_negative_weight(spark):
    with pytest.raises(ValueError, match="negative"):
        mix_sources(make_corpus_df(spark, {"a": 1}), {"a": -1})
