import math
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from footfall.operators.compare import (
    SchemaMismatch,
    assert_tables_equal,
    diff_cells,
    diff_floats,
    diff_tables,
    run_equality_checks,
)
from footfall.operators.fingerprint import fingerprint
from footfall.plans.verification.migration import table_fingerprints
from tests.awkward_data import generate_edge_case_tables, write_dataset
from tests.support import row_multiset, final_plan, table

FLAT_SCHEMA = "name string, size long"
ROWS = [("a", 1), ("a", 1), (None, None), ("", 0)]
NESTED_SCHEMA = "id int, items array<string>, labels map<string,array<int>>, part struct<x:int,y:int>"


def test_equality_ignores_row_order_and_nullability(spark):
    assert_tables_equal(
        table(spark, ROWS, FLAT_SCHEMA), table(spark, ROWS[::-1], FLAT_SCHEMA)
    )
    assert_tables_equal(spark.range(1), table(spark, [(0,)], "id long"))


def test_diff_counts_duplicates_and_distinguishes_null_from_zero_and_empty(spark):
    left = table(spark, ROWS, FLAT_SCHEMA)
    right = table(spark, [("a", 1), ("", 0), ("", 0)], FLAT_SCHEMA)
    differences = [("a", 1, 2, 1), (None, None, 1, 0), ("", 0, 1, 2)]
    assert row_multiset(diff_tables(left, right)) == row_multiset(differences)
    assert row_multiset(diff_tables(right, left)) == row_multiset(
        (*row[:2], row[3], row[2]) for row in differences
    )
    with pytest.raises(AssertionError, match="left_rows=2"):
        assert_tables_equal(left, right)


@pytest.mark.parametrize("exclude", ["size", ["size"], ("size", "no_such_column")])
def test_excluded_columns_are_not_compared(spark, exclude):
    df = table(spark, ROWS, FLAT_SCHEMA)
    assert_tables_equal(df, df.withColumn("size", lit("other")), exclude)


@pytest.mark.parametrize(
    "other", ["size long, name string", "name string, size int", "name string"]
)
def test_schema_mismatch_fails_comparison(spark, other):
    left = table(spark, [], FLAT_SCHEMA)
    right = table(spark, [], other)
    with pytest.raises(SchemaMismatch):
        diff_tables(left, right)
    with pytest.raises(AssertionError):
        assert_tables_equal(left, right)
    assert row_multiset(
        run_equality_checks(left, right, {"all": None, "names": "size"})
    ) == row_multiset([("all", False, None, None, False), ("names", True, 0, 0, True)])


def test_expect_equal_optimization_reports_all_differences(spark):
    left = spark.range(50_000).select((col("id") % 20_000).alias("number"))
    right = left.filter("number <> 7").union(
        table(spark, [(9,), (9,), (None,)], "number long")
    )
    assert row_multiset(diff_tables(left, right, expect_equal=True)) == row_multiset(
        [(7, 3, 0), (9, 3, 5), (None, 0, 1)]
    )
    assert final_plan(diff_tables(left, left, expect_equal=True)).startswith(
        "EmptyRelation"
    )


def test_diff_cells_supports_nested_types(spark):
    left = [(1, ["a"], {"x": [1], "y": None}, (1, 2)), (2, None, {"x": None}, None)]
    right = [(1, ["b"], {"y": None, "x": [1]}, (1, 2)), (2, None, {}, (None, None))]
    diff_df = diff_cells(
        table(spark, left, NESTED_SCHEMA), table(spark, right, NESTED_SCHEMA), "id"
    )
    assert row_multiset(diff_df.select("id", "finding")) == row_multiset(
        [(1, "items"), (2, "labels"), (2, "part")]
    )


def test_diff_floats_uses_same_row_pairing_for_all_columns(spark):
    schema = "name string, x double, y double"
    left = table(
        spark, [("a", 1.0, 5.0), ("a", 2.0, math.nan), ("b", 1.0, 1.0)], schema
    )
    right = table(spark, [("a", 2.0000001, None), ("a", 1.0, 5.1)], schema)
    assert row_multiset(diff_floats(left, right, "name", ["x", "y"])) == row_multiset(
        [
            ("a", 1, "changed", 1.0, 1.0, 5.0, 5.1),
            ("b", 1, "left_only", 1.0, None, 1.0, None),
        ]
    )


def test_equality_tolerates_floating_point_error(spark):
    def make_scores_df(*values: float | None):
        rows = [({"a": 1, "b": index % 2}, value) for index, value in enumerate(values)]
        return table(spark, rows, "labels map<string,int>, score double")

    assert_tables_equal(
        make_scores_df(0.1 + 0.2, math.nan, 5.0), make_scores_df(5.0, None, 0.3)
    )
    assert_tables_equal(
        make_scores_df(1.0, 2.0), make_scores_df(2.0, 1.000001), exclude="labels"
    )
    for other_df in (
        make_scores_df(2.0, 1.0),
        make_scores_df(1.0, 2.001),
        make_scores_df(1.0),
    ):
        with pytest.raises(AssertionError, match="differ"):
            assert_tables_equal(make_scores_df(1.0, 2.0), other_df)


def digests(spark, datasets: list[list[tuple]], schema: str) -> list[str]:
    dfs = [table(spark, rows, schema) for rows in datasets]
    return [fingerprint(df, "all", lit("all")).first().digest for df in dfs]


def test_digests_distinguish_similar_tables(spark):
    row = ("a", "b")
    datasets = [
        [row],
        [row] * 3,
        [("ab", "")],
        [("ab", None)],
        [(None, "ab")],
        [row, ("c", "d")],
        [("a", "d"), ("c", "b")],
        [row, ("c", "d"), ("c", "d")],
    ]
    assert len(set(digests(spark, datasets, "one string, other string"))) == len(
        datasets
    )


def test_digests_distinguish_nested_values_and_ignore_map_order(spark):
    distinct_rows = [
        (1, None, None, None),
        (1, [], None, None),
        (1, [None, "a"], None, None),
        (1, ["a", None], None, None),
        (1, None, {"x": None}, None),
        (1, None, None, (None, 1)),
        (1, None, None, (1, None)),
        (1, None, {"x": [1], "y": []}, None),
    ]
    reordered = (1, None, {"y": [], "x": [1]}, None)
    *row_digests, reordered_digest = digests(
        spark, [[row] for row in [*distinct_rows, reordered]], NESTED_SCHEMA
    )
    assert len(set(row_digests)) == len(distinct_rows)
    assert reordered_digest == row_digests[-1]


def test_monthly_fingerprints_match_iff_rows_match(spark, tmp_path):
    original = generate_edge_case_tables()["user_pageviews"]
    null_date_row = next(row for row in original if row[2] is None)
    copy = [row for row in original[::-1] if not row[2] or row[2].year != 1970] + [
        null_date_row
    ] * 2
    tables = {
        "user_pageviews": original,
        "user_pageviews_copy": [(*row, None) for row in copy],
    }

    left = defaultdict(Counter)
    right = defaultdict(Counter)
    for rows_by_month, rows in ((left, original), (right, copy)):
        for row in rows:
            rows_by_month[row[2] and row[2].replace(day=1)][row] += 1
    results = table_fingerprints(spark, write_dataset(tmp_path, tables)).collect()
    assert Counter(row.created_month for row in results) == Counter(
        left.keys() | right.keys()
    )
    for month, left_rows, right_rows, left_digest, right_digest, is_equal in results:
        assert (left_rows, right_rows) == (left[month].total(), right[month].total())
        assert (
            is_equal == (left[month] == right[month]) == (left_digest == right_digest)
        )
        assert (right_digest is None) == (right_rows == 0)
