"""Scalable comparison of two DataFrames.

Throughout this module, row order is ignored, duplicates count, equality is null-safe and strings
must match exactly. Arrays compare in order, maps regardless of order, and structs field by field.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    bool_or,
    broadcast,
    col,
    count_if,
    first,
    inline,
    lit,
    pmod,
    struct,
    to_json,
    when,
)
from pyspark.sql.types import StructField

from footfall.functions.columns import ColumnNames, all_of, to_column_names, column
from footfall.functions.digests import digest, row_hash
from footfall.functions.numbers import is_close, nan_as_null, total
from footfall.operators.joins import union_all
from footfall.operators.ordering import number_rows_within
from footfall.operators.skew import repartition_unless_skewed

# Two floats match if they differ by no more than the larger of these tolerances.
RELATIVE_TOLERANCE = 1e-5
ABSOLUTE_TOLERANCE = 1e-8

_MAX_DIFF_EXAMPLES = 10
_NUM_HASH_BUCKETS = 4096


class SchemaMismatch(ValueError):
    """Raised when the DataFrames being compared differ in column names, order or types."""


def exclude_columns(df: DataFrame, names: ColumnNames) -> DataFrame:
    """Drop the named columns, ignoring any that do not exist."""
    return df.drop(*to_column_names(names))


def same_schema(left: DataFrame, right: DataFrame) -> bool:
    """Return whether column names, order and types match, ignoring nullability at any depth."""
    return left.dtypes == right.dtypes


def prepare_for_comparison(
    left: DataFrame, right: DataFrame, exclude: ColumnNames = None
) -> tuple[DataFrame, DataFrame]:
    """Drop excluded columns from both sides, then raise ``SchemaMismatch`` if schemas differ."""
    left = exclude_columns(left, exclude)
    right = exclude_columns(right, exclude)
    if not same_schema(left, right):
        raise SchemaMismatch(
            f"left has the columns {left.dtypes}, but right has {right.dtypes}"
        )
    return left, right


def diff_tables(
    left: DataFrame,
    right: DataFrame,
    exclude: ColumnNames = None,
    *,
    expect_equal: bool = False,
) -> DataFrame:
    """Return each distinct row whose count differs between the two sides, with both counts.

    The counts are ``left_rows`` and ``right_rows``. This takes one shuffle, with duplicates
    aggregated map-side. With ``expect_equal``, an initial scan compares the digests of a few
    thousand hash buckets and only the differing buckets are shuffled (none for equal tables).
    """
    unioned = _union_sides(*prepare_for_comparison(left, right, exclude))
    counts = _count_rows_per_side(
        _filter_differing_buckets(unioned) if expect_equal else unioned
    )
    return counts.filter(col("left_rows") != col("right_rows"))


def assert_tables_equal(
    left: DataFrame,
    right: DataFrame,
    exclude: ColumnNames = None,
    rel_tol: float = RELATIVE_TOLERANCE,
    abs_tol: float = ABSOLUTE_TOLERANCE,
) -> None:
    """Raise ``AssertionError`` with a few example rows if the tables differ.

    Float columns only need to match within the tolerances, as in :func:`diff_floats`.
    """
    try:
        left, right = prepare_for_comparison(left, right, exclude)
    except SchemaMismatch as exc:
        raise AssertionError(str(exc)) from None
    float_cols = [
        name for name, data_type in left.dtypes if data_type in ("float", "double")
    ]
    if float_cols:
        key_cols = [
            _sort_key(field) for field in left.schema if field.name not in float_cols
        ]
        projection = [
            struct(*key_cols or [lit(0)]).alias("_others"),
            *map(column, float_cols),
        ]
        sides = (left.select(*projection), right.select(*projection))
        diff_df = diff_floats(*sides, "_others", float_cols, rel_tol, abs_tol)
    else:
        diff_df = diff_tables(left, right, expect_equal=True)
    if examples := diff_df.take(_MAX_DIFF_EXAMPLES):
        raise AssertionError(
            "the tables differ, for example in\n" + "\n".join(map(str, examples))
        )


def run_equality_checks(
    left: DataFrame,
    right: DataFrame,
    checks: Mapping[str, ColumnNames],
    *,
    expect_equal: bool = False,
) -> DataFrame:
    """Return one result row per check. ``checks`` maps check names to the columns to exclude.

    The output columns are ``check_name``, ``same_schema``, ``left_only`` and ``right_only``
    (unmatched row counts; null if the schemas differ) and ``is_equal``. The tables are shuffled
    once for all checks: rows that match on a set of columns also match on any subset, so each
    check only re-aggregates the differences. See :func:`diff_tables` for ``expect_equal``.
    """
    checks = {name: to_column_names(exclude) for name, exclude in checks.items()}
    comparable = {
        name: set(exclude)
        for name, exclude in checks.items()
        if same_schema(exclude_columns(left, exclude), exclude_columns(right, exclude))
    }
    results = []
    if comparable:
        always_excluded = set.intersection(*comparable.values())
        diff_df = diff_tables(left, right, always_excluded, expect_equal=expect_equal)
    for name, exclude in checks.items():
        if name in comparable:
            counts = _count_unmatched(diff_df, exclude_columns(left, exclude).columns)
        else:
            counts = left.sparkSession.sql(
                "SELECT bigint(NULL) left_only, bigint(NULL) right_only"
            )
        results.append(
            counts.select(
                lit(name).alias("check_name"),
                lit(name in comparable).alias("same_schema"),
                "*",
            )
        )
    is_equal = (col("left_only") + col("right_only")).eqNullSafe(0)
    return union_all(results).withColumn("is_equal", is_equal)


def count_unmatched_by_key(
    left: DataFrame, right: DataFrame, keys: ColumnNames, exclude: ColumnNames = None
) -> DataFrame:
    """Count unmatched rows as ``left_only`` and ``right_only`` for each key with differences."""
    by_key = diff_tables(left, right, exclude).groupBy(
        *map(column, to_column_names(keys))
    )
    return by_key.agg(*_unmatched_totals(col("left_rows") - col("right_rows")))


def diff_cells(
    left: DataFrame, right: DataFrame, keys: ColumnNames, exclude: ColumnNames = None
) -> DataFrame:
    """Return the cell-level differences for each key, using null-safe key matching.

    ``finding`` is ``left_only``, ``right_only``, ``repeated_key`` or, for a key with one row on
    each side, the name of a column that differs. In that case ``left_value`` and ``right_value``
    hold its values as strings. ``left_rows`` and ``right_rows`` are the key's row counts.
    """
    left, right = prepare_for_comparison(left, right, exclude)
    keys = to_column_names(keys)
    value_cols = [name for name in left.columns if name not in keys]
    left_rows = col("left_rows")
    right_rows = col("right_rows")

    # Values are only compared when each side has a single row, so first() is deterministic there.
    first_values = [
        first(when(row_count > 0, column(name)), ignorenulls=True).alias(
            f"_{side}_{index}"
        )
        for side, row_count in (("left", left_rows), ("right", right_rows))
        for index, name in enumerate(value_cols)
    ]
    differing_keys = (
        _count_rows_per_side(repartition_unless_skewed(_union_sides(left, right), keys))
        .groupBy(*map(column, keys))
        .agg(
            bool_or(left_rows != right_rows).alias("_differs"),
            F.sum(left_rows).alias("left_rows"),
            F.sum(right_rows).alias("right_rows"),
            *first_values,
        )
        .filter("_differs")
    )

    key_finding = (
        when(right_rows == 0, "left_only")
        .when(left_rows == 0, "right_only")
        .when(left_rows + right_rows > 2, "repeated_key")
    )
    findings = [_finding_struct(key_finding, lit(None), lit(None))]
    for index, name in enumerate(value_cols):
        left_val = col(f"_left_{index}")
        right_val = col(f"_right_{index}")
        is_equal = left_val.eqNullSafe(right_val)
        if _contains_map(left.schema[name]):
            # Spark has no map equality. Grouping has sorted the entries, so compare them as JSON.
            is_equal = to_json(left_val).eqNullSafe(to_json(right_val))
        findings.append(
            _finding_struct(
                when(key_finding.isNull() & ~is_equal, name), left_val, right_val
            )
        )
    return differing_keys.select(
        *map(column, keys), inline(array(*findings)), left_rows, right_rows
    ).filter(col("finding").isNotNull())


def diff_floats(
    left: DataFrame,
    right: DataFrame,
    keys: ColumnNames,
    float_cols: ColumnNames,
    rel_tol: float = RELATIVE_TOLERANCE,
    abs_tol: float = ABSOLUTE_TOLERANCE,
) -> DataFrame:
    """Return differences in float columns that exceed the tolerances. NaN is treated as null.

    Approximate equality cannot serve as a grouping key. Instead, each side's rows are numbered per
    key by ascending value, and rows with the same ``pair_no`` are compared. ``finding`` is
    ``changed``, ``left_only`` or ``right_only``, and the values follow as ``left_<name>`` and
    ``right_<name>``.
    """
    keys, float_cols = to_column_names(keys), to_column_names(float_cols)
    projection = [
        *map(column, keys),
        *[nan_as_null(column(name)).alias(name) for name in float_cols],
    ]
    unioned = _union_sides(
        *prepare_for_comparison(left.select(*projection), right.select(*projection))
    )
    is_left = col("_is_left")
    value_aggs = {
        f"{side}_{name}": F.max(when(side_filter, column(name)))
        for name in float_cols
        for side, side_filter in (("left", is_left), ("right", ~is_left))
    }
    pairs = (
        number_rows_within(unioned, "pair_no", keys, float_cols, subgroups="_is_left")
        .groupBy(*map(column, keys), "pair_no")
        .agg(
            bool_and(is_left).alias("_left_only"),
            bool_and(~is_left).alias("_right_only"),
            *[expr.alias(name) for name, expr in value_aggs.items()],
        )
    )
    within_tolerance = all_of(
        is_close(column(f"left_{name}"), column(f"right_{name}"), rel_tol, abs_tol)
        for name in float_cols
    )
    finding = (
        when(col("_left_only"), "left_only")
        .when(col("_right_only"), "right_only")
        .when(~within_tolerance, "changed")
    )
    return pairs.select(
        *map(column, keys),
        "pair_no",
        finding.alias("finding"),
        *map(column, value_aggs),
    ).filter(col("finding").isNotNull())


def _contains_map(field: StructField) -> bool:
    return "map<" in field.dataType.simpleString()


def _sort_key(field: StructField) -> Column:
    """Return the column, or its hash if it contains a map, which Spark cannot sort."""
    return (row_hash([field]) if _contains_map(field) else column(field.name)).alias(
        field.name
    )


def _union_sides(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union both sides, flagging each row's source with ``_is_left``."""
    return left.withColumn("_is_left", lit(True)).unionByName(
        right.withColumn("_is_left", lit(False))
    )


def _filter_differing_buckets(unioned: DataFrame) -> DataFrame:
    """Keep only the rows in hash buckets whose digests differ between the two sides."""
    fields = unioned.drop("_is_left").schema
    bucketed = unioned.withColumn(
        "_slice", pmod(row_hash(fields, seed=-1), lit(_NUM_HASH_BUCKETS))
    )
    digests = bucketed.groupBy("_slice", "_is_left").agg(
        digest(fields).alias("_digest")
    )
    unmatched_digests = (
        digests.groupBy("_slice", "_digest").count().filter(col("count") == 1)
    )
    return bucketed.join(broadcast(unmatched_digests), "_slice", "left_semi").drop(
        "_slice"
    )


def _count_rows_per_side(unioned: DataFrame) -> DataFrame:
    """Count each distinct row's occurrences per side as ``left_rows`` and ``right_rows``."""
    is_left = col("_is_left")
    return unioned.groupBy(*map(column, unioned.drop("_is_left").columns)).agg(
        count_if(is_left).alias("left_rows"), count_if(~is_left).alias("right_rows")
    )


def _count_unmatched(diff_df: DataFrame, names: list[str]) -> DataFrame:
    """Count each side's unmatched rows, comparing only the named columns."""
    count_diff = F.sum(col("left_rows") - col("right_rows")).alias("_surplus")
    return (
        diff_df.groupBy(*map(column, names))
        .agg(count_diff)
        .agg(*_unmatched_totals(col("_surplus")))
    )


def _unmatched_totals(count_diff: Column) -> list[Column]:
    return [
        total(when(count_diff > 0, count_diff)).alias("left_only"),
        total(when(count_diff < 0, -count_diff)).alias("right_only"),
    ]


def _finding_struct(finding: Column, left_value: Column, right_value: Column) -> Column:
    return struct(
        finding.alias("finding"),
        left_value.cast("string").alias("left_value"),
        right_value.cast("string").alias("right_value"),
    )
