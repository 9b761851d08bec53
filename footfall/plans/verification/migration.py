"""Validate migrated tables against their originals, from table-level checks to cell-level diffs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from footfall.functions.dates import month_start
from footfall.operators.compare import (
    diff_cells,
    diff_floats,
    diff_tables,
    run_equality_checks,
    count_unmatched_by_key,
)
from footfall.operators.fingerprint import compare_fingerprints
from footfall.operators.ordering import number_rows
from footfall.operators.profile import compare_profiles
from footfall.plans.verification.recopy import (
    MONTH_COLUMN,
    read_by_month,
    sync_changed_months,
    write_by_month,
)
from footfall.sources.dataset import load
from footfall.workspace import new_folder

# The migration adds this timestamp to each row it copies.
_COPY_TIMESTAMP_COLUMN = "copied_at"

# Columns excluded from each check. Names missing from both tables are ignored.
_EXCLUDED_COLUMNS_BY_CHECK = {
    "all_columns": [],
    "no_stamp": [_COPY_TIMESTAMP_COLUMN],
    "no_activity": [_COPY_TIMESTAMP_COLUMN, "last_active"],
    "keys_only": [
        _COPY_TIMESTAMP_COLUMN,
        "page_view",
        "created_date",
        "last_active",
        "no_such_column",
    ],
}


def canonical_sort(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number the history rows in a deterministic order for reproducible exports."""
    return number_rows(load(spark, data_dir, "user_pageviews"), "row_no")


def tables_equal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether the history equals itself and its copy, excluding progressively more columns."""
    history, copy = _load_original_and_copy(spark, data_dir, "user_pageviews")
    self_check = run_equality_checks(
        history, history, {"itself": []}, expect_equal=True
    )
    return self_check.unionByName(
        run_equality_checks(history, copy, _EXCLUDED_COLUMNS_BY_CHECK)
    )


def column_profile_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare row, null and distinct counts per column between the history and its copy."""
    return compare_profiles(
        *_load_original_and_copy(spark, data_dir, "user_pageviews"),
        exclude=_COPY_TIMESTAMP_COLUMN,
    )


def table_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare history and copy fingerprints by creation month to find the months to recopy."""
    history, copy = _load_original_and_copy(spark, data_dir, "user_pageviews")
    return compare_fingerprints(
        history,
        copy,
        "created_month",
        month_start("created_date"),
        _COPY_TIMESTAMP_COLUMN,
    )


def fingerprint_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Partition the history copy by month, repair mismatched months and flag them ``recopied``."""
    history, copy = _load_original_and_copy(spark, data_dir, "user_pageviews")
    path = new_folder(spark, "monthly_copy")
    write_by_month(copy.drop(_COPY_TIMESTAMP_COLUMN), path, "created_date")
    synced_months = sync_changed_months(history, path, "created_date")
    repaired = read_by_month(spark, path, history.schema)
    return repaired.withColumn("recopied", col(MONTH_COLUMN).isin(synced_months)).drop(
        MONTH_COLUMN
    )


def table_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rows whose occurrence counts differ between the history and its copy."""
    return diff_tables(
        *_load_original_and_copy(spark, data_dir, "user_pageviews"),
        exclude=_COPY_TIMESTAMP_COLUMN,
    )


def keyed_cell_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the history and its copy by email to find missing users, duplicates and changed cells."""
    history, copy = _load_original_and_copy(spark, data_dir, "user_pageviews")
    return diff_cells(history, copy, "email", exclude=_COPY_TIMESTAMP_COLUMN)


def table_diff_float_tolerance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the scores that differ beyond tolerance between the two user traits tables."""
    return diff_floats(
        *_load_original_and_copy(spark, data_dir, "user_traits"), "email", "score"
    )


def table_diff_nested(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the users whose tags, settings or device differ between the two user traits tables."""
    traits, copy = _load_original_and_copy(spark, data_dir, "user_traits")
    return count_unmatched_by_key(traits, copy, "email", exclude="score")


def _load_original_and_copy(
    spark: SparkSession, data_dir: str, table: str
) -> tuple[DataFrame, DataFrame]:
    return load(spark, data_dir, table), load(spark, data_dir, f"{table}_copy")
