from pathlib import Path

import pytest
from pyspark.sql.functions import lit, raise_error

from footfall import schemas
from footfall.sources.catalog import (
    drop_table,
    overwrite_external_table,
    read_table,
    register_external_table,
    save_table,
    table_exists,
    table_location,
)
from footfall.sources.files import OverlapError, read_snapshot, write_snapshot
from tests.support import row_multiset, make_history_df, july

FIRST_ROWS = [
    ("a", 1, july(1), july(2)),
    ("a", 1, july(1), july(2)),
    (None, None, None, None),
]
SECOND_ROWS = [("", -1, None, july(3))]


def test_external_table_reflects_data_at_its_location(spark, database, tmp_path):
    table_name = f"{database}.history"
    location = str(tmp_path / "it's here")
    write_snapshot(make_history_df(spark, FIRST_ROWS), location)
    register_external_table(spark, table_name, location)
    register_external_table(spark, table_name, location)
    assert row_multiset(read_table(spark, table_name)) == row_multiset(FIRST_ROWS)

    result_df = overwrite_external_table(
        make_history_df(spark, SECOND_ROWS).withColumn("x", lit(1)), table_name
    )
    assert result_df.schema == schemas.HISTORY
    assert row_multiset(result_df) == row_multiset(SECOND_ROWS)

    make_history_df(spark, FIRST_ROWS).write.mode("overwrite").parquet(location)
    assert row_multiset(read_table(spark, table_name)) == row_multiset(FIRST_ROWS)

    drop_table(spark, table_name)
    assert not table_exists(spark, table_name)
    assert row_multiset(read_snapshot(spark, location)) == row_multiset(FIRST_ROWS)


def test_external_table_operations_reject_conflicting_tables(spark, database, tmp_path):
    save_table(make_history_df(spark, FIRST_ROWS), f"{database}.managed")
    register_external_table(spark, f"{database}.batch", str(tmp_path), schemas.BATCH)
    with pytest.raises(ValueError, match="not an external table"):
        register_external_table(spark, f"{database}.managed", str(tmp_path))
    with pytest.raises(ValueError, match="not an external table"):
        overwrite_external_table(
            make_history_df(spark, SECOND_ROWS), f"{database}.managed"
        )
    with pytest.raises(ValueError, match="other columns"):
        register_external_table(spark, f"{database}.batch", str(tmp_path))


def test_save_overwrites_rows_and_schema_of_target_table_only(spark, database):
    save_table(
        make_history_df(spark, FIRST_ROWS).withColumn("note", lit("x")),
        f"{database}.select",
    )
    save_table(make_history_df(spark, FIRST_ROWS), f"{database}.neighbour")
    for _ in range(2):
        saved_df = save_table(make_history_df(spark, SECOND_ROWS), f"{database}.select")
        assert saved_df.schema == schemas.HISTORY
        assert row_multiset(saved_df) == row_multiset(SECOND_ROWS)
    assert row_multiset(read_table(spark, f"{database}.neighbour")) == row_multiset(
        FIRST_ROWS
    )


def test_save_rejects_overwriting_source_table(spark, database):
    saved_df = save_table(make_history_df(spark, FIRST_ROWS), f"{database}.history")
    with pytest.raises(OverlapError):
        save_table(saved_df.distinct(), f"{database}.history")
    assert row_multiset(saved_df) == row_multiset(FIRST_ROWS)


def test_failed_save_preserves_existing_rows_and_can_be_retried(spark, database):
    table_name = f"{database}.history"
    save_table(make_history_df(spark, FIRST_ROWS), table_name)
    failing_df = make_history_df(spark, FIRST_ROWS).withColumn(
        "email", raise_error("lost").cast("string")
    )
    with pytest.raises(Exception, match="lost"):
        save_table(failing_df, table_name)
    assert row_multiset(read_table(spark, table_name)) == row_multiset(FIRST_ROWS)
    assert [entry.name for entry in spark.catalog.listTables(database)] == ["history"]
    Path(
        table_location(spark, table_name).removeprefix("file:"), "part-half.parquet"
    ).write_text("cut")
    assert row_multiset(
        save_table(make_history_df(spark, SECOND_ROWS), table_name)
    ) == row_multiset(SECOND_ROWS)
