"""Test the CLI using the shared test SparkSession. All input files are synthetic."""

import json
import re
import subprocess
import sys
from pathlib import Path

import pytest

from footfall import schemas
from footfall.cli import main
from footfall.equivalent_sql import load_equivalent_sql
from footfall.queries import QUERIES
from footfall.sources.catalog import read_table, table_exists
from footfall.sources.dataset import table_path
from tests.support import (
    assert_matches_sql,
    row_multiset,
    dataset_path,
    make_history_df,
    july,
    table,
    view,
    make_views_df,
    write_file,
)

HISTORY = [("ada@x", 10, july(1), july(4))]
MERGED = [("ada@x", 11, july(1), july(21)), ("cy", 1, july(21), july(21))]


@pytest.fixture
def run(spark, tmp_path, database):
    """Return a CLI runner; ``~`` is a directory with a batch and history, ``db`` the test database."""
    write_file(tmp_path / "batch" / "1.csv", "pages,email", "ada@x,home", "cy,home")
    make_history_df(spark, HISTORY).write.parquet(f"{tmp_path}/history")

    def run(command_line: str, *extra_args: str) -> int:
        args = command_line.replace("db.", f"{database}.").split()
        return main([*(arg.replace("~", str(tmp_path)) for arg in args), *extra_args])

    return run


def test_snapshot_options_override_config_file(spark, run, tmp_path):
    config = {"page_views_path": f"{tmp_path}/batch", "process_date": "1999-01-01"}
    (tmp_path / "job.json").write_text(json.dumps(config))
    run(
        "--register db.history ~/history snapshot --config ~/job.json"
        " --user-pageviews-tab db.history --output-path ~/out --process-date 2020-07-21"
    )
    assert row_multiset(spark.read.parquet(f"{tmp_path}/out")) == row_multiset(MERGED)
    assert run("compare --left ~/out --right ~/out") == 0
    assert run("compare --left ~/out --right ~/history --exclude page_view") == 1


@pytest.mark.parametrize(
    "line",
    [
        "nightly --table db.live --initial-path ~/history",
        "--register db.old ~/history follow --user-pageviews-tab db.old --snapshot-table db.live",
    ],
)
def test_update_commands_are_idempotent(spark, run, database, line):
    for _ in range(2):
        run(f"{line} --root ~/root --page-views-path ~/batch --process-date 2020-07-21")
    assert row_multiset(read_table(spark, f"{database}.live")) == row_multiset(MERGED)


def test_nightly_run_can_be_rolled_back(spark, run, database, capsys):
    table_args = "--table db.live --root ~/root"
    batch_args = "--page-views-path ~/batch --process-date 2020-07-21"
    run(f"nightly {table_args} --initial-path ~/history {batch_args}")
    run(f"versions {table_args}")
    assert re.search(r"\|1 .*/root/data/.*\|2020-07-21", capsys.readouterr().out)
    run(f"roll-back {table_args} --version 0")
    assert row_multiset(read_table(spark, f"{database}.live")) == row_multiset(HISTORY)


@pytest.mark.parametrize(
    "command, query",
    [("catch-up", "daily_catch_up"), ("apply-requests", "restartable_runs")],
)
def test_backfill_commands_merge_stored_views(spark, run, database, command, query):
    data_dir = dataset_path("sf0.001")
    tables = {"--initial-path": "user_pageviews", "--views-path": "page_views"}
    if command == "apply-requests":
        tables["--run-log-path"] = "job_runs"
    path_args = [
        f"{option}={table_path(data_dir, name)}" for option, name in tables.items()
    ]
    run(f"{command} --table db.live --root ~/root", *path_args)
    sql = load_equivalent_sql(QUERIES[query])
    assert_matches_sql(read_table(spark, f"{database}.live"), sql, data_dir)


def test_validate(spark, run, tmp_path, capsys):
    run(
        "validate --page-views-path ~/batch --accepted-path ~/good --quarantine-path ~/bad"
    )
    assert "swapped" in capsys.readouterr().out
    assert spark.read.parquet(f"{tmp_path}/good").collect() == [("ada@x", "home")]


def test_rebuilds_history_from_archive(spark, run, database, tmp_path):
    views = [view("a", on=2), view("a", on=5, batch_id=2), view(None)]
    make_views_df(spark, views).write.parquet(f"{tmp_path}/delivered")
    run("archive --views-path ~/delivered --table db.archive --root ~/archive")
    run("rebuild --views-table db.archive --table db.history --buckets 2")
    assert row_multiset(read_table(spark, f"{database}.history")) == row_multiset(
        [("a", 2, july(2), july(5)), (None, 1, july(1), july(1))]
    )


def test_erase(spark, run, tmp_path):
    changes_df = table(
        spark, [(1, "erase", "ADA@x", None, None)], schemas.ACCOUNT_CHANGES
    )
    changes_df.write.parquet(f"{tmp_path}/changes")
    path_args = "--changes-path ~/changes --output-path ~/new --receipt-path ~/receipt"
    run(f"erase {path_args} --folder history ~/history")
    assert spark.read.parquet(f"{tmp_path}/new/history").isEmpty()
    assert spark.read.parquet(f"{tmp_path}/receipt").collect() == [("ada@x", 1, 1)]


def test_manifest_commands(spark, run, database, tmp_path):
    history_dir = write_file(
        tmp_path / "stored" / "1.csv", "header", "ada@x,10,2020-07-01,2020-07-04"
    )
    manifest = {
        "data": {
            f"{database}.views": {"file": f"{tmp_path}/batch", "schema": "page_views"},
            f"{database}.history": {"file": history_dir, "schema": "user_pageviews"},
        },
        "config": {"process_date": "2020-07-21"},
    }
    (tmp_path / "manifest.json").write_text(json.dumps(manifest))
    run("load --manifest ~/manifest.json --option header false")
    assert read_table(spark, f"{database}.views").count() == 3
    run("unload --manifest ~/manifest.json")
    assert not table_exists(spark, f"{database}.views")
    table_args = (
        "--batch-table db.views --history-table db.history --approved-table db.history"
    )
    assert run(f"check --manifest ~/manifest.json {table_args}") == 1


def test_load_can_be_rerun_from_new_process(spark, tmp_path):
    entry = {"file": f"{tmp_path}/views", "schema": "page_views"}
    (tmp_path / "manifest.json").write_text(json.dumps({"data": {"web.Views": entry}}))
    command = [sys.executable, "-m", "footfall", "--conf", "spark.master", "local[1]"]
    command += ["--conf", "spark.sql.warehouse.dir", f"{tmp_path}/warehouse"]
    command += [
        "load",
        "--manifest",
        f"{tmp_path}/manifest.json",
        f"--output-path={tmp_path}/report",
    ]
    for email in ("first", "second"):
        write_file(tmp_path / "views" / "1.csv", "header", f"{email},home")
        result = subprocess.run(
            command, cwd=Path(__file__).parents[1], capture_output=True, timeout=600
        )
        assert result.returncode == 0, result.stderr.decode()
    assert b"ends with this process" in result.stderr
    stored_df = spark.read.parquet(f"{tmp_path}/warehouse/web.db/views")
    assert stored_df.collect() == [("second", "home")]
    assert row_multiset(
        spark.read.parquet(f"{tmp_path}/report").select("row_count")
    ) == row_multiset([(1,), (1,)])


def test_compare_writes_all_differences(spark, run, tmp_path):
    spark.range(500).write.parquet(f"{tmp_path}/left")
    spark.range(200).write.parquet(f"{tmp_path}/right")
    assert run("compare --left ~/left --right ~/right --output-path ~/differences") == 1
    assert spark.read.parquet(f"{tmp_path}/differences").count() == 300


def test_repair_and_fixture_export(spark, run, database, tmp_path):
    make_views_df(spark, [view("ada@x", on=21), view("cy", on=21)]).write.parquet(
        f"{tmp_path}/views"
    )
    common_args = "--views-path ~/views --table db.live --root ~/root"
    run(f"catch-up {common_args} --initial-path ~/history")
    run(f"repair {common_args} --version 0")
    assert row_multiset(read_table(spark, f"{database}.live")) == row_multiset(MERGED)

    # The secret is a dummy test value.
    write_file(tmp_path / "secret", "made-up")
    export_args = (
        "--views-path ~/views --user-pageviews-tab db.live --output-path ~/fixtures"
    )
    run(
        f"export-fixtures {export_args} --process-date 2020-07-22 --secret-path ~/secret"
    )
    table_args = "--batch-table views --history-table history --approved-table expected"
    assert run(f"check --manifest ~/fixtures/manifest.json {table_args}") == 0


def test_queries_run_by_name(spark, run, tmp_path):
    run("query top_users --output-path ~/top --data-dir", dataset_path("sf0.001"))
    assert spark.read.parquet(f"{tmp_path}/top").count() == 100
