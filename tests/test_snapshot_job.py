import logging
from pathlib import Path

import pytest

from footfall.functions.dates import today
from footfall.plans.history.snapshot_job import run_snapshot_job, run_snapshot_job_today
from footfall.sources.catalog import read_table, register_external_table
from footfall.sources.files import OverlapError, write_snapshot
from tests import brute_force
from tests.support import row_multiset, make_history_df, july, write_file

HISTORY = [("ada", 10, july(1), july(4)), ("bo", 100, july(2), july(2))]
EMAILS = ["ada", "ada", "cy"]


@pytest.fixture
def config(spark, database, tmp_path):
    write_snapshot(make_history_df(spark, HISTORY), f"{tmp_path}/history")
    register_external_table(spark, f"{database}.history", f"{tmp_path}/history")
    lines = ["email,pages", *(f"{email},home" for email in EMAILS)]
    return {
        "page_views_path": write_file(tmp_path / "batch" / "1.csv", *lines),
        "user_pageviews_tab": f"{database}.history",
        "output_path": f"{tmp_path}/snapshot",
    }


def test_rerun_overwrites_partial_output_and_preserves_inputs(spark, config, caplog):
    write_file(Path(config["output_path"], "part-half.parquet"), "cut off")
    with caplog.at_level(logging.INFO, "footfall"):
        for _ in range(2):
            run_snapshot_job(spark, config, process_date="2020-07-21")
            assert row_multiset(
                spark.read.parquet(config["output_path"])
            ) == row_multiset(
                [
                    ("ada", 12, july(1), july(21)),
                    HISTORY[1],
                    ("cy", 1, july(21), july(21)),
                ]
            )
    assert [message.split()[0] for message in caplog.messages] == [
        "starting",
        "completed",
    ] * 2
    assert row_multiset(
        read_table(spark, config["user_pageviews_tab"])
    ) == row_multiset(HISTORY)
    assert [path.name for path in Path(config["page_views_path"]).iterdir()] == [
        "1.csv"
    ]


def test_arguments_override_config(spark, config, tmp_path):
    config_with_date = config | {"process_date": "1999-01-01"}
    run_snapshot_job(
        spark, config_with_date, output_path=f"{tmp_path}/other", process_date=july(9)
    )
    assert row_multiset(spark.read.parquet(f"{tmp_path}/other")) == row_multiset(
        brute_force.merge(HISTORY, EMAILS, july(9))
    )
    assert not Path(config["output_path"]).exists()


@pytest.mark.parametrize("date", [None, "yesterday"])
def test_rejects_invalid_process_date_before_writing(spark, config, date):
    with pytest.raises(ValueError, match="process_date"):
        run_snapshot_job(spark, config, process_date=date)
    assert not Path(config["output_path"]).exists()


@pytest.mark.parametrize("target", ["history", "batch", "history/new", "batch/new", ""])
def test_rejects_output_path_overlapping_an_input(spark, config, tmp_path, target):
    with pytest.raises(OverlapError):
        run_snapshot_job(
            spark, config, output_path=f"{tmp_path}/{target}", process_date=july(9)
        )
    assert row_multiset(
        read_table(spark, config["user_pageviews_tab"])
    ) == row_multiset(HISTORY)


def test_run_snapshot_job_today_uses_current_date(spark, config):
    start_date = today(spark)
    snapshot = run_snapshot_job_today(spark, config | {"process_date": "1999-01-01"})
    assert start_date <= snapshot.process_date <= today(spark)
    assert row_multiset(snapshot.rows) == row_multiset(
        brute_force.merge(HISTORY, EMAILS, snapshot.process_date)
    )
