"""Tests for the persisted output of the repair, rebuild and erasure jobs."""

import datetime

import pytest

from footfall import schemas
from footfall.plans.history.erasure import erase_users
from footfall.plans.history.rebuild import rebuild_history, running_totals, totals_as_of
from footfall.plans.history.repair import consolidate_history
from footfall.sources.catalog import read_table
from footfall.sources.files import OverlapError
from tests.support import (
    row_multiset,
    make_history_df,
    july,
    table,
    view,
    make_views_df,
)


def test_consolidation_deduplicates_history_and_is_idempotent(spark, tmp_path):
    duplicate_row = (" Ada ", 2, july(3), july(4))
    missing_email_rows = [(" ", 1, None, None), (None, 4, None, None)]
    history_rows = [
        duplicate_row,
        duplicate_row,
        ("ada", None, july(1), None),
        *missing_email_rows,
    ]
    result_df = consolidate_history(
        make_history_df(spark, history_rows), f"{tmp_path}/once"
    )
    assert row_multiset(result_df) == row_multiset(
        [("ada", 2, july(1), july(4), 3), (None, 5, None, None, 2)]
    )

    written_df = spark.read.parquet(f"{tmp_path}/once")
    assert written_df.schema == schemas.HISTORY
    rerun_df = consolidate_history(written_df, f"{tmp_path}/twice")
    assert (
        row_multiset(written_df)
        == row_multiset(result_df.drop("source_rows"))
        == row_multiset(rerun_df.drop("source_rows"))
    )
    with pytest.raises(OverlapError):
        consolidate_history(written_df, f"{tmp_path}/once")


def test_erasure_removes_requested_users_from_all_output_tables(spark, tmp_path):
    requests = [
        *(("erase", email) for email in (" ÉVA ", "éva", "ghost", " ")),
        ("rename", "bo"),
    ]
    changes = [
        (n, *request, "cy", datetime.datetime(2020, 7, 1))
        for n, request in enumerate(requests)
    ]
    retained_history = [
        ("bo", 1, None, None),
        ("", 1, None, None),
        (None, 1, None, None),
    ]
    retained_views = [view("Bo "), view("Bo "), view(None)]
    report_df = erase_users(
        table(spark, changes, schemas.ACCOUNT_CHANGES),
        {
            "history": make_history_df(
                spark, [*retained_history, ("Éva", 9, None, None)]
            ),
            "views": make_views_df(
                spark, [*retained_views, view("éva  "), view("éva  ")]
            ),
        },
        str(tmp_path),
    )
    assert row_multiset(report_df) == row_multiset(
        [("éva", 2, 1, 2), ("ghost", 1, 0, 0)]
    )
    assert {path.name for path in tmp_path.iterdir()} == {"history", "views"}
    assert row_multiset(spark.read.parquet(f"{tmp_path}/history")) == row_multiset(
        retained_history
    )
    assert row_multiset(spark.read.parquet(f"{tmp_path}/views")) == row_multiset(
        retained_views
    )


def test_rebuild_overwrites_entire_table(spark, database):
    rebuild_history(make_views_df(spark, [view("gone")]), f"{database}.history")
    rebuild_history(
        make_views_df(spark, [view("a", on=5), view("a", on=2)]), f"{database}.history"
    )
    assert read_table(spark, f"{database}.history").collect() == [
        ("a", 2, july(2), july(5))
    ]


def test_running_totals_support_point_in_time_lookup(spark):
    views_df = make_views_df(
        spark, [view("a", on=2), view("a", on=2), view("a", on=5), view("b", on=5)]
    )
    versions_df = running_totals(
        make_history_df(spark, [("a", 10, None, None)]), views_df
    )
    totals = {
        day: dict(totals_as_of(versions_df, july(day)).collect())
        for day in (1, 2, 4, 5)
    }
    assert totals == {1: {"a": 10}, 2: {"a": 12}, 4: {"a": 12}, 5: {"a": 13, "b": 1}}
