"""Idempotency and failure recovery tests for the jobs that publish the history table."""

import datetime
from contextlib import contextmanager
from unittest import mock

import pytest
from pyspark.sql.functions import col, raise_error

from footfall import schemas
from footfall.functions.dates import days_late
from footfall.plans.history.nightly import (
    catch_up,
    merged_days,
    create_scratch_history,
    update_history,
)
from footfall.plans.history.rollback import repair_history
from footfall.plans.history.run_log import (
    apply_requests,
    audit_runs,
    read_ledger,
    replay_runs,
)
from footfall.sources.catalog import drop_table, read_table, register_external_table
from footfall.sources.dataset import load
from footfall.sources.files import OverlapError, read_snapshot, write_snapshot
from footfall.sources.versions import VERSIONS_KEPT, PublishedTable, VersionStore
from tests import brute_force
from tests.support import (
    row_multiset,
    dataset_path,
    final_plan,
    make_history_df,
    july,
    table,
    view,
    make_views_df,
)

HISTORY = [
    ("a", 1, july(-9), july(40)),
    ("a", None, None, None),
    ("idle", None, None, july(-1)),
    (None, 5, july(-9), july(-9)),
]
BATCHES = {1: ["a", "b", None], 2: ["b", "b", "c", None, None], 4: ["a", "c"]}
VIEWS = [
    view(email, on=n, batch_id=n) for n, emails in BATCHES.items() for email in emails
]


def expected_history_after_runs(*runs: tuple[int, datetime.date | None]):
    """Return the expected history after merging each (batch_id, process_date) run in order."""
    rows = brute_force.merge(HISTORY, [], None)
    for batch_id, process_date in runs:
        rows = brute_force.merge(rows, BATCHES.get(batch_id, []), process_date)
    return row_multiset(rows)


def expected_history_after_days(*days: int):
    return expected_history_after_runs(*[(day, july(day)) for day in days])


def make_run_log_df(spark, *runs: tuple[int, int, str | None, int, str | None]):
    """Build a run log from (run_id, batch_id, date_arg, submission hour, status) tuples."""
    rows = [(*run[:3], datetime.datetime(2020, 7, 9, run[3]), run[4]) for run in runs]
    return table(spark, rows, schemas.RUN_LOG)


@contextmanager
def stopped_in(target_class: type, method_name: str):
    with mock.patch.object(target_class, method_name, side_effect=InterruptedError):
        with pytest.raises(InterruptedError):
            yield


@pytest.fixture
def views(spark):
    return make_views_df(spark, VIEWS)


@pytest.fixture
def reopen(spark, database, tmp_path):
    """Return a factory that reopens the history table, simulating a job restart."""
    initial_path = f"{tmp_path}/initial"
    write_snapshot(make_history_df(spark, HISTORY), initial_path)
    return lambda: PublishedTable(
        spark, f"{database}.history", f"{tmp_path}/root 1", initial_path
    )


def test_nightly_runs_are_incremental_and_idempotent(spark, reopen, views, tmp_path):
    for day in (1, 2, 2, 4, 1):
        published_df = update_history(
            reopen(), views.filter(col("batch_id") == day), july(day)
        )
    assert row_multiset(published_df) == expected_history_after_days(1, 2, 4)
    assert spark.catalog.getTable(reopen().name).tableType == "EXTERNAL"
    assert row_multiset(read_snapshot(spark, f"{tmp_path}/initial")) == row_multiset(
        HISTORY
    )


def test_merge_does_not_shuffle_bucketed_history(reopen, views):
    update_history(reopen(), views.filter("batch_id = 1"), july(1), buckets=3)
    history = reopen()
    with mock.patch.object(history, "publish", wraps=history.publish) as publish_spy:
        published_df = update_history(
            history, views.filter("batch_id = 2"), july(2), buckets=3
        )
    assert row_multiset(published_df) == expected_history_after_days(1, 2)
    assert len(published_df.inputFiles()) <= 3
    plan = final_plan(publish_spy.call_args.args[0])
    assert "Exchange" not in plan[: plan.index("Bucketed: true")]


@pytest.mark.parametrize("layouts", [(3, 3, 3), (3, 5, 5), (3, None, 3)])
def test_bucket_count_can_change_between_runs(spark, database, reopen, views, layouts):
    for day, num_buckets in zip(BATCHES, layouts):
        update_history(
            reopen(), views.filter(col("batch_id") == day), july(day), num_buckets
        )
    assert row_multiset(reopen().read()) == expected_history_after_days(1, 2, 4)
    assert [entry.name for entry in spark.catalog.listTables(database)] == ["history"]


def test_history_with_skewed_email_is_not_bucketed(reopen, views, monkeypatch):
    monkeypatch.setattr("footfall.operators.skew.FEW_ROWS", 1)
    published_df = update_history(
        reopen(), views.filter("batch_id = 1"), july(1), buckets=3
    )
    assert row_multiset(published_df) == expected_history_after_days(1)
    assert reopen().versions.notes["buckets"] is None


@pytest.mark.parametrize("stop", [(VersionStore, "commit"), (PublishedTable, "_show")])
def test_interrupted_run_preserves_history_and_retry_applies_once(
    spark, reopen, views, stop
):
    history = reopen()
    batch_df = views.filter("batch_id = 1")
    with stopped_in(*stop):
        update_history(history, batch_df, july(1))
    assert row_multiset(read_table(spark, history.name)) == row_multiset(HISTORY)
    assert row_multiset(
        update_history(reopen(), batch_df, july(1))
    ) == expected_history_after_days(1)


def test_write_failure_preserves_history(spark, reopen, views):
    failing_df = views.withColumn("email", raise_error("lost").cast("string"))
    with pytest.raises(Exception, match="lost"):
        update_history(reopen(), failing_df, july(1))
    assert row_multiset(reopen().read()) == row_multiset(HISTORY)
    assert merged_days(reopen()) == set()


def test_dropped_catalog_entry_is_restored_from_version_metadata(spark, reopen, views):
    history = reopen()
    catch_up(history, views)
    drop_table(spark, history.name)
    assert row_multiset(reopen().read()) == expected_history_after_days(1, 2, 4)


def test_manually_relocated_table_fails_to_open(spark, reopen, views, tmp_path):
    history = reopen()
    catch_up(history, views)
    register_external_table(spark, history.name, f"{tmp_path}/elsewhere")
    with pytest.raises(ValueError, match="records"):
        reopen()


def test_conflicting_concurrent_commit_is_rejected(reopen, views):
    first_writer, second_writer = reopen(), reopen()
    update_history(first_writer, views.filter("batch_id = 1"), july(1))
    with pytest.raises(FileExistsError):
        update_history(second_writer, views.filter("batch_id = 1"), july(1))
    assert row_multiset(reopen().read()) == expected_history_after_days(1)


@pytest.mark.parametrize("version, kept", [(0, ()), (1, (1,))])
def test_rolled_back_days_can_be_merged_again(reopen, views, version, kept):
    update_history(reopen(), views.filter("batch_id = 1"), july(1))
    update_history(reopen(), views, july(2))
    reopen().roll_back(version)
    assert row_multiset(reopen().read()) == (
        expected_history_after_days(*kept) if kept else row_multiset(HISTORY)
    )
    assert row_multiset(catch_up(reopen(), views)) == expected_history_after_days(
        1, 2, 4
    )


def test_rollback_requires_earlier_retained_version(reopen):
    history = reopen()
    for _ in range(VERSIONS_KEPT + 1):
        history.publish(history.read())
    with pytest.raises(FileNotFoundError):
        history.roll_back(1)
    with pytest.raises(ValueError, match="no version"):
        history.roll_back(VERSIONS_KEPT + 1)
    assert row_multiset(reopen().read()) == row_multiset(HISTORY)


def test_table_root_cannot_overlap_initial_snapshot(spark, database, tmp_path):
    with pytest.raises(OverlapError):
        PublishedTable(
            spark, f"{database}.history", str(tmp_path), initial_path=str(tmp_path)
        )


def test_run_removes_only_its_own_superseded_folders(spark, tmp_path):
    earlier_store = VersionStore(spark, str(tmp_path))
    earlier_store.commit({"rows": [earlier_store.stage(spark.range(1))]})
    later_store = VersionStore(spark, str(tmp_path))
    for _ in range(VERSIONS_KEPT + 2):
        later_store.commit({"rows": [later_store.stage(spark.range(2))]})
    assert len(list((tmp_path / "data").iterdir())) == 1 + VERSIONS_KEPT
    assert earlier_store.read("rows", "id long").count() == 1


def test_catch_up_is_resumable_and_idempotent(reopen, views):
    assert row_multiset(
        catch_up(reopen(), views.filter("batch_id = 1"))
    ) == expected_history_after_days(1)
    assert reopen().versions.notes["last_date"] == "2020-07-01"
    for _ in range(2):
        assert row_multiset(catch_up(reopen(), views)) == expected_history_after_days(
            1, 2, 4
        )
    assert reopen().versions.notes["last_date"] == "2020-07-04"
    assert reopen().versions.number == 2


LATE_VIEWS = [
    view("a", on=2, batch_id=7, days_late=5),
    view("d", on=2, batch_id=7, days_late=5),
]


def rows_with_email(df):
    return row_multiset(df.dropna(subset="email"))


@pytest.mark.parametrize("stop", [(VersionStore, "commit"), (PublishedTable, "_show")])
def test_catch_up_counts_late_batches_exactly_once(spark, reopen, views, stop):
    catch_up(reopen(), views)
    history = reopen()
    all_views_df = make_views_df(
        spark, [*VIEWS, *LATE_VIEWS, view("b", on=5, batch_id=8)]
    )
    with stopped_in(*stop):
        catch_up(history, all_views_df)
    for _ in range(2):
        assert rows_with_email(catch_up(reopen(), all_views_df)) == row_multiset(
            [
                ("a", 4, july(-9), july(4)),
                ("a", 3, july(1), july(4)),
                ("b", 4, july(1), july(5)),
                ("c", 2, july(2), july(4)),
                ("d", 1, july(2), july(2)),
                ("idle", 0, None, july(-1)),
            ]
        )


def test_backfilling_late_views_matches_single_pass_totals(spark):
    views = load(spark, dataset_path("sf0.01"), "page_views")
    two_pass, one_pass = (
        create_scratch_history(spark, dataset_path("sf0.01")) for _ in range(2)
    )
    catch_up(two_pass, views.filter(days_late("process_date", "arrived_at") == 0))
    totals = [
        row_multiset(catch_up(h, views).groupBy("email").sum("page_view"))
        for h in (two_pass, one_pass)
    ]
    assert totals[0] == totals[1]


def test_nightly_run_deduplicates_late_batches_by_id(spark, reopen, views):
    catch_up(reopen(), views)
    full_day_df = make_views_df(spark, [*VIEWS, *LATE_VIEWS]).filter(
        col("process_date") == july(2)
    )
    update_history(reopen(), full_day_df, july(2))
    for batch_id in (7, 8, 8):
        batch_df = make_views_df(spark, LATE_VIEWS).select("email", "pages")
        published_df = update_history(reopen(), batch_df, july(2), batch_id=batch_id)
    assert row_multiset(published_df.filter("email IN ('a', 'd')")) == row_multiset(
        [
            ("a", 5, july(-9), july(4)),
            ("a", 4, july(1), july(4)),
            ("d", 2, july(2), july(2)),
        ]
    )


def test_catch_up_skips_day_merged_without_batch_ids(reopen, views, caplog):
    update_history(
        reopen(), views.filter("batch_id = 1").select("email", "pages"), july(1)
    )
    assert row_multiset(catch_up(reopen(), views)) == expected_history_after_days(
        1, 2, 4
    )
    assert "skipping 2020-07-01" in caplog.text


def test_interrupted_repair_resumes_without_double_counting(reopen, views):
    update_history(reopen(), views.filter("batch_id = 2"), july(2))
    update_history(reopen(), views.filter("batch_id = 2"), july(3))
    with pytest.raises(ValueError, match="no version"):
        repair_history(reopen(), views, 9)
    history = reopen()
    with stopped_in(PublishedTable, "publish"):
        repair_history(history, views, 1)
    assert row_multiset(reopen().read()) == expected_history_after_days(2)
    assert row_multiset(
        repair_history(reopen(), views, 1)
    ) == expected_history_after_days(2, 1, 4)


def test_replay_reproduces_duplicate_and_misdated_runs(spark, views, tmp_path):
    run_log_df = make_run_log_df(
        spark,
        (9, 2, "junk", 1, "succeeded"),
        (2, 2, " 2020-7-8T23:00", 2, "succeeded"),
        (3, 1, "2020-07-01", 2, "succeeded"),
        (4, 1, "2020-07-05", 3, "failed"),
        (5, 3, "2020-07-03", 4, "succeeded"),
        (6, 4, None, 5, "succeeded"),
    )
    replayed_df = replay_runs(
        make_history_df(spark, HISTORY), views, run_log_df, str(tmp_path)
    )
    assert row_multiset(replayed_df) == expected_history_after_runs(
        (2, None), (2, july(8)), (1, july(1)), (4, None)
    )


def test_audit_reports_outcome_of_each_batch(spark):
    views_df = make_views_df(
        spark, [view("a", on=day, batch_id=day) for day in range(1, 7)]
    )
    run_log_df = make_run_log_df(
        spark,
        (1, 1, "junk", 1, "failed"),
        (2, 1, "2020-7-1", 2, "succeeded"),
        (3, 2, "2020-07-02", 1, "succeeded"),
        (4, 2, "2020-07-02", 2, "succeeded"),
        (5, 3, "2020-07-03", 1, "killed"),
        (6, 4, "2020-07-05", 1, "succeeded"),
        (7, 5, None, 1, "succeeded"),
        (8, 7, "2020-07-07", 1, "succeeded"),
    )
    assert dict(
        audit_runs(views_df, run_log_df).select("batch_id", "verdict").collect()
    ) == {
        1: "ok",
        2: "merged_again",
        3: "never_merged",
        4: "misdated",
        5: "misdated",
        6: "never_submitted",
        7: "no_views",
    }


REQUESTS = [
    (1, 2, "2020-7-2", 1, "succeeded"),
    (2, 2, "2020-07-02", 2, "failed"),
    (3, 2, "2020-07-03", 2, "succeeded"),
    (4, 1, "2020-07-01", 3, None),
    (5, 4, None, 4, "succeeded"),
    (6, 2, "2020-07-09", 5, "killed"),
]


@pytest.mark.parametrize("stop", [(VersionStore, "commit"), (PublishedTable, "_show")])
def test_each_requested_batch_is_applied_exactly_once(spark, reopen, views, stop):
    apply_requests(reopen(), views, make_run_log_df(spark, *REQUESTS[:3]))
    history = reopen()
    with stopped_in(*stop):
        apply_requests(history, views, make_run_log_df(spark, *REQUESTS))
    for _ in range(2):
        published_df = apply_requests(
            reopen(), views, make_run_log_df(spark, *REQUESTS)
        )
        assert row_multiset(published_df) == expected_history_after_runs(
            (2, july(2)), (1, july(1))
        )
    assert row_multiset(
        read_ledger(reopen()).select("run_id", "outcome", "reason")
    ) == row_multiset(
        [
            (1, "refused", "the process date is not a real date written yyyy-MM-dd"),
            (2, "applied", None),
            (3, "repeated", "the batch was applied by run 2"),
            (4, "applied", None),
            (5, "refused", "the process date is missing"),
            (6, "repeated", "the batch was applied by run 2"),
        ]
    )


def test_late_logged_request_does_not_reapply_batch(spark, reopen, views):
    apply_requests(reopen(), views, make_run_log_df(spark, REQUESTS[5]))
    published_df = apply_requests(
        reopen(), views, make_run_log_df(spark, REQUESTS[1], REQUESTS[5])
    )
    assert row_multiset(published_df) == expected_history_after_runs((2, july(9)))
