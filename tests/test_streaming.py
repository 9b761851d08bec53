"""Streaming tests with out-of-order micro-batches and a query restart after each batch."""

import random
import re
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import pytest
from pyspark.errors import StreamingQueryException

from footfall import schemas
from footfall.equivalent_sql import load_equivalent_sql
from footfall.sources.catalog import read_table, register_external_table
from footfall.sources.dataset import load
from footfall.sources.files import write_snapshot
from footfall.sources.versions import PublishedTable, VersionStore
from footfall.streaming import history, sinks, traffic, users
from tests import brute_force
from tests.awkward_data import generate_edge_case_tables
from tests.support import (
    assert_matches_sql,
    row_multiset,
    dataset_path,
    final_plan,
    make_history_df,
    july,
    settings,
    view,
    make_views_df,
    write_file,
)


def remove_last_checkpoint_commit(root: str) -> None:
    """Delete each checkpoint's latest commit to simulate a crash just before it was written."""
    for commits_dir in Path(root).rglob("checkpoint/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        (commits_dir / str(last_batch_id)).unlink()
        (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


@pytest.fixture
def root(tmp_path) -> str:
    return f"{tmp_path}/root"


@pytest.fixture
def deliver(spark, tmp_path, root):
    """Return a helper that writes and streams each batch as a file, then replays the last one."""
    input_dir = f"{tmp_path}/inbox"

    def run_batches(start_stream, *batches: list[tuple]) -> None:
        for batch in (*batches, None):
            if batch:
                make_views_df(spark, batch).coalesce(1).write.mode("append").parquet(
                    input_dir
                )
            remove_last_checkpoint_commit(root)
            queries = start_stream(
                spark.readStream.schema(schemas.VIEWS).parquet(input_dir)
            )
            for query in queries if isinstance(queries, list) else [queries]:
                query.awaitTermination()

    return run_batches


@pytest.fixture
def pieces() -> list[list[tuple]]:
    rows = generate_edge_case_tables()["page_views"]
    random.Random(2).shuffle(rows)
    return [rows[:300], rows[300:310], rows[310:]]


@pytest.fixture(params=["rewritten", "changes kept apart"])
def table_size(request, monkeypatch):
    if request.param == "changes kept apart":
        monkeypatch.setattr(sinks, "SMALL_TABLE_BYTES", 0)
        monkeypatch.setattr(sinks, "PENDING_SHARE", 100)


@pytest.mark.usefixtures("table_size")
def test_history_upsert(spark, deliver, pieces, root, awkward_dataset):
    history_df = load(spark, awkward_dataset, "user_pageviews")
    deliver(
        lambda views: history.start_history_upsert(views, history_df, root), *pieces
    )
    sql = load_equivalent_sql(history.stream_history_upsert)
    assert_matches_sql(
        history.open_live_history(spark, root).read(), sql, awkward_dataset
    )


def test_page_counts(spark, deliver, pieces, root, awkward_dataset):
    deliver(lambda views: traffic.start_page_counts(views, root), *pieces)
    sql = load_equivalent_sql(traffic.stream_daily_page_counts)
    assert_matches_sql(
        traffic.open_page_counts(spark, root).read(), sql, awkward_dataset
    )


def test_late_routing(spark, deliver, pieces, root, awkward_dataset):
    deliver(lambda views: traffic.start_late_routing(views, root), *pieces)
    sql = load_equivalent_sql(traffic.stream_late_row_routing)
    assert_matches_sql(traffic.lateness_by_day(spark, root), sql, awkward_dataset)
    on_time, late = (
        row_multiset(traffic.read_routed_views(spark, root, route))
        for route in ("on_time", "late")
    )
    assert on_time + late == row_multiset(sum(pieces, []))


def test_new_users(spark, deliver, pieces, root, awkward_dataset, monkeypatch):
    monkeypatch.setattr(sinks, "MAX_FOLDERS", 2)
    history_df = load(spark, awkward_dataset, "user_pageviews")
    deliver(
        lambda views: users.start_new_user_feed(views, history_df, root), *pieces[::-1]
    )
    new_users_df = users.open_new_user_feed(spark, root).read()
    sql = load_equivalent_sql(users.stream_new_users)
    assert_matches_sql(new_users_df.select("email"), sql, awkward_dataset)
    for email, micro_batch in new_users_df.collect():
        seen_in_batch = [
            any(row[0] == email for row in batch) for batch in pieces[::-1]
        ]
        assert micro_batch == seen_in_batch.index(True)


@pytest.mark.usefixtures("table_size")
def test_activity_intervals(spark, deliver, pieces, root, awkward_dataset):
    deliver(lambda views: users.start_activity_intervals(views, root), *pieces)
    intervals_df = users.flag_lapsed(users.open_activity_intervals(spark, root).read())
    assert_matches_sql(
        intervals_df, load_equivalent_sql(users.stream_activity_spells), awkward_dataset
    )


def test_late_view_merges_two_activity_intervals(spark, deliver, root):
    first_batch = [view("a", on=1), view("a", on=15), view("a", on=23)]
    deliver(
        lambda views: users.start_activity_intervals(views, root),
        first_batch,
        [view("a", on=8)],
    )
    assert row_multiset(
        users.flag_lapsed(users.open_activity_intervals(spark, root).read())
    ) == row_multiset(
        [("a", july(1), july(15), 3, True), ("a", july(23), july(23), 1, False)]
    )


def test_large_table_is_compacted_only_periodically(spark, root, monkeypatch):
    monkeypatch.setattr(sinks, "SMALL_TABLE_BYTES", 0)
    monkeypatch.setattr(sinks, "MAX_FOLDERS", 3)
    history_df = make_history_df(
        spark, [(f"user{n}", n, july(1), july(1)) for n in range(5000)]
    )
    table = history.open_live_history(spark, root, history_df)
    folder_counts = []
    for micro_batch in range(4):
        table.upsert(
            make_history_df(spark, [("user0", 1, july(2), july(2))]), micro_batch
        )
        folder_counts.append(len(VersionStore(spark, root).parts["rows"]))
        expected = ("user0", micro_batch + 1, july(1), july(2))
        assert table.read().filter("email = 'user0'").collect() == [expected]
    assert folder_counts == [1, 2, 3, 1]
    with pytest.raises(RuntimeError, match="checkpoint"):
        table.upsert(history_df, 0)


def test_snapshot_stream_matches_batch_merge_of_all_files(
    spark, database, tmp_path, root
):
    history_rows = [
        ("a", None, None, july(40)),
        ("a", 2, july(1), july(1)),
        (None, 1, july(9), july(9)),
    ]
    write_snapshot(make_history_df(spark, history_rows), f"{tmp_path}/history")
    register_external_table(spark, f"{database}.history", f"{tmp_path}/history")
    tables = (f"{database}.history", f"{database}.snapshot")
    emails = []

    def write_input_csv(name: str, *new_emails: str | None) -> None:
        write_file(
            tmp_path / "inbox" / name,
            "",
            "header",
            *(f"{e or ''},home" for e in new_emails),
        )
        emails.extend(new_emails)

    def run_and_verify() -> None:
        history.start_snapshot_stream(
            spark,
            f"{tmp_path}/inbox",
            *tables,
            root,
            july(9),
            options={"maxFilesPerTrigger": 1},
        ).awaitTermination()
        assert row_multiset(read_table(spark, tables[1])) == row_multiset(
            brute_force.merge(history_rows, emails, july(9))
        )

    (tmp_path / "inbox").mkdir()
    run_and_verify()
    write_input_csv("1.csv", "a", None)
    write_input_csv("2.csv", "b", None, "b")
    run_and_verify()
    write_input_csv("3.csv", "a", "b", None)
    with mock.patch.object(PublishedTable, "publish", side_effect=InterruptedError):
        with pytest.raises(StreamingQueryException):
            run_and_verify()
    run_and_verify()
    remove_last_checkpoint_commit(root)
    run_and_verify()


def is_shuffled(plan: str, scan_marker: str) -> bool:
    """Return whether a scan matching ``scan_marker`` is shuffled before any broadcast semi join."""
    ancestors, shuffle_flags = [], []
    for line in plan.splitlines():
        depth = len(line) - len(line.lstrip(" :+-"))
        ancestors = [node for node in ancestors if node[0] < depth]
        if "FileScan" in line and scan_marker in line:
            operators = re.findall(
                r"- Exchange |BroadcastHashJoin.*LeftSemi",
                "\n".join(n for _, n in ancestors),
            )
            shuffle_flags.append(operators[-1:] == ["- Exchange "])
        ancestors.append((depth, line))
    assert shuffle_flags, f"no scan of {scan_marker}"
    return any(shuffle_flags)


@contextmanager
def plans_given_to(spark, target_class: type, method_name: str):
    """Capture the final plan of each DataFrame passed to a method.

    Automatic broadcast joins are disabled so that the plans match those for large tables.
    """
    plans = []
    original = getattr(target_class, method_name)

    def spy(self, df, *args, **kwargs):
        plans.append(final_plan(df))
        return original(self, df, *args, **kwargs)

    conf = {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.maxMetadataStringLength": 1000,
    }
    with settings(spark, conf), mock.patch.object(target_class, method_name, spy):
        yield plans


def test_small_micro_batch_does_not_shuffle_snapshot(spark, database, tmp_path, root):
    register_external_table(
        spark,
        f"{database}.history",
        f"{dataset_path('sf0.001')}/user_pageviews.parquet",
    )
    for name in ("1.csv", "2.csv"):
        input_dir = write_file(
            tmp_path / "inbox" / name, "header", "a,home", "\t", "b" + "," * 30_000
        )
    tables = (f"{database}.history", f"{database}.snapshot")
    with plans_given_to(spark, PublishedTable, "publish") as plans:
        history.start_snapshot_stream(
            spark, input_dir, *tables, root, july(9), options={"maxFilesPerTrigger": 1}
        ).awaitTermination()
    assert not is_shuffled(plans[1], f"{root}/data")
    inserted_df = read_table(spark, tables[1]).filter("email IN ('a', 'b', '\t')")
    assert row_multiset(inserted_df) == row_multiset(
        (email, 2, july(9), july(9)) for email in "ab\t"
    )


def test_small_micro_batch_does_not_shuffle_known_users(spark, deliver, root):
    history_df = load(spark, dataset_path("sf0.001"), "user_pageviews")
    with plans_given_to(spark, sinks.AppendedTable, "append") as plans:
        deliver(
            lambda views: users.start_new_user_feed(views, history_df, root),
            [view("a")],
            [view("b")],
        )
    assert not is_shuffled(plans[1], "user_pageviews")


def test_snapshot_stream_rejects_same_source_and_target_table(spark, root):
    with pytest.raises(ValueError, match="must not be"):
        history.start_snapshot_stream(
            spark, "inbox", "site.history", "SITE.history", root
        )
