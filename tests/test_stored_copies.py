"""Tests for expiring archived page views, exporting masked fixtures and syncing table copies."""

import gzip
import hashlib
from contextlib import nullcontext
from pathlib import Path
from unittest import mock

import pytest

from footfall import schemas
from footfall.plans.intake import expiry
from footfall.plans.intake.deliveries import archive_batches
from footfall.plans.verification.acceptance import check_acceptance
from footfall.plans.verification.fixtures import export_fixtures, masked_fixture_export
from footfall.plans.verification.recopy import (
    MONTH_COLUMN,
    read_by_month,
    sync_changed_months,
    write_by_month,
)
from footfall.settings import read_json_config
from footfall.sources.catalog import read_table
from footfall.sources.files import read_files
from footfall.sources.manifest import Manifest
from footfall.sources.storage import ManagedFolders, StoragePath
from footfall.workspace import materialize
from tests.support import (
    row_multiset,
    make_history_df,
    july,
    rows_read,
    taken_for_huge,
    view,
    make_views_df,
)


def get_parquet_mtimes(directory: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in directory.rglob("*.parquet")}


def test_incremental_and_interrupted_expiry_counts_each_view_once(
    spark, database, tmp_path
):
    archive_table = f"{database}.archive"
    archive_path = tmp_path / "archive"
    view_rows = [
        view(email, on=day, batch_id=day)
        for day in (1, 2, 3, 4)
        for email in ("a", None)
    ]
    archive_batches(make_views_df(spark, view_rows), archive_table, str(archive_path))
    retained_mtimes = get_parquet_mtimes(archive_path / "process_date=2020-07-04")

    def expire(days: int) -> list[str]:
        totals = expiry.expired_totals(
            spark, f"{database}.totals", f"{tmp_path}/totals"
        )
        expired_partitions = expiry.expire_views(
            spark, archive_table, totals, july(4), days
        )
        return [str(partition)[-2:] for partition in expired_partitions]

    assert expire(days=3) == ["01"]
    redelivered_and_late_rows = [*view_rows[:2], view("late", on=1, batch_id=9)]
    archive_batches(
        make_views_df(spark, redelivered_and_late_rows),
        archive_table,
        str(archive_path),
    )
    with mock.patch.object(expiry, "retire_partitions", side_effect=InterruptedError):
        with pytest.raises(InterruptedError):
            expire(days=1)
    assert expire(days=1) == expire(days=1) == ["01", "02", "03"]

    tables = (read_table(spark, name) for name in (archive_table, f"{database}.totals"))
    expected_stats = (3, july(1), july(3), 1, july(4), july(4))
    assert row_multiset(expiry.summarize_view_retention(*tables)) == row_multiset(
        [
            ("a", *expected_stats),
            (None, *expected_stats),
            ("late", 1, july(1), july(1), 0, None, None),
        ]
    )
    assert (
        get_parquet_mtimes(archive_path / "process_date=2020-07-04") == retained_mtimes
    )


def test_deletion_is_restricted_to_managed_folders(spark, tmp_path):
    folders = ManagedFolders(StoragePath(spark, str(tmp_path)))
    managed_path = StoragePath(spark, folders.new("archive")) / "day"
    unmanaged_path = StoragePath(spark, str(tmp_path))
    managed_path.make_folder()
    folders.remove_within(managed_path)
    with pytest.raises(ValueError, match="no folder that this run made"):
        folders.remove_within(unmanaged_path)
    assert unmanaged_path.exists() and not managed_path.exists()


def test_exported_fixtures_pass_acceptance_check_and_mask_emails(spark, tmp_path):
    # Dummy secret for testing only.
    secret, pages = "made-up-secret", [' a, "b" ', "\tü\\", '"', " ", "#x", None]
    history_df = make_history_df(spark, [("ada@x", None, None, july(1)), (None,) * 4])
    export_fixtures(
        make_views_df(spark, [view("gone")]), history_df, str(tmp_path), july(8), secret
    )
    views_df = make_views_df(
        spark, [*(view("ada@x", page) for page in pages), view(None, "")]
    )
    manifest_path = export_fixtures(
        views_df, history_df, str(tmp_path), july(9), secret
    )

    masked_email = hashlib.sha256(f"{secret}ada@x".encode()).hexdigest()
    assert row_multiset(
        read_files(spark, f"{tmp_path}/views", schemas.BATCH)
    ) == row_multiset([*((masked_email, page) for page in pages), (None, None)])
    exported_bytes = b"".join(
        file.read_bytes() for file in tmp_path.rglob("*") if file.is_file()
    )
    exported_bytes += b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.rglob("*.gz")
    )
    assert b"ada@x" not in exported_bytes and secret.encode() not in exported_bytes
    table_names = {
        "batch_table": "views",
        "history_table": "history",
        "approved_table": "expected",
    }
    manifest = Manifest.from_document(read_json_config(spark, manifest_path))
    assert check_acceptance(spark, manifest, **table_names).accepted


def test_export_compresses_views_and_distributes_hot_key_across_files(spark, tmp_path):
    # Dummy secret for testing only.
    secret = "made-up-secret"
    rows = [(f"user{n % 2000}", f"page{n % 3}") for n in range(40_000)]
    rows += [("kiosk", f"page{n % 50}") for n in range(20_000)]
    views_df = make_views_df(spark, [view(*row) for row in rows])
    with taken_for_huge(spark):
        export_fixtures(
            views_df, make_history_df(spark, []), str(tmp_path), july(9), secret
        )

    def mask_email(email: str) -> str:
        return hashlib.sha256((secret + email).encode()).hexdigest()

    file_contents = [file.read_bytes() for file in tmp_path.glob("views/part-*")]
    assert sum(map(len, file_contents)) < 5 * len(rows)
    assert (
        sum(
            mask_email("kiosk").encode() in gzip.decompress(file)
            for file in file_contents
        )
        > 1
    )
    assert row_multiset(
        read_files(spark, f"{tmp_path}/views", schemas.BATCH)
    ) == row_multiset((mask_email(email), page) for email, page in rows)


def test_export_scans_views_twice_and_leaves_no_cached_data(spark, tmp_path):
    rows = [view(f"user{n % 500}" if n % 3 else "kiosk") for n in range(6000)]
    views_df = materialize(make_views_df(spark, rows))
    history_df = make_history_df(spark, [])

    def export() -> None:
        # Dummy secret for testing only.
        export_fixtures(views_df, history_df, str(tmp_path), july(9), "made-up-secret")

    cached_rdd_ids = set(spark.sparkContext._jsc.getPersistentRDDs())
    with taken_for_huge(spark):
        assert rows_read(spark, export) // len(rows) == 2
    assert set(spark.sparkContext._jsc.getPersistentRDDs()) <= cached_rdd_ids


@pytest.mark.parametrize("as_if_huge", [False, True])
def test_export_round_trip_handles_null_empty_and_duplicate_rows(
    spark, tmp_path, as_if_huge
):
    view_rows = (
        [view(None, None)] * 9 + [view("", "")] * 8 + [view("", None), view("ada")]
    )
    history_rows = [("ada", 1, None, None), (None,) * 4] * 2
    make_views_df(spark, view_rows).write.parquet(f"{tmp_path}/page_views.parquet")
    make_history_df(spark, history_rows).write.parquet(
        f"{tmp_path}/user_pageviews.parquet"
    )
    # Dummy secret for testing only.
    secret, process_date = "made-up-secret", july(21)
    with taken_for_huge(spark) if as_if_huge else nullcontext():
        actual = row_multiset(masked_fixture_export(spark, str(tmp_path), secret))
    empty_hash, ada_hash = (
        hashlib.sha256((secret + email).encode()).hexdigest() for email in ("", "ada")
    )
    assert actual == row_multiset(
        [
            ("views", None, None, None, None, None, 9),
            ("views", empty_hash, None, None, None, None, 9),
            ("views", ada_hash, "home", None, None, None, 1),
            ("history", ada_hash, None, 1, None, None, 2),
            ("history", None, None, None, None, None, 2),
            ("expected", ada_hash, None, 2, process_date, process_date, 2),
            ("expected", None, None, 0, None, None, 2),
            ("expected", None, None, 9, process_date, process_date, 1),
            ("expected", empty_hash, None, 9, process_date, process_date, 1),
        ]
    )


def test_export_supports_uncompressed_csv(spark, tmp_path):
    # Dummy secret for testing only.
    views_df = make_views_df(spark, [view(None)])
    history_df = make_history_df(spark, [])
    export_fixtures(
        views_df,
        history_df,
        str(tmp_path),
        july(9),
        "made-up-secret",
        compression="none",
    )
    lines = {
        line
        for file in tmp_path.glob("views/*.csv")
        for line in file.read_text().split()
    }
    assert lines == {'"email","pages"', '"","home"'}


def test_sync_does_not_rewrite_unchanged_month_partitions(spark, tmp_path):
    june_row = ("a", 1, july(-5), None)
    null_date_row = ("c", 3, None, None)
    source_df = make_history_df(
        spark, [june_row, ("b", 2, july(5), None), null_date_row]
    )
    target_df = make_history_df(
        spark, [june_row, ("b", 9, july(5), None), ("stray", 1, july(40), None)]
    )
    write_by_month(target_df, str(tmp_path), "created_date")
    june_mtimes = get_parquet_mtimes(tmp_path / f"{MONTH_COLUMN}=202006")

    assert sync_changed_months(source_df, str(tmp_path), "created_date") == [
        0,
        202007,
        202008,
    ]
    assert row_multiset(
        read_by_month(spark, str(tmp_path), schemas.HISTORY).drop(MONTH_COLUMN)
    ) == row_multiset(source_df)
    assert (
        june_mtimes
        and get_parquet_mtimes(tmp_path / f"{MONTH_COLUMN}=202006") == june_mtimes
    )
    assert sync_changed_months(source_df, str(tmp_path), "created_date") == []
