"""Tests for manifest loading, unloading and the release acceptance check, using synthetic files."""

import logging
from pathlib import Path

import pytest

from footfall.operators.compare import SchemaMismatch
from footfall.operators.profile import profile_tables
from footfall.plans.intake.imports import build_table_inventory
from footfall.plans.verification.acceptance import check_acceptance
from footfall.sources.catalog import (
    Namespace,
    read_table,
    save_table,
    table_exists,
    table_location,
)
from footfall.sources.manifest import (
    ManifestEntry,
    Manifest,
    load_manifest,
    unload_manifest,
)
from tests.support import row_multiset, july, write_file

HISTORY_HEADER = "email,page_view,created_date,last_active"


@pytest.fixture
def manifest(tmp_path):
    views_path = write_file(
        tmp_path / "views" / "1.csv", "who,what", " a,1", "a,", "b,2"
    )
    (tmp_path / "nothing").mkdir()
    return Manifest.from_document(
        {
            "data": {
                "views": {"file": views_path, "schema": "page_views"},
                "core.inferred": {"file": views_path},
                "core.nothing": {
                    "file": str(tmp_path / "nothing"),
                    "schema": "page_views",
                },
                "shared.mistyped": {"file": views_path, "schema": "page_veiws"},
            }
        }
    )


def test_load_manifest_is_idempotent(spark, manifest):
    namespace = Namespace.private(spark)
    load_manifest(spark, manifest, namespace=namespace)
    tables = load_manifest(spark, manifest, namespace=namespace)
    assert list(tables) == ["views", "core.inferred", "shared.mistyped"]
    assert row_multiset(
        read_table(spark, namespace.resolve("shared.mistyped"))
    ) == row_multiset([("a", 1), ("a", None), ("b", 2)])
    del tables["shared.mistyped"]
    assert row_multiset(profile_tables(spark, tables)) == row_multiset(
        [
            ("views", 1, "email", "string", 3, 0, 2),
            ("views", 2, "pages", "string", 3, 1, 2),
            ("core.inferred", 1, "who", "string", 3, 0, 2),
            ("core.inferred", 2, "what", "int", 3, 1, 2),
        ]
    )


def test_load_manifest_preserves_table_names_and_forwards_reader_options(
    spark, database, tmp_path
):
    entry = ManifestEntry(
        f"{database}.views", write_file(tmp_path / "1.csv", "a|home"), "page_views"
    )
    load_manifest(spark, Manifest([entry]), {"sep": "|", "header": False})
    assert row_multiset(spark.table(entry.table)) == row_multiset([("a", "home")])


def test_unload_manifest_preserves_unlisted_tables_and_source_files(spark, manifest):
    namespace = Namespace.private(spark)
    load_manifest(spark, manifest, namespace=namespace)
    save_table(spark.range(3), namespace.resolve("shared.bystander"))
    table_path = Path(
        table_location(spark, namespace.resolve("views")).removeprefix("file:")
    )
    for _ in range(2):
        unload_manifest(spark, manifest, namespace)

    table_names = ["views", "core.inferred", "shared.mistyped", "shared.bystander"]
    assert row_multiset(
        build_table_inventory(spark, table_names, namespace)
    ) == row_multiset(
        [
            ("views", False, True, None),
            ("core.inferred", False, False, None),
            ("shared.mistyped", False, True, None),
            ("shared.bystander", True, True, 3),
        ]
    )
    assert not table_path.exists()
    assert Path(manifest.entries[0].path, "1.csv").exists()


def test_default_database_is_never_dropped(spark):
    unload_manifest(spark, Manifest([ManifestEntry("default.gone", "unused")]))
    assert spark.catalog.databaseExists("default")


def test_manifest_rejects_duplicate_table_names():
    with pytest.raises(ValueError, match="once"):
        Manifest([ManifestEntry("views", "a"), ManifestEntry("VIEWS", "b")])


def make_release_manifest(
    tmp_path, config, approved_schema="user_pageviews"
) -> Manifest:
    lines_by_table = {
        "page_views": ["email,pages", "ada,home", "ada,about", "cy,home"],
        "user_pageviews": [HISTORY_HEADER, "ada,10,2020-07-01,2020-07-04", "bo,1,,"],
        "approved_snapshot": [
            HISTORY_HEADER,
            "bo,1,,",
            "ada,12,2020-07-01,2020-07-21",
            "cy,1,2020-07-21,2020-07-21",
        ],
    }
    entries = [
        ManifestEntry(name, write_file(tmp_path / name / "1.csv", *lines), schema)
        for (name, lines), schema in zip(
            lines_by_table.items(), ["page_views", "user_pageviews", approved_schema]
        )
    ]
    return Manifest(entries, config)


def test_release_is_accepted_using_manifest_process_date(spark, tmp_path, caplog):
    manifest = make_release_manifest(tmp_path, {"process_date": "2020-07-21"})
    databases_before = row_multiset(spark.sql("SHOW DATABASES"))
    with caplog.at_level(logging.INFO, "footfall"):
        result = check_acceptance(spark, manifest, {"process_date": "1999-01-01"})
    assert result.accepted and result.departures.isEmpty()
    assert "accepted" in caplog.messages[-1]
    assert not table_exists(spark, "user_pageviews")
    assert row_multiset(spark.sql("SHOW DATABASES")) == databases_before


def test_rejected_release_reports_mismatched_rows(spark, tmp_path):
    result = check_acceptance(
        spark, make_release_manifest(tmp_path, {}), {"process_date": "2020-07-22"}
    )
    assert not result.accepted
    assert row_multiset(result.departures) == row_multiset(
        [
            ("ada", 12, july(1), july(22), 1, 0),
            ("ada", 12, july(1), july(21), 0, 1),
            ("cy", 1, july(22), july(22), 1, 0),
            ("cy", 1, july(21), july(21), 0, 1),
        ]
    )


def test_acceptance_check_raises_on_schema_mismatch(spark, tmp_path):
    with pytest.raises(SchemaMismatch):
        check_acceptance(
            spark, make_release_manifest(tmp_path, {"process_date": "2020-07-21"}, None)
        )
