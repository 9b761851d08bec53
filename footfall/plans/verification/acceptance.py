"""Release acceptance check: verify that merging known inputs produces the approved snapshot."""

import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from footfall import schemas
from footfall.functions.dates import parse_process_date
from footfall.operators.compare import diff_tables
from footfall.operators.merge import merge_batch
from footfall.settings import required_setting
from footfall.sources.catalog import Namespace, drop_database_if_empty
from footfall.sources.files import Options, write_snapshot
from footfall.sources.manifest import Manifest, load_manifest, unload_manifest
from footfall.workspace import new_folder

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Acceptance:
    """The pass/fail result and the rows whose ``actual_rows`` and ``expected_rows`` differ."""

    accepted: bool
    departures: DataFrame


def check_acceptance(
    spark: SparkSession,
    manifest: Manifest,
    config: Mapping[str, str] | None = None,
    *,
    batch_table: str = "page_views",
    history_table: str = "user_pageviews",
    approved_table: str = "approved_snapshot",
    options: Options | None = None,
    namespace: Namespace | None = None,
) -> Acceptance:
    """Load the manifest, merge its batch into its history, and compare with its approved table.

    The manifest's ``process_date`` overrides the one in ``config``. Unless a ``namespace`` is
    given, the tables are loaded into a private one to avoid overwriting production tables.
    The private tables are dropped if the release is accepted, and otherwise kept for debugging.
    """
    process_date = parse_process_date(
        required_setting("process_date", manifest.config.get("process_date"), config)
    )
    required_tables = [
        (batch_table, schemas.BATCH),
        (history_table, schemas.HISTORY),
        (approved_table, schemas.HISTORY),
    ]
    if missing := {table for table, _ in required_tables} - {
        entry.table for entry in manifest.entries
    }:
        raise ValueError(f"the manifest does not list {sorted(missing)}")

    test_namespace = namespace or Namespace.private(spark)
    loaded_tables = load_manifest(spark, manifest, options, test_namespace)
    batch, history, approved = (
        (
            loaded_tables[table]
            if table in loaded_tables
            else spark.createDataFrame([], schema)
        )
        for table, schema in required_tables
    )
    mismatches = diff_tables(
        merge_batch(history, batch, process_date), approved
    ).withColumnsRenamed({"left_rows": "actual_rows", "right_rows": "expected_rows"})
    report_path = new_folder(spark, "departures")
    mismatches = write_snapshot(mismatches, report_path)
    accepted = mismatches.isEmpty()
    if accepted and namespace is None:
        unload_manifest(spark, manifest, test_namespace)
        drop_database_if_empty(spark, test_namespace.home)
    if accepted:
        log.info("the release is accepted")
    else:
        log.warning(
            "the release is rejected; the differing rows are in %s", report_path
        )
    return Acceptance(accepted, mismatches)
