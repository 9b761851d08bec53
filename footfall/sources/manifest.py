"""Load the files listed in a manifest into catalog tables, and drop those tables."""

import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from footfall import schemas
from footfall.session import run_concurrently
from footfall.sources.catalog import (
    Namespace,
    get_database_name,
    drop_database_if_empty,
    drop_table,
    save_table,
    table_exists,
)
from footfall.sources.files import Options, has_files, read_files

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ManifestEntry:
    """A source ``path`` and target ``table``. See ``schemas.SCHEMAS_BY_NAME`` for schema names."""

    table: str
    path: str
    schema_name: str | None = None

    @property
    def schema(self) -> StructType | None:
        """The declared schema, or ``None`` if it should be inferred."""
        return schemas.SCHEMAS_BY_NAME.get(self.schema_name)


@dataclass(frozen=True)
class Manifest:
    """Tables to load and their associated job configuration."""

    entries: Sequence[ManifestEntry]
    config: Mapping[str, str] = field(default_factory=dict)

    def __post_init__(self):
        tables = [entry.table.lower() for entry in self.entries]
        if len(set(tables)) < len(tables):
            raise ValueError(f"a manifest may list each table once, not {tables}")

    @property
    def paths(self) -> list[str]:
        """The source path of each entry."""
        return [entry.path for entry in self.entries]

    @classmethod
    def from_document(cls, document: Mapping) -> "Manifest":
        """Build a manifest from parsed JSON.

        The expected structure is ``{"data": {table: {"file": ..., "schema": ...}}, "config": {}}``.
        """
        entries = [
            ManifestEntry(table, source["file"], source.get("schema"))
            for table, source in document["data"].items()
        ]
        return cls(entries, document.get("config", {}))


def load_manifest(
    spark: SparkSession,
    manifest: Manifest,
    options: Options | None = None,
    namespace: Namespace = Namespace(),
) -> dict[str, DataFrame]:
    """Overwrite each table from its source files and return the tables, keyed as in the manifest.

    ``options`` override the reader defaults for all entries. Entries with no data to load are
    skipped. Every table is fully overwritten, so an interrupted load is safe to rerun.
    """
    table_names = {
        entry.table: namespace.prepare(spark, entry.table) for entry in manifest.entries
    }

    def load_entry(entry: ManifestEntry) -> DataFrame | None:
        if entry.schema_name and entry.schema is None:
            log.warning(
                "%s: no schema is named %r; inferring one",
                entry.table,
                entry.schema_name,
            )
        if has_files(spark, entry.path):
            df = read_files(spark, entry.path, entry.schema, options)
            if df.columns:
                log.info("loading %s from %s", table_names[entry.table], entry.path)
                return save_table(df, table_names[entry.table])
        log.warning("%s: nothing to load in %s", entry.table, entry.path)
        return None

    loaded_dfs = run_concurrently(spark, load_entry, manifest.entries)
    return {table: df for table, df in zip(table_names, loaded_dfs) if df is not None}


def unload_manifest(
    spark: SparkSession, manifest: Manifest, namespace: Namespace = Namespace()
) -> None:
    """Drop the listed tables, then any listed databases that are left empty.

    Source files and other tables are preserved. Missing tables and databases do not raise, so an
    interrupted unload is safe to rerun.
    """
    for entry in manifest.entries:
        if not table_exists(spark, name := namespace.resolve(entry.table)):
            log.warning(
                "the catalog has no table %s, so no files are removed for it", name
            )
        drop_table(spark, name)
    qualified = [
        entry.table for entry in manifest.entries if get_database_name(entry.table)
    ]
    for database in sorted(
        {get_database_name(namespace.resolve(table)) for table in qualified}
    ):
        drop_database_if_empty(spark, database)
