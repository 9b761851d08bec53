"""Publish versioned snapshots atomically, so a run interrupted at any point is safe to restart.

A job writes its output to a new directory and then commits a small JSON record that references the
directory and the input it covers. Data and progress are therefore updated atomically. Uncommitted
files are never read. Only one writer at a time is supported per root directory.
"""

import json
from dataclasses import asdict
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from footfall import schemas
from footfall.session import create_literal_df
from footfall.sources.catalog import (
    BucketSpec,
    bucketed_folder,
    read_table,
    register_external_table,
    table_exists,
    table_location,
)
from footfall.sources.files import require_no_overlap
from footfall.sources.storage import ManagedFolders, StoragePath

# Retain recent versions because running queries may still be reading them.
VERSIONS_KEPT = 3

Parts = dict[str, list[str]]


class VersionStore:
    """A commit log of numbered versions under ``root``.

    ``parts`` maps each named part of the latest version to its Parquet directories, and ``notes``
    holds that version's commit metadata. Both are empty before the first commit.
    """

    def __init__(self, spark: SparkSession, root: str):
        self._spark = spark
        self._records = StoragePath(spark, f"{root}/versions")
        self._folders = ManagedFolders(StoragePath(spark, f"{root}/data"))
        self._recent: list[set[str]] = []
        commit_files = [
            name for name in self._records.names() if name.endswith(".json")
        ]
        self.number = max(
            (int(name.removesuffix(".json")) for name in commit_files), default=0
        )
        self.parts, self.notes = self.record(self.number) if self.number else ({}, {})

    def record(self, version: int) -> tuple[Parts, dict[str, Any]]:
        """Return the parts and notes committed with ``version``."""
        record = json.loads((self._records / f"{version:010d}.json").read_text())
        return record["parts"], record["notes"]

    def read(self, part: str, schema: StructType) -> DataFrame:
        """Read a part of the latest version. The result is empty if the part does not exist yet."""
        return self._spark.read.schema(schema).parquet(*self.parts.get(part, ()))

    def new_folder(self) -> str:
        """Allocate a staging directory for the next version. It is not visible until committed."""
        return self._folders.new(f"{self.number + 1:010d}")

    def stage(self, df: DataFrame) -> str:
        """Write ``df`` to a staging directory from :meth:`new_folder` and return its path."""
        folder = self.new_folder()
        df.write.parquet(folder)
        return folder

    def commit(self, parts: Parts, **notes: Any) -> None:
        """Commit the next version, carrying over any parts and notes that are not specified."""
        self.commit_whole(self.parts | parts, self.notes | notes)

    def commit_whole(self, parts: Parts, notes: dict[str, Any]) -> None:
        """Commit the next version with exactly these parts and notes.

        Directories staged by this instance are deleted once no retained version references them.
        Directories from earlier runs are never deleted.
        """
        version = self.number + 1
        record = json.dumps(
            {"number": version, "parts": parts, "notes": notes}, indent=1
        )
        (self._records / f"{version:010d}.json").create_text(record)
        self.number, self.parts, self.notes = version, parts, notes
        self._recent = [*self._recent, set().union(*parts.values())][-VERSIONS_KEPT:]
        self._folders.keep_only(set().union(*self._recent))


class PublishedTable:
    """An external catalog table that points to the latest published full snapshot.

    New snapshots are stored under ``root``. If the table does not exist and nothing has been
    published, it is registered at ``initial_path``. A ``root`` whose data directory overlaps the
    directory being read is rejected. Opening the table completes any publish that was interrupted
    between the commit and the catalog update.
    """

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        root: str,
        initial_path: str | None = None,
        schema: StructType = schemas.HISTORY,
    ):
        self._spark, self._schema = spark, schema
        self.name = name
        self.versions = VersionStore(spark, root)
        location = table_location(spark, name) if table_exists(spark, name) else None
        if self.versions.number == 0:
            current = location or initial_path
            if current is None:
                raise ValueError(
                    f"{name} does not exist, and no initial snapshot is given"
                )
            require_no_overlap(spark, f"{root}/data", [current])
        else:
            [current] = self.versions.parts["snapshot"]
            if location not in (None, current, self.versions.notes["replaces"]):
                raise ValueError(
                    f"{name} shows {location}, but the records in {root} say {current}"
                )
        self._show(current)

    def read(self) -> DataFrame:
        """Read the latest snapshot through the catalog."""
        return read_table(self._spark, self.name)

    def read_buckets(self, buckets: BucketSpec) -> DataFrame | None:
        """Read the latest snapshot with one partition per bucket.

        Returns ``None`` if the snapshot was not published with this bucket spec.
        """
        if self.versions.notes.get("buckets") != asdict(buckets):
            return None
        with bucketed_folder(
            self._spark, self.name, self._shown, self._schema, buckets
        ) as table:
            return self._spark.table(table)

    def publish(
        self,
        snapshot: DataFrame,
        parts: Parts | None = None,
        buckets: BucketSpec | None = None,
        **notes: Any,
    ) -> None:
        """Publish ``snapshot`` and any additional parts and notes in a single commit.

        The snapshot may be derived from the table itself: it is written to a new directory, so its
        input is never overwritten. With ``buckets``, it should already be partitioned by bucket;
        otherwise each task writes one file per bucket. Other readers see plain Parquet.
        """
        snapshot = snapshot.select(*self._schema.names).to(self._schema)
        if buckets:
            folder = self.versions.new_folder()
            with bucketed_folder(
                self._spark, self.name, folder, self._schema, buckets
            ) as table:
                snapshot.write.insertInto(table)
        else:
            folder = self.versions.stage(snapshot)
        notes |= {"replaces": self._shown, "buckets": buckets and asdict(buckets)}
        self.versions.commit({**(parts or {}), "snapshot": [folder]}, **notes)
        self._show(folder)

    def list_versions(self) -> DataFrame:
        """List each published ``version`` with its ``folder`` and the ``last_date`` it includes."""
        versions = range(1, self.versions.number + 1)
        rows = [
            (version, *parts["snapshot"], notes.get("last_date"))
            for version, (parts, notes) in zip(
                versions, map(self.versions.record, versions)
            )
        ]
        return create_literal_df(
            self._spark, rows, "version int, folder string, last_date string"
        )

    def roll_back(self, version: int) -> None:
        """Republish an earlier ``version``. Version 0 is the table's initial snapshot.

        The version's notes are restored too, so input merged since then is treated as unprocessed
        and can be reprocessed. This is a metadata-only operation.
        """
        if not 0 <= version < self.versions.number:
            raise ValueError(f"{self.name} has no version {version} before its latest")
        if version:
            parts, notes = self.versions.record(version)
        else:
            _, first_notes = self.versions.record(1)
            parts = {"snapshot": [first_notes["replaces"]]}
            notes = {}
        for folder in set().union(*parts.values()):
            if not StoragePath(self._spark, folder).exists():
                raise FileNotFoundError(
                    f"version {version} of {self.name} was in {folder}"
                )
        self.versions.commit_whole(parts, notes | {"replaces": self._shown})
        self._show(*parts["snapshot"])

    def _show(self, folder: str) -> None:
        register_external_table(self._spark, self.name, folder, self._schema)
        self._shown = str(StoragePath(self._spark, folder))
