"""Streaming table sinks that commit each micro-batch exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

from footfall.functions.columns import ColumnNames, to_column_names, column
from footfall.operators.joins import join_lookup
from footfall.sources.storage import StoragePath
from footfall.sources.versions import VersionStore
from footfall.workspace import checkpoint

# Compact a table once it has this many data directories.
MAX_FOLDERS = 100

# An upserted table is also compacted while its base is under this size, or once its pending
# deltas reach this fraction of the base size.
SMALL_TABLE_BYTES = 256 * 2**20
PENDING_SHARE = 0.25


def start(writer: DataStreamWriter, root: str, every: str | None) -> StreamingQuery:
    """Start a streaming query with the trigger interval ``every``, such as ``"5 minutes"``.

    Without an interval, the query processes all available data and stops.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        writer.option("checkpointLocation", f"{root}/checkpoint")
        .trigger(**trigger)
        .start()
    )


def is_committed(versions: VersionStore, micro_batch: int) -> bool:
    """Return whether the micro-batch is committed. Spark may replay the last one on restart."""
    last_id = versions.notes.get("micro_batch", -1)
    if micro_batch < last_id:
        raise RuntimeError(
            f"micro-batch {micro_batch} follows {last_id}: the checkpoint was replaced"
        )
    return micro_batch == last_id


class AppendedTable:
    """An append-only streaming sink. Reads reflect the latest commit known to this instance."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType | str):
        self._spark, self._schema = spark, schema
        self._versions = VersionStore(spark, root)

    def read(self) -> DataFrame:
        """Return all rows appended so far."""
        return self._versions.read("rows", self._schema)

    def append(self, rows: DataFrame, micro_batch: int) -> None:
        """Append a micro-batch, skipping it if it is already committed."""
        if is_committed(self._versions, micro_batch):
            return
        retained = self._versions.parts.get("rows", [])
        if len(retained) >= MAX_FOLDERS:
            # Compact only the smaller half, so the bulk of the table is rarely rewritten.
            by_size = sorted(
                retained, key=lambda folder: StoragePath(self._spark, folder).size()
            )
            to_compact = by_size[: MAX_FOLDERS // 2]
            retained = by_size[MAX_FOLDERS // 2 :]
            rows = (
                self._spark.read.schema(self._schema)
                .parquet(*to_compact)
                .unionByName(rows)
            )
        folders = [*retained, self._versions.stage(rows)]
        self._versions.commit({"rows": folders}, micro_batch=micro_batch)


class UpsertedTable:
    """A merge-on-read upsert sink. Reads reflect the latest commit known to this instance.

    ``combine`` merges rows with equal ``keys`` and must give the same result whether applied once
    or incrementally. This keeps the cost of upserting into a large table proportional to the
    changes, which are stored as deltas and merged on read until they reach a compaction threshold.
    Before the first commit, the table contains ``initial`` or is empty.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        schema: StructType | str,
        keys: ColumnNames,
        combine: Callable[[DataFrame], DataFrame],
        initial: DataFrame | None = None,
    ):
        self._spark = spark
        self._schema = schema
        self._combine = combine
        self._initial = initial
        self._key_hash = xxhash64(*map(column, to_column_names(keys))).alias(
            "_key_hash"
        )
        self._versions = VersionStore(spark, root)

    def read(self) -> DataFrame:
        """Read the table with all pending deltas merged. Unchanged rows are not shuffled."""
        if len(self._folders()) <= 1:
            return self._stored() if self._folders() else self._combine(self._stored())
        reader, (base_path, *delta_paths) = (
            self._spark.read.schema(self._schema),
            self._folders(),
        )
        base = reader.parquet(base_path).select("*", self._key_hash)
        changes = reader.parquet(*delta_paths)
        # Joining on the key hash is null-safe. Collisions are harmless: rows are combined by key.
        changed_hashes = checkpoint(changes.select(self._key_hash).distinct())
        matched_df, unmatched_df = (
            join_lookup(base, changed_hashes, "_key_hash", how, is_stored=True).drop(
                "_key_hash"
            )
            for how in ("left_semi", "left_anti")
        )
        return unmatched_df.unionByName(self._combine(matched_df.unionByName(changes)))

    def upsert(self, changes: DataFrame, micro_batch: int) -> None:
        """Upsert a micro-batch, skipping it if it is already committed."""
        if is_committed(self._versions, micro_batch):
            return
        retained = self._folders()
        if not retained or self._is_worth_rewriting():
            changes = self._stored().unionByName(changes)
            retained = []
        folders = [*retained, self._versions.stage(self._combine(changes))]
        self._versions.commit({"rows": folders}, micro_batch=micro_batch)

    def _folders(self) -> list[str]:
        return self._versions.parts.get("rows", [])

    def _stored(self) -> DataFrame:
        if self._initial is not None and not self._folders():
            return self._initial
        return self._versions.read("rows", self._schema)

    def _is_worth_rewriting(self) -> bool:
        base_size, *delta_sizes = (
            StoragePath(self._spark, folder).size() for folder in self._folders()
        )
        return (
            base_size < SMALL_TABLE_BYTES
            or sum(delta_sizes) >= PENDING_SHARE * base_size
            or len(self._folders()) >= MAX_FOLDERS
        )
