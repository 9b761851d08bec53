"""Archive every delivered batch, partitioned by date, so that any day can be reprocessed."""

import re
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, spark_partition_id
from pyspark.sql.types import StructType

from footfall import schemas
from footfall.functions.dates import (
    DateLike,
    parse_process_date,
    date_literal,
    days_late,
)
from footfall.sources.catalog import (
    scratch_table_name,
    read_table,
    register_external_table,
    quote_table_name,
    table_location,
)
from footfall.sources.dataset import load
from footfall.sources.storage import StoragePath
from footfall.workspace import new_folder

_PARTITION_COLUMNS = ["process_date", "batch_id"]

# Spark lists a table's partition columns last.
_ARCHIVE_SCHEMA = StructType(
    sorted(schemas.VIEWS, key=lambda field: field.name in _PARTITION_COLUMNS)
)

# Rebalance when a load would exceed this multiple of the file count for perfectly sorted input.
_FILE_COUNT_TOLERANCE = 2

# Marker file for a partition whose views are now stored or aggregated elsewhere.
_SUPERSEDED_MARKER = "_SUPERSEDED"


class Partition(NamedTuple):
    """An archive partition, identified by process date and batch ID."""

    day: str
    batch_id: int

    @classmethod
    def parse(cls, path: str) -> "Partition":
        """Parse the partition values from a path."""
        day, batch_id = re.findall(r"process_date=([^/]+)/batch_id=(-?\d+)", path)[-1]
        return cls(day, int(batch_id))

    @property
    def folder(self) -> str:
        """The partition path, relative to the archive root."""
        return f"process_date={self.day}/batch_id={self.batch_id}"

    @property
    def spec(self) -> str:
        """The partition spec for use in SQL statements."""
        day = parse_process_date(self.day)
        return f"PARTITION (process_date = '{day}', batch_id = '{self.batch_id}')"


def archive_batches(views: DataFrame, table: str, path: str) -> DataFrame:
    """Load complete batches into the external archive ``table`` at ``path`` and return the table.

    The archive is partitioned by date and batch, and a load overwrites only the partitions in its
    input. Late-arriving batches are therefore added to their date, and reruns create no duplicates.
    If a batch is redelivered under another date, its old partition is dropped from the table but
    stays in storage, so read the archive through the table rather than by path.
    """
    spark = views.sparkSession
    root = StoragePath(spark, path)
    register_external_table(spark, table, path, _ARCHIVE_SCHEMA, _PARTITION_COLUMNS)
    loaded = _write_partitions(views, path)

    # List only the loaded batches, unless the catalog has no partitions and all must be recovered.
    needs_recovery = spark.sql(f"SHOW PARTITIONS {quote_table_name(table)}").isEmpty()
    batch_ids = {part.batch_id for part in loaded}
    batch_glob = "*" if needs_recovery else "{" + ",".join(map(str, batch_ids)) + "}"

    def discover_partitions(suffix: str = "") -> set[Partition]:
        return set(
            map(
                Partition.parse,
                root.matches(f"process_date=*/batch_id={batch_glob}{suffix}"),
            )
        )

    discovered = discover_partitions()
    superseded = discover_partitions(f"/{_SUPERSEDED_MARKER}")
    stale = {part for part in discovered - loaded if part.batch_id in batch_ids}
    retire_partitions(spark, table, stale)
    if specs := [part.spec for part in discovered - superseded - stale]:
        spark.sql(
            f"ALTER TABLE {quote_table_name(table)} ADD IF NOT EXISTS {' '.join(specs)}"
        )
    return read_table(spark, table)


def list_partitions(spark: SparkSession, table: str) -> set[Partition]:
    """Return the partitions registered in the catalog for the archive table."""
    rows = spark.sql(f"SHOW PARTITIONS {quote_table_name(table)}").collect()
    return {Partition.parse(row.partition) for row in rows}


def retire_partitions(
    spark: SparkSession, table: str, partitions: set[Partition]
) -> None:
    """Mark partitions as superseded and drop them from the table, without deleting their files."""
    if not partitions:
        return
    root = StoragePath(spark, table_location(spark, table))
    for part in partitions:
        (root / part.folder / _SUPERSEDED_MARKER).write_text("")
    specs = ", ".join(part.spec for part in partitions)
    spark.sql(f"ALTER TABLE {quote_table_name(table)} DROP IF EXISTS {specs}")


def read_archived_day(
    spark: SparkSession, table: str, process_date: DateLike
) -> DataFrame:
    """Read all views for one date, including late-arriving batches, using partition pruning."""
    return read_table(spark, table).filter(
        col("process_date") == date_literal(process_date)
    )


def describe_batches(views: DataFrame) -> DataFrame:
    """Return the view count, distinct user count and last file's arrival delay per date and batch."""
    return (
        views.groupBy(*_PARTITION_COLUMNS)
        .agg(
            count("*").alias("views"),
            count_distinct("email").alias("users"),
            F.max("arrived_at").alias("last_arrival"),
        )
        .withColumn("days_late", days_late("process_date", "last_arrival"))
    )


def _write_partitions(views: DataFrame, path: str) -> set[Partition]:
    """Write ``views`` with dynamic partition overwrite and return the partitions written."""
    # This collects one row per batch and date, the same granularity as the catalog's partition list.
    partition_stats = (
        views.select(*_PARTITION_COLUMNS, spark_partition_id().alias("task"))
        .groupBy(*_PARTITION_COLUMNS)
        .agg(count_distinct("task").alias("files"), F.max("task").alias("last_task"))
        .collect()
    )
    if any(None in (row.process_date, row.batch_id) for row in partition_stats):
        raise ValueError("every archived view needs a process_date and a batch_id")

    # Input clustered by batch produces large files without a shuffle. Interleaved input would
    # produce a file per task and batch; rebalancing avoids small files and splits skewed batches.
    df = views.select(*_ARCHIVE_SCHEMA.names)
    num_tasks = 1 + max((row.last_task for row in partition_stats), default=0)
    if sum(row.files for row in partition_stats) > _FILE_COUNT_TOLERANCE * (
        num_tasks + len(partition_stats)
    ):
        df = df.hint("rebalance", *_PARTITION_COLUMNS)
    writer = df.write.partitionBy(*_PARTITION_COLUMNS).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.mode("overwrite").parquet(path)
    return {
        Partition(row.process_date.isoformat(), row.batch_id) for row in partition_stats
    }


def view_archive_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all of the dataset's batches into a new archive table and summarize its contents."""
    views = load(spark, data_dir, "page_views")
    table = scratch_table_name(spark, "view_archive")
    path = new_folder(spark, "view_archive")
    return describe_batches(archive_batches(views, table, path))
