"""Managed and external Parquet tables in the session's catalog.

Tables are named ``table`` or ``database.table``.
"""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from footfall import schemas
from footfall.functions.columns import quote
from footfall.sources.files import require_no_input_overwrite, write_snapshot
from footfall.sources.storage import StoragePath
from footfall.workspace import shared_folder, unique_name

log = logging.getLogger(__name__)

# Marker file that identifies a directory written by ``save_table``.
_SAVED_TABLE_MARKER = "_SAVED_TABLE"


@dataclass(frozen=True)
class BucketSpec:
    """Specification for bucketing a table by ``keys``, so that joins on them avoid shuffling it."""

    keys: list[str]
    count: int

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition ``df`` into one partition per bucket."""
        return df.repartition(self.count, *map(quote, self.keys))


@dataclass(frozen=True)
class Namespace:
    """Maps logical table names to catalog names. By default, names are unchanged.

    ``prefix`` is prepended to explicit database names to isolate test runs from production.
    Unqualified names resolve to the ``home`` database, or to the session's current one. New
    databases are created under ``warehouse``, or under the session's warehouse directory.
    """

    prefix: str = ""
    home: str | None = None
    warehouse: str | None = None

    @classmethod
    def private(cls, spark: SparkSession) -> "Namespace":
        """Create a unique namespace stored in the session's shared directory."""
        name = unique_name("footfall")
        return cls(prefix=f"{name}_", home=name, warehouse=shared_folder(spark))

    def resolve(self, table: str) -> str:
        """Return the catalog name for a logical table name."""
        if "." in table:
            return self.prefix + table
        return f"{self.home}.{table}" if self.home else table

    def prepare(self, spark: SparkSession, table: str) -> str:
        """Return the table's catalog name, creating its database if needed."""
        name = self.resolve(table)
        _ensure_database(spark, name, self.warehouse)
        return name


def scratch_table_name(spark: SparkSession, table: str) -> str:
    """Return a qualified name in a new scratch database, for callers that specify no destination."""
    return Namespace.private(spark).prepare(spark, table)


def quote_table_name(table: str) -> str:
    """Quote a table name for use in a SQL statement."""
    return ".".join(quote(part) for part in table.split("."))


def get_database_name(table: str) -> str | None:
    """Return the database part of a table name, or ``None`` if it is unqualified."""
    return table.rpartition(".")[0] or None


def database_exists_for(spark: SparkSession, table: str) -> bool:
    """Return whether the table's database exists. Always true for an unqualified name."""
    database = get_database_name(table)
    return database is None or spark.catalog.databaseExists(quote_table_name(database))


def table_exists(spark: SparkSession, table: str) -> bool:
    """Return whether a table or view with this name exists in the catalog."""
    return spark.catalog.tableExists(quote_table_name(table))


def read_table(spark: SparkSession, table: str) -> DataFrame:
    """Read the table, refreshing its file listing first in case another job changed it."""
    spark.catalog.refreshTable(quote_table_name(table))
    return spark.table(quote_table_name(table))


def table_location(spark: SparkSession, table: str) -> str | None:
    """Return the table's storage location, or ``None`` for a view."""
    location = _describe_table(spark, table).get("Location")
    return location and str(StoragePath(spark, location))


def save_table(
    df: DataFrame,
    table: str,
    buckets: BucketSpec | None = None,
    warehouse: str | None = None,
) -> DataFrame:
    """Replace the managed table's data and schema, and return the new table.

    A missing database is created under ``warehouse`` or the session's warehouse directory.

    Data is written to a staging table that is renamed only once complete, so a failed write leaves
    the existing table intact. If an earlier process saved a table here that is no longer in the
    catalog, its orphaned directory is renamed and must be deleted manually.
    """
    spark = df.sparkSession
    if table_exists(spark, table) and (location := table_location(spark, table)):
        require_no_input_overwrite(df, location)
    _ensure_database(spark, table, warehouse)
    staging_table = unique_name(f"{table}_draft")
    spark.sql(_create_statement(staging_table, df.schema, buckets))
    try:
        (buckets.arrange(df) if buckets else df).write.insertInto(
            quote_table_name(staging_table)
        )
        staging_dir = StoragePath(spark, table_location(spark, staging_table))
        (staging_dir / _SAVED_TABLE_MARKER).create_text("")
    except Exception:
        drop_table(spark, staging_table)
        raise
    drop_table(spark, table)
    orphaned_dir = staging_dir.parent / table.rpartition(".")[2].lower()
    if (orphaned_dir / _SAVED_TABLE_MARKER).exists():
        backup_dir = orphaned_dir.move_to(unique_name(f"{orphaned_dir}_replaced"))
        log.warning(
            "the catalog had forgotten %s; its old files are now in %s",
            table,
            backup_dir,
        )
    spark.sql(
        f"ALTER TABLE {quote_table_name(staging_table)} RENAME TO {quote_table_name(table)}"
    )
    return spark.table(quote_table_name(table))


def register_external_table(
    spark: SparkSession,
    table: str,
    path: str,
    schema: StructType = schemas.HISTORY,
    partition_by: Sequence[str] = (),
) -> None:
    """Register the Parquet data at ``path`` as an external table with ``schema``, without copying.

    If an external table with the same name and columns exists, its location is set to ``path``
    in a single catalog operation, so that readers never find it missing.
    """
    sql_args = {"path": str(StoragePath(spark, path))}
    if not table_exists(spark, table):
        _ensure_database(spark, table)
        statement = _create_statement(table, schema)
        if partition_by:
            statement += f" PARTITIONED BY {_column_list(partition_by)}"
        spark.sql(f"{statement} LOCATION :path", args=sql_args)
        return
    _require_external(spark, table)
    if (
        spark.table(quote_table_name(table)).schema.simpleString()
        != schema.simpleString()
    ):
        raise ValueError(
            f"{table} exists with other columns than {schema.simpleString()}"
        )
    spark.sql(
        f"ALTER TABLE {quote_table_name(table)} SET LOCATION :path", args=sql_args
    )


def overwrite_external_table(df: DataFrame, table: str) -> DataFrame:
    """Overwrite an external table's files in place and return the refreshed table.

    The old data cannot be recovered, and readers see missing data during the write. Use a
    ``PublishedTable`` to avoid both problems.
    """
    spark = df.sparkSession
    _require_external(spark, table)
    write_snapshot(df, table_location(spark, table))
    return read_table(spark, table)


@contextmanager
def bucketed_folder(
    spark: SparkSession,
    base_table: str,
    path: str,
    schema: StructType,
    buckets: BucketSpec,
) -> Iterator[str]:
    """Create a temporary external table over ``path``, since Spark bucketing requires a table.

    Yields its quoted name, in the same database as ``base_table``. Files written through the
    table and DataFrames that read it remain valid after it is dropped.
    """
    temp_table = unique_name(base_table)
    sql_args = {"path": str(StoragePath(spark, path))}
    spark.sql(
        f"{_create_statement(temp_table, schema, buckets)} LOCATION :path",
        args=sql_args,
    )
    try:
        yield quote_table_name(temp_table)
    finally:
        drop_table(spark, temp_table)


def drop_table(spark: SparkSession, table: str) -> None:
    """Drop the table if it exists. Files are deleted for managed tables, but not external ones."""
    spark.sql(f"DROP TABLE IF EXISTS {quote_table_name(table)}")


def drop_database_if_empty(spark: SparkSession, database: str) -> None:
    """Drop the database if it is empty, unless it is the default or current database."""
    if database.lower() in ("default", spark.catalog.currentDatabase().lower()):
        return
    try:
        spark.sql(f"DROP DATABASE IF EXISTS {quote_table_name(database)} RESTRICT")
    except AnalysisException as exc:
        if exc.getCondition() != "SCHEMA_NOT_EMPTY":
            raise


def _ensure_database(
    spark: SparkSession, table: str, warehouse: str | None = None
) -> None:
    if database_exists_for(spark, table):
        return
    database = get_database_name(table)
    statement = f"CREATE DATABASE IF NOT EXISTS {quote_table_name(database)}"
    if warehouse:
        spark.sql(
            f"{statement} LOCATION :path", args={"path": f"{warehouse}/{database}.db"}
        )
    else:
        spark.sql(statement)


def _require_external(spark: SparkSession, table: str) -> None:
    if _describe_table(spark, table).get("Type") != "EXTERNAL":
        raise ValueError(f"{table} exists and is not an external table")


def _create_statement(
    table: str, schema: StructType, buckets: BucketSpec | None = None
) -> str:
    statement = f"CREATE TABLE {quote_table_name(table)} ({schema.toNullable().toDDL()}) USING parquet"
    if buckets:
        statement += (
            f" CLUSTERED BY {_column_list(buckets.keys)} INTO {buckets.count:d} BUCKETS"
        )
    return statement


def _column_list(names: Sequence[str]) -> str:
    return "(" + ", ".join(map(quote, names)) + ")"


def _describe_table(spark: SparkSession, table: str) -> dict[str, str]:
    metadata_rows = spark.sql(
        f"DESCRIBE TABLE EXTENDED {quote_table_name(table)}"
    ).collect()
    return {row.col_name: row.data_type for row in metadata_rows}
