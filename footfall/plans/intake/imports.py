"""Import exported files as tables and profile their contents."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, inline, lit, struct, trim, when
from pyspark.sql.types import LongType, StringType, StructField

from footfall import schemas
from footfall.functions.columns import column
from footfall.functions.parsing import parse_loose_date, parse_strict
from footfall.operators.joins import union_all
from footfall.session import run_concurrently, create_literal_df
from footfall.sources.catalog import (
    Namespace,
    database_exists_for,
    read_table,
    table_exists,
)
from footfall.sources.files import Options, has_files, parse_field, read_text_fields
from footfall.sources.inference import infer_column_types
from footfall.sources.manifest import Manifest

_PARSE_FAILURES_SCHEMA = (
    "table_name string, column_name string, data_type string, "
    "filled_fields bigint, lost_fields bigint, example string"
)
_INVENTORY_SCHEMA = (
    "table_name string, table_exists boolean, database_exists boolean, row_count bigint"
)


def import_history_with_mixed_dates(spark: SparkSession, path: str) -> DataFrame:
    """Read a history CSV with mixed date formats, parsing dates on a best-effort basis.

    ``unreadable`` counts the row's non-null date fields that failed to parse.
    """
    raw_df = read_text_fields(
        spark, path, schemas.HISTORY.names, {"ignoreLeadingWhiteSpace": False}
    )
    dates = {
        name: parse_loose_date(col(name)) for name in ("created_date", "last_active")
    }
    failures = [
        (col(name).isNotNull() & date.isNull()).cast("int")
        for name, date in dates.items()
    ]
    return raw_df.select(
        "email",
        parse_strict(trim("page_view"), LongType()).alias("page_view"),
        *[date.alias(name) for name, date in dates.items()],
        sum(failures).alias("unreadable"),
    )


def describe_folders(
    spark: SparkSession, folders: Mapping[str, str], options: Options | None = None
) -> DataFrame:
    """Infer the column names and types of each named CSV ``folder``.

    ``filled_rows`` counts the rows in which the column has a value. A folder without a header has
    no columns and produces no rows.
    """

    def read_raw_csv(path: str) -> DataFrame:
        if has_files(spark, path):
            return read_text_fields(spark, path, options=options)
        return spark.range(0).select()

    tables = dict(zip(folders, run_concurrently(spark, read_raw_csv, folders.values())))
    return infer_column_types(spark, tables).withColumnRenamed("table_name", "folder")


def count_parse_failures(
    spark: SparkSession, manifest: Manifest, options: Options | None = None
) -> DataFrame:
    """Count the values in the manifest's CSV files that parse to null under their declared types.

    Return one row per declared non-string column, with its non-null count (``filled_fields``), its
    parse failure count (``lost_fields``) and the minimum failing value as an ``example``.
    """

    def build_failure_stats(table: str, field: StructField) -> Column:
        failed_value = when(parse_field(field, options).isNull(), column(field.name))
        metadata = map(lit, (table, field.name, field.dataType.simpleString()))
        aggregates = count(column(field.name)), count(failed_value), F.min(failed_value)
        return struct(*metadata, *aggregates).cast(f"struct<{_PARSE_FAILURES_SCHEMA}>")

    reports = [create_literal_df(spark, [], _PARSE_FAILURES_SCHEMA)]
    for entry in manifest.entries:
        if typed_fields := [
            field for field in entry.schema or () if field.dataType != StringType()
        ]:
            raw_df = read_text_fields(spark, entry.path, entry.schema.names, options)
            stats = array(
                *[build_failure_stats(entry.table, field) for field in typed_fields]
            )
            reports.append(raw_df.select(inline(stats)))
    return union_all(reports)


def build_table_inventory(
    spark: SparkSession, tables: Sequence[str], namespace: Namespace = Namespace()
) -> DataFrame:
    """Report whether each table and its database exist, along with the table's row count."""

    def get_table_status(name: str) -> DataFrame:
        table = namespace.resolve(name)
        if not table_exists(spark, table):
            missing_table_row = (name, False, database_exists_for(spark, table), None)
            return create_literal_df(spark, [missing_table_row], _INVENTORY_SCHEMA)
        return read_table(spark, table).agg(lit(name), lit(True), lit(True), count("*"))

    return reduce(
        DataFrame.union,
        map(get_table_status, tables),
        create_literal_df(spark, [], _INVENTORY_SCHEMA),
    )
