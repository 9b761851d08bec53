"""Repair a table copy by rewriting only the month partitions that differ from the source."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, year
from pyspark.sql.types import IntegerType, StructField, StructType

from footfall.functions.columns import column
from footfall.operators.fingerprint import compare_fingerprints
from footfall.sources.files import require_no_input_overwrite

# The partition column, as yyyyMM (202007 for July 2020), or 0 for rows with a null date.
MONTH_COLUMN = "copy_month"


def write_by_month(df: DataFrame, path: str, date_col: str) -> None:
    """Write ``df`` partitioned by month of ``date_col``, overwriting only the months it contains."""
    require_no_input_overwrite(df, path)
    # Rebalance so that a small month is written as one file and a large one is split across tasks.
    writer = (
        df.withColumn(MONTH_COLUMN, _month(date_col))
        .hint("rebalance", MONTH_COLUMN)
        .write.partitionBy(MONTH_COLUMN)
    )
    writer.option("partitionOverwriteMode", "dynamic").mode("overwrite").parquet(path)


def read_by_month(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a table written by :func:`write_by_month`, including its partition column."""
    return spark.read.schema(
        StructType([*schema, StructField(MONTH_COLUMN, IntegerType())])
    ).parquet(path)


def sync_changed_months(source: DataFrame, path: str, date_col: str) -> list[int]:
    """Sync the copy at ``path`` with ``source`` and return the months that were rewritten.

    The tables are compared by one fingerprint per month. Matching partitions are not touched, so an
    interrupted repair is safe to rerun. Partitions that exist only in the copy are emptied.
    """
    target = read_by_month(source.sparkSession, path, source.schema)
    source_with_month = source.withColumn(MONTH_COLUMN, _month(date_col))
    comparison = compare_fingerprints(
        source_with_month, target, MONTH_COLUMN, col(MONTH_COLUMN)
    )
    changed_months = dict(
        comparison.filter(~col("is_equal")).select(MONTH_COLUMN, "left_rows").collect()
    )
    if months_to_copy := [
        month for month, source_count in changed_months.items() if source_count
    ]:
        write_by_month(
            source.filter(_month(date_col).isin(months_to_copy)), path, date_col
        )
    for month in changed_months.keys() - set(months_to_copy):
        source.limit(0).write.mode("overwrite").parquet(
            f"{path}/{MONTH_COLUMN}={month}"
        )
    return sorted(changed_months)


def _month(date_col: str) -> Column:
    return coalesce(100 * year(column(date_col)) + F.month(column(date_col)), lit(0))
