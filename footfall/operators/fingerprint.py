"""Digest-based comparison of row groups, which shuffles one row per group instead of every row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from footfall.functions.columns import ColumnNames, column
from footfall.functions.digests import digest
from footfall.functions.numbers import total
from footfall.operators.compare import prepare_for_comparison


def fingerprint(df: DataFrame, name: str, group_by: Column) -> DataFrame:
    """Return the count (``rows``) and ``digest`` per ``group_by`` value, aliased as ``name``."""
    return df.groupBy(group_by.alias(name)).agg(
        count("*").alias("rows"), digest(df.schema).alias("digest")
    )


def compare_fingerprints(
    left: DataFrame,
    right: DataFrame,
    name: str,
    group_by: Column,
    exclude: ColumnNames = None,
) -> DataFrame:
    """Return both sides' row counts and digests per ``group_by`` value, and whether they match."""
    left, right = (
        fingerprint(df, name, group_by)
        for df in prepare_for_comparison(left, right, exclude)
    )
    return (
        left.toDF(name, "left_rows", "left_digest")
        .unionByName(
            right.toDF(name, "right_rows", "right_digest"), allowMissingColumns=True
        )
        .groupBy(column(name))
        .agg(
            total("left_rows").alias("left_rows"),
            total("right_rows").alias("right_rows"),
            F.max("left_digest").alias("left_digest"),
            F.max("right_digest").alias("right_digest"),
        )
        .withColumn("is_equal", col("left_digest").eqNullSafe(col("right_digest")))
    )
