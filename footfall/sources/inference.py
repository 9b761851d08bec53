"""Infer column types from a full scan of string columns.

Spark's built-in inference treats ``2020`` as a date when mixed with real dates, and ``1d`` as a
number, so its reader produces values that are not in the source. Here a column is assigned a type
only if every value matches that type's standard format.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    bit_and,
    coalesce,
    col,
    count,
    lit,
    octet_length,
    posexplode,
    when,
)
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from footfall.functions.columns import column
from footfall.functions.numbers import null_as_zero
from footfall.functions.parsing import parse_strict
from footfall.operators.joins import union_all
from footfall.operators.profile import list_columns
from footfall.session import create_literal_df

_INT = IntegerType()
_BIGINT = LongType()
_DOUBLE = DoubleType()
_DATE, _TIMESTAMP = DateType(), TimestampType()

# Candidate types in order of preference, each mapped to the types it can be widened to.
_CANDIDATE_TYPES = {
    _INT: (_BIGINT, _DOUBLE),
    _BIGINT: (_DOUBLE,),
    _DOUBLE: (),
    _DATE: (_TIMESTAMP,),
    _TIMESTAMP: (),
    BooleanType(): (),
}
_TYPE_BITS = {data_type: 1 << i for i, data_type in enumerate(_CANDIDATE_TYPES)}


def infer_column_types(
    spark: SparkSession, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return one row per string column in ``tables``, with its ``data_type`` and ``filled_rows``.

    The type is the first of int, bigint, double, date, timestamp and boolean that matches every
    non-null value, falling back to string. There is no sampling, so loading with the inferred types
    loses no values. All tables share one scan, in which each task emits two aggregates per column.
    """
    cell_dfs = [create_literal_df(spark, [], "table_no int, pos int, col string")]
    for table_no, raw_df in enumerate(tables.values()):
        values = array(*map(column, raw_df.columns)).cast("array<string>")
        cell_dfs.append(
            raw_df.select(lit(table_no).alias("table_no"), posexplode(values))
        )
    column_stats = (
        union_all(cell_dfs)
        .dropna(subset="col")
        .groupBy("table_no", (col("pos") + 1).alias("column_no"))
        .agg(
            bit_and(_matching_types_mask(col("col"))).alias("fits"),
            count("*").alias("filled"),
        )
    )
    matching_types = [
        when(col("fits").bitwiseAND(bit) != 0, data_type.simpleString())
        for data_type, bit in _TYPE_BITS.items()
    ]
    return list_columns(spark, tables, column_stats).select(
        "table_name",
        "column_no",
        "column_name",
        coalesce(*matching_types, lit("string")).alias("data_type"),
        null_as_zero("filled").alias("filled_rows"),
    )


def infer_schema(raw_df: DataFrame) -> StructType:
    """Infer the schema of a single DataFrame using :func:`infer_column_types`."""
    types_by_name = {
        data_type.simpleString(): data_type
        for data_type in (*_CANDIDATE_TYPES, StringType())
    }
    inferred_columns = sorted(
        infer_column_types(raw_df.sparkSession, {"": raw_df}).collect()
    )
    types = [types_by_name[row.data_type] for row in inferred_columns]
    return StructType(list(map(StructField, raw_df.columns, types)))


def _matching_types_mask(value: Column) -> Column:
    """Return a bitmask of the candidate types that ``value`` can be parsed as."""
    # Two cheap checks avoid most parsing: no number has dashes in the same positions as a date,
    # and the longest non-string value that starts with a letter is ``Infinity``.
    is_date_like = (value.substr(5, 1) == "-") & (value.substr(8, 1) == "-")
    mask = when((value >= "A") & (octet_length(value) > len("Infinity")), 0)
    for data_type, wider_types in _CANDIDATE_TYPES.items():
        is_candidate = is_date_like == (data_type in (_DATE, _TIMESTAMP))
        bits = sum(
            _TYPE_BITS[compatible_type] for compatible_type in (data_type, *wider_types)
        )
        mask = mask.when(
            is_candidate & parse_strict(value, data_type).isNotNull(), bits
        )
    return mask.otherwise(0)
