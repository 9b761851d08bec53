"""Table profiling with exact column statistics."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count_if,
    inline,
    lit,
    struct,
    when,
)

from footfall.functions.columns import ColumnNames, column
from footfall.functions.numbers import total
from footfall.operators.compare import prepare_for_comparison
from footfall.operators.joins import union_all
from footfall.session import create_literal_df

# Metadata key for a column's original name in the file, set if the column had to be renamed.
WRITTEN_NAME = "written_name"

_COLUMN_LIST_SCHEMA = "table_name string, column_no int, column_name string, data_type string, table_no int"
_COUNT_COLUMNS = ("row_count", "null_count", "distinct_count")


def profile_tables(spark: SparkSession, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per column of each table, with its type and row, null and distinct counts.

    The cells of all tables are counted in one aggregation, so the number of stages does not grow
    with the number of tables or columns.
    """
    cells = union_all(
        [
            create_literal_df(
                spark, [], "table_no int, column_no int, is_null boolean"
            ),
            *[
                _unpivot_cells(df, table_no)
                for table_no, df in enumerate(tables.values())
            ],
        ]
    )
    is_null = col("is_null")
    stats = (
        cells.groupBy(*map(column, cells.columns))
        .count()
        .groupBy("table_no", "column_no")
        .agg(
            F.sum("count").alias("row_count"),
            total(when(is_null, col("count"))).alias("null_count"),
            count_if(~is_null).alias("distinct_count"),
        )
    )
    return list_columns(spark, tables, stats).fillna(0, _COUNT_COLUMNS)


def list_columns(
    spark: SparkSession, tables: Mapping[str, DataFrame], stats: DataFrame
) -> DataFrame:
    """List every column of the named tables with its type, left-joined with ``stats``.

    ``stats`` is keyed by ``table_no`` (0-based) and ``column_no`` (1-based). It has at most one row
    per column, so it is broadcast.
    """
    column_info = [
        (
            name,
            column_no,
            field.metadata.get(WRITTEN_NAME, field.name),
            data_type,
            table_no,
        )
        for table_no, (name, df) in enumerate(tables.items())
        for column_no, (field, (_, data_type)) in enumerate(
            zip(df.schema, df.dtypes), start=1
        )
    ]
    columns_df = create_literal_df(spark, column_info, _COLUMN_LIST_SCHEMA)
    keys = ["table_no", "column_no"]
    return columns_df.join(broadcast(stats), keys, "left").select(
        *columns_df.drop("table_no").columns, *stats.drop(*keys).columns
    )


def compare_profiles(
    left: DataFrame, right: DataFrame, exclude: ColumnNames = None
) -> DataFrame:
    """Return both sides' row, null and distinct counts per column, to help locate discrepancies."""
    sides = dict(zip(("left", "right"), prepare_for_comparison(left, right, exclude)))
    counts = [
        total(when(col("table_name") == side, col(count_col))).alias(f"{side}_{suffix}")
        for count_col, suffix in zip(_COUNT_COLUMNS, ("rows", "nulls", "distinct"))
        for side in sides
    ]
    return profile_tables(left.sparkSession, sides).groupBy("column_name").agg(*counts)


def _unpivot_cells(df: DataFrame, table_no: int) -> DataFrame:
    """Unpivot to one row per cell. Each value keeps its type, in a column named after that type."""
    types = {field.dataType.simpleString(): field.dataType for field in df.schema}

    def build_cell_struct(column_no: int, name: str, column_type: str) -> Column:
        value_cols = [
            (
                column(name) if type_name == column_type else lit(None).cast(data_type)
            ).alias(type_name)
            for type_name, data_type in types.items()
        ]
        is_null = column(name).isNull().alias("is_null")
        return struct(lit(column_no).alias("column_no"), is_null, *value_cols)

    cells = [
        build_cell_struct(column_no, *field)
        for column_no, field in enumerate(df.dtypes, start=1)
    ]
    return df.select(lit(table_no).alias("table_no"), inline(array(*cells)))
