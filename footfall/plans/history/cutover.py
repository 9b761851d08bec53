"""Cut a history table over to a migrated copy, or roll it back, without changing the table name."""

from pyspark.sql import DataFrame, SparkSession

from footfall.sources.catalog import (
    Namespace,
    overwrite_external_table,
    scratch_table_name,
    read_table,
    register_external_table,
    save_table,
)
from footfall.sources.dataset import load
from footfall.sources.files import write_snapshot
from footfall.workspace import new_folder


def external_history_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Create an external history table, overwrite its files with the migrated copy, and return it.

    The table is read first, so Spark has the old file listing cached when the files are replaced.
    It exposes only its declared schema, although the new files have an extra column.
    """
    table = scratch_table_name(spark, "user_pageviews")
    path = new_folder(spark, "history")
    write_snapshot(load(spark, data_dir, "user_pageviews"), path)
    register_external_table(spark, table, path)
    read_table(spark, table).first()
    return overwrite_external_table(load(spark, data_dir, "user_pageviews_copy"), table)


def managed_table_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Save the migrated copy as a managed table, replace it with the original, and return it.

    The first save creates the database. The second replaces both the table's data and its schema.
    """
    namespace = Namespace.private(spark)
    table = namespace.resolve("user_pageviews")
    save_table(
        load(spark, data_dir, "user_pageviews_copy"),
        table,
        warehouse=namespace.warehouse,
    )
    return save_table(load(spark, data_dir, "user_pageviews"), table)
