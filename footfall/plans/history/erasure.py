"""Delete users who requested erasure (right to be forgotten). Merges never delete users."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit

from footfall.functions.addresses import address_key, normalize_email
from footfall.operators.joins import join_lookup, union_all
from footfall.session import run_concurrently
from footfall.sources.dataset import load
from footfall.sources.files import write_snapshot
from footfall.workspace import checkpoint, new_folder


def erase_users(
    account_changes: DataFrame, tables: Mapping[str, DataFrame], output_path: str
) -> DataFrame:
    """Write each table, without the erased users' rows, to ``<output_path>/<table name>``.

    Emails are matched ignoring case and surrounding whitespace; renames are not followed. Returns
    an audit report with one row per erased email: its number of ``requests``, and a column per
    table with the number of rows removed. The caller must clean up the old table versions.
    """
    spark = account_changes.sparkSession
    erasure_requests = checkpoint(
        account_changes.filter(col("kind") == "erase")
        .select(address_key(col("email")).alias("_address"))
        .dropna()
        .groupBy("_address")
        .agg(count("*").alias("requests"))
    )
    join_key = normalize_email(col("email")).alias("_address")

    def write_retained_rows(name: str) -> None:
        df = tables[name].select("*", join_key)
        retained = join_lookup(
            df, erasure_requests, "_address", "left_anti", is_stored=True
        )
        write_snapshot(retained.drop("_address"), f"{output_path}/{name}")

    run_concurrently(spark, write_retained_rows, tables)

    indexed_tables = enumerate(tables.values())
    emails = union_all(
        df.select(join_key, lit(index).alias("table")) for index, df in indexed_tables
    )
    emails = join_lookup(
        emails, erasure_requests, "_address", "left_semi", is_stored=True
    )
    removed_counts = [
        count_if(col("table") == index).alias(name) for index, name in enumerate(tables)
    ]
    return (
        emails.unionByName(erasure_requests, allowMissingColumns=True)
        .groupBy(col("_address").alias("email"))
        .agg(F.sum("requests").alias("requests"), *removed_counts)
        .dropna(subset="requests")
    )


def user_erasure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Copy the dataset's histories and views without erased users, and return the audit report."""
    report_columns = {
        "user_pageviews": "history_rows",
        "user_page_history": "page_history_rows",
        "page_views": "view_rows",
    }
    tables = {name: load(spark, data_dir, name) for name in report_columns}
    changes = load(spark, data_dir, "account_changes")
    return erase_users(
        changes, tables, new_folder(spark, "erasure")
    ).withColumnsRenamed(report_columns)
