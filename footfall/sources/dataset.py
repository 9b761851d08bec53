"""Load a site's dataset: a directory with one ``<table>.parquet`` file or directory per table.

The built-in queries, which take ``(spark, data_dir)``, load their inputs through this module.
"""

import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall import schemas

# The process date that built-in queries assign to a batch by default.
DEFAULT_PROCESS_DATE = "2020-07-21"

# Streams process a backlog in micro-batches of this size, so a restart reprocesses at most one.
MICRO_BATCH_BYTES = 2**40

TABLES = {
    "page_views": schemas.VIEWS,
    "user_pageviews": schemas.HISTORY,
    "user_pageviews_copy": schemas.HISTORY_COPY,
    "user_page_history": schemas.PAGE_HISTORY,
    "view_lines": schemas.LINES,
    "export_lines": schemas.FOLDER_LINES,
    "manifest_entries": schemas.MANIFEST_ENTRIES,
    "job_runs": schemas.RUN_LOG,
    "user_traits": schemas.USER_TRAITS,
    "user_traits_copy": schemas.USER_TRAITS,
    "account_changes": schemas.ACCOUNT_CHANGES,
}


def table_path(data_dir: str, table: str) -> str:
    """Return the path of a table in the dataset."""
    return f"{data_dir}/{table}.parquet"


def load(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a dataset table with its declared schema."""
    return spark.read.schema(TABLES[table]).parquet(table_path(data_dir, table))


def load_stream(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a dataset table as a file stream with its declared schema."""
    # A streaming source path must be a directory or a glob. The braces make it a glob, so that
    # single-file tables work too.
    reader = spark.readStream.schema(TABLES[table]).option(
        "maxBytesPerTrigger", MICRO_BATCH_BYTES
    )
    return reader.parquet(table_path(data_dir, f"{{{table}}}"))


def get_latest_process_date(views: DataFrame) -> datetime.date:
    """Return the latest ``process_date``, or the default if there are no views.

    The result is a plain Python value, so filters on it can be pushed down to skip whole files.
    """
    latest_date = views.agg(F.max("process_date")).first()[0]
    return latest_date or datetime.date.fromisoformat(DEFAULT_PROCESS_DATE)
