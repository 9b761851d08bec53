"""Export production tables as acceptance fixtures with pseudonymized email addresses."""

import json

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    count,
    lit,
    regexp_replace,
    sha2,
    xxhash64,
)

from footfall import schemas
from footfall.functions.dates import DateLike, parse_process_date
from footfall.functions.numbers import total
from footfall.operators.joins import union_all
from footfall.operators.merge import merge_batch, summarize_batch
from footfall.operators.skew import (
    ROWS_PER_TASK,
    HotKeys,
    count_row_occurrences,
    estimate_task_count,
)
from footfall.session import run_concurrently
from footfall.settings import read_json_config
from footfall.sources.dataset import DEFAULT_PROCESS_DATE, load
from footfall.sources.files import read_files, require_no_input_overwrite
from footfall.sources.manifest import Manifest
from footfall.sources.storage import StoragePath
from footfall.workspace import materialize, new_folder

# Quote every field so that the reader does not trim leading or trailing whitespace.
_LOSSLESS_CSV = {
    "header": True,
    "quoteAll": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def export_fixtures(
    views: DataFrame,
    history: DataFrame,
    output_dir: str,
    process_date: DateLike,
    secret: str,
    compression: str = "gzip",
) -> str:
    """Overwrite the fixtures in ``output_dir`` and return the path of their manifest.

    Writes the CSV directories ``views``, ``history`` and ``expected`` (the merge result). Each
    email is replaced with the SHA-256 of ``secret + email``, so the same secret produces the same
    files. The secret is not exported, but it appears in query plans in Spark's event log.

    Hashed emails make up most of the data. Each file is sorted by them and a user's views are
    co-located, so ``compression`` stores each hash roughly once. Use ``none`` for plain text.

    All values round-trip through a manifest load, except that an empty page becomes null and a
    line break in a page becomes a space.
    """
    spark = views.sparkSession
    parsed_date = parse_process_date(process_date)
    if not secret:
        raise ValueError(
            "without a secret, anybody could try out addresses against the pseudonyms"
        )
    pages = regexp_replace("pages", r"[\r\n]", " ").alias("pages")
    for source in (views, history):
        require_no_input_overwrite(source, output_dir)

    def write_fixture(name: str) -> dict[str, str]:
        df, schema_name = tables[name]
        masked = df.withColumn("email", sha2(concat(lit(secret), "email"), 256))
        writer = masked.sortWithinPartitions(*df.columns).write.options(**_LOSSLESS_CSV)
        # A compressed file is read by a single task, so cap the number of records per file.
        writer = writer.options(
            compression=compression, maxRecordsPerFile=ROWS_PER_TASK
        )
        writer.mode("overwrite").csv(f"{output_dir}/{name}")
        return {"file": f"{output_dir}/{name}", "schema": schema_name}

    # The merge reuses this cached summary. A checkpoint would leave unmasked emails on disk.
    summary = summarize_batch(views, parsed_date).persist(StorageLevel.DISK_ONLY)
    try:
        tables = {
            "views": (
                _repartition_by_user(views.select("email", pages), summary, secret),
                "page_views",
            ),
            "history": (history.select(*schemas.HISTORY.names), "user_pageviews"),
            "expected": (merge_batch(history, views, parsed_date), "user_pageviews"),
        }
        entries = dict(zip(tables, run_concurrently(spark, write_fixture, tables)))
    finally:
        summary.unpersist()
    manifest_path = StoragePath(spark, f"{output_dir}/manifest.json")
    manifest_path.write_text(
        json.dumps(
            {"data": entries, "config": {"process_date": str(parsed_date)}}, indent=2
        )
    )
    return str(manifest_path)


def _repartition_by_user(
    views: DataFrame, summary: DataFrame, secret: str
) -> DataFrame:
    """Repartition views by user, salting hot keys based on the counts in ``summary``.

    The hash includes the secret so that file numbers do not leak information about the emails.
    """
    counts = summary.select("email", col("page_view").alias("count"))
    row_count = counts.agg(total("count")).first()[0]
    salted = HotKeys(views, "email", row_count, counts).salt(views)
    partition_key = xxhash64(lit(secret), "email", "_piece")
    return salted.repartition(
        estimate_task_count(views, row_count), partition_key
    ).select(*views.columns)


def masked_fixture_export(
    spark: SparkSession, data_dir: str, secret: str = "fixture-1"
) -> DataFrame:
    """Export the dataset as fixtures and read back the distinct rows with a ``copies`` count.

    The default secret is public, so use it only for testing.
    """
    views = load(spark, data_dir, "page_views")
    history = load(spark, data_dir, "user_pageviews")
    output_dir = new_folder(spark, "fixtures")
    manifest_path = export_fixtures(
        views, history, output_dir, DEFAULT_PROCESS_DATE, secret
    )
    exported = union_all(
        read_files(spark, entry.path, entry.schema).select(
            lit(entry.table).alias("folder"), "*"
        )
        for entry in Manifest.from_document(
            read_json_config(spark, manifest_path)
        ).entries
    )
    observation = Observation()
    materialized = materialize(exported.observe(observation, count("*").alias("size")))
    return count_row_occurrences(
        materialized, "email", "copies", observation.get["size"]
    )
