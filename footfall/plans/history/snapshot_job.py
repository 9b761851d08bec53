"""Main job: merge a folder of CSV page views with the history table into a new Parquet snapshot."""

import datetime
import logging
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from footfall.functions.dates import DateLike, parse_process_date, today
from footfall.operators.merge import merge_batch
from footfall.settings import required_setting
from footfall.sources.catalog import read_table, table_location
from footfall.sources.files import read_batch, write_snapshot

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class Snapshot:
    """The output rows and process date of a job run."""

    rows: DataFrame
    process_date: datetime.date


def run_snapshot_job(
    spark: SparkSession,
    config: Mapping[str, str] | None = None,
    *,
    page_views_path: str | None = None,
    user_pageviews_tab: str | None = None,
    output_path: str | None = None,
    process_date: DateLike | None = None,
) -> Snapshot:
    """Merge the views in ``page_views_path`` with the history table ``user_pageviews_tab``.

    The snapshot overwrites ``output_path`` and is returned. Each keyword argument overrides the
    matching key in ``config``, and all four are validated before anything is written. Neither input
    is modified, so the job is idempotent and safe to rerun after an interruption.
    """
    batch_path = required_setting("page_views_path", page_views_path, config)
    history_table = required_setting("user_pageviews_tab", user_pageviews_tab, config)
    snapshot_path = required_setting("output_path", output_path, config)
    run_date = parse_process_date(
        required_setting("process_date", process_date, config)
    )

    log.info("starting to merge %s into %s for %s", batch_path, history_table, run_date)
    snapshot = merge_batch(
        read_table(spark, history_table), read_batch(spark, batch_path), run_date
    )
    input_paths = filter(None, [batch_path, table_location(spark, history_table)])
    written_df = write_snapshot(snapshot, snapshot_path, protect=input_paths)
    log.info("completed the snapshot for %s in %s", run_date, snapshot_path)
    return Snapshot(written_df, run_date)


def run_snapshot_job_today(
    spark: SparkSession, config: Mapping[str, str] | None = None, **locations: str
) -> Snapshot:
    """Call :func:`run_snapshot_job` with the session's current date, for scheduled runs."""
    return run_snapshot_job(spark, config, process_date=today(spark), **locations)
