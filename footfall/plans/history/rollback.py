"""Recover from a bad run by rolling back the history and replaying each batch exactly once."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, row_number, struct

from footfall.operators.joins import join_lookup, union_all
from footfall.operators.merge import ORDER_DEPENDENT_RULES
from footfall.plans.history.nightly import (
    Delivery,
    catch_up,
    list_deliveries,
    create_scratch_history,
    publish_merged,
)
from footfall.plans.history.run_log import apply_runs
from footfall.session import create_literal_df
from footfall.sources.dataset import load
from footfall.sources.versions import PublishedTable


def repair_history(
    history: PublishedTable, views: DataFrame, version: int
) -> DataFrame:
    """Roll back to ``version``, replay the missing deliveries in date order, and return the table.

    An unknown version fails before anything changes. Each step is a single commit, so readers
    always see a consistent snapshot, and an interrupted repair can safely be rerun.
    """
    history.roll_back(version)
    return catch_up(history, views, late_rules=ORDER_DEPENDENT_RULES)


def split_at_first_duplicate(runs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split runs into those before the first rerun of a batch and those from that rerun onward."""
    run_order = struct("submitted_at", "run_id")
    attempt_number = row_number().over(
        Window.partitionBy("batch_id").orderBy(run_order)
    )
    first_duplicate = (
        runs.withColumn("nth", attempt_number)
        .filter("nth = 2")
        .agg(F.min(run_order))
        .scalar()
    )
    is_before = coalesce(run_order < first_duplicate, lit(True))
    return runs.filter(is_before), runs.filter(~is_before)


def _publish_runs(
    history: PublishedTable,
    views: DataFrame,
    deliveries: set[Delivery],
    runs: DataFrame,
) -> None:
    """Apply the runs to the history, each with its batch's latest date, and publish the result."""
    batch_ids = {row.batch_id for row in runs.select("batch_id").distinct().collect()}
    run_deliveries = {
        delivery for delivery in deliveries if delivery.batch_id in batch_ids
    }
    latest_day_by_batch = {batch_id: day for day, batch_id in sorted(run_deliveries)}
    batch_dates = create_literal_df(
        views.sparkSession,
        latest_day_by_batch.items(),
        "batch_id bigint, process_date date",
    )
    dated_runs = join_lookup(runs, batch_dates, "batch_id", "inner", is_stored=True)
    publish_merged(
        history, apply_runs(history.read(), views, dated_runs), run_deliveries
    )


def history_rollback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history at each ``stage`` of rolling back the dataset's first duplicate run.

    The stages are ``faulty`` (after all successful runs), ``restored`` (rolled back to just before
    the duplicate run) and ``repaired`` (after replaying the missing deliveries).
    """
    history = create_scratch_history(spark, data_dir)
    views = load(spark, data_dir, "page_views")
    deliveries = list_deliveries(views)
    successful_runs = load(spark, data_dir, "job_runs").filter(
        col("status") == "succeeded"
    )
    for runs in split_at_first_duplicate(successful_runs):
        _publish_runs(history, views, deliveries, runs)

    stages = {"faulty": history.read()}
    history.roll_back(history.versions.number - 1)
    stages["restored"] = history.read()
    stages["repaired"] = catch_up(history, views, late_rules=ORDER_DEPENDENT_RULES)
    return union_all(
        snapshot.select(lit(stage).alias("stage"), "*")
        for stage, snapshot in stages.items()
    )
