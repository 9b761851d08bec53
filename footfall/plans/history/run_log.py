"""Replay, audit and idempotently apply the runs recorded in the scheduler's run log."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    format_string,
    max_by,
    min_by,
    struct,
    when,
)
from pyspark.sql.types import DateType, StringType, StructField, StructType

from footfall import schemas
from footfall.functions.numbers import total
from footfall.functions.parsing import parse_date, parse_loose_date
from footfall.operators.joins import join_lookup
from footfall.operators.merge import merge_summary
from footfall.operators.ordering import number_rows
from footfall.plans.history.nightly import create_scratch_history
from footfall.sources.dataset import load
from footfall.sources.files import read_snapshot, write_snapshot
from footfall.sources.versions import PublishedTable
from footfall.workspace import new_folder

log = logging.getLogger(__name__)

# One row per processed request. outcome is one of applied, repeated or refused.
LEDGER_SCHEMA = StructType(
    [
        *schemas.RUN_LOG.fields,
        StructField("process_date", DateType()),
        StructField("outcome", StringType()),
        StructField("reason", StringType()),
    ]
)


def apply_runs(history: DataFrame, views: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the history with each run merged in, ordered by ``submitted_at`` and ``run_id``.

    A run merges the views for its ``batch_id`` using its own ``process_date``, which may be null.
    All runs are applied with one scan of the views and one join with the history, because each
    user's result reduces to the sum of their runs' counts, the first non-null run date, and the
    date of the last run.
    """
    runs = number_rows(
        runs.select(
            "submitted_at", "run_id", "batch_id", col("process_date").alias("run_date")
        ),
        "turn",
        ["submitted_at", "run_id"],
    )
    dated_run_order = when(col("run_date").isNotNull(), col("turn"))
    batch_stats = runs.groupBy("batch_id").agg(
        count("*").alias("times_run"),
        F.min(dated_run_order).alias("first_turn"),
        min_by("run_date", dated_run_order).alias("first_date"),
        F.max("turn").alias("last_turn"),
        max_by("run_date", "turn").alias("last_date"),
    )
    # Null emails never match on the join key, so each run inserts its own row for them. They are
    # counted per batch, then expanded to one row per run of that batch.
    is_anonymous = col("email").isNull()
    run_views = views.select("email", "batch_id")
    totals = (
        join_lookup(run_views, batch_stats, "batch_id", "inner")
        .groupBy("email", when(is_anonymous, col("batch_id")).alias("batch_id"))
        .agg(
            F.sum(when(is_anonymous, 1).otherwise(col("times_run"))).alias("page_view"),
            min_by("first_date", "first_turn").alias("created_date"),
            max_by("last_date", "last_turn").alias("last_active"),
        )
    )
    date_cols = {
        name: when(is_anonymous, col("run_date")).otherwise(col(name))
        for name in ("created_date", "last_active")
    }
    summary = join_lookup(totals, runs, "batch_id", "left", is_stored=True)
    return merge_summary(history, summary.withColumns(date_cols))


def replay_runs(
    history: DataFrame, views: DataFrame, run_log: DataFrame, path: str
) -> DataFrame:
    """Replay the succeeded runs as logged, write the resulting history to ``path`` and return it.

    Errors are reproduced: a batch that ran twice is double-counted, a backfill moves dates
    backward, and an unparseable date sets them to null.
    """
    runs = _filter_succeeded_runs(run_log).withColumn(
        "process_date", parse_loose_date(col("date_arg"))
    )
    return write_snapshot(apply_runs(history, views, runs), path)


def count_corrections(views: DataFrame, run_log: DataFrame) -> DataFrame:
    """Return the view count correction for each user miscounted by duplicate or missed merges."""
    run_counts = (
        _filter_succeeded_runs(run_log)
        .groupBy("batch_id")
        .agg(count("*").alias("times_run"))
    )
    run_views = views.select("email", "batch_id")
    return (
        join_lookup(run_views, run_counts, "batch_id", "left")
        .groupBy("email")
        .agg(count("*").alias("true_views"), total("times_run").alias("counted_views"))
        .withColumn("correction", col("true_views") - col("counted_views"))
        .filter(col("correction") != 0)
    )


def audit_runs(views: DataFrame, run_log: DataFrame) -> DataFrame:
    """Report whether each delivered or requested batch was merged once, with the correct date.

    ``verdict`` is the first match among ``no_views``, ``never_submitted``, ``never_merged``,
    ``merged_again``, ``misdated`` (the run date is not the batch's latest date) and ``ok``.
    """
    has_succeeded = col("status") == "succeeded"
    process_date = col("process_date")
    delivered = views.groupBy("batch_id").agg(
        F.max(process_date).alias("process_date"), count("*").alias("views")
    )
    requested = run_log.groupBy("batch_id").agg(
        count("*").alias("submitted_runs"),
        count_if(has_succeeded).alias("succeeded_runs"),
        F.max(when(has_succeeded, parse_loose_date(col("date_arg")))).alias("run_date"),
    )
    verdict = (
        when(col("views") == 0, "no_views")
        .when(col("submitted_runs") == 0, "never_submitted")
        .when(col("succeeded_runs") == 0, "never_merged")
        .when(col("succeeded_runs") > 1, "merged_again")
        .when(~process_date.eqNullSafe(col("run_date")), "misdated")
        .otherwise("ok")
    )
    batches = delivered.join(requested, "batch_id", "full").fillna(0)
    return batches.withColumn("verdict", verdict).drop("run_date")


def read_ledger(history: PublishedTable) -> DataFrame:
    """Return the outcome of each request that :func:`apply_requests` processed for this table."""
    return history.versions.read("ledger", LEDGER_SCHEMA)


def apply_requests(
    history: PublishedTable, views: DataFrame, requests: DataFrame
) -> DataFrame:
    """Apply each requested batch exactly once, on its first valid request, and return the table.

    A request is valid if its ``date_arg`` is a valid date in yyyy-MM-dd format. The ledger of
    outcomes is committed atomically with the snapshot, so the two stay consistent. Requests already
    in the ledger are skipped, so passing the full log on every call is idempotent.
    """
    ledger = read_ledger(history)
    new_requests = requests.join(ledger, "run_id", "left_anti")
    if history.versions.number == 0 or not new_requests.isEmpty():
        folder = history.versions.stage(
            ledger.unionByName(_build_ledger_entries(new_requests, ledger))
        )
        staged_ledger = read_snapshot(views.sparkSession, folder, LEDGER_SCHEMA)
        runs = staged_ledger.filter(col("outcome") == "applied").join(
            ledger, "run_id", "left_anti"
        )
        history.publish(
            apply_runs(history.read(), views, runs), parts={"ledger": [folder]}
        )
        log.info("published %s; its ledger is in %s", history.name, folder)
    return history.read()


def _build_ledger_entries(requests: DataFrame, ledger: DataFrame) -> DataFrame:
    """Build ledger rows with the outcome of each new request."""
    requests = requests.withColumn("process_date", parse_date(col("date_arg")))
    is_valid = col("process_date").isNotNull()
    # An applied run takes precedence, even if an earlier request for its batch arrives late.
    candidates = (
        ledger.filter(col("outcome") == "applied")
        .unionByName(requests.filter(is_valid), allowMissingColumns=True)
        .withColumn("is_new", col("outcome").isNull())
    )
    selected_runs = candidates.groupBy("batch_id").agg(
        F.min(struct("is_new", "submitted_at", "run_id"))["run_id"].alias("winner")
    )
    is_duplicate = col("run_id") != col("winner")
    outcome = (
        when(~is_valid, "refused").when(is_duplicate, "repeated").otherwise("applied")
    )
    reason = (
        when(col("date_arg").isNull(), "the process date is missing")
        .when(~is_valid, "the process date is not a real date written yyyy-MM-dd")
        .when(is_duplicate, format_string("the batch was applied by run %d", "winner"))
    )
    return (
        requests.join(selected_runs, "batch_id", "left")
        .withColumns({"outcome": outcome, "reason": reason})
        .select(*LEDGER_SCHEMA.names)
    )


def _filter_succeeded_runs(run_log: DataFrame) -> DataFrame:
    return run_log.filter(col("status") == "succeeded")


def run_log_replay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the history by replaying the dataset's run log, including its errors."""
    return replay_runs(
        load(spark, data_dir, "user_pageviews"),
        load(spark, data_dir, "page_views"),
        load(spark, data_dir, "job_runs"),
        new_folder(spark, "replayed_history"),
    )


def restartable_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply each batch requested in the dataset's run log exactly once and return the history."""
    views = load(spark, data_dir, "page_views")
    requests = load(spark, data_dir, "job_runs")
    return apply_requests(create_scratch_history(spark, data_dir), views, requests)


def run_count_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the amount to add to each user's count for the dataset's duplicate and missed runs."""
    return count_corrections(
        load(spark, data_dir, "page_views"), load(spark, data_dir, "job_runs")
    )


def batch_run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the dataset's batches for missed, duplicate and misdated merges."""
    return audit_runs(
        load(spark, data_dir, "page_views"), load(spark, data_dir, "job_runs")
    )
