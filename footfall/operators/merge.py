"""Incremental merge that upserts a batch into the history and returns the full new history.

Keys match exactly, and a key containing a null never matches. History rows are never deleted or
deduplicated: rows with a duplicate key each receive the batch's update for that key.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from footfall.functions.columns import ColumnNames, to_column_names, column
from footfall.functions.dates import DateLike, date_literal
from footfall.functions.merge_rules import (
    MergeCell,
    MergeRule,
    add,
    keep_first,
    largest,
    smallest,
    take_latest,
)
from footfall.functions.numbers import total
from footfall.operators.joins import join_evenly, join_lookup

MergeRules = Mapping[str, MergeRule]

# The nightly job assumes its runs are in order, so the current batch is the latest activity.
ORDER_DEPENDENT_RULES: MergeRules = {
    "page_view": add,
    "created_date": keep_first,
    "last_active": take_latest,
}

# With these rules, late-arriving and backfilled views produce the same history in any order.
ORDER_INDEPENDENT_RULES: MergeRules = {
    "page_view": add,
    "created_date": smallest,
    "last_active": largest,
}


def summarize_batch(
    batch: DataFrame,
    process_date: DateLike,
    keys: ColumnNames = "email",
    count_col: str = "page_view",
    sum_cols: Mapping[str, str] | None = None,
) -> DataFrame:
    """Aggregate the batch to one history row per key, with both dates set to ``process_date``.

    ``count_col`` names the row count column. ``sum_cols`` maps additional history columns to the
    batch columns that they sum.
    """
    date_col = date_literal(process_date)
    totals = [
        total(column(source)).alias(name) for name, source in (sum_cols or {}).items()
    ]
    return (
        batch.groupBy(*map(column, to_column_names(keys)))
        .agg(count("*").alias(count_col), *totals)
        .withColumns({"created_date": date_col, "last_active": date_col})
    )


def summarize_views(views: DataFrame, keys: ColumnNames = "email") -> DataFrame:
    """Aggregate views to one history row per key, dated by the min and max ``process_date``."""
    return views.groupBy(*map(column, to_column_names(keys))).agg(
        count("*").alias("page_view"),
        F.min("process_date").alias("created_date"),
        F.max("process_date").alias("last_active"),
    )


def views_to_history_rows(
    views: DataFrame, process_date: DateLike | None = None
) -> DataFrame:
    """Convert each view to a history row, using its own ``process_date`` unless one is given."""
    date_col = (
        col("process_date") if process_date is None else date_literal(process_date)
    )
    df = views.select("email", lit(1).cast("bigint"), date_col, date_col)
    return df.toDF("email", "page_view", "created_date", "last_active")


def history_agg_columns() -> list[Column]:
    """Return the aggregates that combine history rows: total views and overall date range."""
    return [
        total("page_view").alias("page_view"),
        F.min("created_date").alias("created_date"),
        F.max("last_active").alias("last_active"),
    ]


def merge_batch(
    history: DataFrame,
    batch: DataFrame,
    process_date: DateLike,
    keys: ColumnNames = "email",
    count_col: str = "page_view",
    sum_cols: Mapping[str, str] | None = None,
) -> DataFrame:
    """Upsert ``batch`` into the history. See :func:`summarize_batch` for the parameters.

    Keys in the batch have their counts and sums incremented and ``last_active`` set to
    ``process_date``. New keys are inserted. Other rows only have null counts replaced with 0.
    """
    rules = {name: add for name in (count_col, *(sum_cols or ()))}
    rules |= {"created_date": keep_first, "last_active": take_latest}
    summary = summarize_batch(batch, process_date, keys, count_col, sum_cols)
    return merge_summary(history, summary, keys, rules)


def merge_summary(
    history: DataFrame,
    summary: DataFrame,
    keys: ColumnNames = "email",
    rules: MergeRules = ORDER_DEPENDENT_RULES,
    *,
    expect_small: bool = False,
) -> DataFrame:
    """Merge ``summary``, which has one row per non-null key, using one rule per column.

    See :func:`join_history_and_summary` for ``expect_small``.
    """
    keys = to_column_names(keys)
    merged_cols = [
        expr.alias(name) for name, expr in build_merge_expressions(rules).items()
    ]
    joined = join_history_and_summary(
        history, summary, keys, rules, expect_small=expect_small
    )
    return joined.select(*map(column, keys), *merged_cols)


def build_merge_expressions(rules: MergeRules) -> dict[str, Column]:
    """Build each column's merge expression over the output of :func:`join_history_and_summary`."""
    return {
        name: rule(
            MergeCell(
                column(f"stored_{name}"), column(f"incoming_{name}"), col("in_batch")
            )
        )
        for name, rule in rules.items()
    }


def join_history_and_summary(
    history: DataFrame,
    summary: DataFrame,
    keys: ColumnNames,
    value_cols: ColumnNames,
    *,
    expect_small: bool = False,
) -> DataFrame:
    """Return the full outer join of a history and a summary on ``keys``.

    The output columns are the keys, ``stored_<name>`` and ``incoming_<name>`` for each of
    ``value_cols``, and the flags ``in_history`` and ``in_batch``.

    The history is shuffled once, and the summary keeps the partitioning from its aggregation. The
    join is only salted if the history has a hot key. A history bucketed by the keys is not
    shuffled. With ``expect_small``, the summary is measured first. If it is small enough, only the
    history rows that may match are shuffled, or none at all.
    """
    keys = to_column_names(keys)
    value_cols = to_column_names(value_cols)
    stored = _prepare_join_side(history, keys, value_cols, "stored_", "in_history")
    incoming = _prepare_join_side(summary, keys, value_cols, "incoming_", "in_batch")
    join_fn = join_lookup if expect_small else join_evenly
    flags = {flag: col(flag).isNotNull() for flag in ("in_history", "in_batch")}
    return join_fn(stored, incoming, keys, "full").withColumns(flags)


def _prepare_join_side(
    df: DataFrame, keys: list[str], value_cols: list[str], prefix: str, flag: str
) -> DataFrame:
    prefixed_cols = [column(name).alias(prefix + name) for name in value_cols]
    return df.select(*map(column, keys), *prefixed_cols, lit(True).alias(flag))
