"""Date operators. The number of distinct dates is bounded by the calendar, not by table size."""

import datetime
from collections.abc import Sequence
from itertools import groupby

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_get,
    bit_or,
    call_function,
    col,
    collect_set,
    concat,
    count_if,
    date_sub,
    datediff,
    lit,
    sort_array,
    split,
    when,
)

from footfall.functions.columns import ColumnNames, to_column_names, column
from footfall.functions.dates import date_literal
from footfall.functions.numbers import total

_DAYS_PER_WORD = 64

# Above this bitmap width, it is cheaper to shuffle each task's few dates as a set.
MAX_BITMAP_WORDS = 12


def distinct_days(
    views: DataFrame, day: Column | str = "process_date"
) -> list[datetime.date]:
    """Return the distinct non-null values of ``day`` in ascending order."""
    return sorted(value for (value,) in views.select(day).dropna().distinct().collect())


def last_day_literal(days: Sequence[datetime.date]) -> Column:
    """Return the last of ``days`` as a date literal, or null if ``days`` is empty."""
    return date_literal(days[-1]) if days else lit(None).cast("date")


def collect_days(day: Column, days: Sequence[datetime.date]) -> Column:
    """Aggregate a group's distinct values of ``day`` into an ascending array.

    ``days`` must list every date in the input (see :func:`distinct_days`), so each can be given a
    bit. Unlike a set, a bitmap has a fixed size, so Spark uses hash aggregation and avoids a sort.
    """
    day_chunks = [
        list(chunk)
        for _, chunk in groupby(
            days, lambda date: (date - days[0]).days // _DAYS_PER_WORD
        )
    ]
    if not 0 < len(day_chunks) <= MAX_BITMAP_WORDS:
        return sort_array(collect_set(day))

    def aggregate_chunk(chunk: list[datetime.date]) -> Column:
        start = date_literal(chunk[0])
        end = date_literal(chunk[-1])
        bit = call_function("shiftleft", lit(1).cast("bigint"), datediff(day, start))
        bitmap = bit_or(when(day.between(start, end), bit))
        candidate_days = split(lit(",".join(map(str, chunk))), ",").cast("array<date>")
        present_days = F.filter(
            candidate_days, lambda date: bit_get(bitmap, datediff(date, start)) == 1
        )
        return when(bitmap.isNotNull(), present_days).otherwise(array())

    return concat(*map(aggregate_chunk, day_chunks))


def fill_calendar(daily_counts: DataFrame, days: Sequence[datetime.date]) -> DataFrame:
    """Sum the counts per ``process_date``, filling missing dates with zeros.

    The calendar runs from the first to the last of ``days``. Null dates are grouped into one row.
    """
    num_days = (days[-1] - days[0]).days + 1 if days else 0
    calendar = daily_counts.sparkSession.range(num_days, numPartitions=1).select(
        date_sub(last_day_literal(days), col("id").cast("int")).alias("process_date")
    )
    count_columns = [name for name in daily_counts.columns if name != "process_date"]
    return (
        daily_counts.unionByName(calendar, allowMissingColumns=True)
        .groupBy("process_date")
        .agg(*[total(column(name)).alias(name) for name in count_columns])
    )


def merge_intervals(
    intervals: DataFrame, keys: ColumnNames, max_gap_days: int
) -> DataFrame:
    """Merge each key's intervals that overlap or are at most ``max_gap_days`` apart.

    An interval has a ``first_date``, a ``last_date`` and ``views``. Merging incrementally gives the
    same result as merging in one pass, so late-arriving days can be added to merged intervals.
    Pass one row per key and day, not one per view, so the date range bounds each window partition.
    """
    keys = list(map(column, to_column_names(keys)))
    window = Window.partitionBy(*keys).orderBy("first_date", "last_date")
    max_previous_end = F.max("last_date").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        intervals.withColumn(
            "_starts", datediff("first_date", max_previous_end) > max_gap_days
        )
        .withColumn("_spell", count_if("_starts").over(window))
        .groupBy(*keys, "_spell")
        .agg(
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("views").alias("views"),
        )
        .drop("_spell")
    )
