"""Process dates and calendar arithmetic."""

import datetime
import re

from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import datediff, greatest, lit, to_date, trunc

DateLike = datetime.date | str


def parse_process_date(value: DateLike | None) -> datetime.date:
    """Parse a process date, failing fast because an invalid one would null out users' dates."""
    if isinstance(value, datetime.date):
        return datetime.date(value.year, value.month, value.day)
    error_message = (
        f"process_date must be a real date written yyyy-MM-dd, not {value!r}"
    )
    if not isinstance(value, str) or not re.fullmatch(r"\d{4}-\d\d-\d\d", value):
        raise ValueError(error_message)
    try:
        return datetime.date.fromisoformat(value)
    except ValueError:
        raise ValueError(error_message) from None


def date_literal(value: DateLike) -> Column:
    """Validate a process date and return it as a date literal."""
    return lit(parse_process_date(value).isoformat()).cast("date")


def today(spark: SparkSession) -> datetime.date:
    """Return the current date in the session time zone.

    Call once per run so that a run spanning midnight uses a single date.
    """
    return spark.sql("VALUES (current_date())").first()[0]


def week_start(date_col: Column | str) -> Column:
    """Truncate a date to the Monday of its week."""
    return trunc(date_col, "week")


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def days_late(process_date: Column | str, arrived_at: Column | str) -> Column:
    """Return a delivery's delay in days, or 0 if it arrived by the day after its process date."""
    return greatest(datediff(to_date(arrived_at), process_date) - 1, lit(0))
