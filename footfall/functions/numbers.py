"""Numeric helpers for counts, orders of magnitude and float comparison."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, isnan, length, lit, rpad, when


def null_as_zero(value: Column | str) -> Column:
    """Replace null with 0."""
    return coalesce(value, lit(0))


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when there are no non-null values."""
    return null_as_zero(F.sum(value))


def magnitude(count: Column) -> Column:
    """Round ``count`` down to a power of ten, or return 0 if it is less than 1.

    Uses the digit count because a logarithm loses precision for large counts just below a power
    of ten.
    """
    power_of_ten = rpad(lit("1"), length(count.cast("string")), "0")
    return when(count >= 1, power_of_ten).otherwise("0").cast("bigint")


def nan_as_null(value: Column) -> Column:
    """Replace NaN with null."""
    return when(~isnan(value), value)


def is_close(left: Column, right: Column, rel_tol: float, abs_tol: float) -> Column:
    """Check whether two floats are both null, equal, or finite and within the larger tolerance."""
    max_abs = greatest(F.abs(left), F.abs(right))
    within_tol = F.abs(left - right) <= greatest(lit(abs_tol), max_abs * rel_tol)
    return left.eqNullSafe(right) | coalesce(
        within_tol & (max_abs < float("inf")), lit(False)
    )
