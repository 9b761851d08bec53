"""Merge rules that compute a history column's new value from its stored and incoming values."""

from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, greatest, least, when

from footfall.functions.numbers import null_as_zero


class MergeCell(NamedTuple):
    """Merge inputs for one column of one row. A side with no matching key is null."""

    stored: Column
    incoming: Column
    in_batch: Column


MergeRule = Callable[[MergeCell], Column]


def add(cell: MergeCell) -> Column:
    """Sum the stored and incoming values, treating null as 0."""
    return null_as_zero(cell.stored) + null_as_zero(cell.incoming)


def keep_first(cell: MergeCell) -> Column:
    """Keep the stored value, falling back to the incoming value if it is null."""
    return coalesce(cell.stored, cell.incoming)


def take_latest(cell: MergeCell) -> Column:
    """Use the incoming value for every key in the batch, even if a backfill lowers the value."""
    return when(cell.in_batch, cell.incoming).otherwise(cell.stored)


def smallest(cell: MergeCell) -> Column:
    """Return the smaller value, ignoring nulls. The result is independent of batch order."""
    return least(cell.stored, cell.incoming)


def largest(cell: MergeCell) -> Column:
    """Return the larger value, ignoring nulls. The result is independent of batch order."""
    return greatest(cell.stored, cell.incoming)
