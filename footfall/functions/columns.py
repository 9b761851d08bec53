"""Helpers for safely referencing columns whose names come from files or callers."""

from collections.abc import Iterable
from functools import reduce
from operator import and_

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnNames = str | Iterable[str] | None


def quote(name: str) -> str:
    """Quote ``name`` as a single SQL identifier, even if it contains dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def column(name: str) -> Column:
    """Reference a column by its literal name; ``F.col`` would parse a dot as field access."""
    return col(quote(name))


def to_column_names(names: ColumnNames) -> list[str]:
    """Convert a single name, an iterable of names or None to a list of column names."""
    return [names] if isinstance(names, str) else list(names or ())


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine one or more conditions with AND."""
    return reduce(and_, conditions)
