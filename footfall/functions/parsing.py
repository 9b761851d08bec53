"""Parse strings into typed values. Malformed input returns null, even in ANSI mode.

Spark's built-in casts are too permissive for exported data: they accept ``2020`` as a date, ``1d``
as a number and, outside ANSI mode, ``12.5`` as the integer 12. The casts here are therefore
guarded by regex checks.
"""

import datetime

from pyspark.sql import Column
from pyspark.sql.functions import regexp_extract, try_to_date, when, year
from pyspark.sql.types import (
    BooleanType,
    DataType,
    DateType,
    FractionalType,
    IntegralType,
    TimestampNTZType,
    TimestampType,
)

_YEAR = r"(?!0000)\d{4}"
_DATE = _YEAR + r"-\d\d-\d\d"
_TIMESTAMP = _DATE + r"(?:[ T]\d\d:\d\d:\d\d(?:\.\d{1,6})?)?"

# The pattern a string must fully match before it is cast to each type family.
_TYPE_PATTERNS = (
    (IntegralType, r"[+-]?\d+"),
    (
        FractionalType,
        r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?|NaN|[+-]?Inf(?:inity)?",
    ),
    (DateType, _DATE),
    ((TimestampType, TimestampNTZType), _TIMESTAMP),
    (BooleanType, r"(?i:true|false)"),
)

_LOOSE_DATE = rf"\A *({_YEAR}(?:-\d\d?-\d\d?(?=[ T]|\z)|(?:-\d\d?)?(?= *\z)))"


def parse_strict(text: Column, data_type: DataType) -> Column:
    """Cast ``text`` to ``data_type``, returning null unless it is in the type's standard format."""
    for type_class, pattern in _TYPE_PATTERNS:
        if isinstance(data_type, type_class):
            return when(text.rlike(rf"\A(?:{pattern})\z"), text.try_cast(data_type))
    return text.try_cast(data_type)


def parse_date(text: Column, date_format: str | None = None) -> Column:
    """Parse a date strictly using ``date_format`` (default yyyy-MM-dd); return null if invalid."""
    if date_format is None:
        return parse_strict(text, DateType())
    parsed = try_to_date(text, date_format)
    return when(year(parsed).between(datetime.MINYEAR, datetime.MAXYEAR), parsed)


def parse_loose_date(text: Column) -> Column:
    """Parse a date leniently, e.g. ``2020``, ``2020-7``, `` 2020-7-5 `` or ``2020-07-05T23:30Z``.

    A missing month or day defaults to 1. Anything after a full date and a space or ``T`` is
    ignored, so a time zone never shifts the day.
    """
    return regexp_extract(text, _LOOSE_DATE, 1).try_cast(DateType())
