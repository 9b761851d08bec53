"""Declared schemas of the tables that Footfall reads and writes. Every column is nullable."""

from pyspark.sql.types import (
    ArrayType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    MapType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_COUNT = LongType()
_DATE = DateType()
_TIMESTAMP = TimestampNTZType()


def _build_schema(**types: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


# An input batch file: one row per view, with no event ID or timestamp.
BATCH = _build_schema(email=_TEXT, pages=_TEXT)

# Archived views: batch rows with their process date, batch ID and arrival time.
VIEWS = _build_schema(
    email=_TEXT, pages=_TEXT, process_date=_DATE, batch_id=_COUNT, arrived_at=_TIMESTAMP
)

# One row per user, though this is not enforced: emails may be duplicated or null.
HISTORY = _build_schema(
    email=_TEXT, page_view=_COUNT, created_date=_DATE, last_active=_DATE
)

HISTORY_COPY = StructType([*HISTORY.fields, StructField("copied_at", _TIMESTAMP)])

PAGE_HISTORY = _build_schema(
    email=_TEXT, pages=_TEXT, page_view=_COUNT, created_date=_DATE, last_active=_DATE
)

# Unparsed text files; lines are numbered from 1 within their file.
LINES = _build_schema(file_name=_TEXT, line_no=_COUNT, line=_TEXT)

FOLDER_LINES = StructType([StructField("folder", _TEXT), *LINES.fields])

MANIFEST_ENTRIES = _build_schema(table_name=_TEXT, folder=_TEXT, schema_name=_TEXT)

# The scheduler's run log; date_arg is the raw, user-entered process date.
RUN_LOG = _build_schema(
    run_id=_COUNT,
    batch_id=_COUNT,
    date_arg=_TEXT,
    submitted_at=_TIMESTAMP,
    status=_TEXT,
)

USER_TRAITS = _build_schema(
    email=_TEXT,
    score=DoubleType(),
    tags=ArrayType(_TEXT),
    settings=MapType(_TEXT, _TEXT),
    device=_build_schema(kind=_TEXT, width=IntegerType()),
)

ACCOUNT_CHANGES = _build_schema(
    change_id=_COUNT, kind=_TEXT, email=_TEXT, new_email=_TEXT, requested_at=_TIMESTAMP
)

# The schema names that a manifest entry can reference.
SCHEMAS_BY_NAME = {"page_views": BATCH, "user_pageviews": HISTORY}
