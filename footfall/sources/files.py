"""Read input files and write Parquet snapshots."""

from collections.abc import Iterable, Mapping
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    get,
    inline,
    lit,
    transform,
    try_to_timestamp,
)
from pyspark.sql.types import (
    DateType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from footfall import schemas
from footfall.functions.columns import column
from footfall.functions.parsing import parse_date, parse_strict
from footfall.functions.records import Dialect, is_non_blank, parse_json_line
from footfall.operators.profile import WRITTEN_NAME
from footfall.sources.inference import infer_schema
from footfall.sources.lines import (
    drop_headers,
    lines_with_file_metadata,
    read_filled_lines,
    with_positions,
)
from footfall.sources.storage import StoragePath, reads_from

Options = Mapping[str, str | bool | int]

# Default to CSV with a header, trimming leading whitespace from each field. As in RFC 4180, a
# backslash is not an escape character.
TABLE_FILE_OPTIONS = {
    "format": "csv",
    "sep": ",",
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "true",
}

_STANDARD_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# Spark options that control file discovery rather than parsing.
_LISTING_OPTIONS = (
    "basepath ignorecorruptfiles ignoremissingfiles modifiedafter modifiedbefore pathglobfilter "
    "recursivefilelookup"
).split()


class OverlapError(ValueError):
    """Raised when an output path overlaps an input of the same run."""


def read_batch(spark: SparkSession, path: str) -> DataFrame:
    """Read page views from a CSV file or directory.

    Blank lines and the first non-blank line of each file are skipped, regardless of its content.
    Every remaining line is one view. Fields are mapped by position, preserving case and whitespace.
    Empty and missing fields become null, and any extra fields are dropped.
    """
    return _parse_fields(
        read_filled_lines(spark, path, skip_headers=True),
        schemas.BATCH.names,
        Dialect(),
    )


def stream_batch_lines(
    spark: SparkSession, path: str, options: Options | None = None
) -> DataFrame:
    """Stream lines from batch files as they arrive. ``options`` can set the micro-batch size."""
    return lines_with_file_metadata(
        spark.readStream.options(**options or {}).text(path)
    )


def parse_micro_batch(lines: DataFrame) -> DataFrame:
    """Parse a micro-batch from :func:`stream_batch_lines` using the rules of :func:`read_batch`."""
    non_blank_lines = with_positions(lines.filter(is_non_blank(col("line"))))
    return _parse_fields(drop_headers(non_blank_lines), schemas.BATCH.names, Dialect())


def read_files(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    options: Options | None = None,
) -> DataFrame:
    """Read files of any format and dialect into a DataFrame.

    ``options`` are Spark's reader options plus ``format``; they override ``TABLE_FILE_OPTIONS``.
    If ``schema`` is omitted, it is inferred. Every non-blank, non-header CSV or JSON line produces
    a row. A CSV field that cannot be parsed as its type becomes null without affecting the rest of
    the row. A JSON line that is not exactly one object produces a row of nulls.

    If ``multiLine``, ``lineSep``, ``encoding`` or ``comment`` indicates that records are not plain
    UTF-8 lines, Spark's built-in parsers are used, with their own handling of blank and malformed
    records.
    """
    file_format, settings = _resolve_options(options)
    if file_format == "csv":
        raw_df = read_text_fields(spark, path, schema and schema.names, options)
        fields = schema or infer_schema(raw_df)
        return raw_df.select(
            *[parse_field(field, options).alias(field.name) for field in fields]
        )
    reader = (
        spark.read.format(file_format).options(**_STANDARD_JSON).options(**settings)
    )
    if file_format == "json" and _has_plain_lines(settings):
        schema = schema or reader.option("mode", "DROPMALFORMED").load(path).schema
        lines = read_filled_lines(
            spark, path, skip_headers=False, listing=_get_listing_options(settings)
        )
        json_defaults = {name.lower(): value for name, value in _STANDARD_JSON.items()}
        record = parse_json_line(col("line"), schema, json_defaults | settings)
        # Expand through a generator so that each record is parsed once, not once per column.
        return lines.select(inline(array(record)))
    if schema is None:
        return reader.load(path)
    return reader.schema(schema).load(path).select(*map(column, schema.names))


def read_text_fields(
    spark: SparkSession,
    path: str,
    names: list[str] | None = None,
    options: Options | None = None,
) -> DataFrame:
    """Read CSV files as string columns, named by ``names`` or, if omitted, by the header.

    Empty and duplicate names are not valid in a table, so they are suffixed with the column
    number. The original name is preserved in the column metadata.
    """
    _, settings = _resolve_options(options)
    if not _has_plain_lines(settings):
        # An empty field is null even when it is quoted or another null marker is in use.
        reader = spark.read.option("emptyValue", settings.get("nullvalue", "")).options(
            **settings
        )
        string_schema = names and StructType(
            [StructField(name, StringType()) for name in names]
        )
        raw_df = reader.csv(path, string_schema or None, inferSchema=False)
        return raw_df.select(*map(column, names or raw_df.columns))

    dialect = _build_dialect(settings)
    has_header = settings["header"] == "true"
    read_lines = partial(
        read_filled_lines, spark, path, listing=_get_listing_options(settings)
    )
    if not names:
        fields = transform(
            dialect.split(col("line")), lambda field: dialect.value(field)
        )
        [first_row] = read_lines(skip_headers=False).select(fields).first() or [[]]
        names = [
            (name or "") if has_header else f"_c{i}" for i, name in enumerate(first_row)
        ]
    return _parse_fields(read_lines(skip_headers=has_header), names, dialect)


def parse_field(field: StructField, options: Options | None = None) -> Column:
    """Parse the string column named by ``field`` as its data type; invalid values become null."""
    raw_col, (_, settings) = column(field.name), _resolve_options(options)
    if isinstance(field.dataType, DateType):
        return parse_date(raw_col, settings.get("dateformat"))
    if isinstance(field.dataType, TimestampType | TimestampNTZType):
        if timestamp_format := settings.get("timestampformat"):
            return try_to_timestamp(raw_col, lit(timestamp_format)).cast(field.dataType)
    return parse_strict(raw_col, field.dataType)


def has_files(spark: SparkSession, path: str) -> bool:
    """Return whether Spark finds any input files at ``path``. Raises if the path does not exist."""
    # Taking the length of the Java array avoids fetching every file name from the JVM.
    return len(spark.read.text(path)._jdf.inputFiles()) > 0


def read_snapshot(
    spark: SparkSession, path: str, schema: StructType = schemas.HISTORY
) -> DataFrame:
    """Read a Parquet directory with an explicit schema."""
    return spark.read.schema(schema).parquet(path)


def write_snapshot(df: DataFrame, path: str, protect: Iterable[str] = ()) -> DataFrame:
    """Overwrite the directory at ``path`` with ``df`` as Parquet and return the written data.

    Spark clears the target before reading the input, so a target that contains any input file is
    rejected, as is one that overlaps a path in ``protect``.
    """
    require_no_input_overwrite(df, path)
    require_no_overlap(df.sparkSession, path, protect)
    df.write.mode("overwrite").parquet(path)
    return read_snapshot(df.sparkSession, path, df.schema)


def require_no_input_overwrite(df: DataFrame, path: str) -> None:
    """Raise :class:`OverlapError` if any input file of ``df`` is at or under ``path``."""
    if reads_from(df, StoragePath(df.sparkSession, path)):
        raise OverlapError(f"refusing to overwrite {path}: the run is reading it")


def require_no_overlap(spark: SparkSession, path: str, protect: Iterable[str]) -> None:
    """Raise :class:`OverlapError` if ``path`` equals, contains or is under a protected path."""
    target = StoragePath(spark, path)
    for protected in (StoragePath(spark, other) for other in protect):
        if target.contains(protected) or protected.contains(target):
            raise OverlapError(
                f"refusing to write {target}: it overlaps the input {protected}"
            )


def _parse_fields(lines: DataFrame, names: list[str], dialect: Dialect) -> DataFrame:
    """Parse the leading fields of each ``line`` into uniquely named string columns."""
    used_names, columns = set(), []
    for i, original_name in enumerate(names):
        name = original_name
        while not name or name.lower() in used_names:
            name += f"_{i + 1}"
        used_names.add(name.lower())
        alias_kwargs = (
            {"metadata": {WRITTEN_NAME: original_name}} if name != original_name else {}
        )
        columns.append(dialect.value(get("fields", i)).alias(name, **alias_kwargs))
    return lines.select(dialect.split(col("line"), len(names)).alias("fields")).select(
        *columns
    )


def _resolve_options(options: Options | None) -> tuple[str, dict[str, str]]:
    """Return the format and effective reader options. Keys are case-insensitive, as in Spark."""
    settings = {}
    for name, value in [*TABLE_FILE_OPTIONS.items(), *(options or {}).items()]:
        is_boolean = (
            str(value).lower() in ("true", "false") and name.lower() != "nullvalue"
        )
        settings[name.lower()] = str(value).lower() if is_boolean else str(value)
    return settings.pop("format").lower(), settings


def _has_plain_lines(settings: Mapping[str, str]) -> bool:
    encoding = settings.get("encoding", settings.get("charset", "UTF-8"))
    is_custom = settings.get("multiline") == "true" or settings.keys() & {
        "linesep",
        "comment",
    }
    return encoding.upper() == "UTF-8" and not is_custom


def _get_listing_options(settings: Mapping[str, str]) -> dict[str, str]:
    return {name: settings[name] for name in _LISTING_OPTIONS if name in settings}


def _build_dialect(settings: Mapping[str, str]) -> Dialect:
    quote = settings.get("quote", '"')
    return Dialect(
        separator=settings.get("delimiter", settings["sep"]).replace(r"\t", "\t"),
        quote=quote,
        escape=settings["escape"] or quote,
        trim_leading=settings["ignoreleadingwhitespace"] == "true",
        trim_trailing=settings.get("ignoretrailingwhitespace") == "true",
        null_marker=settings.get("nullvalue", ""),
    )
