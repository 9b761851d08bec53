"""Validate raw CSV batches line by line, before the permissive batch reader masks their errors.

The checks take numbered lines from ``sources.lines.read_numbered_lines``. Like the batch reader,
they treat a file's first non-blank line as its header, regardless of content.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    lit,
    lower,
    min_by,
    nullif,
    regexp_count,
    regexp_replace,
    split,
    substring_index,
    transform,
    translate,
    trim,
    when,
)

from footfall import schemas
from footfall.functions.records import is_non_blank
from footfall.operators.joins import join_lookup
from footfall.session import run_concurrently
from footfall.sources.dataset import load
from footfall.sources.files import write_snapshot
from footfall.workspace import new_folder

_HEADER = ",".join(schemas.BATCH.names)

# A valid line has an email and a page, each unquoted or fully quoted. Nearly all lines are valid,
# so they only incur the cost of this single non-backtracking match.
_VALID_LINE_PATTERN = (
    r'\A(?:"( *+[^"@]++@ *+[^"@]++)"|( *+[^",@]++@ *+[^",@]++))'
    r',(?:"([^"]*+)"|([^",]*+))\z'
)
_QUOTED_FIELD_PATTERN = r'(?<![^,])"[^"]*+"(?![^,])'
_MISSING_EMAIL_PATTERN = r'\A(?:" *+"| *+),'


def rejection_reason(line: Column) -> Column:
    """Return the first validation error for an invalid data line. An empty page is allowed."""
    unquoted = regexp_replace(line, _QUOTED_FIELD_PATTERN, "")
    field_count = regexp_count(unquoted, lit(",")) + 1
    return (
        when(unquoted.contains('"'), "stray_quote")
        .when(field_count < len(schemas.BATCH), "too_few_fields")
        .when(field_count > len(schemas.BATCH), "too_many_fields")
        .when(line.rlike(_MISSING_EMAIL_PATTERN), "missing_email")
        .otherwise("bad_email")
    )


def filter_data_lines(lines: DataFrame) -> DataFrame:
    """Filter out blank lines and each file's header."""
    non_blank_lines = lines.filter(is_non_blank(col("line")))
    headers = non_blank_lines.groupBy("file_name").agg(
        F.min("line_no").alias("line_no")
    )
    # Including the line number in the join key avoids skew from large files if the join shuffles.
    return join_lookup(non_blank_lines, headers, ["file_name", "line_no"], "left_anti")


def quarantine_bad_lines(
    lines: DataFrame,
    accepted_path: str,
    quarantine_path: str,
    protected_paths: Sequence[str] = (),
) -> DataFrame:
    """Write valid views to one folder and invalid data lines, with a ``reason``, to another.

    Both folders are fully overwritten, so they must not overlap each other or ``protected_paths``.
    Accepted views match what the batch reader would produce. Return the quarantined lines.
    """
    data_lines = filter_data_lines(lines)
    line = col("line")
    is_valid = line.rlike(_VALID_LINE_PATTERN)
    accepted = (
        data_lines.filter(is_valid)
        .select(*_parse_valid_line(line))
        .toDF(*schemas.BATCH.names)
    )
    rejected = data_lines.filter(~is_valid).withColumn("reason", rejection_reason(line))
    outputs = [
        (accepted, accepted_path, [quarantine_path, *protected_paths]),
        (rejected, quarantine_path, [accepted_path, *protected_paths]),
    ]
    _, quarantined = run_concurrently(
        lines.sparkSession, lambda args: write_snapshot(*args), outputs
    )
    return quarantined


def audit_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file, flagging those that positional column mapping would silently miscount.

    ``verdict`` is ``empty``, ``ok``, ``swapped``, ``missing`` (the first line is a data row, which
    would be dropped) or ``unknown``. ``repeated_headers`` counts the ``data_lines`` that are
    actually headers and would be counted as views.
    """
    line, header = col("line"), col("header")
    file_stats = lines.groupBy("file_name").agg(
        min_by(line, when(is_non_blank(line), col("line_no"))).alias("header"),
        count_if(is_non_blank(line)).alias("filled_lines"),
        count_if(line == _HEADER).alias("header_lines"),
    )
    header_fields = split(translate(header, '\N{BYTE ORDER MARK}"', ""), ",")
    column_names = transform(header_fields, lambda field: lower(trim(field)))
    verdict = (
        when(header.isNull(), "empty")
        .when(column_names == lit(schemas.BATCH.names), "ok")
        .when(column_names == lit(schemas.BATCH.names[::-1]), "swapped")
        .when(header.contains("@"), "missing")
        .otherwise("unknown")
    )
    return file_stats.select(
        "file_name",
        "header",
        verdict.alias("verdict"),
        (col("filled_lines") - header.isNotNull().cast("int")).alias("data_lines"),
        (col("header_lines") - header.eqNullSafe(_HEADER).cast("int")).alias(
            "repeated_headers"
        ),
    )


def _parse_valid_line(line: Column) -> list[Column]:
    """Extract the email and page. A line without quotes is split on its single comma."""
    has_quotes = line.contains('"')
    email, page = (
        when(has_quotes, regexp_replace(line, _VALID_LINE_PATTERN, groups)).otherwise(
            substring_index(line, ",", direction)
        )
        for groups, direction in (("$1$2", 1), ("$3$4", -1))
    )
    return [email, nullif(page, lit(""))]


def csv_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the dataset's raw batch and return the quarantined lines."""
    folder = new_folder(spark, "validated_batch")
    lines = load(spark, data_dir, "view_lines")
    return quarantine_bad_lines(lines, f"{folder}/accepted", f"{folder}/quarantine")


def csv_header_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the header of each file in the dataset's raw batch."""
    return audit_headers(load(spark, data_dir, "view_lines"))
