"""Parse individual CSV or JSON lines, including arbitrarily long or malformed ones."""

import re
import uuid
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    from_json,
    get,
    length,
    lit,
    ltrim,
    regexp_extract_all,
    regexp_replace,
    rtrim,
    size,
    substring,
    trim,
    when,
)
from pyspark.sql.types import ArrayType, BooleanType, StructField, StructType


def is_non_blank(line: Column) -> Column:
    """Check whether a line is non-blank. Only empty and space-only lines count as blank."""
    return trim(line) != ""


@dataclass(frozen=True)
class Dialect:
    """CSV format options. Trimming removes spaces only, not other whitespace."""

    separator: str = ","
    quote: str = '"'
    escape: str = '"'
    trim_leading: bool = False
    trim_trailing: bool = False
    null_marker: str = ""

    def split(self, line: Column, num_fields: int | None = None) -> Column:
        """Split a line into an array of raw fields; only the first ``num_fields`` are reliable."""
        separator = _escape_regex(self.separator)
        plain_fields = F.split(line, separator, num_fields + 1 if num_fields else -1)
        if not self.quote:
            return plain_fields
        quoted_pattern = (
            " *+" * self.trim_leading + self._quoted + rf" *+(?={separator}|\z)"
        )
        field_pattern = f"(?s){separator}({quoted_pattern}|(?:(?!{separator}).)*+)"
        fields = regexp_extract_all(
            concat(lit(self.separator), line), lit(field_pattern)
        )
        return when(line.contains(self.quote), fields).otherwise(plain_fields)

    def value(self, field: Column) -> Column:
        """Decode a raw field; return null if missing, empty or the null marker, quoted or not."""
        field = ltrim(field) if self.trim_leading else field
        field = rtrim(field) if self.trim_trailing else field
        text = field
        if self.quote:
            is_quoted = field.startswith(self.quote) & field.rlike(
                rf"\A{self._quoted} *+\z"
            )
            unquoted = substring(field, 2, length(rtrim(field)) - 2)
            escape_pattern = f"{_escape_regex(self.escape)}([{_escape_regex(self.quote + self.escape)}])"
            text = when(
                is_quoted, regexp_replace(unquoted, escape_pattern, "$1")
            ).otherwise(field)
        null_markers = {"", self.null_marker}
        null_markers |= {self.quote + marker + self.quote for marker in null_markers}
        raw_value = when(field.startswith(self.quote or "\n"), rtrim(field)).otherwise(
            field
        )
        return when(~raw_value.isin(*sorted(null_markers)), text)

    @property
    def _quoted(self) -> str:
        quote = _escape_regex(self.quote)
        escape = _escape_regex(self.escape)
        return f"{quote}(?:{escape}[{quote}{escape}]|[^{quote}])*+{quote}"


def parse_json_line(
    line: Column, schema: StructType, options: Mapping[str, str]
) -> Column:
    """Parse a line into a struct, returning null unless the line is exactly one JSON object."""
    # Spark ignores content after the first JSON value. To detect it, wrap the line in an array with
    # a sentinel object, which parses as the second element only if there is no trailing content.
    sentinel = f"end_{uuid.uuid4().hex}"
    parsed = from_json(
        concat(lit("["), line, lit(f',{{"{sentinel}": true}}]')),
        ArrayType(StructType([*schema.fields, StructField(sentinel, BooleanType())])),
        options,
    )
    return when(
        (size(parsed) == 2) & get(parsed, 1)[sentinel],
        get(parsed, 0).dropFields(sentinel),
    )


def _escape_regex(text: str) -> str:
    """Escape ``text`` to match literally in a Java regex, including inside a character class."""
    return re.sub(r"[][\\^$.|?*+(){}&-]", r"\\\g<0>", text)
