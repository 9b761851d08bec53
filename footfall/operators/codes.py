"""Dictionary encoding of a column's frequent strings to reduce shuffle size."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    octet_length,
    when,
    xxhash64,
)

from footfall.functions.columns import column
from footfall.session import create_literal_df

# These limits cap the broadcast dictionary at about 1 MB for any input.
MAX_CODES = 4096
_MAX_TEXT_BYTES = 200

_SAMPLE_FRACTION = 0.1

# Per-row overhead of the code column.
_CODE_BYTES = 8


class DictionaryEncoder:
    """Encodes a column's most frequent strings as integers. Construction scans the column once.

    In an encoded DataFrame, use ``columns`` as the key in place of the original column: they are
    equal exactly where the strings were, and contain a null exactly where the string was null. The
    choice of strings to encode therefore only affects row size. Encoding is skipped if it would
    not make the rows smaller.
    """

    def __init__(self, rows: DataFrame, name: str):
        self._name = name
        self._codes = None
        self.columns = [name]
        if frequent_values := _sample_frequent_values(rows, name):
            entries = [
                (code, *entry) for code, entry in enumerate(frequent_values.items(), 1)
            ]
            codes = create_literal_df(
                rows.sparkSession, entries, "_id int, _hash long, _text binary"
            )
            self._codes = broadcast(
                codes.withColumn("_text", col("_text").cast("string"))
            )
            self.columns = [name, "_code"]

    def shorten(self, rows: DataFrame) -> DataFrame:
        """Encode each frequent string as an empty string plus ``_code``. Other rows get code 0."""
        if self._codes is None:
            return rows
        value = column(self._name)
        is_frequent = value == col("_text")
        encoded_cols = {
            self._name: when(is_frequent, "").otherwise(value),
            "_code": when(is_frequent, col("_id")).otherwise(0),
        }
        # Spark reserves far less memory for a numeric join key than for a string key.
        joined = rows.join(self._codes, xxhash64(value) == col("_hash"), "left")
        return joined.withColumns(encoded_cols).drop(*self._codes.columns)

    def restore(self, rows: DataFrame) -> DataFrame:
        """Decode a DataFrame encoded by :meth:`shorten`."""
        if self._codes is None:
            return rows
        return (
            rows.join(self._codes, col("_code") == col("_id"), "left")
            .withColumn(self._name, coalesce("_text", column(self._name)))
            .drop("_code", *self._codes.columns)
        )


def _sample_frequent_values(rows: DataFrame, name: str) -> dict[int, bytes]:
    """Return a sample's most frequent strings by hash, or ``{}`` if encoding would save no space.

    Strings are returned as bytes in case any are invalid UTF-8. On a hash collision, only one
    string is kept.
    """
    value = when(octet_length(column(name)) <= _MAX_TEXT_BYTES, column(name))
    top_counts = (
        rows.select(value.alias("text"))
        .sample(fraction=_SAMPLE_FRACTION, seed=0)
        .rollup("text")
        .count()
        .orderBy(desc("count"), "text")
        .select("count", xxhash64("text").alias("hash"), col("text").cast("binary"))
        .take(MAX_CODES + 1)
    )
    # The largest count is the rollup's grand total.
    sample_size = max((row["count"] for row in top_counts), default=0)
    frequent = [row for row in top_counts if row.text]
    bytes_saved = sum(row["count"] * len(row.text) for row in frequent)
    return (
        {row.hash: row.text for row in frequent}
        if bytes_saved > sample_size * _CODE_BYTES
        else {}
    )
