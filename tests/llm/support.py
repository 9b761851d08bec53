"""Helpers for building small synthetic test corpora."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from footfall.llm.corpus import TABLES
from tests.support import dataset_path, table

_ARROW_TYPES = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string()}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\r\x0b\x0c ",
    "x",
    "Ünïcödé İstanbul ΣΟΦΟΣ straße \N{KELVIN SIGN} 漢字かな 😀 e\N{COMBINING ACUTE ACCENT}",
    "nul \0 and\N{NO-BREAK SPACE} spaces\N{IDEOGRAPHIC SPACE} \x85 of  all  kinds \n\n ",
    "<s> special <|endoftext|> strings</s><|endoftext|>, it's ▁marked▁▁ <0x41> �",
    "12345 !!! ... 6.7,8",
]


def generate_prose(n_words: int, seed: int) -> str:
    """Generate sentences from random syllables, so short words repeat but phrases do not."""
    rng, sentences = random.Random(seed), []
    syllables = "ba de fi go ku la me ni po ra se ti vo zu an er in on".split()
    while n_words > 0:
        sentence_length = min(n_words, rng.randint(5, 14))
        words = [
            "".join(rng.choices(syllables, k=rng.randint(1, 4)))
            for _ in range(sentence_length)
        ]
        sentences.append(" ".join(words).capitalize() + rng.choice([". ", ". ", ".\n"]))
        n_words -= sentence_length
    return "".join(sentences).strip()


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    """Create a documents DataFrame, using each text's index as its ``doc_id``."""
    return make_documents_df_with_ids(spark, enumerate(texts))


def make_documents_df_with_ids(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return table(spark, rows, "doc_id long, text string")


def collect_by_doc_id(df: DataFrame, column: str) -> list:
    """Collect a column's values, ordered by ``doc_id``."""
    return [value for _, value in sorted(df.select("doc_id", column).collect())]


def write_corpus(output_dir: Path, **tables: list[tuple]) -> str:
    """Write every corpus table as Parquet. Tables missing from ``tables`` are written empty."""
    for name, ddl in TABLES.items():
        fields = (field.split() for field in ddl.split(", "))
        schema = pa.schema(
            [(column, _ARROW_TYPES[data_type]) for column, data_type in fields]
        )
        records = [dict(zip(schema.names, row)) for row in tables.get(name, ())]
        pq.write_table(
            pa.Table.from_pylist(records, schema), output_dir / f"{name}.parquet"
        )
    return str(output_dir)


def read_dataset_rows(table_name: str, scale: str = "sf0.01") -> list[tuple]:
    """Read a dataset table as a list of tuples, sorted by ID."""
    rows = pq.read_table(f"{dataset_path(scale)}/{table_name}.parquet").to_pylist()
    return sorted(tuple(row.values()) for row in rows)
