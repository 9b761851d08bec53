"""Test token counts from vectorized BPE merging against the ``sentencepiece`` library."""

import pyarrow as pa
import pytest
import sentencepiece
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from footfall.llm.corpus import resolve_tokenizer_path
from footfall.llm.token_counts import MergeTable, count_tokens
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_prose,
)

MODEL = resolve_tokenizer_path("piece_bpe_32k.model")
PIECES = [
    " ",
    " " * 7,
    "▁",
    "\n",
    "\r",
    "\t",
    "the",
    "a",
    "aa",
    "ing",
    "é",
    ".",
    "=",
    "-",
    "1",
    "漢",
]


@pytest.fixture(scope="module")
def merges():
    return MergeTable.read(MODEL)


@pytest.fixture(scope="module")
def count():
    tokenizer = sentencepiece.SentencePieceProcessor(model_file=str(MODEL))
    return lambda texts: [len(tokenizer.encode(text or "")) for text in texts]


@given(
    st.lists(
        st.lists(st.sampled_from(PIECES) | st.text(max_size=3), max_size=80).map(
            "".join
        )
    )
)
@settings(deadline=None, database=None, max_examples=300)
def test_token_counts_match_sentencepiece(merges, count, texts):
    assert merges.count(pa.array(texts, pa.string())).to_pylist() == count(texts)


@pytest.mark.parametrize("unit", [" ", "a", "ab", "-", "thereinging"])
def test_vectorized_and_heap_merges_match_sentencepiece_on_repeated_substrings(
    merges, count, unit
):
    texts = [
        unit * repeats + suffix
        for repeats in (*range(140), 5_000)
        for suffix in ("", "the")
    ]
    assert merges.count(pa.array(texts)).to_pylist() == count(texts)


def test_overwrites_token_counts_for_edge_case_long_and_duplicate_texts(spark, count):
    texts = [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, generate_prose(400_000, 0)]
    counts_df = count_tokens(
        make_documents_df(spark, texts).withColumn("n_tokens", lit("stale")), MODEL
    )
    assert counts_df.columns == ["doc_id", "text", "n_tokens"]
    assert collect_by_doc_id(counts_df, "n_tokens") == count(texts)


def test_invalid_utf8_bytes_count_as_replacement_characters(spark, count):
    # The text is intentionally invalid UTF-8.
    malformed_df = spark.range(1).select(lit(b"a\xffb").cast("string").alias("text"))
    assert [count_tokens(malformed_df, MODEL).first().n_tokens] == count(["a�b"])
