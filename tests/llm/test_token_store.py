"""Exact round-trip tests for Elias-Fano sequences, word-wise encoding and the token store."""

import math
import zlib

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit
from tokenizers import Tokenizer

from footfall.llm.corpus import resolve_tokenizer_path
from footfall.llm.elias_fano import EliasFano
from footfall.llm.encoding import Encoder, supports_wordwise_encoding
from footfall.llm.token_store import (
    Shard,
    read_token_store,
    stored_order,
    write_token_store,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_documents_df_with_ids,
    generate_prose,
)
from tests.support import row_multiset
from tests.support import settings as spark_settings

VOCABULARY = resolve_tokenizer_path("byte_bpe_50k.json")
PIECES = [
    " ",
    "  ",
    "\n",
    "\t",
    "\xa0",
    "　",
    "\x1c",
    "a",
    "The",
    "é",
    "'s",
    "'",
    ".",
    ",",
    "7",
]


@pytest.fixture(scope="module")
def encode():
    tokenizer = Tokenizer.from_file(str(VOCABULARY))
    return lambda text: tokenizer.encode(text or "", add_special_tokens=False).ids


@pytest.fixture(scope="module")
def encoder():
    return Encoder(VOCABULARY.read_text("utf-8"), by_word=True)


@given(
    st.lists(st.integers(0, 2**40) | st.integers(0, 3), min_size=1, max_size=30),
    st.data(),
)
@settings(deadline=None, database=None)
def test_elias_fano_round_trips_any_slice(gaps, data):
    numbers = np.cumsum(gaps * 40)
    deserialized = EliasFano.from_bytes(EliasFano.encode(numbers).to_bytes())
    start = data.draw(st.integers(0, len(numbers) - 1))
    stop = data.draw(st.integers(start + 1, len(numbers)))
    assert deserialized.select(start, stop).tolist() == numbers[start:stop].tolist()


def test_elias_fano_size_is_near_theoretical_minimum():
    boundaries = np.random.default_rng(0).geometric(1 / 1000, 100_000).cumsum()
    bits_per_value = 8 * len(EliasFano.encode(boundaries).to_bytes()) / len(boundaries)
    assert bits_per_value < math.log2(1000 * math.e) + 1


@pytest.mark.parametrize("numbers", [[], [-1], [2, 1]])
def test_elias_fano_rejects_empty_negative_or_decreasing_input(numbers):
    with pytest.raises(ValueError, match="rising"):
        EliasFano.encode(numbers)


@given(
    st.lists(
        st.lists(st.sampled_from([*PIECES, "<|endoftext|>"]) | st.text()).map("".join)
    )
)
@settings(deadline=None, database=None, max_examples=300)
def test_wordwise_encoding_matches_full_text_encoding(encoder, encode, texts):
    ids, lengths = encoder.encode(pa.array(texts, pa.string()))
    assert lengths.tolist() == [len(encode(text)) for text in texts]
    assert ids.tolist() == [token for text in texts for token in encode(text)]


def test_documents_round_trip_in_key_order(spark, tmp_path, encode):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_prose(400_000, 0),
        *(generate_prose(30, seed) for seed in range(60)),
    ]
    rows = [*enumerate(texts), (3, "x"), (3, "a tie"), (None, "no key"), (-5, "first")]
    docs_df = make_documents_df_with_ids(spark, rows[::-1]).withColumns(
        {name: lit(1) for name in ("key", "tie", "start")}
    )
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}
    ):
        write_token_store(
            docs_df, f"{tmp_path}/a store", VOCABULARY, 0, shard_documents=4
        )
    stored = sorted(
        read_token_store(spark, f"{tmp_path}/a store").collect(), key=lambda r: r.start
    )

    assert [row.doc_id for row in stored] == [
        *sorted(key for key, _ in rows if key is not None),
        None,
    ]
    assert row_multiset((row.doc_id, *row.ids) for row in stored) == row_multiset(
        (k, *encode(t), 0) for k, t in rows
    )
    sizes = [len(row.ids) for row in stored]
    assert [(row.start, row.n_tokens) for row in stored] == list(
        zip(np.cumsum([0, *sizes]), sizes)
    )
    assert all(row.ids_crc32 == zlib.crc32(np.array(row.ids, "<u4")) for row in stored)

    shards = [
        Shard(pa.memory_map(str(path))) for path in sorted(tmp_path.rglob("*.tokens"))
    ]
    assert len(shards) > 8
    ids_by_index = [
        shard[index].tolist() for shard in shards for index in range(len(shard))
    ]
    assert ids_by_index == [row.ids for row in stored]


def test_stored_order_preserves_source_row_order(spark, tmp_path):
    shuffled_df = make_documents_df(spark, ["text"] * 50).repartitionByRange(
        4, -col("doc_id")
    )
    shuffled_df.sortWithinPartitions(-col("doc_id")).write.parquet(f"{tmp_path}/table")
    docs_df = spark.read.parquet(f"{tmp_path}/table")
    write_token_store(
        docs_df, f"{tmp_path}/store", VOCABULARY, 0, order_by=stored_order()
    )
    stored = read_token_store(spark, f"{tmp_path}/store").orderBy("start").collect()
    assert [row.doc_id for row in stored] == list(range(49, -1, -1))


def test_supports_full_text_fallback_and_large_token_ids(spark, tmp_path):
    path = resolve_tokenizer_path("word_bpe_49k.json")
    assert supports_wordwise_encoding(VOCABULARY.read_text("utf-8"))
    assert not supports_wordwise_encoding(path.read_text("utf-8"))
    write_token_store(
        make_documents_df(spark, EDGE_CASE_TEXTS), str(tmp_path), path, end_id=70_000
    )
    tokenizer = Tokenizer.from_file(str(path))
    expected = [
        [*tokenizer.encode(t or "", add_special_tokens=False).ids, 70_000]
        for t in EDGE_CASE_TEXTS
    ]
    assert [
        row.ids for row in sorted(read_token_store(spark, str(tmp_path)).collect())
    ] == expected


def test_rejects_store_overwrite_and_truncated_shard(spark, tmp_path):
    write_token_store(
        make_documents_df(spark, ["one", "two"]), str(tmp_path), VOCABULARY, 0
    )
    with pytest.raises(FileExistsError):
        write_token_store(
            make_documents_df(spark, ["three"]), str(tmp_path), VOCABULARY, 0
        )
    shard_bytes = next(tmp_path.glob("*.tokens")).read_bytes()
    with pytest.raises(ValueError, match="cut off"):
        Shard(pa.BufferReader(shard_bytes[:-1]))
