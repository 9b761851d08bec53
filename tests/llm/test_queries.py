"""Test the built-in queries and the pipeline on a dataset, edge-case rows and empty tables."""

import html
import re
import zlib
from collections import Counter

import numpy as np
import pytest
import sentencepiece
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from footfall.equivalent_sql import load_equivalent_sql
from footfall.llm import queries
from footfall.llm.corpus import TABLES, load, resolve_tokenizer_path
from footfall.session import run_concurrently
from footfall.workspace import materialize
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    read_dataset_rows,
    generate_prose,
    write_corpus,
)
from tests.support import assert_matches_sql, row_multiset, dataset_path, table

PER_DOCUMENT_QUERIES = [
    queries.stored_token_ids,
    queries.benchmark_overlap,
    queries.document_secrets,
    queries.quality_scores,
    queries.simhash_groups,
    queries.document_token_counts,
    queries.rule_verdicts,
    queries.document_languages,
]
OTHER_QUERIES = [queries.page_main_texts, queries.source_mix, corpus_pipeline.run]

EDGE_CASE_DOCUMENTS = [
    *((n, text, "en", "a", None) for n, text in enumerate(EDGE_CASE_TEXTS)),
    *((n, generate_prose(40, n), "en", None, 0) for n in range(10, 40)),
    *[(10, generate_prose(40, 10), "en", None, 0)] * 2,
    (11, "Another text under a key that is taken", None, "b", -1),
    (None, generate_prose(40, 99), "fr", "b", None),
    (None,) * 5,
]


@pytest.fixture(scope="module")
def awkward(tmp_path_factory) -> str:
    return write_corpus(
        tmp_path_factory.mktemp("corpus"),
        documents=EDGE_CASE_DOCUMENTS,
        pages=[(None, None, None), *[(1, "u", "<article><p>Twice.</p></article>")] * 2],
        benchmark=[
            (None, None),
            (1, ""),
            (9, generate_prose(40, 12)),
            (10, generate_prose(40, 12)),
            (2, "Straße"),
        ],
        labels=[
            (None, 1, None),
            (13, None, 0),
            (14, 0, 0),
            *((n, 1, 0) for n in range(10, 30)),
        ],
    )


def run(spark, query) -> list:
    return sorted(query(spark, dataset_path("sf0.01")).collect())


def test_queries_handle_edge_case_rows(spark, awkward):
    results = run_concurrently(
        spark,
        lambda query: query(spark, awkward).collect(),
        PER_DOCUMENT_QUERIES + OTHER_QUERIES,
    )
    *per_document, pages, mix, tokens = results
    for rows in per_document:
        assert Counter(row.doc_id for row in rows) == Counter(
            row[0] for row in EDGE_CASE_DOCUMENTS
        )
        assert all(None not in row[1:] for row in rows if row.doc_id is not None)
    assert row_multiset(pages) == {(None, None, "", 0): 1, (1, "u", "Twice.", 6): 2}
    assert mix and {row[:5] for row in mix} <= set(EDGE_CASE_DOCUMENTS)
    assert tokens and 12 not in {row.doc_id for row in tokens}


def test_empty_tables_return_empty_results(spark, tmp_path):
    empty_dir = write_corpus(tmp_path)
    assert not any(
        run_concurrently(
            spark,
            lambda query: query(spark, empty_dir).collect(),
            PER_DOCUMENT_QUERIES + OTHER_QUERIES,
        )
    )


@pytest.mark.parametrize("query", [queries.benchmark_overlap, queries.rule_verdicts])
def test_query_matches_equivalent_sql(spark, query, awkward):
    for data_dir in (dataset_path("sf0.01"), awkward):
        assert_matches_sql(
            result_df := query(spark, data_dir), load_equivalent_sql(query), data_dir
        )
    assert not re.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop",
        result_df._jdf.queryExecution().toString(),
    )


def test_token_ids_and_counts_match_reference_tokenizers(spark):
    texts = [row[1] for row in read_dataset_rows("documents")]
    tokenizer = Tokenizer.from_file(
        str(resolve_tokenizer_path(queries.ENCODING_VOCABULARY))
    )
    ids = [
        [*encoding.ids, 0]
        for encoding in tokenizer.encode_batch(texts, add_special_tokens=False)
    ]
    offsets = np.cumsum([0, *map(len, ids)])
    assert [row[1:4] for row in run(spark, queries.stored_token_ids)] == [
        (offset, len(token_ids), zlib.crc32(np.array(token_ids, "<u4")))
        for offset, token_ids in zip(offsets, ids)
    ]
    model = sentencepiece.SentencePieceProcessor(
        str(resolve_tokenizer_path(queries.COUNTING_VOCABULARY))
    )
    assert [row[1:] for row in run(spark, queries.document_token_counts)] == [
        (len(text.encode()), len(token_ids), len(token_ids) > 4096)
        for text, token_ids in zip(texts, model.encode(texts))
    ]


def test_extracts_article_text_from_each_page(spark):
    def extract_article(page: str) -> str:
        parts = re.split("<p>|<h1>", re.search("(?s)<article>(.*)</article>", page)[1])
        texts = (
            " ".join(html.unescape(re.sub("<[^>]*>", "", part)).split())
            for part in parts
        )
        return "\n\n".join(filter(None, texts))

    expected = [
        (key, url, extract_article(page))
        for key, url, page in read_dataset_rows("pages")
    ]
    assert run(spark, queries.page_main_texts) == [
        (*row, len(row[2])) for row in expected
    ]


def test_secret_counts_and_digests_match_reference(spark):
    rows = run(spark, queries.document_secrets)
    for row, (_, text, *_) in zip(rows, read_dataset_rows("documents"), strict=True):
        spans = brute_force.base_secrets(text, whole_matches=True)
        counts = Counter(span[0] for span in spans)
        span_strings = [":".join(map(str, s)) for s in spans]
        assert row[1:4] == (counts["assign"], counts["access"], counts["hex"])
        assert row[4:] == (brute_force.sha256(span_strings), ",".join(span_strings))


def test_assignment_span_starts_at_keyword(spark, tmp_path):
    # These credentials are synthetic test data.
    cases = [
        ("é😀 my_Token: 'abc123'", (1, 0, 0), ["assign:6:20"]),
        (f"api_key=AKIA{'Z' * 16}", (1, 1, 0), ["assign:0:28", "access:8:28"]),
        (f"secret={'a' * 24}", (1, 0, 1), ["assign:0:31", "hex:7:31"]),
        ("password = short", (0, 0, 0), []),
        (None, (0, 0, 0), []),
    ]
    corpus_dir = write_corpus(
        tmp_path, documents=[(n, case[0]) for n, case in enumerate(cases)]
    )
    rows = sorted(queries.document_secrets(spark, corpus_dir).collect())
    for row, (_, counts, spans) in zip(rows, cases, strict=True):
        assert row[1:5] == (*counts, brute_force.sha256(spans))
        assert set(spans) <= set(row.spans.split(","))


def test_predicts_held_out_quality_without_label_leakage(spark, tmp_path):
    rows = run(spark, queries.quality_scores)
    held_out_ids = {
        row.doc_id for row in rows if zlib.crc32(str(row.doc_id).encode()) % 5 == 0
    }
    assert {row.doc_id for row in rows if row.held_out} == held_out_ids
    for quality in (0, 1):
        doc_ids = [
            key
            for key, label, _ in read_dataset_rows("labels")
            if key in held_out_ids and label == quality
        ]
        assert np.mean([rows[key].predicted == quality for key in doc_ids]) >= 0.9

    flipped_labels = [
        (key, label ^ (key in held_out_ids), toxic)
        for key, label, toxic in read_dataset_rows("labels")
    ]
    flipped_dir = write_corpus(
        tmp_path, documents=read_dataset_rows("documents"), labels=flipped_labels
    )
    assert sorted(queries.quality_scores(spark, flipped_dir).collect()) == rows


def test_predicts_held_out_languages_without_label_leakage(spark, tmp_path):
    docs = read_dataset_rows("documents")
    rows = run(spark, queries.document_languages)
    is_correct = [
        row.lang_pred == doc[2] for row, doc in zip(rows, docs) if row.held_out
    ]
    assert np.mean(is_correct) >= 0.98
    masked_docs = [
        (*doc[:2], "xx" if row.held_out else doc[2]) for row, doc in zip(rows, docs)
    ]
    masked_dir = write_corpus(tmp_path, documents=masked_docs)
    assert sorted(queries.document_languages(spark, masked_dir).collect()) == rows


def test_each_pipeline_stage_processes_previous_stage_output(spark):
    data_dir, outputs = dataset_path("sf0.01"), []
    docs_df = load(spark, data_dir, "documents")
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == ["doc_id", "text", "lang", "source", "n_chars"]
        result_df = stage(spark, docs_df, data_dir)
        outputs.append(result_df.collect())
        docs_df = materialize(result_df)
    filtered, deduplicated, decontaminated = map(sorted, outputs[:3])
    mixed, stored = outputs[3:]

    labels = read_dataset_rows("labels")
    retained_ids = {row.doc_id for row in filtered}
    assert (
        np.mean([(key in retained_ids) == quality for key, quality, _ in labels])
        >= 0.98
    )
    groups = brute_force.hamming_groups(
        [brute_force.simhash(row.text) for row in filtered], 4
    )
    assert (
        deduplicated
        == [row for index, row in enumerate(filtered) if groups[index] == index]
        != filtered
    )
    hits = brute_force.overlaps(
        [row.text for row in deduplicated], read_dataset_rows("benchmark")
    )
    assert (
        decontaminated
        == [row for row, (_, n_hit, _) in zip(deduplicated, hits) if not n_hit]
        != deduplicated
    )
    assert set(mixed) < set(decontaminated) and len(mixed) == pytest.approx(
        len(decontaminated), rel=0.15
    )
    sorted_by_offset = sorted(stored, key=lambda row: row.start)
    assert [row.doc_id for row in sorted_by_offset] == [row.doc_id for row in mixed]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_handles_edge_cases_long_texts_and_column_collisions(
    spark, awkward, name, stage
):
    rows = [*EDGE_CASE_DOCUMENTS, (50, generate_prose(100_000, 50), "en", "a", None)]
    colliding_columns = [
        "row",
        "key",
        "digest",
        "features",
        "score",
        "fingerprint",
        "rate",
        "start",
        "a.b",
    ]
    docs_df = table(spark, rows, TABLES["documents"]).withColumns(
        dict.fromkeys(colliding_columns, lit("x"))
    )
    result = stage(spark, docs_df, awkward).collect()
    if name == "token_output":
        assert [row.doc_id for row in sorted(result, key=lambda row: row.start)] == [
            row[0] for row in rows
        ]
    else:
        assert result and set(map(tuple, result)) <= set(rows)
