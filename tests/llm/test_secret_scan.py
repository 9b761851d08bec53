"""Test the secret scanner. All credentials here are randomly generated test data; none is real."""

import random
import string

import pytest
from pyspark.sql.functions import lit

from footfall.llm.secret_scan import TAGGED, find_secrets, fit_secret_tagger
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_prose,
)


@pytest.fixture(scope="module")
def scan(spark):
    tagger = fit_secret_tagger(
        make_documents_df(spark, [generate_prose(80, seed) for seed in range(300)])
    )

    def scan(texts: list) -> list[list[tuple]]:
        docs_df = make_documents_df(spark, texts).withColumn("secrets", lit("stale"))
        return [
            list(map(tuple, spans))
            for spans in collect_by_doc_id(find_secrets(docs_df, tagger), "secrets")
        ]

    return scan


def test_base_spans_match_reference_regexes(scan):
    rng = random.Random(0)
    fragments = [
        "Token",
        "api_key",
        "ſecret",
        "=",
        ": ",
        " ",
        '"',
        "AKIA",
        "Z9" * 4,
        "0f" * 6,
        "é😀",
        "x",
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *("".join(rng.choices(fragments, k=200)) for _ in range(150)),
    ]
    texts += [
        "token=token: abcdefg",
        f"secret={'a' * 24}",
        f"{generate_prose(300_000, 0)} passwd='hunter22'",
    ]
    expected = list(map(brute_force.base_secrets, texts))
    assert {kind for spans in expected for kind, *_ in spans} == {
        "assign",
        "access",
        "hex",
    }
    actual = scan(texts)
    assert [
        [span for span in spans if span[0] != TAGGED] for spans in actual
    ] == expected
    assert all(spans == sorted(spans, key=lambda span: span[1]) for spans in actual)


def test_tagger_detects_complete_secrets_missed_by_regexes(scan):
    rng = random.Random(1)

    def generate_token(length: int) -> str:
        return "".join(rng.choices(string.ascii_letters + string.digits, k=length))

    cases = [
        case
        for _ in range(20)
        for case in [
            ("{}", f"ghp_{generate_token(36)}"),
            ("{}", f"acme_prod_{generate_token(30)}"),
            ("“{}”", f"{generate_token(14)}/{generate_token(9)}+{generate_token(17)}"),
            (
                "\nAuthorization: Bearer {}\n",
                f"eyJ{generate_token(20)}.eyJ{generate_token(40)}.{generate_token(43)}",
            ),
            ("\nDB_PASS={}\n", generate_token(14)),
        ]
    ]
    texts = [
        f"Voilà {generate_prose(20, seed)} {template.format(secret)} {generate_prose(20, -seed)}"
        for seed, (template, secret) in enumerate(cases, 1000)
    ]
    detected = [
        [text[start:end] for _, start, end in spans]
        for text, spans in zip(texts, scan(texts))
    ]
    assert sum(
        matches == [secret] for matches, (_, secret) in zip(detected, cases)
    ) >= 0.9 * len(cases)


def test_no_false_positives_on_prose_or_secret_like_text(scan):
    lines = [
        "Call +1 (555) 555-0100 or write to kim.42@mail7.example.com from 192.0.2.17.",
        "The password is required, and every token expires on 2031-04-05T06:07:08Z.",
        "See https://www.example.org/guide/2031/getting-started.html for version 3.12.1.",
        "def readConfigurationFile(path): return DEFAULT_SETTINGS_PATH or None",
        "DONAUDAMPFSCHIFFFAHRT and Donaudampfschifffahrtsgesellschaft, order 4000123412341234.",
    ]
    texts = [*lines, *(generate_prose(200, seed) for seed in range(1000, 1100))]
    assert [(text, spans) for text, spans in zip(texts, scan(texts)) if spans] == []
