"""Tests for the quality rule cascade: metrics, rule ordering and short-circuit evaluation."""

import random

from pyspark.sql.functions import isnull, length, lit, raise_error, struct, when

from footfall.llm.quality_rules import (
    METRICS,
    RULES,
    Metric,
    QualityRule,
    apply_rules,
    order_rules,
    plan_cascade,
)
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_prose,
)

BASE_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
CLEAN_TEXT = generate_prose(120, 0)

# Texts with one intentional defect each, keyed by the rule that should reject them.
LOW_QUALITY_TEXTS = {
    "too_short": generate_prose(9, 1),
    "repetitive": f"{CLEAN_TEXT} {CLEAN_TEXT[:200]}",
    "odd_word_length": " ".join(word * 9 for word in CLEAN_TEXT.split()),
    "stutter": " ".join(f"{word} {word}" for word in CLEAN_TEXT.split()),
    "symbols": CLEAN_TEXT.replace(" ", "# "),
    "digits": " ".join(
        f"{word}{10**9 + n}" for n, word in enumerate(CLEAN_TEXT.split())
    ),
    "capitals": CLEAN_TEXT.upper(),
    "exclamations": CLEAN_TEXT.replace(" ", "! "),
    "broken_characters": CLEAN_TEXT.replace("a", "�"),
    "duplicate_lines": "\n".join(
        random.Random(0).choices(CLEAN_TEXT.split()[:20], k=100)
    ),
    "teasers": CLEAN_TEXT.replace(". ", "...\n"),
}


def test_base_metrics_match_brute_force(spark):
    rng = random.Random(0)
    fragments = ["a ", "b ", "ab ", "a\n", "\n", " \n", "é#\t", "\xa0"]
    random_texts = [
        "".join(rng.choices(fragments[: 2 + n % 7], k=n)) for n in range(150)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        *("a " * n for n in range(3, 8)),
        f"{generate_prose(100_000, 0)} {CLEAN_TEXT}",
    ]
    metrics_df = apply_rules(
        make_documents_df(spark, texts), report=BASE_COLUMNS
    ).withColumn("all", struct(*BASE_COLUMNS))
    assert collect_by_doc_id(metrics_df, "all") == list(
        map(brute_force.base_measures, texts)
    )


def test_reports_rejecting_rule_and_keeps_same_rows_regardless_of_rule_order(spark):
    texts = [
        *LOW_QUALITY_TEXTS.values(),
        None,
        *(generate_prose(10 + 20 * seed, seed) for seed in range(20)),
    ]
    docs_df = make_documents_df(spark, texts).withColumns(
        {name: lit(name) for name in ("words", "kept", "row")}
    )
    result_df = apply_rules(docs_df)
    assert result_df.columns == [
        "doc_id",
        "text",
        "words",
        "row",
        "rejected_by",
        "kept",
    ]
    assert collect_by_doc_id(result_df, "rejected_by") == [
        *LOW_QUALITY_TEXTS,
        "too_short",
        *[None] * 20,
    ]
    assert collect_by_doc_id(
        apply_rules(docs_df, RULES[::-1]), "kept"
    ) == collect_by_doc_id(result_df, "kept")


def test_short_circuits_metrics_after_rejection(spark):
    raising_metric = Metric(
        ("text",), lambda text: when(text == "short", raise_error("measured"))
    )
    rules = [RULES[0], QualityRule("trap", ("trap",), lambda value: value.isNotNull())]
    result_df = apply_rules(
        make_documents_df(spark, ["short", CLEAN_TEXT]),
        rules,
        measures=METRICS | {"trap": raising_metric},
    )
    assert collect_by_doc_id(result_df, "kept") == [False, True]


def test_orders_rules_by_marginal_rejections_per_marginal_cost():
    metrics = {name: Metric(("text",), length) for name in ("cheap", "dear")}
    metric_by_rule = {
        "dear": "dear",
        "shadowed": "cheap",
        "cheap": "cheap",
        "same measure": "dear",
    }
    rules = [
        QualityRule(name, (metric,), isnull) for name, metric in metric_by_rule.items()
    ]
    counts_by_failed_rules = {
        ("cheap", "shadowed"): 10,
        ("cheap",): 5,
        ("dear",): 50,
        ("same measure",): 1,
    }
    rejections = {
        frozenset(names): count for names, count in counts_by_failed_rules.items()
    }

    def plan_rule_order(*reported_metrics: str) -> list[str]:
        planned_rules = plan_cascade(
            rules, rejections, {"cheap": 1e3, "dear": 1e6}, reported_metrics, metrics
        )
        return [rule.name for rule in planned_rules]

    assert plan_rule_order() == ["cheap", "dear", "same measure", "shadowed"]
    assert plan_rule_order("dear") == ["dear", "same measure", "cheap", "shadowed"]


def test_order_rules_profiles_costs_and_rejections_on_input(spark):
    docs_df = make_documents_df(
        spark,
        [
            generate_prose(1000, seed).replace(".", "!" * (seed % 2))
            for seed in range(200)
        ],
    )
    rules = [
        QualityRule("idle", ("n_digits",), lambda n_digits: n_digits > 0),
        QualityRule(
            "dear",
            ("n_exclamations", "n_repeat_words"),
            lambda n_exclamations, n_repeat_words: n_exclamations > 0 * n_repeat_words,
        ),
        QualityRule(
            "cheap", ("n_exclamations",), lambda n_exclamations: n_exclamations > 0
        ),
    ]
    assert [rule.name for rule in order_rules(docs_df, rules)] == [
        "cheap",
        "idle",
        "dear",
    ]
    assert order_rules(docs_df.limit(0), rules) == rules
