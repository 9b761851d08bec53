"""Tests for positive-unlabelled learning, with ground-truth labels withheld from the model."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit, when

from footfall.llm.quality_classifier import (
    estimate_prior,
    fit_quality_model,
    risk_slopes,
    score_quality,
)
from footfall.llm.text_features import FEATURES, text_features
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_documents_df,
    generate_prose,
)

# Transformations that turn clean text into low-quality examples.
CORRUPTIONS = [
    str.upper,
    lambda text: text.replace(" ", " | "),
    lambda text: text[:40] * 20,
]


@pytest.mark.parametrize("prior", [0.2, 0.5, 0.9])
def test_estimates_class_prior_from_scores(prior):
    rng = np.random.default_rng(0)
    n_positive = round(prior * 50_000)
    scores = np.concatenate(
        [rng.normal(2, 1, 20_000 + n_positive), rng.normal(-2, 1, 50_000 - n_positive)]
    )
    is_trusted = np.arange(len(scores)) < 20_000
    estimate = estimate_prior(scores, 1.0 * is_trusted, 1.0 * ~is_trusted)
    assert estimate == pytest.approx(prior, abs=0.02)


def test_gradient_reverses_when_risk_is_negative():
    positive = np.array([1.0, 0.0])
    mixture = np.array([0.5, 0.5])
    assert np.sign(
        risk_slopes(np.array([0.6, 0.4]), positive, mixture, 0.6)
    ).tolist() == [-1, 1]
    assert np.sign(
        risk_slopes(np.array([0.99, 0.01]), positive, mixture, 0.6)
    ).tolist() == [1, -1]


@pytest.mark.parametrize("bad_in_ten, max_cells", [(2, 20_000), (6, 20_000), (3, 60)])
def test_detects_low_quality_texts_without_negative_labels(
    spark, bad_in_ten, max_cells
):
    is_clean = np.arange(1200) % 10 >= bad_in_ten
    texts = [generate_prose(30 + n % 170, n) for n in range(len(is_clean))]
    texts = [
        text if is_clean[n] else CORRUPTIONS[n % 3](text)
        for n, text in enumerate(texts)
    ]
    docs_df = make_documents_df(spark, texts).withColumn("score", lit("stale"))
    is_trusted = when(col("doc_id") < 400, col("doc_id") % 10 >= bad_in_ten)
    model = fit_quality_model(
        docs_df.filter("doc_id < 900"), text_features("text"), is_trusted, max_cells
    )
    scores = np.array(collect_by_doc_id(score_quality(docs_df, model), "score"))
    assert model.prior == pytest.approx(is_clean.mean(), abs=0.05)
    assert np.mean((scores >= 0.3)[900:] == is_clean[900:]) >= 0.98


def test_text_features_are_independent_of_adjacent_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c a",
        "b c a b c",
        "a",
        "a",
        generate_prose(300_000, 0),
    ]
    forward_features, reversed_features = (
        collect_by_doc_id(
            make_documents_df(spark, ordered_texts).withColumn(
                "features", text_features("text")
            ),
            "features",
        )
        for ordered_texts in (texts, texts[::-1])
    )
    assert forward_features == reversed_features[::-1]
    assert forward_features[0] == forward_features[1] == [0] * len(FEATURES)
    assert all(0 <= value <= 1 for features in forward_features for value in features)


def test_scores_default_to_one_half_without_trusted_rows(spark):
    docs_df = make_documents_df(spark, EDGE_CASE_TEXTS)
    model = fit_quality_model(docs_df, text_features("text"), lit(False))
    assert set(collect_by_doc_id(score_quality(docs_df, model), "score")) == {0.5}
