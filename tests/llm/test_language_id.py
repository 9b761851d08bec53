"""Tests for language identification with hyperdimensional profiles, using synthetic sentences."""

import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from footfall.llm.language_id import identify_languages, fit_language_profiles
from tests.llm.support import collect_by_doc_id, make_documents_df
from tests.support import row_multiset, table

SAMPLES = {
    "de": "Der schnelle Zug fährt durch die schöne Landschaft, und wir schauen aus dem Fenster.",
    "el": "Το γρήγορο τρένο περνά μέσα από την όμορφη εξοχή και κοιτάμε από το παράθυρο.",
    "en": "The fast train is running through the lovely country, and we look out of the window.",
    "ja": "速い電車が美しい田舎を走っていて、私たちは窓の外を見ています。",
}
HELD_OUT_SAMPLES = {
    "de": "WIR FAHREN SCHNELL DURCH DAS LAND",
    "el": "κοιτάμε το τρένο",
    "en": "they are looking through the rain",
    "ja": "私たちは走っています",
}


@pytest.fixture(scope="module")
def labelled(spark):
    invalid_rows = [(None, "no language"), ("xx", None), ("xx", "123")]
    return table(spark, [*SAMPLES.items(), *invalid_rows], "lang string, text string")


@pytest.fixture(scope="module")
def profiles(labelled):
    return fit_language_profiles(labelled)


def test_predicts_language_and_cosine_score_for_held_out_sentences(spark, profiles):
    def sqrt_trigram_frequencies(text: str) -> Counter:
        words = re.findall(r"[^\W\d_]+", text.lower())
        counts = Counter(
            f" {word} "[n : n + 3] for word in words for n in range(len(word))
        )
        return Counter(
            {
                trigram: (count / counts.total()) ** 0.5
                for trigram, count in counts.items()
            }
        )

    def cosine_similarity(language: str) -> float:
        train_vector = sqrt_trigram_frequencies(SAMPLES[language])
        test_vector = sqrt_trigram_frequencies(HELD_OUT_SAMPLES[language])
        return sum(
            train_vector[trigram] * test_vector[trigram] for trigram in train_vector
        )

    predictions_df = identify_languages(
        make_documents_df(spark, HELD_OUT_SAMPLES.values()), profiles
    )
    assert (
        collect_by_doc_id(predictions_df, "lang_pred")
        == profiles.languages
        == list(HELD_OUT_SAMPLES)
    )
    assert collect_by_doc_id(predictions_df, "score") == pytest.approx(
        list(map(cosine_similarity, HELD_OUT_SAMPLES)), abs=0.06
    )


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(
    spark, profiles
):
    texts = [None, "", " 12 ?! 😀 ½", "1 " * 600_000 + SAMPLES["el"], SAMPLES["el"]]
    predictions_df = identify_languages(
        make_documents_df(spark, texts).withColumn("score", lit("x")), profiles
    )
    assert collect_by_doc_id(predictions_df, "lang_pred") == [
        "und",
        "und",
        "und",
        "el",
        "el",
    ]
    assert collect_by_doc_id(predictions_df, "score") == [0, 0, 0, 1, 1]


def test_ties_break_alphabetically_and_empty_profiles_yield_undetermined(
    spark, labelled
):
    tied_df = table(spark, [("b", "same text"), ("a", "same text")], labelled.schema)
    assert row_multiset(
        identify_languages(tied_df, fit_language_profiles(tied_df)).select("lang_pred")
    ) == {("a",): 2}
    empty_profiles = fit_language_profiles(tied_df.limit(0))
    assert row_multiset(
        identify_languages(tied_df, empty_profiles).select("lang_pred", "score")
    ) == {("und", 0): 2}


def test_fit_is_independent_of_partitioning_and_enforces_max_languages(
    labelled, profiles
):
    assert np.array_equal(
        fit_language_profiles(labelled.repartition(3)).prototypes, profiles.prototypes
    )
    with pytest.raises(ValueError, match="more than 3"):
        fit_language_profiles(labelled, max_languages=3)
