"""Language identification with hyperdimensional profiles (Joshi, Halseth and Kanerva, 2016).

Each letter maps to a random bipolar (+1/-1) vector generated by hashing its code point, so any
script works without a lookup table. An n-gram is encoded by *binding* its letters: their vectors
are rotated by position and multiplied. Texts and languages are encoded by *bundling* (summing)
their n-gram vectors. Random vectors are nearly orthogonal, so the cosine similarity of two bundles
approximates that of their n-gram counts, at a size independent of the number of n-grams.

Each n-gram is weighted by the square root of its count, so repeated words do not dominate.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, posexplode, sort_array, struct

from footfall.functions.columns import column
from footfall.llm.blocks import (
    block_slices,
    code_points,
    map_blocks,
    offsets_to_segment_ids,
    mix64,
    sanitize_text,
)
from footfall.llm.corpus import with_struct_fields

UNDETERMINED = "und"
DIMENSIONS = 4096
MAX_LANGUAGES = 1_000

# Three code points are packed into one 63-bit integer.
_NGRAM_SIZE = 3
_LETTER_BITS = 21

_NGRAM_BATCH_SIZE = 512
_TEXT_BATCH_SIZE = 512


@dataclass(frozen=True)
class LanguageProfiles:
    """Sorted ``languages``, each with a unit-length row in the ``prototypes`` matrix."""

    languages: list[str]
    prototypes: np.ndarray

    def identify(self, texts: pa.Array) -> pa.StructArray:
        """Return the nearest language and its cosine similarity for each text."""
        ngrams, text_ids = _extract_ngrams(texts)
        encoded = pa.array(ngrams).dictionary_encode()
        pair_keys = encoded.indices.to_numpy().astype(np.int64) * len(texts) + text_ids
        pair_keys, counts = np.unique(pair_keys, return_counts=True)
        bundles = np.zeros((len(texts), self.prototypes.shape[1]), np.float32)
        _bundle_ngrams(
            bundles,
            encoded.dictionary.to_numpy(),
            *np.divmod(pair_keys, len(texts)),
            counts,
        )

        norms = np.linalg.norm(bundles.astype(np.float64), axis=1, keepdims=True)
        similarities = (bundles @ self.prototypes.T / np.maximum(norms, 1)).round(9)
        # Prepend a sentinel score for UNDETERMINED: below any cosine unless the text has no letters.
        similarities = np.hstack([np.where(norms > 0, -2.0, 0.0), similarities])
        predictions = pa.array([UNDETERMINED, *self.languages]).take(
            similarities.argmax(axis=1)
        )
        scores = pa.array(similarities.max(axis=1).clip(0, 1))
        return pa.StructArray.from_arrays([predictions, scores], ["lang_pred", "score"])


def fit_language_profiles(
    docs: DataFrame,
    *,
    text: str = "text",
    language: str = "lang",
    dimensions: int = DIMENSIONS,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageProfiles:
    """Fit one prototype per language from all labelled rows whose text contains letters.

    N-gram counts are pre-aggregated in each task and shuffled by n-gram, so language skew is not a
    problem. Raises ``ValueError`` if there are more than ``max_languages``, which bounds the data
    collected to the driver and later sent to every task.
    """
    if dimensions <= 0 or dimensions % 64:
        raise ValueError("dimensions must be a positive multiple of 64")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for lang, batch in _split_by_language(batches):
            for block in block_slices(batch["text"]):
                ngram_counts = pc.value_counts(_extract_ngrams(batch["text"][block])[0])
                yield pa.record_batch(
                    [pa.repeat(lang, len(ngram_counts)), *ngram_counts.flatten()],
                    ["lang", "gram", "count"],
                )

    def build_partial_bundles(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for lang, batch in _split_by_language(batches):
            bundle = np.zeros((1, dimensions))
            ngram_ids = np.arange(batch.num_rows)
            _bundle_ngrams(
                bundle,
                batch["gram"].to_numpy(),
                ngram_ids,
                0 * ngram_ids,
                batch["count"].to_numpy(),
            )
            yield pa.record_batch({"lang": [lang], "bundle": [bundle[0]]})

    bundle_rows = (
        docs.select(
            column(language).cast("string").alias("lang"),
            sanitize_text(text).alias("text"),
        )
        .filter(col("lang").isNotNull())
        .mapInArrow(count_ngrams, "lang string, gram long, count long")
        .groupBy("lang", "gram")
        .agg(F.sum("count").alias("count"))
        .mapInArrow(build_partial_bundles, "lang string, bundle array<double>")
        .select("lang", posexplode("bundle").alias("axis", "value"))
        .groupBy("lang", "axis")
        .agg(F.sum("value").alias("value"))
        .groupBy("lang")
        .agg(sort_array(collect_list(struct("axis", "value")))["value"].alias("bundle"))
        .orderBy("lang")
        .take(max_languages + 1)
    )
    if len(bundle_rows) > max_languages:
        raise ValueError(
            f"the column {language} names more than {max_languages} languages"
        )
    bundles = np.array([row.bundle for row in bundle_rows]).reshape(
        len(bundle_rows), dimensions
    )
    norms = np.linalg.norm(bundles, axis=1, keepdims=True)
    return LanguageProfiles(
        [row.lang for row in bundle_rows], bundles / np.maximum(norms, 1)
    )


def identify_languages(
    docs: DataFrame, profiles: LanguageProfiles, *, text: str = "text"
) -> DataFrame:
    """Add the nearest prototype's language as ``lang_pred`` and its cosine similarity as ``score``.

    Null texts and texts without letters get ``und`` with score 0, as do all texts if ``profiles``
    is empty. Negative similarities are clipped to 0. Ties go to the language that sorts first.
    """
    result_schema = "lang_pred string, score double"
    prediction = map_blocks(
        sanitize_text(text), profiles.identify, result_schema, max_rows=_TEXT_BATCH_SIZE
    )
    return with_struct_fields(docs, prediction, ["lang_pred", "score"])


def encode_ngrams(ngrams: np.ndarray, dimensions: int) -> np.ndarray:
    """Encode each n-gram as a bipolar vector, multiplying signs with XOR on packed bits."""
    word_indices = np.arange(dimensions // 64)
    packed_vectors = np.zeros((len(ngrams), len(word_indices)), np.uint64)
    for position in range(_NGRAM_SIZE):
        letters = ngrams >> _LETTER_BITS * position & 2**_LETTER_BITS - 1
        packed_vectors ^= np.roll(
            mix64((letters[:, None] + 1) << 32 | word_indices), position, axis=1
        )
    return 1 - 2 * np.unpackbits(packed_vectors.view(np.uint8), axis=1).view(np.int8)


def _extract_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram centred on each letter and its text index. All non-letters map to 0."""
    codes, offsets = code_points(
        pc.binary_replace_slice(pc.utf8_lower(texts), 0, 0, " ")
    )
    unique_codes = np.flatnonzero(np.bincount(codes, minlength=1))
    letter_lookup = np.zeros(codes.max(initial=0) + 1, np.int64)
    letter_lookup[unique_codes] = [
        code if chr(code).isalpha() else 0 for code in unique_codes.tolist()
    ]
    letters = np.append(letter_lookup[codes], 0)
    ngrams = (
        letters[:-2] << 2 * _LETTER_BITS | letters[1:-1] << _LETTER_BITS | letters[2:]
    )
    is_letter = letters[1:-1] > 0
    return ngrams[is_letter], offsets_to_segment_ids(offsets)[1:][is_letter]


def _bundle_ngrams(
    bundles: np.ndarray,
    ngrams: np.ndarray,
    ngram_ids: np.ndarray,
    row_ids: np.ndarray,
    counts: np.ndarray,
) -> None:
    """Add weighted n-gram vectors to ``bundles`` in place. Entries must be sorted by ``ngram_ids``."""
    # Integer weights sum exactly, so a bundle does not depend on the other rows in its block.
    weights = np.rint(8 * np.sqrt(counts))
    for start in range(0, len(ngrams), _NGRAM_BATCH_SIZE):
        vectors = encode_ngrams(
            ngrams[start : start + _NGRAM_BATCH_SIZE], bundles.shape[1]
        )
        entries = slice(*np.searchsorted(ngram_ids, [start, start + _NGRAM_BATCH_SIZE]))
        is_present = np.bincount(row_ids[entries], minlength=len(bundles)) > 0
        weight_matrix = np.zeros((len(bundles), len(vectors)), bundles.dtype)
        weight_matrix[row_ids[entries], ngram_ids[entries] - start] = weights[entries]
        bundles[is_present] += weight_matrix[is_present] @ vectors.astype(bundles.dtype)


def _split_by_language(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[str, pa.RecordBatch]]:
    for batch in batches:
        for lang in pc.unique(batch["lang"]).to_pylist():
            yield lang, batch.filter(pc.equal(batch["lang"], lang))
