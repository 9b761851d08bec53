"""Language-independent surface features of a text, each scaled to [0, 1]."""

import string

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from footfall.llm.blocks import (
    find_runs,
    pack_prefix_bytes,
    map_blocks,
    offsets_to_segment_ids,
    mix64,
    utf8_bytes,
    sanitize_text,
)

FEATURES = (
    "capitals",
    "digits",
    "symbols",
    "exclamations",
    "sentence_marks",
    "line_breaks",
    "short_words",
    "letterless_words",
    "word_length",
    "stutter",
    "repeated_phrases",
    "length",
)

# ASCII character classes. Unlisted ASCII counts as a symbol, and non-ASCII as a lowercase letter.
_CHAR_CLASSES = {
    "small": string.ascii_lowercase,
    "capital": string.ascii_uppercase,
    "digit": string.digits,
    "exclamation": "!?",
    "sentence_mark": ".,;:",
    "other_mark": "'\"()-",
    "symbol": "",
    "line_break": "\n",
    "space": " \t\r\v\f",
}
_CHAR_CLASS_CODES = {name: code for code, name in enumerate(_CHAR_CLASSES)}


def text_features(text: str) -> Column:
    """Return the feature array in ``FEATURES`` order, with all zeros for null or empty text."""
    return map_blocks(sanitize_text(text), _compute_features, "array<float>")


def _build_byte_class_lookup() -> np.ndarray:
    lookup = np.where(
        np.arange(256) < 128, _CHAR_CLASS_CODES["symbol"], _CHAR_CLASS_CODES["small"]
    ).astype(np.uint8)
    for name, chars in _CHAR_CLASSES.items():
        lookup[list(chars.encode())] = _CHAR_CLASS_CODES[name]
    return lookup


def _compute_features(texts: pa.Array) -> pa.Array:
    data, offsets = utf8_bytes(texts)
    byte_classes = _build_byte_class_lookup()[data]
    histogram = np.bincount(
        offsets_to_segment_ids(offsets) * len(_CHAR_CLASSES) + byte_classes,
        minlength=len(texts) * len(_CHAR_CLASSES),
    )
    class_counts = dict(zip(_CHAR_CLASSES, histogram.reshape(len(texts), -1).T))

    starts, ends = find_runs(byte_classes < _CHAR_CLASS_CODES["line_break"], offsets)
    text_ids = offsets_to_segment_ids(np.searchsorted(starts, offsets))

    def count_words(mask: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids[: len(mask)][mask], minlength=len(texts))

    lengths = ends - starts
    has_letter = (
        np.minimum.reduceat(byte_classes, starts) <= _CHAR_CLASS_CODES["capital"]
    )
    # Hash each word from its length and its first and last eight bytes.
    suffixes = pack_prefix_bytes(data, np.maximum(starts, ends - 8), ends)
    word_hashes = mix64(
        mix64(pack_prefix_bytes(data, starts, ends) + lengths.view(np.uint64))
        ^ suffixes
    )
    in_same_text = text_ids[2:] == text_ids[:-2]
    trigrams = (word_hashes[:-2] + 3 * word_hashes[1:-1] + 5 * word_hashes[2:])[
        in_same_text
    ]
    trigrams = np.sort(
        text_ids[2:][in_same_text].astype(np.uint64) << 44 | trigrams >> 20
    )
    repeat_text_ids = (trigrams[1:][trigrams[1:] == trigrams[:-1]] >> 44).astype(
        np.int64
    )

    n_words = np.bincount(text_ids, minlength=len(texts))
    n_word_bytes = np.diff(offsets) - class_counts["space"] - class_counts["line_break"]
    per_word = 1 / np.maximum(n_words, 1)
    per_byte = 1 / np.maximum(n_word_bytes, 1)
    ratios = {
        "capitals": class_counts["capital"] * per_byte,
        "digits": class_counts["digit"] * per_byte,
        "symbols": class_counts["symbol"] * per_word,
        "exclamations": class_counts["exclamation"] * per_word,
        "sentence_marks": class_counts["sentence_mark"] * per_word,
        "line_breaks": class_counts["line_break"] * per_word,
        "short_words": count_words(has_letter & (lengths <= 3)) * per_word,
        "letterless_words": count_words(~has_letter) * per_word,
        "word_length": n_word_bytes * per_word / 32,
        "stutter": count_words(
            (word_hashes[1:] == word_hashes[:-1]) & (np.diff(text_ids) == 0)
        )
        * per_word,
        "repeated_phrases": np.bincount(repeat_text_ids, minlength=len(texts))
        * per_word,
        "length": n_words / (n_words + 20),
    }
    # The square root transform spreads out small ratios, where most of the variation is.
    values = np.sqrt(np.column_stack([ratios[name] for name in FEATURES]).clip(0, 1))
    list_offsets = np.arange(len(texts) + 1, dtype=np.int32) * len(FEATURES)
    return pa.ListArray.from_arrays(list_offsets, values.astype(np.float32).ravel())
