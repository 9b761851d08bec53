"""Tokenization and feature extraction for the secret tagger.

A token is a run of letters and digits, so a secret such as ``key-3f9a/Zk`` spans several tokens.
The separator between two tokens is a feature of both.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from footfall.llm.blocks import (
    find_runs,
    pack_prefix_bytes,
    offsets_to_segment_ids,
    mix64,
    utf8_bytes,
)
from footfall.llm.crf import FEATURE_BITS

# Per-byte bit flags. The first three encode the character class.
_SMALL = 1
_CAPITAL = 2
_DIGIT = 4
_NOT_HEX = 8
_ACCENTED = 16
_CHAR_CLASSES = {
    _SMALL: string.ascii_lowercase,
    _CAPITAL: string.ascii_uppercase,
    _DIGIT: string.digits,
    _NOT_HEX: string.ascii_lowercase[6:] + string.ascii_uppercase[6:],
}

# Tokens separated by exactly one of these characters belong to the same compound token.
_JOINERS = b"+/_.-!#$%&*"
_CODE_MARKS = b"=:;_{}[]()\"'"

_LENGTH_BINS = (2, 4, 6, 9, 13, 17, 21, 28, 36, 48)
_CODE_RATIO_BINS = (0.01, 0.04, 0.1)
_LINE_LENGTH_BINS = (40, 120)

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class TokenSequences:
    """A tokenized block: token byte ranges, per-text token offsets and token features."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray
    features: np.ndarray


def file_kinds(texts: pa.Array) -> pa.Array:
    """Bucket each full text by its ratio of code punctuation and its average line length."""
    data, offsets = utf8_bytes(texts)

    def count_occurrences(chars: bytes) -> np.ndarray:
        return np.diff(
            np.searchsorted(np.flatnonzero(_build_byte_lookup(chars)[data]), offsets)
        )

    lengths = np.maximum(np.diff(offsets), 1)
    code_ratio_bin = np.searchsorted(
        _CODE_RATIO_BINS, count_occurrences(_CODE_MARKS) / lengths
    )
    line_length_bin = np.searchsorted(
        _LINE_LENGTH_BINS, lengths / (count_occurrences(b"\n") + 1)
    )
    return pa.array(code_ratio_bin * (len(_LINE_LENGTH_BINS) + 1) + line_length_bin)


def build_token_sequences(texts: pa.Array, kinds: pa.Array) -> TokenSequences:
    """Tokenize and featurize texts, given the :func:`file_kinds` of their source files."""
    data, text_offsets = utf8_bytes(texts)
    byte_flags = sum(
        _build_byte_lookup(chars.encode()) * np.uint8(bit)
        for bit, chars in _CHAR_CLASSES.items()
    )[data]
    # With few exceptions, two-byte characters from U+00C0 onward are letters.
    accented = np.flatnonzero(data - 0xC3 <= 0xDF - 0xC3)
    byte_flags[accented] = byte_flags[accented + 1] = _SMALL | _NOT_HEX | _ACCENTED
    starts, ends = find_runs(byte_flags > 0, text_offsets)
    offsets = np.searchsorted(starts, text_offsets)
    text_ids = offsets_to_segment_ids(offsets)
    non_empty = np.flatnonzero(np.diff(offsets))
    first_tokens = offsets[non_empty]
    last_tokens = offsets[non_empty + 1] - 1

    def lag(values: np.ndarray, fill_value=0) -> np.ndarray:
        shifted = np.roll(values, 1)
        shifted[first_tokens] = fill_value
        return shifted

    def lead(values: np.ndarray, fill_value=0) -> np.ndarray:
        shifted = np.roll(values, -1)
        shifted[last_tokens] = fill_value
        return shifted

    prev_sep = pack_prefix_bytes(
        data, np.maximum(lag(ends, text_offsets[non_empty]), starts - 4), starts
    )
    next_starts = lead(starts, text_offsets[non_empty + 1])
    next_sep = pack_prefix_bytes(data, ends, np.minimum(next_starts, ends + 2))
    lowercase_mask = np.uint64(0x2020202020202020)
    prefix = pack_prefix_bytes(data, starts, ends)
    word = prefix | lowercase_mask
    suffix = (
        pack_prefix_bytes(data, np.maximum(starts, ends - 5), ends) | lowercase_mask
    )

    # Random strings switch between lowercase, uppercase and digits far more often than words do.
    is_transition = np.append(
        False, (byte_flags[1:] ^ byte_flags[:-1]) & (_NOT_HEX - 1) > 0
    ) & (byte_flags > 0)
    is_transition[starts] = False
    transitions = np.diff(
        np.searchsorted(np.flatnonzero(is_transition), np.append(starts, len(data)))
    )
    token_flags = np.bitwise_or.reduceat(byte_flags, starts)
    lengths = ends - starts
    shape = _encode_token_shape(token_flags, lengths, transitions)
    coarse_shape = _encode_token_shape(
        token_flags, np.where(lengths >= 16, 16, lengths // 6 * 2), 0 * transitions
    )

    is_compound_start = ~np.isin(prev_sep, list(_JOINERS))
    is_compound_start[first_tokens] = True
    compound_starts = np.flatnonzero(is_compound_start)
    compound_ids = np.cumsum(is_compound_start) - 1
    totals = (
        np.add.reduceat(values, compound_starts) for values in (lengths, transitions)
    )
    compound_shape = _encode_token_shape(
        np.bitwise_or.reduceat(token_flags, compound_starts), *totals
    )[compound_ids]
    prev_suffix = lag(suffix)

    templates = (
        [shape],
        [word],
        [prefix & np.uint64(0xFFFFFF), coarse_shape],
        [prev_sep],
        [next_sep],
        [compound_shape, is_compound_start],
        [prev_suffix, prev_sep],
        [prev_suffix, coarse_shape],
        [lag(prev_suffix), prev_suffix],
        [lead(word)],
        [
            prev_suffix[compound_starts][compound_ids],
            prev_sep[compound_starts][compound_ids] == ord(" "),
        ],
        [lag(coarse_shape), prev_sep, coarse_shape],
        [coarse_shape, next_sep, lead(coarse_shape)],
        [kinds.to_numpy()[text_ids], coarse_shape],
    )
    features = np.empty((len(templates), len(starts)), np.int32)
    for feature_row, seed, parts in zip(
        features, mix64(np.arange(len(templates)) + 1), templates
    ):
        hashed = np.full(len(starts), seed)
        for part in parts:
            hashed ^= part.astype(np.uint64, copy=False)
            hashed *= _HASH_MULTIPLIER
        feature_row[:] = hashed >> 64 - FEATURE_BITS
    return TokenSequences(starts, ends, offsets, features)


def _build_byte_lookup(chars: bytes) -> np.ndarray:
    """Build a 256-entry boolean lookup table marking the bytes in ``chars``."""
    return np.isin(np.arange(256), list(chars))


def _encode_token_shape(
    flags: np.ndarray, lengths: np.ndarray, transitions: np.ndarray
) -> np.ndarray:
    """Pack character flags, binned length and binned class transition count into one integer."""
    length_bin = np.searchsorted(_LENGTH_BINS, np.arange(64), "right").take(
        lengths, mode="clip"
    )
    transition_bin = (transitions > 1).astype(np.int64) + (
        (transitions > 2) & (3 * transitions > lengths)
    )
    return (flags | length_bin << 8 | transition_bin << 16).view(np.uint64)
