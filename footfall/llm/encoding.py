"""Encode texts with the ``tokenizers`` library, caching the token ids of each distinct word.

A byte-level tokenizer never merges a word with the whitespace or punctuation that follows it.
Splitting a text at these boundaries leaves its token ids unchanged, and the pieces repeat often.
"""

import json
import os
import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from footfall.llm.blocks import block_slices, split_texts, segment_sums, utf8_bytes

# A task clears its cache when the cached words and token ids exceed this size.
_MEMORY_BYTES = 2**24

# Input size per tokenizer call. The library allocates a few hundred bytes per returned token.
_CALL_BYTES = 2**17

# A single leading space with no further whitespace of any kind.
_PLAIN_WORD = r"^ [^\pZ\pC]+$"

# The character that represents a space in a byte-level vocabulary.
_SPACE_MARK = "Ġ"


def supports_wordwise_encoding(tokenizer_json: str) -> bool:
    """Return whether the tokenizer produces the same ids when a text is encoded word by word."""
    config = json.loads(tokenizer_json)
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and config["model"]["type"] == "BPE"
        and _SPACE_MARK in config["model"]["vocab"]
        and not config["model"].get("dropout")
        and not any(
            set(token["content"]) & set(" \n.,")
            or any(token[option] for option in ("single_word", "lstrip", "rstrip"))
            for token in config["added_tokens"]
        )
    )


class Encoder:
    """A per-task caching tokenizer with special tokens, truncation and padding disabled."""

    def __init__(self, tokenizer_json: str, by_word: bool):
        # Disable parallelism because Spark allocates one core per task.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._by_word = by_word
        vocabulary = self._tokenizer.get_vocab(with_added_tokens=False)
        self._spaced_ids = np.array(
            [i for token, i in vocabulary.items() if _SPACE_MARK in token]
        )
        self._forget()

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count of each text."""
        data, _ = utf8_bytes(texts)
        boundaries = (
            _find_word_boundaries(data) if self._by_word else np.zeros(len(data), bool)
        )
        pieces, offsets = split_texts(texts, boundaries)
        ids = self._look_up(pieces.dictionary).take(pieces.indices)
        return ids.flatten().to_numpy(), segment_sums(
            ids.value_lengths().to_numpy(), offsets
        )

    def _forget(self) -> None:
        self._words = pa.array([], pa.large_string())
        self._ids = pa.array([], pa.list_(pa.uint32()))

    def _look_up(self, words: pa.Array) -> pa.ListArray:
        if self._words.nbytes + self._ids.nbytes > _MEMORY_BYTES:
            self._forget()
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        cache_misses = np.flatnonzero(cache_indices < 0)
        is_plain = np.asarray(
            pc.match_substring_regex(words.take(cache_misses), _PLAIN_WORD)
        )
        is_plain = is_plain & self._by_word
        plain_misses = cache_misses[is_plain]
        other_misses = cache_misses[~is_plain]
        for misses, tokenize in (
            (plain_misses, self._ask_as_text),
            (other_misses, self._ask),
        ):
            new_words = words.take(misses)
            cache_indices[misses] = len(self._words) + np.arange(len(new_words))
            new_ids = [
                tokenize(new_words[rows].to_pylist())
                for rows in block_slices(new_words, _CALL_BYTES)
            ]
            self._words = pa.concat_arrays([self._words, new_words])
            self._ids = pa.concat_arrays([self._ids, *new_ids])
        return self._ids.take(cache_indices)

    def _ask(self, texts: list[str]) -> pa.ListArray:
        encodings = self._tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return pa.array([encoding.ids for encoding in encodings], self._ids.type)

    def _ask_as_text(self, plain_words: list[str]) -> pa.ListArray:
        """Encode the words as one string, then split the ids at tokens that contain a space.

        This takes half the time of encoding each word separately.
        """
        ids = self._ask(["".join(plain_words)]).flatten()
        starts = np.flatnonzero(np.isin(ids, self._spaced_ids, kind="table"))
        return pa.ListArray.from_arrays(
            np.append(starts, len(ids)).astype(np.int32), ids
        )


def _find_word_boundaries(data: np.ndarray) -> np.ndarray:
    """Return a mask of spaces and newlines after non-whitespace, and of ``.,`` after a letter."""
    padded = np.concatenate([np.zeros(3, np.uint8), data])
    prev1 = padded[2:-1]
    prev2 = padded[1:-2]
    prev3 = padded[:-3]
    # In UTF-8, all non-ASCII whitespace starts with C2 (two bytes) or E1 to E3 (three bytes).
    may_follow_space = (prev1 <= 0x20) | (prev2 == 0xC2) | (prev3 - 0xE1 <= 2)
    is_boundary = ((data == ord(" ")) | (data == ord("\n"))) & ~may_follow_space
    punct_indices = np.flatnonzero((data == ord(".")) | (data == ord(",")))
    is_boundary[punct_indices] = np.isin(
        prev1[punct_indices], list(string.ascii_letters.encode())
    )
    return is_boundary
