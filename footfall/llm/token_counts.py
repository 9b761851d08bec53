"""Count SentencePiece BPE tokens using vectorized merges.

The distinct words in a block of texts are stored as one ragged array of symbols. Each iteration
merges the lowest-ranked pair of every word in a few array operations and drops words that have no
mergeable pairs left. Tokens are never materialized: a word's token count is its final symbol count.
"""

import heapq
import re
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
from pyspark.sql import DataFrame

from footfall.llm.blocks import (
    code_points,
    split_texts,
    map_blocks,
    lengths_to_offsets,
    segment_sums,
    utf8_bytes,
    sanitize_text,
)

# The character that represents a space in the vocabulary.
_SPACE_MARK = "▁"

# Larger blocks benefit more from word deduplication.
_BLOCK_BYTES = 2**21

# Vectorized merging takes up to one iteration per symbol, so longer sequences use a heap instead.
_MAX_VECTORIZED_LENGTH = 128

_NO_MERGE = np.iinfo(np.int32).max

# The first code points that take two, three and four bytes in UTF-8.
_UTF8_LENGTH_BOUNDARIES = (0x80, 0x800, 0x10000)

# Detects whether a model normalizes whitespace, ligatures, character width or case before encoding.
_PROBE_TEXT = "  Two  spaces,\ta ligature ﬁ, wide Ａ and rare \U000e0041 characters \n"


def count_tokens(
    docs: DataFrame, model_path: str | Path, *, text: str = "text"
) -> DataFrame:
    """Add an ``n_tokens`` column matching the ``sentencepiece`` token count, excluding BOS and EOS.

    Null or empty texts have zero tokens. Strings such as ``<s>`` are treated as plain text. Counts
    are exact for words of any length. Rows are processed within their partition, with no shuffle.
    """
    merge_table = MergeTable.read(model_path)
    counts = map_blocks(
        sanitize_text(text), merge_table.count, "long", _BLOCK_BYTES, max_rows=2**16
    )
    return docs.withColumn("n_tokens", counts)


@dataclass(frozen=True)
class MergeTable:
    """A BPE vocabulary as sorted arrays. A symbol is a piece id, or -1 for an unknown character."""

    characters: np.ndarray
    character_symbols: np.ndarray
    neighbours: np.ndarray
    pairs: np.ndarray
    pair_ranks: np.ndarray
    pair_symbols: np.ndarray

    @classmethod
    def read(cls, model_path: str | Path) -> "MergeTable":
        """Load a lossless BPE model with byte fallback, rejecting any other kind of model."""
        model = sentencepiece.SentencePieceProcessor(model_file=str(model_path))
        special_checks = (
            model.is_control,
            model.is_unknown,
            model.is_byte,
            model.is_unused,
        )
        ids = list(range(model.get_piece_size()))
        ids = [
            i
            for i, *flags in zip(ids, *(check(ids) for check in special_checks))
            if not any(flags)
        ]
        symbols = {
            p.replace(_SPACE_MARK, " "): i for p, i in zip(model.id_to_piece(ids), ids)
        }
        # Pieces with equal scores share a rank; on a tie, the leftmost pair is merged first.
        ranks = np.unique(np.negative(model.get_score(ids)), return_inverse=True)[
            1
        ].tolist()
        characters = sorted(
            (ord(piece), i) for piece, i in symbols.items() if len(piece) == 1
        )
        bigrams = {
            _pack_pair(ord(a), ord(b))
            for piece in symbols
            for a, b in zip(piece, piece[1:])
        }
        merges = sorted(
            (_pack_pair(symbols[piece[:split]], symbols[piece[split:]]), rank, symbol)
            for (piece, symbol), rank in zip(symbols.items(), ranks)
            for split in range(1, len(piece))
            if piece[:split] in symbols and piece[split:] in symbols
        )
        table = cls(
            *map(np.array, zip(*characters)),
            np.array(sorted(bigrams)),
            *map(np.array, zip(*merges)),
        )
        if (
            any(re.search("[^ ] ", piece) for piece in symbols)
            or not symbols.keys() >= set("".join(symbols))
            or model.decode(model.encode(_PROBE_TEXT)) != _PROBE_TEXT
            or table.count(pa.array([_PROBE_TEXT])).to_pylist()
            != [len(model.encode(_PROBE_TEXT))]
        ):
            raise ValueError(
                f"{model_path} is not a lossless BPE model that splits at spaces"
            )
        return table

    def count(self, texts: pa.Array) -> pa.Array:
        """Return the token count of each text."""
        is_non_empty = np.diff(utf8_bytes(texts)[1]) > 0
        prefixed = pc.binary_replace_slice(
            pc.replace_substring(texts, _SPACE_MARK, " "), 0, 0, " "
        )
        is_space = utf8_bytes(prefixed)[0] == ord(" ")
        words, offsets = split_texts(prefixed, is_space & ~np.roll(is_space, 1))
        tokens_per_word = self._count_words(words.dictionary)
        return pa.array(
            segment_sums(tokens_per_word[words.indices.to_numpy()], offsets)
            * is_non_empty
        )

    def _count_words(self, words: pa.Array) -> np.ndarray:
        chars, offsets = code_points(words)
        chars = chars.astype(np.int64)
        indices, is_known = _search_sorted(self.characters, chars)
        symbols = np.where(is_known, self.character_symbols[indices], -1)

        # Split words at character bigrams that appear in no piece, since no merge can span them.
        is_boundary = np.ones(len(chars) + 1, bool)
        is_boundary[1:-1] = ~_search_sorted(
            self.neighbours, _pack_pair(chars[:-1], chars[1:])
        )[1]
        is_boundary[offsets] = True
        bounds = np.flatnonzero(is_boundary)
        lengths = np.diff(bounds)

        is_short = lengths <= _MAX_VECTORIZED_LENGTH
        merged_lengths = lengths.copy()
        merged_lengths[is_short] = self._merge_all(
            symbols[np.repeat(is_short, lengths)], lengths[is_short]
        )
        for i in np.flatnonzero(~is_short):
            merged_lengths[i] = self._merge_long(symbols[bounds[i] : bounds[i + 1]])

        # Byte fallback: an unknown character produces one token per UTF-8 byte.
        extra_bytes = (
            np.searchsorted(_UTF8_LENGTH_BOUNDARIES, chars, "right") * ~is_known
        )
        symbols_per_word = segment_sums(
            merged_lengths, np.searchsorted(bounds, offsets)
        )
        return symbols_per_word + segment_sums(extra_bytes, offsets)

    def _merge_all(self, symbols: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Apply BPE merges to each sequence in a ragged array and return the merged lengths."""
        merged_lengths = lengths.copy()
        active = np.arange(len(lengths))
        ranks, merged = self._merges(symbols, np.roll(symbols, -1))
        while len(active):
            offsets = lengths_to_offsets(lengths)
            ranks[offsets[1:] - 1] = _NO_MERGE
            best = np.minimum.reduceat(
                _pack_pair(ranks, np.arange(len(ranks))), offsets[:-1]
            )
            can_merge = best >> 32 < _NO_MERGE
            left = best[can_merge] & 0xFFFFFFFF
            symbols[left] = merged[left]

            keep_mask = np.repeat(can_merge, lengths)
            keep_mask[left + 1] = False
            keep_indices = np.flatnonzero(keep_mask)
            symbols = symbols[keep_indices]
            ranks = ranks[keep_indices]
            merged = merged[keep_indices]
            active = active[can_merge]
            lengths = lengths[can_merge] - 1
            merged_lengths[active] = lengths

            # Only the pairs on either side of a new symbol have changed.
            left += lengths_to_offsets(lengths)[:-1] - offsets[:-1][can_merge]
            changed = np.concatenate([left - 1, left])
            next_symbols = symbols.take(changed + 1, mode="wrap")
            ranks[changed], merged[changed] = self._merges(
                symbols[changed], next_symbols
            )
        return merged_lengths

    def _merge_long(self, sequence: np.ndarray) -> int:
        """Merge one sequence in the same order as ``_merge_all``, using a heap for subquadratic time."""
        symbols = [*sequence.tolist(), -1]
        prev_index = list(range(-1, len(sequence)))
        next_index = list(range(1, len(sequence) + 2))

        def lookup_merge(left: int) -> tuple[int, int]:
            pair = _pack_pair(symbols[left], symbols[next_index[left]])
            index = self.pairs.searchsorted(pair) % len(self.pairs)
            rank = self.pair_ranks[index] if self.pairs[index] == pair else _NO_MERGE
            return int(rank), int(self.pair_symbols[index])

        ranks, _ = self._merges(sequence[:-1], sequence[1:])
        heap = np.sort(
            _pack_pair(ranks, np.arange(len(ranks)))[ranks < _NO_MERGE]
        ).tolist()
        merged_length = len(sequence)
        while heap:
            queued_rank, left = divmod(heapq.heappop(heap), 2**32)
            rank, symbol = lookup_merge(left)
            if rank != queued_rank:
                continue
            symbols[left], symbols[next_index[left]] = symbol, -1
            next_index[left] = next_index[next_index[left]]
            prev_index[next_index[left]] = left
            merged_length -= 1
            for position in (prev_index[left], left):
                if position >= 0 and (rank := lookup_merge(position)[0]) < _NO_MERGE:
                    heapq.heappush(heap, _pack_pair(rank, position))
        return merged_length

    def _merges(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up the merge rank and resulting symbol for each pair of symbols."""
        indices, is_found = _search_sorted(self.pairs, _pack_pair(left, right))
        return (
            np.where(is_found, self.pair_ranks[indices], _NO_MERGE),
            self.pair_symbols[indices],
        )


def _pack_pair(left, right):
    """Pack two 32-bit integers (or arrays) into 64 bits. The result is negative if either input is."""
    return left << 32 | right


def _search_sorted(
    table: np.ndarray, keys: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each key's index in a sorted table and a mask of the keys that were found."""
    # Keys are highly repetitive, so dictionary-encoding them is faster than searching for each one.
    encoded = pa.array(keys).dictionary_encode()
    indices = np.searchsorted(table, encoded.dictionary.to_numpy()) % len(table)
    indices = indices[encoded.indices.to_numpy()]
    return indices, table[indices] == keys
