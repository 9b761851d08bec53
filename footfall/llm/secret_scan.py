"""Secret detection using three base regex patterns and a tagger for the secrets they miss.

The tagger is a linear-chain conditional random field (CRF) that assigns each token a BIO (begin,
inside, outside) label based on its shape, neighbouring words and file kind. It needs no manual
labels: it is trained on corpus passages that are weakly labelled by the base patterns and augmented
with synthetic secrets in other formats.
"""

import bisect
import itertools
import random
import re
from collections import defaultdict
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    greatest,
    length,
    lit,
    nullif,
    pmod,
    regexp_instr,
    substring,
    xxhash64,
)

from footfall.llm.blocks import (
    find_runs,
    map_blocks,
    offsets_to_segment_ids,
    utf8_bytes,
    sanitize_text,
)
from footfall.llm.corpus import bounded_sample
from footfall.llm.crf import LinearChainCRF, fit_crf
from footfall.llm.secret_examples import generate_synthetic_line
from footfall.llm.secret_features import (
    TokenSequences,
    file_kinds,
    build_token_sequences,
)

# Maps each kind to (regex, minimum secret length). The last capture group is the secret.
BASE_PATTERNS = {
    "assign": (
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        6,
    ),
    "access": (r"(AKIA[A-Z0-9]{16,})", 20),
    "hex": (r"([0-9a-f]{24,})", 24),
}
TAGGED = "tagged"

SAMPLE_DOCUMENTS = 1_000

OUTSIDE, BEGIN, INSIDE = range(3)

_KINDS = [*BASE_PATTERNS, TAGGED]
_COMBINED_BASE_PATTERN = "|".join(
    f"(?:{pattern})" for pattern, _ in BASE_PATTERNS.values()
)
_SPANS_TYPE = pa.list_(
    pa.struct({"kind": pa.string(), "start": pa.int64(), "end": pa.int64()})
)

_PASSAGE_CHARACTERS = 160
_SYNTHETIC_LINES = 3_000
_MIN_TAGGED_LENGTH = 6


def fit_secret_tagger(
    docs: DataFrame,
    *,
    text: str = "text",
    sample_documents: int = SAMPLE_DOCUMENTS,
    seed: int = 0,
) -> LinearChainCRF:
    """Train on one short passage from each of at most ``sample_documents`` documents.

    Each passage is taken around the document's first base match, if any. If ``docs`` is empty, the
    tagger is trained on synthetic lines only.
    """
    fallback_pos = pmod(xxhash64("text"), length("text") + 1).cast("int")
    anchor_pos = coalesce(
        nullif(regexp_instr("text", lit(_COMBINED_BASE_PATTERN)), lit(0)), fallback_pos
    )
    start = greatest(anchor_pos - _PASSAGE_CHARACTERS // 3, lit(1))
    passages = bounded_sample(
        docs.select(sanitize_text(text).alias("text")),
        sample_documents,
        substring("text", start, _PASSAGE_CHARACTERS).alias("passage"),
        map_blocks(col("text"), file_kinds, "long").alias("file_kind"),
    ).collect()

    rng = random.Random(seed)
    examples = [(passage, kind, []) for passage, kind in sorted(passages)]
    contexts = examples or [("", 0, [])]
    examples = examples + [
        _inject_synthetic_line(*rng.choice(contexts)[:2], rng)
        for _ in range(_SYNTHETIC_LINES)
    ]
    texts, kinds, injected_spans = zip(*examples)
    block = pa.array(texts)
    sequences = build_token_sequences(
        block, pc.coalesce(pa.array(kinds, pa.int64()), file_kinds(block))
    )
    secret_spans = [
        spans or [span[1:] for span in find_base_spans(text)]
        for text, spans in zip(texts, injected_spans)
    ]
    return fit_crf(
        sequences.features,
        _label_tokens(block, sequences, secret_spans),
        sequences.offsets,
        3,
    )


def find_secrets(
    docs: DataFrame,
    tagger: LinearChainCRF,
    *,
    text: str = "text",
    whole_matches: bool = False,
) -> DataFrame:
    """Add ``secrets``: an array of ``kind``, ``start`` and ``end`` (code points, end exclusive).

    The array holds every base match and every ``tagged`` span not contained in one, ordered by
    start and then by kind in ``BASE_PATTERNS`` order. An assignment's span covers its value, or
    with ``whole_matches`` runs from its keyword to the end of the value. Spans of different kinds
    may overlap. Null or empty text yields no spans. No shuffle is required.
    """
    scan = partial(_scan_texts, tagger=tagger, whole_matches=whole_matches)
    spans = map_blocks(
        sanitize_text(text), scan, "array<struct<kind: string, start: long, end: long>>"
    )
    return docs.withColumn("secrets", spans)


def find_base_spans(
    text: str, whole_matches: bool = False
) -> list[tuple[str, int, int]]:
    """Return each base pattern's leftmost non-overlapping matches that meet its minimum length."""
    return [
        (kind, *match.span(0 if whole_matches else match.lastindex))
        for kind, (pattern, min_length) in BASE_PATTERNS.items()
        for match in re.finditer(pattern, text, re.ASCII)
        if len(match[match.lastindex]) >= min_length
    ]


def _scan_texts(
    texts: pa.Array, tagger: LinearChainCRF, whole_matches: bool
) -> pa.Array:
    # Prefilter with Arrow's linear-time regex engine so Python's only runs on a few candidates.
    candidate_rows = np.flatnonzero(
        pc.match_substring_regex(texts, _COMBINED_BASE_PATTERN)
    ).tolist()
    base_spans = {
        row: find_base_spans(texts[row].as_py(), whole_matches)
        for row in candidate_rows
    }
    tagged_spans = _predict_spans(texts, tagger)
    results = [[]] * len(texts)
    for row in base_spans.keys() | tagged_spans.keys():
        results[row] = _combine(base_spans.get(row, []), tagged_spans[row])
    return pa.array(results, _SPANS_TYPE)


def _predict_spans(
    texts: pa.Array, tagger: LinearChainCRF
) -> dict[int, list[tuple[int, int]]]:
    """Return the spans predicted by the tagger, keyed by row index."""
    sequences = build_token_sequences(texts, file_kinds(texts))
    labels = tagger.decode(sequences.features, sequences.offsets)
    boundaries = np.concatenate([sequences.offsets, np.flatnonzero(labels == BEGIN)])
    run_starts, run_ends = find_runs(labels != OUTSIDE, boundaries)
    rows = offsets_to_segment_ids(sequences.offsets)[run_starts]
    starts, ends = _to_code_point_offsets(
        texts, rows, [sequences.starts[run_starts], sequences.ends[run_ends - 1]]
    )
    spans = defaultdict(list)
    for row, start, end in zip(rows.tolist(), starts.tolist(), ends.tolist()):
        if end - start >= _MIN_TAGGED_LENGTH:
            spans[row].append((start, end))
    return spans


def _combine(
    base_spans: list[tuple[str, int, int]], tagged_spans: list[tuple[int, int]]
) -> list[tuple]:
    base_intervals = sorted(span[1:] for span in base_spans)
    running_max_end = list(
        itertools.accumulate((end for _, end in base_intervals), max, initial=0)
    )
    new_spans = [
        (TAGGED, start, end)
        for start, end in tagged_spans
        if running_max_end[
            bisect.bisect_right(base_intervals, start, key=lambda span: span[0])
        ]
        < end
    ]
    return sorted(
        base_spans + new_spans, key=lambda span: (span[1], _KINDS.index(span[0]))
    )


def _to_code_point_offsets(
    texts: pa.Array, rows: np.ndarray, positions: list[np.ndarray]
) -> np.ndarray:
    """Convert byte offsets within a block to code point offsets within each text."""
    data, offsets = utf8_bytes(texts)
    positions = np.stack([offsets[rows], *positions])
    positions -= np.searchsorted(np.flatnonzero(data & 0xC0 == 0x80), positions)
    return positions[1:] - positions[0]


def _inject_synthetic_line(
    passage: str, file_kind: int, rng: random.Random
) -> tuple[str, int | None, list]:
    """Embed a synthetic line between a few words of a passage, or use it as a standalone file."""
    line, spans = generate_synthetic_line(rng)
    if rng.random() < 0.3 or find_base_spans(passage):
        passage, file_kind = "", None
    words = passage.split(" ")
    separator = rng.choice("  \n")
    insert_at = rng.randrange(len(words))
    prefix = " ".join(words[max(insert_at - 2, 0) : insert_at]) + separator * (
        rng.random() < 0.9
    )
    prefix = prefix if prefix.endswith(separator) else ""
    suffix = (
        separator + " ".join(words[insert_at : insert_at + 2])
        if rng.random() < 0.9
        else ""
    )
    shifted_spans = [(len(prefix) + start, len(prefix) + end) for start, end in spans]
    return (
        prefix + line + rng.choice(["", "", "", ".", ","]) + suffix,
        file_kind,
        shifted_spans,
    )


def _label_tokens(
    texts: pa.Array, sequences: TokenSequences, spans: list[list[tuple[int, int]]]
) -> np.ndarray:
    """Return each token's BIO label, given the secret spans in each text."""
    starts = _to_code_point_offsets(
        texts, offsets_to_segment_ids(sequences.offsets), [sequences.starts]
    )[0]
    labels = np.full(len(starts), OUTSIDE)
    for text_spans, (seq_start, seq_end) in zip(
        spans, itertools.pairwise(sequences.offsets)
    ):
        for span in sorted(text_spans, reverse=True):
            span_labels = labels[seq_start:seq_end][
                slice(*np.searchsorted(starts[seq_start:seq_end], span))
            ]
            span_labels[:], span_labels[:1] = INSIDE, BEGIN
    return labels
