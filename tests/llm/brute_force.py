"""Brute-force reference implementations of the corpus operators."""

import hashlib
import re
from collections import Counter, defaultdict

import numpy as np
import xxhash


def sha256(parts) -> str:
    return hashlib.sha256(",".join(parts).encode()).hexdigest()


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda match: match[0].lower(), text or "")


def split_on_whitespace(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def terms(text: str | None) -> list[str]:
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower_ascii(text))


def ngrams(words: list[str], width: int) -> list[tuple[str, ...]]:
    return [
        tuple(words[start : start + width]) for start in range(len(words) - width + 1)
    ]


def simhash(text: str | None, width: int = 4) -> int:
    words = split_on_whitespace(lower_ascii(text))
    shingles = ngrams(words, min(width, len(words))) if words else []
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], "u8"
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def hamming_groups(fingerprints: list[int], max_distance: int) -> list[int]:
    """Label each fingerprint with the lowest index in its connected component."""
    values = np.array(fingerprints, np.uint64)
    groups = np.full(len(fingerprints), -1)
    for root in range(len(values)):
        stack = [root] if groups[root] < 0 else []
        while stack:
            is_near = np.bitwise_count(values ^ values[stack.pop()]) <= max_distance
            neighbours = np.flatnonzero(is_near & (groups < 0))
            groups[neighbours] = root
            stack += neighbours.tolist()
    return groups.tolist()


def overlaps(
    texts: list[str | None], items: list[tuple], width: int = 10
) -> list[tuple]:
    """Return each text's word count, count of words in matching n-grams and matching item IDs."""
    item_ids_by_ngram = defaultdict(set)
    for item_id, text in items:
        words = terms(text)
        for ngram in ngrams(words, min(width, len(words))) if words else []:
            item_ids_by_ngram[ngram].add(item_id)
    widths = {len(ngram) for ngram in item_ids_by_ngram}
    results = []
    for words in map(terms, texts):
        matched_positions, matched_ids = set(), set()
        for size in widths:
            for start, ngram in enumerate(ngrams(words, size)):
                if ngram in item_ids_by_ngram:
                    matched_positions.update(range(start, start + size))
                    matched_ids |= item_ids_by_ngram[ngram]
        results.append(
            (len(words), len(matched_positions), sorted(matched_ids - {None}))
        )
    return results


def base_secrets(
    text: str | None, whole_matches: bool = False
) -> list[tuple[str, int, int]]:
    assignment_regex = "(password|passwd|secret|token|api_?key)"
    assignment_regex += r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    detectors = [
        ("assign", re.compile(assignment_regex, re.IGNORECASE | re.ASCII), 2, 6),
        ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
        ("hex", re.compile("[0-9a-f]+"), 0, 24),
    ]
    spans = [
        (kind, *match.span(0 if whole_matches else group))
        for kind, pattern, group, min_length in detectors
        for match in pattern.finditer(text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(spans, key=lambda span: span[1])


def base_measures(text: str | None) -> tuple[int, int, int, int, int]:
    """Count words, word characters, symbols, duplicate lines and words in repeated 5-grams."""
    words = split_on_whitespace(text)
    lines = [line for line in (text or "").split("\n") if split_on_whitespace(line)]
    counts = Counter(five_grams := ngrams(words, 5))
    repeated_positions = {
        i + j
        for i, ngram in enumerate(five_grams)
        if counts[ngram] > 1
        for j in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )
