"""Heuristic quality rules, evaluated as a short-circuit cascade in pure Spark SQL.

Once a rule rejects a document, its remaining metrics are skipped. Rule order therefore affects the
cost but never whether a document is kept. The order is chosen greedily on a sample: the next rule
is the one that rejects the most remaining rows relative to the cost of its uncomputed metrics.
"""

import logging
from collections import Counter
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_remove,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    expr,
    get,
    least,
    length,
    lit,
    reflect,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    transform,
    when,
    xxhash64,
    zip_with,
)

from footfall.functions.columns import column
from footfall.llm.corpus import pack_row, hash_to_unit_interval

_log = logging.getLogger(__name__)

SAMPLE_ROWS = 1_000

_WORD = r"[^\x20\x09-\x0D]+"
_WINDOW_WORDS = 5

# Cost of evaluating a rule whose metrics are already computed.
_COMPARISON_NANOSECONDS = 50.0


@dataclass(frozen=True)
class Metric:
    """A value computed from ``text`` or other metrics. ``needs`` names its dependencies."""

    needs: tuple[str, ...]
    compute: Callable[..., Column]


@dataclass(frozen=True)
class QualityRule:
    """A rule that rejects a document when ``rejects`` is true for the metrics in ``needs``."""

    name: str
    needs: tuple[str, ...]
    rejects: Callable[..., Column]


def _extract_matches(text: Column, pattern: str) -> Column:
    return regexp_extract_all(text, lit(pattern), 0)


def _match_count_metric(pattern: str) -> Metric:
    return Metric(
        ("text",), lambda text: size(_extract_matches(text, pattern)).cast("long")
    )


def _count_duplicates(values: Column) -> Column:
    """Count the array elements that duplicate an earlier element."""
    return (size(values) - size(array_distinct(values))).cast("long")


def _non_blank_lines(text: Column) -> Column:
    return F.filter(split(text, "\n"), lambda line: line.rlike(_WORD))


def _slice_from(values: Column, offset: int) -> Column:
    return F.slice(values, offset + 1, size(values))


def _sorted_windows(words: Column) -> Column:
    """Return sorted (``window``, ``start``) word n-grams, or an empty array if all are unique."""

    def window_hash(word: Column, start: Column) -> Column:
        return xxhash64(word, *(get(words, start + n) for n in range(1, _WINDOW_WORDS)))

    # Each trailing window is padded with a different number of nulls, so it is never a duplicate.
    windows = arrays_zip(*(_slice_from(words, n) for n in range(_WINDOW_WORDS))).alias(
        "window"
    )
    indexed = arrays_zip(windows, sequence(lit(1), size(words)).alias("start"))
    # Distinct hashes imply distinct windows, so most texts can skip the sort.
    all_unique = size(array_distinct(transform(words, window_hash))) == size(words)
    return when(all_unique, array()).otherwise(sort_array(indexed))


def _duplicate_window_starts(windows: Column) -> Column:
    def is_duplicate(entry: Column, index: Column) -> Column:
        prev_window, next_window = (
            get(windows, index + step)["window"] for step in (-1, 1)
        )
        return (entry["window"] == prev_window) | (entry["window"] == next_window)

    return sort_array(F.filter(windows, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    """Count the words covered by windows at the given ascending start positions."""

    def count_new_words(start: Column, index: Column) -> Column:
        return least(start - get(starts, index - 1), lit(_WINDOW_WORDS))

    return aggregate(
        transform(starts, count_new_words), lit(0), lambda acc, x: acc + x
    ).cast("long")


def _adjacent_duplicate_words(words: Column) -> Column:
    """Count the words that equal the next word."""
    is_repeated = zip_with(
        words, _slice_from(words, 1), lambda word, next_word: word.eqNullSafe(next_word)
    )
    return size(array_remove(is_repeated, False)).cast("long")


def _count_trailing_ellipses(lines: Column) -> Column:
    ellipsis_lines = F.filter(
        lines, lambda line: line.endswith("...") | line.endswith("…")
    )
    return size(ellipsis_lines).cast("long")


METRICS = {
    "words": Metric(("text",), lambda text: _extract_matches(text, _WORD)),
    "lines": Metric(("text",), _non_blank_lines),
    "n_words": Metric(("words",), lambda words: size(words).cast("long")),
    "word_chars": Metric(
        ("words",), lambda words: length(concat_ws("", words)).cast("long")
    ),
    "windows": Metric(("words",), _sorted_windows),
    "repeated_starts": Metric(("windows",), _duplicate_window_starts),
    "n_repeat_words": Metric(("repeated_starts",), _count_covered_words),
    "n_stutters": Metric(("words",), _adjacent_duplicate_words),
    "n_lines": Metric(("lines",), lambda lines: size(lines).cast("long")),
    "n_dup_lines": Metric(("lines",), _count_duplicates),
    "n_trailing_ellipses": Metric(("lines",), _count_trailing_ellipses),
    "n_symbols": _match_count_metric(r"[#*$%&|<>]"),
    "n_digits": _match_count_metric(r"[0-9]"),
    "n_capitals": _match_count_metric(r"\p{Lu}"),
    "n_exclamations": _match_count_metric(r"!"),
    "n_broken_characters": _match_count_metric(r"[\x00-\x08\x0E-\x1F\x{FFFD}]"),
}


def _max_ratio_rule(
    name: str, numerator: str, denominator: str, max_percent: int, at_least: int = 0
) -> QualityRule:
    """Build a rule that rejects counts of ``at_least`` or more that exceed a percentage of a total."""
    return QualityRule(
        name,
        (numerator, denominator),
        lambda n, total: (100 * n > max_percent * total) & (n >= at_least),
    )


BASE_RULES = (
    QualityRule("too_short", ("n_words",), lambda n_words: n_words < 10),
    _max_ratio_rule("repetitive", "n_repeat_words", "n_words", 20),
)

# Adapted from Rae et al., "Scaling language models" (2021), and lenient with short texts.
RULES = (
    *BASE_RULES,
    QualityRule(
        "odd_word_length",
        ("word_chars", "n_words"),
        lambda n_chars, n_words: ~n_chars.between(2 * n_words, 20 * n_words),
    ),
    _max_ratio_rule("stutter", "n_stutters", "n_words", 35, at_least=6),
    _max_ratio_rule("symbols", "n_symbols", "n_words", 10, at_least=4),
    _max_ratio_rule("digits", "n_digits", "word_chars", 50, at_least=50),
    _max_ratio_rule("capitals", "n_capitals", "word_chars", 40),
    _max_ratio_rule("exclamations", "n_exclamations", "n_words", 50),
    _max_ratio_rule(
        "broken_characters", "n_broken_characters", "word_chars", 1, at_least=3
    ),
    _max_ratio_rule("duplicate_lines", "n_dup_lines", "n_lines", 70, at_least=10),
    _max_ratio_rule("teasers", "n_trailing_ellipses", "n_lines", 30, at_least=3),
)


def order_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    *,
    text: str = "text",
    report: Sequence[str] = (),
    measures: Mapping[str, Metric] = METRICS,
    sample_rows: int = SAMPLE_ROWS,
) -> list[QualityRule]:
    """Order rules by rejections per unit cost, profiling about ``sample_rows`` texts in one job.

    Costs come from executor timestamps taken between metrics. Metrics in ``report`` are computed
    for every row anyway, so they add nothing to a rule's cost. Rules that reject no additional rows
    go last, cheapest first. If the sample is empty, the input order is preserved.
    """
    texts_df = docs.select(coalesce(column(text), lit("")).alias("text"))
    fraction = sample_rows / max(docs.count(), 1)
    # Profile duplicate texts once and weight them by row count.
    sample_df = (
        texts_df.filter(hash_to_unit_interval(xxhash64("text")) < fraction)
        .groupBy("text")
        .count()
    )
    clock = reflect(lit("java.lang.System"), lit("nanoTime")).cast("long")
    metric_names = _resolve_dependencies(
        (name for rule in rules for name in rule.needs), measures
    )
    timed_df = sample_df.withColumn("_clock_0", clock)
    for i, name in enumerate(metric_names, 1):
        timed_df = timed_df.withColumns(
            {name: _compute_metric(measures[name]), f"_clock_{i}": clock}
        )
    durations = [
        F.sum(expr(f"_clock_{n + 1} - _clock_{n}")) for n in range(len(metric_names))
    ]
    rejection_flags = array(*(rejected_by_any([rule]) for rule in rules))
    # Collects one row per combination of rule results, which is bounded by the sample size.
    outcomes = (
        timed_df.groupBy(rejection_flags)
        .agg(F.sum("count"), F.count("*"), *durations)
        .collect()
    )

    n_texts = sum(row[2] for row in outcomes) or 1
    costs = {
        name: sum(row[3 + n] for row in outcomes) / n_texts
        for n, name in enumerate(metric_names)
    }
    rejection_counts = Counter()
    for flags, weight, *_ in outcomes:
        rejection_counts[
            frozenset(r.name for r, rejected in zip(rules, flags) if rejected)
        ] += weight
    ordered = plan_cascade(rules, rejection_counts, costs, report, measures)
    _log.info("rule order: %s", ", ".join(rule.name for rule in ordered))
    return ordered


def plan_cascade(
    rules: Sequence[QualityRule],
    rejection_counts: Mapping[frozenset[str], int],
    costs: Mapping[str, float],
    report: Sequence[str] = (),
    measures: Mapping[str, Metric] = METRICS,
) -> list[QualityRule]:
    """Order rules greedily, given rejection counts per rule set and metric costs in nanoseconds."""
    computed = set(_resolve_dependencies(report, measures))
    remaining = list(rules)
    ordered = []

    def priority(rule: QualityRule) -> tuple[float, float]:
        missing = set(_resolve_dependencies(rule.needs, measures)) - computed
        cost = _COMPARISON_NANOSECONDS + sum(costs[name] for name in missing)
        return (
            sum(
                count for names, count in rejection_counts.items() if rule.name in names
            )
            / cost,
            -cost,
        )

    while remaining:
        best = max(remaining, key=priority)
        remaining.remove(best)
        ordered.append(best)
        computed.update(_resolve_dependencies(best.needs, measures))
        rejection_counts = {
            names: count
            for names, count in rejection_counts.items()
            if best.name not in names
        }
    return ordered


def apply_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    *,
    text: str = "text",
    report: Sequence[str] = (),
    measures: Mapping[str, Metric] = METRICS,
) -> DataFrame:
    """Apply the rules in order, adding the ``report`` metrics, ``rejected_by`` and ``kept``.

    ``rejected_by`` names the first rule that rejects the row, so unlike ``kept`` it depends on rule
    order. Null text is treated as empty, which the default rules reject as too short. A null
    predicate does not reject the row. Rows are evaluated independently, without a shuffle.
    """
    df = docs.select(
        pack_row(docs),
        coalesce(column(text), lit("")).alias("text"),
        lit(None).cast("string").alias("rejected_by"),
    )
    computed = _resolve_dependencies(report, measures)
    for name in computed:
        df = df.withColumn(name, _compute_metric(measures[name]))
    is_kept = col("rejected_by").isNull()
    for rule in rules:
        for name in _resolve_dependencies(rule.needs, measures):
            if name not in computed:
                computed.append(name)
                df = df.withColumn(name, when(is_kept, _compute_metric(measures[name])))
        rejection_reason = when(rejected_by_any([rule]), rule.name)
        df = df.withColumn("rejected_by", coalesce("rejected_by", rejection_reason))
    added_cols = [*report, "rejected_by", "kept"]
    input_cols = [
        col("row")[name].alias(name)
        for name in docs.columns
        if name.lower() not in added_cols
    ]
    return df.withColumn("kept", is_kept).select(*input_cols, *added_cols)


def rejected_by_any(rules: Iterable[QualityRule]) -> Column:
    """Return whether any rule rejects the row. The required metrics must exist as columns."""
    is_rejected = lit(False)
    for rule in rules:
        is_rejected |= coalesce(rule.rejects(*map(column, rule.needs)), lit(False))
    return is_rejected


def _compute_metric(metric: Metric) -> Column:
    return metric.compute(*map(column, metric.needs))


def _resolve_dependencies(
    names: Iterable[str], measures: Mapping[str, Metric]
) -> list[str]:
    """Return the named metrics and their transitive dependencies in topological order."""
    ordered = []
    for name in names:
        if name != "text":
            ordered += [*_resolve_dependencies(measures[name].needs, measures), name]
    return list(dict.fromkeys(ordered))
