"""A positive-unlabelled (PU) quality classifier, trained without negative examples.

Trusted documents are the positives, and a fraction ``prior`` of the unlabelled text is also
positive. The loss on negatives therefore has an unbiased estimator: the loss on unlabelled text
minus ``prior`` times the same loss on trusted text. A true loss cannot be negative, so the estimate
is constrained to be non-negative (Kiryo, Niu, du Plessis and Sugiyama, 2017). The class prior is
estimated by comparing the score distributions of trusted and unlabelled text (Garg, Wu, Smola,
Balakrishnan and Lipton, 2021).

No sampling is used. Spark aggregates all documents into a feature histogram of bounded size, and
the risks are computed as sums over its cells.
"""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    count,
    count_if,
    exp,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    shiftright,
    xxhash64,
    zip_with,
)

from footfall.llm.text_features import FEATURES, text_features

MAX_CELLS = 20_000

# Features are quantized to 10-bit integers so that sums do not depend on aggregation order.
_FEATURE_BITS = 10
_GRID_BITS = (6, 5, 4, 3, 2, 1)

_NUM_REFITS = 3
_NUM_ITERATIONS = 300
_LEARNING_RATE = 0.3
_WEIGHT_DECAY = 3e-5

# Allowed probability that a proportion estimated from the histogram exceeds its margin of error.
_ERROR_PROBABILITY = 0.1


@dataclass(frozen=True)
class QualityModel:
    """A linear model over the text features, with the estimated fraction of good documents."""

    weights: tuple[float, ...]
    bias: float
    prior: float

    def score(self, features: Column) -> Column:
        """Return a score from 0 to 1, where higher means more similar to the trusted documents."""
        terms = zip_with(
            features, lit(list(self.weights)), lambda x, weight: x * weight
        )
        return 1 / (1 + exp(-aggregate(terms, lit(self.bias), lambda acc, x: acc + x)))


def fit_quality_model(
    df: DataFrame, features: Column, is_trusted: Column, max_cells: int = MAX_CELLS
) -> QualityModel:
    """Fit a model using trusted rows as positives and all rows as the unlabelled set.

    ``features`` is the output of :func:`text_features`. It is scanned twice, so it should be
    materialized. A null ``is_trusted`` is treated as false. With no trusted rows, the model scores
    everything 0.5. The histogram uses the finest grid with at most about ``max_cells`` non-empty
    cells; the coarsest grid has two bins per feature, or 4,096 cells in total.
    """
    cell_features, trusted_counts, unlabelled_counts = _build_feature_histogram(
        df, features, is_trusted, max_cells
    )
    if not trusted_counts.any():
        return QualityModel((0.0,) * len(FEATURES), 0.0, 1.0)
    feature_means = np.average(cell_features, axis=0, weights=unlabelled_counts)
    cell_features = np.column_stack(
        [cell_features - feature_means, np.ones(len(cell_features))]
    )
    positive = trusted_counts / trusted_counts.sum()
    mixture = unlabelled_counts / unlabelled_counts.sum()

    def compute_log_loss_gradient(scores: np.ndarray) -> np.ndarray:
        return mixture * scores - positive * (1 - scores)

    # A trusted-vs-unlabelled classifier ranks well enough for an initial estimate of the prior.
    # Each refit improves the ranking, which in turn improves the estimate.
    params = _minimize_adam(
        cell_features, compute_log_loss_gradient, np.zeros(cell_features.shape[1])
    )
    for _ in range(_NUM_REFITS):
        prior = estimate_prior(
            cell_features @ params, trusted_counts, unlabelled_counts
        )
        gradient_fn = partial(
            risk_slopes, positive=positive, mixture=mixture, prior=prior
        )
        params = _minimize_adam(cell_features, gradient_fn, params)
    *weights, bias = params.tolist()
    return QualityModel(tuple(weights), bias - float(feature_means @ weights), prior)


def score_quality(
    docs: DataFrame, model: QualityModel, *, text: str = "text"
) -> DataFrame:
    """Add a quality ``score`` for each full text, without a shuffle. Nulls score as empty text."""
    return docs.withColumn("score", model.score(text_features(text)))


def estimate_prior(
    scores: np.ndarray, trusted_counts: np.ndarray, unlabelled_counts: np.ndarray
) -> float:
    """Estimate the fraction of positives in the unlabelled set from the row counts at each score.

    For a threshold that only positives exceed, the fraction of unlabelled rows above it is
    ``prior`` times the fraction of trusted rows. The threshold that minimizes the upper confidence
    bound on this ratio is used, so a few high-scoring outliers cannot dominate the estimate.
    """
    ranks = np.unique(-scores, return_inverse=True)[1]
    tail_fractions = [
        np.bincount(ranks, counts).cumsum() / counts.sum()
        for counts in (trusted_counts, unlabelled_counts)
    ]
    trusted_tail, unlabelled_tail = (
        tail[tail_fractions[0] > 0] for tail in tail_fractions
    )
    margin = sum(
        np.sqrt(np.log(4 / _ERROR_PROBABILITY) / (2 * n.sum()))
        for n in (trusted_counts, unlabelled_counts)
    )
    best_index = np.argmin((unlabelled_tail + margin) / trusted_tail)
    return float(min(unlabelled_tail[best_index] / trusted_tail[best_index], 1))


def risk_slopes(
    scores: np.ndarray, positive: np.ndarray, mixture: np.ndarray, prior: float
) -> np.ndarray:
    """Return the gradient of the non-negative PU risk with respect to each cell's logit.

    Under the sigmoid loss, the risk is ``prior * positive @ (1 - scores)`` on positives and
    ``(mixture - prior * positive) @ scores`` on negatives. While the second term is below zero,
    only its negated gradient is returned, so the optimizer pushes it back up.
    """
    negative = mixture - prior * positive
    score_gradient = (
        negative - prior * positive if negative @ scores >= 0 else -negative
    )
    return score_gradient * scores * (1 - scores)


def _build_feature_histogram(
    df: DataFrame, features: Column, is_trusted: Column, max_cells: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the mean features, trusted row count and total row count of each non-empty cell."""
    scale = 2**_FEATURE_BITS - 1
    quantized_df = df.select(
        coalesce(is_trusted, lit(False)).alias("is_trusted"),
        *(
            F.round(features[i] * scale).cast("long").alias(name)
            for i, name in enumerate(FEATURES)
        ),
    )

    def bin_features(bits: int) -> list[Column]:
        return [shiftright(name, _FEATURE_BITS - bits) for name in FEATURES]

    cardinalities = quantized_df.agg(
        *(
            hll_sketch_estimate(hll_sketch_agg(xxhash64(*bin_features(bits))))
            for bits in _GRID_BITS
        )
    ).first()
    bits = next(
        (
            bits
            for bits, num_cells in zip(_GRID_BITS, cardinalities)
            if num_cells <= max_cells
        ),
        1,
    )
    histogram = (
        quantized_df.groupBy(*bin_features(bits))
        .agg(count_if("is_trusted"), count("*"), *map(F.sum, FEATURES))
        .toArrow()
    )
    cell_stats = np.array(
        [values.to_numpy() for values in histogram.columns[len(FEATURES) :]], float
    )
    trusted_counts, unlabelled_counts, *feature_sums = cell_stats[
        :, np.lexsort(cell_stats)
    ]
    return (
        np.column_stack(feature_sums) / (scale * unlabelled_counts[:, None]),
        trusted_counts,
        unlabelled_counts,
    )


def _minimize_adam(
    cell_features: np.ndarray,
    gradient_fn: Callable[[np.ndarray], np.ndarray],
    weights: np.ndarray,
) -> np.ndarray:
    """Run Adam with linear learning rate decay. ``gradient_fn`` maps scores to logit gradients."""
    first_moment = np.zeros_like(weights)
    second_moment = np.zeros_like(weights)
    for step in range(1, _NUM_ITERATIONS + 1):
        scores = (1 + np.tanh(cell_features @ weights / 2)) / 2
        gradient = gradient_fn(scores) @ cell_features + _WEIGHT_DECAY * weights
        first_moment += 0.1 * (gradient - first_moment)
        second_moment += 0.01 * (gradient**2 - second_moment)
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12)
        )
        weights = weights - _LEARNING_RATE * (1 - step / _NUM_ITERATIONS) * direction
    return weights
