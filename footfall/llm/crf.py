"""Linear-chain conditional random fields (Lafferty, McCallum and Pereira, 2001) in batches.

The sequences in a batch are concatenated and delimited by ``offsets``. ``features`` is a matrix of
hashed feature indices, with one row per feature template and one column per sequence element.
"""

import math
from collections import deque
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np

from footfall.llm.blocks import offsets_to_segment_ids

FEATURE_BITS = 18

_L2_PENALTY = 0.3
_MAX_ITERATIONS = 60
_LBFGS_HISTORY_SIZE = 8


@dataclass(frozen=True)
class LinearChainCRF:
    """A CRF with emission weights per (feature, label) and transition weights per label pair."""

    emissions: np.ndarray
    transitions: np.ndarray

    def decode(self, features: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the most likely labels for each sequence, concatenated."""
        scores = sum(self.emissions.take(row, axis=0) for row in features)
        return viterbi(scores, self.transitions, offsets)


def fit_crf(
    features: np.ndarray, labels: np.ndarray, offsets: np.ndarray, n_labels: int
) -> LinearChainCRF:
    """Fit a CRF by maximizing the L2-regularized conditional log-likelihood of the labels."""
    emissions = np.zeros((2**FEATURE_BITS, n_labels), np.float32)
    if not len(labels):
        return LinearChainCRF(emissions, np.zeros((n_labels, n_labels)))
    feature_ids, dense_ids, counts = np.unique(
        features, return_inverse=True, return_counts=True
    )
    # Precondition by frequency: step sizes that suit common features would barely update rare ones.
    scale = np.append(counts, [len(labels) / n_labels] * n_labels)[:, None] ** -0.25

    def objective(scaled_weights: np.ndarray) -> tuple[float, np.ndarray]:
        weights = scaled_weights * scale
        loss, gradient = negative_log_likelihood(weights, dense_ids, labels, offsets)
        penalty = _L2_PENALTY / 2 * _dot(weights, weights)
        return loss + penalty, (gradient + _L2_PENALTY * weights) * scale

    weights = _minimize_lbfgs(objective, np.zeros((len(scale), n_labels))) * scale
    emissions[feature_ids] = weights[:-n_labels]
    return LinearChainCRF(emissions, weights[-n_labels:])


def negative_log_likelihood(
    weights: np.ndarray, features: np.ndarray, labels: np.ndarray, offsets: np.ndarray
) -> tuple[float, np.ndarray]:
    """Compute the loss and its gradient with the forward-backward algorithm.

    The last ``n_labels`` rows of ``weights`` hold the transition weights.
    """
    n_labels = weights.shape[1]
    indices = np.arange(len(labels))
    transitions = weights[-n_labels:]
    scores = sum(weights.take(row, axis=0) for row in features)
    scores -= scores.max(axis=1, keepdims=True)
    potentials = np.exp(scores)
    exp_trans = np.exp(transitions)

    # Vectorize across sequences by grouping the elements by time step, from the second step on.
    positions = indices - offsets[offsets_to_segment_ids(offsets)]
    steps = np.split(
        np.argsort(positions, kind="stable"), np.bincount(positions).cumsum()[:-1]
    )[1:]
    normalizers = potentials.sum(axis=1, keepdims=True)
    alpha = potentials / normalizers
    beta = np.ones_like(potentials)
    for step in steps:
        unnormalized = alpha[step - 1] @ exp_trans * potentials[step]
        normalizers[step] = unnormalized.sum(axis=1, keepdims=True)
        alpha[step] = unnormalized / normalizers[step]
    potentials /= normalizers
    for step in reversed(steps):
        beta[step - 1] = potentials[step] * beta[step] @ exp_trans.T

    non_initial = np.flatnonzero(positions)
    trans_counts = np.bincount(
        labels[non_initial - 1] * n_labels + labels[non_initial], minlength=n_labels**2
    )
    trans_counts = trans_counts.reshape(n_labels, n_labels)
    loss = (
        np.log(normalizers).sum()
        - scores[indices, labels].sum()
        - _dot(trans_counts, transitions)
    )
    residuals = alpha * beta
    residuals[indices, labels] -= 1
    gradient = np.zeros_like(weights)
    for label, residual in enumerate(residuals.T.copy()):
        gradient[:, label] = sum(
            np.bincount(row, residual, len(weights)) for row in features
        )
    gradient[-n_labels:] = (
        alpha[non_initial - 1].T @ (potentials * beta)[non_initial] * exp_trans
        - trans_counts
    )
    return loss, gradient


def viterbi(
    scores: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Return the labels that maximize the total emission and transition score of each sequence.

    A Python loop over the elements would be slow on long sequences, so the input is split into
    equal-length chunks. The recursion is vectorized across chunks and across every possible label
    preceding a chunk. A pass over the chunks then resolves these boundary labels. The result is
    exact.
    """
    size, n_labels = scores.shape
    chunk_size = math.isqrt(size) + 1
    chunks = np.arange(size // chunk_size + 1)
    padded = np.zeros((len(chunks) * chunk_size, n_labels))
    padded[:size] = scores
    has_previous = np.arange(len(padded)) < size
    has_previous[offsets] = False
    emissions = (
        padded.reshape(len(chunks), chunk_size, n_labels).transpose(1, 2, 0).copy()
    )
    has_previous = has_previous.reshape(len(chunks), chunk_size).T

    # Best path scores, indexed by (step, label preceding the chunk, current label, chunk).
    best = np.empty((chunk_size, n_labels, n_labels, len(chunks)))
    for step in range(chunk_size):
        step_scores = transitions[:, :, None] * has_previous[step] + emissions[step]
        best[step] = (
            (best[step - 1][:, :, None] + step_scores).max(axis=1)
            if step
            else step_scores
        )

    path_scores, backpointers = np.zeros(n_labels), []
    for chunk in chunks:
        candidate_scores = path_scores[:, None] + best[-1, :, :, chunk]
        backpointers.append(candidate_scores.argmax(axis=0))
        path_scores = candidate_scores.max(axis=0)
    boundary_labels = [path_scores.argmax()]
    for pointers in reversed(backpointers):
        boundary_labels.append(pointers[boundary_labels[-1]])

    labels = np.empty((chunk_size, len(chunks)), np.int64)
    entry_labels, labels[-1] = np.array(boundary_labels[:0:-1]), boundary_labels[-2::-1]
    for step in range(chunk_size - 1, 0, -1):
        step_scores = transitions[:, labels[step]] * has_previous[step]
        labels[step - 1] = (
            best[step - 1][entry_labels, :, chunks] + step_scores.T
        ).argmax(axis=1)
    return labels.T.ravel()[:size]


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    """Compute the inner product without NumPy's multithreaded ``dot``, which is slow under load."""
    return (a * b).sum()


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], x: np.ndarray
) -> np.ndarray:
    """Minimize a strictly convex objective using L-BFGS with a backtracking line search."""
    loss, gradient = objective(x)
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    for _ in range(_MAX_ITERATIONS):
        if np.abs(gradient).max() < 1e-3:
            break
        direction, alphas = -gradient, []
        for step, grad_diff in reversed(history):
            alphas.append(_dot(step, direction) / _dot(step, grad_diff))
            direction = direction - alphas[-1] * grad_diff
        step, grad_diff = (
            history[-1] if history else (gradient / np.linalg.norm(gradient), gradient)
        )
        direction = direction * _dot(step, grad_diff) / _dot(grad_diff, grad_diff)
        for (step, grad_diff), alpha in zip(history, reversed(alphas)):
            direction += (
                alpha - _dot(grad_diff, direction) / _dot(step, grad_diff)
            ) * step
        while not (trial := objective(x + direction))[0] <= loss:
            direction /= 2
        if trial[0] == loss:
            break
        history.append((direction, trial[1] - gradient))
        x, (loss, gradient) = x + direction, trial
    return x
