"""Tests for the linear-chain CRF against brute-force enumeration of all label sequences."""

import itertools

import numpy as np
import pytest

from footfall.llm.blocks import lengths_to_offsets
from footfall.llm.crf import fit_crf, negative_log_likelihood, viterbi


def path_scores(scores: np.ndarray, transitions: np.ndarray) -> dict[tuple, float]:
    return {
        path: sum(map(np.take, scores, path))
        + sum(transitions[label_pair] for label_pair in itertools.pairwise(path))
        for path in itertools.product(range(len(transitions)), repeat=len(scores))
    }


@pytest.mark.parametrize("seed", range(12))
def test_viterbi_finds_highest_scoring_path(seed):
    rng = np.random.default_rng(seed)
    offsets = lengths_to_offsets(rng.integers(0, 7, seed))
    scores = rng.normal(size=(offsets[-1], 3))
    transitions = 2 * rng.normal(size=(3, 3))
    paths_per_sequence = [
        path_scores(scores[start:stop], transitions)
        for start, stop in itertools.pairwise(offsets)
    ]
    expected = [
        label for paths in paths_per_sequence for label in max(paths, key=paths.get)
    ]
    assert viterbi(scores, transitions, offsets).tolist() == expected


def test_loss_and_gradient_match_brute_force():
    rng = np.random.default_rng(0)
    offsets = lengths_to_offsets([3, 0, 1, 5])
    weights = rng.normal(size=(4 + 3, 3))
    features = rng.integers(0, 4, (2, 9))
    labels = rng.integers(0, 3, 9)

    def brute_force_loss(weights: np.ndarray) -> float:
        scores, loss = weights[features].sum(axis=0), 0.0
        for start, stop in itertools.pairwise(offsets):
            paths = path_scores(scores[start:stop], weights[-3:])
            loss += (
                np.logaddexp.reduce([*map(float, paths.values())])
                - paths[tuple(labels[start:stop])]
            )
        return loss

    loss, gradient = negative_log_likelihood(weights, features, labels, offsets)
    perturbations = 1e-6 * np.eye(weights.size).reshape(-1, *weights.shape)
    numerical_gradient = [
        (brute_force_loss(weights + delta) - brute_force_loss(weights)) / 1e-6
        for delta in perturbations
    ]
    assert loss == pytest.approx(brute_force_loss(weights))
    assert gradient.ravel() == pytest.approx(numerical_gradient, abs=1e-4)


def test_label_propagates_across_uninformative_features():
    features = np.array([[1, 0, 0, 0, 2, 0, 0, 0] * 30])
    labels = np.array(([0] * 4 + [1] * 4) * 30)
    model = fit_crf(features, labels, lengths_to_offsets([4] * 60), n_labels=2)
    assert (
        model.decode(features, lengths_to_offsets([4] * 60)).tolist() == labels.tolist()
    )
