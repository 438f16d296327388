"""Cumulative-link ordinal regression (McCullagh, 1980) on a sparse matrix.

All classes share one weight vector. The probability that a row's label exceeds class ``k`` is
``sigmoid(score - thresholds[k])``, and the thresholds increase with ``k``.
"""

from typing import NamedTuple

import numpy as np

NUM_ITERATIONS = 400
INITIAL_LEARNING_RATE = 0.5
MIN_THRESHOLD_GAP = 0.01


class SparseMatrix(NamedTuple):
    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def with_column(self, values: np.ndarray) -> "SparseMatrix":
        num_rows, num_cols = self.shape
        new_entries = (np.arange(num_rows), np.full(num_rows, num_cols), values)
        return SparseMatrix(
            *map(np.append, self[:3], new_entries), (num_rows, num_cols + 1)
        )

    def transposed(self) -> "SparseMatrix":
        return self._replace(
            rows=self.columns, columns=self.rows, shape=self.shape[::-1]
        )


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def likelihood_gradient(
    features: SparseMatrix,
    labels: np.ndarray,
    weights: np.ndarray,
    thresholds: np.ndarray,
) -> np.ndarray:
    """Return the log-likelihood gradients for the weights and the thresholds, concatenated in that order."""
    bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
    scores = features.times(weights)
    prob_above = sigmoid(scores - bounds[labels + 1])
    prob_below = sigmoid(bounds[labels] - scores)
    gap_term = (1 / np.expm1(np.diff(bounds)))[labels]
    bounds_gradient = np.bincount(labels + 1, prob_above + gap_term, len(bounds))
    bounds_gradient -= np.bincount(labels, prob_below + gap_term, len(bounds))
    return np.concatenate(
        [features.transposed().times(prob_below - prob_above), bounds_gradient[1:-1]]
    )


def fit_ordinal(
    features: SparseMatrix, labels: np.ndarray, l1_penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit L1-regularized weights and the class thresholds. Labels must be consecutive integers starting at 0.

    Each iteration takes a full-batch Adam step, soft-thresholds the weights and restores the threshold ordering.
    """
    num_features = features.shape[1]
    cumulative_counts = np.cumsum(np.bincount(labels))[:-1]
    weights = np.zeros(num_features)
    thresholds = np.log(cumulative_counts / (len(labels) - cumulative_counts))
    if not len(thresholds):
        return weights, thresholds
    min_offsets = MIN_THRESHOLD_GAP * np.arange(len(thresholds))
    moment1 = moment2 = 0.0
    for step in range(1, NUM_ITERATIONS + 1):
        gradient = likelihood_gradient(features, labels, weights, thresholds)
        moment1 = 0.9 * moment1 + 0.1 * gradient
        moment2 = 0.99 * moment2 + 0.01 * gradient**2
        step_sizes = (
            INITIAL_LEARNING_RATE
            * (1 - step / NUM_ITERATIONS)
            / (np.sqrt(moment2 / (1 - 0.99**step)) + 1e-3)
        )
        updates = step_sizes * moment1 / (1 - 0.9**step)
        raw_weights = weights + updates[:num_features]
        weights = np.sign(raw_weights) * np.maximum(
            np.abs(raw_weights) - l1_penalty * step_sizes[:num_features], 0
        )
        thresholds = (
            np.maximum.accumulate(thresholds + updates[num_features:] - min_offsets)
            + min_offsets
        )
    return weights, thresholds
