"""Cumulative-link ordinal regression on sparse features (proportional odds; McCullagh, 1980).

A single weight vector scores each row, and ordered thresholds map the scores to ordinal labels:
``P(label > k) = sigmoid(score - thresholds[k])``.
"""

from dataclasses import dataclass

import numpy as np

NUM_ITERATIONS = 400
LEARNING_RATE = 0.2


@dataclass(frozen=True)
class SparseMatrix:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product ``X @ weights``."""
        return np.bincount(
            self.rows, self.values * weights[self.columns], self.shape[0]
        )

    def transposed_times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product ``X.T @ weights``."""
        return np.bincount(
            self.columns, self.values * weights[self.rows], self.shape[1]
        )


def fit_ordinal(
    features: SparseMatrix, labels: np.ndarray, ridge: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit the model to zero-based ``labels`` and return its weights and ascending thresholds.

    Uses Adam to maximize the log-likelihood minus an L2 penalty of ``ridge / 2`` times the squared
    weights. Gaps between thresholds are fitted in log space, which keeps the thresholds ordered.
    """
    num_features = features.shape[1]
    num_thresholds = int(labels.max(initial=0))
    parameters = np.zeros(num_features + num_thresholds)
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, NUM_ITERATIONS + 1 if num_thresholds else 0):
        gradient = _gradient(
            parameters[:num_features],
            parameters[num_features:],
            features,
            labels,
            ridge,
        )
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.99 * second_moment + 0.01 * gradient**2
        direction = (
            first_moment
            / (1 - 0.9**step)
            / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-8)
        )
        parameters += LEARNING_RATE * (1 - step / NUM_ITERATIONS) * direction
    return parameters[:num_features], _thresholds(parameters[num_features:])


def _thresholds(threshold_params: np.ndarray) -> np.ndarray:
    return np.cumsum(np.append(threshold_params[:1], np.exp(threshold_params[1:])))


def _gradient(
    weights: np.ndarray,
    threshold_params: np.ndarray,
    features: SparseMatrix,
    labels: np.ndarray,
    ridge: float,
) -> np.ndarray:
    """Return the gradient of the penalized log-likelihood.

    A label's probability is ``sigmoid(upper) * sigmoid(-lower) * (1 - exp(lower - upper))``.
    """
    edges = np.concatenate([[-np.inf], _thresholds(threshold_params), [np.inf]])
    scores = features.times(weights)
    prob_above = _sigmoid(scores - edges[labels + 1])
    prob_below = _sigmoid(edges[labels] - scores)
    gap_grad = (1 / np.expm1(np.minimum(np.diff(edges), 700)))[labels]
    edge_grad = np.bincount(labels + 1, prob_above + gap_grad, len(edges))
    edge_grad -= np.bincount(labels, prob_below + gap_grad, len(edges))
    threshold_param_grad = np.cumsum(edge_grad[1:-1][::-1])[::-1] * np.append(
        1, np.exp(threshold_params[1:])
    )
    weight_grad = features.transposed_times(prob_below - prob_above) - ridge * weights
    return np.append(weight_grad, threshold_param_grad)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
