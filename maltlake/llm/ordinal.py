"""Cumulative-link ordinal regression (McCullagh, 1980) on sparse features."""

from __future__ import annotations

from collections import deque
from collections.abc import Callable
from typing import NamedTuple

import numpy as np


class CooMatrix(NamedTuple):
    """Sparse matrix in coordinate (COO) format: non-zero ``values`` with their row and column indices."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product."""
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed(self) -> CooMatrix:
        """Return the transpose."""
        return CooMatrix(self.columns, self.rows, self.values, self.shape[::-1])


class OrdinalModel(NamedTuple):
    """``P(grade > grades[k]) = sigmoid(features · weights - thresholds[k])``, with weights shared across all k."""

    grades: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def probabilities(self, features: CooMatrix) -> np.ndarray:
        """Return the predicted probability of each grade for each row."""
        exceedance_probs = _sigmoid(
            features.times(self.weights)[:, None] - self.thresholds
        )
        return np.diff(1 - exceedance_probs, axis=1, prepend=0, append=1)


def fit_ordinal(features: CooMatrix, labels: np.ndarray, ridge: float) -> OrdinalModel:
    """Fit a model by minimising the negative log-likelihood plus the L2 penalty ``ridge * ||weights||^2 / 2``.

    The model covers only the grades present in ``labels``. With a single grade it always predicts that grade, and
    with no training rows it predicts grade 0.
    """
    grades, grade_indices, counts = np.unique(
        labels, return_inverse=True, return_counts=True
    )
    n_features = features.shape[1]
    if len(grades) < 2:
        return OrdinalModel(
            grades if len(grades) else np.zeros(1, int),
            np.zeros(n_features),
            np.zeros(0),
        )

    def loss_and_gradient(parameters: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = np.split(parameters, [n_features])
        gaps = np.diff(thresholds)
        bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
        if (gaps <= 0).any():
            return np.inf, parameters
        scores = features.times(weights)
        logit_above = scores - bounds[grade_indices + 1]
        logit_below = bounds[grade_indices] - scores
        loss = (
            np.logaddexp(0, logit_above) + np.logaddexp(0, logit_below)
        ).sum() - counts[1:-1] @ np.log(-np.expm1(-gaps))
        p_above = _sigmoid(logit_above)
        p_below = _sigmoid(logit_below)
        weight_grad = features.transposed().times(p_above - p_below) + ridge * weights
        threshold_grad = (
            np.bincount(grade_indices, p_below)[1:]
            - np.bincount(grade_indices, p_above)[:-1]
        )
        threshold_grad += np.diff(
            counts[1:-1] * np.exp(-gaps) / -np.expm1(-gaps), prepend=0, append=0
        )
        return loss + ridge * weights @ weights / 2, np.concatenate(
            [weight_grad, threshold_grad]
        )

    cdf = np.cumsum(counts)[:-1] / counts.sum()
    fitted = _minimize_lbfgs(
        loss_and_gradient,
        np.concatenate([np.zeros(n_features), np.log(cdf / (1 - cdf))]),
    )
    return OrdinalModel(grades, *np.split(fitted, [n_features]))


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(values / 2)) / 2


def _minimize_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]],
    x: np.ndarray,
    max_iter: int = 500,
) -> np.ndarray:
    """Run L-BFGS with a backtracking line search on a convex objective that returns its value and gradient."""
    value, gradient = objective(x)
    history: deque[tuple[np.ndarray, np.ndarray]] = deque(maxlen=10)
    scale = 1 / max(1.0, np.linalg.norm(gradient))
    for _ in range(max_iter):
        step, alphas = -gradient, []
        for x_delta, grad_delta in reversed(history):
            alphas.append(x_delta @ step / (x_delta @ grad_delta))
            step = step - alphas[-1] * grad_delta
        step = step * scale
        for x_delta, grad_delta in history:
            step = (
                step
                + (alphas.pop() - grad_delta @ step / (x_delta @ grad_delta)) * x_delta
            )
        while (trial := objective(x + step))[0] > value + 1e-4 * (gradient @ step):
            step = step / 2
        improvement = value - trial[0]
        grad_delta = trial[1] - gradient
        x, (value, gradient) = x + step, trial
        if improvement <= 1e-9 * (1 + value) or step @ grad_delta <= 0:
            break
        history.append((step, grad_delta))
        scale = step @ grad_delta / (grad_delta @ grad_delta)
    return x
