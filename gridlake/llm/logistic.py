"""L2-regularized logistic regression on a sparse sample that fits in memory."""

from __future__ import annotations

from collections.abc import Callable
from typing import NamedTuple

import numpy as np

from gridlake.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

MAX_NEWTON_STEPS = 50
MAX_CG_STEPS = 50
TOLERANCE = 1e-6


class SparseMatrix(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with ``values`` at ``rows`` and ``columns``."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit_logistic(
    features: SparseMatrix,
    targets: np.ndarray,
    sample_weights: np.ndarray,
    l2_penalty: np.ndarray,
) -> np.ndarray:
    """Fit weights that minimize cross-entropy plus ``l2_penalty * weight**2 / 2``.

    Uses Newton's method. Targets may be soft labels anywhere from 0 to 1.
    """

    def compute_loss(weights: np.ndarray) -> float:
        logits = features.times(weights)
        return (
            sample_weights @ (np.logaddexp(0, logits) - targets * logits)
            + l2_penalty @ weights**2 / 2
        )

    squared_features = features._replace(values=features.values**2)
    weights = np.zeros(features.shape[1])
    for _ in range(MAX_NEWTON_STEPS):
        probs = sigmoid(features.times(weights))
        gradient = (
            features.transposed_times(sample_weights * (probs - targets))
            + l2_penalty * weights
        )
        curvature = sample_weights * probs * (1 - probs)
        step = _solve_conjugate_gradient(
            lambda v: features.transposed_times(curvature * features.times(v))
            + l2_penalty * v,
            squared_features.transposed_times(curvature) + l2_penalty,
            gradient,
        )
        if gradient @ step < TOLERANCE:
            break
        current_loss = compute_loss(weights)
        while compute_loss(weights - step) > current_loss:
            step /= 2
        weights -= step
    return weights


def _solve_conjugate_gradient(
    matvec: Callable[[np.ndarray], np.ndarray], diagonal: np.ndarray, rhs: np.ndarray
) -> np.ndarray:
    """Approximately solve ``matvec(x) = rhs`` using Jacobi-preconditioned conjugate gradients."""
    solution = np.zeros_like(rhs)
    residual = rhs.copy()
    direction = residual / diagonal
    error = initial_error = residual @ direction
    for _ in range(MAX_CG_STEPS):
        if error <= TOLERANCE * initial_error:
            break
        product = matvec(direction)
        step_size = error / (direction @ product)
        solution += step_size * direction
        residual -= step_size * product
        error, previous_error = residual @ (residual / diagonal), error
        direction = residual / diagonal + error / previous_error * direction
    return solution
