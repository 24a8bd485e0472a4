"""Cumulative-link ordinal regression (McCullagh, 1980) on sparse features.

With grades ``0 .. K``, the probability that a row's grade exceeds ``k`` is
``sigmoid(row . weights - thresholds[k])``. The thresholds share one weight vector and are
increasing by construction, so per-grade probabilities are never negative.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np

MAX_ITERATIONS = 300
LBFGS_HISTORY_SIZE = 10
TOLERANCE = 1e-9

_ENTRIES_PER_BATCH = 2**15


@dataclass(frozen=True)
class CooMatrix:
    """A sparse matrix in COO format: the row, column and value of each non-zero entry."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def _slices(self) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield entries in batches, so that products avoid copying the whole matrix."""
        for start in range(0, len(self.values), _ENTRIES_PER_BATCH):
            batch = slice(start, start + _ENTRIES_PER_BATCH)
            yield self.rows[batch], self.columns[batch].astype(np.intp), self.values[
                batch
            ]

    def scale_columns(self, scales: np.ndarray) -> None:
        """Multiply each column by its scale, in place."""
        for _, columns, values in self._slices():
            values *= scales[columns]

    def times(self, vector: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product ``A @ vector``."""
        result = np.zeros(self.shape[0])
        for rows, columns, values in self._slices():
            np.add.at(result, rows, values * vector[columns])
        return result

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        """Return the transposed matrix-vector product ``A.T @ vector``."""
        result = np.zeros(self.shape[1])
        for rows, columns, values in self._slices():
            np.add.at(result, columns, values * vector.take(rows))
        return result


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Compute the logistic function without overflow."""
    return np.exp(-np.logaddexp(0, -margins))


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    """Compute a dot product without the busy-waiting or thread-count dependence of ``@``."""
    return np.einsum("i,i", a, b)


def _minimise_lbfgs(
    objective: Callable[[np.ndarray], tuple[float, np.ndarray]], params: np.ndarray
):
    """Run L-BFGS with backtracking line search; ``objective`` returns the loss and gradient."""
    (loss, gradient), history = objective(params), deque(maxlen=LBFGS_HISTORY_SIZE)
    for _ in range(MAX_ITERATIONS):
        step, alphas = -gradient, []
        for param_delta, grad_delta, curvature in reversed(history):
            alphas.append(_dot(param_delta, step) / curvature)
            step -= alphas[-1] * grad_delta
        if history:
            _, grad_delta, curvature = history[-1]
            step *= curvature / _dot(grad_delta, grad_delta)
        else:
            step /= max(1, np.sqrt(_dot(step, step)))
        for (param_delta, grad_delta, curvature), alpha in zip(
            history, reversed(alphas)
        ):
            step += param_delta * (alpha - _dot(grad_delta, step) / curvature)

        while not (trial := objective(params + step))[0] <= loss + 1e-4 * _dot(
            gradient, step
        ):
            step = step / 2
        grad_delta = trial[1] - gradient
        if (curvature := _dot(step, grad_delta)) > 0:
            history.append((step, grad_delta, curvature))
        improvement, params, (loss, gradient) = loss - trial[0], params + step, trial
        if improvement <= TOLERANCE * max(1, loss):
            break
    return params


def fit_ordinal(
    features: CooMatrix,
    grades: np.ndarray,
    l2_penalty: float,
    sample_weights: np.ndarray | None = None,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by L2-regularised maximum likelihood.

    The penalty is ``l2_penalty / 2`` times the sum of squared weights. Every grade from 0 to the
    maximum must be present. ``sample_weights`` defaults to 1 for each row.
    """
    num_features = features.shape[1]
    num_thresholds = int(grades.max(initial=0))
    if not num_thresholds:
        return np.zeros(num_features), np.zeros(0)
    if sample_weights is None:
        sample_weights = np.ones(len(grades))

    def unpack_params(params: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Convert ``[weights, first threshold, log gaps]`` to weights and thresholds."""
        return params[:num_features], np.cumsum(
            [params[num_features], *np.exp(params[num_features + 1 :])]
        )

    def objective(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, thresholds = unpack_params(params)
        edges = np.array([-np.inf, *thresholds, np.inf])
        margins = features.times(weights)
        low = edges[grades] - margins
        high = edges[grades + 1] - margins
        losses = (
            np.logaddexp(0, -high)
            + np.logaddexp(0, low)
            - np.log(-np.expm1(low - high))
        )
        gap_term = 1 / np.expm1(high - low)
        grad_low = sample_weights * (sigmoid(low) + gap_term)
        grad_high = sample_weights * (-sigmoid(-high) - gap_term)
        grad_thresholds = (
            np.bincount(grades, grad_high)[:-1] + np.bincount(grades, grad_low)[1:]
        )
        grad_gaps = np.cumsum(grad_thresholds[::-1])[::-1] * [1, *np.diff(thresholds)]
        grad_weights = l2_penalty * weights - features.transposed_times(
            grad_low + grad_high
        )
        loss = _dot(sample_weights, losses) + l2_penalty / 2 * _dot(weights, weights)
        return loss, np.concatenate([grad_weights, grad_gaps])

    cumulative_probs = (
        np.cumsum(np.bincount(grades, sample_weights))[:-1] / sample_weights.sum()
    )
    logits = np.log(cumulative_probs / (1 - cumulative_probs))
    initial_params = np.concatenate(
        [np.zeros(num_features), logits[:1], np.log(np.diff(logits))]
    )
    with np.errstate(over="ignore", invalid="ignore", divide="ignore"):
        return unpack_params(_minimise_lbfgs(objective, initial_params))
