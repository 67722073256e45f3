"""Sparse logistic regression with a penalty on score differences between paired inputs."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

_TOLERANCE = 1e-3


@dataclass(frozen=True)
class SparseRows:
    """A sparse matrix in coordinate (COO) format."""

    rows: np.ndarray
    columns: np.ndarray
    values: np.ndarray
    shape: tuple[int, int]

    def times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.rows, self.values * vector[self.columns], self.shape[0])

    def transposed_times(self, vector: np.ndarray) -> np.ndarray:
        return np.bincount(self.columns, self.values * vector[self.rows], self.shape[1])

    def column_squares(self) -> np.ndarray:
        return np.bincount(self.columns, self.values**2, self.shape[1])

    def less_first_row(self) -> SparseRows:
        """Return the difference between each subsequent row and the first row."""
        active_columns, column_indices = np.unique(self.columns, return_inverse=True)
        dense = np.zeros((self.shape[0], len(active_columns)))
        dense[self.rows, column_indices] = self.values
        deltas = dense[1:] - dense[0]
        rows, column_indices = deltas.nonzero()
        return SparseRows(
            rows,
            active_columns[column_indices],
            deltas[rows, column_indices],
            (len(deltas), self.shape[1]),
        )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * logits)


def fit(
    features: SparseRows,
    labels: np.ndarray,
    pair_diffs: SparseRows,
    l1_penalties: np.ndarray,
    l2_penalties: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Fit the model and return its non-negative weights and bias.

    The objective sums the log loss, the squared norm of ``pair_diffs`` times the weights, and
    per-weight L1 and L2 penalties. A half-weighted empty example of each class keeps the bias
    finite. The problem is convex and is solved by accelerated projected gradient descent, run to
    convergence.
    """

    def loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        weights, bias = params[:-1], params[-1]
        logits = features.times(weights) + bias
        logit_diffs = pair_diffs.times(weights)
        loss = (
            np.sum(np.logaddexp(0, logits) - labels * logits)
            + np.logaddexp(0, bias)
            - bias / 2
        )
        residuals = sigmoid(logits) - labels
        weight_grad = features.transposed_times(
            residuals
        ) + 2 * pair_diffs.transposed_times(logit_diffs)
        weight_grad = weight_grad + l1_penalties + 2 * l2_penalties * weights
        gradient = np.append(weight_grad, residuals.sum() + sigmoid(bias) - 0.5)
        return (
            loss
            + np.sum(logit_diffs**2)
            + np.sum((l1_penalties + l2_penalties * weights) * weights),
            gradient,
        )

    weight_curvature = features.column_squares() / 4 + 2 * (
        pair_diffs.column_squares() + l2_penalties
    )
    curvature = 1 + np.append(weight_curvature, len(labels) / 4)
    lower_bounds = np.append(np.zeros(len(l1_penalties)), -np.inf)
    params = lookahead = np.zeros(len(lower_bounds))
    step_size, momentum_steps = 1.0, 0
    while True:
        loss, gradient = loss_and_gradient(lookahead)
        while True:
            next_params = np.maximum(
                lookahead - step_size * gradient / curvature, lower_bounds
            )
            delta = next_params - lookahead
            loss_bound = loss + np.sum(
                gradient * delta + curvature * delta**2 / (2 * step_size)
            )
            if loss_and_gradient(next_params)[0] <= loss_bound + 1e-9 * abs(loss):
                break
            step_size /= 2
        if np.abs(np.sqrt(curvature) * delta).max() <= _TOLERANCE * step_size:
            return next_params[:-1], float(next_params[-1])
        # Adaptive restart: reset the momentum whenever it stops giving a descent direction.
        momentum_steps = (
            momentum_steps + 1
            if np.sum(curvature * delta * (next_params - params)) > 0
            else 0
        )
        lookahead, params = (
            next_params
            + momentum_steps / (momentum_steps + 3) * (next_params - params),
            next_params,
        )
        step_size *= 1.1
