"""Ordinal regression with a cumulative logit link (McCullagh, 1980) on sparse features.

All levels share one weight vector. Given a row's score ``s`` and increasing thresholds ``t``, the
probability of a level above ``k`` is ``sigmoid(s - t[k])``.
"""

from collections import deque
from collections.abc import Callable
from functools import partial
from typing import NamedTuple

import numpy as np

_NEW_WEIGHTS = 200
_SLACK = 0.05
_MAX_ITERATIONS = 100
_LBFGS_HISTORY_SIZE = 10
_TOLERANCE = 1e-6
_ROUND_TOLERANCE = 1e-5


class SparseRows(NamedTuple):
    """A sparse matrix in coordinate (COO) format, with column indices in ``slots``."""

    n_rows: int
    rows: np.ndarray
    slots: np.ndarray
    values: np.ndarray

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the matrix-vector product with ``weights``."""
        return np.bincount(self.rows, weights[self.slots] * self.values, self.n_rows)

    def only(self, slots: np.ndarray, scales: np.ndarray) -> "SparseRows":
        """Select and scale the columns in ``slots`` (must be sorted), reindexing them from 0."""
        entries = np.flatnonzero(np.isin(self.slots, slots, kind="table"))
        columns = np.searchsorted(slots, self.slots[entries])
        values = self.values[entries] * scales[columns]
        return SparseRows(self.n_rows, self.rows[entries], columns, values)


def tail_probabilities(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Return ``P(level >= k)`` in column ``k``. The first column is all ones, the last all zeros."""
    edges = np.concatenate(([-np.inf], thresholds, [np.inf]))
    return 0.5 + 0.5 * np.tanh((scores[:, None] - edges) / 2)


def fit_cumulative_link(
    features: SparseRows, levels: np.ndarray, n_slots: int, l1: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit weights and thresholds by maximum likelihood, with an L1 penalty on the weights.

    ``levels`` are zero-based. Thresholds are parameterized as the first threshold and the log gaps
    between them, which keeps them ordered. The solution is sparse, so each round optimizes only an
    active set: the nonzero weights plus the most promising candidates. Rounds continue, with no
    limit on their number, until the loss stops decreasing.
    """
    norms = np.sqrt(np.bincount(features.slots, features.values**2, n_slots))
    weights = np.zeros(n_slots)
    threshold_params = np.zeros(levels.max(initial=0))
    new_slots = np.zeros(0, np.int64)
    prev_loss = np.inf
    while True:
        active = np.union1d(np.flatnonzero(weights), new_slots)
        scales = np.sqrt(features.n_rows) / norms[active]
        active_features = features.only(active, scales)
        loss_fn = partial(
            negative_log_likelihood, features=active_features, levels=levels
        )
        penalty = np.append(l1 * scales, np.zeros_like(threshold_params))
        optimum = _minimize(
            loss_fn, penalty, np.append(weights[active] / scales, threshold_params)
        )
        weights[active], threshold_params = (
            optimum[: len(active)] * scales,
            optimum[len(active) :],
        )

        loss, gradient = negative_log_likelihood(
            np.append(weights, threshold_params), features, levels
        )
        loss += l1 * np.abs(weights).sum()
        if not prev_loss - loss > _ROUND_TOLERANCE * max(loss, 1):
            return weights, np.cumsum(_threshold_increments(threshold_params))
        kkt_violation = np.abs(gradient[:n_slots]) - l1
        candidates = np.flatnonzero((weights == 0) & (kkt_violation > _SLACK * l1))
        order = np.argsort(
            -kkt_violation[candidates] / norms[candidates], kind="stable"
        )
        new_slots = candidates[order[:_NEW_WEIGHTS]]
        prev_loss = loss


def negative_log_likelihood(
    point: np.ndarray, features: SparseRows, levels: np.ndarray
) -> tuple[float, np.ndarray]:
    """Return the loss and gradient at ``point`` (weights followed by threshold parameters)."""
    weights, threshold_params = np.split(point, [len(point) - levels.max(initial=0)])
    gaps = _threshold_increments(threshold_params)
    tails = tail_probabilities(features.times(weights), np.cumsum(gaps))
    p_at_least, p_above = (
        tails[np.arange(len(levels)), levels + step] for step in (0, 1)
    )
    likelihood = np.maximum(p_at_least - p_above, np.finfo(float).tiny)

    score_grad = p_at_least + p_above - 1
    weight_grad = np.bincount(
        features.slots, score_grad[features.rows] * features.values, len(weights)
    )
    edge_grad = np.bincount(
        levels, p_at_least * (1 - p_at_least) / likelihood, len(gaps) + 2
    )
    edge_grad -= np.bincount(
        levels + 1, p_above * (1 - p_above) / likelihood, len(gaps) + 2
    )
    gap_grad = np.cumsum(edge_grad[-2:0:-1])[::-1]
    gradient = np.concatenate([weight_grad, gap_grad[:1], gap_grad[1:] * gaps[1:]])
    return -np.log(likelihood).sum(), gradient


def _threshold_increments(threshold_params: np.ndarray) -> np.ndarray:
    return np.concatenate(
        [threshold_params[:1], np.exp(threshold_params[1:].clip(max=30))]
    )


def _minimize(
    loss_fn: Callable[[np.ndarray], tuple[float, np.ndarray]],
    penalty: np.ndarray,
    point: np.ndarray,
) -> np.ndarray:
    """Minimize a smooth ``loss_fn(x)`` plus ``penalty @ abs(x)`` by OWL-QN (Andrew and Gao, 2007)."""
    history = deque(maxlen=_LBFGS_HISTORY_SIZE)
    loss, gradient = loss_fn(point)
    loss += _dot(penalty, np.abs(point))
    for _ in range(_MAX_ITERATIONS):
        grad_at_zero = np.sign(gradient) * np.maximum(np.abs(gradient) - penalty, 0)
        pseudo_gradient = np.where(
            point == 0, grad_at_zero, gradient + penalty * np.sign(point)
        )
        if np.abs(pseudo_gradient).max(initial=0) < _TOLERANCE:
            break
        direction = -_apply_inverse_hessian(pseudo_gradient, history)
        direction[(point == 0) & (direction * pseudo_gradient >= 0)] = 0

        for step in 0.5 ** np.arange(40):
            trial = point + step * direction
            trial[(trial * point < 0) & (penalty > 0)] = 0
            trial_loss, trial_gradient = loss_fn(trial)
            trial_loss += _dot(penalty, np.abs(trial))
            if trial_loss < loss + 1e-4 * min(0, _dot(pseudo_gradient, trial - point)):
                break
        else:
            break
        delta_x = trial - point
        delta_grad = (trial_gradient - gradient) * (trial != point)
        if (curvature := _dot(delta_x, delta_grad)) > 0:
            history.append((delta_x, delta_grad, curvature))
        improvement = loss - trial_loss
        point = trial
        loss = trial_loss
        gradient = trial_gradient
        if improvement < _TOLERANCE * loss:
            break
    return point


def _apply_inverse_hessian(gradient: np.ndarray, history: deque) -> np.ndarray:
    """Multiply ``gradient`` by the approximate inverse Hessian (L-BFGS two-loop recursion)."""
    if not history:
        return gradient / np.sqrt(_dot(gradient, gradient))
    result, alphas = gradient.copy(), []
    for delta_x, delta_grad, curvature in reversed(history):
        alphas.append(_dot(delta_x, result) / curvature)
        result -= alphas[-1] * delta_grad
    _, delta_grad, curvature = history[-1]
    result *= curvature / _dot(delta_grad, delta_grad)
    for (delta_x, delta_grad, curvature), alpha in zip(
        history, reversed(alphas), strict=True
    ):
        result += (alpha - _dot(delta_grad, result) / curvature) * delta_x
    return result


def _dot(a: np.ndarray, b: np.ndarray) -> float:
    """Compute the dot product without BLAS, whose rounding depends on its thread count."""
    return np.einsum("i,i", a, b)
