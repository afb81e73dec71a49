"""Cumulative-link regression on sparse features: P(grade >= k) = sigmoid(score - threshold k)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

# Initial learning rates for weights and thresholds. Feature values are well below 1, so weights are large.
WEIGHT_STEP, THRESHOLD_STEP = 2.0, 0.2


@dataclass(frozen=True)
class SparseRows:
    """A CSR matrix. Row `i` holds `values[bounds[i]:bounds[i + 1]]` at the matching slice of `columns`."""

    bounds: np.ndarray
    columns: np.ndarray
    values: np.ndarray

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def times(self, weights: np.ndarray) -> np.ndarray:
        """Return the dot product of each row with `weights`."""
        sums = np.zeros(len(self))
        non_empty = np.diff(self.bounds) > 0
        sums[non_empty] = np.add.reduceat(
            weights.take(self.columns) * self.values, self.bounds[:-1][non_empty]
        )
        return sums

    def column_sums(self, row_weights: np.ndarray, n_columns: int) -> np.ndarray:
        """Return the sum of each column, weighted by `row_weights`."""
        weighted = np.repeat(row_weights, np.diff(self.bounds)) * self.values
        return np.bincount(self.columns, weighted, n_columns)

    def restricted(self, column_mask: np.ndarray) -> SparseRows:
        """Return the columns selected by `column_mask`, reindexed from zero."""
        selected = np.flatnonzero(column_mask[self.columns])
        new_indices = np.cumsum(column_mask, dtype=np.int32) - 1
        return SparseRows(
            np.searchsorted(selected, self.bounds),
            new_indices[self.columns[selected]],
            self.values[selected],
        )


# A batch of feature rows and their grades. Examples stay batched to avoid copying the whole training set.
Examples = tuple[SparseRows, np.ndarray]


@dataclass(frozen=True)
class OrdinalModel:
    """One weight per feature, shared by all grades, and an increasing threshold for each grade above 0."""

    weights: np.ndarray
    thresholds: np.ndarray

    def tail_probabilities(self, rows: SparseRows) -> np.ndarray:
        """Return P(grade >= k) for each row and each k >= 1."""
        return _sigmoid(rows.times(self.weights)[:, None] - self.thresholds)


def fit_ordinal_model(
    batches: Sequence[Examples],
    n_grades: int,
    n_features: int,
    penalty: float = 0.02,
    steps: int = 150,
    features_per_pass: int = 300,
) -> OrdinalModel:
    """Fit the model by maximum likelihood with an L1 `penalty` on the weights.

    Few words determine a grade, so the penalty is meant to leave most weights at zero. An active-set
    method exploits this: each pass adds the features with the steepest gradients, then runs `steps`
    iterations on the active features only. Fitting stops when no inactive feature has an absolute
    gradient above the penalty, meaning none could improve the objective. Every pass adds at least
    one feature, which guarantees termination.
    """
    grade_counts = (
        sum(np.bincount(grades, minlength=n_grades) for _, grades in batches) + 0.5
    )
    tail_counts = grade_counts[::-1].cumsum()[::-1]
    model = OrdinalModel(
        np.zeros(n_features), np.log(tail_counts[0] / tail_counts[1:] - 1)
    )
    feature_norms = np.sqrt(
        sum(
            np.bincount(rows.columns, rows.values**2, n_features) for rows, _ in batches
        )
        + 1e-9
    )
    active = np.zeros(n_features, bool)
    while True:
        weight_grads, _ = _compute_gradients(model, batches)
        candidates = np.flatnonzero(~active & (abs(weight_grads) > penalty))
        if not len(candidates):
            return model
        gains = (abs(weight_grads[candidates]) - penalty) / feature_norms[candidates]
        active[candidates[np.argsort(gains, stable=True)[-features_per_pass:]]] = True
        active_batches = [(rows.restricted(active), grades) for rows, grades in batches]
        fitted = _run_proximal_adam(
            OrdinalModel(model.weights[active], model.thresholds),
            active_batches,
            penalty,
            steps,
        )
        model = OrdinalModel(np.zeros(n_features), fitted.thresholds)
        model.weights[active] = fitted.weights


def _run_proximal_adam(
    model: OrdinalModel, batches: Sequence[Examples], penalty: float, steps: int
) -> OrdinalModel:
    """Run proximal Adam: momentum, per-parameter step sizes and soft thresholding of the weights."""
    n_weights = len(model.weights)
    learning_rates = np.repeat(
        [WEIGHT_STEP, THRESHOLD_STEP], [n_weights, len(model.thresholds)]
    )
    first_moment = second_moment = 0
    for step in range(1, steps + 1):
        gradient = np.concatenate(_compute_gradients(model, batches))
        first_moment = 0.9 * first_moment + 0.1 * gradient
        second_moment = 0.95 * second_moment + 0.05 * gradient**2
        step_sizes = (
            learning_rates
            * (1 - step / (steps + 1))
            / (np.sqrt(second_moment / (1 - 0.95**step)) + penalty)
        )
        updated_params = (
            np.append(model.weights, model.thresholds) - step_sizes * first_moment
        )
        weights, thresholds = np.split(updated_params, [n_weights])
        shrunk_weights = np.sign(weights) * np.maximum(
            abs(weights) - penalty * step_sizes[:n_weights], 0
        )
        model = OrdinalModel(shrunk_weights, _enforce_increasing(thresholds))
    return model


def _compute_gradients(
    model: OrdinalModel, batches: Sequence[Examples]
) -> tuple[np.ndarray, np.ndarray]:
    """Return the gradients of the negative log-likelihood with respect to the weights and thresholds."""
    cutpoints = np.concatenate([[-np.inf], model.thresholds, [np.inf]])
    weight_grads = np.zeros(len(model.weights))
    cutpoint_grads = np.zeros(len(cutpoints))
    for rows, grades in batches:
        scores = rows.times(model.weights)
        lower = cutpoints[grades]
        upper = cutpoints[grades + 1]
        p_below = _sigmoid(lower - scores)
        p_above = _sigmoid(scores - upper)
        gap_term = 1 / np.expm1(upper - lower)
        weight_grads += rows.column_sums(p_above - p_below, len(weight_grads))
        cutpoint_grads += np.bincount(grades, p_below + gap_term, len(cutpoints))
        cutpoint_grads -= np.bincount(grades + 1, p_above + gap_term, len(cutpoints))
    return weight_grads, cutpoint_grads[1:-1]


def _enforce_increasing(thresholds: np.ndarray) -> np.ndarray:
    gaps = 0.01 * np.arange(len(thresholds))
    return np.maximum.accumulate(thresholds - gaps) + gaps


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(values / 2)
