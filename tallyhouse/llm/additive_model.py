"""A generalised additive model with pairwise interactions (Lou et al., 2013).

The log odds are a sum of lookup tables over binned features: one table per feature, and one per
selected feature pair. Cyclic gradient boosting adds one shallow tree to each table per cycle.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

import numpy as np

from tallyhouse.llm.learning import prior_logit, sigmoid

BINS = 64
_LEARNING_RATE = 0.15
_LEAF_PENALTY = 1.0


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted model. ``tables`` maps one or two feature indexes to per-bin log-odds terms."""

    intercept: float
    edges: np.ndarray
    tables: dict[tuple[int, ...], np.ndarray]

    def probabilities(self, features: np.ndarray) -> np.ndarray:
        bins = _bin_features(features, self.edges)
        logits = np.full(len(features), self.intercept)
        for term, table in self.tables.items():
            logits += table.ravel()[_get_cell_indices(bins, term)]
        return sigmoid(logits)


def fit_additive_model(
    features: np.ndarray, labels: np.ndarray, cycles: int = 40, pairs: int = 6
) -> AdditiveModel:
    """Boost the main effects, then also the feature pairs that best explain the residuals."""
    n_features = features.shape[1]
    if not len(labels):
        return AdditiveModel(0.0, np.zeros((n_features, BINS - 1)), {})
    edges = np.array([_compute_bin_edges(column) for column in features.T])
    bins = _bin_features(features, edges)
    intercept = prior_logit(labels)
    logits = np.full(len(labels), intercept)
    tables = {(feature,): np.zeros(BINS) for feature in range(n_features)}

    def fit_next_tree(term: tuple[int, ...]) -> tuple[float, np.ndarray]:
        cells = _get_cell_indices(bins, term)
        predicted = sigmoid(logits)
        gradient, curvature = (
            np.bincount(cells, weights, BINS ** len(term)).reshape((BINS,) * len(term))
            for weights in (labels - predicted, predicted * (1 - predicted))
        )
        return (_fit_single_feature_tree if len(term) == 1 else _fit_interaction_tree)(
            gradient, curvature
        )

    def boost() -> None:
        for _ in range(cycles):
            for term, table in tables.items():
                step = _LEARNING_RATE * fit_next_tree(term)[1]
                table += step
                logits[:] += step.ravel()[_get_cell_indices(bins, term)]

    boost()
    ranked_pairs = sorted(
        combinations(range(n_features), 2), key=lambda pair: -fit_next_tree(pair)[0]
    )
    tables.update({pair: np.zeros((BINS, BINS)) for pair in ranked_pairs[:pairs]})
    boost()
    return AdditiveModel(intercept, edges, tables)


def _compute_bin_edges(values: np.ndarray) -> np.ndarray:
    """Place half the edges at quantiles and space half evenly, so sparse tails get bins too."""
    quantile_edges = np.quantile(values, np.linspace(0, 1, BINS // 2 + 1)[1:-1])
    uniform_edges = np.linspace(values.min(), values.max(), BINS // 2 + 2)[1:-1]
    return np.sort(np.concatenate([quantile_edges, uniform_edges]))


def _bin_features(features: np.ndarray, edges: np.ndarray) -> list[np.ndarray]:
    return [
        np.searchsorted(col_edges, column)
        for col_edges, column in zip(edges, features.T)
    ]


def _get_cell_indices(bins: list[np.ndarray], term: tuple[int, ...]) -> np.ndarray:
    return bins[term[0]] if len(term) == 1 else bins[term[0]] * BINS + bins[term[1]]


def _fit_stumps(
    gradient: np.ndarray, curvature: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit a stump to each histogram row; return its best split gain and per-bin Newton steps."""
    grad_sums = gradient.cumsum(1)
    curv_sums = curvature.cumsum(1)
    right_grad_sums = grad_sums[:, -1:] - grad_sums
    left = grad_sums / (curv_sums + _LEAF_PENALTY)
    right = right_grad_sums / (curv_sums[:, -1:] - curv_sums + _LEAF_PENALTY)
    gains = left * grad_sums + right * right_grad_sums
    # Splits across empty bins have equal gain. Choose the middle one to maximize the margin.
    tie_counts = (gains == gains.max(1, keepdims=True)).cumsum(1)
    split = (2 * tie_counts >= tie_counts[:, -1:]).argmax(1)[:, None]
    left, right = (np.take_along_axis(side, split, 1) for side in (left, right))
    return gains.max(1), np.where(np.arange(BINS) <= split, left, right)


def _fit_depth_two_tree(
    gradient: np.ndarray, curvature: np.ndarray
) -> tuple[float, np.ndarray]:
    """Fit the best tree that splits the root on the first axis and each child on the second."""
    grad_sums = gradient.cumsum(0)
    curv_sums = curvature.cumsum(0)
    left_gains, left = _fit_stumps(grad_sums, curv_sums)
    right_gains, right = _fit_stumps(
        grad_sums[-1] - grad_sums, curv_sums[-1] - curv_sums
    )
    gains = left_gains + right_gains
    best_splits = np.flatnonzero(gains == gains.max())
    split = best_splits[len(best_splits) // 2]
    return gains[split], np.where(
        np.arange(BINS)[:, None] <= split, left[split], right[split]
    )


def _fit_single_feature_tree(
    gradient: np.ndarray, curvature: np.ndarray
) -> tuple[float, np.ndarray]:
    gains, steps = _fit_stumps(gradient[None], curvature[None])
    return gains[0], steps[0]


def _fit_interaction_tree(
    gradient: np.ndarray, curvature: np.ndarray
) -> tuple[float, np.ndarray]:
    gain, step = _fit_depth_two_tree(gradient, curvature)
    transposed_gain, transposed_step = _fit_depth_two_tree(gradient.T, curvature.T)
    return (
        (gain, step)
        if gain >= transposed_gain
        else (transposed_gain, transposed_step.T)
    )
