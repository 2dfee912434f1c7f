"""Gradient-boosted trees and isotonic calibration, fitted on a bounded sample.

A fitted model can score NumPy arrays inside tasks or be exported as a SQL expression.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

_NUM_BINS = 64
_MIN_LEAF_SIZE = 3
_MIN_SPLIT_GAIN = 1.0
_L2_PENALTY = 1.0


def sigmoid(margins: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * margins)


def prior_margin(labels: np.ndarray) -> float:
    """Return the log-odds of the positive class, smoothed so that empty input gives 0."""
    return float(np.log((labels.sum() + 0.5) / (len(labels) - labels.sum() + 0.5)))


def _split_points(column: np.ndarray) -> np.ndarray:
    """Return `_NUM_BINS` split thresholds between a feature's quantiles, padded with infinity."""
    values = np.unique(column)
    if len(values) > _NUM_BINS:
        values = np.unique(np.quantile(values, np.linspace(0, 1, _NUM_BINS)))
    midpoints = (values[:-1] + values[1:]) / 2
    return np.pad(midpoints, (0, _NUM_BINS - len(midpoints)), constant_values=np.inf)


def _find_best_splits(
    hist_indices: np.ndarray, n_nodes: int, gradient: np.ndarray, hessian: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each node's highest-gain feature and bin, or the last bin if no split gains enough."""
    n_features = hist_indices.shape[1]

    def compute_split_sums(weights: np.ndarray | None) -> tuple[np.ndarray, np.ndarray]:
        repeated_weights = None if weights is None else np.repeat(weights, n_features)
        histogram = np.bincount(
            hist_indices.ravel(), repeated_weights, n_nodes * n_features * _NUM_BINS
        )
        left = histogram.reshape(n_nodes, n_features, _NUM_BINS).cumsum(axis=2)
        return left, left[..., -1:] - left

    (g_left, g_right), (h_left, h_right), sizes = map(
        compute_split_sums, (gradient, hessian, None)
    )
    gain = g_left**2 / (h_left + _L2_PENALTY) + g_right**2 / (h_right + _L2_PENALTY)
    gain -= (g_left + g_right) ** 2 / (h_left + h_right + _L2_PENALTY)
    gain[np.minimum(*sizes) < _MIN_LEAF_SIZE] = 0
    gain[..., -1] = _MIN_SPLIT_GAIN
    return np.divmod(gain.reshape(n_nodes, -1).argmax(axis=1), _NUM_BINS)


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees, one per row, in heap order. A value above the threshold goes right."""

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        x: np.ndarray,
        labels: np.ndarray,
        n_trees: int = 50,
        depth: int = 4,
        learning_rate: float = 0.3,
    ) -> "BoostedTrees":
        """Fit trees on binned features using Newton boosting with logistic loss."""
        bin_edges = np.array([_split_points(column) for column in x.T])
        binned = np.column_stack(
            [np.searchsorted(edges, column) for edges, column in zip(bin_edges, x.T)]
        )
        feature_bins = binned + _NUM_BINS * np.arange(x.shape[1])
        rows = np.arange(len(x))
        internal_shape = (n_trees, 2**depth - 1)
        leaves = np.zeros((n_trees, 2**depth))
        model = cls(
            prior_margin(labels),
            np.zeros(internal_shape, int),
            np.zeros(internal_shape),
            leaves,
        )
        margins = np.full(len(x), model.base)
        for tree in range(n_trees):
            probabilities = sigmoid(margins)
            gradient, hessian = labels - probabilities, probabilities * (
                1 - probabilities
            )
            node = np.zeros(len(x), int)
            for n_nodes in 2 ** np.arange(depth):
                hist_indices = feature_bins + bin_edges.size * node[:, None]
                feature, split_bin = _find_best_splits(
                    hist_indices, n_nodes, gradient, hessian
                )
                level = tree, slice(n_nodes - 1, 2 * n_nodes - 1)
                model.features[level], model.thresholds[level] = (
                    feature,
                    bin_edges[feature, split_bin],
                )
                node = 2 * node + (binned[rows, feature[node]] > split_bin[node])
            gradient_sum, hessian_sum = (
                np.bincount(node, w, 2**depth) for w in (gradient, hessian)
            )
            model.leaves[tree] = (
                learning_rate * gradient_sum / (hessian_sum + _L2_PENALTY)
            )
            margins += model.leaves[tree, node]
        return model

    def margins(self, x: np.ndarray) -> np.ndarray:
        total = np.full(len(x), self.base)
        rows = np.arange(len(x))
        n_internal = self.features.shape[1]
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            node = np.zeros(len(x), int)
            for _ in range(n_internal.bit_length()):
                node = 2 * node + 1 + (x[rows, features[node]] > thresholds[node])
            total += leaves[node - n_internal]
        return total

    def margin_sql(self, features: Sequence[str]) -> str:
        """Build the SQL equivalent of `margins`, given a SQL expression for each feature."""
        n_trees, n_internal = self.features.shape

        def subtree_to_sql(tree: int, node: int) -> str:
            if node >= n_internal:
                return f"{self.leaves[tree, node - n_internal]:.17e}"
            left = subtree_to_sql(tree, 2 * node + 1)
            threshold = self.thresholds[tree, node]
            if np.isinf(threshold):
                return left
            condition = f"{features[self.features[tree, node]]} > {threshold:.17e}"
            return f"if({condition}, {subtree_to_sql(tree, 2 * node + 2)}, {left})"

        return " + ".join(
            [f"{self.base:.17e}", *(subtree_to_sql(tree, 0) for tree in range(n_trees))]
        )


@dataclass(frozen=True)
class Calibration:
    """A non-decreasing, piecewise linear mapping from margins to observed positive rates."""

    margins: np.ndarray
    shares: np.ndarray

    @classmethod
    def fit(cls, margins: np.ndarray, labels: np.ndarray) -> "Calibration":
        """Fit an isotonic regression by pooling adjacent violators. With no rows, it predicts 0."""
        unique_margins, inverse = np.unique(margins, return_inverse=True)
        pools = []
        for margin, n_positive, size in zip(
            unique_margins, np.bincount(inverse, labels), np.bincount(inverse)
        ):
            start = margin
            while pools and pools[-1][2] * size >= n_positive * pools[-1][3]:
                start, _, prev_n_positive, prev_size = pools.pop()
                n_positive, size = n_positive + prev_n_positive, size + prev_size
            pools.append((start, margin, n_positive, size))
        knots = {
            bound: n_positive / size
            for *bounds, n_positive, size in pools
            for bound in bounds
        } or {0.0: 0.0}
        return cls(np.array(list(knots)), np.array(list(knots.values())))

    def __call__(self, margins: np.ndarray) -> np.ndarray:
        return np.interp(margins, self.margins, self.shares)

    def sql(self, margin: str) -> str:
        """Express the calibration in SQL as a sum of clamped ramps, one per increasing segment."""
        ramps = (
            f"{delta:.17e} * least(greatest(({margin} - {start:.17e}) / {width:.17e}, 0d), 1d)"
            for start, width, delta in zip(
                self.margins, np.diff(self.margins), np.diff(self.shares)
            )
            if delta
        )
        total = " + ".join([f"{self.shares[0]:.17e}", *ramps])
        return f"least({total}, 1d)"


def out_of_fold_margins(
    x: np.ndarray, labels: np.ndarray, folds: np.ndarray
) -> np.ndarray:
    """Predict each row's margin with a model fitted on the other folds, as calibration requires."""
    margins = np.zeros(len(x))
    for fold in np.unique(folds):
        is_held_out = folds == fold
        margins[is_held_out] = BoostedTrees.fit(
            x[~is_held_out], labels[~is_held_out]
        ).margins(x[is_held_out])
    return margins
