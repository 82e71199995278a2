"""Gradient-boosted binary classifier with monotonic constraints, stored as flat node arrays."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np

_NUM_BIN_EDGES = 128


class Forest(NamedTuple):
    """A tree ensemble stored as parallel node arrays. A leaf is its own left and right child."""

    bias: float
    depth: int
    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray

    def probability(self, features: np.ndarray) -> np.ndarray:
        """Return each row's positive-class probability, traversing all trees level by level."""
        nodes = np.tile(self.roots, (len(features), 1))
        for _ in range(self.depth):
            feature_values = np.take_along_axis(features, self.feature[nodes], axis=1)
            nodes = np.where(
                feature_values <= self.threshold[nodes],
                self.left[nodes],
                self.right[nodes],
            )
        return _sigmoid(self.bias + self.value[nodes].sum(axis=1))


def fit_forest(
    features: np.ndarray,
    labels: np.ndarray,
    constraints: np.ndarray,
    *,
    n_trees: int = 60,
    depth: int = 4,
    learning_rate: float = 0.2,
    l2_penalty: float = 1.0,
    min_leaf_rows: int = 5,
) -> Forest:
    """Fit boosted trees using Newton steps on the logistic loss.

    The probability is non-decreasing in features with constraint 1 and non-increasing in features
    with constraint -1. A split on such a feature must order its child values accordingly, and their
    midpoint then bounds both subtrees. With no training rows, the probability is 0.5.
    """
    n_features = len(constraints)
    bin_indices = _bin_features(features) + np.arange(n_features) * (
        2 * _NUM_BIN_EDGES + 1
    )
    bias = float(np.log((labels.sum() + 1) / (len(labels) - labels.sum() + 1)))
    margins = np.full(len(labels), bias)
    nodes: list[list] = []

    def sum_by_split(rows: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Sum the weights to the left and right of every candidate split of every feature."""
        repeated_weights = np.repeat(weights[rows], n_features)
        histogram = np.bincount(
            bin_indices[rows].ravel(),
            repeated_weights,
            n_features * (2 * _NUM_BIN_EDGES + 1),
        )
        left_sums = histogram.reshape(n_features, -1).cumsum(axis=1)
        return np.stack([left_sums, left_sums[:, -1:] - left_sums])

    def grow_tree(
        rows: np.ndarray, depth_left: int, value: float, low: float, high: float
    ) -> int:
        node_index = len(nodes)
        nodes.append([0, np.inf, node_index, node_index, learning_rate * value])
        if depth_left and len(rows) >= 2 * min_leaf_rows:
            residual_sums = sum_by_split(rows, residuals)
            hessian_sums = sum_by_split(rows, hessians) + l2_penalty
            child_values = np.clip(residual_sums / hessian_sums, low, high)
            parent_term = (
                2 * residuals[rows].sum() - (hessians[rows].sum() + l2_penalty) * value
            )
            gains = (
                child_values * (2 * residual_sums - hessian_sums * child_values)
            ).sum(axis=0) - value * parent_term
            is_valid = (sum_by_split(rows, np.ones(len(labels))) >= min_leaf_rows).all(
                axis=0
            )
            is_valid &= constraints[:, None] * (child_values[1] - child_values[0]) >= 0
            gains = np.where(is_valid, gains, 0)
            if gains.max() > 1e-3:
                feature, split_bin = np.unravel_index(gains.argmax(), gains.shape)
                goes_left = bin_indices[rows, feature] <= gains.argmax()
                left_rows = rows[goes_left]
                right_rows = rows[~goes_left]
                left_value, right_value = child_values[:, feature, split_bin]
                midpoint = (left_value + right_value) / 2
                bounds = {0: (low, high), 1: (low, midpoint), -1: (midpoint, high)}
                nodes[node_index][:4] = (
                    feature,
                    (
                        features[left_rows, feature].max()
                        + features[right_rows, feature].min()
                    )
                    / 2,
                    grow_tree(
                        left_rows,
                        depth_left - 1,
                        left_value,
                        *bounds[constraints[feature]],
                    ),
                    grow_tree(
                        right_rows,
                        depth_left - 1,
                        right_value,
                        *bounds[-constraints[feature]],
                    ),
                )
                return node_index
        margins[rows] += learning_rate * value
        return node_index

    roots = []
    for _ in range(n_trees):
        predictions = _sigmoid(margins)
        residuals, hessians = labels - predictions, predictions * (1 - predictions)
        root_value = residuals.sum() / (hessians.sum() + l2_penalty)
        roots.append(
            grow_tree(np.arange(len(labels)), depth, root_value, -np.inf, np.inf)
        )
    return Forest(bias, depth, np.array(roots), *map(np.array, zip(*nodes)))


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2


def _bin_features(features: np.ndarray) -> np.ndarray:
    """Bin each feature, using quantile edges for dense ranges and uniform edges for sparse ones."""
    bins = np.zeros(features.shape, np.int64)
    for column, values in enumerate(features.T if len(features) else ()):
        uniform_edges = np.linspace(values.min(), values.max(), _NUM_BIN_EDGES)
        bin_edges = np.union1d(
            uniform_edges, np.quantile(values, np.linspace(0, 1, _NUM_BIN_EDGES))
        )
        bins[:, column] = np.searchsorted(bin_edges, values)
    return bins
