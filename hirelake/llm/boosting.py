"""Gradient-boosted trees and probability calibration for small labelled datasets.

Features are binned to integers below ``NUM_BINS``, so one histogram gives the best split for every node at a level.
"""

from dataclasses import dataclass

import numpy as np

NUM_BINS = 32


def sigmoid(margins: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities."""
    return 0.5 + 0.5 * np.tanh(margins / 2)


def _find_best_splits(
    features: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    gradients: np.ndarray,
    hessians: np.ndarray,
    l2_reg: float,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the feature index and threshold with the highest gain for each node. Values <= threshold go left."""
    bin_offsets = nodes * NUM_BINS
    bins_by_feature = (bin_offsets + column for column in features.T)
    histograms = [
        [
            np.bincount(bins, weights, num_nodes * NUM_BINS)
            for weights in (gradients, hessians)
        ]
        for bins in bins_by_feature
    ]
    left_grad, left_hess = (
        np.reshape(histograms, (-1, 2, num_nodes, NUM_BINS))
        .transpose(1, 2, 0, 3)
        .cumsum(3)
    )
    right_grad = left_grad[..., -1:] - left_grad
    right_hess = left_hess[..., -1:] - left_hess
    gains = left_grad**2 / (left_hess + l2_reg) + right_grad**2 / (right_hess + l2_reg)
    return np.divmod(gains.reshape(num_nodes, -1).argmax(axis=1), NUM_BINS)


@dataclass(frozen=True)
class BoostedTrees:
    """An ensemble of perfect binary trees whose leaf values sum to log odds.

    Each array has one row per tree, and internal nodes are stored in heap order.
    """

    split_features: np.ndarray
    split_values: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        features: np.ndarray,
        labels: np.ndarray,
        trees: int = 80,
        depth: int = 5,
        learning_rate: float = 0.25,
        l2_reg: float = 2.0,
    ) -> "BoostedTrees":
        """Minimise the log loss by Newton boosting (Friedman, 2001; Chen and Guestrin, 2016)."""
        features = np.asfortranarray(features)
        row_indices = np.arange(len(labels))
        margins = np.zeros(len(labels))
        fitted_trees = []
        for _ in range(trees):
            probabilities, nodes, splits = (
                sigmoid(margins),
                np.zeros(len(labels), np.intp),
                [],
            )
            gradients, hessians = probabilities - labels, probabilities * (
                1 - probabilities
            )
            for level in range(depth):
                feature_indices, thresholds = _find_best_splits(
                    features, nodes, 1 << level, gradients, hessians, l2_reg
                )
                nodes = 2 * nodes + (
                    features[row_indices, feature_indices[nodes]] > thresholds[nodes]
                )
                splits.append((feature_indices, thresholds))
            leaf_grad, leaf_hess = (
                np.bincount(nodes, weights, 1 << depth)
                for weights in (gradients, hessians)
            )
            leaf_values = -learning_rate * leaf_grad / (leaf_hess + l2_reg)
            margins += leaf_values[nodes]
            fitted_trees.append((*np.concatenate(splits, axis=1), leaf_values))
        return cls(*map(np.array, zip(*fitted_trees)))

    def margins(self, features: np.ndarray) -> np.ndarray:
        """Predict the log odds of each row, traversing all trees together one level at a time."""
        tree_indices = np.arange(len(self.leaves))
        num_internal_nodes = self.split_features.shape[1]
        nodes = np.zeros((len(features), len(tree_indices)), np.int16)
        for _ in range(num_internal_nodes.bit_length()):
            feature_values = np.take_along_axis(
                features, self.split_features[tree_indices, nodes], axis=1
            )
            nodes = (
                2 * nodes
                + 1
                + (feature_values > self.split_values[tree_indices, nodes])
            )
        return self.leaves[tree_indices, nodes - num_internal_nodes].sum(axis=1)


def fit_platt_scaling(margins: np.ndarray, labels: np.ndarray) -> tuple[float, float]:
    """Fit the slope and intercept that map held-out margins to calibrated log odds (Platt, 1999).

    Labels are smoothed with one pseudo-count per class, so a solution exists even if the classes are perfectly separable.
    """
    num_positives = labels.sum()
    targets = np.where(
        labels,
        (num_positives + 1) / (num_positives + 2),
        1 / (len(labels) - num_positives + 2),
    )
    inputs = np.column_stack([margins, np.ones(len(margins))])
    weights = np.zeros(2)
    for _ in range(50):
        probabilities = sigmoid(inputs @ weights)
        hessian = (
            inputs.T * probabilities * (1 - probabilities)
        ) @ inputs + 1e-6 * np.eye(2)
        weights -= np.linalg.solve(hessian, inputs.T @ (probabilities - targets))
    return float(weights[0]), float(weights[1])


def find_min_cost_threshold(
    probabilities: np.ndarray, labels: np.ndarray, false_negative_cost: float
) -> float:
    """Return the decision threshold that minimises misclassification cost on held-out data.

    ``false_negative_cost`` is relative to a false positive. Ties go to the threshold nearest the Bayes-optimal one.
    """
    bayes_threshold = 1 / (1 + false_negative_cost)
    thresholds = np.append(np.linspace(0.05, 0.95, 19), bayes_threshold)
    predictions = probabilities >= thresholds[:, None]
    costs = (predictions & ~labels).sum(axis=1) + false_negative_cost * (
        ~predictions & labels
    ).sum(axis=1)
    return float(
        thresholds[np.lexsort((np.abs(thresholds - bayes_threshold), costs))[0]]
    )
