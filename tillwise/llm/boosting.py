"""Gradient-boosted decision trees for binary classification, small enough to ship with every task."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tillwise.llm.calibration import sigmoid

NUM_TREES = 60
TREE_DEPTH = 5
LEARNING_RATE = 0.3

_NUM_BINS = 32
_L2_PENALTY = 1.0


@dataclass(frozen=True)
class BoostedTrees:
    """Complete binary trees stored as arrays indexed by tree and node.

    Node n has children 2n and 2n + 1. Values above its split threshold in ``limits`` go to 2n + 1.
    """

    features: np.ndarray
    limits: np.ndarray
    leaves: np.ndarray

    def margins(self, samples: np.ndarray) -> np.ndarray:
        """Return the log odds of the positive class for each row of features."""
        tree_ids = np.arange(len(self.leaves))
        num_leaves = self.leaves.shape[1]
        nodes = np.ones((len(samples), len(tree_ids)), np.intp)
        for _ in range(num_leaves.bit_length() - 1):
            values = np.take_along_axis(samples, self.features[tree_ids, nodes], axis=1)
            nodes = 2 * nodes + (values > self.limits[tree_ids, nodes])
        return self.leaves[tree_ids, nodes - num_leaves].sum(axis=1)


def fit_trees(
    samples: np.ndarray,
    labels: np.ndarray,
    num_trees: int = NUM_TREES,
    depth: int = TREE_DEPTH,
) -> BoostedTrees:
    """Fit each tree to the Newton step of the logistic loss, growing it level-wise from feature histograms."""
    bin_edges = np.array(
        [
            np.quantile(np.unique(column), np.linspace(0, 1, _NUM_BINS))
            for column in samples.T
        ]
    )
    bins = np.array(
        [np.searchsorted(edges, column) for edges, column in zip(bin_edges, samples.T)]
    )
    model = BoostedTrees(
        np.zeros((num_trees, 2**depth), np.intp),
        np.zeros((num_trees, 2**depth)),
        np.zeros((num_trees, 2**depth)),
    )
    margins = np.zeros(len(samples))
    for tree in range(num_trees):
        probs = sigmoid(margins)
        residuals, hessians = labels - probs, probs * (1 - probs)
        nodes = np.zeros(len(samples), np.intp)
        for width in 2 ** np.arange(depth):
            gains = np.hstack(
                [
                    _split_gains(nodes * _NUM_BINS + column, width, residuals, hessians)
                    for column in bins
                ]
            )
            feature, split_bin = np.divmod(gains.argmax(axis=1), _NUM_BINS)
            (
                model.features[tree, width : 2 * width],
                model.limits[tree, width : 2 * width],
            ) = (feature, bin_edges[feature, split_bin])
            nodes = 2 * nodes + (
                bins[feature[nodes], np.arange(len(samples))] > split_bin[nodes]
            )
        residual_sum, hessian_sum = (
            np.bincount(nodes, values, 2**depth) for values in (residuals, hessians)
        )
        model.leaves[tree] = LEARNING_RATE * residual_sum / (hessian_sum + _L2_PENALTY)
        margins += model.leaves[tree, nodes]
    return model


def _split_gains(
    flat_indices: np.ndarray,
    num_nodes: int,
    residuals: np.ndarray,
    hessians: np.ndarray,
) -> np.ndarray:
    """Compute the loss reduction, up to a constant, from splitting each node after each bin of one feature."""
    cum_residual, cum_hessian = (
        np.bincount(flat_indices, values, num_nodes * _NUM_BINS)
        .reshape(num_nodes, -1)
        .cumsum(1)
        for values in (residuals, hessians)
    )
    return cum_residual**2 / (cum_hessian + _L2_PENALTY) + (
        cum_residual[:, -1:] - cum_residual
    ) ** 2 / (cum_hessian[:, -1:] - cum_hessian + _L2_PENALTY)
