"""Gradient-boosted trees for binary classification that tasks can apply to a NumPy matrix.

MLlib models run only in the JVM, but DOM nodes are scored in the Python task that parses the page.
The trees are oblivious: each level has a single split, so the outcomes form the leaf index's bits.
"""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class TreeSettings:
    """Ensemble hyperparameters. ``feature_share`` is the fraction of features sampled per tree."""

    trees: int = 80
    depth: int = 5
    bins: int = 16
    learning_rate: float = 0.3
    ridge: float = 3.0
    feature_share: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted ensemble: each tree's split feature and threshold per level, and its leaf values."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def log_odds(self, columns: np.ndarray) -> np.ndarray:
        """Return the log odds of the positive class, given a matrix indexed ``[feature, row]``."""
        margin = np.zeros(columns.shape[1])
        for features, thresholds, leaves in zip(
            self.features, self.thresholds, self.leaves
        ):
            leaf_ids = np.zeros(columns.shape[1], np.uint16)
            for feature, threshold in zip(features, thresholds):
                leaf_ids = 2 * leaf_ids + (columns[feature] > threshold)
            margin += leaves.take(leaf_ids)
        return margin


def fit_boosted_trees(
    columns: np.ndarray, labels: np.ndarray, settings: TreeSettings = TreeSettings()
) -> BoostedTrees:
    """Fit an ensemble by Newton boosting on the logistic loss, with histogram-based splits."""
    n_bins = settings.bins
    rng = np.random.default_rng(settings.seed)
    quantiles = np.arange(n_bins - 1) / (n_bins - 1)
    bin_edges = [
        np.quantile(np.unique(column), quantiles, method="lower") for column in columns
    ]
    binned = [
        edges.searchsorted(column).astype(np.uint8)
        for edges, column in zip(bin_edges, columns)
    ]
    model = BoostedTrees(
        np.zeros((settings.trees, settings.depth), int),
        np.zeros((settings.trees, settings.depth), columns.dtype),
        np.zeros((settings.trees, 1 << settings.depth)),
    )
    margin = np.zeros(len(labels))
    n_sampled = max(round(len(columns) * settings.feature_share), 1)
    for tree in range(settings.trees):
        probs = 1 / (1 + np.exp(-margin))
        residual, hessian = labels - probs, probs * (1 - probs)
        sampled_features = rng.permutation(len(columns))[:n_sampled]
        leaf_ids = np.zeros(len(labels), np.intp)
        for level in range(settings.depth):
            leaf_offsets, gains = leaf_ids * n_bins, []
            for feature in sampled_features:
                bin_ids = leaf_offsets + binned[feature]
                sums = [
                    np.bincount(bin_ids, values, n_bins << level)
                    for values in (residual, hessian)
                ]
                left_sums = np.reshape(sums, (2, -1, n_bins)).cumsum(axis=2)
                child_sums = np.concatenate(
                    [left_sums, left_sums[:, :, -1:] - left_sums], axis=1
                )[:, :, :-1]
                gains.append(
                    (child_sums[0] ** 2 / (child_sums[1] + settings.ridge)).sum(axis=0)
                )
            best_idx, split_bin = divmod(np.argmax(gains), n_bins - 1)
            feature = model.features[tree, level] = sampled_features[best_idx]
            model.thresholds[tree, level] = bin_edges[feature][split_bin]
            leaf_ids = 2 * leaf_ids + (binned[feature] > split_bin)
        sums = [
            np.bincount(leaf_ids, values, 1 << settings.depth)
            for values in (residual, hessian)
        ]
        model.leaves[tree] = (
            settings.learning_rate * sums[0] / (sums[1] + settings.ridge)
        )
        margin += model.leaves[tree, leaf_ids]
    return model
