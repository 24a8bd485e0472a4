"""Gradient-boosted decision trees for binary classification.

The trees are oblivious: all nodes at a given depth share the same split. Prediction therefore
takes a few vectorised comparisons and one table lookup per tree.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from rollbook.llm.ordinal import sigmoid

NUM_TREES = 80
TREE_DEPTH = 6
LEARNING_RATE = 0.4
L2_PENALTY = 1.0
NUM_BINS = 16

# Per-tree sampling rates for features and for easy (low-residual) examples.
FEATURE_SAMPLE_RATE = 0.6
EASY_SAMPLE_RATE = 0.05


@dataclass(frozen=True)
class BoostedTrees:
    """Tree ensemble storing each tree's leaf values and per-level split feature and threshold."""

    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    @classmethod
    def fit(
        cls,
        values: np.ndarray,
        labels: np.ndarray,
        trees: int = NUM_TREES,
        depth: int = TREE_DEPTH,
    ) -> BoostedTrees:
        """Fit by Newton boosting on the logistic loss. ``values`` has one column per example."""
        bin_edges = np.quantile(
            values, np.arange(1, NUM_BINS) / NUM_BINS, axis=1, method="lower"
        ).T
        bin_edges[:, 0] = values.min(axis=1)
        bins = np.array(
            [np.searchsorted(*pair) for pair in zip(bin_edges, values)], np.uint8
        )
        model = cls(
            np.zeros((trees, depth), int),
            np.zeros((trees, depth), values.dtype),
            np.zeros((trees, 2**depth)),
        )
        rng = np.random.default_rng(0)
        margins = np.zeros(len(labels))
        max_features = max(int(len(values) * FEATURE_SAMPLE_RATE), depth)
        for tree in range(trees):
            probs = sigmoid(margins)
            residuals, hessians = labels - probs, probs * (1 - probs)
            sample_rates = np.clip(2 * np.abs(residuals) ** 0.5, EASY_SAMPLE_RATE, 1)
            sample_idx = np.flatnonzero(rng.random(len(labels)) < sample_rates)
            sampled_features = rng.permutation(len(values))[:max_features]
            weights = [
                stat[sample_idx] / sample_rates[sample_idx]
                for stat in (residuals, hessians)
            ]
            splits = _find_best_splits(
                bins[sampled_features][:, sample_idx], *weights, depth
            )
            for level, (feature_idx, split_bin) in enumerate(splits):
                model.features[tree, level] = sampled_features[feature_idx]
                model.thresholds[tree, level] = bin_edges[
                    sampled_features[feature_idx], split_bin
                ]
            leaf_indices = model._leaves_reached(tree, values)
            sums = [
                np.bincount(leaf_indices, stat, 2**depth)
                for stat in (residuals, hessians)
            ]
            model.leaves[tree] = LEARNING_RATE * sums[0] / (sums[1] + L2_PENALTY)
            margins += model.leaves[tree][leaf_indices]
        return model

    def _leaves_reached(self, tree: int, values: np.ndarray) -> np.ndarray:
        leaf_indices = np.zeros(values.shape[1], np.uint16)
        for feature, threshold in zip(self.features[tree], self.thresholds[tree]):
            leaf_indices += leaf_indices + (values[feature] > threshold)
        return leaf_indices

    def log_odds(self, values: np.ndarray) -> np.ndarray:
        """Return the log odds of the positive class for each example (column of ``values``)."""
        return sum(
            leaves[self._leaves_reached(tree, values)]
            for tree, leaves in enumerate(self.leaves)
        )


def _find_best_splits(
    bins: np.ndarray, residuals: np.ndarray, hessians: np.ndarray, depth: int
):
    """Yield each level's highest-gain split as (row of ``bins``, last bin of the left child)."""
    leaf_indices = np.zeros(bins.shape[1], np.int64)
    for level in range(depth):
        histogram_indices = bins + leaf_indices * NUM_BINS
        cum_resid, cum_hess = (
            np.array(
                [
                    np.bincount(row, weights, NUM_BINS << level)
                    for row in histogram_indices
                ]
            )
            .reshape(len(bins), -1, NUM_BINS)
            .cumsum(axis=2)
            for weights in (residuals, hessians)
        )
        gains = cum_resid**2 / (cum_hess + L2_PENALTY)
        gains += (cum_resid[..., -1:] - cum_resid) ** 2 / (
            cum_hess[..., -1:] - cum_hess + L2_PENALTY
        )
        feature_idx, split_bin = divmod(
            gains.sum(axis=1)[:, :-1].argmax(), NUM_BINS - 1
        )
        leaf_indices = 2 * leaf_indices + (bins[feature_idx] > split_bin)
        yield feature_idx, split_bin
