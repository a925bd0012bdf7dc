"""Histogram-based gradient-boosted trees for binary classification, stored as flat arrays."""

from dataclasses import dataclass

import numpy as np


@dataclass(frozen=True)
class BoostingParams:
    """Gradient boosting hyperparameters."""

    trees: int = 80
    depth: int = 4
    rate: float = 0.1
    bins: int = 64
    min_leaf_rows: int = 3
    leaf_penalty: float = 1.0
    feature_share: float = 0.5
    seed: int = 0


@dataclass(frozen=True)
class FlatTrees:
    """A tree ensemble with one array row per tree. Node ``n`` has children ``2n + 1`` and ``2n + 2``.

    A sample goes right if its feature value exceeds the threshold, which is infinite for nodes that
    do not split. All paths have the same depth, so traversal is vectorised over samples and trees.
    """

    base: float
    features: np.ndarray
    thresholds: np.ndarray
    leaves: np.ndarray

    def probabilities(self, samples: np.ndarray) -> np.ndarray:
        """Predict the probability of label 1 for each sample."""
        num_trees, num_internal_nodes = self.features.shape
        trees = np.arange(num_trees)
        nodes = np.zeros((len(samples), num_trees), np.int64)
        for _ in range(num_internal_nodes.bit_length()):
            values = np.take_along_axis(samples, self.features[trees, nodes], axis=1)
            nodes = 2 * nodes + 1 + (values > self.thresholds[trees, nodes])
        return _sigmoid(
            self.base + self.leaves[trees, nodes - num_internal_nodes].sum(axis=1)
        )


def fit_trees(
    samples: np.ndarray, labels: np.ndarray, params: BoostingParams = BoostingParams()
) -> FlatTrees:
    """Minimise log loss with Newton boosting. Fit only the base rate if either class is missing."""
    num_positives = int(labels.sum())
    base_margin = float(
        np.log((num_positives + 0.5) / (len(labels) - num_positives + 0.5))
    )
    num_trees = params.trees if 0 < num_positives < len(labels) else 0
    num_internal_nodes = 2**params.depth - 1
    features = np.zeros((num_trees, num_internal_nodes), np.int64)
    thresholds = np.full((num_trees, num_internal_nodes), np.inf)
    model = FlatTrees(
        base_margin, features, thresholds, np.zeros((num_trees, num_internal_nodes + 1))
    )
    if num_trees == 0:
        return model

    edges = np.stack([_compute_bin_edges(column, params.bins) for column in samples.T])
    binned = np.stack(
        [
            np.searchsorted(column_edges, column)
            for column_edges, column in zip(edges, samples.T)
        ]
    )
    rng = np.random.default_rng(params.seed)
    margins = np.full(len(labels), base_margin)
    for tree in range(num_trees):
        predicted = _sigmoid(margins)
        gradient, hessian = predicted - labels, predicted * (1 - predicted)
        sampled_features = rng.permutation(len(binned))[
            : max(1, round(params.feature_share * len(binned)))
        ]
        nodes = np.zeros(len(labels), np.int64)
        for num_nodes in 2 ** np.arange(params.depth):
            best_index, split_bin = _find_best_splits(
                binned[sampled_features], nodes, num_nodes, gradient, hessian, params
            )
            feature = sampled_features[best_index]
            level = slice(num_nodes - 1, 2 * num_nodes - 1)
            features[tree, level], thresholds[tree, level] = (
                feature,
                edges[feature, split_bin],
            )
            nodes = 2 * nodes + (
                binned[feature[nodes], np.arange(len(nodes))] > split_bin[nodes]
            )
        gradient_sum, hessian_sum = (
            np.bincount(nodes, weights, num_internal_nodes + 1)
            for weights in (gradient, hessian)
        )
        model.leaves[tree] = (
            -params.rate * gradient_sum / (hessian_sum + params.leaf_penalty)
        )
        margins += model.leaves[tree, nodes]
    return model


def _compute_bin_edges(values: np.ndarray, num_bins: int) -> np.ndarray:
    """Compute upper bin edges: half at quantiles, half in the widest gaps between values.

    Edges in the gaps let a split isolate rare kinds of low-quality data that quantile bins alone
    would mix with other values.
    """
    distinct = np.unique(values).astype(np.float64)
    quantiles = np.quantile(
        values, np.linspace(0, 1, num_bins // 2, endpoint=False), method="lower"
    )
    widest_gaps = np.argsort(-np.diff(distinct), kind="stable")[: (num_bins - 1) // 2]
    lower_indices = np.union1d(np.searchsorted(distinct, quantiles), widest_gaps)
    lower_indices = lower_indices[lower_indices < len(distinct) - 1]
    edges = np.full(num_bins, np.inf)
    edges[: len(lower_indices)] = (
        distinct[lower_indices] + distinct[lower_indices + 1]
    ) / 2
    return edges


def _find_best_splits(
    binned: np.ndarray,
    nodes: np.ndarray,
    num_nodes: int,
    gradient: np.ndarray,
    hessian: np.ndarray,
    params: BoostingParams,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the best split feature and the left child's last bin for each node in a tree level."""
    num_bins = params.bins
    histogram_indices = binned + nodes * num_bins

    def sum_left_and_right(weights: np.ndarray | None) -> np.ndarray:
        histograms = np.stack(
            [
                np.bincount(indices, weights, num_nodes * num_bins)
                for indices in histogram_indices
            ]
        )
        left = histograms.reshape(-1, num_nodes, num_bins).swapaxes(0, 1).cumsum(axis=2)
        return np.stack([left, left[:, :, -1:] - left])

    scores = (
        sum_left_and_right(gradient) ** 2
        / (sum_left_and_right(hessian) + params.leaf_penalty)
    ).sum(axis=0)
    is_valid_split = sum_left_and_right(None).min(axis=0) >= params.min_leaf_rows
    gains = np.where(is_valid_split, scores - scores[:, :, -1:], 0).reshape(
        num_nodes, -1
    )
    feature, split_bin = np.divmod(gains.argmax(axis=1), num_bins)
    return feature, np.where(gains.max(axis=1) > 0, split_bin, num_bins - 1)


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margins / 2)) / 2
