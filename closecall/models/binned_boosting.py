"""Gradient boosting with log loss over binned blocks, following MLlib's ``GBTClassifier``.

Each tree level takes one Spark aggregation of histograms. Only the smaller child of each split is
aggregated; its sibling's histogram is derived by subtraction from the parent's.
"""

from functools import partial

import numpy as np
from pyspark import RDD
from pyspark.ml.classification import GBTClassifier

from closecall.models.binned import (
    BLOCK_ROWS,
    BLOCK_STORAGE_LEVEL,
    Tree,
    sum_tree_predictions,
    grow_tree_level,
    random_draws,
    freeze_imports,
    leaves,
    reuse_freed_memory,
    sample_candidate_features,
)

# Residuals are rounded to multiples of this step, so their sums are exact in any order.
_QUANTIZATION_STEP = 2.0**-16
# Residuals lie in [-4, 4]. Adding this offset to each lets one exact sum also encode their count.
_PACKED_COUNT_UNIT = 16.0 * BLOCK_ROWS
# Number of boosting rounds between updates of the cached margins.
_ROUNDS_PER_CACHE = 6
# Margins are recomputed from the first tree at this interval to keep the RDD lineage short.
_ROUNDS_PER_LINEAGE = 12 * _ROUNDS_PER_CACHE
# Above this fraction of a block, copying the selected rows costs more than zero-weighting the rest.
_MAX_COPY_FRACTION = 0.75


def fit_boosted_trees(
    blocks: RDD, estimator: GBTClassifier, n_features: int, n_candidates: int
) -> list[Tree]:
    """Fit trees whose predictions sum to half the log odds of an up day."""
    trees = []
    n_cached = 0
    scored = blocks
    stale = blocks
    try:
        for tree_index in range(estimator.getMaxIter()):
            if tree_index - n_cached == _ROUNDS_PER_CACHE:
                source, start = (
                    (scored, n_cached)
                    if tree_index % _ROUNDS_PER_LINEAGE
                    else (blocks, 0)
                )
                stale, n_cached = scored, tree_index
                scored = source.map(
                    partial(_update_margins, trees=trees[start:])
                ).persist(BLOCK_STORAGE_LEVEL)
            trees.append(
                _grow_tree(
                    scored,
                    trees[n_cached:],
                    tree_index,
                    estimator,
                    n_features,
                    n_candidates,
                )
            )
            if stale is not blocks:
                stale.unpersist()
                stale = blocks
    finally:
        for cached_rdd in {scored, stale} - {blocks}:
            cached_rdd.unpersist()
    return trees


def _grow_tree(
    scored: RDD,
    pending_trees: list[Tree],
    tree_index: int,
    estimator: GBTClassifier,
    n_features: int,
    n_candidates: int,
) -> Tree:
    """Fit one tree to the residuals left after adding ``pending_trees`` to the cached margins."""
    seed = estimator.getSeed()
    subsampling_rate = estimator.getSubsamplingRate()
    n_bins = estimator.getMaxBins()

    def aggregate_block(block: tuple, tree: Tree, node_mask: np.ndarray) -> np.ndarray:
        freeze_imports()
        reuse_freed_memory()
        bins, labels, keys, margins = _update_margins(block, [])
        node_indices = leaves(bins, tree)
        row_mask = node_mask.take(node_indices) & (
            random_draws(keys, seed, tree_index) < subsampling_rate * 2**32
        )
        if np.count_nonzero(row_mask) <= _MAX_COPY_FRACTION * len(row_mask):
            rows = np.flatnonzero(row_mask)
            arrays = (bins, labels, margins, node_indices, row_mask)
            bins, labels, margins, node_indices, row_mask = (
                array.take(rows, axis=-1) for array in arrays
            )
        residuals = signs = 2.0 * labels - 1
        if tree_index:
            residuals = (
                4
                * signs
                / (
                    1
                    + np.exp(
                        2 * signs * sum_tree_predictions(margins, bins, pending_trees)
                    )
                )
            )
        return _build_histograms(
            bins, residuals, row_mask, node_indices // 2, int(node_mask.sum()), n_bins
        )

    tree, node_mask, histograms = Tree(), np.array([True]), None
    for level in range(estimator.getMaxDepth()):
        totals = scored.map(
            partial(aggregate_block, tree=tree, node_mask=node_mask)
        ).sum()
        if level:
            smaller_child, sibling = (
                np.repeat(array, 2, axis=1) for array in (totals, histograms - totals)
            )
            totals = np.where(node_mask[:, None, None], smaller_child, sibling)
        histograms, candidate_features = totals, sample_candidate_features(
            seed, tree_index, level, n_features, n_candidates
        )
        candidate_histograms = np.take_along_axis(
            histograms, candidate_features[None, :, :, None], axis=2
        )
        tree, sizes = grow_tree_level(
            tree,
            candidate_features,
            candidate_histograms,
            estimator.getMinInstancesPerNode(),
        )
        node_mask = (sizes.argmin(axis=1)[:, None] == [0, 1]).ravel()
    step_size = estimator.getStepSize() if tree_index else 1.0
    return Tree(tree.features, tree.cuts, [step_size * value for value in tree.values])


def _update_margins(block: tuple, trees: list[Tree]) -> tuple:
    """Return the block with the trees' predictions added to its margins, which default to zero."""
    bins, labels, keys, *margins = block
    return (
        bins,
        labels,
        keys,
        sum_tree_predictions(
            margins[0] if margins else np.zeros(len(labels)), bins, trees
        ),
    )


def _build_histograms(
    bins: np.ndarray,
    residuals: np.ndarray,
    kept: np.ndarray,
    node_indices: np.ndarray,
    n_nodes: int,
    n_bins: int,
) -> np.ndarray:
    """Count ``kept`` rows and sum their residuals by node, feature and bin, two features per pass."""
    weights = (
        np.rint(residuals / _QUANTIZATION_STEP) * _QUANTIZATION_STEP
        + _PACKED_COUNT_UNIT
    ) * kept
    starts = node_indices.astype(np.min_scalar_type(n_nodes * n_bins**2)) * n_bins**2
    totals = np.empty((n_nodes, len(bins), n_bins))
    for first in range(0, len(bins), 2):
        second = min(first + 1, len(bins) - 1)
        flat_indices = starts + (bins[first] * np.uint16(n_bins) + bins[second])
        joint_histograms = np.bincount(
            flat_indices, weights, n_nodes * n_bins**2
        ).reshape(n_nodes, n_bins, n_bins)
        totals[:, first], totals[:, second] = joint_histograms.sum(
            axis=2
        ), joint_histograms.sum(axis=1)
    counts = np.rint(totals / _PACKED_COUNT_UNIT)
    return np.stack([counts, totals - counts * _PACKED_COUNT_UNIT])
