"""Random forests over binned blocks. A decision tree is a one-tree forest without bootstrapping.

Bootstrap counts are recomputed from each row's key on demand, so no state is stored per row and
tree. At each level, Spark aggregates the histograms by tree and picks the splits on the executors.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
from pyspark import RDD
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor

from closecall.models.binned import (
    NO_SPLIT,
    Block,
    Tree,
    grow_tree_level,
    random_draws,
    reuse_freed_memory,
    sample_candidate_features,
)

# A row's bootstrap count is the number of these Poisson CDF thresholds at or below its random draw.
_POISSON_THRESHOLDS = np.cumsum(
    [2**32 / math.e / math.factorial(n) for n in range(12)]
).astype("uint32")
_IN_BAG_THRESHOLD = _POISSON_THRESHOLDS[0]
_HISTOGRAM_BIN_BYTES = 16


def grow_forest(
    blocks: RDD,
    settings: RandomForestRegressor | DecisionTreeRegressor,
    n_features: int,
    n_tried: int,
    earlier: dict[int, dict[int, Tree]],
) -> list[Tree]:
    """Fit trees whose mean prediction is the probability of an up day.

    ``earlier`` caches trees by minimum leaf size and tree index, from forests that differ only in
    tree count, depth and leaf size. Only missing splits are computed; the cache is updated in place.
    """
    tree_indices = range(settings.getNumTrees() if settings.hasParam("numTrees") else 1)
    depth = settings.getMaxDepth()
    min_rows = settings.getMinInstancesPerNode()
    reference_trees = earlier.get(
        max((size for size in earlier if size < min_rows), default=0), {}
    )
    trees = earlier.setdefault(min_rows, {})
    for level in range(depth):
        pending_trees = []
        for tree_index in (
            i for i in tree_indices if trees.setdefault(i, Tree()).depth == level
        ):
            if _find_nodes_to_recompute(
                trees[tree_index], reference_trees.get(tree_index), min_rows
            ).any():
                pending_trees.append((tree_index, trees[tree_index]))
            else:
                trees[tree_index] = reference_trees[tree_index].top(level + 1)
        tree_bytes = 2**level * n_tried * settings.getMaxBins() * _HISTOGRAM_BIN_BYTES
        for group in batched(
            pending_trees, max((settings.getMaxMemoryInMB() << 20) // tree_bytes, 1)
        ):
            trees.update(
                _next_level(
                    blocks, dict(group), reference_trees, settings, n_features, n_tried
                )
            )
    return [
        trees[tree_index].top(depth)._replace(sizes=()) for tree_index in tree_indices
    ]


def _find_nodes_to_recompute(
    tree: Tree, reference_tree: Tree | None, min_rows: int
) -> np.ndarray:
    """Return a mask of the last-level nodes that cannot reuse a split from ``reference_tree``.

    The reference is the same tree grown with a smaller minimum leaf size. A node with the same rows
    in both trees has the same best split, provided both children get at least ``min_rows`` rows.
    """
    if reference_tree is None or reference_tree.depth <= tree.depth:
        return np.ones(2**tree.depth, bool)
    n_splits = len(tree.cuts)
    same_path = np.ones(1, bool)
    same_split = np.equal(tree[:2], reference_tree.top(tree.depth)[:2]).all(axis=0)
    for level in range(tree.depth):
        same_path = np.repeat(
            same_path & same_split[2**level - 1 : 2 ** (level + 1) - 1], 2
        )
    min_child_sizes = np.reshape(
        reference_tree.sizes[2 * n_splits : 4 * n_splits + 2], (-1, 2)
    ).min(axis=1)
    is_leaf = np.equal(reference_tree.cuts[n_splits : 2 * n_splits + 1], NO_SPLIT)
    return ~(same_path & (is_leaf | (min_child_sizes >= min_rows)))


def _reuse_splits(tree: Tree, reference_tree: Tree | None, counted: np.ndarray) -> Tree:
    """Return the tree with last-level splits from ``reference_tree`` wherever ``counted`` is false."""
    if counted.all():
        return tree
    fields = []
    for field, reference_field, per_node in zip(
        tree, reference_tree.top(tree.depth), (1, 1, 2, 2)
    ):
        start = -per_node * len(counted)
        last_level = np.where(
            counted.repeat(per_node), field[start:], reference_field[start:]
        )
        fields.append([*field[:start], *last_level.tolist()])
    return Tree(*fields)


def _next_level(
    blocks: RDD,
    trees: dict[int, Tree],
    guides: dict[int, Tree],
    settings: RandomForestRegressor | DecisionTreeRegressor,
    n_features: int,
    n_tried: int,
) -> dict[int, Tree]:
    seed = settings.getSeed()
    n_bins = settings.getMaxBins()
    min_rows = settings.getMinInstancesPerNode()
    bootstrap = settings.hasParam("bootstrap")
    node_masks = {
        i: _find_nodes_to_recompute(tree, guides.get(i), min_rows)
        for i, tree in trees.items()
    }

    def get_candidate_features(tree_index: int) -> np.ndarray:
        return sample_candidate_features(
            seed, tree_index, trees[tree_index].depth, n_features, n_tried
        )

    def aggregate_partition(
        partition: Iterator[Block],
    ) -> Iterator[tuple[int, np.ndarray]]:
        reuse_freed_memory()
        totals = {}
        features = {
            tree_index: get_candidate_features(tree_index) for tree_index in trees
        }
        for bins, labels, keys in partition:
            split_bitmaps = _build_split_bitmaps(bins, n_bins)
            for tree_index, tree in trees.items():
                node_indices = _assign_rows_to_nodes(split_bitmaps, tree, len(labels))
                draws = (
                    random_draws(keys, seed, tree_index)
                    if bootstrap
                    else np.full_like(keys, _IN_BAG_THRESHOLD)
                )
                if not node_masks[tree_index].all():
                    draws *= node_masks[tree_index].take(node_indices)
                counts = _build_label_histograms(
                    bins, labels, draws, node_indices, features[tree_index], n_bins
                )
                totals[tree_index] = (
                    totals.get(tree_index, 0) + counts[node_masks[tree_index]]
                )
        for tree_index, counts in totals.items():
            yield tree_index, counts.astype(np.min_scalar_type(int(counts.max())))

    def split_nodes(tree_counts: tuple[int, np.ndarray]) -> tuple[int, tuple]:
        tree_index, counts = tree_counts
        histograms = np.zeros((2, len(node_masks[tree_index]), n_tried, n_bins))
        histograms[:, node_masks[tree_index]] = counts.sum(axis=-1), counts[..., 1]
        return tree_index, tuple(
            grow_tree_level(
                trees[tree_index],
                get_candidate_features(tree_index),
                histograms,
                min_rows,
            )[0]
        )

    totals = blocks.mapPartitions(aggregate_partition).reduceByKey(
        partial(np.add, dtype=np.uint64)
    )
    new_trees = totals.map(split_nodes).collect()
    # The shuffled histograms would otherwise stay on disk until the driver's next garbage collection.
    totals.cleanShuffleDependencies(blocking=True)
    return {
        i: _reuse_splits(Tree(*fields), guides.get(i), node_masks[i])
        for i, fields in new_trees
    }


def _build_split_bitmaps(bins: np.ndarray, n_bins: int) -> np.ndarray:
    """Build a bitmap of the rows that go right for each cut and feature, shared by all trees."""
    return np.stack([np.packbits(bins > cut, axis=1) for cut in range(n_bins)])


def _assign_rows_to_nodes(
    split_bitmaps: np.ndarray, tree: Tree, n_rows: int
) -> np.ndarray:
    """Return each row's last-level node index, using the output of ``_build_split_bitmaps``."""
    features = np.array(tree.features)
    cuts = np.minimum(tree.cuts, len(split_bitmaps) - 1)
    node_indices = np.zeros(n_rows, np.uint8)
    node_bitmaps = np.full((1, split_bitmaps.shape[-1]), 255, np.uint8)
    for level in range(tree.depth):
        nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
        right = split_bitmaps[cuts[nodes], features[nodes]] & node_bitmaps
        node_indices += node_indices + np.unpackbits(
            np.bitwise_or.reduce(right), count=n_rows
        )
        if level + 1 < tree.depth:
            node_bitmaps = np.hstack([node_bitmaps ^ right, right]).reshape(
                2 * len(right), -1
            )
    return node_indices


def _build_label_histograms(
    bins: np.ndarray,
    labels: np.ndarray,
    draws: np.ndarray,
    node_indices: np.ndarray,
    candidate_features: np.ndarray,
    n_bins: int,
) -> np.ndarray:
    """Count the bootstrap sample's rows by last-level node, candidate feature, bin and label."""
    rows = np.flatnonzero(draws >= _POISSON_THRESHOLDS[0])
    draws = draws.take(rows)
    bootstrap_counts = np.ones(len(rows), np.uint8)
    for threshold in _POISSON_THRESHOLDS[1:]:
        bootstrap_counts += (draws >= threshold).view(np.uint8)
    nodes = node_indices.take(rows).astype(np.intp)
    weights = bootstrap_counts.astype(float)
    starts = (2 * nodes + labels.take(rows)) * n_bins
    counts = []
    for offsets in candidate_features.T * len(labels):
        flat_indices = starts + bins.take(offsets.take(nodes) + rows)
        counts.append(
            np.bincount(flat_indices, weights, 2 * len(candidate_features) * n_bins)
        )
    return np.reshape(counts, (-1, len(candidate_features), 2, n_bins)).transpose(
        1, 0, 3, 2
    )
