"""Blocks of training rows binned to one byte per feature, and decision trees over those bins."""

import gc
from collections.abc import Iterable, Iterator, Sequence
from itertools import batched
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import col, lit, pmod, xxhash64

from closecall.columns import BAR_KEY, LABEL

# Bin indices of shape (feature, row), labels, and a hash of each row's key.
Block = tuple[np.ndarray, np.ndarray, np.ndarray]

BLOCK_ROWS = 2**16
# Blocks are read for every tree level, so they are cached without compression.
BLOCK_STORAGE_LEVEL = StorageLevel.MEMORY_AND_DISK_DESER
# No bin exceeds this threshold, so a leaf passes all its rows and its value to its left child.
NO_SPLIT = 255

# Rows are repartitioned in chunks of this size. Whole blocks are too coarse to balance the tasks.
_CHUNK_ROWS = BLOCK_ROWS // 8
# Approximate sample size for the quantile bin edges. All rows are still binned and used in training.
_EDGE_SAMPLE_ROWS = 20_000
# Down to this depth, testing every split on every row is faster than following each row's path.
_FULL_SCAN_LEVELS = 5
# A GC-tracked object count above this indicates imports rather than a task's own allocations.
_GC_FREEZE_THRESHOLD = 20_000


class Tree(NamedTuple):
    """A perfect binary tree in level order. Rows go right if their bin exceeds the node's cut.

    During training, ``sizes`` holds the row count of every node except the root.
    """

    features: Sequence[int] = ()
    cuts: Sequence[int] = ()
    values: Sequence[float] = ()
    sizes: Sequence[int] = ()

    @property
    def depth(self) -> int:
        """The number of levels that have splits."""
        return len(self.cuts).bit_length()

    def top(self, depth: int) -> "Tree":
        """Return the tree truncated to ``depth``."""
        n_splits = 2**depth - 1
        lengths = (n_splits, n_splits, 2 * n_splits + 1, 2 * n_splits)
        return Tree(*(field[:length] for field, length in zip(self, lengths)))


def compute_bin_edges(
    rows: DataFrame, features: Sequence[str], n_rows: int, n_bins: int
) -> list[list]:
    """Compute ascending edges that divide each feature into at most ``n_bins`` quantile bins."""
    sample = rows.where(pmod(_key_hash(), lit(n_rows)) < _EDGE_SAMPLE_ROWS)
    edges = []
    for column in sample.select(*as_doubles(features)).toArrow().columns:
        values, counts = np.unique(column.to_numpy(), return_counts=True)
        lower_indices = np.arange(len(values) - 1)
        if len(values) > n_bins:
            ranks = np.arange(1, n_bins) * len(column) / n_bins
            lower_indices = np.unique(
                np.abs(counts.cumsum()[:-1, None] - ranks).argmin(axis=0)
            )
        halves = np.nan_to_num(values) / 2
        edges.append((halves[lower_indices] + halves[lower_indices + 1]).tolist())
    return edges


def binned_blocks(
    rows: DataFrame, features: Sequence[str], edges: list[list], tasks: int
) -> RDD:
    """Bin all rows into blocks, distributed evenly across ``tasks`` partitions."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        reuse_freed_memory()
        for table in _rebatch(batches):
            *columns, labels, keys = table.columns
            arrays = {
                "bins": to_bins(columns, edges),
                "labels": labels.to_numpy().astype(np.uint8),
                "keys": (keys.to_numpy() >> 32).astype(np.uint32),
            }
            if not np.isin(labels.to_numpy(), (0, 1)).all():
                raise ValueError("labels must be 0 or 1")
            yield pa.record_batch(
                {name: [array.tobytes()] for name, array in arrays.items()}
            )

    def unpack(chunks: Iterator[Row]) -> Iterator[Block]:
        for group in batched(chunks, BLOCK_ROWS // _CHUNK_ROWS):
            bins, labels, keys = zip(*group)
            yield (
                np.hstack(
                    [
                        np.frombuffer(buffer, np.uint8).reshape(len(edges), -1)
                        for buffer in bins
                    ]
                ),
                np.frombuffer(b"".join(labels), np.uint8),
                np.frombuffer(b"".join(keys), np.uint32),
            )

    examples = rows.select(*as_doubles(features), LABEL, _key_hash().alias("_key"))
    packed = examples.mapInArrow(pack, "bins binary, labels binary, keys binary")
    return packed.repartition(tasks).rdd.mapPartitions(unpack)


def as_doubles(features: Sequence[str]) -> list[Column]:
    """Cast the feature columns to double, as ``to_bins`` expects."""
    return [col(name).cast("double") for name in features]


def to_bins(columns: Sequence[pa.Array], edges: list[list]) -> np.ndarray:
    """Return the number of edges below each value, by feature and row. Raise on null or NaN."""
    bins = np.zeros((len(columns), len(columns[0])), np.uint8)
    for feature_bins, column, feature_edges in zip(bins, columns, edges, strict=True):
        values = column.to_numpy(zero_copy_only=False)
        if np.isnan(values).any():
            raise ValueError("features must not be null or NaN")
        for edge in feature_edges:
            feature_bins += (values > edge).view(np.uint8)
    return bins


def reuse_freed_memory() -> None:
    """Prevent a worker from mapping new pages for every temporary array, which triples its runtime.

    The C allocator retains free memory up to twice the size of the largest buffer freed so far.
    """
    np.empty(8 << 20, np.uint8)


def freeze_imports() -> None:
    """Exclude imported modules from the garbage collection that a worker runs after each task.

    Scanning their objects takes longer than a short task itself.
    """
    if len(gc.get_objects()) > _GC_FREEZE_THRESHOLD:
        gc.unfreeze()
        gc.collect()
        gc.freeze()


def random_draws(keys: np.ndarray, seed: int, tree_index: int) -> np.ndarray:
    """Return a uniform 32-bit draw per row for the given tree, independent of partitioning."""
    factor, offset = np.random.SeedSequence(
        [seed % 2**64, tree_index]
    ).generate_state(2)
    return (keys ^ offset) * (factor | np.uint32(1))


def sample_candidate_features(
    seed: int, tree_index: int, level: int, n_features: int, n_candidates: int
) -> np.ndarray:
    """Sample the candidate split features for each node on one level of the given tree."""
    draws = np.random.default_rng([seed % 2**64, tree_index, level + 1]).random(
        (2**level, n_features)
    )
    return np.sort(draws.argsort(axis=1)[:, :n_candidates], axis=1)


def leaves(bins: np.ndarray, tree: Tree) -> np.ndarray:
    """Return each row's node index within the last level of a tree of depth at most eight."""
    n_rows = bins.shape[1]
    scan_depth = min(tree.depth, _FULL_SCAN_LEVELS)
    node_indices = (
        _descendant_indices(bins, tree, 0, scan_depth)
        if scan_depth
        else np.zeros(n_rows, np.uint8)
    )
    for level in range(scan_depth, tree.depth):
        nodes = slice(2**level - 1, 2 ** (level + 1) - 1)
        parents = node_indices.astype(np.intp)
        flat_indices = (np.array(tree.features[nodes]) * n_rows).take(
            parents
        ) + np.arange(n_rows)
        node_indices = 2 * node_indices + (
            bins.take(flat_indices) > np.array(tree.cuts[nodes], np.uint8).take(parents)
        )
    return node_indices


def sum_tree_predictions(
    initial: np.ndarray, bins: np.ndarray, trees: Iterable[Tree]
) -> np.ndarray:
    """Return ``initial`` plus each row's leaf values, accumulated in tree order."""
    total = initial.copy()
    for tree in trees:
        total += np.array(tree.values[len(tree.cuts) :]).take(leaves(bins, tree))
    return total


def grow_tree_level(
    tree: Tree, candidate_features: np.ndarray, histograms: np.ndarray, min_rows: int
) -> tuple[Tree, np.ndarray]:
    """Split the last level to maximize variance reduction; return the new tree and child sizes.

    ``histograms`` holds row counts and target sums, each indexed by node, candidate feature and bin.
    """
    nodes = np.arange(len(candidate_features))
    n_bins = histograms.shape[-1]
    left = histograms.cumsum(axis=-1).reshape(2, len(nodes), -1).astype(float)
    parent = left[:, :, -1:]
    right = parent - left
    left_mean, right_mean, mean = (
        sums / np.maximum(n, 1) for n, sums in (left, right, parent)
    )
    gains = left[0] * right[0] * (left_mean - right_mean) ** 2
    gains[np.minimum(left[0], right[0]) < min_rows] = 0
    best = gains.argmax(axis=1)
    should_split = gains[nodes, best] > 0
    if tree.depth:
        should_split &= np.repeat(tree.cuts[len(tree.cuts) // 2 :], 2) != NO_SPLIT

    def select_child_stats(
        left_stats: np.ndarray, right_stats: np.ndarray, leaf_stats: np.ndarray
    ) -> np.ndarray:
        split_stats = np.column_stack(
            [left_stats[nodes, best], right_stats[nodes, best]]
        )
        return np.where(should_split[:, None], split_stats, leaf_stats)

    values = select_child_stats(left_mean, right_mean, mean).ravel().tolist()
    sizes = select_child_stats(left[0], right[0], parent[0] * [1, 0])
    new_tree = Tree(
        [*tree.features, *candidate_features[nodes, best // n_bins].tolist()],
        [*tree.cuts, *np.where(should_split, best % n_bins, NO_SPLIT).tolist()],
        [*(tree.values or [mean.item()]), *values],
        [*tree.sizes, *sizes.astype(int).ravel().tolist()],
    )
    return new_tree, sizes


def _descendant_indices(
    bins: np.ndarray, tree: Tree, node: int, levels: int
) -> np.ndarray:
    goes_right = (bins[tree.features[node]] > tree.cuts[node]).view(np.uint8)
    if levels == 1:
        return goes_right
    left, right = (
        _descendant_indices(bins, tree, 2 * node + side, levels - 1) for side in (1, 2)
    )
    return left + goes_right * (right + 2 ** (levels - 1) - left)


def _key_hash() -> Column:
    return xxhash64(*BAR_KEY)


def _rebatch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches into tables of ``_CHUNK_ROWS`` rows; the last table may be shorter."""
    buffered = []
    for batch in batches:
        table = pa.Table.from_batches([*buffered, batch])
        while len(table) >= _CHUNK_ROWS:
            yield table[:_CHUNK_ROWS]
            table = table[_CHUNK_ROWS:]
        buffered = table.to_batches()
    if any(map(len, buffered)):
        yield pa.Table.from_batches(buffered)
