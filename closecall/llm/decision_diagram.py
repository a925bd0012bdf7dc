"""A count-weighted, ordered binary decision diagram with adjacent level swaps (Rudell, 1993).

Each level tests one bit of a mask. A path from the root encodes a mask and ends at a terminal
holding that mask's counts. A node's weight is the sum of its children's weights. Identical nodes
within a level are deduplicated.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

_PASS, _FAIL = 0, 1


class PathStep(NamedTuple):
    """One level of the all-pass path: the counts that pass, fail, and fail only at this level."""

    variable: int
    passing: np.ndarray
    failing: np.ndarray
    failing_only: np.ndarray


class WeightedDiagram:
    """A decision diagram over distinct masks of ``num_bits`` bits, each with a row of counts.

    ``order`` lists the bit tested at each level. Node 0 of every level is the empty node, so a
    level has at most ``len(masks) + 1`` nodes.
    """

    def __init__(self, masks: np.ndarray, counts: np.ndarray, num_bits: int):
        self.order = list(range(num_bits))
        terminals, nodes = _deduplicate_rows(counts)
        self._children, self._weights = [], [terminals]
        for bit in reversed(self.order):
            prefixes, prefix_indices = np.unique(
                masks % (1 << bit), return_inverse=True
            )
            child_pairs = np.zeros((len(prefixes), 2), np.int64)
            child_pairs[prefix_indices, masks >> bit] = nodes
            children, nodes = _deduplicate_rows(child_pairs)
            self._children.insert(0, children)
            self._weights.insert(0, self._weights[0][children].sum(axis=1))
            masks = prefixes
        self._root = nodes[0] if len(nodes) else 0

    def swap(self, level: int) -> None:
        """Swap a level with the next. Its node ids stay valid, so other levels are unaffected."""
        grandchildren = self._children[level + 1][self._children[level]]
        lower_children, nodes = _deduplicate_rows(
            grandchildren.transpose(0, 2, 1).reshape(-1, 2)
        )
        self._children[level : level + 2] = nodes.reshape(-1, 2), lower_children
        self._weights[level + 1] = self._weights[level + 2][lower_children].sum(axis=1)
        self.order[level : level + 2] = self.order[level + 1], self.order[level]

    def all_pass_path(self) -> Iterator[PathStep]:
        """Traverse the path of the all-zero mask from the root to its terminal."""
        node = self._root
        for level, variable in enumerate(self.order):
            node, fail_node = self._children[level][node]
            weights = self._weights[level + 1]
            fail_only_node = fail_node
            for children in self._children[level + 1 :]:
                fail_only_node = children[fail_only_node, _PASS]
            yield PathStep(
                variable,
                weights[node],
                weights[fail_node],
                self._weights[-1][fail_only_node],
            )

    def failing(self, variable: int) -> np.ndarray:
        """Return the total counts of all masks with the given bit set."""
        level = self.order.index(variable)
        totals = self._weights[level + 1][self._children[level][:, _FAIL]]
        for children in reversed(self._children[:level]):
            totals = totals[children].sum(axis=1)
        return totals[self._root]


def iter_adjacent_swaps(size: int) -> Iterator[int]:
    """Yield the indices of adjacent swaps that visit each remaining permutation of a list once."""
    if size < 2:
        return
    sweep = range(size - 2, -1, -1)
    yield from sweep
    for index in iter_adjacent_swaps(size - 1):
        yield index + (sweep.step < 0)
        sweep = sweep[::-1]
        yield from sweep


def _deduplicate_rows(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct rows, with an all-zero row first, and each input row's index in them."""
    row_to_index = {(0,) * rows.shape[1]: 0}
    inverse = [
        row_to_index.setdefault(tuple(row), len(row_to_index)) for row in rows.tolist()
    ]
    return np.array(list(row_to_index), np.int64), np.array(inverse, np.int64)
