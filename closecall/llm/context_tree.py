"""Context-tree weighting over bytes (Willems, Shtarkov and Tjalkens, 1995).

Each byte is decomposed into eight binary decisions, most significant bit first. Each decision,
given the preceding bits, has a context tree over the preceding bytes, most recent first. A node's
weighted probability is the average of its Krichevsky-Trofimov (KT) estimate and the product of its
children's weighted probabilities. To predict a bit, each node on the context path mixes its
estimate with that of the deeper nodes, weighted by the KT term's share of its weighted probability.

These probabilities depend only on counts, not on observation order, so the model is just a table of
n-gram counts, where an n-gram is a byte plus its context. The trees are evaluated in tiers of two
levels, which bounds each subtree in a task to 256**3 n-grams regardless of corpus size. Weighted
probabilities propagate bottom-up through the tiers, and mixtures propagate top-down.
"""

import math
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, shiftright, xxhash64

from closecall.llm.documents import get_shuffle_partitions
from closecall.llm.hashing import byte_windows
from closecall.llm.packed import (
    Packed,
    lengths_to_offsets,
    concat_ranges,
    run_start_mask,
)
from closecall.llm.words import lower_ascii
from closecall.storage.scratch import Materializer

# An n-gram must fit in a positive 64-bit integer.
MAX_DEPTH = 6
# Start padding and end-of-text marker. Texts are lowercased, so this byte never occurs in them.
BOUNDARY = ord("A")

_BITS = 8
_TIER_LEVELS = 2
_BLOCK_GRAMS = 1 << 17


def grams(texts: Packed, depth: int) -> Packed:
    """Encode each lowercased byte and end-of-text marker with its ``depth`` bytes of context.

    The predicted byte is the most significant and the oldest context byte the least significant,
    so a right shift shortens the context.
    """
    padded = np.insert(
        lower_ascii(texts).values, np.repeat(texts.offsets, depth), BOUNDARY
    )
    starts = texts.offsets[:-1] + depth * np.arange(len(texts))
    counts = texts.lengths + 1
    windows = byte_windows(padded, "<i8")[concat_ranges(starts, counts)]
    return Packed(windows & _low_bytes_mask(depth + 1), lengths_to_offsets(counts))


def compute_code_lengths(
    counts_df: DataFrame, query_df: DataFrame, depth: int, materializer: Materializer
) -> DataFrame:
    """Return ``term, value``: the code length in bits of each counted or queried n-gram's byte."""
    zero_counts_df = query_df.select("term", lit(0).alias("count"))
    grams_df = (
        counts_df.unionByName(zero_counts_df)
        .groupBy("term")
        .agg(F.sum("count").alias("count"))
    )
    return _Tier(depth, deepest=True).mixtures(grams_df, materializer)


def log_kt(zeros: np.ndarray, ones: np.ndarray) -> np.ndarray:
    """Return the natural log of the Krichevsky-Trofimov probability for the given bit counts."""
    arguments, inverse = np.unique(
        [zeros + 0.5, ones + 0.5, zeros + ones + 1.0], return_inverse=True
    )
    log_gamma = np.array([math.lgamma(value) for value in arguments.tolist()])
    lgamma_zeros, lgamma_ones, lgamma_total = log_gamma[inverse].reshape(3, -1)
    return lgamma_zeros + lgamma_ones - lgamma_total - 2 * math.lgamma(0.5)


class _WeightedSubtrees(NamedTuple):
    """Weights for a block of subtrees. Each n-gram bit has probability ``own + rest * deeper``.

    ``roots`` holds the n-grams truncated to the tier's top level, and ``root_of`` maps each n-gram
    to its root. ``weighted`` assigns each top node's log probability to exactly one of the roots
    that pass through that node.
    """

    own: np.ndarray
    rest: np.ndarray
    roots: np.ndarray
    root_of: np.ndarray
    weighted: np.ndarray


@dataclass(frozen=True)
class _Tier:
    """Tree levels from ``top`` to ``depth``. Only the deepest tier includes level ``depth``."""

    depth: int
    deepest: bool = False

    @property
    def top(self) -> int:
        return max(self.depth - _TIER_LEVELS, 0)

    def mixtures(self, grams_df: DataFrame, materializer: Materializer) -> DataFrame:
        """Compute each n-gram's mixture over all levels from 0 through this tier's last."""
        grams_df = materializer(grams_df)
        num_blocks = max(
            grams_df.count() // _BLOCK_GRAMS, get_shuffle_partitions(grams_df)
        )
        blocks = grams_df.withColumn(
            "block", self._block(self.depth, num_blocks)
        ).groupBy("block")
        mixture_schema = (
            "value float" if self.deepest else "own array<double>, rest array<double>"
        )
        if self.top == 0:
            return blocks.applyInArrow(
                lambda block: self._mix(block, None), f"term long, {mixture_schema}"
            )
        summary_schema = "term long, count long, below array<double>"
        roots_df = blocks.applyInArrow(
            lambda block: self._summarize(block), summary_schema
        )
        parent_df = _Tier(self.top).mixtures(roots_df, materializer)
        parent_df = parent_df.withColumn("block", self._block(self.top, num_blocks))
        cogrouped = blocks.cogroup(parent_df.groupBy("block"))
        return cogrouped.applyInArrow(
            lambda block, parents: self._mix(block, parents),
            f"term long, {mixture_schema}",
        )

    def _block(self, depth: int, num_blocks: int) -> Column:
        """Hash-partition n-grams of the given depth by their context at the tier's top level."""
        context = col("term").bitwiseAND(_low_bytes_mask(depth))
        return pmod(
            xxhash64(shiftright(context, _BITS * (depth - self.top))), lit(num_blocks)
        )

    def _summarize(self, block: pa.Table) -> pa.Table:
        subtrees = self._weigh(block)
        counts = np.zeros(len(subtrees.roots), np.int64)
        np.add.at(counts, subtrees.root_of, block["count"].to_numpy())
        return pa.table(
            {
                "term": subtrees.roots,
                "count": counts,
                "below": _matrix_to_lists(subtrees.weighted),
            }
        )

    def _mix(self, block: pa.Table, parents: pa.Table | None) -> pa.Table:
        own, rest, _, root_indices, _ = self._weigh(block)
        if parents is not None:
            parents = parents.sort_by("term")
            residual_weight = _lists_to_matrix(parents["rest"])[root_indices]
            own = _lists_to_matrix(parents["own"])[root_indices] + residual_weight * own
            rest = residual_weight * rest
        if self.deepest:
            code_lengths = -np.log2(own).sum(axis=1)
            return pa.table(
                {"term": block["term"], "value": code_lengths.astype(np.float32)}
            )
        return pa.table(
            {
                "term": block["term"],
                "own": _matrix_to_lists(own),
                "rest": _matrix_to_lists(rest),
            }
        )

    def _weigh(self, block: pa.Table) -> _WeightedSubtrees:
        terms = block["term"].to_numpy()
        counts = block["count"].to_numpy()
        symbols = terms >> _BITS * self.depth
        contexts = terms & _low_bytes_mask(self.depth)
        subtree_log_probs = None if self.deepest else _lists_to_matrix(block["below"])
        roots, root_indices = np.unique(
            terms >> _BITS * (self.depth - self.top), return_inverse=True
        )
        own, rest = np.empty((2, len(terms), _BITS))
        root_log_probs = np.zeros((len(roots), _BITS))
        for bit_index in range(_BITS):
            nodes = (symbols >> _BITS - bit_index) << _BITS * self.depth | contexts
            order = np.lexsort((terms, nodes))
            bits = symbols[order] >> _BITS - 1 - bit_index & 1
            log_probs = (
                None
                if subtree_log_probs is None
                else subtree_log_probs[order, bit_index]
            )
            (
                own[order, bit_index],
                rest[order, bit_index],
                first_indices,
                top_log_probs,
            ) = _propagate_weights(
                nodes[order], bits, counts[order], log_probs, self.depth - self.top
            )
            root_log_probs[root_indices[order[first_indices]], bit_index] = (
                top_log_probs
            )
        return _WeightedSubtrees(own, rest, roots, root_indices, root_log_probs)


def _propagate_weights(
    nodes: np.ndarray,
    bits: np.ndarray,
    counts: np.ndarray,
    log_probs: np.ndarray | None,
    num_levels: int,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Propagate one binary decision's weights up ``num_levels`` levels from ascending ``nodes``.

    ``log_probs`` holds the nodes' weighted log probabilities, or None for leaves. Returns ``own``
    and ``rest`` per n-gram, and the first n-gram index and weighted log probability per top node.
    """
    node_indices, bit_counts = np.arange(len(nodes)), np.column_stack(
        [counts * (1 - bits), counts * bits]
    )
    own = np.zeros(len(nodes))
    rest = np.ones(len(nodes))
    for shift in [0] * (log_probs is None) + [_BITS] * num_levels:
        is_run_start = run_start_mask(nodes >> shift)
        starts = np.flatnonzero(is_run_start)
        nodes, node_indices = (
            nodes[starts] >> shift,
            (np.cumsum(is_run_start) - 1)[node_indices],
        )
        bit_counts = np.add.reduceat(bit_counts, starts)
        log_estimate = log_kt(*bit_counts.T)
        bit_probs = (bit_counts[node_indices, bits] + 0.5) / (
            bit_counts.sum(axis=1)[node_indices] + 1
        )
        if log_probs is None:
            own = bit_probs
            rest = 0 * rest
            log_probs = log_estimate
            continue
        log_odds = log_estimate - np.add.reduceat(log_probs, starts)
        node_weight, residual_weight = (
            np.exp(-np.logaddexp(0, x))[node_indices] for x in (-log_odds, log_odds)
        )
        own = node_weight * bit_probs + residual_weight * own
        rest = residual_weight * rest
        log_probs = log_estimate + np.logaddexp(0, -log_odds) - math.log(2)
    return own, rest, np.flatnonzero(run_start_mask(node_indices)), log_probs


def _low_bytes_mask(num_bytes: int) -> int:
    return (1 << _BITS * num_bytes) - 1


def _lists_to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return Packed.of_lists(lists).values.reshape(-1, _BITS)


def _matrix_to_lists(matrix: np.ndarray) -> pa.Array:
    return Packed(matrix.ravel(), np.arange(0, matrix.size + 1, _BITS)).to_lists()
