"""Deterministically shuffle the corpus into shards whose row counts differ by at most one.

Rows get global row numbers that depend only on their ids and texts. A keyed Feistel network
permutes those numbers, and each row's shard and slot are computed from its permuted position. The
permutation is invertible, so a reader can compute which row is in any slot.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import arrow_udf, broadcast, col, expr, row_number, xxhash64

from closecall.frames import create_local_df
from closecall.llm.documents import (
    document_key,
    hash_to_range_bucket,
    get_shuffle_partitions,
    unique_column_name,
)
from closecall.llm.hashing import mix64
from closecall.llm.hot_keys import is_skewed, with_balanced_ranges
from closecall.llm.packed import lengths_to_offsets

_FEISTEL_STEPS = 8
_RANGES_PER_PARTITION = 16
# Caps the size of the range offset table, which is collected and broadcast.
_MAX_RANGES = 1 << 18


@dataclass(frozen=True)
class FeistelPermutation:
    """A keyed, invertible permutation of ``range(size)``."""

    size: int
    seed: int = 0

    def forward(self, row_numbers: np.ndarray) -> np.ndarray:
        """Return the shuffled position of each row number."""
        return self._walk(row_numbers, self._keys())

    def backward(self, positions: np.ndarray) -> np.ndarray:
        """Return the row number at each shuffled position."""
        return self._walk(positions, self._keys()[::-1])

    def _keys(self) -> np.ndarray:
        seed = mix64(np.array([self.seed % 2**64], np.uint64))
        return mix64(seed + np.arange(_FEISTEL_STEPS, dtype=np.uint64))

    def _walk(self, indices: np.ndarray, round_keys: np.ndarray) -> np.ndarray:
        """Cycle-walk until every value is in range, since the network's domain is a power of four."""
        values = np.asarray(indices).astype(np.uint64)
        if (values >= self.size).any():
            raise ValueError(f"only numbers from 0 to {self.size - 1} can be permuted")
        half_bits = max(1, ((self.size - 1).bit_length() + 1) // 2)
        mask = (1 << half_bits) - 1
        pending = np.arange(len(values))
        while len(pending):
            left = values[pending] >> half_bits
            right = values[pending] & mask
            for round_key in round_keys:
                left, right = right, left ^ (mix64(right ^ round_key) & mask)
            values[pending] = (right << half_bits) | left
            pending = pending[values[pending] >= self.size]
        return values.view(np.int64)


def assign_shards(docs: DataFrame, num_shards: int, *, seed: int = 0) -> DataFrame:
    """Add ``row_number``, ``shard`` and ``slot``. Slots are contiguous from 0 within each shard.

    The result depends on the ids, the texts and ``seed``, not on partitioning or row order. Every
    row gets its own slot, even if it has null or empty values. Rows with the same id and text may
    swap slots between runs, and large groups of them are split across tasks.
    ``docs`` is read twice.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    numbered, num_rows = _assign_row_numbers(docs)
    permutation = FeistelPermutation(num_rows, seed)

    @arrow_udf("long")
    def permute(row_numbers: pa.Array) -> pa.Array:
        return pa.array(permutation.forward(row_numbers.to_numpy()))

    return (
        numbered.withColumn("slot", permute("row_number"))
        .withColumn("shard", (col("slot") % num_shards).cast("int"))
        .withColumn("slot", expr(f"slot div {num_shards:d}"))
    )


def write_shards(docs: DataFrame, path: str, num_shards: int, *, seed: int = 0) -> None:
    """Write a new Parquet dataset with one ``shard=N`` partition per shard.

    A large shard is written by multiple tasks. Reading its files in name order gives ascending slots.
    """
    sharded = assign_shards(docs, num_shards, seed=seed).repartitionByRange(
        "shard", "slot"
    )
    sharded.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def _assign_row_numbers(docs: DataFrame) -> tuple[DataFrame, int]:
    """Add a global ``row_number`` in hash order using per-range offsets. Also return the row count."""
    key_col, range_col, offset_col = (
        unique_column_name(docs, name) for name in ("key", "part", "offset")
    )
    num_ranges = min(_RANGES_PER_PARTITION * get_shuffle_partitions(docs), _MAX_RANGES)
    keyed = docs.withColumn(key_col, document_key())
    sort_keys = (xxhash64(key_col), col(key_col))
    bucketed = keyed.withColumn(
        range_col, hash_to_range_bucket(xxhash64(key_col), num_ranges)
    )
    counts = _count_rows_per_range(bucketed, range_col)
    if is_skewed(max(counts.values(), default=0), sum(counts.values()), num_ranges):
        bucketed = with_balanced_ranges(keyed, sort_keys, range_col, num_ranges)
        counts = _count_rows_per_range(bucketed, range_col)
    *starts, num_rows = lengths_to_offsets(list(counts.values())).tolist()
    offsets = create_local_df(
        docs.sparkSession, zip(counts, starts), f"{range_col} long, {offset_col} long"
    )
    local_row_number = row_number().over(
        Window.partitionBy(range_col).orderBy(*sort_keys)
    )
    numbered = bucketed.join(broadcast(offsets), range_col, "left")
    numbered = numbered.withColumn("row_number", col(offset_col) + local_row_number - 1)
    return numbered.drop(key_col, range_col, offset_col), num_rows


def _count_rows_per_range(df: DataFrame, range_col: str) -> dict[int, int]:
    return dict(sorted(df.groupBy(range_col).count().collect()))
