"""Variable-length sequences packed into one NumPy array for vectorized batch processing."""

from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Slices of this size keep a batch's working arrays in the CPU cache.
SLICE_VALUES = 1 << 18
_SLICE_ROWS = 4096


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Return the start offset of each sequence, followed by the total length."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(np.asarray(lengths, np.int64), out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the start of each run of equal values."""
    is_start = np.ones(len(values), bool)
    is_start[1:] = values[1:] != values[:-1]
    return is_start


def find_runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    starts = np.flatnonzero(run_start_mask(values))
    return starts, np.diff(starts, append=len(values))


@dataclass(frozen=True)
class Packed:
    """A ragged array. Sequence ``i`` is ``values[offsets[i]:offsets[i + 1]]``; offsets start at 0."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_bytes(cls, texts: pa.Array | pa.ChunkedArray) -> "Packed":
        """Pack the bytes of an Arrow string or binary array, which must not contain nulls."""
        texts = texts.cast(pa.large_binary())
        if isinstance(texts, pa.ChunkedArray):
            texts = texts.combine_chunks()
        if len(texts) == 0:
            return cls(np.zeros(0, np.uint8), np.zeros(1, np.int64))
        _, offsets_buffer, data_buffer = texts.buffers()
        offsets = np.frombuffer(
            offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset
        )
        values = np.frombuffer(data_buffer or b"", np.uint8)
        return cls(values[offsets[0] : offsets[-1]], offsets - offsets[0])

    @classmethod
    def of_lists(cls, lists: pa.Array | pa.ChunkedArray) -> "Packed":
        """Pack a numeric Arrow list array, treating null lists as empty."""
        lengths = pc.list_value_length(lists).fill_null(0)
        values = pc.list_flatten(lists).to_numpy(zero_copy_only=False)
        return cls(values, lengths_to_offsets(lengths.to_numpy()))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, index: int) -> np.ndarray:
        return self.values[self.offsets[index] : self.offsets[index + 1]]

    @property
    def lengths(self) -> np.ndarray:
        """The length of each sequence."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the parent sequence index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self, counts: np.ndarray) -> np.ndarray:
        """Sum ``counts`` by sequence. It must hold one integer or boolean per value."""
        return np.diff(lengths_to_offsets(counts)[self.offsets])

    def spans(self, starts: np.ndarray, lengths: np.ndarray) -> "Packed":
        """Extract the given spans of ``values``, one sequence per span."""
        return Packed(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def take(self, indices: np.ndarray) -> "Packed":
        """Return the sequences at ``indices``."""
        starts = self.offsets[indices]
        return self.spans(starts, self.offsets[indices + 1] - starts)

    def between(self, start: int, stop: int) -> "Packed":
        """Return the sequences in ``[start, stop)`` without copying their values."""
        offsets = self.offsets[start : stop + 1]
        return Packed(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def where(self, mask: np.ndarray) -> "Packed":
        """Filter the values of each sequence by a boolean mask."""
        return Packed(self.values[mask], lengths_to_offsets(mask)[self.offsets])

    def distinct(self) -> "Packed":
        """Return each sequence sorted and deduplicated."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_first = run_start_mask(values)
        is_first[self.offsets[self.offsets < len(values)]] = True
        return Packed(values, self.offsets).where(is_first)

    def slices(self, max_values: int = SLICE_VALUES) -> Iterator[tuple[int, "Packed"]]:
        """Yield (first sequence index, slice) for consecutive slices of at most ``max_values``.

        A sequence longer than the limit gets its own slice.
        """
        start = 0
        while start < len(self):
            max_stop = (
                int(
                    np.searchsorted(
                        self.offsets, self.offsets[start] + max_values, "right"
                    )
                )
                - 1
            )
            stop = min(max(max_stop, start + 1), start + _SLICE_ROWS)
            yield start, self.between(start, stop)
            start = stop

    def to_binary(self) -> pa.Array:
        """Convert byte sequences to an Arrow binary array."""
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )

    def to_lists(self) -> pa.Array:
        """Convert numeric sequences to an Arrow list array."""
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )


def concatenate(parts: Sequence[Packed]) -> Packed:
    """Concatenate the sequences of one or more parts, preserving order."""
    lengths = np.concatenate([part.lengths for part in parts])
    return Packed(
        np.concatenate([part.values for part in parts]), lengths_to_offsets(lengths)
    )


def release_memory() -> None:
    """Release unused memory to the operating system.

    Python workers are reused across tasks, so their allocators would otherwise retain the peak
    memory used by any earlier stage.
    """
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_texts(
    texts: Column,
    func: Callable[[Packed], pa.Array],
    return_type: str,
    slice_size: int = SLICE_VALUES,
) -> Column:
    """Apply ``func`` to slices of a non-null binary column, producing one result per row."""

    def map_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        release_memory()
        for batch in batches:
            for _, batch_slice in Packed.of_bytes(batch).slices(slice_size):
                yield func(batch_slice)

    return arrow_udf(map_batches, return_type)(texts)
