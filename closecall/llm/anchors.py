"""Split texts into chunks so that identical byte windows fall in chunks with the same anchor.

A window's anchor is its minimizer (the smallest hash of its n-grams), so it depends only on the
window's bytes. Adjacent windows usually share an anchor and are grouped into one chunk, which
overlaps its neighbours.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from closecall.llm.hashing import hash_grams
from closecall.llm.packed import Packed, concat_ranges, run_start_mask

_SEGMENT_BYTES = 1 << 16
_MAX_PIECE_WINDOWS = 1024


class TextChunks(NamedTuple):
    """Parallel arrays of each chunk's text index (``owner``), byte offset, length and anchor.

    ``recurs`` flags chunks that may contain internal repeats.
    """

    owner: np.ndarray
    start: np.ndarray
    length: np.ndarray
    anchor: np.ndarray
    recurs: np.ndarray


def split_into_chunks(
    texts: Packed, window_size: int, ngram_size: int
) -> Iterator[TextChunks]:
    """Yield chunks that cover each window exactly once. Identical texts are split identically."""
    for first_text_index, batch in texts.slices(_SEGMENT_BYTES):
        for start in range(0, len(batch.values) - window_size + 1, _SEGMENT_BYTES):
            segment = batch.values[start : start + _SEGMENT_BYTES + window_size - 1]
            chunks = _chunk_segment(
                segment, batch.offsets - start, window_size, ngram_size
            )
            yield chunks._replace(owner=chunks.owner + first_text_index)


def _chunk_segment(
    data: np.ndarray, offsets: np.ndarray, window_size: int, ngram_size: int
) -> TextChunks:
    hashes = hash_grams(data, ngram_size).view(np.int64)
    anchors = _sliding_minimum(hashes, window_size - ngram_size + 1)
    is_run_start = run_start_mask(anchors)
    boundaries = np.concatenate([offsets, offsets - window_size + 1])
    is_run_start[boundaries[(boundaries >= 0) & (boundaries < len(anchors))]] = True
    run_starts = np.flatnonzero(is_run_start)
    run_lengths = np.diff(run_starts, append=len(anchors))

    # If the anchor is unchanged after its n-gram leaves the window, that hash must occur again.
    repeat_positions = np.flatnonzero(
        (hashes[: len(anchors) - 1] == anchors[:-1]) & ~is_run_start[1:]
    )
    has_repeat = np.zeros(len(run_starts), bool)
    has_repeat[np.searchsorted(run_starts, repeat_positions, "right") - 1] = True

    text_indices = np.searchsorted(offsets, run_starts, "right") - 1
    in_one_text = run_starts + window_size <= offsets[text_indices + 1]
    chunk_counts = np.where(in_one_text, -(-run_lengths // _MAX_PIECE_WINDOWS), 0)
    run_ids = np.repeat(np.arange(len(run_starts)), chunk_counts)
    offsets_in_run = concat_ranges(0, chunk_counts) * _MAX_PIECE_WINDOWS
    window_counts = np.minimum(
        run_lengths[run_ids] - offsets_in_run, _MAX_PIECE_WINDOWS
    )
    return TextChunks(
        owner=text_indices[run_ids],
        start=(
            run_starts[run_ids] + offsets_in_run - offsets[text_indices[run_ids]]
        ).astype(np.int32),
        length=(window_counts + window_size - 1).astype(np.int32),
        anchor=anchors[run_starts[run_ids]],
        recurs=has_repeat[run_ids],
    )


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values
