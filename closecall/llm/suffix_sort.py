"""Blockwise suffix sorting with a difference cover (Kärkkäinen, 2007).

A sample of suffixes, those at a few residues modulo ``PERIOD``, is ranked first. The residues form
a difference cover: for any two positions, some common shift below ``PERIOD`` moves both into the
sample. Two suffixes can therefore be ordered by their first ``PERIOD`` bytes and one pair of ranks,
however long their common prefix is, so each bucket of suffixes can be sorted independently.
"""

from collections.abc import Iterator

import numpy as np

from closecall.llm.hashing import byte_windows
from closecall.llm.packed import run_start_mask, find_runs

# A minimum difference cover: its pairwise differences give every residue modulo the period.
PERIOD = 32
COVER = (0, 1, 2, 3, 7, 11, 19)

_BUCKET_SUFFIXES = 1 << 14
_SPLITTER_STRIDE = 16
_COVERED = np.isin((np.arange(PERIOD)[:, None] + np.arange(PERIOD)) % PERIOD, COVER)
# For each pair of residues, the smallest shift that moves both into the cover.
_SHIFT = (_COVERED[:, None, :] & _COVERED[None, :, :]).argmax(axis=2)


class SuffixSorter:
    """Sorts suffixes of ``text`` and finds those that share their first ``match_bytes`` bytes."""

    def __init__(self, text: np.ndarray, match_bytes: int):
        self._size = len(text)
        self._match_bytes = match_bytes
        self._heads = byte_windows(text, f"S{PERIOD}")
        self._words = byte_windows(text, ">u8")
        # Lexicographic names are ranks of fixed-length prefixes. Use the longest prefix that fits
        # inside a match, wherever the match's first sampled position falls.
        self._name_bytes = max(0, (match_bytes - PERIOD + 1) // PERIOD * PERIOD)
        self._ranks = self._names = np.zeros(len(text), np.int32)
        self._rank_sample()

    def sorted_buckets(
        self, suffixes: np.ndarray, bucket_size: int = _BUCKET_SUFFIXES
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of the given positions in order, in buckets of about ``bucket_size``."""
        leading_words = self._words[suffixes].astype(np.uint64)
        step = max(1, bucket_size // _SPLITTER_STRIDE)
        splitters = np.unique(np.sort(leading_words[::_SPLITTER_STRIDE])[step::step])
        bucket_ids = np.searchsorted(splitters, leading_words, "right")
        for bucket_id in range(len(splitters) + 1):
            bucket_suffixes = suffixes[bucket_ids == bucket_id]
            prefixes = self._heads[bucket_suffixes]
            order = np.argsort(prefixes)
            yield self._break_ties(bucket_suffixes[order], prefixes[order])

    def repeated(self, suffixes: np.ndarray) -> np.ndarray:
        """Return a mask of the suffixes that match another. Each needs at least ``match_bytes`` bytes."""
        is_repeated = np.zeros(self._size, bool)
        prev_suffix = suffixes[:0]
        for bucket in self.sorted_buckets(suffixes):
            sorted_suffixes = np.concatenate([prev_suffix, bucket])
            for matches in self._matching(sorted_suffixes[:-1], sorted_suffixes[1:]):
                is_repeated[matches] = True
            prev_suffix = sorted_suffixes[-1:]
        return is_repeated[suffixes]

    def _rank_sample(self) -> None:
        """Rank the sampled suffixes by prefix doubling and record their lexicographic names."""
        tied = np.flatnonzero(np.resize(_COVERED[0], self._size))
        keys, depth = self._heads[tied], PERIOD
        while len(tied):
            order = np.argsort(keys)
            tied, keys = tied[order], keys[order]
            self._ranks[tied] += np.repeat(*find_runs(keys)) - np.repeat(
                *find_runs(self._ranks[tied])
            )
            if depth == self._name_bytes:
                self._names = self._ranks.copy()
            tied = tied[_tied_key_mask(keys)]
            step = (
                min(depth, self._name_bytes - depth)
                if depth < self._name_bytes
                else depth
            )
            keys = (self._rank(tied) << 32) + self._rank(tied + step)
            depth += step

    def _rank(self, positions: np.ndarray) -> np.ndarray:
        """Look up sample ranks. Ranks past the end are negative, so shorter suffixes sort first."""
        ranks = self._ranks.take(positions, mode="clip")
        return np.where(positions < self._size, ranks, self._size - 1 - positions)

    def _break_ties(self, suffixes: np.ndarray, prefixes: np.ndarray) -> np.ndarray:
        """Quicksort all runs of equal prefixes at once, comparing by difference-cover ranks."""
        tied_idx = np.flatnonzero(_tied_key_mask(prefixes))
        groups = prefixes[tied_idx]
        while len(tied_idx):
            starts, sizes = find_runs(groups)
            tied_suffixes = suffixes[tied_idx]
            pivots = np.repeat(tied_suffixes[starts + sizes // 2], sizes)
            shift = _SHIFT[tied_suffixes % PERIOD, pivots % PERIOD]
            comparison = np.sign(
                self._rank(tied_suffixes + shift) - self._rank(pivots + shift)
            )
            groups = 3 * np.repeat(starts, sizes) + comparison
            order = np.argsort(groups, kind="stable")
            suffixes[tied_idx], groups = tied_suffixes[order], groups[order]
            still_tied = _tied_key_mask(groups)
            tied_idx = tied_idx[still_tied]
            groups = groups[still_tied]
        return suffixes

    def _matching(
        self, left: np.ndarray, right: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the matching pairs, comparing the middle by lexicographic name and both ends bytewise."""
        byte_ranges = [(0, self._match_bytes)]
        if self._name_bytes:
            shift = _SHIFT[left % PERIOD, right % PERIOD]
            is_equal = self._names[left + shift] == self._names[right + shift]
            left, right = left[is_equal], right[is_equal]
            byte_ranges = [(0, PERIOD), (self._name_bytes, self._match_bytes)]
        for start, end in byte_ranges:
            for offset in range(start, end, 8):
                excess_bits = 8 * max(0, offset + 8 - end)
                is_equal = (
                    self._words[left + offset] ^ self._words[right + offset]
                ) >> excess_bits == 0
                left, right = left[is_equal], right[is_equal]
        return left, right


def _tied_key_mask(sorted_keys: np.ndarray) -> np.ndarray:
    """Return a mask of the sorted keys that equal an adjacent key."""
    is_run_start = np.append(run_start_mask(sorted_keys), True)
    return ~(is_run_start[:-1] & is_run_start[1:])
