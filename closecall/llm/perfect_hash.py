"""A minimal perfect hash over byte strings, built with the hash-and-displace algorithm."""

from dataclasses import dataclass

import numpy as np

from closecall.llm.hashing import hash_spans, mix64
from closecall.llm.packed import Packed


@dataclass(frozen=True)
class PerfectHash:
    """Maps ``n`` keys to ``n`` slots without collisions, so a lookup takes a single probe.

    A key's hash selects a bucket. A positive ``displacement`` is the seed that hashes the bucket's
    keys to free slots. A negative one directly encodes the slot of a single-key bucket.
    """

    keys: Packed
    displacement: np.ndarray
    key_in_slot: np.ndarray

    @classmethod
    def build(cls, keys: Packed) -> "PerfectHash":
        """Build from distinct keys, placing the largest buckets first while most slots are free."""
        n_keys, hashes = len(keys), _hash_strings(keys)
        if len(np.unique(hashes)) < n_keys:
            raise ValueError("the keys must be distinct")
        buckets = (hashes % n_keys).astype(np.int64)
        bucket_size_by_key = np.bincount(buckets, minlength=n_keys)[buckets]
        displacement = np.zeros(n_keys, np.int64)
        key_in_slot = np.full(n_keys, -1)
        for bucket_size in range(bucket_size_by_key.max(), 1, -1):
            pending = np.flatnonzero(bucket_size_by_key == bucket_size)
            seed = 0
            while len(pending):
                seed += 1
                slots = _hash_to_slots(hashes[pending], np.uint64(seed), n_keys)
                has_collision = (key_in_slot[slots] >= 0) | (
                    np.bincount(slots)[slots] > 1
                )
                can_place = ~np.isin(buckets[pending], buckets[pending[has_collision]])
                key_in_slot[slots[can_place]] = pending[can_place]
                displacement[buckets[pending[can_place]]] = seed
                pending = pending[~can_place]
        singletons = np.flatnonzero(bucket_size_by_key == 1)
        free_slots = np.flatnonzero(key_in_slot < 0)
        key_in_slot[free_slots] = singletons
        displacement[buckets[singletons]] = -free_slots - 1
        return cls(keys, displacement, key_in_slot)

    def find(self, queries: Packed) -> np.ndarray:
        """Return each query's key index, or -1 if absent. Matches are verified byte by byte."""
        n_keys = len(self.keys)
        hashes = _hash_strings(queries)
        displacement = self.displacement[hashes % n_keys]
        slots = np.where(
            displacement < 0,
            -displacement - 1,
            _hash_to_slots(hashes, displacement.view(np.uint64), n_keys),
        )
        key_indices = self.key_in_slot[slots]
        key_indices[self.keys.lengths[key_indices] != queries.lengths] = -1
        candidates = np.flatnonzero(key_indices >= 0)
        query_keys = queries.take(candidates)
        stored_keys = self.keys.take(key_indices[candidates])
        key_indices[
            candidates[query_keys.sums(query_keys.values != stored_keys.values) > 0]
        ] = -1
        return key_indices


def _hash_strings(strings: Packed) -> np.ndarray:
    return hash_spans(strings.values, strings.offsets[:-1], strings.lengths)


def _hash_to_slots(hashes: np.ndarray, seeds: np.ndarray, n_slots: int) -> np.ndarray:
    return (mix64(hashes + seeds) % n_slots).astype(np.int64)
