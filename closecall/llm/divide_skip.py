"""T-occurrence search over the inverted lists of one block of sets (Li, Lu and Lu, 2008).

A set matches a query if it occurs in enough of the inverted lists of the query's elements.
DivideSkip generates candidates by merging the short lists with a heap, then probes the long lists
by binary search for those candidates only.
"""

import math
from bisect import bisect_left
from collections.abc import Iterator, Mapping, Sequence
from fractions import Fraction
from heapq import heappop, heappush

import numpy as np

from closecall.llm.hashing import mix64
from closecall.llm.packed import Packed, lengths_to_offsets, find_runs

# The paper's cost of a probe relative to a merge step; it sets how many lists count as long.
_PROBE_COST = 0.0085

# Ascending set ids and a weight: the number of elements that share exactly this list.
InvertedList = tuple[list[int], int]


def merge_skip(
    lists: Sequence[InvertedList], threshold: int, candidates: Sequence[int]
) -> Iterator[tuple[int, int]]:
    """Yield ``(set id, count)`` for each candidate that occurs at least ``threshold`` times.

    ``candidates`` must be sorted ascending. Lists are popped until their total weight reaches the
    threshold. No set before the head of the last popped list can qualify, so they all skip to it.
    """
    heap: list[tuple[int, int]] = []
    popped, head = list(range(len(lists))), 0
    while (candidate_index := bisect_left(candidates, head)) < len(candidates):
        target = candidates[candidate_index]
        while heap and heap[0][0] < target:
            popped.append(heappop(heap)[1])
        for index in popped:
            postings = lists[index][0]
            if (position := bisect_left(postings, target)) < len(postings):
                heappush(heap, (postings[position], index))
        popped, count = [], 0
        while heap and (count < threshold or heap[0][0] == head):
            head, index = heappop(heap)
            popped.append(index)
            count += lists[index][1]
        if count < threshold:
            return
        if head == target:
            yield target, count
            head += 1


def divide_skip(
    lists: Sequence[InvertedList], required_counts: Mapping[int, int]
) -> Iterator[int]:
    """Yield the ids of sets that reach their required occurrence count, in ascending order.

    ``lists`` must be sorted longest first, and the keys of ``required_counts`` must be ascending.
    """
    threshold = min(required_counts.values())
    max_long_weight = min(
        threshold - 1, threshold / (_PROBE_COST * math.log2(len(lists[0][0])) + 1)
    )
    n_long = long_weight = 0
    while n_long < len(lists) and long_weight + lists[n_long][1] <= max_long_weight:
        long_weight += lists[n_long][1]
        n_long += 1
    long_lists = lists[:n_long][::-1]
    short_lists = lists[n_long:]
    for candidate, count in merge_skip(
        short_lists, threshold - long_weight, list(required_counts)
    ):
        slack = count + long_weight - required_counts[candidate]
        for postings, weight in long_lists:
            if slack < 0:
                break
            position = bisect_left(postings, candidate)
            if position == len(postings) or postings[position] != candidate:
                slack -= weight
        if slack >= 0:
            yield candidate


def build_inverted_lists(sets: Packed) -> list[list[InvertedList]]:
    """Return each set's inverted lists for elements shared with other sets, longest first.

    Identical lists are deduplicated into one entry, weighted by the number of elements.
    """
    order = np.argsort(sets.values, kind="stable")
    set_ids = sets.owners()[order]
    starts, lengths = find_runs(sets.values[order])
    signatures = np.add.reduceat(
        mix64(np.arange(len(sets), dtype=np.uint64))[set_ids], starts
    )
    shared_runs = np.flatnonzero(lengths > 1)
    _, first_indices, weights = np.unique(
        signatures[shared_runs], return_index=True, return_counts=True
    )
    distinct_runs = shared_runs[first_indices]
    weighted_runs = zip(
        lengths[distinct_runs].tolist(),
        starts[distinct_runs].tolist(),
        weights.tolist(),
    )
    lists_by_set: list[list[InvertedList]] = [[] for _ in range(len(sets))]
    for length, start, weight in sorted(weighted_runs, reverse=True):
        entry = (set_ids[start : start + length].tolist(), weight)
        for set_id in entry[0]:
            lists_by_set[set_id].append(entry)
    return lists_by_set


def merge_similar(
    sets: Packed,
    sizes: np.ndarray,
    labels: np.ndarray,
    first_query: int,
    threshold: Fraction,
) -> tuple[np.ndarray, np.ndarray]:
    """Merge the clusters of similar sets. Return the new labels and one match per set, or -1.

    Each set from ``first_query`` onward is queried against all earlier sets. Sets that already
    share its label are skipped, since linking them changes nothing, so near-duplicates cost one
    match each. ``sizes`` includes elements omitted from ``sets``.
    """
    labels = labels.copy()
    matches = np.full(len(sets), -1)
    lists_by_set = build_inverted_lists(sets)
    shared_counts = np.array(
        [sum(weight for _, weight in lists) for lists in lists_by_set]
    )
    numerator = threshold.numerator
    denominator = threshold.denominator
    for query in range(max(first_query, 1), len(sets)):
        min_overlap = -(
            -numerator * (sizes[:query] + sizes[query]) // (numerator + denominator)
        )
        candidates = np.flatnonzero(
            np.minimum(shared_counts[:query], shared_counts[query]) >= min_overlap
        )
        while len(candidates := candidates[labels[candidates] != labels[query]]):
            required_counts = dict(
                zip(candidates.tolist(), min_overlap[candidates].tolist())
            )
            if (
                match := next(divide_skip(lists_by_set[query], required_counts), None)
            ) is None:
                break
            min_label, max_label = sorted((labels[match], labels[query]))
            labels[labels == max_label] = min_label
            matches[query], matches[match] = match, query
            candidates = candidates[candidates > match]
    return labels, matches


def jaccard_distances(query: int, sets: Packed, sizes: np.ndarray) -> np.ndarray:
    """Return each set's Jaccard distance to set ``query``. ``sizes`` includes omitted elements."""
    in_query = np.isin(sets.values, sets.between(query, query + 1).values)
    overlaps = np.bincount(sets.owners()[in_query], minlength=len(sets))
    overlaps[query] = sizes[query]
    return 1 - overlaps / (sizes + sizes[query] - overlaps)


def count_overlaps(sets: Packed, left: slice, right: slice) -> np.ndarray:
    """Return the pairwise intersection sizes between the ``left`` and ``right`` sets.

    When all matches are required, skipping does not help on near-duplicates. All inverted lists are
    therefore counted as a product of 0/1 matrices, in slices that bound memory and keep sums exact.
    """
    order = np.argsort(sets.values)
    _, lengths = find_runs(sets.values[order])
    lists = Packed(sets.owners()[order], lengths_to_offsets(lengths)).take(
        np.flatnonzero(lengths > 1)
    )
    set_ids = range(len(sets))
    overlaps = np.zeros((len(set_ids[left]), len(set_ids[right])), np.int64)
    for _, chunk in lists.slices():
        incidence = np.zeros((len(sets), len(chunk)), np.float32)
        incidence[chunk.values, chunk.owners()] = 1
        overlaps += (incidence[left] @ incidence[right].T).astype(np.int64)
    return overlaps
