"""Brute-force reference implementations of the exact corpus operators."""

import re
import string
from collections import Counter
from collections.abc import Sequence
from fractions import Fraction
from itertools import combinations, groupby

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def lower_ascii(text: str | None) -> str:
    return (text or "").translate(_LOWER)


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def shingle_set(text: str | None, width: int) -> set[tuple[str, ...]]:
    words = split_words(lower_ascii(text))
    starts = range(max(len(words) - width + 1, 1) if words else 0)
    return {tuple(words[start : start + width]) for start in starts}


def find_connected_components(num_nodes: int, edges) -> list[int]:
    """Label each zero-indexed node with the smallest node id in its connected component."""
    labels = list(range(num_nodes))
    for a, b in edges:
        low, high = sorted((labels[a], labels[b]))
        labels = (
            [low if label == high else label for label in labels]
            if low < high
            else labels
        )
    return labels


def find_similar_pairs(
    sets: Sequence[set], threshold: Fraction
) -> list[tuple[int, int]]:
    def is_similar(a: set, b: set) -> bool:
        overlap = len(a & b)
        return overlap > 0 and overlap >= threshold * (len(a) + len(b) - overlap)

    return [
        (a, b)
        for a, b in combinations(range(len(sets)), 2)
        if is_similar(sets[a], sets[b])
    ]


def find_similar_components(sets: Sequence[set], threshold: Fraction) -> list[int]:
    return find_connected_components(len(sets), find_similar_pairs(sets, threshold))


def remove_duplicate_spans(
    texts: Sequence[bytes], window: int
) -> list[tuple[tuple, bytes]]:
    """Return the removed duplicate spans and the remaining bytes for each text."""
    counts = Counter(
        text[i : i + window] for text in texts for i in range(len(text) - window + 1)
    )
    results = []
    for text in texts:
        removal_mask = [False] * len(text)
        for i in range(len(text) - window + 1):
            if counts[text[i : i + window]] > 1:
                removal_mask[i : i + window] = [True] * window
        runs = groupby(range(len(text)), removal_mask.__getitem__)
        removed_runs = [list(run) for is_removed, run in runs if is_removed]
        remaining = bytes(
            byte for byte, is_removed in zip(text, removal_mask) if not is_removed
        )
        results.append(
            (tuple((run[0], run[-1] + 1) for run in removed_runs), remaining)
        )
    return results


def remove_duplicate_lines(
    texts: Sequence[str | None], min_lines: int
) -> list[str | None]:
    """Remove line sequences that repeat an earlier one. ``texts`` must be in corpus order."""
    seen, results = set(), []
    for text in texts:
        lines = (text or "").split("\n")
        nonblank_indices = [
            index for index, line in enumerate(lines) if line.strip(" \t\r")
        ]
        removed = set()
        for length in (min_lines, min_lines + 1):
            for i in range(len(nonblank_indices) - length + 1):
                indices = nonblank_indices[i : i + length]
                run = tuple(lines[index].strip(" \t\r") for index in indices)
                if run in seen:
                    removed.update(range(indices[0], indices[-1] + 1))
                seen.add(run)
        results.append(
            text and "\n".join(line for i, line in enumerate(lines) if i not in removed)
        )
    return results


def paragraph_set(text: str | None) -> set[str]:
    return set((text or "").split("\n")) - {""}


def paragraph_jaccard(old: str | None, new: str | None) -> float:
    union = paragraph_set(old) | paragraph_set(new)
    return len(paragraph_set(old) & paragraph_set(new)) / len(union) if union else 1.0
