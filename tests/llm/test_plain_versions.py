"""Test queries end to end against scalar Python references that process one row, split or source at a time."""

import hashlib
import math
import struct
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
import xxhash

from closecall.llm import queries
from closecall.llm.boosted_trees import BoostingParams, fit_trees
from closecall.llm.packed import Packed
from closecall.llm.text_statistics import (
    build_statistics_matrix,
    compute_text_statistics,
)
from closecall.sources.tables import read_table
from tests.llm.brute_force import lower_ascii, split_words
from tests.llm.corpora import get_sample_folder

SPARK_SEED = 42


def split_mix(value: int) -> int:
    value = (value + 0x9E3779B97F4A7C15) % 2**64
    value = (value ^ value >> 30) * 0xBF58476D1CE4E5B9 % 2**64
    value = (value ^ value >> 27) * 0x94D049BB133111EB % 2**64
    return value ^ value >> 31


def feistel_position(index: int, size: int) -> int:
    radix = next(2**bits for bits in range(1, 33) if 4**bits >= size)
    while True:
        left, right = divmod(index, radix)
        for round_index in range(8):
            left, right = (
                right,
                left ^ split_mix(right ^ split_mix(split_mix(0) + round_index)) % radix,
            )
        if (index := right * radix + left) < size:
            return index


def row_hash(doc_id: int, text: str) -> int:
    """Reproduce Spark's ``xxhash64(doc_id, xxhash64(text))``."""
    seed = xxhash.xxh64_intdigest(struct.pack("<q", doc_id), SPARK_SEED)
    text_hash = struct.pack("<Q", xxhash.xxh64_intdigest(text.encode(), SPARK_SEED))
    return int.from_bytes(xxhash.xxh64_digest(text_hash, seed), signed=True)


def test_sharding_matches_feistel_permutation_of_hash_ranks(spark, sample_texts):
    ranked_ids = sorted(
        sample_texts, key=lambda doc_id: row_hash(doc_id, sample_texts[doc_id])
    )
    rows = queries.sharding(spark, get_sample_folder()).collect()
    assert {row.doc_id: (row.slot, row.shard) for row in rows} == {
        doc_id: divmod(feistel_position(rank, len(ranked_ids)), queries.SHARDS)
        for rank, doc_id in enumerate(ranked_ids)
    }


def test_exact_dedup_matches_dict_grouping(spark, sample_texts):
    ids_by_text = defaultdict(list)
    for doc_id, text in sample_texts.items():
        ids_by_text[lower_ascii(text).encode()].append(doc_id)
    assert Counter(
        queries.exact_dedup(spark, get_sample_folder()).collect()
    ) == Counter(
        (
            doc_id,
            max(ids),
            len(ids),
            doc_id == max(ids),
            hashlib.sha256(text).hexdigest(),
        )
        for text, ids in ids_by_text.items()
        for doc_id in ids
    )


def solve_by_bisection(increasing_fn, target: float, low: float, high: float) -> float:
    for _ in range(100):
        middle = (low + high) / 2
        low, high = (middle, high) if increasing_fn(middle) < target else (low, middle)
    return high


def test_mixing_targets_and_rates_match_bisection(spark):
    sizes = defaultdict(dict)
    for doc in pq.read_table(f"{get_sample_folder()}/documents.parquet").to_pylist():
        sizes[doc["source"]][doc["doc_id"]] = len(split_words(doc["text"]))
    totals = {source: sum(sizes[source].values()) for source in sorted(sizes)}
    weights = {source: (3, 1, 2)[i % 3] for i, source in enumerate(totals)}

    def compute_targets(scale: float) -> dict[str, float]:
        return {
            name: min(scale * weights[name], 2 * total)
            for name, total in totals.items()
        }

    def compute_rate(multiplier: float, size: int) -> float:
        return math.exp(min(multiplier * size, math.log(2))) if size else 0.0

    budget = 1.5 * sum(totals.values())
    targets = compute_targets(
        solve_by_bisection(
            lambda scale: sum(compute_targets(scale).values()), budget, 0, budget
        )
    )
    rows_by_id = {
        row.doc_id: row
        for row in queries.source_mixing(spark, get_sample_folder()).collect()
    }
    for source, doc_sizes in sizes.items():
        multiplier = solve_by_bisection(
            lambda m: sum(n * compute_rate(m, n) for n in doc_sizes.values()),
            targets[source],
            -9,
            9,
        )
        for doc_id, size in doc_sizes.items():
            row = rows_by_id[doc_id]
            assert (row["size"], row.source_size) == (size, totals[source])
            assert row.target == pytest.approx(targets[source])
            assert row.rate == pytest.approx(compute_rate(multiplier, size), abs=1e-3)
            assert row.taken in (
                size * math.floor(row.rate),
                size * math.ceil(row.rate),
            )


def test_text_statistics_match_reference_counts(sample_texts):
    stats = compute_text_statistics(Packed.of_bytes(pa.array(sample_texts.values())))
    for i, text in enumerate(sample_texts.values()):
        data, words = text.encode(), split_words(lower_ascii(text))
        lines = [line for line in data.splitlines() if line]
        byte_probs = [count / len(data) for count in Counter(data).values()]
        expected = {
            "bytes": len(data),
            "words": len(words),
            "lines": len(lines),
            "digit_share": sum(byte in b"0123456789" for byte in data) / len(data),
            "byte_entropy": -sum(prob * math.log2(prob) for prob in byte_probs),
            "mean_word_bytes": len("".join(words).encode()) / len(words),
            "distinct_word_share": len(set(words)) / len(words),
            "echoed_word_share": sum(a == b for a, b in zip(words, words[1:]))
            / len(words),
            "short_line_share": sum(len(line) < 30 for line in lines) / len(lines),
            "closed_line_share": sum(line[-1] in b'.!?"' for line in lines)
            / len(lines),
            "distinct_line_share": len(set(lines)) / len(lines),
        }
        assert {name: stats[name][i] for name in expected} == pytest.approx(expected)


def compute_tree_newton_steps(
    features: np.ndarray, gradient: np.ndarray, weight: np.ndarray, depth: int
) -> np.ndarray:
    """Return each row's Newton step from a tree built by exhaustive split search at every node."""

    def score_node(mask: np.ndarray) -> float:
        return gradient[mask].sum() ** 2 / (weight[mask].sum() + 1)

    steps = np.full(len(features), -gradient.sum() / (weight.sum() + 1))
    full_mask = np.ones(len(features), bool)
    splits = (
        [column > value for column in features.T for value in set(column)]
        if depth
        else []
    )
    valid_splits = [right for right in splits if min(right.sum(), (~right).sum()) >= 3]
    best_split = max(
        [full_mask, *valid_splits],
        key=lambda right: score_node(right) + score_node(~right),
    )
    for mask in () if best_split.all() else (best_split, ~best_split):
        steps[mask] = compute_tree_newton_steps(
            features[mask], gradient[mask], weight[mask], depth - 1
        )
    return steps


def test_histogram_splits_match_exhaustive_search():
    rng = np.random.default_rng(0)
    features = rng.integers(12, size=(500, 4)).astype(np.float32)
    labels = (
        features[:, 0] * features[:, 1] + 3 * features[:, 2] + rng.normal(0, 20, 500)
        > 45
    ).astype(int)
    model = fit_trees(
        features, labels, BoostingParams(trees=6, depth=2, feature_share=1.0)
    )
    margins = np.full(
        len(features), math.log((labels.sum() + 0.5) / (500.5 - labels.sum()))
    )
    for _ in range(6):
        probs = 1 / (1 + np.exp(-margins))
        margins += 0.1 * compute_tree_newton_steps(
            features, probs - labels, probs * (1 - probs), 2
        )
    assert model.probabilities(features) == pytest.approx(1 / (1 + np.exp(-margins)))


def test_quality_scores_match_reference_tree_traversal(spark, sample_texts):
    folder = get_sample_folder()
    model = queries.train_quality_model(
        spark, read_table(spark, folder, "documents"), folder
    )
    assert len(model.leaves) > 0
    for row in queries.quality_scores(spark, folder).collect():
        (values,) = build_statistics_matrix(
            Packed.of_bytes(pa.array([sample_texts[row.doc_id]]))
        )
        margin = model.base
        for features, thresholds, leaves in zip(
            model.features, model.thresholds, model.leaves
        ):
            node = 0
            while node < len(features):
                node = 2 * node + (
                    2 if values[features[node]] > thresholds[node] else 1
                )
            margin += leaves[node - len(features)]
        assert row.score == pytest.approx(1 / (1 + math.exp(-margin)))
        assert row.predicted == (row.score >= queries.QUALITY_THRESHOLD)
