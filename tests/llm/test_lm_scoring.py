import math
import random
import zlib
from collections import Counter, defaultdict
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from closecall.frames import create_local_df
from closecall.llm import queries, queries_sql
from closecall.llm.context_tree import compute_code_lengths, grams, log_kt
from closecall.llm.lm_scoring import fit_text_model, score_texts
from closecall.llm.packed import Packed
from closecall.storage.scratch import materialize
from tests.compare import assert_same_rows, run_query
from tests.llm.brute_force import lower_ascii, split_words
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    make_prose,
    get_sample_folder,
)


class ReferenceContextTree:
    """Textbook context tree weighting: code bit by bit and predict from a ratio of root probabilities."""

    def __init__(self, texts, depth: int):
        self.depth = depth
        self.counts = defaultdict(lambda: [0, 0])
        self.estimate = defaultdict(float)
        self.weighted = defaultdict(float)
        self.children = defaultdict(float)
        event_counts = Counter(event for text in texts for event in self.events(text))
        for (context, symbol), count in event_counts.items():
            for prefix, bit in self.decisions(symbol):
                for length in range(depth + 1):
                    self.observe((prefix, context[:length]), bit, count)
        for node in sorted(self.counts, key=lambda node: -len(node[1])):
            self.weighted[node] = self.mixed(
                node, self.estimate[node], self.children[node]
            )
            if node[1]:
                self.children[node[0], node[1][:-1]] += self.weighted[node]
        self.log_probability = cache(self.log_probability)

    def events(self, text):
        data = b"A" * self.depth + lower_ascii(text).encode() + b"A"
        return [
            (data[pos - self.depth : pos][::-1], data[pos])
            for pos in range(self.depth, len(data))
        ]

    @staticmethod
    def decisions(symbol: int):
        bits = f"{symbol:08b}"
        return [(bits[:pos], int(bits[pos])) for pos in range(8)]

    def observe(self, node, bit: int, count: int) -> None:
        bit_counts = self.counts[node]
        increments = np.arange(count)
        self.estimate[node] += np.log(
            (bit_counts[bit] + increments + 0.5) / (sum(bit_counts) + increments + 1)
        ).sum()
        bit_counts[bit] += count

    def mixed(self, node, estimate: float, children_log_prob: float) -> float:
        is_leaf = len(node[1]) == self.depth
        return (
            estimate
            if is_leaf
            else np.logaddexp(estimate, children_log_prob) - math.log(2)
        )

    def log_probability(self, context: bytes, symbol: int) -> float:
        total = 0.0
        for prefix, bit in self.decisions(symbol):
            delta = 0.0
            for length in range(self.depth, -1, -1):
                node = (prefix, context[:length])
                bit_counts = self.counts[node]
                estimate = self.estimate[node] + math.log(
                    (bit_counts[bit] + 0.5) / (sum(bit_counts) + 1)
                )
                updated_log_prob = self.mixed(
                    node, estimate, self.children[node] + delta
                )
                delta = updated_log_prob - self.weighted[node]
            total += delta
        return total

    def score(self, text) -> float:
        return sum(
            self.log_probability(*event) for event in self.events(text)
        ) / math.log(10)


def tokenize(text) -> list[str]:
    return [*split_words(lower_ascii(text)), ""]


def assert_matches_brute_force(scored_df, rows, train_texts, depth):
    tree = ReferenceContextTree(train_texts, depth)
    counts = Counter(token for text in train_texts for token in tokenize(text))
    smoothed_total = counts.total() + len(counts) + 1

    def build_expected_row(doc_id, text) -> tuple:
        token_counts = [counts[token] for token in tokenize(text)]
        base_score = sum(
            math.log10((count + 1) / smoothed_total) for count in token_counts
        )
        sizes = (
            len((text or "").encode()),
            len(token_counts),
            sum(map(bool, token_counts)),
            counts.total(),
        )
        return str(doc_id), *sizes, base_score, tree.score(text)

    fields = ("n_bytes", "n_tokens", "n_known", "train_tokens", "base_score", "score")
    actual = sorted(
        (str(row.doc_id), *(row[name] for name in fields))
        for row in scored_df.collect()
    )
    expected = sorted(build_expected_row(*row[:2]) for row in rows)
    assert [row[:5] for row in actual] == [row[:5] for row in expected]
    assert [row[5] for row in actual] == pytest.approx(
        [row[5] for row in expected], rel=1e-11
    )
    assert [row[6] for row in actual] == pytest.approx(
        [row[6] for row in expected], rel=1e-6
    )


def test_kt_estimate_equals_product_of_sequential_probabilities():
    expected = [1, 1 / 2, 1 / 2 * 3 / 4, 1 / 2 * 3 / 4 * 1 / 6]
    actual = np.exp(log_kt(np.array([0, 1, 0, 2]), np.array([0, 0, 2, 1])))
    assert actual == pytest.approx(expected)


def test_ngrams_do_not_cross_document_boundaries():
    ngrams = grams(Packed.of_bytes(pa.array(["Hi", "", "x"])), depth=2)
    decoded = [
        [int(ngram).to_bytes(3, "little") for ngram in ngrams[row]] for row in range(3)
    ]
    assert decoded == [[b"AAh", b"Ahi", b"hiA"], [b"AAA"], [b"AAx", b"AxA"]]


@pytest.mark.parametrize("depth", [1, 2, 6])
def test_scores_match_reference_model_at_each_depth(spark, depth):
    rows = [(n, make_prose(n, 30, "aa" if n % 3 else "cc")) for n in range(12)]
    model = fit_text_model(make_documents_df(spark, rows[:8]), depth)
    scored_df = score_texts(make_documents_df(spark, rows), model)
    assert_matches_brute_force(scored_df, rows, [text for _, text in rows[:8]], depth)


def test_handles_edge_case_rows_with_small_chunks_and_shared_buckets(spark, odd_docs):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    docs_df = session.read.parquet(*materialize(odd_docs.coalesce(1)).inputFiles())
    model = fit_text_model(docs_df.filter("source = 'web'"), chunk_bytes=2_000)
    scored_df = score_texts(docs_df, model, chunk_bytes=2_000, max_buckets=5)
    assert_matches_brute_force(
        scored_df,
        EDGE_CASE_ROWS,
        [row[1] for row in EDGE_CASE_ROWS if row[3] == "web"],
        5,
    )


def test_next_byte_probabilities_sum_to_one(spark):
    model = fit_text_model(
        make_documents_df(spark, [(n, make_prose(n)) for n in range(20)]), depth=3
    )
    contexts = [
        int.from_bytes(context, "little") for context in (b" ka", b"?ka", b"\0\1\2")
    ]
    terms = [(symbol << 24 | context,) for context in contexts for symbol in range(256)]
    terms_df = create_local_df(spark, terms, "term long")
    code_lengths_df = compute_code_lengths(
        model.gram_counts, terms_df, 3, materialize
    ).join(terms_df, "term")
    totals_df = code_lengths_df.groupBy(col("term") % 2**24).agg(
        F.sum(F.pow(lit(0.5), "value"))
    )
    assert [row[1] for row in totals_df.collect()] == pytest.approx([1, 1, 1], rel=1e-6)


def test_untrained_model_scores_eight_bits_per_byte(spark, no_docs):
    model = fit_text_model(no_docs)
    rows = score_texts(
        make_documents_df(spark, [(1, "Any text"), (2, None)]), model
    ).collect()
    assert {(row.bits_per_byte, row.n_known, row.base_score) for row in rows} == {
        (8.0, 0, 0.0)
    }
    assert score_texts(no_docs, model).collect() == []


def test_rejects_depth_exceeding_ngram_capacity(no_docs):
    with pytest.raises(ValueError, match="depth"):
        fit_text_model(no_docs, 7)


def test_query_excludes_held_out_documents_from_training(spark, tmp_path):
    def is_held_out(doc_id: int) -> bool:
        return zlib.crc32(str(doc_id).encode()) % 7 == 2

    held_out_ids = list(filter(is_held_out, range(60)))
    texts = {doc_id: make_prose(doc_id) for doc_id in range(60)}
    fluent_text = texts[held_out_ids[0]]
    texts[held_out_ids[1]] = "".join(
        random.Random(0).sample(fluent_text, len(fluent_text))
    )
    make_documents_df(spark, texts.items()).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    scored_df = queries.lm_scores(spark, str(tmp_path))
    train_texts = [text for doc_id, text in texts.items() if doc_id not in held_out_ids]
    assert_matches_brute_force(scored_df, texts.items(), train_texts, 5)
    bits_per_byte = {
        row.doc_id: row.bits_per_byte for row in scored_df.filter("held_out").collect()
    }
    assert (
        sorted(bits_per_byte) == held_out_ids
        and bits_per_byte[held_out_ids[0]] < 2.5 < 6 < bits_per_byte[held_out_ids[1]]
    )


def test_query_baseline_matches_reference_sql(spark, sample_texts):
    held_out = [zlib.crc32(str(doc_id).encode()) % 7 == 2 for doc_id in sample_texts]
    folds = pa.table({"doc_id": list(sample_texts), "held_out": held_out})
    expected = run_query(
        get_sample_folder(), queries_sql.WORD_MODEL_SCORES_SQL, folds=folds
    )
    scored_df = queries.lm_scores(spark, get_sample_folder())
    assert_same_rows(scored_df.select(expected.column_names), expected)
