import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from closecall.llm import queries
from closecall.llm.anchors import split_into_chunks
from closecall.llm.packed import Packed
from closecall.llm.suffix_dedup import _find_spans_by_bucket, remove_repeated_passages
from closecall.llm.suffix_sort import COVER, PERIOD, SuffixSorter
from tests.llm.brute_force import remove_duplicate_spans
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents_df,
    make_prose,
    get_sample_folder,
)

repetitive_bytes = st.lists(
    st.sampled_from(
        [b"\x00", b"a", b"\xff", b"ab" * 20, b"\x00" * 45, bytes(range(70))]
    ),
    min_size=1,
    max_size=25,
).map(b"".join)


def get_dedup_result(row) -> tuple[tuple, bytes]:
    return tuple(map(tuple, row.removed_spans)), row.kept


def assert_matches_brute_force(spark, texts, min_bytes, **kwargs):
    deduped_df = remove_repeated_passages(
        make_documents_df(spark, enumerate(texts)), min_bytes, **kwargs
    )
    actual = [get_dedup_result(row) for row in deduped_df.orderBy("doc_id").collect()]
    assert actual == remove_duplicate_spans(
        [text.encode() for text in texts], min_bytes
    )


def test_difference_cover_generates_every_residue():
    assert {(a - b) % PERIOD for a in COVER for b in COVER} == set(range(PERIOD))


@settings(max_examples=150, deadline=None, database=None, derandomize=True)
@given(repetitive_bytes, st.sampled_from([1, 7, 62, 63, 130, 200]))
def test_sorter_builds_suffix_array_and_detects_repeated_windows(text, window):
    sorter = SuffixSorter(np.frombuffer(text, np.uint8), window)
    suffix_array = np.concatenate(
        list(sorter.sorted_buckets(np.arange(len(text)), bucket_size=50))
    )
    assert suffix_array.tolist() == sorted(range(len(text)), key=lambda pos: text[pos:])
    windows = [text[pos : pos + window] for pos in range(len(text) - window + 1)]
    window_counts = Counter(windows)
    assert sorter.repeated(np.arange(len(windows))).tolist() == [
        window_counts[w] > 1 for w in windows
    ]


def test_each_window_maps_to_one_chunk_with_content_defined_anchor():
    texts = [
        make_prose(1, 300),
        "",
        "short",
        make_prose(1, 15_000),
        "ab" * 2_000,
        make_prose(1, 100),
    ]
    anchors, window_counts = {}, Counter()
    for chunks in split_into_chunks(Packed.of_bytes(pa.array(texts)), 40, 12):
        for doc_index, start, length, anchor, _ in zip(*chunks):
            for pos in range(start, start + length - 39):
                window_counts[doc_index, pos] += 1
                assert (
                    anchors.setdefault(texts[doc_index][pos : pos + 40], anchor)
                    == anchor
                )
    expected = [
        (doc_index, pos)
        for doc_index, text in enumerate(texts)
        for pos in range(len(text) - 39)
    ]
    assert window_counts == Counter(expected)


def test_removes_all_copies_of_200_byte_repeats_but_keeps_199_byte_repeats(spark):
    passage, short_passage, split_passage = (make_prose(seed, 80) for seed in (1, 2, 3))
    texts = [
        f"<{passage[:200]}>",
        f"[[{passage[:200]}]]",
        f"<{short_passage[:199]}>",
        f"[{short_passage[:199]}]",
        split_passage[:150],
        split_passage[150:300],
        split_passage[:300],
    ]
    rows = (
        remove_repeated_passages(make_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [get_dedup_result(row) for row in rows[:2]] == [
        (((1, 201),), b"<>"),
        (((2, 202),), b"[[]]"),
    ]
    assert [get_dedup_result(row) for row in rows[2:]] == [
        ((), text.encode()) for text in texts[2:]
    ]


@pytest.mark.parametrize(
    ("min_bytes", "bucket_bytes"), [(1, 50), (12, 1 << 18), (12, 30)]
)
def test_random_texts_match_brute_force(spark, min_bytes, bucket_bytes):
    rng = random.Random(bucket_bytes)
    texts = [
        "".join(rng.choices("abé", [6, 3, 1], k=rng.randrange(120))) for _ in range(40)
    ]
    assert_matches_brute_force(
        spark, [*texts, "z"], min_bytes, bucket_bytes=bucket_bytes
    )


def test_oversized_buckets_are_split_without_losing_matches(spark):
    shared_passage = make_prose(0, 70)
    shared_line = make_prose(1, 20)
    texts = [
        make_prose(i % 50 + 2, 20) + shared_passage + make_prose(i + 100, 30)
        for i in range(60)
    ]
    texts += [
        make_prose(i % 25 + 200, 15) + shared_line + make_prose(i % 20 + 300, 15)
        for i in range(110)
    ]
    texts += (
        [shared_passage] * 30
        + ["na " * count for count in (66, 67, 68, 900)]
        + ["z" * 201]
    )
    assert_matches_brute_force(spark, texts, 200, bucket_bytes=1_000)


def test_handles_edge_case_rows(odd_docs):
    rows = remove_repeated_passages(odd_docs).collect()
    assert_columns_preserved(rows)
    expected = remove_duplicate_spans(
        [(row[1] or "").encode() for row in EDGE_CASE_ROWS], 200
    )
    assert Counter((row.doc_id, get_dedup_result(row)) for row in rows) == Counter(
        (row[0], result) for row, result in zip(EDGE_CASE_ROWS, expected)
    )


def test_empty_input_returns_no_rows(no_docs):
    assert remove_repeated_passages(no_docs).collect() == []


def test_query_matches_brute_force(spark, sample_texts):
    texts = [text.encode() for text in sample_texts.values()]
    expected = [
        (
            doc_id,
            len(text),
            len(text) - len(deduped),
            len(spans),
            hashlib.sha256(deduped).hexdigest(),
        )
        for doc_id, text, (spans, deduped) in zip(
            sample_texts, texts, remove_duplicate_spans(texts, 200)
        )
    ]
    assert (
        sorted(queries.suffix_dedup(spark, get_sample_folder()).collect()) == expected
    )


def test_distributes_buckets_evenly_across_partitions(spark):
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    duplicate_chunks_df = spark.range(10 * num_partitions).selectExpr(
        "id AS key",
        "0 AS start",
        "id DIV 2 AS anchor",
        "binary(md5(string(id DIV 2))) AS bytes",
    )
    spans_df = _find_spans_by_bucket(
        duplicate_chunks_df, window=8, total_bytes=320 * num_partitions
    )
    partition_ids = [
        row.task
        for row in spans_df.selectExpr("spark_partition_id() AS task").collect()
    ]
    assert sorted(partition_ids) == sorted(list(range(num_partitions)) * 10)
