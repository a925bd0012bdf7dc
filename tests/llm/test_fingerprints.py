import random

import pytest
import xxhash
from pyspark.sql.functions import array, col, lit, transform

from closecall.frames import create_local_df
from closecall.llm.fingerprints import (
    compare_versions,
    fingerprint,
    fingerprint_difference,
    with_fingerprints,
)
from tests.llm.brute_force import paragraph_jaccard, paragraph_set
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    get_executed_plan,
    make_prose,
)

PAIRS_SCHEMA = "old string, new string"


def hash_paragraphs(paragraphs: set[str]) -> list[int]:
    """Return the sorted paragraph hashes, matching Spark's ``xxhash64``."""
    hashes = (
        xxhash.xxh64_digest(paragraph.encode(), seed=42) for paragraph in paragraphs
    )
    return sorted(int.from_bytes(digest, signed=True) for digest in hashes)


def assert_recovered(diff, old, new):
    assert diff.removed == hash_paragraphs(paragraph_set(old) - paragraph_set(new))
    assert diff.added == hash_paragraphs(paragraph_set(new) - paragraph_set(old))
    assert diff.likeness == pytest.approx(paragraph_jaccard(old, new))


def make_numbered_paragraphs(numbers) -> str:
    return "\n".join(f"paragraph {number}" for number in numbers)


def test_compare_versions_recovers_exact_paragraph_diff(spark):
    rng = random.Random(0)
    texts = [
        make_numbered_paragraphs(rng.choices(range(60), k=rng.randrange(80)))
        for _ in range(120)
    ]
    result = compare_versions(
        create_local_df(spark, zip(texts, texts[1:]), PAIRS_SCHEMA), "old", "new"
    )
    for row in result.collect():
        assert_recovered(row, row.old, row.new)


def test_cell_count_scales_with_diff_size_not_text_length(spark):
    long_text = make_numbered_paragraphs(range(3_000))
    pairs = [
        (long_text, long_text),
        (long_text, make_numbered_paragraphs(range(2, 3_001))),
        (long_text, make_numbered_paragraphs(range(500, 3_500))),
    ]
    rows = compare_versions(
        create_local_df(spark, pairs, PAIRS_SCHEMA), "old", "new"
    ).collect()
    assert [row.cells for row in rows] == [24, 24, 1_536]
    for row in rows:
        assert_recovered(row, row.old, row.new)


def test_recovers_diff_from_stored_fingerprints(spark):
    rng = random.Random(1)
    long_text = make_numbered_paragraphs(range(200))
    texts = [
        long_text,
        make_numbered_paragraphs(range(3, 202)),
        make_numbered_paragraphs(range(99)),
        "",
        long_text,
    ]
    texts += [make_numbered_paragraphs(range(300, 900))]
    texts += [
        make_numbered_paragraphs(rng.choices(range(90), k=rng.randrange(60)))
        for _ in range(80)
    ]
    pairs_df = create_local_df(spark, zip(texts, texts[1:]), PAIRS_SCHEMA)
    stored_df = pairs_df.select(
        fingerprint(col("old")), fingerprint(col("new")), fingerprint(col("new"), 11)
    )
    fingerprints_df = create_local_df(
        spark, stored_df.collect(), f"{PAIRS_SCHEMA}, other_width string"
    )
    others = array("new", "other_width", lit(None))
    diffs_col = transform(
        others, lambda other: fingerprint_difference(col("old"), other)
    )
    diffs = [row[0] for row in fingerprints_df.select(diffs_col).collect()]
    for (same_width, other_width, with_null), old, new in zip(diffs, texts, texts[1:]):
        assert_recovered(same_width, old, new)
        assert_recovered(other_width, old, new)
        assert with_null is None
    assert diffs[0][0].cells == 24


def test_handles_edge_case_rows(odd_docs):
    versions_df = with_fingerprints(odd_docs).withColumn(
        "next", lit(make_prose(12, 100))
    )
    rows = compare_versions(versions_df, "text", "next").collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert_columns_preserved(rows)
    for row in rows:
        assert_recovered(row, row.text, row.next)
    pairs = {(frozenset(paragraph_set(row.text)), row.fingerprint) for row in rows}
    assert (
        len(pairs)
        == len({paragraphs for paragraphs, _ in pairs})
        == len({fp for _, fp in pairs})
    )


def test_texts_without_paragraphs_have_similarity_one(spark):
    row = compare_versions(
        create_local_df(spark, [(None, "\n\n")], PAIRS_SCHEMA), "old", "new"
    ).first()
    assert (row.removed, row.added, row.likeness) == ([], [], 1.0)


def test_empty_input_returns_no_rows(no_docs):
    assert compare_versions(with_fingerprints(no_docs), "text", "lang").collect() == []


def test_plan_has_no_shuffle_or_python_udf(spark):
    texts_df = spark.range(3).select(col("id").cast("string").alias("text"))
    plan = get_executed_plan(
        compare_versions(with_fingerprints(texts_df), "text", "text")
    )
    assert "Exchange" not in plan and "Python" not in plan
