import re
from collections import Counter
from itertools import permutations

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, nullif

from closecall.frames import create_local_df
from closecall.llm import queries, queries_sql
from closecall.llm.decision_diagram import WeightedDiagram, iter_adjacent_swaps
from closecall.llm.filter_audit import audit_filters
from tests.compare import assert_same_rows, run_query
from tests.llm.brute_force import split_words
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    get_sample_folder,
    with_conflicting_columns,
)

LABELS_SCHEMA = "doc_id long, quality int, toxic int"


def make_distinct_words(num_words: int) -> list[str]:
    return [f"w{i}" for i in range(num_words)]


# Synthetic texts on both sides of each threshold, plus duplicates within and across languages.
BORDERLINE_ROWS = [
    (20, " ".join(make_distinct_words(99)), "aa"),
    (21, " ".join(make_distinct_words(100)), "aa"),
    (22, " ".join(make_distinct_words(80) + ["w0"] * 20), "aa"),
    (23, " ".join(make_distinct_words(79) + ["w0"] * 21), ""),
    (24, " ".join(make_distinct_words(79) + ["W0"] + ["w0"] * 20), "aa"),
    (25, "A" + "\U0001f600" * 9, "bb"),
    (26, "A" + "\U0001f600" * 8, "bb"),
    (27, " ".join(make_distinct_words(100)), "bb"),
    (27, " ".join(make_distinct_words(100)), "bb"),
    (28, " ".join(make_distinct_words(100)) + "|", "aa"),
]
EDGE_CASE_LABELS = [
    (9, 1, 0),
    (9, 0, 1),
    (2, 1, None),
    (None, 1, 1),
    (27, None, 1),
    (99, 1, 1),
]


def get_failed_filters(doc_id, text, rows) -> set[str]:
    text, words = text or "", split_words(text)
    earlier_texts = [
        row[1] or "" for row in rows if None not in (row[0], doc_id) and row[0] < doc_id
    ]
    failures = {
        "A": len(words) < 100,
        "B": 100 * len(set(words)) < 80 * len(words),
        "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text),
        "D": any(symbol in text for symbol in "#$%&*|"),
        "E": text in earlier_texts,
    }
    return {filter_id for filter_id, failed in failures.items() if failed}


def brute_force_audit(rows, labels) -> list[tuple]:
    quality_ids, toxic_ids = (
        {row[0] for row in labels if row[i] == 1} - {None} for i in (1, 2)
    )
    results = []
    for lang in {row[2] or "" for row in rows}:
        lang_docs = [
            (row[0], get_failed_filters(*row[:2], rows))
            for row in rows
            if (row[2] or "") == lang
        ]
        steps, shapley = [], Counter()
        for order in map("".join, permutations("ABCDE")):
            remaining, previously_removed = lang_docs, []
            for step, filter_id in enumerate(order, start=1):
                removed = [doc for doc in remaining if filter_id in doc[1]]
                remaining = [doc for doc in remaining if filter_id not in doc[1]]
                redundant = sum(filter_id in failed for _, failed in previously_removed)
                unique = sum(failed == {filter_id} for _, failed in lang_docs)
                removed_by_label = [
                    sum(doc_id in ids for doc_id, _ in removed)
                    for ids in (quality_ids, toxic_ids)
                ]
                counts = (
                    len(remaining),
                    len(removed),
                    redundant,
                    unique,
                    *removed_by_label,
                )
                steps.append((lang, order, step, *counts))
                previously_removed += removed
                shapley[filter_id] += len(removed)
        results += [(*row, shapley[row[1][row[2] - 1]]) for row in steps]
    return sorted(results)


def run_filter_audit(spark, data_dir, rows, labels) -> list[tuple]:
    with_conflicting_columns(make_documents_df(spark, rows)).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    create_local_df(spark, labels, LABELS_SCHEMA).write.parquet(
        f"{data_dir}/labels.parquet"
    )
    return sorted(map(tuple, queries.filter_audit(spark, str(data_dir)).collect()))


@pytest.mark.parametrize("size", range(1, 7))
def test_adjacent_swaps_visit_each_permutation_once(size):
    order = list(range(size))
    seen = [tuple(order)]
    for i in iter_adjacent_swaps(size):
        order[i], order[i + 1] = order[i + 1], order[i]
        seen.append(tuple(order))
    assert sorted(seen) == list(permutations(range(size)))


@given(
    st.dictionaries(st.integers(0, 63), st.integers(1, 3)), st.lists(st.integers(0, 4))
)
def test_decision_diagram_preserves_counts_across_swaps(counts, swaps):
    masks = np.array(list(counts), int)
    weights = np.array(list(counts.values()), int)
    diagram = WeightedDiagram(masks, weights[:, None], 6)
    for level in swaps:
        diagram.swap(level)
    passed_mask = 0
    for variable, passing, failing, failing_only in diagram.all_pass_path():
        bit = 1 << variable
        assert failing == weights[masks & (passed_mask | bit) == bit].sum()
        assert passing == weights[masks & (passed_mask | bit) == 0].sum()
        assert failing_only == weights[masks == bit].sum()
        assert diagram.failing(variable) == weights[masks & bit > 0].sum()
        passed_mask |= bit


def test_two_filter_audit_matches_hand_computed_values(spark):
    numbers_df = spark.range(12).withColumns(
        {"id": nullif("id", lit(11)), "mask": lit(7)}
    )
    failures = {"even": col("id") % 2 == 0, "third": col("id") % 3 == 0}
    audit_df = audit_filters(numbers_df, failures, lit(None), {"large": col("id") > 7})
    assert sorted(map(tuple, audit_df.collect())) == [
        ("", ["even", "third"], 1, "even", 6, 6, 0, 4, 2, 10),
        ("", ["even", "third"], 2, "third", 4, 2, 2, 2, 1, 6),
        ("", ["third", "even"], 1, "third", 8, 4, 0, 2, 1, 6),
        ("", ["third", "even"], 2, "even", 4, 4, 2, 4, 2, 10),
    ]


@pytest.mark.parametrize("count", [0, 9])
def test_rejects_out_of_range_filter_count(spark, count):
    with pytest.raises(ValueError, match="1 to 8 filters"):
        audit_filters(
            spark.range(1), {str(n): lit(True) for n in range(count)}, lit("")
        )


def test_edge_case_and_borderline_rows_match_brute_force(spark, tmp_path):
    rows = [*EDGE_CASE_ROWS, *BORDERLINE_ROWS]
    assert run_filter_audit(
        spark, tmp_path, rows, EDGE_CASE_LABELS
    ) == brute_force_audit(rows, EDGE_CASE_LABELS)


def test_handles_skewed_text_and_doc_id(spark, tmp_path):
    rows = [(n, "the same", "aa") for n in range(100)] + [
        (7, f"own {n}", "bb") for n in range(100)
    ]
    labels = [(7, 1, 0), (8, 0, 1)]
    assert run_filter_audit(spark, tmp_path, rows, labels) == brute_force_audit(
        rows, labels
    )


def test_empty_input_returns_no_rows(spark, tmp_path):
    assert run_filter_audit(spark, tmp_path, [], []) == []


def test_query_matches_reference_sql(spark):
    data_dir = get_sample_folder("sf0.01")
    expected = run_query(data_dir, queries_sql.FILTER_AUDIT_SQL)
    assert_same_rows(queries.filter_audit(spark, data_dir), expected)
