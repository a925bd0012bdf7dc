from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from closecall.frames import create_local_df
from closecall.llm import queries
from closecall.llm.boosted_trees import BoostingParams, FlatTrees, fit_trees
from closecall.llm.packed import Packed
from closecall.llm.quality import drop_low_quality, fit_quality_model, score_quality
from closecall.llm.text_statistics import (
    build_statistics_matrix,
    compute_text_statistics,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents_df,
    get_executed_plan,
    make_prose,
    get_sample_folder,
    count_by_fields,
    make_words,
)

LABELS_SCHEMA = "doc_id long, quality int"


def test_statistics_match_hand_computed_values():
    stats = compute_text_statistics(
        Packed.of_bytes(pa.array(["Go go GO!\n12 ##\n12 ##", ""]))
    )
    expected = {
        "bytes": 21,
        "words": 7,
        "lines": 3,
        "upper_share": 3 / 21,
        "symbol_share": 4 / 21,
        "distinct_word_share": 4 / 7,
        "echoed_word_share": 1 / 7,
        "closed_line_share": 1 / 3,
        "distinct_line_share": 2 / 3,
    }
    assert {name: stats[name][0] for name in expected} == pytest.approx(expected)
    assert {float(values[1]) for values in stats.values()} == {0}


def test_statistics_are_independent_of_other_texts_in_batch():
    texts = ["a a", "a", "", "a\n", *((row[1] or "") for row in EDGE_CASE_ROWS)]
    unbatched = [
        build_statistics_matrix(Packed.of_bytes(pa.array([text])))[0] for text in texts
    ]
    assert np.array_equal(
        build_statistics_matrix(Packed.of_bytes(pa.array(texts))), unbatched
    )


def test_flat_tree_traversal_matches_nested_conditions():
    thresholds = np.array([[0.5, 2.0, np.inf]])
    leaves = np.array([[1.0, 2.0, 3.0, 4.0]])
    model = FlatTrees(-1.0, np.array([[0, 1, 0]]), thresholds, leaves)
    probabilities = model.probabilities(np.array([[0.5, 2.0], [0.0, 2.1], [0.6, 9.0]]))
    assert np.log(probabilities / (1 - probabilities)) == pytest.approx([0, 1, 2])


def test_stump_leaf_values_match_newton_step():
    features = np.arange(8.0)[:, None]
    labels = np.array([0, 0, 0, 0, 1, 1, 1, 1])
    stump = fit_trees(features, labels, BoostingParams(trees=1, depth=1, rate=0.5))
    assert stump.thresholds.tolist() == [[3.5]]
    assert stump.leaves[0] == pytest.approx([-0.5, 0.5])


def test_boosting_learns_feature_interaction():
    features = np.random.default_rng(0).normal(size=(4_000, 4)).astype(np.float32)
    labels = ((features[:, 0] > 0.5) ^ (features[:, 1] > -0.3)).astype(int)
    model = fit_trees(features[:3_000], labels[:3_000])
    assert (
        (model.probabilities(features[3_000:]) > 0.5) == labels[3_000:]
    ).mean() > 0.95


def test_drops_only_low_quality_documents_without_shuffle(spark):
    def make_text(i: int) -> str:
        low_quality = {
            0: "!! ".join(make_words(i, 50)).upper(),
            1: f"{make_words(i, 1)[0]} " * 70,
        }
        return low_quality.get(i % 5, make_prose(i, 20 + i))

    docs_df = make_documents_df(spark, [(i, make_text(i)) for i in range(200)])
    labels_df = create_local_df(
        spark, [(i, int(i % 5 > 1)) for i in range(0, 200, 2)], LABELS_SCHEMA
    )
    model = fit_quality_model(docs_df, labels_df, max_rows=70)
    filtered_df = drop_low_quality(docs_df, model)
    assert "Exchange" not in get_executed_plan(filtered_df)
    assert sorted(row.doc_id for row in filtered_df.collect()) == [
        i for i in range(200) if i % 5 > 1
    ]
    refit_model = fit_quality_model(
        docs_df.repartition(3), labels_df.repartition(2), max_rows=70
    )
    assert np.array_equal(refit_model.leaves, model.leaves)


def test_handles_edge_case_rows_and_labels(spark, odd_docs):
    label_rows = [
        (1, 0),
        (2, 0),
        (3, 0),
        (3, 0),
        (4, None),
        (5, 7),
        (6, 0),
        (6, 1),
        (None, 1),
        (99, 1),
    ]
    labels_df = create_local_df(
        spark, [*label_rows, (9, 1), (14, 1), (2**63 - 1, 1)], LABELS_SCHEMA
    )
    model = fit_quality_model(odd_docs, labels_df)
    rows = score_quality(odd_docs, model).collect()
    assert_columns_preserved(rows)
    assert count_by_fields(rows, "doc_id", "text") == Counter(
        row[:2] for row in EDGE_CASE_ROWS
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
    assert len({row.score for row in rows if not row.text}) == 1
    filtered_df = drop_low_quality(odd_docs, model)
    assert filtered_df.columns == odd_docs.columns
    assert count_by_fields(filtered_df.collect(), "doc_id") == count_by_fields(
        [r for r in rows if r.predicted], "doc_id"
    )


def test_score_is_constant_with_fewer_than_two_classes(spark, odd_docs, no_docs):
    positive_labels_df = create_local_df(spark, [(14, 1)], LABELS_SCHEMA)
    for train_df, expected_score in ((odd_docs, 0.75), (no_docs, 0.5)):
        model = fit_quality_model(train_df, positive_labels_df)
        assert {
            round(row.score, 9) for row in score_quality(odd_docs, model).collect()
        } == {expected_score}
    assert score_quality(no_docs, model).collect() == []


def test_query_is_accurate_on_held_out_labels_without_leakage(spark, tmp_path):
    folder = get_sample_folder("sf0.01")
    labels = pq.read_table(f"{folder}/labels.parquet").to_pandas()
    scores = queries.quality_scores(spark, folder).orderBy("doc_id").toPandas()
    predictions = scores.merge(labels)
    assert (predictions.predicted == predictions.quality)[
        predictions.held_out
    ].mean() > 0.9

    labels.loc[
        labels.doc_id.isin(predictions.doc_id[predictions.held_out]), "quality"
    ] ^= 1
    labels.to_parquet(tmp_path / "labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{folder}/documents.parquet")
    assert (
        queries.quality_scores(spark, str(tmp_path))
        .orderBy("doc_id")
        .toPandas()
        .equals(scores)
    )
