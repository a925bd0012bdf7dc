from collections import Counter
from fractions import Fraction

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from closecall.frames import create_local_df
from closecall.sources.tables import read_table
from closecall.storage.scratch import materialize
from tests.llm.brute_force import (
    lower_ascii,
    shingle_set,
    find_similar_components,
    split_words,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    make_documents_df,
    make_prose,
    get_sample_folder,
    count_by_fields,
    with_conflicting_columns,
)


def collect_stage_outputs(spark, docs_df, folder) -> list[list]:
    """Collect the input rows followed by the output rows of each pipeline stage."""
    stage_dfs = [docs_df]
    for _, stage in corpus_pipeline.STAGES:
        assert stage_dfs[-1].dtypes == docs_df.dtypes
        stage_dfs.append(materialize(stage(spark, stage_dfs[-1], folder)))
    return [df.orderBy("doc_id").collect() for df in stage_dfs]


@pytest.fixture(scope="module")
def unlabelled(spark, tmp_path_factory) -> str:
    folder = tmp_path_factory.mktemp("unlabelled")
    create_local_df(spark, [], "doc_id long, quality int").write.parquet(
        f"{folder}/labels.parquet"
    )
    return str(folder)


def test_each_stage_processes_full_output_of_previous_stage(spark, library_encoding):
    folder = get_sample_folder("sf0.01")
    docs_df = read_table(spark, folder, "documents")
    raw, filtered, exact_deduped, near_deduped, mixed, encoded = collect_stage_outputs(
        spark, docs_df, folder
    )
    assert (
        set(raw) > set(filtered) > set(exact_deduped) > set(near_deduped) > set(mixed)
    )

    labels = pq.read_table(f"{folder}/labels.parquet").to_pandas()
    assert (
        labels.doc_id.isin([row.doc_id for row in filtered]) == labels.quality
    ).mean() > 0.93
    assert set(exact_deduped) == set(
        {lower_ascii(row.text): row for row in filtered}.values()
    )
    roots = find_similar_components(
        [shingle_set(row.text, 5) for row in exact_deduped], Fraction(4, 5)
    )
    assert near_deduped == [exact_deduped[root] for root in sorted(set(roots))]
    words_before, words_after = (
        sum(len(split_words(row.text)) for row in rows)
        for rows in (near_deduped, mixed)
    )
    assert (
        words_after == pytest.approx(1.5 * words_before, rel=0.002)
        and max(Counter(mixed).values()) == 2
    )
    assert [(row.doc_id, row.token_ids) for row in encoded] == [
        (row.doc_id, library_encoding.encode_ordinary(row.text)) for row in mixed
    ]

    pipeline_rows = corpus_pipeline.run(spark, folder).collect()
    assert count_by_fields(pipeline_rows, "doc_id", "ids_sha256") == count_by_fields(
        encoded, "doc_id", "ids_sha256"
    )


def test_every_stage_handles_edge_case_rows(spark, odd_docs, unlabelled):
    *stage_outputs, encoded = collect_stage_outputs(spark, odd_docs, unlabelled)
    assert [len(rows) for rows in stage_outputs[:4]] == [
        len(EDGE_CASE_ROWS),
        len(EDGE_CASE_ROWS),
        13,
        12,
    ]
    for rows in stage_outputs:
        assert_columns_preserved(rows)
    assert count_by_fields(encoded, "doc_id") == count_by_fields(
        stage_outputs[-1], "doc_id"
    )


def test_trained_quality_filter_handles_edge_case_rows_and_labels(spark, tmp_path):
    # The low-quality documents are synthetic.
    high_quality = [(100 + n, make_prose(100 + n, 40 + n)) for n in range(60)]
    low_quality = [(200 + n, f"{n * 977} !! " * (1 + n % 7)) for n in range(60)]
    labels = [(doc_id, int(doc_id < 200)) for doc_id, _ in high_quality + low_quality]
    labels += [(None, 1), (1, 0), (2, None), (9, 1), (9, 1), (13, 7), (999, 0)]
    create_local_df(spark, labels, "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df = with_conflicting_columns(
        make_documents_df(spark, [*EDGE_CASE_ROWS, *high_quality, *low_quality])
    )
    filtered_rows = corpus_pipeline.filter_quality(
        spark, docs_df, str(tmp_path)
    ).collect()
    assert_columns_preserved(filtered_rows)
    text_counts = Counter(row.text for row in filtered_rows)
    assert (
        all(text_counts[text] == 1 for _, text in high_quality)
        and text_counts[make_prose(9)] == 3
    )
    assert (
        not any(text_counts[text] for _, text in low_quality)
        and not text_counts["1234 !!"]
    )


def test_empty_input_returns_no_rows(spark, no_docs, unlabelled):
    assert collect_stage_outputs(spark, no_docs, unlabelled) == [[]] * 6
