import hashlib
from collections import Counter

import duckdb
import pytest
from pyspark.sql.functions import length

from closecall.llm import queries
from closecall.llm.exact_dedup import drop_exact_duplicates, mark_exact_duplicates
from closecall.llm.queries_sql import EXACT_DUPLICATES_SQL
from tests.llm.corpora import (
    assert_columns_preserved,
    make_documents_df,
    get_sample_folder,
    count_by_fields,
)


def run_reference_sql(docs) -> Counter:
    with duckdb.connect() as connection:
        connection.register("documents", docs.select("doc_id", "text").toArrow())
        return Counter(connection.sql(EXACT_DUPLICATES_SQL).fetchall())


def test_ignores_only_ascii_case_and_keeps_largest_id(spark):
    texts = ["Ab", "aB", "ab ", "Éa", "ÉA", "éa", None, "", "\N{KELVIN SIGN}", "k"]
    rows = (
        mark_exact_duplicates(make_documents_df(spark, enumerate(texts)))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.keep_id for row in rows] == [1, 1, 2, 4, 4, 5, 7, 7, 8, 9]
    assert [row.group_size for row in rows] == [2, 2, 1, 2, 2, 1, 2, 2, 1, 1]
    assert all(row.kept == (row.doc_id == row.keep_id) for row in rows)
    assert rows[4].digest == hashlib.sha256("Éa".encode()).hexdigest()


def test_hash_collisions_do_not_merge_distinct_texts(spark):
    docs = make_documents_df(
        spark, enumerate(["ab", "cd", "AB", "cd", "ef", "xyz", "xyz"])
    )
    rows = mark_exact_duplicates(docs, digest=length).orderBy("doc_id").collect()
    assert [row.keep_id for row in rows] == [2, 3, 2, 3, 4, 6, 6]
    deduped_rows = drop_exact_duplicates(docs, digest=length).collect()
    assert sorted(row.doc_id for row in deduped_rows) == [2, 3, 4, 6]


@pytest.mark.parametrize("salts", [1, 5])
def test_hot_key_is_aggregated_across_partitions_and_salts(spark, salts):
    rows = [(i, "hot" if i % 3 == 0 else f"text {i % 700}") for i in range(3_000)]
    docs = make_documents_df(spark, rows).repartition(11)
    assert Counter(
        map(tuple, mark_exact_duplicates(docs, salts=salts).collect())
    ) == run_reference_sql(docs)


def test_deduplicates_edge_case_rows(odd_docs):
    rows = mark_exact_duplicates(odd_docs).collect()
    assert Counter(map(tuple, rows)) == run_reference_sql(odd_docs)
    deduped_df = drop_exact_duplicates(odd_docs)
    assert deduped_df.columns == odd_docs.columns
    assert_columns_preserved(deduped_df.collect())
    assert count_by_fields(deduped_df.collect(), "doc_id") == count_by_fields(
        [row for row in rows if row.kept], "doc_id"
    )


def test_empty_input_returns_no_rows(no_docs):
    assert (
        mark_exact_duplicates(no_docs).collect()
        == drop_exact_duplicates(no_docs).collect()
        == []
    )


def test_query_matches_reference_sql(spark):
    data_dir = get_sample_folder("sf0.01")
    result = queries.exact_dedup(spark, data_dir)
    assert result.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    expected = run_reference_sql(spark.read.parquet(f"{data_dir}/documents.parquet"))
    assert Counter(map(tuple, result.collect())) == expected
