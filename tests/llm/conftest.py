import pyarrow.parquet as pq
import pytest
import tiktoken

from closecall.llm.bpe import SPLIT_PATTERN, read_ranks
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents_df,
    get_sample_folder,
    with_conflicting_columns,
)


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with nulls, empty and very long texts, duplicates and conflicting column names."""
    return with_conflicting_columns(make_documents_df(spark, EDGE_CASE_ROWS))


@pytest.fixture(scope="session")
def no_docs(spark):
    return make_documents_df(spark, [])


@pytest.fixture(scope="session")
def sample_texts() -> dict[int, str]:
    """Map ``doc_id`` to text for the smallest sample corpus, in ascending id order."""
    table = pq.read_table(f"{get_sample_folder()}/documents.parquet").sort_by("doc_id")
    return dict(zip(table["doc_id"].to_pylist(), table["text"].to_pylist()))


@pytest.fixture(scope="session")
def library_encoding():
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=read_ranks(), special_tokens={}
    )
