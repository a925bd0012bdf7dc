import hashlib
import struct
from itertools import batched

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, unhex

from closecall.frames import create_local_df
from closecall.llm import bpe, queries
from closecall.llm.packed import Packed
from closecall.llm.perfect_hash import PerfectHash
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_columns_preserved,
    get_executed_plan,
    get_sample_folder,
)

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def tokenizer():
    return bpe.Tokenizer(bpe.read_ranks())


def pack_texts(texts) -> Packed:
    return Packed.of_bytes(pa.array(texts, pa.binary()))


@pytest.mark.parametrize("size", [1, 2, 3, 1000])
def test_perfect_hash_is_minimal_and_rejects_unknown_keys(size):
    keys = [b"k%d" % i for i in range(size)]
    table = PerfectHash.build(pack_texts(keys))
    assert sorted(table.key_in_slot) == list(range(size))
    assert table.find(pack_texts(keys)).tolist() == list(range(size))
    assert set(table.find(pack_texts([b"", b"x0", b"k0\x00", b"k%d" % size]))) == {-1}


def test_merges_lowest_rank_first_and_leftmost_on_ties():
    ranks = {**BYTE_RANKS, b"bc": 256, b"ab": 257, b"aa": 258, b"abc": 259}
    assert bpe.merge_bytes(b"abd", ranks) == [257, ord("d")]
    assert bpe.merge_bytes(b"abcbc", ranks) == [259, 256]
    assert bpe.merge_bytes(b"aaa", ranks) == [258, ord("a")]


def test_uses_exact_vocabulary_match_even_if_unreachable_by_merges():
    ids = bpe.Tokenizer({**BYTE_RANKS, b"xyz": 300}).encode(
        pack_texts([b"xyz", b"xyzz"])
    )
    assert ids.to_lists().to_pylist() == [[300], list(b"xyzz")]


@settings(max_examples=300, deadline=None, database=None, derandomize=True)
@given(st.lists(st.text() | st.text(" \t\n\r\x1c\x85 　'smtlé1٣.<|>"), max_size=4))
def test_encoding_matches_tiktoken_and_round_trips(tokenizer, library_encoding, texts):
    ids = tokenizer.encode(pack_texts(texts))
    assert ids.to_lists().to_pylist() == [
        library_encoding.encode_ordinary(t) for t in texts
    ]
    assert tokenizer.decode(ids).to_binary().to_pylist() == [
        text.encode() for text in texts
    ]


@pytest.mark.parametrize("plane", [0, 1, 2, 3, 14])
def test_pretokenization_matches_tiktoken_across_unicode_planes(
    tokenizer, library_encoding, plane
):
    # Symbols are grouped with the apostrophe of "'s", and only numbers with the preceding digit.
    code_points = (
        cp for cp in range(plane << 16, (plane + 1) << 16) if not 0xD800 <= cp < 0xE000
    )
    texts = [
        "".join(f" 1{chr(cp)}'s" for cp in batch) for batch in batched(code_points, 64)
    ]
    ids = tokenizer.encode(pack_texts(texts)).to_lists().to_pylist()
    mismatches = [
        text
        for text, actual in zip(texts, ids)
        if actual != library_encoding.encode_ordinary(text)
    ]
    assert not mismatches


def test_edge_case_rows_round_trip(odd_docs, tokenizer, library_encoding):
    rows = bpe.decode(bpe.encode(odd_docs, tokenizer), tokenizer).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert_columns_preserved(rows)
    for row in rows:
        assert row.token_ids == library_encoding.encode_ordinary(row.text or "")
        assert row.decoded == (row.text or "").encode()


def test_encode_verified_preserves_input_columns_and_uses_one_udf_pass(
    odd_docs, tokenizer
):
    input_df = odd_docs.withColumns({"decoded": lit("own"), "trip": lit("own")})
    result = bpe.encode_verified(input_df, tokenizer)
    assert get_executed_plan(result).count("ArrowEvalPython") == 1
    rows = result.collect()
    assert_columns_preserved(rows)
    for row in rows:
        assert (row.decoded, row.trip, row.n_tokens) == (
            "own",
            "own",
            len(row.token_ids),
        )
        assert (
            row.decoded_sha256 == hashlib.sha256((row.text or "").encode()).hexdigest()
        )


def test_invalid_utf8_and_unknown_ids_become_replacement_characters(spark, tokenizer):
    # Synthetic input containing deliberately invalid UTF-8.
    invalid_df = spark.range(1).select(unhex(lit("61FF")).cast("string").alias("text"))
    assert (
        bpe.decode(bpe.encode(invalid_df, tokenizer), tokenizer).first().decoded
        == "a�".encode()
    )
    ids_df = create_local_df(
        spark, [(None,), ([],), ([-1, None, 10**6],)], "token_ids array<int>"
    )
    decoded = [row.decoded for row in bpe.decode(ids_df, tokenizer).collect()]
    assert decoded == [b"", b"", "�".encode() * 3]


def test_empty_input_returns_no_rows(no_docs):
    assert queries.tokenize_documents(no_docs).collect() == []


def test_rejects_incomplete_vocabulary():
    with pytest.raises(ValueError, match="256 bytes"):
        bpe.Tokenizer({b"a": 0})


def test_query_hashes_token_ids_and_decoded_text(spark, sample_texts, library_encoding):
    result = queries.bpe_round_trip(spark, get_sample_folder())
    assert "Exchange" not in get_executed_plan(result)
    rows = result.collect()
    assert sorted(row.doc_id for row in rows) == list(sample_texts)
    for row in rows:
        ids = library_encoding.encode_ordinary(sample_texts[row.doc_id])
        assert row.n_tokens == len(ids)
        assert (
            row.ids_sha256
            == hashlib.sha256(struct.pack(f"<{len(ids)}I", *ids)).hexdigest()
        )
        assert (
            row.decoded_sha256
            == hashlib.sha256(sample_texts[row.doc_id].encode()).hexdigest()
        )
