"""Byte-level BPE encoding and decoding, without a shuffle.

A regex splits each text into pre-tokens, which are resolved in two stages. Pre-tokens that match
a vocabulary entry are looked up with a minimal perfect hash. The rest are merged from single
bytes, lowest rank first, using a heap over a linked list.
"""

import base64
import hashlib
import heapq
import os
from collections.abc import Mapping
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col

from closecall.llm.documents import unique_column_name, text_bytes
from closecall.llm.packed import Packed, concatenate, map_texts, lengths_to_offsets
from closecall.llm.perfect_hash import PerfectHash

# The split pattern that the public byte-level rank files were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

# Letters and numbers added after Unicode 16. tiktoken splits them as symbols, whereas recent
# releases of the ``regex`` package classify them as letters and numbers.
_AFTER_UNICODE_16 = (
    "[\u0558\u058b-\u058c\u088f\u0c5c\u0cdc\u208f\u209d-\u209f\ua7ce-\ua7cf\ua7d2\ua7d4\ua7dd\ua7e2"
    "\ua7f1\uab6c-\uab6d\U000107bb-\U000107bf\U00010940-\U00010959\U00010ec5-\U00010ec7"
    "\U00010ed9-\U00010eee\U00011b0a\U00011db0-\U00011ddb\U00011de0-\U00011de9\U00011df1\U0001246f"
    "\U00012475-\U0001247f\U00012550-\U00012686\U00016ea0-\U00016eb8\U00016ebb-\U00016ed3"
    "\U00016ff2-\U00016ff6\U000187f8-\U000187ff\U00018cd6-\U00018cda\U00018d09-\U00018d20"
    "\U00018d80-\U00018df2\U00018e00-\U00019191\U000191a0-\U000191d2\U0001b123-\U0001b128\U0001b168"
    "\U0001d6a6\U0001df1f-\U0001df24\U0001df2b-\U0001df81\U0001df90-\U0001df96\U0001dfcd-\U0001dfff"
    "\U0001e6c0-\U0001e6de\U0001e6e0-\U0001e6e2\U0001e6e4-\U0001e6e5\U0001e6e7-\U0001e6ed"
    "\U0001e6f0-\U0001e6f4\U0001e6fe-\U0001e6ff\U0002b73a-\U0002b73f\U0002b81e\U0002cea2-\U0002cead"
    "\U000323b0-\U00033479\U0003d000-\U0003fc3f]"
)

_SLICE_BYTES = 1 << 20
# Size limit of the per-task merge cache, and the overhead of each cache entry.
_CACHE_BYTES = 40 << 20
_CACHE_ENTRY_BYTES = 120
_ROUND_TRIP_FIELDS = {
    "token_ids": "array<int>",
    "ids_sha256": "string",
    "decoded_sha256": "string",
}
_UNKNOWN_TOKEN = "\N{REPLACEMENT CHARACTER}".encode()


def read_ranks(path: str | None = None) -> dict[bytes, int]:
    """Read BPE ranks from a local file with a base64 token and its rank on each line.

    Defaults to the multilingual vocabulary in the ``TOKENIZER_DIR`` directory.
    """
    with open(
        path or os.path.join(os.environ["TOKENIZER_DIR"], MULTILINGUAL_RANKS), "rb"
    ) as file:
        lines = [line.split() for line in file if line.strip()]
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def merge_bytes(pretoken: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a pre-token by repeatedly merging the lowest-ranked adjacent pair, leftmost first.

    Parts form a linked list indexed by start offset. A heap entry is stale once either of its
    parts has changed.
    """
    size, get_rank = len(pretoken), ranks.get
    next_start = list(range(1, size + 2))
    prev_start = list(range(-1, size))
    heap = [
        (rank, start, start + 2)
        for start in range(size - 1)
        if (rank := get_rank(pretoken[start : start + 2])) is not None
    ]
    heapq.heapify(heap)
    while heap:
        _, start, end = heapq.heappop(heap)
        middle = next_start[start]
        if middle < 0 or next_start[middle] != end:
            continue
        next_start[start], next_start[middle], prev_start[end] = end, -1, start
        if (
            start > 0
            and (rank := get_rank(pretoken[prev_start[start] : end])) is not None
        ):
            heapq.heappush(heap, (rank, prev_start[start], end))
        if (
            end < size
            and (rank := get_rank(pretoken[start : next_start[end]])) is not None
        ):
            heapq.heappush(heap, (rank, start, next_start[end]))
    ids, start = [], 0
    while start < size:
        ids.append(ranks[pretoken[start : next_start[start]]])
        start = next_start[start]
    return ids


class Tokenizer:
    """A BPE tokenizer that uses ranks as token ids. It is serialised to the executors with each job."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = dict(ranks)
        self._pattern = regex.compile(pattern)
        if self._pattern.groups:
            raise ValueError("the split pattern may not have capturing groups")
        self._whole = PerfectHash.build(Packed.of_bytes(pa.array(list(ranks))))
        self._ids = np.array(list(ranks.values()), np.int32)
        id_to_token = {rank: token for token, rank in ranks.items()}
        tokens = [
            id_to_token.get(rank, _UNKNOWN_TOKEN)
            for rank in range(max(id_to_token) + 2)
        ]
        self._tokens = Packed.of_bytes(pa.array(tokens))
        self._memo: dict[bytes, bytes] = {}
        self._memo_bytes = 0

    def encode(self, texts: Packed) -> Packed:
        """Encode each text as token ids, looking up each distinct pre-token once per batch."""
        raw = texts.to_binary()
        has_new_unicode = pc.match_substring_regex(
            raw.view(pa.string()), _AFTER_UNICODE_16
        )
        split_texts = list(
            map(self._split, raw.to_pylist(), has_new_unicode.to_pylist())
        )
        pretokens = pa.array(
            list(chain.from_iterable(split_texts)), pa.binary()
        ).dictionary_encode()
        entry_indices = self._whole.find(Packed.of_bytes(pretokens.dictionary))
        oov_indices = np.flatnonzero(entry_indices < 0)
        entry_indices[oov_indices] = len(self._ids) + np.arange(len(oov_indices))
        vocab_ids = Packed(self._ids, np.arange(len(self._ids) + 1))
        merged_ids = self._merge(pretokens.dictionary.take(oov_indices).to_pylist())
        ids = concatenate([vocab_ids, merged_ids]).take(
            entry_indices[pretokens.indices.to_numpy()]
        )
        return Packed(
            ids.values,
            ids.offsets[lengths_to_offsets([len(parts) for parts in split_texts])],
        )

    def decode(self, ids: Packed) -> Packed:
        """Decode each sequence of token ids to bytes."""
        unknown_id = len(self._tokens) - 1
        in_range = (ids.values >= 0) & (ids.values < unknown_id)
        tokens = self._tokens.take(
            np.where(in_range, ids.values, unknown_id).astype(np.int64)
        )
        return Packed(tokens.values, tokens.offsets[ids.offsets])

    def _split(self, raw: bytes, has_new_unicode: bool) -> list[str]:
        text = raw.decode(errors="replace")
        if not has_new_unicode:
            return self._pattern.findall(text, concurrent=False)
        masked = regex.sub(_AFTER_UNICODE_16, "\N{REPLACEMENT CHARACTER}", text)
        return [
            text[match.start() : match.end()]
            for match in self._pattern.finditer(masked)
        ]

    def _merge(self, pretokens: list[bytes]) -> Packed:
        get_cached = self._memo.get
        merged_ids = [
            get_cached(pretoken) or self._merge_anew(pretoken) for pretoken in pretokens
        ]
        raw = Packed.of_bytes(pa.array(merged_ids, pa.binary()))
        return Packed(raw.values.view(np.int32), raw.offsets // 4)

    def _merge_anew(self, pretoken: bytes) -> bytes:
        ids = np.array(merge_bytes(pretoken, self._ranks), np.int32).tobytes()
        if self._memo_bytes > _CACHE_BYTES:
            self._memo.clear()
            self._memo_bytes = 0
        self._memo[pretoken] = ids
        self._memo_bytes += len(pretoken) + len(ids) + _CACHE_ENTRY_BYTES
        return ids


def encode(docs_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``token_ids``, the encoding of the full ``text`` without special tokens.

    Null or empty text produces an empty array, invalid UTF-8 is treated as U+FFFD, and duplicate
    rows are each encoded.
    """

    def encode_batch(texts: Packed) -> pa.Array:
        return tokenizer.encode(texts).to_lists()

    return docs_df.withColumn(
        "token_ids", map_texts(text_bytes(), encode_batch, "array<int>", _SLICE_BYTES)
    )


def encode_verified(docs_df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add ``token_ids`` as in ``encode``, plus ``n_tokens`` and two round-trip checksums.

    ``ids_sha256`` hashes the ids as little-endian 32-bit integers, and ``decoded_sha256`` hashes
    the decoded bytes. Each task runs all steps in one Python worker with one copy of the vocabulary.
    """

    def compute_digests(sequences: Packed, dtype: str) -> list[str]:
        rows = (sequences[i].astype(dtype) for i in range(len(sequences)))
        return [hashlib.sha256(row).hexdigest() for row in rows]

    def round_trip_batch(texts: Packed) -> pa.Array:
        ids = tokenizer.encode(texts)
        fields = [
            ids.to_lists(),
            compute_digests(ids, "<u4"),
            compute_digests(tokenizer.decode(ids), "u1"),
        ]
        return pa.StructArray.from_arrays(fields, list(_ROUND_TRIP_FIELDS))

    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _ROUND_TRIP_FIELDS.items()
    )
    temp_column = unique_column_name(docs_df, "trip")
    new_columns = {name: col(temp_column)[name] for name in _ROUND_TRIP_FIELDS}
    new_columns["n_tokens"] = F.size(new_columns["token_ids"]).cast("long")
    encoded_df = docs_df.withColumn(
        temp_column, map_texts(text_bytes(), round_trip_batch, schema, _SLICE_BYTES)
    )
    return encoded_df.withColumns(new_columns).drop(temp_column)


def decode(df: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column.

    A partial sequence may decode to invalid UTF-8. A null array decodes to empty bytes, and a null
    or unknown id decodes to U+FFFD.
    """

    @arrow_udf("binary")
    def decode_batch(token_ids: pa.Array) -> pa.Array:
        parts = Packed.of_lists(token_ids).slices()
        return pa.concat_arrays(
            [tokenizer.decode(part).to_binary() for _, part in parts]
        )

    return df.withColumn("decoded", decode_batch("token_ids"))
