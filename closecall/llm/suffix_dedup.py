"""Exact substring deduplication: use suffix sorting to remove every long repeated passage.

Suffixes that share their first ``min_bytes`` bytes are adjacent in a suffix array. The full array
would not fit in a single task, so it is built in buckets:

1. Suffixes are bucketed by the anchor of their first ``min_bytes`` bytes, which co-locates all
   matches. Only anchors are shuffled at first, since a suffix alone in its bucket has no match.
2. The text of the remaining buckets is sent to tasks in small blocks. Each task runs a
   difference-cover sort and compares adjacent suffixes exactly; hashes never decide a match.
3. An oversized bucket, such as one for a passage in millions of documents, is deduplicated to its
   distinct chunks, which are re-bucketed by longer anchors. No bucket is skipped or truncated.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    bool_or,
    col,
    collect_set,
    count,
    lit,
    pmod,
    sha2,
    sort_array,
    struct,
    unhex,
)

from closecall.llm.anchors import TextChunks, split_into_chunks
from closecall.llm.documents import (
    get_shuffle_partitions,
    unique_column_name,
    text_bytes,
)
from closecall.llm.hot_keys import balanced_join
from closecall.llm.packed import Packed, lengths_to_offsets, concat_ranges, find_runs
from closecall.llm.row_keys import KeyedRows
from closecall.llm.suffix_sort import SuffixSorter
from closecall.storage.scratch import Materializer, materialize, scratch_tables

# Anchor length for each bucketing pass, as a fraction of ``min_bytes``.
_ANCHOR_FRACTIONS = (0.32, 0.88, 1.0)
_BATCH_BYTES = 1 << 22
_BLOCK_BYTES = 1 << 19
_CLEANED_TYPE = "removed_spans array<struct<start: int, end: int>>, kept binary"

_join_positions = partial(balanced_join, spread_by=["key", "start"], shuffled=True)


def remove_repeated_passages(
    docs: DataFrame, min_bytes: int = 200, *, bucket_bytes: int = 1 << 18
) -> DataFrame:
    """Add ``removed_spans`` and ``kept``, the UTF-8 text bytes outside those spans.

    A byte is removed if it is part of a ``min_bytes``-byte substring that also occurs elsewhere in
    the input, including in the same text. All occurrences are removed, and matches never cross
    document boundaries. Spans are maximal, with a zero-based ``start`` and an exclusive ``end``.
    ``kept`` is binary because a span may split a multi-byte character. ``bucket_bytes`` limits
    memory use and does not affect the result.

    Every row is returned. Null text is treated as empty, and duplicate rows count as repeats.
    """
    if min_bytes < 1:
        raise ValueError("a passage has at least one byte")
    keyed_rows = KeyedRows(docs)
    texts = keyed_rows.texts().select("key", text_bytes().alias("bytes"))
    anchor_lengths = sorted(
        {max(1, round(fraction * min_bytes)) for fraction in _ANCHOR_FRACTIONS}
    )
    result_col = unique_column_name(docs, "found")
    with scratch_tables(docs.sparkSession) as materializer:
        spans = _RepeatedSpanFinder(
            min_bytes, bucket_bytes, materializer
        ).repeated_spans(texts, anchor_lengths)
        span_set = collect_set(struct("start", "end")).alias(result_col)
        spans_by_doc = materialize(spans.groupBy("key").agg(span_set))
    remove_spans_udf = arrow_udf(_remove_spans, _CLEANED_TYPE)
    cleaned = keyed_rows.with_results(spans_by_doc).withColumn(
        result_col, remove_spans_udf(text_bytes(), result_col)
    )
    fields = {name: col(result_col)[name] for name in ("removed_spans", "kept")}
    return cleaned.withColumns(fields).drop(result_col)


@dataclass(frozen=True)
class _RepeatedSpanFinder:
    window: int
    bucket_bytes: int
    store: Materializer

    def repeated_spans(
        self, texts: DataFrame, anchor_lengths: Sequence[int]
    ) -> DataFrame:
        """Return ``key, start, end`` spans covering the repeated windows in ``key, bytes`` rows."""
        chunk_bounds = self.store(
            _find_chunk_bounds(texts, self.window, anchor_lengths[0])
        )
        buckets = self.store(
            chunk_bounds.groupBy("anchor")
            .agg(
                F.sum("length").alias("size"),
                ((count("*") > 1) | bool_or("recurs")).alias("may_match"),
            )
            .filter("may_match")
            .select(
                "anchor", "size", (col("size") > self.bucket_bytes).alias("oversized")
            )
        )
        sizes = dict(buckets.groupBy("oversized").sum("size").collect())
        candidate_bounds = _join_positions(
            chunk_bounds, buckets, ["anchor"], weight="size"
        )
        chunks = self.store(_extract_chunks(texts, candidate_bounds))
        spans = _find_spans_by_bucket(
            chunks.filter("NOT oversized"), self.window, sizes.get(False, 0)
        )
        if True in sizes:
            return spans.unionByName(
                self._split(chunks.filter("oversized"), anchor_lengths[1:])
            )
        return spans

    def _split(self, chunks: DataFrame, anchor_lengths: Sequence[int]) -> DataFrame:
        """Deduplicate the chunks, search them as separate texts, and join the spans to all copies."""
        chunks = chunks.withColumn("digest", unhex(sha2("bytes", 256)))
        grouped = chunks.groupBy(col("digest").alias("key"), "anchor", "bytes")
        distinct_chunks = self.store(grouped.count())
        zero_based_chunks = distinct_chunks.withColumn("start", lit(0))
        if anchor_lengths:
            partial_spans = self.repeated_spans(
                distinct_chunks.select("key", "bytes"), anchor_lengths
            )
        else:
            # These anchors hash an entire window, so few distinct chunks can share one.
            (total_bytes,) = distinct_chunks.agg(F.sum(F.length("bytes"))).first()
            partial_spans = _find_spans_by_bucket(
                zero_based_chunks, self.window, total_bytes
            )
        full_spans = zero_based_chunks.filter("count > 1").select(
            "key", "start", F.length("bytes")
        )
        spans = self.store(partial_spans.union(full_spans).toDF("digest", "from", "to"))
        digest_counts = distinct_chunks.select(col("key").alias("digest"), "count")
        return _join_positions(
            chunks, spans, ["digest"], weight="count", census=digest_counts
        ).select(
            "key",
            (col("start") + col("from")).alias("start"),
            (col("start") + col("to")).alias("end"),
        )


def _schema_with_key(df: DataFrame, columns_ddl: str) -> str:
    return f"key {df.schema['key'].dataType.simpleString()}, {columns_ddl}"


def _find_chunk_bounds(texts: DataFrame, window: int, anchor_length: int) -> DataFrame:
    """Return the start, length and anchor of every chunk in each text."""

    def compute_bounds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_offset, text_slice in Packed.of_bytes(batch["bytes"]).slices(
                _BATCH_BYTES
            ):
                if segments := list(
                    split_into_chunks(text_slice, window, anchor_length)
                ):
                    columns = TextChunks(*map(np.concatenate, zip(*segments)))._asdict()
                    keys = batch["key"].take(columns.pop("owner") + row_offset)
                    yield pa.record_batch({"key": keys, **columns})

    schema = _schema_with_key(
        texts, "start int, length int, anchor long, recurs boolean"
    )
    return texts.mapInArrow(compute_bounds, schema)


def _extract_chunks(texts: DataFrame, chunk_bounds: DataFrame) -> DataFrame:
    """Extract the ``bytes`` of each chunk in ``chunk_bounds`` from its text."""

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_offset, text_slice in Packed.of_bytes(batch["bytes"]).slices():
                row_idx, bounds = _unnest(
                    batch["cuts"].slice(row_offset, len(text_slice))
                )
                start, length, anchor, oversized = bounds.flatten()
                chunks = text_slice.spans(
                    text_slice.offsets[row_idx] + start.to_numpy(), length.to_numpy()
                )
                keys = batch["key"].take(row_idx + row_offset)
                yield pa.record_batch(
                    [keys, start, anchor, oversized, chunks.to_binary()],
                    ["key", "start", "anchor", "oversized", "bytes"],
                )

    sorted_bounds = sort_array(
        collect_set(struct("start", "length", "anchor", "oversized"))
    )
    joined = texts.join(
        chunk_bounds.groupBy("key").agg(sorted_bounds.alias("cuts")).hint("merge"),
        "key",
    )
    schema = _schema_with_key(
        texts, "start int, anchor long, oversized boolean, bytes binary"
    )
    return joined.mapInArrow(extract, schema)


def _find_spans_by_bucket(
    chunks: DataFrame, window: int, total_bytes: int
) -> DataFrame:
    """Assign whole buckets to blocks and find the repeated spans in each block.

    Blocks go to tasks round-robin. Hash partitioning would give some tasks several and others none.
    """

    def find_block_spans(block: pa.Table) -> pa.Table:
        chunk_idx, starts, ends = find_repeats_in_block(
            block["bytes"].combine_chunks(), window
        )
        chunk_starts = block["start"].to_numpy()[chunk_idx]
        bounds = [
            pa.array(chunk_starts + bound, pa.int32()) for bound in (starts, ends)
        ]
        return pa.table(
            [block["key"].take(chunk_idx), *bounds], ["key", "start", "end"]
        )

    num_partitions = get_shuffle_partitions(chunks)
    num_blocks = num_partitions * (total_bytes // (num_partitions * _BLOCK_BYTES) + 1)
    block_id = pmod("anchor", lit(num_blocks)).cast("int").alias("block")
    partitioned = chunks.select("key", "start", "bytes", block_id).repartitionById(
        num_partitions, "block"
    )
    return partitioned.groupBy("block").applyInArrow(
        find_block_spans, _schema_with_key(chunks, "start int, end int")
    )


def find_repeats_in_block(
    chunks: pa.Array, window: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the chunk index, start and end of each run of windows repeated within ``chunks``.

    Identical chunks are added to the suffix array once, and all their windows count as repeated.
    """
    encoded = chunks.dictionary_encode()
    distinct_chunks = Packed.of_bytes(encoded.dictionary)
    dict_indices = encoded.indices.to_numpy()
    window_counts = distinct_chunks.lengths - window + 1
    suffixes = concat_ranges(distinct_chunks.offsets[:-1], window_counts)
    chunk_idx = np.repeat(np.arange(len(distinct_chunks)), window_counts)
    is_repeated = SuffixSorter(distinct_chunks.values, window).repeated(suffixes)
    is_repeated |= (np.bincount(dict_indices) > 1)[chunk_idx]

    suffixes = suffixes[is_repeated]
    chunk_idx = chunk_idx[is_repeated]
    run_starts, run_lengths = find_runs(suffixes - np.arange(len(suffixes)) + chunk_idx)
    starts = suffixes[run_starts] - distinct_chunks.offsets[chunk_idx[run_starts]]
    span_offsets = lengths_to_offsets(
        np.bincount(chunk_idx[run_starts], minlength=len(distinct_chunks))
    )
    span_idx = Packed(np.arange(len(run_starts)), span_offsets).take(dict_indices)
    return (
        span_idx.owners(),
        starts[span_idx.values],
        (starts + run_lengths + window - 1)[span_idx.values],
    )


def _remove_spans(batches: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
    """Merge each text's overlapping spans and concatenate the bytes outside them."""
    for texts, spans in batches:
        for row_offset, text_slice in Packed.of_bytes(texts).slices():
            row_idx, flat_spans = _unnest(spans.slice(row_offset, len(text_slice)))
            # Space the texts 2**32 apart so that spans from different texts never merge.
            base_offsets = row_idx << 32
            starts, ends = (
                np.sort(base_offsets + bound.to_numpy())
                for bound in flat_spans.flatten()
            )
            is_gap = np.ones(len(starts) + 1, bool)
            is_gap[1:-1] = starts[1:] > ends[:-1]
            row_idx, starts = np.divmod(starts[is_gap[:-1]], 1 << 32)
            lengths = ends[is_gap[1:]] - (row_idx << 32) - starts

            keep_mask = np.ones(len(text_slice.values), bool)
            keep_mask[concat_ranges(text_slice.offsets[row_idx] + starts, lengths)] = (
                False
            )
            span_offsets = lengths_to_offsets(
                np.bincount(row_idx, minlength=len(text_slice))
            )
            kept_bytes = Packed(
                text_slice.values[keep_mask],
                text_slice.offsets - lengths_to_offsets(lengths)[span_offsets],
            )
            bounds = [
                pa.array(bound, pa.int32()) for bound in (starts, starts + lengths)
            ]
            merged_spans = pa.StructArray.from_arrays(bounds, ["start", "end"])
            removed_spans = pa.ListArray.from_arrays(
                pa.array(span_offsets, pa.int32()), merged_spans
            )
            yield pa.StructArray.from_arrays(
                [removed_spans, kept_bytes.to_binary()], ["removed_spans", "kept"]
            )


def _unnest(lists: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Flatten a list array, returning the parent row indices and the elements."""
    lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
    return np.repeat(np.arange(len(lists)), lengths), pc.list_flatten(lists)
