"""Count shingles across the corpus to find near-duplicate candidates and their blocking keys.

Texts are materialized in chunks. Shingles are pre-aggregated per chunk, so a shingle that occurs in
every document shuffles only one entry per chunk. Counts above one are joined back to derive:

- each document's shared shingles. A document with too few cannot be similar to any other;
- its prefix: enough of its rarest shingles that any two similar documents share one. A shingle's
  leader is the first document that contains it, so similar documents also share a leader.

Shingles are counted by a shorter hash, called a term. Term collisions can only inflate a count.
"""

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closecall.llm.chunks import assign_chunks
from closecall.llm.documents import KEY_TYPE, get_shuffle_partitions
from closecall.llm.packed import Packed, concatenate, find_runs
from closecall.llm.words import build_shingle_sets
from closecall.storage.scratch import Materializer, scratch_tables

_ENTRIES_SCHEMA = (
    "bucket long, chunk long, terms array<int>, counts array<int>, firsts array<int>"
)
_COUNTS_SCHEMA = (
    "bucket long, chunk long, terms array<int>, counts array<long>, leaders array<long>"
)
_SETS_SCHEMA = (
    f"node long, key {KEY_TYPE}, size long,"
    " digest binary, shared array<long>, leaders array<long>, commonness double"
)


def index_shingles(
    docs: DataFrame,
    shingle_words: int,
    threshold: Fraction,
    chunk_bytes: int,
    materializer: Materializer,
) -> DataFrame:
    """Materialize one row per document with a unique ``node``, its ``key`` and shingle set ``size``.

    Near-duplicate candidates also get a ``digest`` of their set, their ``shared`` shingles, the
    ``leaders`` of their prefix, and their ``commonness`` (the mean log shingle count).
    """
    with scratch_tables(docs.sparkSession) as temp_materializer:
        texts = temp_materializer(assign_chunks(docs, chunk_bytes))
        (total_weight,) = texts.agg(F.sum("weight")).first()
        num_buckets = max(
            (total_weight or 0) // chunk_bytes, get_shuffle_partitions(docs)
        )
        counter = _ShingleCounter(shingle_words, threshold, num_buckets)
        entries = texts.select("chunk", "node", "bytes").mapInArrow(
            counter.entries, _ENTRIES_SCHEMA
        )
        counts = temp_materializer(
            entries.groupBy("bucket").applyInArrow(_count_bucket, _COUNTS_SCHEMA)
        )
        cogrouped = texts.groupBy("chunk").cogroup(counts.groupBy("chunk"))
        return materializer(
            cogrouped.applyInArrow(
                lambda chunk, counted: counter.sets(chunk, counted), _SETS_SCHEMA
            )
        )


@dataclass(frozen=True)
class _ShingleCounter:
    """Per-chunk processing before and after the global shingle count.

    A term's upper bits identify its bucket, so only the lower 32 bits are shuffled.
    """

    width: int
    threshold: Fraction
    buckets: int

    def entries(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield partial term counts per chunk. Counts are additive, so a chunk may span batches."""
        for batch in batches:
            for start, length in zip(*find_runs(batch["chunk"].to_numpy())):
                yield from self._entries(batch.slice(start, length)).to_batches()

    def sets(self, chunk: pa.Table, counted: pa.Table) -> pa.Table:
        """Build a chunk's ``index_shingles`` rows from the global counts of its repeated terms."""
        shingle_sets, terms = self._shingles(chunk)
        low_bits = Packed.of_lists(counted["terms"])
        high_bits = np.repeat(counted["bucket"].to_numpy() << 32, low_bits.lengths)
        repeated_terms = pa.array(high_bits | low_bits.values.view(np.uint32))
        term_idx = pc.index_in(pa.array(terms), repeated_terms).fill_null(-1).to_numpy()
        shared = shingle_sets.where(term_idx >= 0)
        shared_idx = Packed(term_idx, shingle_sets.offsets).where(term_idx >= 0)
        counts, leaders = (
            Packed.of_lists(counted[name]).values for name in ("counts", "leaders")
        )

        sizes = shingle_sets.lengths
        min_overlap = -(-sizes * self.threshold.numerator // self.threshold.denominator)
        # Shingles unique to a document are the rarest, so they count toward its prefix first.
        prefix_lengths = np.where(sizes > 0, shared.lengths - min_overlap + 1, 0)
        digests, prefix_leaders, mean_log_counts = (
            [None] * len(shingle_sets) for _ in range(3)
        )
        for row in np.flatnonzero(prefix_lengths > 0):
            doc_counts = counts[shared_idx[row]]
            doc_leaders = leaders[shared_idx[row]]
            prefix_idx = np.lexsort((doc_leaders, doc_counts))[: prefix_lengths[row]]
            digests[row] = hashlib.blake2b(shingle_sets[row], digest_size=16).digest()
            prefix_leaders[row] = np.unique(doc_leaders[prefix_idx])
            mean_log_counts[row] = np.log(doc_counts).sum() / sizes[row]
        shared = shared.where(np.repeat(prefix_lengths > 0, shared.lengths))
        return pa.table(
            {
                "node": chunk["node"],
                "key": chunk["key"],
                "size": sizes,
                "digest": pa.array(digests, pa.binary()),
                "shared": Packed(
                    shared.values.view(np.int64), shared.offsets
                ).to_lists(),
                "leaders": pa.array(prefix_leaders, pa.list_(pa.int64())),
                "commonness": pa.array(mean_log_counts, pa.float64()),
            }
        )

    def _entries(self, chunk: pa.RecordBatch) -> pa.Table:
        """Group the chunk's terms by bucket, with each term's count and first document."""
        chunk_id = chunk["chunk"][0].as_py()
        shingle_sets, terms = self._shingles(chunk)
        order = np.argsort(terms)
        starts, counts = find_runs(terms[order])
        doc_idx = np.repeat(
            (chunk["node"].to_numpy() - chunk_id).astype(np.int32), shingle_sets.lengths
        )
        terms = terms[order[starts]]
        return _group_into_lists(
            {"bucket": terms >> 32, "chunk": np.full(len(terms), chunk_id)},
            "bucket",
            terms=terms.astype(np.int32),
            counts=counts.astype(np.int32),
            firsts=np.minimum.reduceat(doc_idx[order], starts),
        )

    def _shingles(self, chunk: pa.Table | pa.RecordBatch) -> tuple[Packed, np.ndarray]:
        text_slices = Packed.of_bytes(chunk["bytes"]).slices()
        shingle_sets = concatenate(
            [
                build_shingle_sets(text_slice, self.width)
                for _, text_slice in text_slices
            ]
        )
        return shingle_sets, (shingle_sets.values % (self.buckets << 32)).view(np.int64)


def _count_bucket(entries: pa.Table) -> pa.Table:
    """Return, per chunk, the global count and leader of each term that repeats in the corpus."""
    terms, counts, first_docs = map(
        Packed.of_lists, entries.select(["terms", "counts", "firsts"])
    )
    chunk_ids = np.repeat(entries["chunk"].to_numpy(), terms.lengths)
    order = np.argsort(terms.values)
    starts, lengths = find_runs(terms.values[order])
    totals = np.add.reduceat(counts.values[order], starts, dtype=np.int64)
    leaders = np.minimum.reduceat((chunk_ids + first_docs.values)[order], starts)
    term_idx = np.empty(len(order), np.int64)
    term_idx[order] = np.repeat(np.arange(len(starts)), lengths)
    repeated = np.flatnonzero(totals[term_idx] > 1)
    return _group_into_lists(
        {
            "bucket": np.full(len(repeated), entries["bucket"][0].as_py()),
            "chunk": chunk_ids[repeated],
        },
        "chunk",
        terms=terms.values[repeated],
        counts=totals[term_idx[repeated]],
        leaders=leaders[term_idx[repeated]],
    )


def _group_into_lists(
    key_columns: dict[str, np.ndarray], group_col: str, **columns: np.ndarray
) -> pa.Table:
    """Return one row per run of equal ``group_col`` values, collecting ``columns`` into lists."""
    starts, _ = find_runs(key_columns[group_col])
    offsets = np.append(starts, len(key_columns[group_col]))
    list_columns = {
        name: Packed(values, offsets).to_lists() for name, values in columns.items()
    }
    return pa.table(
        {name: values[starts] for name, values in key_columns.items()} | list_columns
    )
