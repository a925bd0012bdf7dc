"""Count the terms in a corpus, and look up each text's terms in an arbitrarily large table.

A term is a 64-bit integer, such as a byte n-gram or a word hash. A text has up to one term per
byte, far too many to explode into rows, so lookups are deduplicated within each chunk of text:

1. Each chunk hash-partitions its distinct terms into buckets and emits one request per bucket. When
   chunks outnumber buckets, each bucket is salted into several cells. This keeps a cell about the
   size of a chunk, even if a term occurs in every text.
2. The distinct terms of each cell become rows, which Spark joins to the lookup table.
3. Each cell returns only the values for each request, in the order of the requested terms.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from closecall.llm.documents import text_bytes
from closecall.llm.hashing import mix64
from closecall.llm.packed import Packed, lengths_to_offsets, run_start_mask, find_runs
from closecall.storage.scratch import Materializer, scratch_tables

# Extracts the signed 64-bit terms of each text in a batch. Every text has at least one term.
type TermsOf = Callable[[Packed], Packed]

# With more buckets, a chunk's term lists would be so short that per-row overhead would dominate.
MAX_BUCKETS = 4096


def count_terms(docs: DataFrame, extract_terms: TermsOf, chunk_bytes: int) -> DataFrame:
    """Return ``term, count`` over all texts, pre-aggregating each chunk before the shuffle."""

    def count_per_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, chunk in Packed.of_bytes(batch["bytes"]).slices(chunk_bytes):
                terms = np.concatenate(
                    [extract_terms(texts).values for _, texts in chunk.slices()]
                )
                terms.sort()
                starts, counts = find_runs(terms)
                yield pa.record_batch({"term": terms[starts], "count": counts})

    partial_counts = docs.select(text_bytes().alias("bytes")).mapInArrow(
        count_per_chunk, "term long, count long"
    )
    return partial_counts.groupBy("term").agg(F.sum("count").alias("count"))


@dataclass(frozen=True)
class TermLookup:
    """Distributed lookup for one kind of term, shuffled into roughly ``cells`` groups."""

    terms_of: TermsOf
    cells: int
    max_buckets: int = MAX_BUCKETS

    def answers(
        self,
        chunks: DataFrame,
        build_table: Callable[[DataFrame, Materializer], DataFrame],
        materialize: Materializer,
    ) -> DataFrame:
        """Look up the terms in ``chunks`` and materialize ``chunk, part, cell, values``.

        ``chunks`` is the materialized output of ``assign_chunks``.
        ``build_table(terms, materialize)`` returns one ``term, value`` row per requested term; its
        input may contain duplicates. Terms missing from its result default to 0.
        """
        with scratch_tables(chunks.sparkSession) as materialize_temp:
            request_schema = "chunk long, part long, cell long, terms array<long>"
            requests = chunks.select("chunk", "node", "bytes").mapInArrow(
                self._questions, request_schema
            )
            by_cell = materialize_temp(requests).groupBy("cell")
            cell_terms = materialize_temp(
                by_cell.applyInArrow(_distinct_terms, "cell long, term long")
            )
            table = build_table(cell_terms.select("term"), materialize_temp)
            term_values = cell_terms.join(table.hint("merge"), "term", "left").fillna(
                0, ["value"]
            )
            value_type = table.schema["value"].dataType.simpleString()
            schema = f"chunk long, part long, cell long, values array<{value_type}>"
            return materialize(
                by_cell.cogroup(term_values.groupBy("cell")).applyInArrow(
                    _attach_lookup_values, schema
                )
            )

    def values(self, chunk: pa.Table, responses: pa.Table) -> Iterator[Packed]:
        """Yield each text's term values, one slice at a time, for a chunk sorted by ``node``."""
        responses = responses.sort_by([("part", "ascending"), ("cell", "ascending")])
        texts = Packed.of_bytes(chunk["bytes"])
        value_lists = Packed.of_lists(responses["values"])
        parts = responses["part"].to_numpy()
        starts, sizes = find_runs(parts)
        row_ranges = pairwise(
            [*np.searchsorted(chunk["node"].to_numpy(), parts[starts]), len(texts)]
        )
        for (row_start, row_end), start, size in zip(row_ranges, starts, sizes):
            response_values = value_lists.between(start, start + size).values
            yield from self._spread(texts.between(row_start, row_end), response_values)

    def _questions(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield lookup requests for each separately read part of a chunk, keyed by its first node."""
        for batch in batches:
            for start, size in zip(*find_runs(batch["chunk"].to_numpy())):
                rows = batch.slice(start, size)
                chunk = rows["chunk"][0].as_py()
                part = rows["node"][0].as_py()
                slices = Packed.of_bytes(rows["bytes"]).slices()
                terms = _unique_values(
                    *(
                        _unique_values(self.terms_of(texts).values)
                        for _, texts in slices
                    )
                )
                order, bucket_sizes = self._dealt(terms)
                nonempty_buckets = np.flatnonzero(bucket_sizes)
                salt = int(mix64(np.array([part], np.uint64))[0]) % math.ceil(
                    self.cells / len(bucket_sizes)
                )
                yield pa.record_batch(
                    {
                        "chunk": np.full(len(nonempty_buckets), chunk),
                        "part": np.full(len(nonempty_buckets), part),
                        "cell": salt * len(bucket_sizes) + nonempty_buckets,
                        "terms": Packed(
                            terms[order],
                            lengths_to_offsets(bucket_sizes[nonempty_buckets]),
                        ).to_lists(),
                    }
                )

    def _spread(self, part: Packed, response_values: np.ndarray) -> Iterator[Packed]:
        """Map the values of a part's distinct terms back to every occurrence of those terms."""
        slices = []
        for _, texts in part.slices():
            terms = self.terms_of(texts)
            distinct, inverse = np.unique(terms.values, return_inverse=True)
            slices.append((distinct, Packed(inverse.astype(np.int32), terms.offsets)))
        requested_terms = _unique_values(*(distinct for distinct, _ in slices))
        values = np.empty_like(response_values)
        values[self._dealt(requested_terms)[0]] = response_values
        for distinct, inverse in slices:
            yield Packed(
                values[np.searchsorted(requested_terms, distinct)][inverse.values],
                inverse.offsets,
            )

    def _dealt(self, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices that sort the terms by hash bucket, and the size of each bucket."""
        n_buckets = min(self.cells, self.max_buckets)
        buckets = (mix64(terms.view(np.uint64)) % np.uint64(n_buckets)).astype(
            np.min_scalar_type(n_buckets)
        )
        return np.argsort(buckets, kind="stable"), np.bincount(
            buckets, minlength=n_buckets
        )


def _unique_values(*arrays: np.ndarray) -> np.ndarray:
    values = np.concatenate(arrays)
    values.sort()
    return values[run_start_mask(values)]


def _distinct_terms(asked: pa.Table) -> pa.Table:
    terms = _unique_values(Packed.of_lists(asked["terms"]).values)
    return pa.table(
        {"cell": np.full(len(terms), asked["cell"][0].as_py()), "term": terms}
    )


def _attach_lookup_values(asked: pa.Table, found: pa.Table) -> pa.Table:
    term_lists = Packed.of_lists(asked["terms"])
    lookup = found.sort_by("term")
    values = lookup["value"].to_numpy()[
        np.searchsorted(lookup["term"].to_numpy(), term_lists.values)
    ]
    request_keys = asked.select(["chunk", "part", "cell"])
    return request_keys.append_column(
        "values", Packed(values, term_lists.offsets).to_lists()
    )
