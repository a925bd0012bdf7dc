"""Score texts by their likelihood under a language model trained on a corpus.

The model uses context tree weighting over bytes, with an add-one smoothed word unigram model as a
baseline. Both are count tables that grow with the corpus. Neither is pruned or broadcast; lookups
go through ``term_tables``.
"""

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from closecall.llm.chunks import assign_chunks
from closecall.llm.context_tree import MAX_DEPTH, compute_code_lengths, grams
from closecall.llm.documents import get_shuffle_partitions
from closecall.llm.packed import Packed
from closecall.llm.term_tables import MAX_BUCKETS, TermLookup, count_terms
from closecall.llm.words import hash_tokens, is_word_byte, lower_ascii
from closecall.storage.scratch import Materializer, materialize, scratch_tables

DEPTH = 5
CHUNK_BYTES = 1 << 23

_END_TOKEN = 0
_CELLS_PER_PARTITION = 4
_SCORES_SCHEMA = "doc_id long, n_tokens long, n_known long, base_score double, n_bytes long, code_bits double"


@dataclass(frozen=True)
class TextModel:
    """The ``term, count`` tables for byte n-grams and tokens. Write both to persist the model."""

    depth: int
    gram_counts: DataFrame
    token_counts: DataFrame


def fit_text_model(
    docs: DataFrame, depth: int = DEPTH, *, chunk_bytes: int = CHUNK_BYTES
) -> TextModel:
    """Count the tokens and byte n-grams (a byte plus ``depth`` bytes of context) in all texts.

    ASCII letters are lowercased, null text is treated as empty, and rows are not deduplicated.
    ``chunk_bytes`` limits memory use and does not affect the result.
    """
    if not 1 <= depth <= MAX_DEPTH:
        raise ValueError(f"the depth must lie between 1 and {MAX_DEPTH}, not {depth}")
    count_dfs = (
        count_terms(docs, extractor, chunk_bytes)
        for extractor in (partial(grams, depth=depth), tokens)
    )
    return TextModel(depth, *map(materialize, count_dfs))


def score_texts(
    docs: DataFrame,
    model: TextModel,
    *,
    chunk_bytes: int = CHUNK_BYTES,
    max_buckets: int = MAX_BUCKETS,
) -> DataFrame:
    """Return each row's ``doc_id`` with its context tree and baseline metrics.

    ``score`` is the log10 probability of the text's ``n_bytes`` bytes and end-of-text marker, and
    ``bits_per_byte`` is their mean code length. Scoring does not update the model, so identical
    texts get the same score. ``base_score`` sums
    ``log10((count + 1) / (train_tokens + distinct tokens + 1))`` over the ``n_tokens`` tokens, of
    which ``n_known`` are in the vocabulary.

    Null or empty text consists of just the end marker. A model trained on no texts assigns 8 bits
    per symbol and a base score of 0. Other input columns are ignored. ``chunk_bytes`` and
    ``max_buckets`` do not affect the result.
    """
    n_train, vocab_size = model.token_counts.agg(F.sum("count"), count("*")).first()

    def get_code_lengths(requested_df: DataFrame, store: Materializer) -> DataFrame:
        return compute_code_lengths(model.gram_counts, requested_df, model.depth, store)

    def get_token_counts(*_) -> DataFrame:
        return model.token_counts.withColumnRenamed("count", "value")

    with scratch_tables(docs.sparkSession) as store:
        chunks_df = store(assign_chunks(docs, chunk_bytes))
        (total_weight,) = chunks_df.agg(F.sum("weight")).first()
        n_cells = max(
            (total_weight or 0) // chunk_bytes,
            _CELLS_PER_PARTITION * get_shuffle_partitions(docs),
        )
        scorer = _Scorer(
            TermLookup(partial(grams, depth=model.depth), n_cells, max_buckets),
            TermLookup(tokens, n_cells, max_buckets),
            (n_train or 0) + vocab_size + 1,
        )
        bits_df = scorer.by_gram.answers(
            chunks_df, get_code_lengths, store
        ).withColumnRenamed("values", "bits")
        counts_df = scorer.by_token.answers(chunks_df, get_token_counts, store)
        lookup_results_df = bits_df.unionByName(
            counts_df.withColumnRenamed("values", "counts"), allowMissingColumns=True
        )
        texts_by_chunk = chunks_df.select(
            "chunk", "node", "key.doc_id", "bytes"
        ).groupBy("chunk")
        scored_df = texts_by_chunk.cogroup(
            lookup_results_df.groupBy("chunk")
        ).applyInArrow(
            lambda chunk, lookup_results: scorer.score(chunk, lookup_results),
            _SCORES_SCHEMA,
        )
        metrics = {
            "train_tokens": lit(n_train or 0).cast("long"),
            "score": -math.log10(2) * col("code_bits"),
            "bits_per_byte": col("code_bits") / (col("n_bytes") + 1),
        }
        return materialize(scored_df.withColumns(metrics).drop("code_bits"))


def tokens(texts: Packed) -> Packed:
    """Tokenize each text into 64-bit hashes of its lowercased words, followed by an end token."""
    words, _, _ = hash_tokens(lower_ascii(texts), is_word_byte(texts.values))
    with_end_tokens = np.insert(
        words.values.view(np.int64), words.offsets[1:], _END_TOKEN
    )
    return Packed(with_end_tokens, words.offsets + np.arange(len(words) + 1))


@dataclass(frozen=True)
class _Scorer:
    by_gram: TermLookup
    by_token: TermLookup
    smoothed_total: int

    def score(self, chunk: pa.Table, lookup_results: pa.Table) -> pa.Table:
        """Aggregate a chunk's n-gram and token lookup results into per-text scores."""
        chunk = chunk.sort_by("node")
        gram_stats = [
            (bits.lengths - 1, _totals(bits, bits.values))
            for bits in self.by_gram.values(
                chunk, _select_lookup_results(lookup_results, "bits")
            )
        ]
        token_stats = [
            (
                counts.lengths,
                counts.sums(counts.values > 0),
                _totals(counts, np.log10((counts.values + 1) / self.smoothed_total)),
            )
            for counts in self.by_token.values(
                chunk, _select_lookup_results(lookup_results, "counts")
            )
        ]
        columns = map(np.concatenate, (*zip(*token_stats), *zip(*gram_stats)))
        names = ("n_tokens", "n_known", "base_score", "n_bytes", "code_bits")
        return pa.table({"doc_id": chunk["doc_id"], **dict(zip(names, columns))})


def _select_lookup_results(lookup_results: pa.Table, value_col: str) -> pa.Table:
    non_null = lookup_results.filter(lookup_results[value_col].is_valid())
    return pa.table(
        {
            "part": non_null["part"],
            "cell": non_null["cell"],
            "values": non_null[value_col],
        }
    )


def _totals(texts: Packed, values: np.ndarray) -> np.ndarray:
    return np.add.reduceat(values.astype(np.float64), texts.offsets[:-1])
