"""Queries that run each corpus operator on the full ``documents`` or ``conversations`` table."""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array_join, col, crc32, length, lit, sha2, size

from closecall.llm import bpe
from closecall.llm.boosted_trees import FlatTrees
from closecall.llm.conversation_repair import repair_conversations
from closecall.llm.documents import text_bytes
from closecall.llm.exact_dedup import mark_exact_duplicates
from closecall.llm.filter_audit import audit_filters
from closecall.llm.filter_rules import RULES, evaluate_filter_rules
from closecall.llm.jaccard_join import group_near_duplicates
from closecall.llm.language_id import fit_language_model, identify_languages
from closecall.llm.line_dedup import drop_repeated_lines
from closecall.llm.lm_scoring import fit_text_model, score_texts
from closecall.llm.mixing import Source, list_sources, plan_mix
from closecall.llm.quality import fit_quality_model, score_quality
from closecall.llm.sharding import assign_shards
from closecall.llm.suffix_dedup import remove_repeated_passages
from closecall.sources.tables import read_table

QUALITY_THRESHOLD = 0.3
SHARDS = 24
MIX_SETTINGS = {"budget": 1.5, "max_copies": 2}
# Assigned round-robin to the sources, sorted by name.
_SOURCE_WEIGHTS = (3, 1, 2)
_RECORD_HEADER_BYTES = 8


def bpe_round_trip(
    spark: SparkSession, data_dir: str, ranks_path: str | None = None
) -> DataFrame:
    """Return each document's token count and digests of its token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return tokenize_documents(docs, ranks_path).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256"
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen lines and runs of lines from each document."""
    deduplicated = drop_repeated_lines(read_table(spark, data_dir, "documents"))
    return deduplicated.select(
        "doc_id", "n_lines", "n_removed", "n_in_runs", "removed_runs", "text"
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out one of four folds from training."""
    docs = read_table(spark, data_dir, "documents").withColumn(
        "held_out", _in_fold(2, of=4)
    )
    model = fit_language_model(docs.filter("NOT held_out"))
    return identify_languages(docs, model).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def suffix_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove all repeated 200-byte passages and summarize the result for each document."""
    deduplicated = remove_repeated_passages(
        read_table(spark, data_dir, "documents"), min_bytes=200
    )
    n_bytes = length(text_bytes()).cast("long")
    return deduplicated.select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a shard and slot. Shards are balanced by row count and fixed in number."""
    sized_docs = read_table(spark, data_dir, "documents").withColumns(
        {
            "size": length(text_bytes()).cast("long") + _RECORD_HEADER_BYTES,
            "text_crc32": crc32(text_bytes()),
        }
    )
    return assign_shards(sized_docs, SHARDS).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("rows").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def jaccard_join(
    spark: SparkSession, data_dir: str, *, count_links: bool = False
) -> DataFrame:
    """Return each document's near-duplicate group and one link connecting it to that group.

    Uses four-word shingles and a Jaccard threshold of 0.85. ``count_links`` adds each document's
    total link count, which is expensive for large groups.
    """
    docs = read_table(spark, data_dir, "documents")
    groups = group_near_duplicates(
        docs, shingle_words=4, threshold=0.85, show_links=True, count_links=count_links
    )
    return groups.drop("kept", "key")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out one of five label folds from training."""
    docs = read_table(spark, data_dir, "documents")
    scored = score_quality(
        docs, train_quality_model(spark, docs, data_dir), QUALITY_THRESHOLD
    )
    return scored.select(
        "doc_id", _in_fold(0, of=5).alias("held_out"), "score", "predicted"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mark exact duplicates, ignoring ASCII case, and identify the copy to keep."""
    marked = mark_exact_duplicates(read_table(spark, data_dir, "documents"))
    return marked.withColumnRenamed("digest", "text_sha256")


def source_mixing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document for a mix 1.5 times the corpus size."""
    docs = read_table(spark, data_dir, "documents")
    plan = plan_mix(docs, get_source_weights(docs), **MIX_SETTINGS)
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id", "size", "source_size", "target", sampled_words, "rate", "copies"
    )


def lm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with language models, holding out one of seven folds from training."""
    docs = read_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=7)
    return score_texts(docs, fit_text_model(docs.filter(~held_out))).select(
        "doc_id",
        held_out.alias("held_out"),
        *("n_tokens", "n_known", "train_tokens", "base_score"),
        *("score", "n_bytes", "bits_per_byte"),
    )


def filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what the five filters A to E remove per language, for all 120 filter orders."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    audit = audit_filters(
        evaluate_filter_rules(docs, labels, part=col("lang")),
        failures=dict(zip("ABCDE", map(col, RULES))),
        part=col("part"),
        marks={name: col(name) for name in ("good", "toxic")},
    )
    return audit.withColumn("filter_order", array_join("filter_order", "")).drop(
        "filter"
    )


def repaired_conversations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the minimum-cost repair to each conversation and renumber its turns."""
    edits = repair_conversations(read_table(spark, data_dir, "conversations"))
    repaired = edits.filter("position IS NOT NULL")
    return repaired.select(
        "conv_id", col("position").alias("turn"), "role", "text", "edit"
    )


def tokenize_documents(docs: DataFrame, ranks_path: str | None = None) -> DataFrame:
    """Add ``token_ids``, ``n_tokens`` and digests for verifying the encode/decode round trip."""
    return bpe.encode_verified(docs, bpe.Tokenizer(bpe.read_ranks(ranks_path)))


def train_quality_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> FlatTrees:
    """Fit boosted trees on the ``labels`` table, holding out one of five folds."""
    labels = read_table(spark, data_dir, "labels")
    return fit_quality_model(docs, labels.filter(~_in_fold(0, of=5)))


def get_source_weights(docs: DataFrame) -> dict[Source, float]:
    """Return the mixing weight of each source in ``docs``."""
    return dict(zip(list_sources(docs), cycle(_SOURCE_WEIGHTS)))


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` modulo ``of`` equals ``fold``. False for null ids."""
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
