"""Pipeline that turns raw documents into a tokenised training mix.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and
processes the full output of the previous stage. All stages but the last return rows of ``docs``
unchanged, including any extra columns. Nulls, empty texts and duplicate rows are handled as
documented by each operator, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession

from closecall.llm import queries
from closecall.llm.exact_dedup import drop_exact_duplicates
from closecall.llm.jaccard_join import drop_near_duplicates
from closecall.llm.mixing import mix_sources
from closecall.llm.quality import drop_low_quality
from closecall.sources.tables import read_table
from closecall.storage.scratch import materialize, scratch_tables


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a classifier trained on ``labels``. Keep all if there are no labels."""
    model = queries.train_quality_model(spark, docs, sf_dir)
    return drop_low_quality(docs, model, queries.QUALITY_THRESHOLD)


def dedup_exact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring ASCII case and keeping the largest id. Null counts as empty."""
    return drop_exact_duplicates(docs)


def dedup_near(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster. Texts with no words are always kept."""
    return drop_near_duplicates(docs, shingle_words=5, threshold=0.8)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop or duplicate documents to match the target source weights. Copies share an id."""
    return mix_sources(docs, queries.get_source_weights(docs), **queries.MIX_SETTINGS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's token ids, with SHA-256 digests of the ids and the decoded text."""
    return queries.tokenize_documents(docs).select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "source", "token_ids"
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", dedup_exact),
    ("ngram_jaccard_join", dedup_near),
    ("source_mixing", mix),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materialising each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    *intermediate_stages, (_, final_stage) = STAGES
    with scratch_tables(spark) as store:
        for _, stage in intermediate_stages:
            docs = store(stage(spark, docs, sf_dir))
        return materialize(final_stage(spark, docs, sf_dir))
