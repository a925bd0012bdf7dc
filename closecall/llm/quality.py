"""A quality classifier that uses boosted trees over document-level text statistics.

Features are computed on the executors for both training and scoring. Neither shuffles the text.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, xxhash64

from closecall.llm.boosted_trees import BoostingParams, FlatTrees, fit_trees
from closecall.llm.documents import text_bytes, hash_to_unit_interval
from closecall.llm.packed import Packed, map_texts
from closecall.llm.text_statistics import build_statistics_matrix


def fit_quality_model(
    docs: DataFrame,
    labels_df: DataFrame,
    *,
    max_rows: int = 30_000,
    boosting: BoostingParams = BoostingParams(),
) -> FlatTrees:
    """Train on documents with a ``quality`` of 0 or 1 in ``labels_df``, joined on ``doc_id``.

    At most ``max_rows`` are sampled by a hash of the id. Null, invalid and unmatched labels are
    ignored, and conflicting labels are both used. Without examples of both classes, the model
    predicts a constant score, which is 0.5 if there are no examples at all.
    """
    valid_labels_df = (
        labels_df.select("doc_id", col("quality").cast("int"))
        .filter(col("quality").isin(0, 1))
        .join(docs.select("doc_id"), "doc_id", "left_semi")
        .withColumn(
            "draw", hash_to_unit_interval(xxhash64(lit(boosting.seed), "doc_id"))
        )
    )
    # Downsample first to reduce the number of rows each task sends to the global limit.
    downsampled_df = valid_labels_df.filter(
        col("draw") * valid_labels_df.count() < max_rows
    ).distinct()
    train_labels_df = downsampled_df.orderBy("draw", "quality").limit(max_rows)
    statistics = map_texts(
        text_bytes(), _compute_text_statistics, "array<float>"
    ).alias("statistics")
    train_table = (
        docs.select("doc_id", "text")
        .join(broadcast(train_labels_df), "doc_id")
        .select("draw", "quality", statistics)
        .distinct()
        .orderBy("draw", "quality", "statistics")
        .limit(max_rows)
        .toArrow()
    )
    features = Packed.of_lists(train_table["statistics"]).values.reshape(
        len(train_table) or 1, -1
    )
    return fit_trees(features, train_table["quality"].to_numpy(), boosting)


def quality_score(model: FlatTrees) -> Column:
    """Return the predicted probability of label 1 for ``text``. Null is scored as empty text."""

    def score(texts: Packed) -> pa.Array:
        return pa.array(model.probabilities(build_statistics_matrix(texts)))

    return map_texts(text_bytes(), score, "double")


def score_quality(
    docs: DataFrame, model: FlatTrees, threshold: float = 0.5
) -> DataFrame:
    """Add ``score`` and ``predicted``, which is 1 if ``score >= threshold`` and 0 otherwise."""
    scored_df = docs.withColumn("score", quality_score(model))
    return scored_df.withColumn("predicted", (col("score") >= threshold).cast("int"))


def drop_low_quality(
    docs: DataFrame, model: FlatTrees, threshold: float = 0.5
) -> DataFrame:
    """Return the rows for which ``score_quality`` predicts 1, unchanged and not deduplicated."""
    return docs.filter(quality_score(model) >= threshold)


def _compute_text_statistics(texts: Packed) -> pa.Array:
    matrix = build_statistics_matrix(texts)
    return Packed(
        matrix.ravel(), np.arange(len(texts) + 1) * matrix.shape[1]
    ).to_lists()
