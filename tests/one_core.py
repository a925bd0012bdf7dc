"""Seeded model fits on synthetic data. Run as a module to save scores from a single-core session."""

import sys

import numpy as np
from pyspark.sql import SparkSession
from pyspark.sql.functions import col, date_add, lit, pmod, xxhash64

from closecall.models import trees
from closecall.models.fitting import fit_all, with_probabilities
from closecall.session import build_session
from tests.brute_force import sort_by_symbol_and_date
from tests.builders import day

FEATURES = ("ret_lag1", "ret_lag2", "mom_10")


def compute_seeded_scores(spark: SparkSession) -> np.ndarray:
    """Return random forest and subsampled boosting scores, fit on enough rows for three partitions."""

    def hash_noise(name: str):
        return pmod(xxhash64("id", lit(name)), lit(1000)) / 1000

    train_df = spark.range(40_000).select(
        (col("id") % 40).cast("string").alias("symbol"),
        date_add(lit(day(0)), (col("id") / 40).cast("int")).alias("date"),
        *(hash_noise(name).alias(name) for name in FEATURES),
        (sum(map(hash_noise, FEATURES)) > 3 * hash_noise("label"))
        .cast("int")
        .alias("y_up"),
    )
    models = {
        "forest": trees.random_forest().setParams(numTrees=5, maxDepth=3),
        "boosting": trees.boosted_trees(rounds=3, depth=2, rate=0.1, sampling=0.8),
    }
    scored_df = with_probabilities(
        train_df.where("symbol = '0'"), fit_all(models, train_df, FEATURES)
    )
    return sort_by_symbol_and_date(scored_df)[list(models)].to_numpy()


if __name__ == "__main__":
    np.save(
        sys.argv[1],
        compute_seeded_scores(build_session("local[1]", {"spark.log.level": "ERROR"})),
    )
