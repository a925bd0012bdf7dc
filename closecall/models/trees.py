"""Tree-based estimators and their hyperparameters.

The decision tree and random forest are MLlib regressors on the 0/1 label. The label's variance is
half its Gini impurity, so they choose Gini splits, and a leaf's mean is its fraction of up days.
MLlib's tree classifiers would merge sibling leaves that predict the same class, losing the ranking.

Split candidates are ``bins`` quantiles of each feature, which MLlib computes from a seeded sample.
"""

import logging

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor

from closecall.columns import PROBABILITY

log = logging.getLogger(__name__)

SEED = 0
BINS = 32
# Random forest hyperparameter grid, listed in tie-breaking order.
FOREST_GRID = {
    "maxDepth": (4, 6, 8),
    "minInstancesPerNode": (20, 50),
    "numTrees": (200, 400),
}


def decision_tree(bins: int = BINS) -> DecisionTreeRegressor:
    """Create a decision tree of depth 5 with at least 50 rows per leaf."""
    return DecisionTreeRegressor(
        maxDepth=5,
        minInstancesPerNode=50,
        maxBins=bins,
        seed=SEED,
        predictionCol=PROBABILITY,
    )


def random_forest(bins: int = BINS) -> RandomForestRegressor:
    """Create a forest of 300 bootstrapped trees of depth 6 with at least 50 rows per leaf."""
    return RandomForestRegressor(
        numTrees=300,
        maxDepth=6,
        minInstancesPerNode=50,
        maxBins=bins,
        featureSubsetStrategy="sqrt",
        seed=SEED,
        cacheNodeIds=True,
        # Cap per-task memory for split statistics, as several deep forests may train concurrently.
        maxMemoryInMB=64,
        predictionCol=PROBABILITY,
    )


def gradient_boosting() -> GBTClassifier:
    """Create a log-loss GBT: 200 rounds, depth 3, learning rate 0.05, no subsampling."""
    return boosted_trees(rounds=200, depth=3, rate=0.05)


def subsampled_boosting() -> GBTClassifier:
    """Create a GBT: 500 rounds, depth 4, learning rate 0.03, 90% row and feature subsampling."""
    log.warning(
        "subsampled boosting: leaf values carry no squared penalty, as MLlib has none"
    )
    return boosted_trees(rounds=500, depth=4, rate=0.03, sampling=0.9)


def backtest_boosting() -> GBTClassifier:
    """Create a GBT: 300 rounds, depth 4, learning rate 0.05, 80% row and feature subsampling."""
    return boosted_trees(rounds=300, depth=4, rate=0.05, sampling=0.8)


def boosted_trees(
    rounds: int, depth: int, rate: float, sampling: float = 1.0, bins: int = BINS
) -> GBTClassifier:
    """Create a log-loss GBT classifier that samples rows per round and features per split.

    ``rate`` is the learning rate, as a fraction of a Newton step in log odds near p = 0.5. MLlib's
    step is twice as large, so the rate is halved. MLlib applies no shrinkage to its first tree.
    """
    return GBTClassifier(
        maxIter=rounds,
        maxDepth=depth,
        maxBins=bins,
        stepSize=rate / 2,
        subsamplingRate=sampling,
        featureSubsetStrategy="all" if sampling == 1 else str(sampling),
        seed=SEED,
    )
