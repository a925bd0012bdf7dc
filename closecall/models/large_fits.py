"""Fit MLlib's trees, forests and boosted trees on large datasets using blocks of binned features.

MLlib allocates objects per row: forests store a sample count and node ID for every tree, and
boosting creates a new set each round. Here a row takes a few dozen bytes regardless of the number
of trees. Hyperparameters, losses and split rules match MLlib's. Sampling is determined by the seed
and each row's key, so the model does not depend on how the data is partitioned.
"""

import math
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager
from threading import Lock

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml import Estimator, Model
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.param import Param, Params
from pyspark.ml.regression import DecisionTreeRegressor, RandomForestRegressor
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from closecall.columns import PROBABILITY
from closecall.models.binned import (
    BLOCK_ROWS,
    BLOCK_STORAGE_LEVEL,
    Tree,
    sum_tree_predictions,
    as_doubles,
    compute_bin_edges,
    binned_blocks,
    leaves,
    reuse_freed_memory,
    to_bins,
)
from closecall.models.binned_boosting import fit_boosted_trees
from closecall.models.binned_forest import grow_forest

_MAX_DEPTH = 8
_MAX_BINS = 64
_MAX_TASK_ROWS = 64 * BLOCK_ROWS
# Below these sizes, scheduling overhead exceeds a task's run time.
_MIN_TASK_ROWS = {
    GBTClassifier: 4 * BLOCK_ROWS,
    RandomForestRegressor: BLOCK_ROWS,
    DecisionTreeRegressor: BLOCK_ROWS,
}
_CORE_SHARE_PROPERTY = "closecall.coreShare"
_COMMON_PARAMS = {
    *("maxDepth", "maxBins", "minInstancesPerNode", "featureSubsetStrategy", "seed"),
    *("featuresCol", "labelCol", "cacheNodeIds", "checkpointInterval", "maxMemoryInMB"),
}
_SUPPORTED_PARAMS = {
    GBTClassifier: {*_COMMON_PARAMS, "maxIter", "stepSize", "subsamplingRate"},
    RandomForestRegressor: {*_COMMON_PARAMS, "numTrees", "predictionCol"},
    DecisionTreeRegressor: {*_COMMON_PARAMS, "leafCol", "predictionCol"},
}


@contextmanager
def core_share(spark: SparkSession, share: float) -> Iterator[None]:
    """Partition this thread's boosting jobs for a fraction of the cores; other fits use the rest.

    Boosting runs thousands of short jobs. If concurrent fits each use all cores, task startup
    overhead dominates. Partitioning does not affect the fitted trees.
    """
    sc = spark.sparkContext
    previous_share = sc.getLocalProperty(_CORE_SHARE_PROPERTY)
    sc.setLocalProperty(_CORE_SHARE_PROPERTY, str(share))
    try:
        yield
    finally:
        sc.setLocalProperty(_CORE_SHARE_PROPERTY, previous_share)


class BinnedTreesModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted tree model. Boosted trees sum to half the log odds; others average probabilities."""

    edges = Param(Params._dummy(), "edges", "each feature's name and bin edges")
    trees = Param(Params._dummy(), "trees", "each tree's features, cuts and values")
    boosted = Param(Params._dummy(), "boosted", "whether the trees were boosted")
    leafCol = Param(
        Params._dummy(), "leafCol", "the column, if any, for a single tree's leaf"
    )

    def __init__(
        self,
        edges: Iterable[tuple] = (),
        trees: Iterable[Tree] = (),
        boosted: bool = False,
        leaf_column: str = "",
    ):
        super().__init__()
        self.set(self.edges, list(edges))
        self.set(self.trees, list(trees))
        self.set(self.boosted, boosted)
        self.set(self.leafCol, leaf_column)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        features, edges = zip(*self.getOrDefault(self.edges))
        trees = [Tree(*fields) for fields in self.getOrDefault(self.trees)]
        boosted = self.getOrDefault(self.boosted)

        @arrow_udf("double")
        def predict_probability(*columns: pa.Array) -> pa.Array:
            reuse_freed_memory()
            total = sum_tree_predictions(
                np.zeros(len(columns[0])), to_bins(columns, edges), trees
            )
            return pa.array((1 + np.tanh(total)) / 2 if boosted else total / len(trees))

        @arrow_udf("double")
        def predict_leaf(*columns: pa.Array) -> pa.Array:
            return pa.array(leaves(to_bins(columns, edges), trees[0]).astype(float))

        if leaf_column := self.getOrDefault(self.leafCol):
            dataset = dataset.withColumn(
                leaf_column, predict_leaf(*as_doubles(features))
            )
        return dataset.withColumn(
            PROBABILITY, predict_probability(*as_doubles(features))
        )


class BinnedRows:
    """Training data that is binned lazily on first use and cached until ``close`` is called."""

    def __init__(
        self, df: DataFrame, features: Sequence[str], n_rows: int, n_tasks: int = 0
    ):
        self._rows = df
        self._features = features
        self._n_rows = n_rows
        self._tasks = n_tasks
        self._lock = Lock()
        self._edges = {}
        self._binned = {}
        self._forests = {}

    def can_fit(self, estimator: Estimator) -> bool:
        """Return whether ``fit`` supports the estimator and all of its parameter values."""
        supported_params = _SUPPORTED_PARAMS.get(type(estimator))
        if supported_params is None:
            return False
        params = _extract_params(estimator)
        defaults = _extract_params(type(estimator)())
        return (
            all(
                name in supported_params or value == defaults.get(name)
                for name, value in params.items()
            )
            and 0 < params["maxDepth"] <= _MAX_DEPTH
            and params["maxBins"] <= _MAX_BINS
            and ("probabilityCol" in params or params["predictionCol"] == PROBABILITY)
            and self._n_tried(estimator) is not None
        )

    def fit(self, estimator: Estimator) -> BinnedTreesModel:
        """Fit the estimator's trees on all rows. This method is thread-safe."""
        edges, blocks = self._blocks(estimator)
        feature_counts = (len(self._features), self._n_tried(estimator))
        if boosted := isinstance(estimator, GBTClassifier):
            trees = fit_boosted_trees(blocks, estimator, *feature_counts)
        else:
            with self._grown_before(estimator) as tree_cache:
                trees = grow_forest(blocks, estimator, *feature_counts, tree_cache)
        leaf_column = estimator.getLeafCol()
        return BinnedTreesModel(zip(self._features, edges), trees, boosted, leaf_column)

    def close(self) -> None:
        """Unpersist the cached blocks."""
        for blocks in self._binned.values():
            blocks.unpersist()

    def _blocks(self, estimator: Estimator) -> tuple[list[list], RDD]:
        n_bins = estimator.getMaxBins()
        n_tasks = self._tasks or self._n_tasks(estimator)
        with self._lock:
            if n_bins not in self._edges:
                self._edges[n_bins] = compute_bin_edges(
                    self._rows, self._features, self._n_rows, n_bins
                )
            if (n_bins, n_tasks) not in self._binned:
                blocks = binned_blocks(
                    self._rows, self._features, self._edges[n_bins], n_tasks
                )
                self._binned[n_bins, n_tasks] = blocks.persist(BLOCK_STORAGE_LEVEL)
            return self._edges[n_bins], self._binned[n_bins, n_tasks]

    def _n_tasks(self, estimator: Estimator) -> int:
        sc = self._rows.sparkSession.sparkContext
        cores = sc.defaultParallelism
        share = sc.getLocalProperty(_CORE_SHARE_PROPERTY)
        if share and isinstance(estimator, GBTClassifier):
            cores = max(math.floor(cores * float(share)), 1)
        full_wave_tasks = cores * math.ceil(self._n_rows / (cores * _MAX_TASK_ROWS))
        return min(
            full_wave_tasks, math.ceil(self._n_rows / _MIN_TASK_ROWS[type(estimator)])
        )

    @contextmanager
    def _grown_before(self, forest: Estimator) -> Iterator[dict[int, dict[int, Tree]]]:
        """Lock and yield the tree cache for forests differing only in size, depth or leaf size."""
        ignored_params = dict.fromkeys(("numTrees", "maxDepth", "minInstancesPerNode"))
        cache_key = frozenset((_extract_params(forest) | ignored_params).items())
        with self._lock:
            lock, tree_cache = self._forests.setdefault(cache_key, (Lock(), {}))
        with lock:
            yield tree_cache

    def _n_tried(self, estimator: Estimator) -> int | None:
        """Return the feature count per split for "all", "sqrt" or a fraction, otherwise None."""
        strategy = _extract_params(estimator).get("featureSubsetStrategy", "all")
        n_features = len(self._features)
        if strategy.startswith("0."):
            return math.ceil(float(strategy) * n_features)
        return {"all": n_features, "sqrt": math.ceil(math.sqrt(n_features))}.get(
            strategy
        )


def _extract_params(estimator: Estimator) -> dict[str, object]:
    return {param.name: value for param, value in estimator.extractParamMap().items()}
