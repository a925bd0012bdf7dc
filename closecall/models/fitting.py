"""Fit any MLlib classifier to training data and extract its predicted probability of an up day."""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import closing, contextmanager, nullcontext
from functools import partial
from typing import NamedTuple

from pyspark import inheritable_thread_target
from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param.shared import HasOutputCol
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    avg,
    bit_xor,
    col,
    count,
    count_if,
    posexplode,
    posexplode_outer,
    stddev_pop,
    xxhash64,
)

from closecall.columns import BAR_KEY, FEATURES, LABEL, PROBABILITY, require_columns
from closecall.models.large_fits import BinnedRows
from closecall.models.scaling import Scale
from closecall.storage.scratch import cached, enable_checkpoints

type ModelSpec = Estimator | Callable[[], Estimator]

# An MLlib fit is a sequence of short jobs, so running several concurrently keeps the cluster busy.
MAX_CONCURRENT_FITS = 6

# Session config key that sets a job-wide default for the ``partitions`` argument of ``fit``.
PARTITIONS_CONF_KEY = "spark.closecall.fitPartitions"

# Above this row count, MLlib's per-row caching costs more than its job overhead.
LARGE_FIT_ROWS = 100_000

# More rows would produce oversized cache blocks, as a forest stores a sample count per row and tree.
_MAX_TASK_ROWS = 250_000
_MIN_TASK_ROWS = 4_000
_MLLIB_COLUMNS = ("features", "rawPrediction", "probability", "prediction")


class LabelCounts(NamedTuple):
    """The total row count and the number of up days."""

    n_rows: int
    n_up: int

    @property
    def has_both_classes(self) -> bool:
        """Whether both classes are present, as required to fit or evaluate a classifier."""
        return 0 < self.n_up < self.n_rows

    @property
    def up_rate(self) -> float:
        """The fraction of rows that are up days."""
        return self.n_up / self.n_rows


def count_labels(df: DataFrame) -> LabelCounts:
    """Count all rows and those labelled as up days."""
    return LabelCounts(*df.agg(count("*"), count_if(col(LABEL) == 1)).first())


class TrainingStatistics(NamedTuple):
    """Summary statistics of the training data, needed before fitting.

    ``checksum`` changes with any key, close, label or feature value, but is independent of row order.
    """

    counts: LabelCounts
    scales: dict[str, Scale]
    checksum: int = 0


def compute_training_statistics(
    df: DataFrame, conditions: Sequence[Column], features: Sequence[str]
) -> list[TrainingStatistics]:
    """Compute statistics for the rows matching each of the ``conditions``, in a single scan."""
    # A single aggregate over every feature's moments is too wide for efficient code generation.
    values = posexplode_outer(array(*features).cast("array<double>")).alias(
        "_at", "_value"
    )
    moments = [avg("_value"), stddev_pop("_value")]
    memberships = posexplode(array(*conditions).cast("array<boolean>")).alias(
        "_part", "_inside"
    )
    identity_cols = [name for name in (*BAR_KEY, "close") if name in df.columns]
    totals = (
        df.withColumn("_hash", xxhash64(*identity_cols, LABEL, *features))
        .select(LABEL, *features, "_hash", memberships)
        .where("_inside")
        .select("_part", LABEL, "_hash", values)
        .groupBy("_part", "_at")
        .agg(count("*"), count_if(col(LABEL) == 1), bit_xor("_hash"), *moments)
    )
    statistics = [TrainingStatistics(LabelCounts(0, 0), {})] * len(conditions)
    for subset, feature_index, n_rows, n_up, checksum, *scale in sorted(
        totals.collect()
    ):
        feature_scale = {features[feature_index]: Scale(*scale)} if features else {}
        statistics[subset] = TrainingStatistics(
            LabelCounts(n_rows, n_up),
            statistics[subset].scales | feature_scale,
            checksum,
        )
    return statistics


class UpProbability(
    Transformer, HasOutputCol, DefaultParamsReadable, DefaultParamsWritable
):
    """Replace a classifier's output columns with its predicted probability of an up day."""

    def __init__(self, output: str = PROBABILITY):
        super().__init__()
        self.set(self.outputCol, output)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        if "probability" in dataset.columns:
            probability = vector_to_array(col("probability"))[1]
        elif PROBABILITY in dataset.columns:
            probability = col(PROBABILITY)
        else:
            raise ValueError("the model gives no probabilities")
        cols_to_drop = {*_MLLIB_COLUMNS, PROBABILITY} - {self.getOutputCol()}
        return dataset.withColumn(self.getOutputCol(), probability).drop(*cols_to_drop)


def with_probabilities(df: DataFrame, models: Mapping[str, Transformer]) -> DataFrame:
    """Add a probability column named after each fitted model, in a single scan."""
    for name, model in models.items():
        df = UpProbability(name).transform(model.transform(df))
    return df


def build(model: ModelSpec) -> Estimator:
    """Create a new estimator by calling a factory or copying an existing estimator."""
    return model.copy() if isinstance(model, Estimator) else model()


def fit(
    model: ModelSpec,
    train: DataFrame,
    features: Sequence[str] = FEATURES,
    *,
    partitions: int | None = None,
    statistics: TrainingStatistics | None = None,
    shared: BinnedRows | None = None,
) -> Transformer:
    """Fit a new model whose ``transform`` adds ``proba_up`` to a DataFrame with the feature columns.

    An estimator with ``inputCols`` receives the feature column names, and one with ``featuresCol``
    receives an assembled vector. Any other, such as a ``Pipeline``, must select its own features.

    MLlib seeds its sampling per partition, so ``partitions`` affects a tree model just as its seed
    does. The default depends only on the row count, so results are reproducible across clusters.
    Pass precomputed ``statistics`` to avoid a scan, and ``shared`` blocks to avoid a copy.

    Tree models with more than ``LARGE_FIT_ROWS`` training rows are fitted by ``large_fits``.
    """
    with fitter(
        model, train, features, partitions, statistics, shared
    ) as fit_with_params:
        return fit_with_params({})


@contextmanager
def fitter(
    model: ModelSpec,
    train: DataFrame,
    features: Sequence[str],
    partitions: int | None = None,
    statistics: TrainingStatistics | None = None,
    shared: BinnedRows | None = None,
    large: bool = False,
) -> Iterator[Callable[[Mapping[str, object]], Transformer]]:
    """Prepare the data once and yield a function that fits the model with parameter overrides.

    If ``large`` is true, tree models are fitted by ``large_fits`` regardless of the row count.
    """
    require_columns(train, [*features, LABEL])
    enable_checkpoints(train.sparkSession)
    base = build(model)
    if base.hasParam("inputCols"):
        extra_params = {"statistics": statistics} if base.hasParam("statistics") else {}
        configured = copy_with_params(
            base, {"inputCols": list(features), **extra_params}
        )
        yield lambda params: copy_with_params(configured, params).fit(train)
    elif not base.hasParam("featuresCol"):
        yield lambda params: PipelineModel(
            [copy_with_params(base, params).fit(train), UpProbability()]
        )
    else:
        assembler = VectorAssembler(inputCols=list(features), outputCol="features")
        configured = copy_with_params(
            base, {"featuresCol": "features", "labelCol": LABEL}
        )
        n_rows = statistics.counts.n_rows if statistics else train.count()
        n_partitions = partitions or _get_configured_partitions(train)
        repartitioned = _repartition_deterministically(
            train, n_partitions or default_partitions(n_rows)
        )
        binned_context = closing(BinnedRows(train, features, n_rows, n_partitions))
        with (
            cached(
                assembler.transform(repartitioned).select("features", LABEL)
            ) as vectors,
            nullcontext(shared) if shared else binned_context as binned,
        ):

            def fit_with_params(params: Mapping[str, object]) -> Transformer:
                estimator = copy_with_params(configured, params)
                if (large or n_rows > LARGE_FIT_ROWS) and binned.can_fit(estimator):
                    return PipelineModel([binned.fit(estimator)])
                return PipelineModel(
                    [assembler.copy(), estimator.fit(vectors), UpProbability()]
                )

            yield fit_with_params


def copy_with_params(estimator: Estimator, params: Mapping[str, object]) -> Estimator:
    """Return a copy of the estimator with the named parameters overridden."""
    return estimator.copy(
        {estimator.getParam(name): value for name, value in params.items()}
    )


def fit_all(
    models: Mapping[str, ModelSpec],
    train: DataFrame,
    features: Sequence[str] = FEATURES,
    statistics: TrainingStatistics | None = None,
) -> dict[str, Transformer]:
    """Fit several models concurrently on the same training data.

    If ``statistics`` is provided, large tree models share one binned copy of the data.
    """
    shared = None
    if statistics:
        shared = BinnedRows(
            train, features, statistics.counts.n_rows, _get_configured_partitions(train)
        )
    fit_one = partial(
        fit, train=train, features=features, statistics=statistics, shared=shared
    )
    with closing(shared) if shared else nullcontext():
        return dict(
            zip(models, map_concurrently(train.sparkSession, fit_one, models.values()))
        )


def map_concurrently[T, R](
    spark: SparkSession, func: Callable[[T], R], items: Iterable[T]
) -> list[R]:
    """Map a function that starts Spark jobs over items in a bounded thread pool, preserving order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_FITS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]


def default_partitions(n_rows: int) -> int:
    """Return a partition count that scales with ``sqrt(n_rows)``, subject to a partition size cap."""
    return max(
        math.isqrt(n_rows // _MIN_TASK_ROWS), math.ceil(n_rows / _MAX_TASK_ROWS), 1
    )


def _get_configured_partitions(train: DataFrame) -> int:
    return int(train.sparkSession.conf.get(PARTITIONS_CONF_KEY, "0"))


def _repartition_deterministically(train: DataFrame, partitions: int) -> DataFrame:
    """Hash-partition and sort rows by key, so seeded sampling is reproducible on task retries."""
    return train.repartition(partitions, *BAR_KEY).sortWithinPartitions(*BAR_KEY)
