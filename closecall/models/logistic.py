"""Baseline logistic regression: standardised features, balanced class weights, unit L2 penalty."""

import logging
import math
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.ml import Estimator, Model
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.ml.param import Param, Params
from pyspark.ml.param.shared import HasInputCols, HasMaxIter
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, lit, when

from closecall.columns import FEATURES, LABEL, PROBABILITY
from closecall.functions.signals import sigmoid
from closecall.models.fitting import (
    LARGE_FIT_ROWS,
    TrainingStatistics,
    compute_training_statistics,
)
from closecall.models.newton import Problem, Solution, fit_newton
from closecall.models.scaling import standardize_columns

log = logging.getLogger(__name__)

MAX_ITERATIONS = 1000
# Keeps probabilities within about 1e-6 of the optimum. Tighter values only stall the line search.
_TOLERANCE = 1e-7
# Each iteration does little work per row, so scheduling overhead dominates smaller tasks.
_MIN_TASK_ROWS = 60_000


class Term(NamedTuple):
    """A feature's scaling parameters and its coefficient on the standardised scale."""

    feature: str
    center: float
    spread: float
    weight: float

    def log_odds(self) -> Column:
        """Return this term's contribution to a row's log odds."""
        return (col(self.feature) - self.center) * (self.weight / self.spread)


class LogisticModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """A fitted logistic regression model that scores rows with native column expressions."""

    coefficients = Param(
        Params._dummy(), "coefficients", "the intercept and the list of terms"
    )
    convergence = Param(
        Params._dummy(), "convergence", "iterations used; whether they sufficed"
    )

    def __init__(
        self,
        intercept: float = 0.0,
        terms: Iterable[Term] = (),
        iterations: int = 0,
        converged: bool = True,
    ):
        super().__init__()
        self.set(self.coefficients, [intercept, list(terms)])
        self.set(self.convergence, [iterations, converged])

    @property
    def intercept(self) -> float:
        """The log odds when every feature is at its training mean."""
        return self.getOrDefault(self.coefficients)[0]

    @property
    def terms(self) -> list[Term]:
        """The features with their scaling parameters and coefficients."""
        return [Term(*term) for term in self.getOrDefault(self.coefficients)[1]]

    @property
    def iterations(self) -> int:
        """The number of solver iterations run."""
        return self.getOrDefault(self.convergence)[0]

    @property
    def converged(self) -> bool:
        """False if the solver reached its iteration limit."""
        return self.getOrDefault(self.convergence)[1]

    def probability(self) -> Column:
        """Return the predicted probability of an up day."""
        return sigmoid(
            sum((term.log_odds() for term in self.terms), lit(self.intercept))
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn(PROBABILITY, self.probability())


class BalancedLogistic(Estimator, HasInputCols, HasMaxIter):
    """Minimise the class-balanced sum of log losses plus half the sum of squared coefficients.

    MLlib caches its own copy of the data for each fit and scans it dozens of times. Above
    ``LARGE_FIT_ROWS``, Newton's method is used instead and reaches the same optimum in a few scans
    of the materialized data.
    """

    statistics = Param(
        Params._dummy(), "statistics", "those of the training rows, if known"
    )

    def __init__(self, max_iterations: int = MAX_ITERATIONS):
        super().__init__()
        self.set(self.statistics, None)
        self.set(self.inputCols, list(FEATURES))
        self.set(self.maxIter, max_iterations)

    def fit_parts(
        self, df: DataFrame, subsets: Sequence[tuple[Column, TrainingStatistics]]
    ) -> list[LogisticModel]:
        """Fit one model per subset, each given as a filter predicate and its training statistics.

        Every subset must contain both classes. All fits use Newton's method and share their scans.
        """
        features, problems = self.getInputCols(), []
        for predicate, ((n_rows, n_up), scales, _) in subsets:
            class_weights = (n_rows / 2 / (n_rows - n_up), n_rows / 2 / n_up)
            problems.append(
                Problem(predicate, [scales[name] for name in features], class_weights)
            )
        solutions = fit_newton(df, features, problems, self.getMaxIter())
        return [
            self._model(stats, solution)
            for (_, stats), solution in zip(subsets, solutions)
        ]

    def _fit(self, dataset: DataFrame) -> LogisticModel:
        stats = self.getOrDefault(self.statistics)
        if stats is None:
            (stats,) = compute_training_statistics(
                dataset, [lit(True)], self.getInputCols()
            )
        n_rows, n_up = stats.counts
        if not stats.counts.has_both_classes:
            raise ValueError("the training rows must hold both up and down days")
        if n_rows > LARGE_FIT_ROWS:
            return self.fit_parts(dataset, [(lit(True), stats)])[0]
        scales = {name: stats.scales[name] for name in self.getInputCols()}

        # Pass constant features as exact zeros; MLlib would otherwise amplify their rounding noise.
        scaled_cols = standardize_columns(scales)
        inputs = [
            scaled_cols[name] if scale.varies else lit(0.0)
            for name, scale in scales.items()
        ]
        class_size = when(col(LABEL) == 1, float(n_up)).otherwise(float(n_rows - n_up))
        label_and_weight = [
            col(LABEL).alias("label"),
            (n_rows / 2 / class_size).alias("weight"),
        ]
        vector = array_to_vector(array(*inputs)).alias("features")
        solution = _fit_with_mllib(
            dataset.select(vector, *label_and_weight), n_rows, self.getMaxIter()
        )
        return self._model(stats, solution)

    def _model(self, stats: TrainingStatistics, solution: Solution) -> LogisticModel:
        intercept, weights, iterations = solution
        converged = iterations < self.getMaxIter()
        if not converged:
            log.warning(
                "logistic fit stopped after %d iterations without converging",
                iterations,
            )
        terms = [
            Term(
                name,
                stats.scales[name].center,
                stats.scales[name].spread,
                float(weight),
            )
            for name, weight in zip(self.getInputCols(), weights)
        ]
        return LogisticModel(intercept, terms, iterations, converged)


def _fit_with_mllib(train_df: DataFrame, n_rows: int, max_iterations: int) -> Solution:
    # MLlib divides the loss by the total weight (n_rows), so scale the penalty to match.
    model = LogisticRegression(
        weightCol="weight",
        regParam=1 / n_rows,
        standardization=False,
        maxIter=max_iterations,
        tol=_TOLERANCE,
    ).fit(train_df.coalesce(math.ceil(n_rows / _MIN_TASK_ROWS)))
    return Solution(
        model.intercept, model.coefficients.toArray(), model.summary.totalIterations
    )
