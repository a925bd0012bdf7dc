"""Weighted logistic regression with a unit L2 penalty, fitted in a few scans without caching.

Each scan aggregates the loss, gradient and Hessian, whose sizes depend only on the feature count.
Reading the data costs far more than aggregating it, so fits on overlapping subsets share scans.
"""

import operator
from collections.abc import Generator, Iterator, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, lit

from closecall.columns import LABEL
from closecall.models.binned import as_doubles, reuse_freed_memory
from closecall.models.scaling import Scale

# The penalised loss, gradient and Hessian at a given coefficient vector.
type Objective = tuple[float, np.ndarray, np.ndarray]

# Stop after a step whose predicted relative decrease in the objective is below this tolerance.
_MIN_GAIN = 1e-11


class Problem(NamedTuple):
    """The inputs to one fit: a row predicate, feature scales and (down, up) class weights."""

    holds_row: Column
    scales: Sequence[Scale]
    class_weights: tuple[float, float]


class Solution(NamedTuple):
    """The fitted intercept and coefficients, with the iteration count."""

    intercept: float
    weights: np.ndarray
    iterations: int


def fit_newton(
    df: DataFrame,
    features: Sequence[str],
    problems: Sequence[Problem],
    max_iterations: int,
) -> list[Solution]:
    """Solve each problem on the rows matching its predicate. The intercept is not penalised."""
    solvers = [_newton_steps(1 + len(features), max_iterations) for _ in problems]
    candidates = dict(enumerate(map(next, solvers)))
    solutions = {}
    while candidates:
        objectives = _evaluate_objectives(
            df, features, [(problems[i], beta) for i, beta in candidates.items()]
        )
        for index, objective in zip(list(candidates), objectives):
            try:
                candidates[index] = solvers[index].send(objective)
            except StopIteration as stop:
                solutions[index] = stop.value
                del candidates[index]
    return [solutions[index] for index in range(len(problems))]


def _newton_steps(
    n_coefs: int, max_iterations: int
) -> Generator[np.ndarray, Objective, Solution]:
    """Yield candidate coefficients and receive the objective at each through ``send``."""
    beta, iterations = np.zeros(n_coefs), 0
    loss, gradient, hessian = yield beta
    while iterations < max_iterations:
        step = np.linalg.solve(hessian, gradient)
        iterations = iterations + 1
        if gradient @ step < _MIN_GAIN * loss:
            beta = beta - step
            break
        while (candidate_objective := (yield beta - step))[0] > loss * (1 + _MIN_GAIN):
            step /= 2
        beta, (loss, gradient, hessian) = beta - step, candidate_objective
    return Solution(float(beta[0]), beta[1:], iterations)


def _evaluate_objectives(
    df: DataFrame,
    features: Sequence[str],
    candidates: Sequence[tuple[Problem, np.ndarray]],
) -> list[Objective]:
    """Evaluate each problem's objective at its candidate coefficients in a single scan."""
    n_coefs = 1 + len(features)
    params = [
        (*_build_scaling_matrix(problem.scales), problem.class_weights, beta)
        for problem, beta in candidates
    ]

    def aggregate_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        reuse_freed_memory()
        totals = np.zeros((len(params), 1 + n_coefs + n_coefs**2))
        for batch in batches:
            labels, *columns = (c.to_numpy(zero_copy_only=False) for c in batch.columns)
            x_raw = np.stack([np.ones(len(labels)), *columns[: n_coefs - 1]])
            masks = columns[n_coefs - 1 :]
            for sums, mask, (centers, spreads, (down_weight, up_weight), beta) in zip(
                totals, masks, params
            ):
                x = (x_raw.compress(mask, axis=1) - centers) / spreads
                y = labels[mask]
                margin = beta @ x
                weight = np.where(y == 1, up_weight, down_weight)
                p = (1 + np.tanh(margin / 2)) / 2
                loss = np.logaddexp(0, margin) - y * margin
                x_weighted = x * np.sqrt(weight * p * (1 - p))
                sums += np.r_[
                    weight @ loss,
                    x @ (weight * (p - y)),
                    (x_weighted @ x_weighted.T).ravel(),
                ]
        yield pa.record_batch({"sums": [totals.ravel()]})

    predicates = [problem.holds_row for problem, _ in candidates]
    mask_cols = (
        coalesce(predicate, lit(False)).alias(f"_in{i}")
        for i, predicate in enumerate(predicates)
    )
    train_df = df.where(reduce(operator.or_, predicates)).select(
        LABEL, *as_doubles(features), *mask_cols
    )
    partial_sums = train_df.mapInArrow(
        aggregate_partition, "sums array<double>"
    ).collect()
    global_sums = np.sum([row.sums for row in partial_sums], axis=0)
    penalty = np.r_[0.0, np.ones(n_coefs - 1)]
    if not np.isfinite(global_sums).all():
        raise ValueError("features and labels must be finite")
    return [
        (
            sums[0] + penalty @ beta**2 / 2,
            sums[1 : 1 + n_coefs] + penalty * beta,
            sums[1 + n_coefs :].reshape(n_coefs, n_coefs) + np.diag(penalty),
        )
        for sums, (_, beta) in zip(global_sums.reshape(len(candidates), -1), candidates)
    ]


def _build_scaling_matrix(scales: Sequence[Scale]) -> np.ndarray:
    """Return centre and spread column vectors, intercept first. Constant features scale to zero."""
    pairs = [
        (scale.center, scale.spread if scale.varies else np.inf) for scale in scales
    ]
    return np.array([(0.0, 1.0), *pairs]).T[:, :, None]
