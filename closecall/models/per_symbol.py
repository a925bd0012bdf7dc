"""Fit a separate logistic regression baseline for each symbol.

MLlib would launch a series of Spark jobs for each of these many small models. A symbol has at most
one row per day, so each symbol is instead fitted within a single task, using a few Newton steps on
the same objective as ``BalancedLogistic``.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, row_number, try_divide, when

from closecall.columns import BAR_KEY, FEATURES, LABEL, PROBABILITY, require_columns
from closecall.functions.series import (
    lag_by_symbol,
    expanding_window,
    ordered_window,
    unbounded_window,
)
from closecall.models.logistic import MAX_ITERATIONS
from closecall.models.scaling import MIN_STDDEV
from closecall.operators.splits import (
    FOLD_GAP,
    N_FOLDS,
    TEST_SIZE,
    Period,
    fold_blocks,
    train_length,
)
from closecall.storage.scratch import materialize

# Maps one symbol's rows to their scores.
type Scorer = Callable[[pa.Table], pa.Table]

_PASSTHROUGH_COLUMNS = (*BAR_KEY, "close", LABEL)
_SCORED_SCHEMA = (
    f"symbol string, date date, close double, {LABEL} int,"
    f" n_rows bigint, fold int, n_train bigint, {PROBABILITY} double"
)
# Stop once a Newton step's predicted decrease in the objective is below this tolerance.
_MIN_GAIN = 1e-10


def holdout_scores(
    df: DataFrame, test_size: float = TEST_SIZE, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Score each symbol's last ``test_size`` fraction of rows with a model fitted on the rest."""
    return _score_symbols(df, _make_holdout_scorer(test_size, features), features).drop(
        "fold"
    )


def walk_forward_scores(
    df: DataFrame,
    min_rows: int,
    n_folds: int = N_FOLDS,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Return all rows with per-symbol walk-forward scores; null for symbols below ``min_rows``."""
    return _score_symbols(
        df, _make_walk_forward_scorer(min_rows, n_folds, features), features
    )


def holdout_and_walk_forward_scores(
    df: DataFrame,
    test_size: float,
    period: Period,
    min_rows: int,
    n_folds: int = N_FOLDS,
    features: Sequence[str] = FEATURES,
) -> tuple[DataFrame, DataFrame]:
    """Materialize ``holdout_scores`` and the period's ``walk_forward_scores`` with one shuffle."""
    require_columns(df, [*_PASSTHROUGH_COLUMNS, *features])
    score_holdout = _make_holdout_scorer(test_size, features)
    score_walk_forward = _make_walk_forward_scorer(min_rows, n_folds, features)

    def score(history: pa.Table) -> pa.Table:
        tables = score_holdout(history), score_walk_forward(
            history.filter(history["_in_period"])
        )
        is_walk_forward = np.repeat([False, True], list(map(len, tables)))
        return pa.concat_tables(tables).append_column(
            "_walked", pa.array(is_walk_forward)
        )

    flagged_df = df.select(
        *_PASSTHROUGH_COLUMNS, *features, period.holds_row().alias("_in_period")
    )
    schema = f"{_SCORED_SCHEMA}, _walked boolean"
    scored_df = materialize(flagged_df.groupBy("symbol").applyInArrow(score, schema))
    return scored_df.where("NOT _walked").drop("_walked", "fold"), scored_df.where(
        "_walked"
    ).drop("_walked")


def split_report(df: DataFrame, test_size: float = TEST_SIZE) -> DataFrame:
    """Report each symbol's date range, ``holdout_scores`` split sizes and ``dummy_accuracy``.

    The dummy baseline predicts the majority training class, or down on a tie. Like the model, it is
    evaluated only if the training set contains both classes.
    """
    require_columns(df, [*BAR_KEY, LABEL])
    n_rows = count("*").over(unbounded_window())
    flagged_df = df.withColumn(
        "trains", row_number().over(ordered_window()) <= n_rows * (1 - test_size)
    )
    is_train = col("trains")
    is_up = col(LABEL) == 1
    n_train = count_if(is_train)
    n_test = count_if(~is_train)
    n_train_up = count_if(is_train & is_up)
    n_test_up = count_if(~is_train & is_up)
    n_correct = when(2 * n_train_up > n_train, n_test_up).otherwise(n_test - n_test_up)
    trainable = (n_train_up > 0) & (n_train_up < n_train)
    return flagged_df.groupBy("symbol").agg(
        F.min("date").alias("start_date"),
        F.max("date").alias("end_date"),
        count("*").alias("n_rows"),
        n_train.alias("n_train"),
        n_test.alias("n_test"),
        when(trainable, try_divide(n_correct, n_test)).alias("dummy_accuracy"),
    )


def fold_report(scored_df: DataFrame) -> DataFrame:
    """Report the date ranges and sizes of each symbol's folds from ``walk_forward_scores``."""
    train_bounds = {
        "first": F.min("date").over(expanding_window()),
        "before_gap": lag_by_symbol("date", FOLD_GAP + 1),
    }
    return (
        scored_df.withColumns(train_bounds)
        .dropna(subset=["fold"])
        .groupBy("symbol", "fold")
        .agg(
            F.min("first").alias("train_start"),
            F.min("before_gap").alias("train_end"),
            F.min("date").alias("test_start"),
            F.max("date").alias("test_end"),
            F.max("n_train").alias("n_train"),
            count("*").alias("n_test"),
        )
    )


def _score_symbols(df: DataFrame, scorer: Scorer, features: Sequence[str]) -> DataFrame:
    require_columns(df, [*_PASSTHROUGH_COLUMNS, *features])
    return (
        df.select(*_PASSTHROUGH_COLUMNS, *features)
        .groupBy("symbol")
        .applyInArrow(scorer, _SCORED_SCHEMA)
    )


def _make_holdout_scorer(test_size: float, features: Sequence[str]) -> Scorer:
    def score(history: pa.Table) -> pa.Table:
        n_train = train_length(len(history), test_size)
        return _score_folds(
            history, [(n_train, range(n_train, len(history)))], features
        )[n_train:]

    return score


def _make_walk_forward_scorer(
    min_rows: int, n_folds: int, features: Sequence[str]
) -> Scorer:
    def score(history: pa.Table) -> pa.Table:
        test_blocks = (
            fold_blocks(len(history), n_folds) if len(history) >= min_rows else []
        )
        return _score_folds(
            history,
            [(block.start - FOLD_GAP, block) for block in test_blocks],
            features,
        )

    return score


def _score_folds(
    history: pa.Table, folds: list[tuple[int, range]], features: Sequence[str]
) -> pa.Table:
    """Sort a symbol's rows by date and score each (training prefix length, test range) fold.

    ``proba_up`` is null outside the test ranges and for folds whose training set lacks a class.
    """
    history = history.sort_by("date")
    x = np.column_stack([history[name].to_numpy() for name in features])
    y = history[LABEL].to_numpy()
    fold_ids = np.zeros(len(y), np.int32)
    n_train = np.zeros(len(y), np.int64)
    probability = np.full(len(y), np.nan)
    for fold_id, (train_size, block) in enumerate(folds, start=1):
        test_slice = slice(block.start, block.stop)
        fold_ids[test_slice], n_train[test_slice] = fold_id, train_size
        if 0 < y[:train_size].sum() < train_size:
            probability[test_slice] = _fit_and_predict(
                x[:train_size], y[:train_size], x[test_slice]
            )
    return (
        history.select(_PASSTHROUGH_COLUMNS)
        .append_column("n_rows", pa.array(np.full(len(y), len(y))))
        .append_column("fold", pa.array(fold_ids, mask=fold_ids == 0))
        .append_column("n_train", pa.array(n_train, mask=fold_ids == 0))
        .append_column(PROBABILITY, pa.array(probability, mask=np.isnan(probability)))
    )


def _fit_and_predict(
    train: np.ndarray, labels: np.ndarray, test: np.ndarray
) -> np.ndarray:
    # Subtract the first row so that constant features have a standard deviation of exactly zero.
    shifted = train - train[0]
    mean = train[0] + shifted.mean(axis=0)
    stddev = shifted.std(axis=0)
    scale = np.where(stddev < MIN_STDDEV, 1.0, stddev)

    def build_design_matrix(x: np.ndarray) -> np.ndarray:
        return np.column_stack([np.ones(len(x)), (x - mean) / scale])

    return _sigmoid(
        build_design_matrix(test) @ _fit_newton(build_design_matrix(train), labels)
    )


def _fit_newton(x: np.ndarray, y: np.ndarray) -> np.ndarray:
    """Fit coefficients for a design matrix whose first column is the unpenalised intercept."""
    weight = len(y) / (2 * np.bincount(y))[y]
    penalty = np.r_[0.0, np.ones(x.shape[1] - 1)]

    def compute_loss(beta: np.ndarray) -> float:
        margin = x @ beta
        return weight @ (np.logaddexp(0, margin) - y * margin) + penalty @ beta**2 / 2

    beta = np.zeros(x.shape[1])
    loss = compute_loss(beta)
    for _ in range(MAX_ITERATIONS):
        p = _sigmoid(x @ beta)
        gradient = x.T @ (weight * (p - y)) + penalty * beta
        hessian = (x.T * (weight * p * (1 - p))) @ x + np.diag(penalty)
        step = np.linalg.solve(hessian, gradient)
        if gradient @ step < _MIN_GAIN:
            return beta - step
        while (candidate_loss := compute_loss(beta - step)) > loss + _MIN_GAIN:
            step /= 2
        beta, loss = beta - step, candidate_loss
    return beta


def _sigmoid(margin: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(margin / 2)) / 2
