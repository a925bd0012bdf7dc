"""Slow, literal versions of the computations that SQL cannot state."""

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from closecall.columns import FEATURES


def sort_by_symbol_and_date(rows: DataFrame) -> pd.DataFrame:
    """A result in the order of symbol and date."""
    return rows.toArrow().to_pandas().sort_values(["symbol", "date"], ignore_index=True)


def compute_auc(labels: Sequence[int], scores: Sequence[float]) -> float | None:
    """Compare every up row with every down row."""
    labels = np.asarray(labels)
    scores = np.asarray(scores)
    differences = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return float((np.sign(differences).mean() + 1) / 2) if differences.size else None


def ema(values: Sequence[float], span: float) -> np.ndarray:
    alpha, averages = 2 / (span + 1), [values[0]]
    for value in values[1:]:
        averages.append((1 - alpha) * averages[-1] + alpha * value)
    return np.array(averages)


def fit_predict_logistic(
    train: pd.DataFrame, test: pd.DataFrame, features: Sequence[str] = FEATURES
) -> np.ndarray:
    """The baseline's probabilities, by fixed-curvature steps until the gradient vanishes."""
    columns = list(features)
    center = train[columns].mean()
    spread = train[columns].std(ddof=0)
    spread[spread < 1e-12] = 1
    x, x_test = (
        ((rows[columns] - center) / spread).assign(one=1).values
        for rows in (train, test)
    )
    y = train.y_up.values
    weight = np.where(y == 1, 0.5 / y.mean(), 0.5 / (1 - y.mean()))
    ridge = np.diag([1.0] * len(columns) + [0.0])
    inverse_bound = np.linalg.inv(x.T @ (x * weight[:, None]) / 4 + ridge)
    beta, gradient = np.zeros(x.shape[1]), np.inf
    while np.abs(gradient).max() > 1e-9:
        gradient = x.T @ (weight * (1 / (1 + np.exp(-x @ beta)) - y)) + ridge @ beta
        beta -= inverse_bound @ gradient
    return 1 / (1 + np.exp(-x_test @ beta))


def predict_walk_forward(
    rows: pd.DataFrame, features: Sequence[str] = FEATURES
) -> pd.DataFrame:
    """The rows with ``fold`` and the baseline's out-of-sample ``proba_up`` from five folds."""
    days = sorted(set(rows.date))
    size = len(days) // 6
    scored = rows.assign(fold=np.nan, proba_up=np.nan)
    for fold in range(1, 6):
        start = len(days) - (6 - fold) * size
        tested = rows.date.isin(days[start : start + size])
        leaks = [date is not None and date >= days[start] for date in rows.next_date]
        train = rows[rows.date.isin(days[: start - 1]) & ~np.array(leaks)]
        scored.loc[tested, "fold"] = fold
        if train.y_up.nunique() == 2:
            scored.loc[tested, "proba_up"] = fit_predict_logistic(
                train, rows[tested], features
            )
    return scored
