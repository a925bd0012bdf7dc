"""Chronological train/test split at a single cutoff date."""

import datetime as dt
from collections.abc import Mapping
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import Transformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from closecall.columns import BAR_KEY, FEATURES, LABEL, PROBABILITY, require_columns
from closecall.frames import create_empty_df
from closecall.models.baselines import dummy_scores
from closecall.models.fitting import (
    LabelCounts,
    ModelSpec,
    TrainingStatistics,
    fit_all,
    compute_training_statistics,
    with_probabilities,
)
from closecall.operators.metrics import CONFUSION_CELLS, evaluate
from closecall.operators.splits import (
    TEST_SIZE,
    Period,
    filter_before,
    find_split_date,
    split_name,
)

_SCORES_SCHEMA = (
    f"symbol string, date date, {LABEL} int, model string, {PROBABILITY} double"
)


@dataclass(frozen=True)
class Holdout:
    """A train/test split at ``test_start``. Materialize ``rows`` first; it is read repeatedly."""

    rows: DataFrame
    test_start: dt.date
    features: tuple[str, ...] = FEATURES

    def __post_init__(self) -> None:
        require_columns(self.rows, [*BAR_KEY, *self.features, LABEL])

    @classmethod
    def by_fraction(
        cls,
        df: DataFrame,
        test_size: float = TEST_SIZE,
        features: tuple[str, ...] = FEATURES,
    ) -> "Holdout":
        """Hold out the last ``test_size`` fraction of dates as the test set."""
        require_columns(df, ["date"])
        return cls(df, find_split_date(df, test_size), features)

    @property
    def train(self) -> DataFrame:
        """The rows dated before ``test_start``."""
        return filter_before(self.rows, self.test_start)

    @property
    def test(self) -> DataFrame:
        """The rows dated on or after ``test_start``."""
        return Period(start=self.test_start).of(self.rows)

    @property
    def labelled(self) -> DataFrame:
        """All rows, with a ``split`` column marking each as train or test."""
        return self.rows.select("*", split_name(self.test_start))

    @cached_property
    def statistics(self) -> TrainingStatistics:
        """The training set's label counts and feature scales, shared by all fits."""
        return compute_training_statistics(self.train, [lit(True)], self.features)[0]

    @property
    def train_counts(self) -> LabelCounts:
        """The training set's row count and class balance."""
        return self.statistics.counts

    def fit(self, models: Mapping[str, ModelSpec]) -> dict[str, Transformer]:
        """Fit the models on the training set, or return an empty dict if it lacks a class."""
        if not self.train_counts.has_both_classes:
            return {}
        return fit_all(models, self.train, self.features, self.statistics)

    def test_scores(
        self, models: Mapping[str, Transformer], include_dummies: bool = False
    ) -> DataFrame:
        """Return ``model, proba_up`` per test row and model, optionally with dummy baselines."""
        trainable = self.train_counts.has_both_classes
        baseline_cols = (
            dummy_scores(self.train_counts.up_rate)
            if include_dummies and trainable
            else {}
        )
        if not models and not baseline_cols:
            return create_empty_df(self.rows.sparkSession, _SCORES_SCHEMA)
        scored_df = with_probabilities(self.test, models).withColumns(baseline_cols)
        return scored_df.unpivot(
            [*BAR_KEY, LABEL], [*baseline_cols, *models], "model", PROBABILITY
        )

    def rate(self, test_scores: DataFrame) -> DataFrame:
        """Compute each model's accuracy, AUC and confusion counts, with train and test sizes."""
        return evaluate(test_scores, ["model"]).select(
            "model",
            lit(self.train_counts.n_rows).cast("long").alias("n_train"),
            col("n").alias("n_test"),
            "accuracy",
            "roc_auc",
            *CONFUSION_CELLS,
        )
