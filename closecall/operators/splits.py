"""Chronological train/test splits and walk-forward folds.

All symbols share one calendar and one split date. Splitting each symbol separately would leak
data: a pooled model could train on dates on which it is later tested.
"""

import datetime as dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    min_by,
    struct,
    when,
)

from closecall.columns import LABEL
from closecall.frames import create_empty_df
from closecall.functions.draws import uniform_random
from closecall.functions.series import within
from closecall.operators.periods import filter_periods_between

TEST_SIZE = 0.2
TEST_START = dt.date(2018, 1, 1)
N_FOLDS = 5
# Trading days excluded before each test block, because labels look one bar ahead.
FOLD_GAP = 1
SAMPLE_SEED = 42

FOLD_REPORT_SCHEMA = (
    "fold int, train_start date, train_end date, test_start date, test_end date,"
    " n_train bigint, n_test bigint"
)


@dataclass(frozen=True)
class Period:
    """A date range. Both bounds are inclusive, and ``None`` means unbounded."""

    start: dt.date | None = None
    end: dt.date | None = None

    def holds_row(self) -> Column:
        """Return a predicate matching rows dated within the period."""
        return within(lit(self.start), lit(self.end))

    def of(self, df: DataFrame) -> DataFrame:
        """Filter to rows in the period, pruning partitions where possible."""
        return filter_periods_between(df, self.start, self.end).where(self.holds_row())


ALL_TIME = Period()
# Date ranges of the predefined backtests.
BACKTEST_PERIOD = Period(dt.date(2004, 1, 1), dt.date(2024, 1, 1))
RECENT_PERIOD = Period(dt.date(2018, 1, 1), dt.date(2025, 1, 1))


@dataclass(frozen=True)
class Fold:
    """A walk-forward fold that trains on past data and tests on the next block of days."""

    number: int
    gap_start: dt.date
    test_start: dt.date
    test_end: dt.date

    def trains_on_row(self) -> Column:
        """Match rows before the gap whose label predates the test block, even across a halt."""
        is_labelled_before_test = coalesce("next_date", "date") < self.test_start
        return (col("date") < self.gap_start) & is_labelled_before_test

    def tests_row(self) -> Column:
        """Return a predicate matching rows in the test block."""
        return col("date").between(self.test_start, self.test_end)

    def train(self, df: DataFrame) -> DataFrame:
        """Filter to the training rows, pruning partitions where possible."""
        return filter_periods_between(df, last=self.gap_start).where(
            self.trains_on_row()
        )

    def test(self, df: DataFrame) -> DataFrame:
        """Filter to the test rows, pruning partitions where possible."""
        return Period(self.test_start, self.test_end).of(df)


def filter_before(df: DataFrame, cutoff: dt.date) -> DataFrame:
    """Filter to rows dated before ``cutoff``, pruning partitions where possible."""
    return filter_periods_between(df, last=cutoff).where(col("date") < cutoff)


def collect_trading_days(df: DataFrame) -> list[dt.date]:
    """Collect the sorted distinct dates. Their count is bounded by the calendar, not data size."""
    return sorted(row.date for row in df.select("date").distinct().collect())


def train_length(n_days: int, test_size: float = TEST_SIZE) -> int:
    """Return the number of training days after holding out the ``test_size`` fraction."""
    if not 0 < test_size < 1:
        raise ValueError(f"test_size must lie between 0 and 1, not {test_size}")
    return int(n_days * (1 - test_size))


def first_test_day(days: Sequence[dt.date], test_size: float = TEST_SIZE) -> dt.date:
    """Return the first date in the last ``test_size`` fraction of the ascending ``days``."""
    return days[train_length(len(days), test_size)] if days else dt.date.max


def find_split_date(df: DataFrame, test_size: float = TEST_SIZE) -> dt.date:
    """Return the first date in the last ``test_size`` fraction of the trading days in ``df``."""
    return first_test_day(collect_trading_days(df), test_size)


def split_name(test_start: dt.date) -> Column:
    """Return a ``split`` column: ``train`` before ``test_start``, otherwise ``test``."""
    return when(col("date") < test_start, "train").otherwise("test").alias("split")


def fold_blocks(length: int, n_folds: int = N_FOLDS) -> list[range]:
    """Return equal-sized test index ranges ending at ``length``, or none if it is too small."""
    if n_folds < 1:
        raise ValueError(f"n_folds must be at least 1, not {n_folds}")
    size = length // (n_folds + 1)
    if size == 0:
        return []
    return [
        range(start, start + size)
        for start in range(length - n_folds * size, length, size)
    ]


def expanding_folds(
    df: DataFrame, n_folds: int = N_FOLDS, gap: int = FOLD_GAP
) -> list[Fold]:
    """Split the trading days in ``df`` into folds with an expanding training window."""
    days = collect_trading_days(df)
    return [
        Fold(number, days[max(block[0] - gap, 0)], days[block[0]], days[block[-1]])
        for number, block in enumerate(fold_blocks(len(days), n_folds), start=1)
    ]


def fold_report(df: DataFrame, folds: Sequence[Fold]) -> DataFrame:
    """Compute the date range and row count of each fold's training and test sets in one scan."""
    if not folds:
        return create_empty_df(df.sparkSession, FOLD_REPORT_SCHEMA)
    fold_assignments = [
        struct(
            lit(fold.number).alias("fold"),
            when(fold.trains_on_row(), col("date")).alias("train"),
            when(fold.tests_row(), col("date")).alias("test"),
        )
        for fold in folds
    ]
    return (
        df.select(inline(array(*fold_assignments)))
        .groupBy("fold")
        .agg(
            F.min("train").alias("train_start"),
            F.max("train").alias("train_end"),
            F.min("test").alias("test_start"),
            F.max("test").alias("test_end"),
            count("train").alias("n_train"),
            count("test").alias("n_test"),
        )
    )


def label_profile(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the date range, row count and class balance of each group."""
    return df.groupBy(*keys).agg(
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
        count("*").alias("n_rows"),
        F.sum(LABEL).alias("n_up"),
        avg(LABEL).alias("share_up"),
    )


def class_balance(df: DataFrame, test_start: dt.date) -> DataFrame:
    """Compute class proportions overall and per split, with balanced class weights for training."""
    segments = array(lit("all"), split_name(test_start))
    counts = (
        df.withColumn("segment", explode(segments))
        .groupBy("segment", LABEL)
        .agg(count("*").alias("n"))
    )
    n = col("n")
    total = F.sum("n").over(Window.partitionBy("segment"))
    return counts.withColumns(
        {"share": n / total, "weight": when(col("segment") == "train", total / (2 * n))}
    )


def random_value_agg(value: Column | str, seed: int = SAMPLE_SEED) -> Column:
    """Return an aggregate that samples one value per group, uniformly and deterministically."""
    return min_by(value, struct(uniform_random(seed), "date"))


def sample_per_symbol(df: DataFrame, seed: int = SAMPLE_SEED) -> DataFrame:
    """Sample one random row per symbol, with the symbol's total row count as ``n_rows``."""
    columns = [name for name in df.columns if name != "symbol"]
    return (
        df.groupBy("symbol")
        .agg(
            count("*").alias("n_rows"),
            random_value_agg(struct(*columns), seed).alias("pick"),
        )
        .select("symbol", "n_rows", "pick.*")
    )
