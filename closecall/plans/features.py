"""Compute each feature group separately for every bar, with nulls where history is too short."""

from pyspark.sql import Column, DataFrame, SparkSession

from closecall.columns import BAR_KEY, MACRO_SERIES
from closecall.functions import indicators
from closecall.operators.smoothing import with_macd
from closecall.plans.inputs import read_aligned_bars, read_bars


def align_macro(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align macro series to each instrument's calendar, forward-filling the last matched value."""
    return read_aligned_bars(spark, data_dir).select(*BAR_KEY, "close", *MACRO_SERIES)


def macro_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the term spread, plus macro levels and index returns lagged by one bar."""
    df = read_aligned_bars(spark, data_dir).withColumns(
        indicators.term_spread(MACRO_SERIES)
    )
    return _select_bar_features(df, indicators.macro_lags(df.columns), "term_spread")


def lagged_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each bar's return and the returns lagged by 1, 2, 3 and 5 bars."""
    return _select_bar_features(
        _read_daily_changes(spark, data_dir), indicators.return_lags(), "ret"
    )


def rolling_volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 5-bar mean return and the 5-, 10- and 20-bar volatility."""
    return _select_bar_features(
        _read_daily_changes(spark, data_dir), indicators.volatility()
    )


def trend_and_calendar_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily range, momentum, distance from the moving average and weekday encoding."""
    columns = indicators.daily_range() | indicators.trend() | indicators.weekday_cycle()
    return _select_bar_features(read_bars(spark, data_dir), columns)


def rsi_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute gains, losses and the 14-bar relative strength index."""
    return _select_bar_features(
        _read_daily_changes(spark, data_dir),
        indicators.relative_strength(),
        "gain",
        "loss",
    )


def macd_indicator(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 12- and 26-bar EMAs and the MACD line, signal and histogram."""
    df = with_macd(read_bars(spark, data_dir))
    return df.select(*BAR_KEY, "ema12", "ema26", "macd", "macd_signal", "macd_hist")


def direction_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every bar with whether the instrument's next close is higher."""
    return _select_bar_features(
        read_bars(spark, data_dir), indicators.next_day_label(), "close"
    )


def _read_daily_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_bars(spark, data_dir).withColumns(indicators.daily_moves())


def _select_bar_features(
    df: DataFrame, columns: dict[str, Column], *kept: str
) -> DataFrame:
    return df.select(
        *BAR_KEY, *kept, *(value.alias(name) for name, value in columns.items())
    )
