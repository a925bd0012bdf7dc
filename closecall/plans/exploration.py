"""Profile the data before modelling it."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, year

from closecall.columns import BAR_KEY, FEATURES
from closecall.functions.indicators import daily_moves
from closecall.operators import profiles, sketches
from closecall.operators.alignment import compute_staleness
from closecall.operators.bars import conform_prices, filter_valid_prices
from closecall.operators.dataset import add_features, labelled_days
from closecall.operators.splits import (
    BACKTEST_PERIOD,
    Period,
    find_split_date,
    split_name,
)
from closecall.plans.inputs import (
    read_aligned_bars,
    read_bars,
    read_labelled_days,
    read_macro,
    read_symbols,
)
from closecall.sources.tables import read_table

RETURN_PERCENTILES = (1, 5, 25, 50, 75, 95, 99)
DECILES = range(10, 100, 10)


def explore_prices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each instrument: date range, bar count, daily return mean and standard deviation."""
    return profiles.price_profile(read_bars(spark, data_dir))


def return_histogram(
    spark: SparkSession, data_dir: str, *, bins: int = 50
) -> DataFrame:
    """Count each instrument's daily returns in equal-width bins between their min and max."""
    return profiles.histogram(
        read_bars(spark, data_dir).withColumns(daily_moves()), "ret", bins
    )


def head_tail(
    spark: SparkSession, data_dir: str, *, head: int = 5, tail: int = 3
) -> DataFrame:
    """Preview the first and last bars of each instrument, with their row indices."""
    preview_df = profiles.get_head_and_tail(read_bars(spark, data_dir), head, tail)
    return preview_df.select(*BAR_KEY, "row_index", "close", "in_head", "in_tail")


def macro_staleness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matched, forward-filled, missing and lost values per instrument and macro series.

    An observation is lost if it falls within the instrument's history on a day without a bar.
    """
    return compute_staleness(read_bars(spark, data_dir), read_macro(spark, data_dir))


def history_eligibility(
    spark: SparkSession, data_dir: str, *, period: Period = BACKTEST_PERIOD
) -> DataFrame:
    """Check which instruments have enough modelling rows in the backtest period."""
    bars = read_bars(spark, data_dir)
    bar_counts = bars.groupBy("symbol").agg(count("*").alias("n_bars"))
    symbols = read_symbols(spark, data_dir).join(bar_counts, "symbol", "left").fillna(0)
    return profiles.check_eligibility(symbols, labelled_days(bars), period)


def approx_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily return percentiles per year, with a rank error of at most 0.05%."""
    returns = (
        read_bars(spark, data_dir).withColumns(daily_moves()).dropna(subset=["ret"])
    )
    returns_with_year = returns.withColumn("year", year("date"))
    return sketches.estimate_quantiles(
        returns_with_year, ["year"], "ret", RETURN_PERCENTILES
    )


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each feature's deciles in the training and test sets to detect drift."""
    test_start = find_split_date(read_labelled_days(spark, data_dir))
    wide_df = add_features(read_aligned_bars(spark, data_dir)).select(
        "*", split_name(test_start)
    )
    long_df = wide_df.unpivot("split", list(FEATURES), "feature", "value")
    return sketches.estimate_quantiles(long_df, ["feature", "split"], "value", DECILES)


def approx_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct instrument and bar counts in the valid price rows, by year and overall."""
    prices = conform_prices(read_table(spark, data_dir, "price_rows"))
    return sketches.estimate_coverage(filter_valid_prices(prices))
