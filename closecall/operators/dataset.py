"""Build the modelling dataset: bars with their features and next-day label.

All windows share one shuffle by symbol, and all computation runs in the JVM.
"""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnan,
    isnotnull,
    lead,
    lit,
    raise_error,
    row_number,
    when,
)

from closecall.columns import (
    BAR_COLUMNS,
    BAR_KEY,
    FEATURES,
    LABEL,
    MACRO_SERIES,
    require_columns,
)
from closecall.functions import indicators
from closecall.functions.series import (
    forward_fill,
    lag_by_symbol,
    ordered_window,
    rolling_aggregate,
    unbounded_window,
)
from closecall.operators.smoothing import with_macd

DATASET_COLUMNS = (
    *BAR_COLUMNS,
    *FEATURES,
    *MACRO_SERIES,
    "ret",
    "macd",
    "macd_signal",
    "term_spread",
    "close_tomorrow",
    LABEL,
    "next_date",
)

_TYPES = {"symbol": "string", "date": "date", "next_date": "date", LABEL: "int"}
DATASET_SCHEMA = ", ".join(
    f"{name} {_TYPES.get(name, 'double')}" for name in DATASET_COLUMNS
)

# If these features are present, all are: twenty consecutive returns cover every shorter lookback,
# and the rest are never null. Checking only these lets Spark prune unused feature columns.
_COMPLETENESS_FEATURES = ("ret_rollstd_20", "ma20_ratio", "range_pct")
WARM_UP_BARS = 20


def with_features(bars: DataFrame, *, resume: bool = False) -> DataFrame:
    """Add the features and the label to every bar, with nulls where history is too short.

    Features derived from ``high`` and ``low`` or from a macro series are omitted if those input
    columns are missing. See ``with_macd`` for ``resume``.
    """
    has_range = "high" in bars.columns and "low" in bars.columns
    df = bars.withColumns(
        indicators.daily_moves()
        | indicators.term_spread(bars.columns)
        | (indicators.daily_range() if has_range else {})
    )
    # MACD requires a sort, so compute it while the rows are still narrow.
    return with_macd(df, resume=resume).withColumns(
        indicators.return_lags()
        | indicators.volatility()
        | indicators.relative_strength()
        | indicators.trend()
        | indicators.weekday_cycle()
        | indicators.macro_lags(df.columns)
        | indicators.next_day_label()
    )


def is_complete(features_df: DataFrame) -> Column:
    """Check that a ``with_features`` row has all features; false for a symbol's first 20 bars."""
    check_cols = (
        name for name in _COMPLETENESS_FEATURES if name in features_df.columns
    )
    return reduce(
        operator.and_, (isnotnull(name) & ~isnan(name) for name in check_cols)
    )


def filter_complete_rows(features_df: DataFrame) -> DataFrame:
    """Keep rows with no missing features."""
    return features_df.where(is_complete(features_df))


def add_features(bars: DataFrame) -> DataFrame:
    """Build complete modelling rows from clean bars, which may include aligned macro series."""
    return filter_complete_rows(with_features(bars))


def will_be_complete() -> Column:
    """Check whether ``add_features`` would keep a bar, without computing any features.

    The bar needs a high, a low and twenty preceding bars. To avoid division by zero, all of those
    closes and the twenty-bar mean must be non-zero.
    """
    warm_up_start = lag_by_symbol("date", WARM_UP_BARS)
    last_zero_date = forward_fill(when(col("close") == 0, col("date")))
    return (
        isnotnull("high")
        & isnotnull("low")
        & warm_up_start.isNotNull()
        & coalesce(last_zero_date < warm_up_start, lit(True))
        & (rolling_aggregate(F.sum, "close", WARM_UP_BARS) != 0)
    )


def labelled_days(bars: DataFrame) -> DataFrame:
    """Return the ``add_features`` rows without features, for jobs that only count or split them."""
    df = bars.withColumns(
        {"complete": will_be_complete(), **indicators.next_day_label()}
    )
    return df.where("complete").select(*BAR_KEY, "close", "next_date", LABEL)


def get_latest_complete_rows(features_df: DataFrame) -> DataFrame:
    """Return the latest complete ``with_features`` row per symbol, adding ``n_later_bars``."""
    n_later_bars = count("*").over(unbounded_window()) - row_number().over(
        ordered_window()
    )
    complete_df = filter_complete_rows(
        features_df.withColumn("n_later_bars", n_later_bars)
    )
    is_latest = lead("date").over(ordered_window()).isNull()
    return (
        complete_df.withColumn("_is_latest", is_latest)
        .where("_is_latest")
        .drop("_is_latest")
    )


def conform_dataset(df: DataFrame, features: tuple[str, ...] = FEATURES) -> DataFrame:
    """Validate modelling rows and select the columns of the storage schema.

    A missing feature or label column raises immediately. A null value in one fails the job at
    execution time, so an invalid table is never published.
    """
    required_cols = (*features, LABEL)
    require_columns(df, required_cols)
    null_checks = {
        name: coalesce(name, raise_error(f"{name} is null")) for name in required_cols
    }
    return df.withColumns(null_checks).select(
        *(c for c in DATASET_COLUMNS if c in df.columns)
    )
