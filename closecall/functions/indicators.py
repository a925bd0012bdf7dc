"""Technical indicators, macro features and the label, as named columns for ``withColumns``.

Column groups passed to the same ``withColumns`` call share a single pass over each symbol.
"""

import math
from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    cos,
    lead,
    lit,
    sin,
    stddev_samp,
    try_divide,
    weekday,
    when,
)

from closecall.columns import LABEL
from closecall.functions.series import (
    lag_by_symbol,
    relative_change,
    ordered_window,
    rolling_aggregate,
)

RETURN_LAGS = (1, 2, 3, 5)
VOLATILITY_BARS = (5, 10, 20)
RSI_BARS = 14
# Added to the mean loss to avoid division by zero when a window has no losses.
RSI_EPSILON = 1e-12

# Macro columns used as lagged levels and as lagged returns, respectively.
LAGGED_LEVELS = ("vix", "dgs2", "dgs10", "term_spread")
LAGGED_INDEXES = ("dtwexbgs", "sp500")


def daily_moves() -> dict[str, Column]:
    """Compute the close-to-close return, gain and loss. All are null on a symbol's first bar."""
    prev_close = lag_by_symbol("close")
    price_change = col("close") - prev_close
    return {
        "ret": relative_change("close", prev_close),
        "gain": when(price_change <= 0, 0.0).otherwise(price_change),
        "loss": when(price_change >= 0, 0.0).otherwise(-price_change),
    }


def return_lags() -> dict[str, Column]:
    """Compute lagged returns and the absolute lag-1 return. Requires ``daily_moves``."""
    lags = {f"ret_lag{offset}": lag_by_symbol("ret", offset) for offset in RETURN_LAGS}
    return {**lags, "abs_ret_lag1": F.abs(lags["ret_lag1"])}


def volatility() -> dict[str, Column]:
    """Compute the rolling mean and sample standard deviations of returns. Requires ``daily_moves``."""
    stddevs = {
        f"ret_rollstd_{n}": rolling_aggregate(stddev_samp, "ret", n)
        for n in VOLATILITY_BARS
    }
    return {"ret_rollmean_5": rolling_aggregate(avg, "ret", 5), **stddevs}


def relative_strength(window_size: int = RSI_BARS) -> dict[str, Column]:
    """Compute the RSI from simple moving averages of gains and losses. Requires ``daily_moves``."""
    strength = rolling_aggregate(avg, "gain", window_size) / (
        rolling_aggregate(avg, "loss", window_size) + RSI_EPSILON
    )
    return {f"rsi_{window_size}": 100 - 100 / (1 + strength)}


def daily_range() -> dict[str, Column]:
    """Compute the daily high-low range as a fraction of the close."""
    return {"range_pct": try_divide(col("high") - col("low"), "close")}


def trend() -> dict[str, Column]:
    """Compute 10-bar momentum and the relative distance from the 20-bar moving average."""
    return {
        "mom_10": relative_change("close", lag_by_symbol("close", 10)),
        "ma20_ratio": relative_change("close", rolling_aggregate(avg, "close", 20)),
    }


def weekday_cycle() -> dict[str, Column]:
    """Encode the day of week cyclically as sine and cosine, with Monday at angle zero."""
    angle = weekday("date") * math.tau / 7
    return {"dow_sin": sin(angle), "dow_cos": cos(angle)}


def term_spread(columns: Collection[str]) -> dict[str, Column]:
    """Compute the 10-year minus the 2-year yield, if both are in ``columns``."""
    if "dgs10" in columns and "dgs2" in columns:
        return {"term_spread": col("dgs10") - col("dgs2")}
    return {}


def macro_lags(columns: Collection[str]) -> dict[str, Column]:
    """Compute lag-1 features for the macro series in ``columns``, filling nulls with zero."""
    return {
        name: coalesce(lag, lit(0.0)) for name, lag in known_macro_lags(columns).items()
    }


def known_macro_lags(columns: Collection[str]) -> dict[str, Column]:
    """Compute ``macro_lags``, but keep nulls where a level is missing or a divisor is zero."""
    levels = {
        f"{name}_lag1": lag_by_symbol(name) for name in LAGGED_LEVELS if name in columns
    }
    returns = {
        f"{name}_ret_lag1": relative_change(lag_by_symbol(name), lag_by_symbol(name, 2))
        for name in LAGGED_INDEXES
        if name in columns
    }
    return levels | returns


def next_day_label() -> dict[str, Column]:
    """Return the next bar's date and close, and a label of 1 if that close is strictly higher.

    A symbol's last bar is labelled 0.
    """
    next_close = lead("close").over(ordered_window())
    return {
        "next_date": lead("date").over(ordered_window()),
        "close_tomorrow": next_close,
        LABEL: when(next_close > col("close"), 1).otherwise(0),
    }
