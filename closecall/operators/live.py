"""Append-only streaming indicators, emitted once per bar, and feed health metrics."""

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    date_from_unix_date,
    datediff,
    lit,
    timestamp_diff,
    to_date,
    unix_date,
    when,
)
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from closecall.functions.indicators import RSI_BARS, RSI_EPSILON
from closecall.functions.parsing import finite
from closecall.operators.bars import filter_valid_prices
from closecall.operators.smoothing import FAST_SPAN, SIGNAL_SPAN, SLOW_SPAN

LIVE_INDICATORS = (
    "ret",
    "ret_rollstd_20",
    "rsi_14",
    "macd",
    "macd_signal",
    "macd_hist",
)
_VALUES_SCHEMA = "row_id bigint, " + ", ".join(
    f"{name} double" for name in ("close", *LIVE_INDICATORS)
)
LIVE_SCHEMA = f"symbol string, date date, {_VALUES_SCHEMA}"

_VOLATILITY_BARS = 20
# Number of rows a task buffers before deduplicating them.
_MAX_BUFFERED_ROWS = 500_000
_STATE_SCHEMA = (
    "last_day int, closes array<double>, fast double, slow double, signal double"
)


class _SymbolState(NamedTuple):
    """Per-symbol streaming state: the last accepted day, recent closes and the three MACD EMAs."""

    last_day: int
    closes: list[float]
    fast: float
    slow: float
    signal: float


def live_indicators(prices: DataFrame) -> DataFrame:
    """Transform a stream of price rows into newly accepted bars with their indicators.

    Rows are processed in order of arrival, date and ``row_id``. A row is accepted only if it is
    dated after all previous rows of its symbol. Each ``_SymbolState`` is kept in the state store.

    Only the first arrival for a day can be accepted. Rows are deduplicated within each input
    partition, and again after a shuffle by symbol and day, before being grouped by symbol.
    """
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    # Encode dates and timestamps as integers, since they may be out of bounds for pandas.
    df = filter_valid_prices(prices).select(
        "symbol",
        unix_date("date").alias("day"),
        timestamp_diff("MICROSECOND", epoch, "received_at").alias("arrival"),
        "row_id",
        "close",
    )
    partitioned_df = df.mapInPandas(_buffer_and_deduplicate, df.schema).repartition(
        "symbol", "day"
    )
    indicators_df = (
        partitioned_df.mapInPandas(_buffer_and_deduplicate, df.schema)
        .groupBy("symbol")
        .applyInPandasWithState(
            _update_symbol_state,
            f"symbol string, day int, {_VALUES_SCHEMA}",
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
    )
    date = date_from_unix_date("day").alias("date")
    return indicators_df.select("symbol", date, "row_id", "close", *LIVE_INDICATORS)


def feed_health(prices: DataFrame) -> DataFrame:
    """Count total, invalid, missing-range and late (over one day) rows per arrival date."""
    received_day = to_date("received_at")
    is_valid = col("date").isNotNull() & finite(col("close")).isNotNull()
    lacks_range = finite(col("high")).isNull() | finite(col("low")).isNull()
    delay_days = when(is_valid, datediff(received_day, "date"))
    return prices.groupBy(received_day.alias("received_day")).agg(
        count("*").alias("n_rows"),
        count_if(~is_valid).alias("n_invalid"),
        count_if(is_valid & lacks_range).alias("n_no_range"),
        count_if(delay_days > 1).alias("n_late"),
        F.max(delay_days).alias("max_delay_days"),
    )


def _deduplicate_arrivals(frames: Iterable[pd.DataFrame]) -> pd.DataFrame:
    """Keep the first row per symbol and day, ordered by arrival, day and ``row_id``."""
    sorted_pdf = pd.concat(frames).sort_values(["arrival", "day", "row_id"])
    return sorted_pdf.drop_duplicates(["symbol", "day"], ignore_index=True)


def _buffer_and_deduplicate(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    buffer = []
    for frame in frames:
        buffer.append(frame)
        if sum(map(len, buffer)) >= _MAX_BUFFERED_ROWS:
            yield _deduplicate_arrivals(buffer)
            buffer = []
    if buffer:
        yield _deduplicate_arrivals(buffer)


def _update_symbol_state(
    _: tuple[str], frames: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    pdf = _deduplicate_arrivals(_buffer_and_deduplicate(frames))
    if state.exists:
        prev_state = _SymbolState(*state.get)
    else:
        first_row = pdf.iloc[0]
        prev_state = _SymbolState(
            first_row.day - 1, [], first_row.close, first_row.close, 0.0
        )
    max_prev_day = np.maximum.accumulate(np.r_[prev_state.last_day, pdf.day])[:-1]
    bars = pdf[pdf.day > max_prev_day].drop(columns="arrival")
    if bars.empty:
        return

    closes = np.r_[prev_state.closes, bars.close]
    fast = _ema(prev_state.fast, bars.close, FAST_SPAN)
    slow = _ema(prev_state.slow, bars.close, SLOW_SPAN)
    macd = fast - slow
    signal = _ema(prev_state.signal, macd, SIGNAL_SPAN)
    latest_emas = (float(ema[-1]) for ema in (fast, slow, signal))
    state.update(
        (int(bars.day.iloc[-1]), closes[-_VOLATILITY_BARS:].tolist(), *latest_emas)
    )
    rolling_indicators = _compute_rolling_indicators(closes, len(bars))
    yield bars.assign(
        **rolling_indicators, macd=macd, macd_signal=signal, macd_hist=macd - signal
    )


def _ema(prev_ema: float, values: Iterable[float], span: int) -> np.ndarray:
    return (
        pd.Series(np.r_[prev_ema, values])
        .ewm(span=span, adjust=False)
        .mean()
        .to_numpy()[1:]
    )


def _compute_rolling_indicators(
    closes: np.ndarray, n_bars: int
) -> dict[str, np.ndarray]:
    """Compute return, volatility and RSI of the last ``n_bars`` closes. Spark reads NaN as null."""
    closes = np.r_[np.full(_VOLATILITY_BARS, np.nan), closes]
    returns = closes[1:] / np.where(closes == 0, np.nan, closes)[:-1] - 1
    deltas = np.diff(closes)
    gain, loss = (
        sliding_window_view(np.maximum(sign * deltas, 0), RSI_BARS)[-n_bars:].mean(
            axis=1
        )
        for sign in (1, -1)
    )
    return {
        "ret": returns[-n_bars:],
        "ret_rollstd_20": sliding_window_view(returns, _VOLATILITY_BARS)[-n_bars:].std(
            1, ddof=1
        ),
        "rsi_14": 100 - 100 / (1 + gain / (loss + RSI_EPSILON)),
    }
