"""DuckDB reference queries for the feature groups. EMAs are computed recursively, bar by bar."""

from closecall.columns import MACRO_SERIES
from closecall.plans.ingest_sql import BARS_SQL, MACRO_OBSERVATIONS_SQL

_SYMBOL_WINDOW = "WINDOW w AS (PARTITION BY symbol ORDER BY date)"


def _rolling_aggregate_sql(agg_func: str, column: str, n_bars: int) -> str:
    frame = f"(PARTITION BY symbol ORDER BY date ROWS {n_bars - 1} PRECEDING)"
    return f"if(count({column}) OVER {frame} = {n_bars}, {agg_func}({column}) OVER {frame}, NULL)"


_MATCHED_LEVELS = ", ".join(
    f"max(value) FILTER (series = '{s}') AS {s}" for s in MACRO_SERIES
)
_FILLED_LEVELS = ", ".join(
    f"last_value({s} IGNORE NULLS) OVER w AS {s}" for s in MACRO_SERIES
)

ALIGNED_MACRO_SQL = f"""
SELECT symbol, date, close, {_FILLED_LEVELS}
FROM ({BARS_SQL}) LEFT JOIN (
    SELECT date, {_MATCHED_LEVELS} FROM ({MACRO_OBSERVATIONS_SQL}) GROUP BY date
) USING (date) {_SYMBOL_WINDOW}
"""

MACRO_FEATURES_SQL = f"""
SELECT symbol, date, dgs10 - dgs2 AS term_spread,
       coalesce(lag(vix) OVER w, 0) AS vix_lag1,
       coalesce(lag(dgs2) OVER w, 0) AS dgs2_lag1,
       coalesce(lag(dgs10) OVER w, 0) AS dgs10_lag1,
       coalesce(lag(dgs10 - dgs2) OVER w, 0) AS term_spread_lag1,
       coalesce(lag(dtwexbgs) OVER w / nullif(lag(dtwexbgs, 2) OVER w, 0) - 1, 0)
           AS dtwexbgs_ret_lag1,
       coalesce(lag(sp500) OVER w / nullif(lag(sp500, 2) OVER w, 0) - 1, 0) AS sp500_ret_lag1
FROM ({ALIGNED_MACRO_SQL}) {_SYMBOL_WINDOW}
"""

RETURNS_SQL = f"""
SELECT symbol, date, close / nullif(lag(close) OVER w, 0) - 1 AS ret FROM ({BARS_SQL}) {_SYMBOL_WINDOW}
"""

LAGGED_RETURNS_SQL = f"""
SELECT symbol, date, ret, lag(ret) OVER w AS ret_lag1, lag(ret, 2) OVER w AS ret_lag2,
       lag(ret, 3) OVER w AS ret_lag3, lag(ret, 5) OVER w AS ret_lag5,
       lag(abs(ret)) OVER w AS abs_ret_lag1
FROM ({RETURNS_SQL}) {_SYMBOL_WINDOW}
"""

ROLLING_VOLATILITY_SQL = f"""
SELECT symbol, date, {_rolling_aggregate_sql("avg", "ret", 5)} AS ret_rollmean_5,
       {_rolling_aggregate_sql("stddev_samp", "ret", 5)} AS ret_rollstd_5,
       {_rolling_aggregate_sql("stddev_samp", "ret", 10)} AS ret_rollstd_10,
       {_rolling_aggregate_sql("stddev_samp", "ret", 20)} AS ret_rollstd_20
FROM ({RETURNS_SQL})
"""

TREND_AND_CALENDAR_SQL = f"""
SELECT symbol, date, (high - low) / nullif(close, 0) AS range_pct,
       close / nullif(lag(close, 10) OVER w, 0) - 1 AS mom_10,
       close / nullif({_rolling_aggregate_sql("avg", "close", 20)}, 0) - 1 AS ma20_ratio,
       sin(2 * pi() * (isodow(date) - 1) / 7) AS dow_sin,
       cos(2 * pi() * (isodow(date) - 1) / 7) AS dow_cos
FROM ({BARS_SQL}) {_SYMBOL_WINDOW}
"""

RSI_SQL = f"""
WITH moves AS (
    SELECT symbol, date, close - lag(close) OVER w AS move FROM ({BARS_SQL}) {_SYMBOL_WINDOW}
), sides AS (
    SELECT symbol, date, (abs(move) + move) / 2 AS gain, (abs(move) - move) / 2 AS loss FROM moves
)
SELECT *, 100 - 100 / (1 + {_rolling_aggregate_sql("avg", "gain", 14)}
                           / ({_rolling_aggregate_sql("avg", "loss", 14)} + 1e-12)) AS rsi_14
FROM sides
"""

MACD_SQL = f"""
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT symbol, date, close, row_number() OVER w AS n FROM ({BARS_SQL}) {_SYMBOL_WINDOW}
), averages AS (
    SELECT symbol, date, n, close AS ema12, close AS ema26, 0::DOUBLE AS macd_signal
    FROM numbered WHERE n = 1
    UNION ALL
    SELECT symbol, date, n, fast, slow, 0.8 * macd_signal + 0.2 * (fast - slow)
    FROM (
        SELECT b.symbol, b.date, b.n, a.macd_signal,
               (11 * a.ema12 + 2 * b.close) / 13 AS fast, (25 * a.ema26 + 2 * b.close) / 27 AS slow
        FROM averages a JOIN numbered b ON b.symbol = a.symbol AND b.n = a.n + 1
    )
)
SELECT symbol, date, ema12, ema26, ema12 - ema26 AS macd, macd_signal,
       ema12 - ema26 - macd_signal AS macd_hist
FROM averages
"""

DIRECTION_LABELS_SQL = f"""
SELECT symbol, date, close, lead(date) OVER w AS next_date, lead(close) OVER w AS close_tomorrow,
       CASE WHEN lead(close) OVER w > close THEN 1 ELSE 0 END AS y_up
FROM ({BARS_SQL}) {_SYMBOL_WINDOW}
"""
