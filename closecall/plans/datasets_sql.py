"""DuckDB reference queries for the modelling dataset."""

from closecall.columns import FEATURES, PRICE_FEATURES
from closecall.plans import features_sql
from closecall.plans.ingest_sql import BARS_SQL

_COMPLETE_ROWS = f"""
SELECT * FROM ({BARS_SQL})
JOIN ({features_sql.LAGGED_RETURNS_SQL}) USING (symbol, date)
JOIN ({features_sql.ROLLING_VOLATILITY_SQL}) USING (symbol, date)
JOIN ({features_sql.TREND_AND_CALENDAR_SQL}) USING (symbol, date)
JOIN ({features_sql.RSI_SQL}) USING (symbol, date)
JOIN (SELECT * EXCLUDE (close) FROM ({features_sql.DIRECTION_LABELS_SQL})) USING (symbol, date)
WHERE {" AND ".join(f"{name} IS NOT NULL" for name in PRICE_FEATURES if name != "macd_hist")}
"""

LABELLED_DAYS_SQL = (
    f"SELECT symbol, date, close, next_date, y_up FROM ({_COMPLETE_ROWS})"
)

DATASET_SQL = f"""
SELECT symbol, date, open, high, low, close, {", ".join(FEATURES)},
       vix, dgs2, dgs10, dtwexbgs, sp500, ret, macd, macd_signal, term_spread, close_tomorrow, y_up
FROM ({_COMPLETE_ROWS})
JOIN ({features_sql.MACD_SQL}) USING (symbol, date)
JOIN ({features_sql.MACRO_FEATURES_SQL}) USING (symbol, date)
JOIN (SELECT * EXCLUDE (close) FROM ({features_sql.ALIGNED_MACRO_SQL})) USING (symbol, date)
"""

VIX_ONLY_DATASET_SQL = f"""
SELECT symbol, date, open, high, low, close, {", ".join(PRICE_FEATURES)},
       vix_lag1, vix, ret, macd, macd_signal, close_tomorrow, y_up
FROM ({DATASET_SQL})
"""

ROW_COUNTS_SQL = f"""
WITH bars AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date) AS place FROM ({BARS_SQL})
), judged AS (
    SELECT symbol, CASE
        WHEN date IS NULL THEN 'no_date'
        WHEN NOT coalesce(isfinite(price_rows.close), false) THEN 'no_close'
        WHEN row_id > min(row_id) FILTER (isfinite(price_rows.close))
            OVER (PARTITION BY symbol, date) THEN 'repeated'
        WHEN place <= 20 THEN 'warm_up'
        WHEN bars.high IS NULL OR bars.low IS NULL THEN 'no_range'
        WHEN y_up IS NULL THEN 'undefined'
        ELSE 'kept' END AS fate
    FROM price_rows
    LEFT JOIN bars USING (symbol, date)
    LEFT JOIN ({LABELLED_DAYS_SQL}) USING (symbol, date)
)
SELECT symbol, count(*) AS n_delivered,
       count(*) FILTER (fate = 'no_date') AS n_no_date,
       count(*) FILTER (fate = 'no_close') AS n_no_close,
       count(*) FILTER (fate = 'repeated') AS n_repeated,
       count(*) FILTER (fate = 'warm_up') AS n_warm_up,
       count(*) FILTER (fate = 'no_range') AS n_no_range,
       count(*) FILTER (fate = 'undefined') AS n_undefined,
       count(*) FILTER (fate = 'kept') AS n_kept
FROM judged GROUP BY symbol
"""
