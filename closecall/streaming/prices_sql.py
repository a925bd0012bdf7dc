"""DuckDB SQL equivalents of the price streams' output tables."""

from closecall.plans import features_sql
from closecall.plans.ingest_sql import FINITE_PRICES_SQL
from closecall.plans.serving_sql import LATEST_SIGNALS_SQL

# The inner ``price_rows`` CTE shadows the table, so the batch queries run on the accepted rows.
LIVE_INDICATORS_SQL = f"""
WITH accepted AS (
    SELECT * FROM price_rows WHERE date IS NOT NULL AND isfinite(close)
    QUALIFY coalesce(date > max(date) OVER (
        PARTITION BY symbol ORDER BY received_at, date, row_id
        ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)
)
SELECT * FROM (
    WITH price_rows AS (SELECT * FROM accepted)
    SELECT symbol, date, row_id, close, ret, ret_rollstd_20, rsi_14, macd, macd_signal, macd_hist
    FROM accepted
    JOIN ({features_sql.RETURNS_SQL}) USING (symbol, date)
    JOIN ({features_sql.ROLLING_VOLATILITY_SQL}) USING (symbol, date)
    JOIN ({features_sql.RSI_SQL}) USING (symbol, date)
    JOIN ({features_sql.MACD_SQL}) USING (symbol, date)
)
"""

PUBLISHED_SIGNALS_SQL = f"""
SELECT symbol, date, close_t, avg_proba_up, predicted_direction FROM ({LATEST_SIGNALS_SQL})
"""

FEED_HEALTH_SQL = f"""
SELECT received_day, count(*) AS n_rows, count(*) FILTER (NOT valid) AS n_invalid,
       count(*) FILTER (valid AND (high IS NULL OR low IS NULL)) AS n_no_range,
       count(*) FILTER (valid AND received_day - date > 1) AS n_late,
       max(received_day - date) FILTER (valid)::INT AS max_delay_days
FROM (SELECT *, received_at::DATE AS received_day, date IS NOT NULL AND close IS NOT NULL AS valid
      FROM ({FINITE_PRICES_SQL}))
GROUP BY received_day
"""
