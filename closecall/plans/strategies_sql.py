"""Backtest ledgers and performance reports in DuckDB SQL."""

from closecall.plans.evaluation_sql import ENSEMBLE_MEAN_SQL, LABELLED_FORECASTS_SQL
from closecall.plans.ingest_sql import BARS_SQL


def build_ledger_sql(scored_sql: str, keys: str) -> str:
    """Build the ledger query over ``date, close, proba_up`` and the five strategy settings."""
    window = f"WINDOW w AS (PARTITION BY {keys} ORDER BY date)"
    return f"""
    WITH calls AS (
        SELECT *, (proba_up >= threshold)::INT AS pred,
               position_size * coalesce(CASE position_mode WHEN 'long_only' THEN pred
                   WHEN 'short_only' THEN pred - 1 ELSE 2 * pred - 1 END, 0) AS target
        FROM ({scored_sql})
    ), moves AS (
        SELECT *, target IS DISTINCT FROM lag(target) OVER w AS changed,
               coalesce(lag(target) OVER w, 0) AS position,
               coalesce(close / nullif(lag(close) OVER w, 0) - 1, 0) AS ret_mkt
        FROM calls {window}
    ), results AS (
        SELECT *, if(lag(changed) OVER w, fee_per_trade, 0) AS fees,
               if(position * ret_mkt = 0, 0, position * ret_mkt) - fees AS strat_ret
        FROM moves {window}
    ), curves AS (
        SELECT *, capital_init * product(1 + strat_ret) OVER w AS equity,
               capital_init * product(1 + ret_mkt) OVER w AS equity_mkt
        FROM results {window}
    )
    SELECT *, equity / max(equity) OVER w - 1 AS drawdown, row_number() OVER w AS row_no,
           lag(date) OVER w AS previous_date, lead(date) OVER w AS next_date
    FROM curves {window}
    """


_SHARPE_SQL = """
if(stddev_samp(strat_ret) > 1e-12, avg(strat_ret) / stddev_samp(strat_ret) * sqrt(252), 0)
    AS sharpe_annualized
"""


def build_summary_sql(scored_sql: str, keys: str) -> str:
    """Build a query that summarises the performance of each series in ``build_ledger_sql``."""
    return f"""
    SELECT {keys}, min(date) AS start_date, max(date) AS end_date, count(*) AS n_rows,
           capital_init, arg_max(equity, date) AS capital_final,
           arg_max(equity_mkt, date) AS capital_final_mkt, capital_final - capital_init AS pnl,
           100 * pnl / capital_init AS pnl_pct, 100 * min(drawdown) AS max_drawdown_pct,
           avg((target <> 0)::INT) AS trade_rate_nonzero,
           count(*) FILTER (target <> 0 AND position = 0) AS n_trades, {_SHARPE_SQL}
    FROM ({build_ledger_sql(scored_sql, keys)}) GROUP BY {keys}, capital_init
    """


_DEFAULT_SETTINGS_SQL = "5e-1 AS threshold, 1e0 AS position_size, 1e4 AS capital_init"

_SCORED_BARS_SQL = f"""
WITH labelled AS (SELECT model, symbol, date, proba_up FROM ({LABELLED_FORECASTS_SQL}))
SELECT model, symbol, date, close, proba_up
FROM (SELECT DISTINCT model, symbol FROM labelled) JOIN ({BARS_SQL}) USING (symbol)
LEFT JOIN labelled USING (model, symbol, date)
"""

_LONG_SHORT_SQL = f"""
SELECT *, 'long_short' AS position_mode, 5e-5 AS fee_per_trade, {_DEFAULT_SETTINGS_SQL}
FROM ({_SCORED_BARS_SQL})
"""

FULL_LEDGER_SQL = build_ledger_sql(_LONG_SHORT_SQL, "model, symbol")

SIGNAL_LEDGER_SQL = f"""
SELECT model, symbol, date, ret_mkt, proba_up, pred, position, fees, strat_ret, equity, equity_mkt
FROM ({FULL_LEDGER_SQL})
"""

PERFORMANCE_SUMMARY_SQL = build_summary_sql(_LONG_SHORT_SQL, "model, symbol")

YEARLY_PERFORMANCE_SQL = f"""
SELECT model, symbol, year(date)::INT AS year, count(*) AS n_rows,
       count(*) FILTER (position <> 0) AS n_invested, count(*) FILTER (fees > 0) AS n_fees,
       100 * (product(1 + strat_ret) - 1) AS strategy_pct,
       100 * (product(1 + ret_mkt) - 1) AS market_pct, {_SHARPE_SQL}
FROM ({FULL_LEDGER_SQL}) GROUP BY model, symbol, year
"""

DRAWDOWN_EPISODES_SQL = f"""
SELECT model, symbol, min(date) AS start_date, max(date) AS end_date, count(*) AS n_rows,
       100 * min(drawdown) AS depth_pct, last(next_date ORDER BY date) AS recovery_date
FROM (
    SELECT *, row_no - row_number() OVER (PARTITION BY model, symbol ORDER BY date) AS run
    FROM ({FULL_LEDGER_SQL}) WHERE drawdown < -1e-9
) GROUP BY model, symbol, run
"""

TRADE_LIST_SQL = f"""
SELECT model, symbol, min(previous_date) AS entry_date, max(date) AS exit_date,
       if(position > 0, 'long', 'short') AS side, count(*) AS n_rows,
       100 * (product(1 + strat_ret) - 1) AS return_pct, bool_or(next_date IS NULL) AS is_open
FROM (
    SELECT *, row_no - row_number() OVER (PARTITION BY model, symbol, position ORDER BY date) AS run
    FROM ({FULL_LEDGER_SQL}) WHERE position <> 0
) GROUP BY model, symbol, position, run
"""

PORTFOLIO_EQUITY_SQL = f"""
WITH daily AS (
    SELECT model, date, count(*) AS n_symbols, avg(strat_ret) AS strat_ret, avg(ret_mkt) AS ret_mkt
    FROM ({FULL_LEDGER_SQL}) GROUP BY model, date
), curves AS (
    SELECT *, 10000 * product(1 + strat_ret) OVER w AS equity,
           10000 * product(1 + ret_mkt) OVER w AS equity_mkt
    FROM daily WINDOW w AS (PARTITION BY model ORDER BY date)
)
SELECT *, 100 * (equity / max(equity) OVER (PARTITION BY model ORDER BY date) - 1) AS drawdown_pct
FROM curves
"""

_ENSEMBLE_MODES_SQL = f"""
SELECT symbol, date, close, avg_proba_up AS proba_up, {_DEFAULT_SETTINGS_SQL},
       unnest(['long_only', 'short_only', 'long_short']) AS position_mode,
       unnest([0e0, 5e-5, 5e-5]) AS fee_per_trade
FROM ({BARS_SQL}) LEFT JOIN ({ENSEMBLE_MEAN_SQL}) USING (symbol, date)
WHERE symbol IN (SELECT symbol FROM ({LABELLED_FORECASTS_SQL}))
"""

ENSEMBLE_STRATEGY_SQL = build_summary_sql(_ENSEMBLE_MODES_SQL, "position_mode, symbol")

_SCENARIO_BARS_SQL = f"""
WITH settings AS (
    SELECT scenario_id, model, start_date AS from_date, end_date AS to_date,
           coalesce(position_mode, 'long_only') AS position_mode,
           coalesce(threshold, 0.5) AS threshold, coalesce(position_size, 1) AS position_size,
           coalesce(fee_per_trade, 0) AS fee_per_trade,
           coalesce(capital_init, 10000) AS capital_init
    FROM scenarios
)
SELECT * FROM settings JOIN ({_SCORED_BARS_SQL}) USING (model)
WHERE position_mode IN ('long_only', 'long_short', 'short_only') AND capital_init > 0
  AND isfinite(threshold) AND isfinite(position_size)
  AND isfinite(fee_per_trade) AND isfinite(capital_init)
  AND date BETWEEN coalesce(from_date, date) AND coalesce(to_date, date)
QUALIFY count(*) OVER (PARTITION BY scenario_id, symbol) >= 200
    AND count(proba_up) OVER (PARTITION BY scenario_id, symbol) > 0
"""

SCENARIO_SWEEP_SQL = build_summary_sql(_SCENARIO_BARS_SQL, "scenario_id, symbol")
