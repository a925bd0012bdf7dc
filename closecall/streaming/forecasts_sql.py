"""DuckDB SQL equivalents of the forecast streams' output tables."""

from closecall.plans.evaluation_sql import COUNTED_FORECASTS_SQL, ENSEMBLE_MEAN_SQL
from closecall.plans.features_sql import DIRECTION_LABELS_SQL
from closecall.plans.strategies_sql import FULL_LEDGER_SQL

PUBLISHED_ENSEMBLE_SQL = (
    f"SELECT * EXCLUDE (model_probas_up) FROM ({ENSEMBLE_MEAN_SQL})"
)

MONTHLY_ACCURACY_SQL = f"""
SELECT model, date_trunc('month', date)::DATE AS month_start,
       count(*) FILTER (next_date IS NULL) AS n_pending, count(next_date) AS n_settled,
       count(next_date) FILTER ((proba_up > 0.5)::INT = y_up) AS n_correct,
       n_correct / nullif(n_settled, 0) AS accuracy
FROM ({COUNTED_FORECASTS_SQL}) JOIN ({DIRECTION_LABELS_SQL}) USING (symbol, date)
GROUP BY model, month_start
"""

LEADERBOARD_SQL = f"""
SELECT model, symbol, count(proba_up) AS n_scored,
       max(date) FILTER (proba_up IS NOT NULL) AS last_scored_date,
       arg_max(target, date) FILTER (proba_up IS NOT NULL) AS last_target,
       arg_max(equity, date) AS capital_final, 100 * min(drawdown) AS max_drawdown_pct
FROM ({FULL_LEDGER_SQL}) GROUP BY model, symbol
"""
