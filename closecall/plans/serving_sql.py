"""Scoring with user-supplied stored models in DuckDB SQL."""

from closecall.columns import FEATURES
from closecall.plans.datasets_sql import DATASET_SQL, LABELLED_DAYS_SQL
from closecall.plans.evaluation_sql import leaderboard_sql
from closecall.plans.ingest_sql import BARS_SQL
from closecall.plans.preparation_sql import SPLIT_DAYS_SQL

STORED_MODEL_SCORES_SQL = f"""
WITH usable_terms AS (
    SELECT model, intercept, term.*
    FROM (SELECT model, intercept, unnest(terms) AS term FROM stored_models)
    QUALIFY bool_and(coalesce(
        isfinite(intercept) AND term.feature IN {FEATURES} AND isfinite(term.center)
        AND isfinite(term.weight) AND isfinite(term.spread) AND term.spread <> 0, false)
    ) OVER (PARTITION BY model)
), feature_values AS (
    SELECT symbol, date, unnest({list(FEATURES)}) AS feature,
           unnest([{", ".join(FEATURES)}]) AS value
    FROM ({DATASET_SQL})
)
SELECT model, symbol, date,
       1 / (1 + exp(-intercept - sum(weight * (value - center) / spread))) AS proba_up,
       (round(proba_up, 9) > 0.5)::INT AS pred
FROM usable_terms JOIN feature_values USING (feature) GROUP BY model, intercept, symbol, date
"""

STORED_MODEL_LEADERBOARD_SQL = leaderboard_sql(f"""
SELECT * FROM ({STORED_MODEL_SCORES_SQL}) JOIN ({SPLIT_DAYS_SQL}) USING (symbol, date)
WHERE split = 'test'
""")

_CONSENSUS = f"""
SELECT symbol, date, count(*)::INT AS n_models,
       list({{'model': model, 'proba_up': proba_up}} ORDER BY model) AS model_probas_up,
       round(avg(proba_up), 9) AS avg_proba_up,
       if(avg_proba_up >= 0.5, 'UP', 'DOWN') AS predicted_direction
FROM ({STORED_MODEL_SCORES_SQL}) GROUP BY symbol, date
"""

LATEST_SIGNALS_SQL = f"""
WITH latest AS (SELECT symbol, max(date) AS date FROM ({LABELLED_DAYS_SQL}) GROUP BY symbol),
numbered AS (
    SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY date DESC) - 1 AS n_later_bars
    FROM ({BARS_SQL})
)
SELECT symbol, date, close AS close_t, n_later_bars, n_models, avg_proba_up, predicted_direction
FROM latest JOIN numbered USING (symbol, date) JOIN ({_CONSENSUS}) USING (symbol, date)
"""

RESPONSES_SQL = f"""
WITH judged AS (
    SELECT DISTINCT request_id, symbol, date,
           CASE WHEN symbol IS NULL OR date IS NULL OR date_scope NOT IN ('test', 'all')
                THEN 'bad_request'
                WHEN split IS NULL THEN 'not_found'
                WHEN split = 'train' AND date_scope IS DISTINCT FROM 'all' THEN 'not_in_test'
                ELSE 'ok' END AS status
    FROM prediction_requests LEFT JOIN ({SPLIT_DAYS_SQL}) USING (symbol, date)
), told AS (
    SELECT symbol, date, 'ok' AS status, close AS close_t, y_up AS actual_y_up,
           vix, dgs2, dgs10, term_spread, dtwexbgs, sp500,
           model_probas_up, avg_proba_up, predicted_direction
    FROM ({DATASET_SQL}) LEFT JOIN ({_CONSENSUS}) USING (symbol, date)
)
SELECT * FROM judged LEFT JOIN told USING (symbol, date, status)
"""
