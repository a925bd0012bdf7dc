"""DuckDB reference queries for forecast evaluation. AUC uses the rank-sum formula."""

from closecall.plans.features_sql import DIRECTION_LABELS_SQL
from closecall.plans.preparation_sql import SPLIT_DAYS_SQL


def _metrics_sql(scored_sql: str, keys: str, score_col: str = "proba_up") -> str:
    return f"""
    SELECT {keys}, count(*) AS n,
           count(*) FILTER (y_up = 0 AND {score_col} <= 0.5) AS tn,
           count(*) FILTER (y_up = 0 AND {score_col} > 0.5) AS fp,
           count(*) FILTER (y_up = 1 AND {score_col} <= 0.5) AS fn,
           count(*) FILTER (y_up = 1 AND {score_col} > 0.5) AS tp,
           (tn + tp) / n AS accuracy,
           (sum(mid_rank * y_up) - (fn + tp) * (fn + tp + 1) / 2)
               / nullif((fn + tp) * (tn + fp), 0) AS roc_auc
    FROM (
        SELECT *, rank() OVER (PARTITION BY {keys} ORDER BY {score_col})
                  + (count(*) OVER (PARTITION BY {keys}, {score_col}) - 1) / 2 AS mid_rank
        FROM ({scored_sql})
    ) GROUP BY {keys}
    """


def leaderboard_sql(scored_sql: str) -> str:
    """Build a query that ranks models by AUC, given a subquery with ``model, proba_up, y_up``."""
    return f"""
    SELECT *,
           row_number() OVER (ORDER BY round(roc_auc, 12) DESC NULLS LAST, model)::INT AS auc_rank
    FROM ({_metrics_sql(scored_sql, "model")})
    """


COUNTED_FORECASTS_SQL = """
SELECT model, symbol, date, proba_up FROM forecasts
WHERE date IS NOT NULL AND proba_up BETWEEN 0 AND 1
QUALIFY row_number() OVER (PARTITION BY model, symbol, date ORDER BY forecast_id) = 1
"""

LABELLED_FORECASTS_SQL = f"""
SELECT model, symbol, date, proba_up, close, y_up
FROM ({COUNTED_FORECASTS_SQL}) JOIN ({DIRECTION_LABELS_SQL}) USING (symbol, date)
"""

LEADERBOARD_SQL = leaderboard_sql(LABELLED_FORECASTS_SQL)

CLASSIFICATION_REPORT_SQL = f"""
WITH classes AS (
    SELECT model, class, count(*) FILTER (y_up = class) AS support,
           coalesce(avg((y_up = class)::INT) FILTER (pred = class), 0) AS "precision",
           coalesce(avg((pred = class)::INT) FILTER (y_up = class), 0) AS recall,
           coalesce(2 * "precision" * recall / nullif("precision" + recall, 0), 0) AS f1,
           avg((pred = y_up)::INT) AS accuracy
    FROM (SELECT *, (proba_up > 0.5)::INT AS pred, unnest([0, 1]) AS class
          FROM ({LABELLED_FORECASTS_SQL}))
    GROUP BY model, class
)
SELECT model, label, weighted_avg("precision", weight) AS "precision",
       weighted_avg(recall, weight) AS recall, weighted_avg(f1, weight) AS f1,
       sum(support)::BIGINT AS support, max(accuracy) AS accuracy
FROM (SELECT *, unnest([class::VARCHAR, 'macro', 'weighted']) AS label,
             unnest([1, 1, support]) AS weight FROM classes)
GROUP BY model, label
"""

_FORECASTS_WITH_YEAR = (
    f"SELECT *, year(date)::INT AS year FROM ({LABELLED_FORECASTS_SQL})"
)

AUC_BY_YEAR_SQL = f"""
SELECT model, year, n, if(n >= 50, roc_auc, NULL) AS roc_auc
FROM (SELECT model, unnest(range(2018, 2026))::INT AS year
      FROM (SELECT DISTINCT model FROM ({LABELLED_FORECASTS_SQL})))
LEFT JOIN ({_metrics_sql(_FORECASTS_WITH_YEAR, "model, year")}) USING (model, year)
"""

_FORECASTS_FROM_2018 = (
    f"SELECT * FROM ({LABELLED_FORECASTS_SQL}) WHERE date >= '2018-01-01'"
)

BEST_MODEL_PER_SYMBOL_SQL = f"""
SELECT symbol, model, roc_auc, accuracy, n, count(*) OVER (PARTITION BY symbol)::INT AS n_models
FROM ({_metrics_sql(_FORECASTS_FROM_2018, "symbol, model")}) WHERE roc_auc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY round(roc_auc, 12) DESC, model) = 1
"""

THRESHOLD_SWEEP_SQL = f"""
SELECT model, if(date < '2018-01-01', 'train', 'test') AS split, threshold_pct, count(*) AS n,
       count(*) FILTER (up) AS n_signals, count(*) FILTER (up AND y_up = 1) AS n_hits,
       avg(y_up) FILTER (up) AS hit_rate, avg((up::INT = y_up)::INT) AS accuracy
FROM (
    SELECT *, proba_up >= threshold_pct / 100 AS up
    FROM (SELECT *, unnest(range(30, 71))::INT AS threshold_pct FROM ({LABELLED_FORECASTS_SQL}))
) GROUP BY ALL
"""

CALIBRATION_SQL = f"""
SELECT model, least(floor(proba_up * 20) + 1, 20)::INT AS band, count(*) AS n,
       avg(proba_up) AS mean_proba_up, avg(y_up) AS share_up,
       avg((proba_up - y_up) ^ 2) AS brier_score
FROM ({LABELLED_FORECASTS_SQL}) GROUP BY model, band
"""

ENSEMBLE_MEAN_SQL = f"""
SELECT symbol, date, count(*)::INT AS n_models,
       list({{'model': model, 'proba_up': proba_up}} ORDER BY model) AS model_probas_up,
       round(avg(proba_up), 9) AS avg_proba_up,
       if(avg_proba_up >= 0.5, 'UP', 'DOWN') AS predicted_direction
FROM ({COUNTED_FORECASTS_SQL}) GROUP BY symbol, date
"""

_SHARED_BARS = f"""
SELECT * FROM ({LABELLED_FORECASTS_SQL}) JOIN ({ENSEMBLE_MEAN_SQL}) USING (symbol, date)
WHERE n_models >= 2
"""

ENSEMBLE_VERSUS_MEMBERS_SQL = f"""
SELECT model, m.n, m.accuracy AS model_accuracy, m.roc_auc AS model_auc,
       e.accuracy AS ensemble_accuracy, e.roc_auc AS ensemble_auc
FROM ({_metrics_sql(_SHARED_BARS, "model")}) m
JOIN ({_metrics_sql(_SHARED_BARS, "model", "avg_proba_up")}) e USING (model)
"""

REBASED_PRICES_SQL = f"""
SELECT symbol, date, close,
       close / first_value(close) OVER (PARTITION BY symbol ORDER BY date) AS price_norm,
       avg_proba_up
FROM ({SPLIT_DAYS_SQL}) LEFT JOIN ({ENSEMBLE_MEAN_SQL}) USING (symbol, date) WHERE split = 'test'
"""
