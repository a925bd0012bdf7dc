"""DuckDB SQL equivalent of the request stream's output table."""

from closecall.plans.serving_sql import RESPONSES_SQL

COMPACT_RESPONSES_SQL = f"""
SELECT request_id, symbol, date, status, close_t, avg_proba_up, predicted_direction
FROM ({RESPONSES_SQL})
"""
