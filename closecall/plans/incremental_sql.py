"""DuckDB reference query for the latest version of each bar after corrections."""

from closecall.plans.ingest_sql import USABLE_PRICES_SQL

CORRECTED_BARS_SQL = f"""
SELECT symbol, date, open, high, low, close, row_id,
       count(*) OVER (PARTITION BY symbol, date) AS n_versions
FROM ({USABLE_PRICES_SQL})
QUALIFY row_number() OVER (PARTITION BY symbol, date ORDER BY received_at DESC, row_id) = 1
"""
