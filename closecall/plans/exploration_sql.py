"""DuckDB reference queries for the exact data profiles."""

from closecall.plans.datasets_sql import LABELLED_DAYS_SQL
from closecall.plans.features_sql import RETURNS_SQL
from closecall.plans.ingest_sql import BARS_SQL, MACRO_OBSERVATIONS_SQL

PRICE_PROFILE_SQL = f"""
SELECT symbol, min(date) AS first_date, max(date) AS last_date, count(*) AS n_bars,
       count(ret) AS n_returns, avg(ret) AS mean_ret, stddev_samp(ret) AS std_ret
FROM ({RETURNS_SQL}) GROUP BY symbol
"""

RETURN_HISTOGRAM_SQL = f"""
WITH rets AS (SELECT * FROM ({RETURNS_SQL}) WHERE ret IS NOT NULL),
spans AS (
    SELECT symbol, min(ret) = max(ret) AS flat, min(ret) - if(flat, 0.5, 0) AS low,
           if(flat, 1, max(ret) - min(ret)) / 50 AS width
    FROM rets GROUP BY symbol
), bins AS (
    SELECT symbol, flat, bin::INT AS bin, low + (bin - 1) * width AS bin_low,
           low + bin * width AS bin_high
    FROM (SELECT *, unnest(range(1, 51)) AS bin FROM spans)
)
SELECT b.symbol, bin, bin_low, bin_high, count(ret) AS n
FROM bins b LEFT JOIN rets r
  ON r.symbol = b.symbol AND if(flat, bin = 26, ret >= bin_low AND (ret < bin_high OR bin = 50))
GROUP BY ALL
"""

HEAD_TAIL_SQL = f"""
SELECT * FROM (
    SELECT symbol, date, row_number() OVER (PARTITION BY symbol ORDER BY date) - 1 AS row_index,
           close, row_index < 5 AS in_head,
           row_number() OVER (PARTITION BY symbol ORDER BY date DESC) <= 3 AS in_tail
    FROM ({BARS_SQL})
) WHERE in_head OR in_tail
"""

MACRO_STALENESS_SQL = f"""
WITH observed AS ({MACRO_OBSERVATIONS_SQL}),
days AS (
    SELECT symbol, date, unnest(['vix', 'dgs2', 'dgs10', 'dtwexbgs', 'sp500']) AS series
    FROM ({BARS_SQL})
), ages AS (
    SELECT symbol, series, date,
           date - max(if(value IS NULL, NULL, date))
                  OVER (PARTITION BY symbol, series ORDER BY date) AS age
    FROM days LEFT JOIN observed USING (series, date)
), used AS (
    SELECT symbol, series, count(*) FILTER (age = 0) AS n_matched,
           count(*) FILTER (age > 0) AS n_carried, count(*) FILTER (age IS NULL) AS n_missing,
           max(age)::INT AS max_age_days, min(date) AS first_date, max(date) AS last_date
    FROM ages GROUP BY symbol, series
), lost AS (
    SELECT symbol, series, count(*) AS n_lost
    FROM used JOIN observed USING (series) ANTI JOIN days USING (symbol, series, date)
    WHERE date BETWEEN first_date AND last_date GROUP BY symbol, series
)
SELECT * EXCLUDE (first_date, last_date) REPLACE (coalesce(n_lost, 0) AS n_lost)
FROM used LEFT JOIN lost USING (symbol, series)
"""

HISTORY_ELIGIBILITY_SQL = f"""
WITH days AS (
    SELECT symbol, date, if(date BETWEEN '2004-01-01' AND '2024-01-01', date, NULL) AS in_period
    FROM ({LABELLED_DAYS_SQL})
)
SELECT symbol, count(b.date) AS n_bars, count(d.date) AS n_complete,
       count(in_period) AS n_in_period, min(in_period) AS first_date, max(in_period) AS last_date,
       n_in_period >= 200 AS eligible
FROM (SELECT DISTINCT symbol FROM price_rows)
LEFT JOIN ({BARS_SQL}) b USING (symbol) LEFT JOIN days d USING (symbol, date)
GROUP BY symbol
"""
