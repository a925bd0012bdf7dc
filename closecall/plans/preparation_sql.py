"""Train/test splits, walk-forward folds, class weights and feature scaling in DuckDB SQL."""

from closecall.columns import FEATURES
from closecall.plans.datasets_sql import DATASET_SQL, LABELLED_DAYS_SQL

SPLIT_DAYS_SQL = f"""
SELECT *, if(dense_rank() OVER (ORDER BY date) <= count(DISTINCT date) OVER () * 4 // 5,
             'train', 'test') AS split
FROM ({LABELLED_DAYS_SQL})
"""

TIME_SPLIT_REPORT_SQL = f"""
SELECT scheme, symbol, side AS split, min(date) AS first_date, max(date) AS last_date,
       count(*) AS n_rows, count(*) FILTER (y_up = 1) AS n_up, n_up / n_rows AS share_up
FROM (
    SELECT *, unnest(['fraction', 'date']) AS scheme,
           unnest([split, if(date < '2018-01-01', 'train', 'test')]) AS side
    FROM ({SPLIT_DAYS_SQL})
) GROUP BY scheme, symbol, side
"""

WALK_FORWARD_FOLDS_SQL = f"""
WITH days AS (
    SELECT *, dense_rank() OVER (ORDER BY date) - 1 AS day, count(DISTINCT date) OVER () AS n
    FROM ({LABELLED_DAYS_SQL})
), folds AS (
    SELECT *, n // 6 AS t, n - (6 - fold) * t AS s
    FROM (SELECT *, unnest([1, 2, 3, 4, 5]) AS fold FROM days WHERE n >= 6)
), roles AS (
    SELECT fold, date, day BETWEEN s AND s + t - 1 AS tests,
           day <= s - 2 AND (next_date IS NULL
               OR next_date < min(date) FILTER (day = s) OVER (PARTITION BY fold)) AS trains
    FROM folds
)
SELECT fold, min(date) FILTER (trains) AS train_start, max(date) FILTER (trains) AS train_end,
       min(date) FILTER (tests) AS test_start, max(date) FILTER (tests) AS test_end,
       count(*) FILTER (trains) AS n_train, count(*) FILTER (tests) AS n_test
FROM roles GROUP BY fold
"""

CLASS_BALANCE_SQL = f"""
SELECT *, n / sum(n) OVER (PARTITION BY segment) AS share,
       if(segment = 'train', sum(n) OVER (PARTITION BY segment) / (2 * n), NULL) AS weight
FROM (
    SELECT coalesce(split, 'all') AS segment, y_up, count(*) AS n
    FROM ({SPLIT_DAYS_SQL}) GROUP BY GROUPING SETS ((y_up), (split, y_up))
)
"""

_MOMENTS = ", ".join(
    f"avg({name}) FILTER (split = 'train') OVER () AS center_{name},"
    f" stddev_pop({name}) FILTER (split = 'train') OVER () AS spread_{name}"
    for name in FEATURES
)
_SCALED = ", ".join(
    f"({name} - center_{name}) / if(spread_{name} < 1e-12, 1, spread_{name}) AS {name}"
    for name in FEATURES
)

STANDARDIZED_FEATURES_SQL = f"""
SELECT symbol, date, split, y_up, {_SCALED}
FROM (
    SELECT *, {_MOMENTS}
    FROM ({DATASET_SQL})
    JOIN (SELECT symbol, date, split FROM ({SPLIT_DAYS_SQL})) USING (symbol, date)
) WHERE center_ret_lag1 IS NOT NULL
"""
