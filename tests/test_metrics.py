import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from closecall.columns import FEATURES
from closecall.frames import create_local_df
from closecall.operators.metrics import class_report, evaluate, yearly_auc
from closecall.operators.sketches import estimate_auc_with_bounds, estimate_coverage
from closecall.plans import evaluation, exploration
from closecall.plans.evaluation_sql import LEADERBOARD_SQL
from closecall.plans.features_sql import RETURNS_SQL
from closecall.plans.ingest_sql import USABLE_PRICES_SQL
from closecall.storage.scratch import materialize
from tests.brute_force import compute_auc
from tests.builders import day
from tests.compare import run_query

SCHEMA = "model string, date date, y_up int, proba_up double"


@pytest.fixture(scope="module")
def hard_scores(spark):
    """Return edge-case labels and scores as both a dict keyed by model and a DataFrame."""
    rng = np.random.default_rng(0)
    uniform_scores = rng.random(3000)
    labels = (rng.random(3000) < uniform_scores).astype(int)
    models = {
        "spread": (labels, uniform_scores),
        "tied": (labels, uniform_scores.round(1)),
        "clustered": (labels, 0.5 + uniform_scores * 1e-12),
        "tiny": (labels, uniform_scores**200),
        "half_constant": (labels, np.maximum(uniform_scores, 0.5)),
        "few_down": ((labels | (uniform_scores > 0.01)).astype(int), uniform_scores),
        "all_up": (np.ones(5, int), uniform_scores[:5]),
        "all_down": (np.zeros(5, int), uniform_scores[:5]),
    }
    rows = [(name, day(0), *row) for name, pair in models.items() for row in zip(*pair)]
    return models, materialize(create_local_df(spark, rows, SCHEMA))


def test_metrics_match_worked_example(spark):
    pairs = zip([0, 0, 1, 1, 0, 1], [0.1, 0.4, 0.4, 0.8, 0.5, 0.5])
    metrics_df = evaluate(
        create_local_df(spark, [("m", day(0), *pair) for pair in pairs], SCHEMA), []
    )
    assert tuple(metrics_df.first()) == pytest.approx((6, 3, 0, 2, 1, 4 / 6, 7 / 9))
    report = {row.label: row[1:5] for row in class_report(metrics_df, []).collect()}
    assert report["1"] == pytest.approx((1, 1 / 3, 0.5, 3))
    assert report["macro"] == pytest.approx((0.8, 2 / 3, 0.625, 6))


def test_auc_is_exact_across_score_distributions(hard_scores):
    models, scored_df = hard_scores
    actual = {
        row.model: row.roc_auc for row in evaluate(scored_df, ["model"]).collect()
    }
    assert actual == pytest.approx(
        {name: compute_auc(*pair) for name, pair in models.items()}, abs=1e-12
    )


def test_auc_bounds_are_tight_across_score_distributions(hard_scores):
    models, scored_df = hard_scores
    results = {row.model: row for row in estimate_auc_with_bounds(scored_df).collect()}
    for name, (labels, scores) in models.items():
        row, exact = results[name], compute_auc(labels, scores)
        assert (row.n_up, row.n_down) == (labels.sum(), (1 - labels).sum())
        if exact is None:
            assert (row.roc_auc, row.auc_low, row.auc_high) == (None, None, None)
        else:
            assert row.auc_low - 1e-12 <= exact <= row.auc_high + 1e-12
            assert row.auc_low <= row.roc_auc <= row.auc_high < row.auc_low + 0.003


def test_yearly_auc_requires_at_least_fifty_rows(spark):
    rows = [("m", day(300 if n < 49 else 700), n % 2, n % 2 / 2) for n in range(99)]
    yearly_df = yearly_auc(create_local_df(spark, rows, SCHEMA), [], range(2018, 2021))
    assert sorted(yearly_df.collect()) == [
        (2018, 49, None),
        (2019, 50, 1.0),
        (2020, None, None),
    ]


def test_approx_auc_is_close_to_exact_leaderboard_auc(spark, market):
    exact = {
        row["model"]: row["roc_auc"]
        for row in run_query(market, LEADERBOARD_SQL).to_pylist()
    }
    estimated = {
        row.model: row.roc_auc for row in evaluation.approx_auc(spark, market).collect()
    }
    assert estimated == pytest.approx(exact, abs=0.0015)


def assert_percentile_rank(row, values) -> None:
    assert row.n == len(values)
    min_rank = (values < row.value - 1e-9).sum() + 1
    max_rank = (values <= row.value + 1e-9).sum()
    tolerance = 0.001 * row.n + 1
    assert (
        min_rank <= max_rank
        and min_rank - tolerance <= row.n * row.percentile / 100 <= max_rank + tolerance
    )


def test_return_quantiles_are_within_rank_tolerance(spark, market):
    sql = f"SELECT year(date) AS year, ret FROM ({RETURNS_SQL}) WHERE ret IS NOT NULL"
    returns_pdf = run_query(market, sql).to_pandas()
    rows = exploration.approx_return_quantiles(spark, market).collect()
    assert len(rows) == 7 * returns_pdf.year.nunique()
    for row in rows:
        assert_percentile_rank(row, returns_pdf.ret[returns_pdf.year == row.year])


def test_feature_deciles_are_within_rank_tolerance(spark, market, dataset):
    rows = exploration.approx_feature_quantiles(spark, market).collect()
    assert len(rows) == len(FEATURES) * 2 * 9
    for row in rows:
        assert_percentile_rank(
            row, dataset.loc[dataset.split == row.split, row.feature]
        )


def test_coverage_is_within_five_percent(spark, market):
    sql = f"""
        SELECT coalesce(year(date)::VARCHAR, 'all'), count(*), count(DISTINCT symbol),
               count(DISTINCT (symbol, date))
        FROM ({USABLE_PRICES_SQL}) GROUP BY ROLLUP (year(date)) ORDER BY 1
    """
    exact = run_query(market, sql).to_pandas().itertuples(index=False)
    estimates = sorted(exploration.approx_coverage(spark, market).collect())
    for estimate, expected in zip(estimates, exact, strict=True):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05)


def test_coverage_is_independent_of_duplicates_and_partitioning(spark):
    unique_df = spark.range(0, 30_000, 1, 1).withColumns(
        {"symbol": F.hex("id"), "date": lit(day(0))}
    )
    duplicated_df = unique_df.union(unique_df).repartition(3)
    unique_coverage, duplicated_coverage = (
        set(estimate_coverage(df).drop("n_rows").collect())
        for df in (unique_df, duplicated_df)
    )
    assert unique_coverage == duplicated_coverage
    assert unique_coverage.pop()[1:] == pytest.approx((30_000, 30_000), rel=0.05)
