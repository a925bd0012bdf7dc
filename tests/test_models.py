"""Tests for estimators on synthetic data with a known signal."""

import subprocess
import sys
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark.ml.classification import LinearSVC, NaiveBayes
from pyspark.sql.functions import col, date_add, floor, lit

from closecall.frames import create_local_df
from closecall.models import trees
from closecall.models.fitting import fit
from closecall.models.holdout import Holdout
from closecall.models.inference import predict_test_days
from closecall.models.logistic import BalancedLogistic
from closecall.operators.splits import expanding_folds, sample_per_symbol
from closecall.sources.tables import read_table
from closecall.storage.scratch import materialize
from tests.brute_force import compute_auc, sort_by_symbol_and_date, fit_predict_logistic
from tests.builders import day
from tests.one_core import compute_seeded_scores

FEATURES = ("ret_lag1", "ret_lag2", "mom_10", "vix_lag1")
TEST_START = day(400)


@pytest.fixture(scope="module")
def planted():
    """The first feature drives the label, the third is collinear with it, the last is constant."""
    rng = np.random.default_rng(0)
    keys = [(symbol, day(n), day(n + 1)) for symbol in "abcdef" for n in range(500)]
    pdf = pd.DataFrame(keys, columns=["symbol", "date", "next_date"])
    signal = rng.normal(size=len(pdf))
    true_proba = 1 / (1 + np.exp(0.7 - 1.5 * signal))
    return pdf.assign(
        close=1.0,
        ret_lag1=signal,
        ret_lag2=rng.normal(size=len(pdf)),
        mom_10=3 * signal + 1,
        vix_lag1=0.1,
        truth=true_proba,
        y_up=(rng.random(len(pdf)) < true_proba).astype("int32"),
    )


@pytest.fixture(scope="module")
def holdout(spark, planted):
    df = materialize(spark.createDataFrame(pa.Table.from_pandas(planted)).coalesce(2))
    return Holdout(df, TEST_START, FEATURES)


@pytest.fixture(scope="module")
def fitted(holdout):
    models = {
        "logistic": BalancedLogistic,
        "forest": trees.random_forest().setNumTrees(20),
        "boosting": trees.boosted_trees(rounds=6, depth=2, rate=0.1, sampling=0.8),
    }
    return holdout.fit(models)


def test_logistic_converges_with_collinear_features(planted, holdout, fitted):
    model = fitted["logistic"]
    expected = fit_predict_logistic(
        planted[planted.date < TEST_START], planted, FEATURES
    )
    np.testing.assert_allclose(
        sort_by_symbol_and_date(model.transform(holdout.rows)).proba_up,
        expected,
        atol=1e-5,
    )
    assert model.converged
    assert model.terms[-1][1:] == pytest.approx((0.1, 1.0, 0.0))


def test_logistic_reports_non_convergence_at_max_iterations(holdout, caplog):
    assert not fit(
        BalancedLogistic(max_iterations=1), holdout.train, FEATURES
    ).converged
    assert "without converging" in caplog.text


def test_all_models_learn_known_signal(holdout, fitted):
    metrics_df = holdout.rate(holdout.test_scores(fitted, dummies=True))
    aucs = {row.model: row.roc_auc for row in metrics_df.collect()}
    assert min(aucs[name] for name in fitted) > 0.75
    assert aucs["most_frequent"] == 0.5
    assert aucs["stratified"] == pytest.approx(0.5, abs=0.06)


def test_tree_models_have_expected_hyperparameters():
    def get_params(model, *names):
        return tuple(model.getOrDefault(name) for name in ("maxDepth", *names, "seed"))

    gbt_params = ("maxIter", "stepSize", "subsamplingRate", "featureSubsetStrategy")
    assert get_params(trees.decision_tree(), "minInstancesPerNode") == (5, 50, 0)
    assert get_params(trees.random_forest(), "numTrees", "minInstancesPerNode") == (
        6,
        300,
        50,
        0,
    )
    assert get_params(trees.gradient_boosting(), *gbt_params) == (
        3,
        200,
        0.025,
        1.0,
        "all",
        0,
    )
    assert get_params(trees.subsampled_boosting(), *gbt_params) == (
        4,
        500,
        0.015,
        0.9,
        "0.9",
        0,
    )
    assert get_params(trees.backtest_boosting(), *gbt_params) == (
        4,
        300,
        0.025,
        0.8,
        "0.8",
        0,
    )


def test_random_forest_is_independent_of_partitioning(holdout, fitted):
    refitted = fit(
        trees.random_forest().setNumTrees(20), holdout.train.repartition(5), FEATURES
    )
    expected, actual = (
        sort_by_symbol_and_date(model.transform(holdout.test))
        for model in (fitted["forest"], refitted)
    )
    assert expected.proba_up.tolist() == actual.proba_up.tolist()


def test_seeded_models_are_independent_of_core_count(spark, tmp_path):
    command = [sys.executable, "-m", "tests.one_core", str(tmp_path / "scores.npy")]
    with subprocess.Popen(
        command, cwd=Path(__file__).parents[1]
    ) as single_core_process:
        multi_core_scores = compute_seeded_scores(spark)
    assert single_core_process.returncode == 0
    np.testing.assert_allclose(
        np.load(tmp_path / "scores.npy"), multi_core_scores, rtol=0, atol=1e-12
    )


def test_boosting_update_is_newton_step_scaled_by_learning_rate(spark):
    df = spark.range(1000).select(
        lit("a").alias("symbol"),
        date_add(lit(day(0)), col("id").cast("int")).alias("date"),
        (col("id") % 2).alias("ret_lag1"),
        (col("id") % 4 >= 2).cast("int").alias("ret_lag2"),
        floor(col("id") / 4).alias("place"),
    )
    # The first tree splits on the first feature. The second feature shifts the up rate by +/-0.02.
    is_up = col("place") < 110 + 20 * col("ret_lag1") + 10 * col("ret_lag2")
    df = df.withColumn("y_up", is_up.cast("int"))
    model = fit(trees.boosted_trees(rounds=2, depth=1, rate=0.05), df, FEATURES[:2])
    probabilities = sort_by_symbol_and_date(model.transform(df)).proba_up
    log_odds = np.log(probabilities / (1 - probabilities))
    assert (log_odds[2] - log_odds[0]) / 2 == pytest.approx(
        0.05 * 0.02 / 0.25, rel=0.01
    )


def test_fit_accepts_any_mllib_classifier(holdout):
    model = fit(NaiveBayes(modelType="gaussian"), holdout.train, FEATURES[:2])
    predictions = sort_by_symbol_and_date(model.transform(holdout.test))
    assert list(predictions.columns) == [*holdout.rows.columns, "proba_up"]
    assert compute_auc(predictions.y_up, predictions.proba_up) > 0.75


def test_prediction_uses_requested_or_sampled_test_date(spark, holdout, fitted):
    request_rows = [(1, "a", day(450))] * 2 + [
        (2, "a", None),
        (3, "a", day(9)),
        (4, None, None),
    ]
    requests_df = create_local_df(
        spark, request_rows, "request_id bigint, symbol string, date date"
    )
    dated, undated, in_training, null_symbol = sorted(
        predict_test_days(requests_df, holdout, fitted).collect()
    )
    assert (dated.status, dated.date) == ("ok", day(450))
    mean_proba = (dated.p_logistic + dated.p_forest + dated.p_boosting) / 3
    assert dated.avg_proba_up == pytest.approx(mean_proba)
    assert dated.predicted_direction == ("UP" if mean_proba >= 0.5 else "DOWN")
    assert (
        undated.date
        == sample_per_symbol(holdout.test).where("symbol = 'a'").first().date
    )
    assert in_training == (3, "a", "not_found", day(9), *[None] * 7)
    assert null_symbol == (4, None, "not_found", *[None] * 8)


def test_prediction_requires_input_columns_and_probabilistic_models(holdout):
    requests_df = holdout.test.withColumn("request_id", lit(1))
    svm_model = fit(LinearSVC(maxIter=1), holdout.train, FEATURES)
    with pytest.raises(ValueError, match="at least one model"):
        predict_test_days(requests_df, holdout, {})
    with pytest.raises(ValueError, match="no probabilities"):
        predict_test_days(requests_df, holdout, {"svm": svm_model})
    for column in ("date", "y_up", "mom_10"):
        with pytest.raises(ValueError, match=rf"\['{column}'\]"):
            Holdout(holdout.rows.drop(column), TEST_START, FEATURES)
