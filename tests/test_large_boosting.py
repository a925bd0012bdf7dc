"""Tests for boosted trees on synthetic data above the row threshold for using MLlib."""

import numpy as np
import pytest
from pyspark.sql.functions import lit, nullif

from closecall.models import binned_boosting, trees
from closecall.models.fitting import fit
from closecall.models.large_fits import BinnedRows, BinnedTreesModel
from closecall.storage.outputs import Outputs
from tests.many_rows import (
    FEATURES,
    predict_probabilities,
    fit_with_mllib,
    make_large_df,
)


@pytest.fixture(scope="module")
def rows(spark):
    return make_large_df(spark)


def test_binned_boosting_matches_mllib(rows, monkeypatch):
    monkeypatch.setattr(binned_boosting, "_ROUNDS_PER_CACHE", 2)
    monkeypatch.setattr(binned_boosting, "_ROUNDS_PER_LINEAGE", 6)
    estimator = trees.boosted_trees(rounds=8, depth=3, rate=0.3)
    model = fit(estimator, rows, FEATURES)
    assert isinstance(model.stages[0], BinnedTreesModel)
    expected = predict_probabilities(fit_with_mllib(estimator, rows), rows)
    np.testing.assert_allclose(
        predict_probabilities(model, rows), expected, rtol=0, atol=1e-5
    )


def test_subsampled_boosting_scores_are_unchanged_by_repartition_and_reload(
    spark, rows, tmp_path
):
    estimator = trees.boosted_trees(rounds=3, depth=2, rate=0.1, sampling=0.6, bins=4)
    outputs = Outputs(spark, str(tmp_path))
    outputs.save_model("boosting", fit(estimator, rows, FEATURES))
    refit_model = fit(estimator, rows.repartition(5), FEATURES, partitions=3)
    assert predict_probabilities(
        outputs.load_model("boosting"), rows
    ) == predict_probabilities(refit_model, rows)


def test_rejects_null_feature_values(rows):
    df_with_nulls = rows.withColumn("mom_10", nullif("mom_10", lit(3.0)))
    with pytest.raises(Exception, match="null or NaN"):
        fit(trees.boosted_trees(rounds=1, depth=1, rate=0.1), df_with_nulls, FEATURES)


def test_unsupported_params_fall_back_to_mllib(rows):
    can_fit = BinnedRows(rows, FEATURES, 1).can_fit
    boosting_factories = (
        trees.gradient_boosting,
        trees.subsampled_boosting,
        trees.backtest_boosting,
    )
    assert all(
        can_fit(factory()) for factory in (*boosting_factories, trees.random_forest)
    )
    assert not can_fit(trees.gradient_boosting().setWeightCol("weight"))
    assert not can_fit(trees.random_forest().setMinInfoGain(0.1))
    assert not can_fit(trees.random_forest().setMaxDepth(9))
