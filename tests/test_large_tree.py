"""Tests for a decision tree on synthetic data above the row threshold for using MLlib."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, count

from closecall.models import trees
from closecall.models.fitting import fit
from closecall.models.large_fits import BinnedTreesModel
from closecall.storage.outputs import Outputs
from tests.many_rows import (
    FEATURES,
    predict_probabilities,
    fit_with_mllib,
    make_large_df,
)


def test_binned_tree_matches_mllib_and_outputs_leaf_ids(spark, tmp_path):
    df = make_large_df(spark)
    outputs = Outputs(spark, str(tmp_path))
    outputs.save_model(
        "tree", fit(trees.decision_tree().setLeafCol("leaf"), df, FEATURES)
    )
    model = outputs.load_model("tree")
    assert isinstance(model.stages[0], BinnedTreesModel)
    expected = predict_probabilities(fit_with_mllib(trees.decision_tree(), df), df)
    np.testing.assert_allclose(
        predict_probabilities(model, df), expected, rtol=0, atol=1e-12
    )

    by_leaf = model.transform(df).groupBy("leaf", "proba_up")
    leaf_ids, scores, up_rates, leaf_sizes = zip(
        *by_leaf.agg(avg("y_up"), count("*")).collect()
    )
    assert len(set(leaf_ids)) == len(leaf_ids) <= 32 and min(leaf_sizes) >= 50
    assert scores == pytest.approx(up_rates, abs=1e-12)
