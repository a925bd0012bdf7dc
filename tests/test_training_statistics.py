"""Tests on synthetic data that the statistics aggregate does not widen with the feature count."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from closecall.columns import FEATURES
from closecall.models.fitting import compute_training_statistics
from tests.test_scaling_out import get_explain_plan


def test_all_features_share_one_narrow_aggregate(spark, monkeypatch):
    feature_columns = {
        name: col("id") * float(factor) for factor, name in enumerate(FEATURES)
    }
    df = spark.range(100).withColumns({"y_up": col("id") % 2, **feature_columns})
    original_collect, plans = type(df).collect, []

    def collect_spy(agg_df):
        plans.append(get_explain_plan(agg_df))
        return original_collect(agg_df)

    monkeypatch.setattr(type(df), "collect", collect_spy)
    stats = compute_training_statistics(df, [col("id") < 40, lit(True)], FEATURES)
    for n_rows, (counts, scales, _) in zip((40, 100), stats, strict=True):
        assert counts == (n_rows, n_rows / 2) and tuple(scales) == FEATURES
        for factor, name in enumerate(FEATURES):
            values = factor * np.arange(n_rows)
            assert scales[name] == pytest.approx((values.mean(), values.std()))
    assert [plan.count("partial_stddev_pop") for plan in plans] == [1]
    assert compute_training_statistics(df, [lit(True)], ())[0][:2] == ((100, 50), {})
