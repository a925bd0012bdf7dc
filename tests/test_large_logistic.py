"""Tests for the logistic baseline on synthetic data above the row threshold for using MLlib."""

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from closecall.models import logistic
from closecall.models.fitting import fit
from tests.brute_force import sort_by_symbol_and_date, fit_predict_logistic
from tests.many_rows import FEATURES, make_large_df


def test_large_fit_converges_in_few_scans_without_caching(spark, monkeypatch):
    monkeypatch.setattr(
        logistic, "LogisticRegression", lambda **_: pytest.fail("rows cached")
    )
    edge_case_columns = {"repeated": 3 * col("ret_lag1") + 1, "constant": lit(0.1)}
    df = make_large_df(spark).withColumns(edge_case_columns)
    features = (*FEATURES, *edge_case_columns)
    model = fit(logistic.BalancedLogistic, df, features)
    scored_pdf = sort_by_symbol_and_date(model.transform(df))
    expected = fit_predict_logistic(scored_pdf, scored_pdf, features)
    np.testing.assert_allclose(scored_pdf.proba_up, expected, atol=1e-7)
    assert model.converged and model.iterations <= 6
    assert not fit(logistic.BalancedLogistic(max_iterations=1), df, features).converged
