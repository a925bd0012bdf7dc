"""Tests that overlapping folds of a large synthetic dataset share scans and cluster cores."""

import pytest
from pyspark.sql.functions import date_add, lit, nullif

from closecall.models import trees
from closecall.models.fitting import fit, compute_training_statistics
from closecall.operators.splits import Fold, expanding_folds
from tests.brute_force import sort_by_symbol_and_date
from tests.builders import day
from tests.many_rows import FEATURES, make_large_df

FOLDS = [
    Fold(1, day(1099), day(1100), day(1249)),
    Fold(2, day(1249), day(1250), day(1399)),
]


@pytest.fixture(scope="module")
def rows(spark):
    return make_large_df(spark).withColumns(
        {"close": lit(1.0), "next_date": date_add("date", 1)}
    )


def get_fold_probabilities(fold: Fold, scored_df) -> list[float]:
    return sort_by_symbol_and_date(
        fold.test(scored_df).where("symbol = '0'")
    ).proba_up.tolist()


def test_overlapping_fold_statistics_match_standalone_computation(rows):
    edge_case_columns = {"constant": lit(1234.1), "gapped": nullif("mom_10", lit(3.0))}
    rows = rows.withColumns(edge_case_columns)
    features = (*FEATURES, *edge_case_columns)
    folds = expanding_folds(rows, 3)
    train_filters = [lit(None), *(fold.trains_on_row() for fold in folds)]
    empty_stats, *_, pooled_stats = compute_training_statistics(
        rows, train_filters, features
    )
    (standalone_stats,) = compute_training_statistics(
        folds[-1].train(rows), [lit(True)], features
    )
    assert empty_stats.counts == (0, 0) and not pooled_stats.scales["constant"].varies
    assert (pooled_stats.counts, pooled_stats.checksum) == (
        standalone_stats.counts,
        standalone_stats.checksum,
    )
    for name in features:
        assert pooled_stats.scales[name] == pytest.approx(
            standalone_stats.scales[name], rel=1e-10
        )
