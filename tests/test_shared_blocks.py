"""Tests that tree models fitted on the same synthetic data bin and cache it only once."""

from pyspark.sql.functions import lit

from closecall.models import large_fits, trees
from closecall.models.fitting import fit, fit_all, compute_training_statistics
from tests.many_rows import FEATURES, predict_probabilities, make_large_df


def test_fit_all_reuses_binned_blocks_and_matches_standalone_fit(spark, monkeypatch):
    df = make_large_df(spark)
    models = {str(depth): trees.boosted_trees(1, depth, 0.1) for depth in (1, 2)}
    standalone_model = fit(models["2"], df, FEATURES)
    original_binned_blocks = large_fits.binned_blocks
    created_blocks = []

    def binned_blocks_spy(*args):
        created_blocks.append(original_binned_blocks(*args))
        return created_blocks[-1]

    monkeypatch.setattr(large_fits, "binned_blocks", binned_blocks_spy)
    fitted_models = fit_all(
        models, df, FEATURES, *compute_training_statistics(df, [lit(True)], FEATURES)
    )
    assert [blocks.is_cached for blocks in created_blocks] == [False]
    assert predict_probabilities(fitted_models["2"], df) == predict_probabilities(
        standalone_model, df
    )
