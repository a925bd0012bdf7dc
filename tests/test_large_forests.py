"""Tests for random forests on synthetic data above the row threshold for using MLlib."""

import numpy as np
import pytest

from closecall.models import binned_forest, trees
from closecall.models.binned import (
    Tree,
    sum_tree_predictions,
    random_draws,
    sample_candidate_features,
)
from closecall.models.fitting import fit, fitter
from closecall.models.large_fits import BinnedTreesModel
from tests.many_rows import (
    FEATURES,
    predict_probabilities,
    fit_with_mllib,
    make_large_df,
)


@pytest.fixture(scope="module")
def rows(spark):
    return make_large_df(spark)


def test_binned_forest_matches_mllib_within_sampling_noise(rows):
    forest = trees.random_forest().setNumTrees(30)
    model = fit(forest, rows, FEATURES)
    assert isinstance(model.stages[0], BinnedTreesModel)
    differences = np.subtract(
        predict_probabilities(model, rows),
        predict_probabilities(fit_with_mllib(forest, rows), rows),
    )
    assert np.abs(differences).mean() < 0.01


def test_deep_tree_selects_best_gini_splits_on_bootstrap_sample(spark):
    rng = np.random.default_rng(0)
    bins = rng.integers(0, 32, (5, 30_000), np.uint8)
    labels = (rng.random(30_000) < 0.1 + bins.sum(axis=0) / 200).astype(np.uint8)
    keys = rng.integers(0, 2**32, 30_000, np.uint32)
    bootstrap_counts = np.searchsorted(
        binned_forest._POISSON_THRESHOLDS, random_draws(keys, 0, 0), side="right"
    )
    assert (bootstrap_counts.mean(), bootstrap_counts.var()) == pytest.approx(
        (1, 1), abs=0.04
    )

    def impurity(indices):
        n_samples = bootstrap_counts[indices].sum()
        n_up = bootstrap_counts[indices] @ labels[indices]
        return n_up * (n_samples - n_up) / n_samples if n_samples >= 50 else np.inf

    def grow_reference_tree(indices, level, node_index):
        expected[indices] = np.average(
            labels[indices], weights=bootstrap_counts[indices]
        )
        if level < 8:
            candidate_bins = bins[
                sample_candidate_features(0, 0, level, 5, 3)[node_index]
            ][:, indices]
            splits = [
                (indices[values <= threshold], indices[values > threshold])
                for values in candidate_bins
                for threshold in range(31)
            ]
            best_split = min(splits, key=lambda split: sum(map(impurity, split)))
            if sum(map(impurity, best_split)) < impurity(indices):
                for side, child_indices in enumerate(best_split):
                    grow_reference_tree(child_indices, level + 1, 2 * node_index + side)

    expected = np.zeros(30_000)
    grow_reference_tree(np.arange(30_000), 0, 0)
    blocks = [(bins[:, n::3].copy(), labels[n::3], keys[n::3]) for n in range(3)]
    forest = trees.random_forest().setParams(numTrees=1, maxDepth=8)
    fitted_trees = binned_forest.grow_forest(
        spark.sparkContext.parallelize(blocks, 2), forest, 5, 3, {}
    )
    np.testing.assert_allclose(
        sum_tree_predictions(np.zeros(30_000), bins, fitted_trees), expected
    )


def test_tuning_candidates_reuse_trees_and_match_standalone_fit(rows, monkeypatch):
    original_next_level = binned_forest._next_level
    grown_levels = []

    def next_level_spy(blocks, pending_trees: dict[int, Tree], *args):
        grown_levels.extend(
            (tree_index, tree.depth) for tree_index, tree in pending_trees.items()
        )
        return original_next_level(blocks, pending_trees, *args)

    small_params = {"numTrees": 3, "maxDepth": 2}
    standalone_model = fit(
        trees.random_forest().setParams(**small_params), rows, FEATURES
    )
    monkeypatch.setattr(binned_forest, "_next_level", next_level_spy)
    with fitter(trees.random_forest, rows, FEATURES) as fit_with:
        fit_with({"numTrees": 2, "maxDepth": 1})
        fit_with({"numTrees": 4, "maxDepth": 3})
        assert predict_probabilities(
            fit_with(small_params), rows
        ) == predict_probabilities(standalone_model, rows)
    assert sorted(grown_levels) == [
        (tree_index, level) for tree_index in range(4) for level in range(3)
    ]
