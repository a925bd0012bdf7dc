"""Tests that short boosting tasks avoid unnecessary worker overhead, using synthetic blocks."""

import gc

import numpy as np
import pytest

from closecall.models import binned_boosting, trees
from closecall.models.binned_boosting import fit_boosted_trees


def test_task_excludes_imported_objects_from_garbage_collection(spark):
    sc = spark.sparkContext
    tracked_before = sc.accumulator(0)
    tracked_after = sc.accumulator(0)

    def generate_block_and_count_objects(_):
        gc.unfreeze()
        n_imported_objects = len(gc.get_objects())
        labels = np.arange(100, dtype=np.uint8) % 2
        yield labels[None], labels, np.arange(100, dtype=np.uint32)
        tracked_before.add(n_imported_objects)
        tracked_after.add(len(gc.get_objects()))

    blocks = sc.parallelize([0], 1).mapPartitions(generate_block_and_count_objects)
    (tree,) = fit_boosted_trees(
        blocks, trees.boosted_trees(rounds=1, depth=1, rate=0.1), 1, 1
    )
    assert tree.values == [0, -1, 1]
    assert tracked_after.value < tracked_before.value / 10


@pytest.mark.parametrize("n_nodes, n_bins", [(1, 4), (1, 16), (4, 32), (64, 64)])
def test_histograms_mask_out_unsampled_rows(n_nodes, n_bins):
    rng = np.random.default_rng(0)
    bins = rng.integers(0, n_bins, (3, 5000), np.uint8)
    nodes = rng.integers(0, n_nodes, 5000, np.uint8)
    residuals = rng.integers(-32, 33, 5000) / 8
    sample_mask = rng.random(5000) < 0.9
    expected = np.zeros((2, n_nodes, 3, n_bins))
    for feature, feature_bins in enumerate(bins):
        for totals, values in zip(expected, (1, residuals[sample_mask])):
            np.add.at(
                totals, (nodes[sample_mask], feature, feature_bins[sample_mask]), values
            )
    actual = binned_boosting._build_histograms(
        bins, residuals, sample_mask, nodes, n_nodes, n_bins
    )
    np.testing.assert_array_equal(actual, expected)
