"""Tests that a large fit distributes rows roughly evenly across partitions, using synthetic data."""

from closecall.models.binned import BLOCK_ROWS, compute_bin_edges, binned_blocks
from tests.many_rows import FEATURES, make_large_df


def test_binned_blocks_are_balanced_across_partitions(spark):
    df = make_large_df(spark).coalesce(1)
    bin_edges = compute_bin_edges(df, FEATURES, 140_000, 32)
    for n_partitions in (1, 4):
        blocks = binned_blocks(df, FEATURES, bin_edges, n_partitions)
        block_sizes = blocks.map(lambda block: block[0].shape[1]).glom().collect()
        assert (
            sum(map(sum, block_sizes)) == 140_000
            and max(map(sum, block_sizes)) < 1.2 * 140_000 / n_partitions
        )
        assert max(map(max, block_sizes)) <= BLOCK_ROWS
