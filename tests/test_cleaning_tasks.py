"""Tests that price and forecast deduplication upstream of a ledger keeps task size constant."""

import re

import pytest

from closecall.plans import strategies
from closecall.storage.files import Folder
from tests.compare import assert_same_rows
from tests.test_scaling_out import get_explain_plan

REPORTS = [
    strategies.trade_list,
    strategies.signal_ledger,
    strategies.yearly_performance,
    strategies.performance_summary,
    strategies.drawdown_episodes,
]


def find_shuffles_by_keys(df, *keys: str) -> list[tuple[int, str]]:
    """Return the partition count and shuffle origin of each shuffle on the given keys."""
    keys_pattern = "".join(rf"{key}#\d+, " for key in keys)
    matches = re.findall(
        rf"hashpartitioning\({keys_pattern}(\d+)\), (\w+)", get_explain_plan(df)
    )
    return [(int(n_partitions), origin) for n_partitions, origin in matches]


@pytest.mark.parametrize("report", REPORTS)
def test_dedup_partitions_scale_with_input_without_changing_results(
    spark, market, monkeypatch, report
):
    expected_df = report(spark, market)
    n_cores = spark.sparkContext.defaultParallelism
    for n_partitions in (100 * n_cores, n_cores + 1):
        monkeypatch.setattr(
            Folder, "size", lambda _, size=n_partitions * (8 << 20): size
        )
        report_df = report(spark, market)
        assert find_shuffles_by_keys(report_df, "symbol", "date") == [
            (n_partitions, "REPARTITION_BY_NUM")
        ]
        assert find_shuffles_by_keys(report_df, "model", "symbol", "date") == [
            (2 * n_partitions, "REPARTITION_BY_NUM")
        ]
    assert_same_rows(report_df, expected_df)
