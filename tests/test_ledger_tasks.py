"""Tests that ledger task count scales with input size while task size stays constant."""

import re

import pytest

from closecall.plans import strategies
from closecall.session import setting
from tests.compare import assert_same_rows
from tests.test_scaling_out import get_explain_plan

REPORTS = [
    strategies.portfolio_equity,
    strategies.trade_list,
    strategies.signal_ledger,
    strategies.yearly_performance,
    strategies.performance_summary,
    strategies.drawdown_episodes,
]


def get_series_task_count(df) -> int:
    pattern = r"hashpartitioning\(symbol#\d+, model#\d+, (\d+)\), REPARTITION_BY_NUM"
    return int(re.search(pattern, get_explain_plan(df))[1])


def test_partitions_scale_with_input_and_scenarios_without_changing_results(
    spark, market, monkeypatch
):
    expected_df = strategies.performance_summary(spark, market)
    n_cores = spark.sparkContext.defaultParallelism
    for n_partitions in (4 * n_cores, 2 * n_cores):
        table_bytes = n_partitions // 2 * strategies._TARGET_PARTITION_BYTES
        monkeypatch.setattr(strategies.Folder, "size", lambda _, size=table_bytes: size)
        summary_df = strategies.performance_summary(spark, market)
        assert get_series_task_count(summary_df) == n_partitions
    assert (
        get_series_task_count(strategies.run_scenario_sweep(spark, market))
        >= 2 * n_partitions
    )
    assert_same_rows(summary_df, expected_df)


@pytest.mark.parametrize("report", REPORTS)
def test_upstream_join_partitions_scale_with_input(spark, market, monkeypatch, report):
    n_partitions = 6 * spark.sparkContext.defaultParallelism
    monkeypatch.setattr(
        strategies.Folder,
        "size",
        lambda _: n_partitions // 2 * strategies._TARGET_PARTITION_BYTES,
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = get_explain_plan(report(spark, market))
    assert (
        re.findall(r"hashpartitioning\(symbol#\d+, (\d+)\)", plan)
        == [str(n_partitions)] * 2
    )
