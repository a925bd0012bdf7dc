"""Tests for query plan properties that affect performance on a large cluster."""

import io
import re
from collections import Counter
from contextlib import redirect_stdout

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id, when

from closecall.operators.dataset import add_features
from closecall.operators.joins import (
    lookup_join,
    of_symbols,
    salted_join,
    without_symbols,
)
from closecall.plans import evaluation, features, strategies
from closecall.plans.inputs import read_bars


@pytest.fixture(scope="module")
def large(spark):
    """Return a session with auto-broadcast joins and AQE disabled to simulate large tables."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.enabled", "false")
    return session


def get_explain_plan(df) -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain("formatted")
    return buffer.getvalue()


def count_plan_nodes(plan: str, node_name: str) -> int:
    return len(re.findall(rf"^\(\d+\) {node_name}\b", plan, re.MULTILINE))


def test_all_price_features_share_one_shuffle_after_cleaning(large, market):
    plan = get_explain_plan(add_features(read_bars(large, market)))
    assert (count_plan_nodes(plan, "Exchange"), count_plan_nodes(plan, "Window")) == (
        2,
        4,
    )
    assert "partial_min_by" in plan and "SortAggregate" not in plan
    assert not re.search("Python|Arrow|Pandas", plan)


def test_feature_query_prunes_columns_and_pushes_down_filters(large, market):
    plan = get_explain_plan(features.macd_indicator(large, market))
    assert "struct<row_id:bigint,symbol:string,date:date,close:double>" in plan
    assert re.search(r"PushedFilters: .*IsNotNull\(date\)", plan)


@pytest.mark.parametrize(
    "report", [strategies.performance_summary, strategies.trade_list]
)
def test_reports_add_no_shuffle_to_ledger_plan(large, market, report):
    ledger_plan = get_explain_plan(strategies.signal_ledger(large, market))
    assert count_plan_nodes(
        get_explain_plan(report(large, market)), "Exchange"
    ) == count_plan_nodes(ledger_plan, "Exchange")
    assert not re.search("Broadcast|Cartesian", ledger_plan)


def test_scores_are_partitioned_by_bucket_before_per_model_aggregation(large, market):
    plan = get_explain_plan(evaluation.forecast_leaderboard(large, market))
    assert len(re.findall(r"hashpartitioning\(model#\d+, wider#", plan)) == 2


@pytest.fixture
def skewed(large):
    """Return skewed data and a lookup table. Half the rows share one key and some have no match."""
    join_key = when(col("id") % 2 == 0, 0).when(col("id") % 5 > 0, col("id") % 100)
    return large.range(8000).withColumn("key", join_key), large.range(90).toDF("key")


def test_salted_join_distributes_hot_key_and_matches_plain_join(skewed):
    df, lookup_df = skewed
    names_df = lookup_df.withColumn("name", F.hex("key"))
    joined_df = salted_join(df, names_df, ["key"], col("id"), "left")
    rows = joined_df.withColumn("task", spark_partition_id()).collect()
    assert Counter(row[:3] for row in rows) == Counter(
        df.join(names_df, "key", "left").collect()
    )
    assert max(Counter(row.task for row in rows).values()) < 1500


@pytest.mark.parametrize("limit, broadcasts", [(90, True), (89, False)])
def test_lookup_join_broadcasts_only_within_size_limit(skewed, limit, broadcasts):
    df, lookup_df = skewed
    joined_df = lookup_join(df, lookup_df, ["key"], col("id"), limit)
    assert ("Broadcast" in get_explain_plan(joined_df)) == broadcasts
    assert sorted(joined_df.collect()) == sorted(df.join(lookup_df, "key").collect())


@pytest.mark.parametrize("limit, joins", [(2, False), (1, True)])
def test_symbol_filters_fall_back_to_join_above_limit(large, limit, joins):
    df = large.range(8).withColumn("symbol", F.hex(col("id") % 4))
    symbols_df = df.where("id % 4 < 2")
    for filter_fn, expected_ids in (
        (of_symbols, [0, 1, 4, 5]),
        (without_symbols, [2, 3, 6, 7]),
    ):
        result_df = filter_fn(df, symbols_df, limit)
        assert ("Join" in get_explain_plan(result_df)) == joins
        assert sorted(row.id for row in result_df.collect()) == expected_ids
