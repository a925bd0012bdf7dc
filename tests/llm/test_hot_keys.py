from collections import Counter

import pytest
from pyspark.sql.functions import col, spark_partition_id, when

from closecall.llm.hot_keys import balanced_join
from closecall.session import setting


@pytest.fixture(scope="module")
def rows(spark):
    """Return a skewed DataFrame where half the rows have key 0 and some keys are null."""
    row_id = col("id")
    key = when(row_id % 2 == 0, 0).when(row_id % 101 != 0, row_id % 499 + 1)
    return spark.range(6_000).withColumn("key", key)


@pytest.fixture(scope="module")
def groups(rows):
    return rows.groupBy("key").count().filter("key IS NULL OR key % 7 <> 1")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
def test_balanced_join_matches_standard_join(rows, groups, how):
    duplicated_df = groups.union(groups)
    joined_df = balanced_join(
        rows, duplicated_df, ["key"], how, weight="count", spread_by=["id"]
    )
    expected_df = rows.join(duplicated_df, "key", how)
    assert joined_df.columns == expected_df.columns
    assert Counter(joined_df.collect()) == Counter(expected_df.collect())


def test_spreads_hot_key_across_partitions_without_aqe(spark, rows, groups):
    with (
        setting(spark, "spark.sql.adaptive.enabled", "false"),
        setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"),
    ):
        joined_df = balanced_join(
            rows, groups, ["key"], weight="count", spread_by=["id"]
        )
        partition_sizes = Counter(joined_df.select(spark_partition_id()).collect())
    assert partition_sizes.total() > 5_000
    assert max(partition_sizes.values()) < 1_500


def test_inaccurate_or_empty_key_counts_do_not_affect_result(rows, groups):
    expected = Counter(rows.join(groups, "key").collect())
    for key_counts_df in (groups.filter("key BETWEEN 3 AND 5"), groups.limit(0)):
        joined_df = balanced_join(
            rows,
            groups,
            ["key"],
            weight="count",
            spread_by=["id"],
            census=key_counts_df,
        )
        assert Counter(joined_df.collect()) == expected
