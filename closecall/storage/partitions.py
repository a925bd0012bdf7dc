"""Write and read Parquet tables partitioned by period."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from closecall.operators.periods import period_columns
from closecall.session import setting

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def estimate_task_count(
    spark: SparkSession, total_bytes: int, bytes_per_task: int
) -> int | None:
    """Return the task count for a target task size, or None if default parallelism covers it."""
    num_tasks = math.ceil(total_bytes / bytes_per_task)
    return num_tasks if num_tasks > spark.sparkContext.defaultParallelism else None


def cluster_for_write(df: DataFrame, sort_columns: Sequence[str]) -> DataFrame:
    """Rebalance by period for writing, so Spark coalesces small partitions and splits large ones.

    Each file is sorted, so a filter on the first of ``sort_columns`` skips most Parquet pages.
    """
    partition_columns = period_columns(df)
    rebalanced_df = (
        df.hint("rebalance", *partition_columns) if partition_columns else df
    )
    return rebalanced_df.sortWithinPartitions(*partition_columns, *sort_columns)


def write_partitioned(df: DataFrame, path: str) -> None:
    """Write a new Parquet table, partitioned by the period column if there is one."""
    df.write.partitionBy(*period_columns(df)).parquet(path)


def read_partitioned(
    spark: SparkSession, path: str, schema: StructType | None = None
) -> DataFrame:
    """Read a Parquet table, including its partition columns."""
    reader = spark.read if schema is None else spark.read.schema(schema)
    # By default Spark starts one task per partition folder, which costs far more than the listing.
    with setting(
        spark, _LISTING_PARALLELISM_KEY, str(spark.sparkContext.defaultParallelism)
    ):
        return reader.parquet(path)
