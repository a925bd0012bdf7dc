"""Skew-aware joins and ranking for corpora dominated by a hot key or a duplicated row."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

from closecall.llm.documents import get_shuffle_partitions
from closecall.storage.scratch import materialize, scratch_tables

_SHARES_PER_PARTITION = 4
# Caps the number of hot keys, since they are broadcast.
_MAX_SHARES = 1 << 17
# Random variation will not push a hash range past twice its expected size plus this many rows.
_SKEW_TOLERANCE_ROWS = 100


def balanced_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    *,
    weight: str,
    spread_by: Sequence[Column | str],
    census: DataFrame | None = None,
    shuffled: bool = False,
) -> DataFrame:
    """Run an inner, left or semi join, salting hot keys to spread their ``rows`` across tasks.

    ``census`` (default: ``table``) holds per-key statistics: its ``weight`` column measures each
    key's volume in ``rows``. It is read more than once and affects only load balancing, never the
    result.

    The total weight is split into a bounded number of shares, and a key that exceeds one share is
    hot. There are therefore fewer hot keys than shares at any data size. A hot key gets one salt
    per share: its ``rows`` are assigned a salt by hashing ``spread_by``, and its ``table`` rows are
    replicated to every salt.

    ``shuffled`` forces a sort-merge join, so Spark does not broadcast a table that only looks small
    while compressed.
    """

    def with_join_hint(df: DataFrame) -> DataFrame:
        return df.hint("merge") if shuffled else df

    keys, census = list(keys), table if census is None else census
    total_weight, max_weight = census.agg(F.sum(weight), F.max(weight)).first()
    share_weight = (total_weight or 0) // min(
        _SHARES_PER_PARTITION * get_shuffle_partitions(rows), _MAX_SHARES
    ) + 1
    if (max_weight or 0) <= share_weight:
        return rows.join(with_join_hint(table), keys, how)

    n_shares = ceil(F.sum(weight) / share_weight).alias("_salts")
    hot_keys = broadcast(
        census.filter(col(weight) > share_weight).groupBy(*keys).agg(n_shares)
    )
    n_salts = coalesce("_salts", lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        return df.join(hot_keys, keys, "left").withColumn("_salt", salt).drop("_salts")

    salted_rows = with_salt(rows, pmod(xxhash64(*spread_by), n_salts))
    replicated_table = with_salt(table, explode(sequence(lit(0), n_salts - 1)))
    return salted_rows.join(
        with_join_hint(replicated_table), [*keys, "_salt"], how
    ).drop("_salt")


def is_skewed(max_rows: int, total_rows: int, n_ranges: int) -> bool:
    """Return whether the largest equal-width hash range is skewed, which only duplicates cause."""
    return max_rows > 2 * total_rows / n_ranges + _SKEW_TOLERANCE_ROWS


def with_balanced_ranges(
    rows: DataFrame, order_by: Sequence[Column], range_col: str, n_ranges: int
) -> DataFrame:
    """Materialize the rows in even ranges ascending by ``order_by``, numbered in ``range_col``.

    Unlike hash ranges, these can split a run of equal rows. The tie-breaking row ids are
    materialized first, so that a retried task sends each row to the same partition.
    """
    with scratch_tables(rows.sparkSession) as store:
        numbered = store(rows.withColumn(range_col, monotonically_increasing_id()))
        partitioned = numbered.repartitionByRange(n_ranges, *order_by, range_col)
        return materialize(
            partitioned.withColumn(range_col, spark_partition_id().cast("long"))
        )
