"""Join helpers that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, lit, pmod, xxhash64

# Broadcast threshold in rows, equivalent to tens of megabytes for a narrow table.
MAX_BROADCAST_ROWS = 200_000
# The rows of one join key are distributed across at most this many tasks.
SALT_BUCKETS = 1024
# Maximum number of symbols in an IN filter.
MAX_IN_LIST_SYMBOLS = 1000


def fits_broadcast(df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Check the row count against the broadcast threshold; counting is cheap for a stored table."""
    return df.count() <= max_rows


def salted_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Column,
    how: str = "inner",
) -> DataFrame:
    """Inner or left join ``rows`` to ``lookup_df``, salting to distribute hot keys across tasks.

    ``spread_by`` must vary within a join key. Lookup rows are replicated only for the salt values
    that occur for their key, so rare keys add no overhead.
    """
    salted_df = rows.withColumn("_salt", pmod(xxhash64(spread_by), lit(SALT_BUCKETS)))
    replicated_df = (
        salted_df.select(*keys, "_salt").distinct().join(lookup_df, list(keys))
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def lookup_join(
    rows: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    spread_by: Column,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Inner join to a stored table, using a broadcast join if it fits and a salted join if not."""
    if fits_broadcast(lookup_df, max_broadcast_rows):
        return rows.join(broadcast(lookup_df), list(keys))
    return salted_join(rows, lookup_df, keys, spread_by)


def of_symbols(
    rows: DataFrame, wanted: DataFrame, max_listed: int = MAX_IN_LIST_SYMBOLS
) -> DataFrame:
    """Keep rows whose symbol is in ``wanted``, which should be a stored table.

    Up to ``max_listed`` symbols are pushed down as an IN filter, which skips most Parquet pages in
    files sorted by symbol; an empty list reads nothing. Larger sets use a semi join.
    """
    symbols, in_filter = _build_symbol_filter(wanted, max_listed)
    return (
        rows.join(symbols, "symbol", "left_semi")
        if in_filter is None
        else rows.where(in_filter)
    )


def without_symbols(
    rows: DataFrame, unwanted: DataFrame, max_listed: int = MAX_IN_LIST_SYMBOLS
) -> DataFrame:
    """Drop rows whose symbol is in ``unwanted``; the complement of ``of_symbols``."""
    symbols, in_filter = _build_symbol_filter(unwanted, max_listed)
    return (
        rows.join(symbols, "symbol", "left_anti")
        if in_filter is None
        else rows.where(~in_filter)
    )


def _build_symbol_filter(
    df: DataFrame, max_listed: int
) -> tuple[DataFrame, Column | None]:
    """Return the distinct symbols and an IN filter, which is ``None`` above ``max_listed``."""
    symbols = df.select("symbol").distinct()
    names = [row.symbol for row in symbols.take(max_listed + 1)]
    return symbols, col("symbol").isin(names) if len(names) <= max_listed else None
