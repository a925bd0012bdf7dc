"""Time-series window helpers. Offsets count bars, not calendar days.

These windows run on cleaned data only. A cleaned series has at most one row per day, so window
partition size is bounded by the date range, regardless of duplicates in the source.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    first,
    lag,
    last,
    product,
    try_divide,
    when,
)

BY_SYMBOL = ("symbol",)


def ordered_window(partition_keys: Sequence[str] = BY_SYMBOL) -> WindowSpec:
    """Return a window partitioned by the given keys and ordered by date."""
    return Window.partitionBy(*partition_keys).orderBy("date")


def expanding_window(partition_keys: Sequence[str] = BY_SYMBOL) -> WindowSpec:
    """Return a window from the start of the partition through the current row."""
    return ordered_window(partition_keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )


def unbounded_window(partition_keys: Sequence[str] = BY_SYMBOL) -> WindowSpec:
    """Return a window over the whole partition, ordered so it shares a sort with the other windows."""
    return ordered_window(partition_keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )


def within(start: Column, end: Column) -> Column:
    """Check whether the row's date is in an inclusive range. A null bound means no limit."""
    date = col("date")
    return (start.isNull() | (date >= start)) & (end.isNull() | (date <= end))


def lag_by_symbol(column: Column | str, offset: int = 1) -> Column:
    """Lag a column by ``offset`` bars within each symbol."""
    return lag(column, offset).over(ordered_window())


def rolling_aggregate(
    agg_func: Callable[[str], Column], column: str, window_size: int
) -> Column:
    """Aggregate the last ``window_size`` bars, including the current one.

    The result is null unless the window contains ``window_size`` non-null values.
    """
    window = ordered_window().rowsBetween(1 - window_size, Window.currentRow)
    return when(
        count(column).over(window) == window_size, agg_func(column).over(window)
    )


def forward_fill(column: Column | str) -> Column:
    """Forward-fill nulls within each symbol, with no limit on gap length. Leading nulls remain."""
    return last(column, ignorenulls=True).over(expanding_window())


def relative_change(value: Column | str, base: Column | str) -> Column:
    """Return ``value / base - 1``, or null if the base is zero or null."""
    return try_divide(value, base) - 1


def rebase_to_first(column: str) -> Column:
    """Divide each value by the symbol's first value."""
    return try_divide(column, first(column).over(expanding_window()))


def cumulative_growth(return_column: str, partition_keys: Sequence[str]) -> Column:
    """Compute the cumulative product of ``1 + return``. It can be zero or negative with leverage."""
    return product(1 + col(return_column)).over(expanding_window(partition_keys))


def drawdown(equity_column: str, partition_keys: Sequence[str]) -> Column:
    """Compute the drawdown from the running equity peak, as a non-positive fraction."""
    return relative_change(
        equity_column, F.max(equity_column).over(expanding_window(partition_keys))
    )
