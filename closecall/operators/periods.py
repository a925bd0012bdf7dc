"""Date partitioning by year, month or day, and filters that enable partition pruning.

A stored table has a partition column such as ``date_month``, with values like 201706. Spark cannot
infer that it is derived from ``date``, so a date filter needs a matching predicate on that column.
These filters are no-ops for DataFrames without such a column.
"""

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, day, lit

PERIOD_COLUMNS = {grain: f"date_{grain}" for grain in ("year", "month", "day")}

# Maximum raw price input size for each grain. Above it, partitions at the next finer grain are
# about 100 MB or more, assuming twenty years of history.
_MAX_INPUT_BYTES = {"year": 4 << 30, "month": 256 << 30}


def choose_partition_grain(input_bytes: int) -> str:
    """Return the finest grain that avoids small files in the modelling table at this input size."""
    return next(
        (grain for grain, limit in _MAX_INPUT_BYTES.items() if input_bytes <= limit),
        "day",
    )


def period(grain: str, date: Column | str = "date") -> Column:
    """Encode a date's year, month or day as an integer that is non-decreasing with the date."""
    if grain not in PERIOD_COLUMNS:
        raise ValueError(
            f"the grain must be one of {list(PERIOD_COLUMNS)}, not {grain!r}"
        )
    year = F.year(date).cast("long")
    month = year * 100 + F.month(date)
    return {"year": year, "month": month, "day": month * 100 + day(date)}[grain]


def with_period(df: DataFrame, grain: str) -> DataFrame:
    """Add the partition column for the given grain."""
    partition_value = period(grain)
    return df.withColumn(PERIOD_COLUMNS[grain], partition_value)


def period_columns(df: DataFrame) -> list[str]:
    """Return the date partition columns present in ``df``, if any."""
    return [name for name in PERIOD_COLUMNS.values() if name in df.columns]


def filter_periods_between(
    df: DataFrame, first: dt.date | None = None, last: dt.date | None = None
) -> DataFrame:
    """Keep the partitions covering ``first`` to ``last`` inclusive; ``None`` means unbounded."""
    for grain, name in PERIOD_COLUMNS.items():
        if name in df.columns and first is not None:
            df = df.where(col(name) >= period(grain, lit(first)))
        if name in df.columns and last is not None:
            df = df.where(col(name) <= period(grain, lit(last)))
    return df


def filter_matching_periods(df: DataFrame, dates_df: DataFrame) -> DataFrame:
    """Keep the partitions covering any ``date`` in ``dates_df``, using dynamic partition pruning.

    Only distinct periods are broadcast, so the size depends on the date range, not the row count.
    Pass a stored table: adaptive query execution does not prune based on a cached one.
    """
    for grain, name in PERIOD_COLUMNS.items():
        if name in df.columns:
            # Dynamic partition pruning requires a comparison predicate in the build side's plan.
            periods = (
                dates_df.groupBy(period(grain).alias(name)).count().where("count > 0")
            )
            df = df.join(broadcast(periods), name, "left_semi").select(df.columns)
    return df
