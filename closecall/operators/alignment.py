"""Align macro series to each instrument's trading calendar.

This is a join on the exact date followed by a forward fill, not an as-of join: an observation
dated on a day without a bar is never used.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    broadcast,
    coalesce,
    col,
    collect_list,
    count_if,
    datediff,
    explode,
    inline,
    isnotnull,
    isnull,
    lit,
    sequence,
    struct,
    when,
)

from closecall.columns import MACRO_SERIES
from closecall.functions.series import forward_fill


def pivot_daily_levels(
    observations: DataFrame, series: Sequence[str] = MACRO_SERIES
) -> DataFrame:
    """Pivot observations to one row per date and one column per series."""
    levels = [
        F.max(when(col("series") == name, col("value"))).alias(name) for name in series
    ]
    return observations.groupBy("date").agg(*levels)


def repartition_by_symbol(
    bars: DataFrame, n_partitions: int | None = None
) -> DataFrame:
    """Hash-partition bars by symbol. Spark chooses the count if ``n_partitions`` is omitted."""
    return (
        bars.repartition(n_partitions, "symbol")
        if n_partitions
        else bars.repartition("symbol")
    )


def join_macro(
    bars: DataFrame,
    observations: DataFrame,
    series: Sequence[str] = MACRO_SERIES,
    n_partitions: int | None = None,
) -> DataFrame:
    """Left-join macro observations to bars on the exact date.

    The macro table has one row per day, so it is small enough to broadcast. Downstream windows need
    the bars partitioned by symbol, so that shuffle is done before the join widens the rows.
    """
    levels = broadcast(pivot_daily_levels(observations, series))
    return (
        repartition_by_symbol(bars, n_partitions)
        .join(levels, "date", "left")
        .select(*bars.columns, *series)
    )


def with_macro_levels(
    bars: DataFrame,
    observations: DataFrame,
    series: Sequence[str] = MACRO_SERIES,
    n_partitions: int | None = None,
) -> DataFrame:
    """Join and forward-fill each macro series. Values are null before the symbol's first match."""
    joined_df = join_macro(bars, observations, series, n_partitions)
    return joined_df.withColumns({name: forward_fill(name) for name in series})


def compute_staleness(
    bars: DataFrame, observations: DataFrame, series: Sequence[str] = MACRO_SERIES
) -> DataFrame:
    """Count matched, filled and missing bars, and unmatched observations, per symbol and series."""
    date = col("date")
    ages = join_macro(bars, observations, series).withColumns(
        {
            name: datediff(date, forward_fill(when(isnotnull(name), date)))
            for name in series
        }
    )
    counts = [
        struct(
            lit(name).alias("series"),
            count_if(col(name) == 0).alias("n_matched"),
            count_if(col(name) > 0).alias("n_carried"),
            count_if(isnull(name)).alias("n_missing"),
            F.max(name).alias("max_age_days"),
        )
        for name in series
    ]
    coverage_df = (
        ages.groupBy("symbol")
        .agg(
            F.min(date).alias("first"),
            F.max(date).alias("last"),
            array(*counts).alias("usage"),
        )
        .select("symbol", "first", "last", inline("usage"))
    )
    return (
        _with_observations_in_span(coverage_df, observations)
        .withColumn("n_lost", col("n_in_span") - col("n_matched"))
        .drop("first", "last", "n_in_span")
    )


def _with_observations_in_span(spans: DataFrame, observations: DataFrame) -> DataFrame:
    """Count observations from ``first`` to ``last``, bucketed by year to avoid a range join."""
    dates_by_year = observations.groupBy("series", F.year("date").alias("year")).agg(
        collect_list("date").alias("dates")
    )
    first = col("first")
    last = col("last")
    year = col("year")
    dates_in_span = when(
        (year > F.year(first)) & (year < F.year(last)), col("dates")
    ).otherwise(F.filter("dates", lambda date: date.between(first, last)))
    return (
        spans.withColumn("year", explode(sequence(F.year(first), F.year(last))))
        .join(dates_by_year, ["series", "year"], "left")
        .groupBy(*spans.columns)
        .agg(coalesce(F.sum(array_size(dates_in_span)), lit(0)).alias("n_in_span"))
    )
