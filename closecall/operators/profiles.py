"""Data profiling for clean bars: date ranges, return distributions, previews and eligibility."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    lead,
    least,
    lit,
    map_from_entries,
    row_number,
    sequence,
    stddev_samp,
    struct,
    when,
    width_bucket,
)

from closecall.functions.indicators import daily_moves
from closecall.functions.series import ordered_window
from closecall.operators.splits import ALL_TIME, Period

# Minimum number of modelling rows required to backtest a symbol.
MIN_HISTORY = 200


def price_profile(bars: DataFrame) -> DataFrame:
    """Compute each symbol's date range, bar count, and mean and sample stddev of daily returns."""
    return (
        bars.withColumns(daily_moves())
        .groupBy("symbol")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count("*").alias("n_bars"),
            count("ret").alias("n_returns"),
            avg("ret").alias("mean_ret"),
            stddev_samp("ret").alias("std_ret"),
        )
    )


def histogram(df: DataFrame, column: str, bins: int = 50) -> DataFrame:
    """Count each symbol's values in equal-width bins from min to max, including empty bins.

    The last bin includes its upper edge. A constant value gets a unit-width range centred on it.
    """
    value = col(column)
    window = Window.partitionBy("symbol")
    min_value = F.min(value).over(window)
    max_value = F.max(value).over(window)
    is_constant = min_value == max_value
    bucket = least(width_bucket(value, min_value, max_value, bins), lit(bins))
    binned_df = df.dropna(subset=[column]).select(
        "symbol",
        when(is_constant, min_value - 0.5).otherwise(min_value).alias("low"),
        (when(is_constant, 1.0).otherwise(max_value - min_value) / bins).alias("width"),
        when(is_constant, bins // 2 + 1).otherwise(bucket).cast("int").alias("bin"),
    )
    low = col("low")
    width = col("width")
    bin_number = col("bin")
    return (
        binned_df.groupBy("symbol", "low", "width", "bin")
        .count()
        .groupBy("symbol", "low", "width")
        .agg(map_from_entries(collect_list(struct("bin", "count"))).alias("counts"))
        .withColumn("bin", explode(sequence(lit(1), lit(bins))))
        .select(
            "symbol",
            "bin",
            (low + (bin_number - 1) * width).alias("bin_low"),
            (low + bin_number * width).alias("bin_high"),
            coalesce(col("counts")[bin_number], lit(0)).alias("n"),
        )
    )


def get_head_and_tail(bars: DataFrame, head: int = 5, tail: int = 3) -> DataFrame:
    """Return each symbol's first and last bars, with ``row_index``, ``in_head`` and ``in_tail``."""
    index = row_number().over(ordered_window()).cast("long") - 1
    flags = {
        "in_head": index < head,
        "in_tail": lead("date", tail).over(ordered_window()).isNull(),
    }
    return bars.withColumns({"row_index": index, **flags}).where("in_head OR in_tail")


def check_eligibility(
    symbols: DataFrame, dataset: DataFrame, period: Period = ALL_TIME
) -> DataFrame:
    """Count each symbol's modelling rows in the period and flag those meeting ``MIN_HISTORY``."""
    date_in_period = when(period.holds_row(), col("date"))
    counts = dataset.groupBy("symbol").agg(
        count("*").alias("n_complete"),
        count(date_in_period).alias("n_in_period"),
        F.min(date_in_period).alias("first_date"),
        F.max(date_in_period).alias("last_date"),
    )
    return (
        symbols.join(counts, "symbol", "left")
        .fillna(0, ["n_complete", "n_in_period"])
        .withColumn("eligible", col("n_in_period") >= MIN_HISTORY)
    )


def summarize_ingestion(sources: DataFrame, valid_df: DataFrame, key: str) -> DataFrame:
    """Add the valid row count, distinct date count and date range to each source file or export."""
    stats = valid_df.groupBy(key).agg(
        count("*").alias("n_valid"),
        count_distinct("date").alias("n_dates"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    return sources.join(stats, key, "left").fillna(0, ["n_valid", "n_dates"])
