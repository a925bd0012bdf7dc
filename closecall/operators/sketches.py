"""Approximate aggregates with known error, using mergeable sketches to avoid sorting the rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    count_if,
    explode,
    expr,
    format_string,
    get,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    inline,
    least,
    lit,
    percentile_approx,
    try_divide,
    when,
    xxhash64,
    year,
)

from closecall.columns import BAR_KEY, LABEL, PROBABILITY
from closecall.operators.joins import lookup_join
from closecall.storage.scratch import materialize

# The rank error of a quantile is at most n divided by this value.
_QUANTILE_ACCURACY = 2000
# 2**14 HyperLogLog registers give distinct counts a standard error of 0.8%.
_DISTINCT_PRECISION = 14
# 2**9 equal-frequency bins over the negative class keep the AUC bounds less than 0.003 apart.
_AUC_BIN_BITS = 9
# Bin edges take 4 kB per model.
_MAX_BROADCAST_MODELS = 5000


def estimate_quantiles(
    df: DataFrame, keys: Sequence[str], column: str, percentiles: Sequence[int]
) -> DataFrame:
    """Estimate quantiles per group as ``percentile, n, value`` rows, without interpolation."""
    quantiles = lit([percentile / 100 for percentile in percentiles])
    return (
        df.groupBy(*keys)
        .agg(
            count(column).alias("n"),
            percentile_approx(column, quantiles, _QUANTILE_ACCURACY).alias("value"),
        )
        .withColumn("percentile", lit(list(percentiles)))
        .select(*keys, "n", inline(arrays_zip("percentile", "value")))
        .select(*keys, "percentile", "n", "value")
    )


def estimate_coverage(prices: DataFrame) -> DataFrame:
    """Count rows and estimate distinct symbols and bars, per year and across ``all`` years."""
    yearly_sketches = prices.groupBy(year("date").alias("year")).agg(
        count("*").alias("n_rows"),
        hll_sketch_agg(xxhash64("symbol"), _DISTINCT_PRECISION).alias("symbols"),
        hll_sketch_agg(xxhash64(*BAR_KEY), _DISTINCT_PRECISION).alias("bars"),
    )
    periods = array(format_string("%04d", "year"), lit("all"))
    return (
        yearly_sketches.withColumn("period", explode(periods))
        .groupBy("period")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            _distinct_count("symbols").alias("n_symbols"),
            _distinct_count("bars").alias("n_bars"),
        )
    )


def estimate_auc_with_bounds(scored: DataFrame) -> DataFrame:
    """Estimate each model's AUC, with bounds guaranteed to contain the exact value.

    Bin edges are quantiles of the model's negative-class (down) scores, and a score equal to an
    edge gets its own bin. Only pairs in the same bin between two edges have an unknown order, and
    such a bin contains a small fraction of the negatives even if scores are tied or clustered.
    ``scored`` is scanned twice and never shuffled, so pass a materialized DataFrame.
    """
    score = col(PROBABILITY)
    is_up = col(LABEL) == 1
    n_bins = 2**_AUC_BIN_BITS
    quantiles = expr(
        f"array({', '.join(f'{edge / n_bins}D' for edge in range(1, n_bins))})"
    )
    edges = scored.groupBy("model").agg(
        percentile_approx(when(~is_up, score), quantiles, _QUANTILE_ACCURACY).alias(
            "edges"
        )
    )
    df = lookup_join(
        scored, materialize(edges), ["model"], col("date"), _MAX_BROADCAST_MODELS
    )

    # Binary search for the bin index: the number of edges below the score.
    bin_idx = col("below")
    df = df.withColumn("below", lit(0))
    for bit in reversed(range(_AUC_BIN_BITS)):
        is_above_edge = get("edges", bin_idx + (2**bit - 1)) < score
        df = df.withColumn(
            "below", when(is_above_edge, bin_idx + 2**bit).otherwise(bin_idx)
        )
    counts = df.groupBy(
        "model", "below", (get("edges", bin_idx) == score).alias("on_edge")
    ).agg(count_if(is_up).alias("ups"), count_if(~is_up).alias("downs"))

    n_up = col("ups").cast("double")
    n_down = col("downs")
    cumulative_down = F.sum(n_down).over(
        Window.partitionBy("model").orderBy("below", "on_edge")
    )
    n_pairs = F.sum(n_up) * F.sum(n_down)
    auc = try_divide(F.sum("ordered_pairs"), n_pairs)
    error = try_divide(
        F.sum(when(col("on_edge"), 0.0).otherwise(n_up * n_down / 2)), n_pairs
    )
    return (
        counts.withColumn("ordered_pairs", n_up * (cumulative_down - n_down / 2))
        .groupBy("model")
        .agg(
            F.sum("ups").alias("n_up"),
            F.sum("downs").alias("n_down"),
            auc.alias("roc_auc"),
            when(n_pairs > 0, greatest(auc - error, lit(0.0))).alias("auc_low"),
            when(n_pairs > 0, least(auc + error, lit(1.0))).alias("auc_high"),
        )
    )


def _distinct_count(sketch_col: str) -> Column:
    """Estimate the distinct count, forcing a union as unmerged estimates depend on row order."""
    merged = hll_union_agg(sketch_col)
    return hll_sketch_estimate(hll_union(merged, merged))
