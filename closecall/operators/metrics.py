"""Classification metrics for scored rows with ``proba_up`` and ``y_up`` columns."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    floor,
    greatest,
    inline,
    least,
    lit,
    log2,
    map_from_entries,
    rint,
    row_number,
    struct,
    try_divide,
    when,
    year,
)

from closecall.columns import LABEL, PROBABILITY
from closecall.functions.signals import predicted_class

# The (actual, predicted) classes that each cell of the confusion matrix counts.
CONFUSION_CELLS = {"tn": (0, 0), "fp": (0, 1), "fn": (1, 0), "tp": (1, 1)}
REPORT_YEARS = range(2018, 2026)
# Minimum number of rows required to report a year's AUC.
MIN_YEAR_ROWS = 50
THRESHOLD_PERCENTS = range(30, 71)

# AUCs that agree to this many decimals are tied.
_RANK_DECIMALS = 12
# Score bucket widths for successive merge levels. Each bucket holds at most 2**17 narrower ones,
# and the narrowest holds about a million distinct doubles around a probability of 0.5.
# Doubles are denser near zero, so each value sets the buckets per power-of-two interval there.
_SCORE_BUCKET_WIDTHS = {2.0**-34: 2**17, 2.0**-17: 1}


def confusion_counts(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count ``tn, fp, fn, tp`` for each group."""
    actual = col(LABEL)
    predicted = predicted_class(col(PROBABILITY))
    cell_counts = [
        count_if((actual == y_true) & (predicted == y_pred)).alias(name)
        for name, (y_true, y_pred) in CONFUSION_CELLS.items()
    ]
    return scored_df.groupBy(*keys).agg(*cell_counts)


def evaluate(scored_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n``, the confusion counts, ``accuracy`` and the exact ``roc_auc`` per group.

    AUC is the fraction of concordant (positive, negative) pairs, with ties counting half; it is
    null if only one class is present. To avoid sorting a whole group in one task, rows are counted
    per distinct score, and those counts are merged into progressively wider score buckets, each of
    which tracks its number of concordant pairs.
    """
    buckets = confusion_counts(scored_df, [*keys, PROBABILITY]).withColumnRenamed(
        PROBABILITY, "start"
    )
    buckets = buckets.withColumn(
        "ordered_pairs", _positive_count() * _negative_count() / 2
    )
    # A symbol has at most one row per day, so per-symbol groups need no intermediate buckets.
    for width, log_steps in () if "symbol" in keys else _SCORE_BUCKET_WIDTHS.items():
        linear_start = floor(col("start") / width) * width
        log_start = F.pow(lit(2.0), floor(log2("start") * log_steps) / log_steps)
        rebucketed = buckets.withColumn("wider", greatest(linear_start, log_start))
        buckets = _merge_score_buckets(rebucketed, [*keys, "wider"]).withColumnRenamed(
            "wider", "start"
        )
    return _merge_score_buckets(buckets, keys).select(
        *keys,
        _total_count().alias("n"),
        *CONFUSION_CELLS,
        _accuracy().alias("accuracy"),
        try_divide("ordered_pairs", _positive_count() * _negative_count()).alias(
            "roc_auc"
        ),
    )


def class_report(confusion_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute per-class and average precision, recall, F1 and support from confusion counts."""
    tn, fp, fn, tp = (col(name) for name in CONFUSION_CELLS)
    down = _class_metrics(tn, fn, fp)
    up = _class_metrics(tp, fp, fn)

    def build_report_row(
        label: str, up_weight: Column | float, support: Column
    ) -> Column:
        metrics = [
            ((1 - up_weight) * down[name] + up_weight * up[name]).alias(name)
            for name in up
        ]
        return struct(lit(label).alias("label"), *metrics, support.alias("support"))

    report_rows = array(
        build_report_row("0", 0.0, tn + fp),
        build_report_row("1", 1.0, fn + tp),
        build_report_row("macro", 0.5, _total_count()),
        build_report_row(
            "weighted", _safe_ratio(fn + tp, _total_count()), _total_count()
        ),
    )
    return confusion_df.select(
        *keys, inline(report_rows), _accuracy().alias("accuracy")
    )


def with_auc_rank(
    metrics_df: DataFrame, tie_break: Column, within: Sequence[str] = ()
) -> DataFrame:
    """Rank evaluated models (one row each) from 1 by descending AUC, with nulls last."""
    auc_desc = F.round("roc_auc", _RANK_DECIMALS).desc_nulls_last()
    window = Window.partitionBy(*within).orderBy(auc_desc, tie_break)
    return metrics_df.withColumn("auc_rank", row_number().over(window))


def yearly_auc(
    scored_df: DataFrame, keys: Sequence[str], years: range = REPORT_YEARS
) -> DataFrame:
    """Return ``year, n, roc_auc`` per group for each of ``years``, with nulls for empty years."""
    metrics = struct(
        "n", when(col("n") >= MIN_YEAR_ROWS, col("roc_auc")).alias("roc_auc")
    )
    return (
        evaluate(scored_df.withColumn("year", year("date")), [*keys, "year"])
        .groupBy(*keys)
        .agg(map_from_entries(collect_list(struct("year", metrics))).alias("by_year"))
        .withColumn("year", explode(lit(list(years))))
        .withColumn("figures", col("by_year")[col("year")])
        .select(*keys, "year", "figures.*")
    )


def threshold_metrics(
    scored_df: DataFrame, keys: Sequence[str], percents: range = THRESHOLD_PERCENTS
) -> DataFrame:
    """Compute up signals, hits and accuracy per group at each whole-percent threshold.

    Rows are pre-aggregated by the highest threshold they meet, so only the counts are exploded.
    """
    probability = col(PROBABILITY)
    nearest_pct = rint(probability * 100)
    max_threshold = when(probability >= nearest_pct / 100, nearest_pct).otherwise(
        nearest_pct - 1
    )
    counts = scored_df.groupBy(*keys, max_threshold.alias("reached"), LABEL).count()

    is_signal = col("reached") >= col("threshold_pct")
    is_up = col(LABEL) == 1

    def count_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        counts.withColumn("threshold_pct", explode(lit(list(percents))))
        .groupBy(*keys, "threshold_pct")
        .agg(
            F.sum("count").alias("n"),
            count_where(is_signal).alias("n_signals"),
            count_where(is_signal & is_up).alias("n_hits"),
            try_divide(count_where(is_signal & is_up), count_where(is_signal)).alias(
                "hit_rate"
            ),
            (count_where(is_signal == is_up) / F.sum("count")).alias("accuracy"),
        )
    )


def calibration_curve(
    scored_df: DataFrame, keys: Sequence[str], bins: int = 20
) -> DataFrame:
    """Compare the mean score with the observed up rate per group and equal-width bin."""
    probability = col(PROBABILITY)
    error = col(PROBABILITY) - col(LABEL)
    bin_number = least(floor(probability * bins) + 1, lit(bins)).cast("int")
    return scored_df.groupBy(*keys, bin_number.alias("band")).agg(
        count("*").alias("n"),
        avg(probability).alias("mean_proba_up"),
        avg(LABEL).alias("share_up"),
        avg(error * error).alias("brier_score"),
    )


def _merge_score_buckets(buckets: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge score buckets per group, adding pairs of positives and lower-bucket negatives."""
    window = (
        Window.partitionBy(*keys)
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    concordant_pairs = _positive_count() * coalesce(
        F.sum(_negative_count()).over(window), lit(0.0)
    )
    return (
        buckets.withColumn("ordered_pairs", col("ordered_pairs") + concordant_pairs)
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in (*CONFUSION_CELLS, "ordered_pairs")))
    )


def _positive_count() -> Column:
    """Return the positive count as a double, because the number of pairs can overflow a long."""
    return (col("fn") + col("tp")).cast("double")


def _negative_count() -> Column:
    return (col("tn") + col("fp")).cast("double")


def _total_count() -> Column:
    return col("tn") + col("fp") + col("fn") + col("tp")


def _accuracy() -> Column:
    return try_divide(col("tn") + col("tp"), _total_count())


def _safe_ratio(numerator: Column, denominator: Column) -> Column:
    return coalesce(try_divide(numerator, denominator), lit(0.0))


def _class_metrics(tp: Column, fp: Column, fn: Column) -> dict[str, Column]:
    return {
        "precision": _safe_ratio(tp, tp + fp),
        "recall": _safe_ratio(tp, tp + fn),
        "f1": _safe_ratio(2 * tp, 2 * tp + fp + fn),
    }
