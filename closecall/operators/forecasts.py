"""Clean, label and ensemble probability forecasts from external models."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    collect_list,
    count,
    count_if,
    min_by,
    sort_array,
    struct,
    trunc,
    try_divide,
    when,
)

from closecall.columns import BAR_KEY, LABEL, PROBABILITY
from closecall.functions.indicators import next_day_label
from closecall.functions.signals import (
    PUBLISHED_DECIMALS,
    direction,
    mean_probability,
    predicted_class,
)
from closecall.operators.metrics import evaluate

FORECAST_KEY = ("model", *BAR_KEY)


def deduplicate_forecasts(
    forecasts: DataFrame, partitions: int | None = None
) -> DataFrame:
    """Keep the valid forecast with the lowest ``forecast_id`` per model, symbol and date.

    Setting ``partitions`` repartitions by key first, so no task aggregates an entire file split.
    """
    valid_df = forecasts.where(col("date").isNotNull() & col(PROBABILITY).between(0, 1))
    if partitions:
        valid_df = valid_df.repartition(partitions, *FORECAST_KEY)
    return valid_df.groupBy(*FORECAST_KEY).agg(
        min_by(PROBABILITY, "forecast_id").alias(PROBABILITY),
        F.min("forecast_id").alias("forecast_id"),
    )


def with_outcomes(counted: DataFrame, bars: DataFrame) -> DataFrame:
    """Inner join forecasts to bars, adding the close, the label and the next bar's date."""
    outcomes = bars.withColumns(next_day_label()).select(
        *BAR_KEY, "close", LABEL, "next_date"
    )
    return counted.join(outcomes, list(BAR_KEY)).select(
        *FORECAST_KEY, PROBABILITY, "close", LABEL, "next_date"
    )


def with_consensus(df: DataFrame) -> DataFrame:
    """From ``model_probas_up``, add ``n_models``, ``avg_proba_up`` and ``predicted_direction``."""
    members = col("model_probas_up")
    return df.withColumns(
        {"n_models": array_size(members), "avg_proba_up": mean_probability(members)}
    ).withColumn("predicted_direction", direction(col("avg_proba_up")))


def build_ensemble(counted: DataFrame) -> DataFrame:
    """Collect forecasts per symbol and date, sorted by model, with their mean and its direction."""
    members = sort_array(collect_list(struct("model", PROBABILITY)))
    return with_consensus(
        counted.groupBy(*BAR_KEY).agg(members.alias("model_probas_up"))
    ).select(
        *BAR_KEY, "n_models", "model_probas_up", "avg_proba_up", "predicted_direction"
    )


def compare_members_to_ensemble(labelled_df: DataFrame) -> DataFrame:
    """Compare each model's accuracy and AUC to the ensemble's on bars shared with other models."""
    bar_window = (
        Window.partitionBy(*BAR_KEY)
        .orderBy("model")
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    multi_model_df = labelled_df.withColumns(
        {
            "own": col(PROBABILITY),
            "ensemble": F.round(avg(PROBABILITY).over(bar_window), PUBLISHED_DECIMALS),
            "n_models": count("*").over(bar_window),
        }
    ).where(col("n_models") > 1)
    scored_df = multi_model_df.unpivot(
        ["model", LABEL], ["own", "ensemble"], "source", PROBABILITY
    )
    metric_aggs = [
        F.max(when(col("source") == source, col(metric))).alias(f"{prefix}_{suffix}")
        for source, prefix in (("own", "model"), ("ensemble", "ensemble"))
        for metric, suffix in (("accuracy", "accuracy"), ("roc_auc", "auc"))
    ]
    metrics_df = evaluate(scored_df, ["model", "source"])
    return metrics_df.groupBy("model").agg(F.max("n").alias("n"), *metric_aggs)


def settlement_counts(labelled_df: DataFrame) -> DataFrame:
    """Count pending (no next close), settled and correct forecasts per symbol, model and month."""
    is_settled = col("next_date").isNotNull()
    is_correct = predicted_class(col(PROBABILITY)) == col(LABEL)
    return labelled_df.groupBy(
        "symbol", "model", trunc("date", "month").alias("month_start")
    ).agg(
        count_if(~is_settled).alias("n_pending"),
        count_if(is_settled).alias("n_settled"),
        count_if(is_settled & is_correct).alias("n_correct"),
    )


def monthly_accuracy(counts: DataFrame) -> DataFrame:
    """Sum ``settlement_counts`` across symbols and compute the accuracy of settled forecasts."""
    totals = [
        F.sum(name).alias(name) for name in ("n_pending", "n_settled", "n_correct")
    ]
    return (
        counts.groupBy("model", "month_start")
        .agg(*totals)
        .withColumn("accuracy", try_divide("n_correct", "n_settled"))
    )
