"""Evaluate and ensemble forecasts from external models."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, count

from closecall.columns import BAR_KEY, LABEL, PROBABILITY
from closecall.functions.series import rebase_to_first
from closecall.models.holdout import Holdout
from closecall.operators import metrics
from closecall.operators.forecasts import build_ensemble, compare_members_to_ensemble
from closecall.operators.sketches import estimate_auc_with_bounds
from closecall.operators.splits import TEST_START, split_name
from closecall.plans.inputs import (
    read_forecasts,
    read_labelled_days,
    read_labelled_forecasts,
)
from closecall.storage.scratch import materialize


def label_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean the raw forecasts and join each to its bar and next-day direction label.

    A valid forecast has a date and a probability from 0 to 1. Deduplication keeps the first issued.
    """
    return read_labelled_forecasts(spark, data_dir).drop("next_date")


def forecast_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the forecasting models by exact AUC, with accuracy and confusion counts."""
    model_metrics = metrics.evaluate(
        read_labelled_forecasts(spark, data_dir), ["model"]
    )
    return metrics.with_auc_rank(model_metrics, col("model"))


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report precision, recall, F1 and support per model and class, plus macro/weighted means."""
    confusion = metrics.confusion_counts(
        read_labelled_forecasts(spark, data_dir), ["model"]
    )
    return metrics.class_report(confusion, ["model"])


def auc_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's yearly AUC from 2018 to 2025, including years with no data."""
    return metrics.yearly_auc(read_labelled_forecasts(spark, data_dir), ["model"])


def approx_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each model's AUC without sorting scores, with bounds less than 0.003 apart."""
    labelled = read_labelled_forecasts(spark, data_dir)
    return estimate_auc_with_bounds(
        materialize(labelled.select("model", "date", PROBABILITY, LABEL))
    )


def best_model_per_symbol(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the model with the highest AUC from 2018 onwards for each instrument."""
    test_df = read_labelled_forecasts(spark, data_dir).where(col("date") >= TEST_START)
    model_metrics = metrics.evaluate(test_df, ["symbol", "model"]).dropna(
        subset=["roc_auc"]
    )
    return (
        metrics.with_auc_rank(model_metrics, col("model"), within=["symbol"])
        .withColumn(
            "n_models", count("*").over(Window.partitionBy("symbol")).cast("int")
        )
        .where(col("auc_rank") == 1)
        .select("symbol", "model", "roc_auc", "accuracy", "n", "n_models")
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate decision thresholds of 30% to 70% per model, before 2018 and from 2018 onwards."""
    labelled = read_labelled_forecasts(spark, data_dir).select(
        "*", split_name(TEST_START)
    )
    return metrics.threshold_metrics(labelled, ["model", "split"])


def forecast_calibration(
    spark: SparkSession, data_dir: str, *, bands: int = 20
) -> DataFrame:
    """Compute each model's calibration curve over ``bands`` probability bins."""
    return metrics.calibration_curve(
        read_labelled_forecasts(spark, data_dir), ["model"], bands
    )


def ensemble_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average all models' forecasts per instrument and day into one probability and direction."""
    return build_ensemble(read_forecasts(spark, data_dir))


def ensemble_versus_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the ensemble with each member model on the days that both cover."""
    return compare_members_to_ensemble(read_labelled_forecasts(spark, data_dir))


def rebased_price_and_probability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each instrument's test-period price, rebased to 1, with the ensemble probability."""
    holdout = Holdout.by_fraction(
        materialize(read_labelled_days(spark, data_dir)), features=()
    )
    prices = holdout.test.select(
        *BAR_KEY, "close", rebase_to_first("close").alias("price_norm")
    )
    forecasts = read_forecasts(spark, data_dir).where(col("date") >= holdout.test_start)
    return prices.join(
        build_ensemble(forecasts).select(*BAR_KEY, "avg_proba_up"),
        list(BAR_KEY),
        "left",
    )
