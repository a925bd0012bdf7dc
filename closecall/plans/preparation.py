"""Data preparation jobs that report on train/test splits, folds, scaling and class weights."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct

from closecall.columns import (
    ALL_SOURCES,
    BAR_KEY,
    LABEL,
    MacroSources,
    get_available_features,
)
from closecall.models import baselines
from closecall.models.holdout import Holdout
from closecall.models.scaling import standardize_columns
from closecall.operators import splits
from closecall.plans.inputs import read_labelled_days, read_model_rows
from closecall.storage.scratch import materialize


def time_split_report(
    spark: SparkSession, data_dir: str, *, test_size: float = splits.TEST_SIZE
) -> DataFrame:
    """Report each symbol's train and test date range and class balance under two split schemes.

    The ``fraction`` scheme tests on the most recent dates, and ``date`` tests on 2018 and later.
    """
    labelled_df = _materialize_labelled_days(spark, data_dir)
    split_dates = {
        "fraction": splits.find_split_date(labelled_df, test_size),
        "date": splits.TEST_START,
    }
    split_structs = [
        struct(lit(scheme).alias("scheme"), splits.split_name(split_date))
        for scheme, split_date in split_dates.items()
    ]
    split_df = labelled_df.select("*", inline(array(*split_structs)))
    return splits.label_profile(split_df, ["scheme", "symbol", "split"])


def walk_forward_folds(
    spark: SparkSession, data_dir: str, *, n_folds: int = splits.N_FOLDS
) -> DataFrame:
    """Split the dataset into expanding-window folds with a one-day gap, and report their bounds."""
    labelled_df = _materialize_labelled_days(spark, data_dir)
    return splits.fold_report(labelled_df, splits.expanding_folds(labelled_df, n_folds))


def class_balance_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the class distribution and the balanced class weights."""
    labelled_df = _materialize_labelled_days(spark, data_dir)
    return splits.class_balance(labelled_df, splits.find_split_date(labelled_df))


def sample_test_row(
    spark: SparkSession, data_dir: str, *, seed: int = splits.SAMPLE_SEED
) -> DataFrame:
    """Reproducibly sample one test row per symbol for spot checks."""
    holdout = Holdout.by_fraction(
        _materialize_labelled_days(spark, data_dir), features=()
    )
    sampled_df = splits.sample_per_symbol(holdout.test, seed)
    return sampled_df.select(
        "symbol", col("n_rows").alias("n_test"), "date", "close", LABEL
    )


def standardize_features(
    spark: SparkSession, data_dir: str, *, sources: MacroSources = ALL_SOURCES
) -> DataFrame:
    """Build the feature matrix, standardized using training set statistics only."""
    df = read_model_rows(spark, data_dir, sources)
    holdout = Holdout.by_fraction(df, features=get_available_features(df))
    scales = holdout.statistics.scales
    scaled_df = holdout.labelled.withColumns(standardize_columns(scales)).where(
        lit(bool(scales))
    )
    return scaled_df.select(*BAR_KEY, "split", LABEL, *holdout.features)


def dummy_baselines(
    spark: SparkSession, data_dir: str, *, seed: int = baselines.SEED
) -> DataFrame:
    """Predict from 2018 on with majority-class and stratified baselines fitted on earlier years."""
    holdout = Holdout(
        _materialize_labelled_days(spark, data_dir), splits.TEST_START, features=()
    )
    has_training_rows = holdout.train_counts.n_rows > 0
    up_rate = holdout.train_counts.up_rate if has_training_rows else 0.0
    return holdout.test.where(lit(has_training_rows)).select(
        *BAR_KEY,
        LABEL,
        lit(up_rate).alias("up_rate"),
        baselines.most_frequent(up_rate).alias("majority_pred"),
        baselines.predict_stratified(up_rate, seed).alias("random_pred"),
    )


def _materialize_labelled_days(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(read_labelled_days(spark, data_dir))
