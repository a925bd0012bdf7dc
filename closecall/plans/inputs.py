"""Read and clean job inputs from a directory of source tables.

Training jobs also accept the output directory of a dataset job, and read its stored table instead.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from closecall.columns import (
    ALL_SOURCES,
    BAR_KEY,
    LABEL,
    MACRO_SERIES,
    MacroSources,
    require_columns,
)
from closecall.models.holdout import Holdout
from closecall.models.logistic import LogisticModel
from closecall.models.stored import judge_models, usable_models
from closecall.operators.alignment import repartition_by_symbol, with_macro_levels
from closecall.operators.bars import clean_bars, conform_prices
from closecall.operators.dataset import add_features, labelled_days
from closecall.operators.forecasts import deduplicate_forecasts, with_outcomes
from closecall.operators.periods import period_columns
from closecall.operators.splits import TEST_SIZE
from closecall.sources.macro import (
    check_macro_files,
    get_macro_observations,
    parse_macro_contents,
    find_unusable_macro_files,
)
from closecall.sources.tables import read_table, get_table_path
from closecall.storage.datasets import StoredDataset
from closecall.storage.files import Folder
from closecall.storage.outputs import Outputs
from closecall.storage.partitions import estimate_task_count
from closecall.storage.scratch import Materializer, materialize

# Target bytes of source price data per feature computation task.
_TARGET_PARTITION_BYTES = 4 << 20


def read_bars(
    spark: SparkSession, data_dir: str, num_partitions: int | None = None
) -> DataFrame:
    """Read clean bars, deduplicated by symbol and date, using ``num_partitions`` if given."""
    return clean_bars(read_table(spark, data_dir, "price_rows"), num_partitions)


def read_symbols(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all distinct source symbols, including those with no valid rows."""
    if stored_dataset := StoredDataset.find(spark, data_dir):
        return stored_dataset.symbols()
    return (
        conform_prices(read_table(spark, data_dir, "price_rows"))
        .select("symbol")
        .distinct()
    )


def read_macro(
    spark: SparkSession,
    data_dir: str,
    series: Sequence[str] = MACRO_SERIES,
    outputs: Outputs | None = None,
) -> DataFrame:
    """Read clean macro observations, deduplicated by series and date.

    Logs a warning for missing or rejected files, and reports them to ``outputs`` if given.
    """
    series_files = parse_macro_contents(
        read_table(spark, data_dir, "macro_files"), series
    )
    if outputs is None:
        check_macro_files(series_files, series)
    else:
        outputs.report(
            "unusable_macro_files", find_unusable_macro_files(series_files, series)
        )
    return get_macro_observations(series_files)


def read_aligned_bars(
    spark: SparkSession,
    data_dir: str,
    sources: MacroSources = ALL_SOURCES,
    outputs: Outputs | None = None,
) -> DataFrame:
    """Read clean bars and add the levels of the enabled macro sources."""
    return align_macro_sources(read_bars(spark, data_dir), data_dir, sources, outputs)


def align_macro_sources(
    bars: DataFrame,
    data_dir: str,
    sources: MacroSources,
    outputs: Outputs | None = None,
) -> DataFrame:
    """Add the levels of the enabled macro sources in ``data_dir`` to the bars.

    The partition count is estimated explicitly because Spark would size partitions from the narrow
    bar rows, which grow many times larger once features are added.
    """
    spark = bars.sparkSession
    price_bytes = Folder(spark, get_table_path(data_dir, "price_rows")).size()
    num_partitions = estimate_task_count(spark, price_bytes, _TARGET_PARTITION_BYTES)
    if not sources.series:
        return repartition_by_symbol(bars, num_partitions) if num_partitions else bars
    observations = read_macro(spark, data_dir, sources.series, outputs)
    return with_macro_levels(bars, observations, sources.series, num_partitions)


def read_dataset_rows(
    spark: SparkSession,
    data_dir: str,
    sources: MacroSources = ALL_SOURCES,
    outputs: Outputs | None = None,
) -> DataFrame:
    """Read only the dataset columns needed for training and scoring, for single-pass jobs.

    A stored dataset also keeps its period columns, so splits and folds can prune partitions.
    """
    required_columns = (*BAR_KEY, "close", "next_date", LABEL, *sources.features)
    if stored_dataset := StoredDataset.find(spark, data_dir):
        require_columns(stored_dataset.rows, required_columns)
        return stored_dataset.rows.select(
            *required_columns, *period_columns(stored_dataset.rows)
        )
    return add_features(read_aligned_bars(spark, data_dir, sources, outputs)).select(
        *required_columns
    )


def read_model_rows(
    spark: SparkSession,
    data_dir: str,
    sources: MacroSources = ALL_SOURCES,
    outputs: Outputs | None = None,
    store: Materializer = materialize,
) -> DataFrame:
    """Return ``read_dataset_rows``, materialized for reuse unless the dataset is already stored.

    Each file is sorted by date, so a split or fold can skip Parquet pages outside its date range.
    """
    df = read_dataset_rows(spark, data_dir, sources, outputs)
    is_stored = StoredDataset.find(spark, data_dir) is not None
    return df if is_stored else store(df.sortWithinPartitions("date"))


def read_holdout(
    spark: SparkSession,
    data_dir: str,
    sources: MacroSources = ALL_SOURCES,
    test_size: float = TEST_SIZE,
    store: Materializer = materialize,
) -> Holdout:
    """Read the modelling dataset and hold out the last ``test_size`` fraction of its dates."""
    df = read_model_rows(spark, data_dir, sources, store=store)
    if stored_dataset := StoredDataset.find(spark, data_dir):
        return Holdout(df, stored_dataset.test_start(test_size), sources.features)
    return Holdout.by_fraction(df, test_size, sources.features)


def read_labelled_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the modelling dataset's keys, close and label, which do not depend on macro data."""
    return labelled_days(read_bars(spark, data_dir))


def read_forecasts(
    spark: SparkSession, data_dir: str, num_partitions: int | None = None
) -> DataFrame:
    """Read forecasts, deduplicated by model, symbol and date, using ``num_partitions`` if given."""
    return deduplicate_forecasts(
        read_table(spark, data_dir, "forecasts"), num_partitions
    )


def read_labelled_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the deduplicated forecasts that have a matching bar, and add their outcomes."""
    return with_outcomes(read_forecasts(spark, data_dir), read_bars(spark, data_dir))


def read_stored_models(
    spark: SparkSession, data_dir: str, outputs: Outputs
) -> dict[str, LogisticModel]:
    """Load the valid user-supplied models and report invalid ones in ``unusable_models``."""
    validated_models = judge_models(read_table(spark, data_dir, "stored_models"))
    invalid_models = validated_models.where(col("status") != "ok")
    outputs.report("unusable_models", invalid_models.select("model", "status"))
    return usable_models(validated_models)
