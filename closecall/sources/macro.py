"""Read and validate the five macro series shared by all symbols."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit, map_from_arrays, min_by, when

from closecall.columns import MACRO_SERIES
from closecall.frames import create_local_df
from closecall.sources.observations import (
    SeriesFiles,
    parse_series_contents,
    read_series_folder,
)

log = logging.getLogger(__name__)

# Source file name for each series.
MACRO_FILES = {
    "vix": "vix.csv",
    "dgs2": "DGS2.csv",
    "dgs10": "DGS10.csv",
    "dtwexbgs": "DTWEXBGS.csv",
    "sp500": "SP500.csv",
}
# The series that each macro feature depends on.
FEATURE_SERIES = {
    "vix_lag1": ("vix",),
    "dgs2_lag1": ("dgs2",),
    "dgs10_lag1": ("dgs10",),
    "term_spread_lag1": ("dgs2", "dgs10"),
    "dtwexbgs_ret_lag1": ("dtwexbgs",),
    "sp500_ret_lag1": ("sp500",),
}


def read_macro_folder(
    spark: SparkSession,
    folder: str,
    series: Sequence[str] = MACRO_SERIES,
    date_format: str | None = None,
) -> SeriesFiles:
    """Read the files for the given series from a directory, without opening any other file."""
    return read_series_folder(spark, folder, _get_file_names(series), date_format)


def parse_macro_contents(
    files: DataFrame, series: Sequence[str] = MACRO_SERIES
) -> SeriesFiles:
    """Parse the files for the given series from a DataFrame of ``file_name, content``."""
    return parse_series_contents(
        files.where(col("file_name").isin(_get_file_names(series)))
    )


def get_macro_observations(series_files: SeriesFiles) -> DataFrame:
    """Return deduplicated ``series, date, value`` rows, keeping the first per series and date."""
    return series_files.records.groupBy(_series_name_column(), "date").agg(
        min_by("value", "position").alias("value")
    )


def check_macro_files(
    series_files: SeriesFiles,
    series: Sequence[str] = MACRO_SERIES,
    *,
    read_records: bool = False
) -> dict[str, str]:
    """Return the file status of each series, logging a warning for any that is not ``ok``.

    Failure statuses are ``absent``, ``no_date_column`` and ``no_value_column``. With
    ``read_records``, a file with no valid records is marked ``no_observations``.
    """
    files = series_files.files
    if read_records:
        files_with_counts = files.join(
            series_files.records.groupBy("file_name").count(), "file_name", "left"
        )
        is_empty = (col("status") == "ok") & col("count").isNull()
        status = when(is_empty, "no_observations").otherwise(col("status"))
        files = files_with_counts.select("file_name", status)
    status_by_file = dict(files.collect())
    statuses = {
        name: status_by_file.get(MACRO_FILES[name], "absent") for name in series
    }
    for name, status in statuses.items():
        if status != "ok":
            affected_features = [
                feature
                for feature, dependencies in FEATURE_SERIES.items()
                if name in dependencies
            ]
            log.warning(
                "%s: %s, so %s will be 0",
                MACRO_FILES[name],
                status,
                ", ".join(affected_features),
            )
    return statuses


def find_unusable_macro_files(
    series_files: SeriesFiles, series: Sequence[str] = MACRO_SERIES
) -> DataFrame:
    """Return ``series, file_name, status`` for each expected file that is missing or rejected."""
    statuses = check_macro_files(series_files, series).items()
    rows = [
        (name, MACRO_FILES[name], status) for name, status in statuses if status != "ok"
    ]
    schema = "series string, file_name string, status string"
    return create_local_df(series_files.files.sparkSession, rows, schema)


def _get_file_names(series: Sequence[str]) -> list[str]:
    return [MACRO_FILES[name] for name in series]


def _series_name_column() -> Column:
    series_by_file = map_from_arrays(
        lit(list(MACRO_FILES.values())), lit(list(MACRO_FILES))
    )
    return series_by_file[col("file_name")].alias("series")
