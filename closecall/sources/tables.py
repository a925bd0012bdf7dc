"""Source Parquet tables. Each is a ``<name>.parquet`` file or directory in the data directory."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

SCHEMAS = {
    "price_rows": (
        "row_id bigint, symbol string, date date, open double, high double, low double,"
        " close double, received_at timestamp_ntz"
    ),
    "packed_lines": "symbol string, line_no bigint, line string",
    "macro_files": "file_name string, content string",
    "forecasts": (
        "forecast_id bigint, model string, symbol string, date date, proba_up double,"
        " received_at timestamp_ntz"
    ),
    "prediction_requests": (
        "request_id bigint, symbol string, date date, date_scope string, requested_at timestamp_ntz"
    ),
    "scenarios": (
        "scenario_id bigint, model string, position_mode string, threshold double,"
        " position_size double, fee_per_trade double, capital_init double, start_date date,"
        " end_date date"
    ),
    "stored_models": (
        "model string, intercept double,"
        " terms array<struct<feature: string, center: double, spread: double, weight: double>>"
    ),
}
FILES_SCHEMA = "path string, length bigint, modified_at timestamp"


def get_table_path(data_dir: str, name: str) -> str:
    """Return the path of a source table."""
    return posixpath.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a source table with its inferred schema, so a missing column is an error, not nulls."""
    return spark.read.parquet(get_table_path(data_dir, name))


def list_table_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """List a source table's files as ``FILES_SCHEMA`` rows, without opening them."""
    path = get_table_path(data_dir, name)
    files = spark.read.load(path, format="binaryFile", recursiveFileLookup=True)
    return files.select("path", "length", files.modificationTime.alias("modified_at"))
