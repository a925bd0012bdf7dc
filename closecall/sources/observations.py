"""Read CSV time series. Each file has its own header identifying its date and value columns."""

from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    btrim,
    coalesce,
    col,
    get,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    regexp_extract,
    replace,
    size,
    split,
    struct,
    transform,
    when,
)

from closecall.functions.parsing import (
    csv_fields,
    parse_date,
    parse_number,
    with_pushdown_barrier,
    array_index_of,
    unquote,
)
from closecall.operators.joins import lookup_join
from closecall.sources.listing import file_name, listed_files, scan_folder
from closecall.storage.scratch import materialize

# Accepted names of the date column, in order of preference.
DATE_HEADERS = ("observation_date", "DATE", "date")

_BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"
_NON_BLANK_CHAR_PATTERN = f"[^\\s{_BYTE_ORDER_MARK}]"
_FIRST_NON_BLANK_LINE_PATTERN = f"(?md)^.*?{_NON_BLANK_CHAR_PATTERN}.*"


class SeriesFiles(NamedTuple):
    """Parsed records and validation statuses for a set of CSV files.

    ``records`` has ``file_name, position, date, value`` for each valid record; ``position`` sorts
    a file's records in their original order. ``files`` has ``file_name, status`` for each file.
    """

    records: DataFrame
    files: DataFrame


def parse_series_contents(files: DataFrame) -> SeriesFiles:
    """Parse CSV files from a DataFrame with one ``file_name, content`` row per file."""
    header = regexp_extract("content", _FIRST_NON_BLANK_LINE_PATTERN, 0)
    layouts = _parse_headers(files.withColumn("header", header))
    lines = layouts.where(col("status") == "ok").select(
        "file_name",
        "date_at",
        "value_at",
        posexplode(split("content", "\n")).alias("position", "line"),
    )
    return SeriesFiles(
        _parse_valid_records(lines), layouts.select("file_name", "status")
    )


def read_series_folder(
    spark: SparkSession,
    folder: str,
    file_names: Iterable[str] | None = None,
    date_format: str | None = None,
) -> SeriesFiles:
    """Read a directory's CSV files, or only ``file_names``. Large files are split across tasks."""
    glob_pattern = "*" if file_names is None else "{" + ",".join(file_names) + "}"
    scan = scan_folder(spark, folder, "text", lineSep="\n", pathGlobFilter=glob_pattern)
    # Each block is read sequentially by one task, so generated IDs follow line order within it.
    position = struct(
        col("_metadata.file_block_start").alias("block"),
        monotonically_increasing_id().alias("line"),
    )
    lines = scan.select(
        col("_metadata.file_name").alias("uri"),
        position.alias("position"),
        col("value").alias("line"),
    ).where(col("line").rlike(_NON_BLANK_CHAR_PATTERN))

    headers = (
        lines.groupBy("uri")
        .agg(min_by("line", "position").alias("header"))
        .withColumn("file_name", file_name(col("uri")))
    )
    files = listed_files(scan, folder)
    layouts = materialize(_parse_headers(files.join(headers, "file_name", "left")))
    valid_layouts = layouts.where(col("status") == "ok")
    lines_with_layout = lookup_join(
        lines, valid_layouts, ["uri"], spread_by=col("position.block")
    )
    return SeriesFiles(
        _parse_valid_records(lines_with_layout, date_format),
        layouts.select("file_name", "status"),
    )


def _fields(line: Column) -> Column:
    return csv_fields(btrim(line, lit("\r")))


def _parse_headers(files: DataFrame) -> DataFrame:
    """Replace each file's ``header`` with its date and value column indices and a status."""
    header = replace(col("header"), lit(_BYTE_ORDER_MARK))
    column_names = col("header")
    date_index = col("date_at")
    status = (
        when(date_index.isNull(), "no_date_column")
        .when(size(column_names) < 2, "no_value_column")
        .otherwise("ok")
    )
    return (
        files.withColumn("header", transform(_fields(header), unquote))
        .withColumn(
            "date_at",
            coalesce(*(array_index_of(column_names, name) for name in DATE_HEADERS)),
        )
        .withColumns(
            {"value_at": when(date_index == 0, 1).otherwise(0), "status": status}
        )
        .drop("header")
    )


def _parse_valid_records(lines: DataFrame, date_format: str | None = None) -> DataFrame:
    """Parse lines into records, dropping those without a valid date and value.

    Header and blank lines have no valid date, so they need no separate filter.
    """
    raw_columns = {
        name: unquote(get("fields", f"{name}_at")) for name in ("date", "value")
    }
    parsed_columns = with_pushdown_barrier(
        date=parse_date(col("date"), date_format), value=parse_number(col("value"))
    )
    return (
        lines.withColumn("fields", _fields(col("line")))
        .withColumns(raw_columns)
        .select("file_name", "position", parsed_columns)
        .dropna(subset=["date", "value"])
    )
