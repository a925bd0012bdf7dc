"""The modelling dataset: Parquet partitioned by period, stored with its trading calendar."""

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import collect_set

from closecall.columns import BAR_KEY, require_columns
from closecall.frames import create_empty_df
from closecall.operators.observed import Observed
from closecall.operators.periods import (
    PERIOD_COLUMNS,
    filter_matching_periods,
    with_period,
)
from closecall.operators.splits import TEST_SIZE, first_test_day, collect_trading_days
from closecall.storage.calendars import CALENDAR_FILE, read_calendar, write_calendar
from closecall.storage.changes import ChangeLog
from closecall.storage.files import Folder
from closecall.storage.outputs import Outputs
from closecall.storage.partitions import (
    cluster_for_write,
    read_partitioned,
    write_partitioned,
)

_TABLE_NAME = "dataset"


def write_dataset(outputs: Outputs, df: DataFrame, grain: str) -> DataFrame:
    """Write the dataset partitioned by year, month or day, and read it back.

    The calendar is collected during the write and committed together with the data. Any
    previous table is kept as ``_superseded-*``.

    Yearly partitions are few, so each task writes its own file per year to avoid shuffling the
    wide rows. Monthly and daily partitions are clustered first to avoid small files.
    """
    spark = outputs.spark
    period_df = with_period(df, grain)
    sort_columns = ["date", "symbol"]
    if grain == "year":
        sorted_df = period_df.sortWithinPartitions(PERIOD_COLUMNS[grain], *sort_columns)
    else:
        sorted_df = cluster_for_write(period_df, sort_columns)
    observed = Observed(sorted_df, collect_set("date").alias("days"))
    with Folder(spark, outputs.folder).drafting(
        _TABLE_NAME, supersede=True
    ) as staging_path:
        write_partitioned(observed.rows, staging_path)
        days = observed.values()["days"]
        if not days:
            # An empty partitioned write produces no data files, so add one to preserve the schema.
            create_empty_df(spark, df.schema).write.mode("append").parquet(staging_path)
        write_calendar(Folder(spark, staging_path), CALENDAR_FILE, days)
    return read_partitioned(spark, outputs.path(_TABLE_NAME), sorted_df.schema).select(
        df.columns
    )


class StoredDataset:
    """Reader for a folder's ``dataset``, whether built in full, incrementally or externally."""

    def __init__(self, spark: SparkSession, folder: str):
        self._outputs = Outputs(spark, folder)
        self._table = Folder(spark, self._outputs.path(_TABLE_NAME))

    @classmethod
    def find(cls, spark: SparkSession, folder: str) -> "StoredDataset | None":
        """Open the folder's dataset. Return None if it is missing or the folder has raw prices."""
        outputs = Outputs(spark, folder)
        is_dataset = outputs.has(_TABLE_NAME) and not outputs.has("price_rows.parquet")
        return cls(spark, folder) if is_dataset else None

    @cached_property
    def rows(self) -> DataFrame:
        """All rows, with the period column if partitioned. Raises if a key column is missing."""
        spark = self._outputs.spark
        path = self._table.path
        change_log = ChangeLog.find(spark, path)
        df = change_log.current() if change_log else read_partitioned(spark, path)
        require_columns(df, BAR_KEY)
        return df

    def symbols(self) -> DataFrame:
        """Return the distinct symbols, including those found only in ``bars`` if it exists."""
        source_df = (
            self._outputs.read("bars") if self._outputs.has("bars") else self.rows
        )
        return source_df.select("symbol").distinct()

    def days(self) -> list[dt.date]:
        """Return the sorted distinct dates. Only an externally built table needs a full scan."""
        if change_log := ChangeLog.find(self._outputs.spark, self._table.path):
            return change_log.days()
        if self._table.has(CALENDAR_FILE):
            return read_calendar(self._table, CALENDAR_FILE)
        return collect_trading_days(self.rows)

    def test_start(self, test_size: float = TEST_SIZE) -> dt.date:
        """Return the first date of the test split, the last ``test_size`` of the calendar."""
        return first_test_day(self.days(), test_size)

    def requested(self, requests: DataFrame) -> DataFrame:
        """Return the rows matching a request on symbol and date, reading only their partitions."""
        request_keys = requests.select(*BAR_KEY).distinct()
        return filter_matching_periods(self.rows, requests).join(
            request_keys, list(BAR_KEY), "left_semi"
        )
