"""Parquet tables that streams and incremental jobs append to, writing each load exactly once.

Each load is stored in the subfolder ``load=<number>``. It is written to a staging path and renamed
once complete, so the rename is the commit: an interrupted job leaves no partial load, and a
retried load is skipped. Files are never rewritten. Updates are stored as newer rows and deletes as
tombstones, and both are merged on read. A table supports only one writer at a time.
"""

import datetime as dt
import json
import posixpath
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bool_or, col, lit, max_by
from pyspark.sql.types import StructType

from closecall.frames import create_empty_df, create_local_df
from closecall.operators.periods import (
    PERIOD_COLUMNS,
    filter_matching_periods,
    with_period,
)
from closecall.storage.calendars import CALENDAR_FILE, read_calendar, write_calendar
from closecall.storage.files import Folder
from closecall.storage.partitions import (
    cluster_for_write,
    read_partitioned,
    write_partitioned,
)
from closecall.storage.scratch import cached, scratch_tables

_DEFINITION_FILE = "_definition.json"
_WRITER = "_writer"
_PARTITION_GRAIN = "month"


class LoadBatch(NamedTuple):
    """Identifier of one batch of rows. Load numbers increase monotonically for each ``writer``."""

    writer: str
    number: int


class AppendLog:
    """An append-only table. Its folder can be read by any Parquet reader."""

    def __init__(self, spark: SparkSession, path: str, schema: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._schema = StructType.fromDDL(f"{schema}, load bigint")

    def numbers(self) -> list[int]:
        """Return the committed load numbers in ascending order."""
        return _list_partition_values(self._folder, "load")

    def writer(self) -> str | None:
        """Return the ID of the writer that owns the table, if any."""
        return self._folder.read_text(_WRITER) if self._folder.has(_WRITER) else None

    def has(self, load: LoadBatch) -> bool:
        """Return whether the load is committed. Raises if another writer owns the table."""
        if self.writer() not in (None, load.writer):
            raise RuntimeError(
                f"{self._folder.path} belongs to another checkpoint or job"
            )
        return self._folder.has(f"load={load.number}")

    def append(self, load: LoadBatch, df: DataFrame) -> None:
        """Append the rows, unless this load is already committed."""
        if self.has(load):
            return
        if self.writer() is None:
            self._folder.create_text(_WRITER, load.writer)
        with self._folder.drafting(f"load={load.number}") as staging_path:
            write_partitioned(df, staging_path)

    def scan(self) -> DataFrame:
        """Return a snapshot of all rows with their ``load`` column, unaffected by later loads."""
        if not self._folder.count("load=*"):
            return create_empty_df(self._spark, self._schema)
        return read_partitioned(self._spark, self._folder.path, self._schema)

    def rows_of(self, load: LoadBatch) -> DataFrame:
        """Return the rows written by the given load."""
        path = posixpath.join(self._folder.path, f"load={load.number}")
        return read_partitioned(self._spark, path, self._schema[:-1])

    def size_of(self, load: LoadBatch) -> int:
        """Return the size of the given load in bytes."""
        return Folder(
            self._spark, posixpath.join(self._folder.path, f"load={load.number}")
        ).size()

    def read(self) -> DataFrame:
        """Return the rows of all committed loads."""
        return self.scan().drop("load")


class ChangeLog:
    """A merge-on-read table with one row per ``key``. Each load stores only its changed rows.

    If the key includes ``date``, each load is partitioned by month. Loads are stored under
    ``generation=<number>``. Only the highest generation is active; ``compact`` creates the next.
    """

    def __init__(self, spark: SparkSession, path: str, schema: str, key: Sequence[str]):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._key = list(key)
        definition = {"schema": schema, "key": self._key}
        if not self._folder.count("[!.]*"):
            self._folder.create_text(_DEFINITION_FILE, json.dumps(definition))
        if _read_definition(self._folder) != definition:
            raise ValueError(
                f"{path} holds a table of another kind or with other columns"
            )
        self._columns = StructType.fromDDL(schema).names
        self._periods = [PERIOD_COLUMNS[_PARTITION_GRAIN]] if "date" in key else []
        metadata_fields = [
            "deleted boolean",
            *(f"{name} bigint" for name in self._periods),
        ]
        self._stored_schema = ", ".join([schema, *metadata_fields])

    @classmethod
    def find(cls, spark: SparkSession, path: str) -> "ChangeLog | None":
        """Open the change log at ``path``, or return None if there is none."""
        definition = _read_definition(Folder(spark, path))
        return definition and cls(spark, path, **definition)

    def has(self, load: LoadBatch) -> bool:
        """Return whether the load is committed. Only valid for the writer's latest load."""
        return self._log().has(load)

    def count_loads(self) -> int:
        """Return the number of loads that must be merged on read."""
        return len(self._log().numbers())

    def current(self) -> DataFrame:
        """Return the current rows, including the period column if the table is partitioned.

        The first load holds most rows, so it is only anti-joined against the keys changed since.
        """
        log = self._log()
        load_numbers, changes = log.numbers(), log.scan()
        base_load = min(load_numbers, default=0)
        base_df = changes.where((col("load") == base_load) & ~col("deleted"))
        base_df = base_df.select(*self._columns, *self._periods)
        if len(load_numbers) < 2:
            return base_df
        delta_df = changes.where(col("load") > base_load)
        changed_keys = delta_df.toDF(*(f"later_{name}" for name in delta_df.columns))
        join_conditions = [
            col(name).eqNullSafe(col(f"later_{name}")) for name in self._key
        ]
        join_conditions += [col(name) == col(f"later_{name}") for name in self._periods]
        return base_df.join(changed_keys, join_conditions, "left_anti").unionByName(
            self._resolved(delta_df)
        )

    def read(self) -> DataFrame:
        """Return a snapshot of the current rows, unaffected by later loads."""
        return self.current().drop(*self._periods)

    def matching(self, keys: DataFrame, num_partitions: int | None = None) -> DataFrame:
        """Return the current rows that match ``keys``, which has some or all of the key columns.

        If ``keys`` includes ``date``, only the matching months are read. Spark sizes tasks from
        the compressed data, so set ``num_partitions`` when looking up a very large set of keys.
        """
        changes = self._log().scan()
        if "date" in keys.columns:
            changes = filter_matching_periods(changes, keys)
        if num_partitions:
            changes = changes.repartition(num_partitions, *keys.columns)
            keys = keys.repartition(num_partitions, *keys.columns)
        return self._resolved(changes.join(keys, keys.columns, "left_semi")).drop(
            *self._periods
        )

    def days(self) -> list[dt.date]:
        """Return the sorted distinct dates of the current rows. The key must include ``date``.

        Reads only the loads since the last ``note_days``, plus the months they deleted rows from.
        """
        log, calendars = self._log(), self._calendars()
        load_numbers, days = log.numbers(), set()
        # A calendar older than the compacted load would miss the deletes applied by compaction.
        calendar_load = max(
            set(load_numbers) & set(_list_partition_values(calendars, "load")),
            default=None,
        )
        if calendar_load is not None:
            days = set(read_calendar(calendars, f"load={calendar_load}"))
        if calendar_load == max(load_numbers, default=None):
            return sorted(days)
        new_changes = (
            log.scan()
            if calendar_load is None
            else log.scan().where(col("load") > calendar_load)
        )
        has_deletes_by_day = dict(
            new_changes.groupBy("date").agg(bool_or("deleted")).collect()
        )
        days |= has_deletes_by_day.keys()
        if days_with_deletes := {
            day for day, has_deletes in has_deletes_by_day.items() if has_deletes
        }:
            remaining_df = self.matching(
                create_local_df(self._spark, zip(days_with_deletes), "date date")
            )
            days -= days_with_deletes - {
                row.date for row in remaining_df.select("date").distinct().collect()
            }
        return sorted(days)

    def note_days(self) -> None:
        """Save ``days`` as of the latest load, so readers can get them without a Spark job."""
        calendars = self._calendars()
        latest_load = max(self._log().numbers(), default=None)
        if latest_load is not None and not calendars.has(f"load={latest_load}"):
            write_calendar(calendars, f"load={latest_load}", self.days())

    def rows_of(self, load: LoadBatch) -> DataFrame:
        """Return the rows upserted by the latest load. After ``compact``, this is every row."""
        return self._log().rows_of(load).where(~col("deleted")).select(*self._columns)

    def size_of(self, load: LoadBatch) -> int:
        """Return the stored size in bytes of the load that ``rows_of`` reads."""
        return self._log().size_of(load)

    def write(
        self, load: LoadBatch, df: DataFrame, deleted: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` and delete the keys in ``deleted``. Keys must be unique across both."""
        changes = df.select(*self._columns, lit(False).alias("deleted"))
        if deleted is not None:
            tombstones = deleted.select(*self._key, lit(True).alias("deleted"))
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._log().append(load, self._laid_out(changes))

    def replace(self, load: LoadBatch, keys: DataFrame, df: DataFrame) -> None:
        """Upsert ``df`` and delete the rows that match ``keys`` but are missing from ``df``."""
        with cached(df):
            self.write(load, df, self.matching(keys).join(df, self._key, "left_anti"))

    def merge(
        self,
        load: LoadBatch,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
    ) -> None:
        """Upsert ``merge_fn(df, existing)``, where ``existing`` is the stored rows for those keys.

        ``df`` must have one row per key. If the table has no loads, it is written unchanged.
        """
        if not self.count_loads():
            self.write(load, df)
        elif not self.has(load):
            with scratch_tables(self._spark) as materialize_temp:
                incoming_df = materialize_temp(df)
                self.write(
                    load,
                    merge_fn(
                        incoming_df, self.matching(incoming_df.select(*self._key))
                    ),
                )

    def keep_first(self, load: LoadBatch, df: DataFrame, order_column: str) -> None:
        """Upsert only the rows with a new key or a lower ``order_column`` than the stored row."""

        def select_upserts(incoming_df: DataFrame, existing_df: DataFrame) -> DataFrame:
            existing_order_df = existing_df.select(
                *self._key, col(order_column).alias("rival")
            )
            should_upsert = col("rival").isNull() | (col(order_column) < col("rival"))
            return incoming_df.join(existing_order_df, self._key, "left").where(
                should_upsert
            )

        self.merge(load, df, select_upserts)

    def compact(self) -> None:
        """Rewrite the current rows as one load in a new generation. No other job may be writing.

        Earlier generations are kept for active readers and can be deleted once those finish.
        """
        log = self._log()
        if len(load_numbers := log.numbers()) < 2:
            return
        snapshot_df = self._laid_out(self.read().withColumn("deleted", lit(False)))
        with self._folder.drafting(
            f"generation={self._generation() + 1}"
        ) as staging_path:
            compacted_log = AppendLog(self._spark, staging_path, self._stored_schema)
            compacted_log.append(LoadBatch(log.writer(), load_numbers[-1]), snapshot_df)

    def superseded_paths(self) -> list[str]:
        """Return the paths of the generations that are no longer active."""
        return [
            self._path_of(generation)
            for generation in _list_partition_values(self._folder, "generation")[:-1]
        ]

    def _resolved(self, changes: DataFrame) -> DataFrame:
        """Return the latest change for each key, dropping the key if that is a tombstone."""
        value_columns = [
            name for name in (*self._columns, "deleted") if name not in self._key
        ]
        latest_df = changes.groupBy(*self._key, *self._periods).agg(
            *(max_by(name, "load").alias(name) for name in value_columns)
        )
        return latest_df.where(~col("deleted")).select(*self._columns, *self._periods)

    def _laid_out(self, changes: DataFrame) -> DataFrame:
        return cluster_for_write(
            with_period(changes, _PARTITION_GRAIN) if self._periods else changes,
            self._key,
        )

    def _calendars(self) -> Folder:
        return Folder(self._spark, posixpath.join(self._folder.path, CALENDAR_FILE))

    def _generation(self) -> int:
        return max(_list_partition_values(self._folder, "generation"), default=0)

    def _path_of(self, generation: int) -> str:
        return posixpath.join(self._folder.path, f"generation={generation}")

    def _log(self) -> AppendLog:
        return AppendLog(
            self._spark, self._path_of(self._generation()), self._stored_schema
        )


def _read_definition(folder: Folder) -> dict | None:
    return (
        json.loads(folder.read_text(_DEFINITION_FILE))
        if folder.has(_DEFINITION_FILE)
        else None
    )


def _list_partition_values(folder: Folder, column: str) -> list[int]:
    return sorted(
        int(name.removeprefix(f"{column}=")) for name in folder.names(f"{column}=*")
    )
