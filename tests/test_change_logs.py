"""Tests for the read semantics and per-load I/O of append logs and change logs."""

import datetime as dt
import random
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit

from closecall.frames import create_local_df
from closecall.storage.changes import AppendLog, ChangeLog, LoadBatch
from closecall.storage.outputs import Outputs
from tests.stored import count_rows_on_disk, corrupt_files

SCHEMA = "symbol string, date date, n bigint"
KEY_SCHEMA = "symbol string, date date"
OLD = dt.date(2020, 4, 30)
NEW = dt.date(2020, 5, 1)


def load(batch_id: int) -> LoadBatch:
    return LoadBatch("job", batch_id)


@pytest.fixture
def folder(tmp_path) -> Path:
    return tmp_path / "table"


@pytest.fixture
def opened(spark, folder):
    """Return a factory that reopens the table to simulate a job restart."""
    return lambda: ChangeLog(spark, str(folder), SCHEMA, ["symbol", "date"])


@pytest.fixture
def frame(spark):
    return lambda rows, schema=SCHEMA: create_local_df(spark, rows, schema)


def test_append_is_idempotent_per_batch(spark, folder, frame):
    table = AppendLog(spark, str(folder), SCHEMA)
    assert table.read().collect() == []
    for batch_id in (0, 1, 0):
        table.append(load(batch_id), frame([("a", OLD, batch_id)]))
    assert sorted(table.read().collect()) == [("a", OLD, 0), ("a", OLD, 1)]
    assert spark.read.parquet(str(folder)).count() == 2


def test_single_row_change_writes_one_row_and_reads_one_partition(
    folder, opened, frame
):
    rows = [(f"s{i}", date, 5) for i in range(500) for date in (OLD, NEW)]
    opened().keep_first(load(0), frame(rows), "n")
    snapshot_df = opened().read()
    for _ in range(2):
        opened().keep_first(
            load(1), frame([("s1", NEW, 4), ("s2", NEW, 5), ("s3", NEW, 6)]), "n"
        )
    assert count_rows_on_disk(folder) == len(rows) + 1
    assert set(opened().read().collect()) == {*rows, ("s1", NEW, 4)} - {("s1", NEW, 5)}
    assert set(snapshot_df.collect()) == set(rows)

    corrupt_files(folder, "date_month=202004")
    assert opened().matching(frame([("s1", NEW)], KEY_SCHEMA)).collect() == [
        ("s1", NEW, 4)
    ]


def test_delete_that_empties_partition_persists_after_restart(opened, frame):
    opened().write(load(0), frame([("a", OLD, 1), ("a", NEW, 1), ("b", OLD, 1)]))
    opened().replace(
        load(1), frame([("a",)], "symbol string"), frame([("a", OLD, None)])
    )
    opened().write(load(2), frame([]))
    assert sorted(opened().read().collect()) == [("a", OLD, None), ("b", OLD, 1)]
    assert opened().matching(frame([("a", NEW)], KEY_SCHEMA)).collect() == []


def test_calendar_drops_fully_deleted_dates_and_avoids_table_scan(
    folder, opened, frame
):
    opened().note_days()
    assert opened().days() == []
    opened().write(load(0), frame([("a", OLD, 1), ("a", NEW, 1), ("b", NEW, 1)]))
    opened().note_days()
    assert opened().days() == [OLD, NEW]
    opened().write(
        load(1), frame([]), deleted=frame([("a", OLD), ("a", NEW)], KEY_SCHEMA)
    )
    assert opened().days() == [NEW]
    opened().compact()
    opened().note_days()
    corrupt_files(folder)
    assert opened().days() == [NEW]


def test_failed_write_leaves_table_unchanged(spark, opened, frame):
    opened().write(load(0), frame([("a", OLD, 1)]))
    failing_df = spark.range(0, 8, 1, 1).select(
        F.hex("id").alias("symbol"), lit(OLD).alias("date"), expr("1 div (id - 7) AS n")
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        opened().write(load(1), failing_df)
    assert opened().read().collect() == [("a", OLD, 1)] and not opened().has(load(1))


def test_rejects_batches_from_another_writer(opened, frame):
    opened().write(load(0), frame([]))
    with pytest.raises(RuntimeError, match="another checkpoint or job"):
        opened().write(LoadBatch("other", 0), frame([]))


def test_rejects_existing_table_with_different_schema(spark, tmp_path):
    outputs = Outputs(spark, str(tmp_path))
    outputs.change_log("changed", "id bigint", ["id"])
    outputs.write("plain", spark.range(1))
    for name in ("changed", "plain"):
        with pytest.raises(ValueError, match="other columns"):
            outputs.change_log(name, SCHEMA, ["symbol"])
