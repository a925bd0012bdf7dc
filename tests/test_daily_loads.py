"""Tests for the correctness and I/O cost of incremental loads into existing tables."""

import datetime as dt
import math
import os
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from closecall.storage.outputs import Outputs
from closecall.streaming import forecasts, forecasts_sql, requests
from tests.brute_force import ema
from tests.builders import (
    day,
    append_source_file,
    make_source_table,
    evening_timestamp,
    make_price_history,
    random_walk,
)
from tests.compare import assert_same_rows, run_query
from tests.stored import count_rows_on_disk, corrupt_files

MACD_MODEL = (
    "macd",
    0.0,
    [{"feature": "macd_hist", "center": 0.0, "spread": 5e3, "weight": 1.0}],
)
MACRO_FILE_ROWS = [
    ("vix.csv", f"date,v\n{day(3)},17"),
    (
        "SP500.csv",
        "date,v\n" + "\n".join(f"{day(n)},{100 + n}" for n in range(0, 800, 2)),
    ),
]


@pytest.fixture
def data(tmp_path) -> Path:
    append_source_file(
        tmp_path / "data",
        "macro_files",
        make_source_table("macro_files", MACRO_FILE_ROWS),
    )
    append_source_file(
        tmp_path / "data",
        "stored_models",
        make_source_table("stored_models", [MACD_MODEL]),
    )
    return tmp_path / "data"


@pytest.fixture
def outputs(spark, tmp_path) -> Outputs:
    return Outputs(spark, str(tmp_path / "out"))


@pytest.fixture
def after(spark, data, outputs):
    """Return a helper that appends source rows and runs a job against the shared output folder."""

    def append_and_run(job, rows, table="price_rows"):
        append_source_file(data, table, make_source_table(table, rows))
        return job(spark, str(data), outputs.folder)

    return append_and_run


def corrupt_first_month(outputs: Outputs, table: str) -> None:
    """Corrupt the first monthly partition so that any job reading it fails."""
    corrupt_files(outputs.path(table), "date_month=201706")


def get_written_partitions(df, previous_files: set[str]) -> set[str]:
    return {Path(file).parent.name for file in set(df.inputFiles()) - previous_files}


def make_forecast_rows(day_offsets) -> list[tuple]:
    return [
        (n, "m", "a", day(n), n * 7 % 11 / 10, evening_timestamp(day(n)))
        for n in day_offsets
    ]


def test_retried_requests_are_deduplicated_after_restart_without_reading_answers(
    data, outputs, after
):
    def submit_requests(*request_ids) -> None:
        rows = [
            (request_id, "a", day(25), "all", evening_timestamp(day(request_id)))
            for request_id in request_ids
        ]
        after(requests.stream_prediction_requests, rows, "prediction_requests")

    append_source_file(
        data,
        "price_rows",
        make_source_table("price_rows", make_price_history("a", random_walk(30), 0)),
    )
    submit_requests(1, 2, 2, 9000)
    assert count_rows_on_disk(outputs.path("answers")) == 3
    corrupt_files(outputs.path("answers"))
    submit_requests(1, 9000, 3)
    new_answers = pq.read_table(
        outputs.path("answers/load=1"), columns=["request_id", "status"]
    )
    assert new_answers.to_pylist() == [{"request_id": 3, "status": "ok"}]


def test_equity_resumes_from_last_scored_bar_unless_close_is_revised(
    data, outputs, after
):
    def load_and_check_leaderboard(day_offsets) -> None:
        leaderboard_df = after(
            forecasts.stream_strategy_equity,
            make_forecast_rows(day_offsets),
            "forecasts",
        )
        assert_same_rows(
            leaderboard_df, run_query(str(data), forecasts_sql.LEADERBOARD_SQL)
        )

    append_source_file(
        data,
        "price_rows",
        make_source_table("price_rows", make_price_history("a", random_walk(100), 100)),
    )
    load_and_check_leaderboard(range(70))
    append_source_file(
        data,
        "price_rows",
        make_source_table("price_rows", make_price_history("a", [150], 0, [40])),
    )
    load_and_check_leaderboard(range(70, 81))
    corrupt_first_month(outputs, "standings_forecasts")
    load_and_check_leaderboard([81, 82, 85, 120])


def test_bar_after_halt_resolves_pending_forecast_without_recomputing_other_months(
    data, outputs, after
):
    append_source_file(
        data,
        "forecasts",
        make_source_table("forecasts", make_forecast_rows([*range(45), 130])),
    )
    initial_df = after(
        forecasts.stream_forecast_accuracy, make_price_history("a", random_walk(45), 0)
    )
    assert initial_df.where("n_pending = 1").first().month_start == dt.date(2017, 7, 1)
    for table in ("accuracy_bars", "accuracy_forecasts", "symbol_counts"):
        corrupt_first_month(outputs, table)
    updated_df = after(
        forecasts.stream_forecast_accuracy, make_price_history("a", [500], 100, [130])
    )
    assert_same_rows(
        updated_df, run_query(str(data), forecasts_sql.MONTHLY_ACCURACY_SQL)
    )
