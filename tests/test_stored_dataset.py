"""Tests for a table stored from synthetic workbooks and price rows, and jobs that read only it."""

import datetime as dt
import re
import shutil

import numpy as np
import pytest
from closecall.models.logistic import BalancedLogistic
from closecall.operators.periods import choose_partition_grain
from closecall.operators.splits import expanding_folds
from closecall.plans.symbol_studies import run_per_symbol_study
from closecall.streaming.requests import stream_prediction_requests
from tests.builders import day

pytestmark = pytest.mark.filterwarnings("ignore:model features absent")

HEADER = ["Date", "Open", "High", "Low", "Close"]
REQUESTS = [
    (1, "book", day(250), None),
    (1, "book", day(250), None),
    (2, "rows", day(50), "all"),
    (3, "rows", day(50), "test"),
    (4, "torn", day(50), "all"),
    (5, "book", None, None),
]
RSI_MODEL = (
    "rsi",
    0.0,
    [{"feature": "rsi_14", "center": 50.0, "spread": 10.0, "weight": 1.0}],
)


def extract_month_bounds(df) -> list[str]:
    plan = df._jdf.queryExecution().executedPlan().toString()
    partition_filters = re.search(r"PartitionFilters: \[(.*?)\]", plan)[1]
    return re.findall(r"[<>]= \d+", partition_filters)


def test_partition_grain_gets_finer_as_input_size_grows():
    assert [choose_partition_grain(size) for size in (0, 10**11, 10**14)] == [
        "year",
        "month",
        "day",
    ]
