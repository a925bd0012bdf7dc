"""Synthetic edge-case rows appended to the sample tables for testing."""

import datetime as dt

from tests.builders import (
    INF,
    NAN,
    day,
    evening_timestamp,
    make_price_history,
    random_walk,
)

LATE_ARRIVAL_TIME = dt.datetime(2025, 3, 1, 8)
_MODEL_TERM = {"feature": "rsi_14", "center": 50.0, "spread": 10.0, "weight": 0.2}

EDGE_CASE_ROWS = {
    "price_rows": [
        *make_price_history("WEEKENDS", random_walk(260, seed=1), 1_000_000),
        *make_price_history("weekends ", random_walk(21, seed=2), 1_001_000),
        *make_price_history(
            "HALTED", random_walk(80, 3), 1_002_000, [*range(40), *range(300, 340)]
        ),
        *make_price_history("FLAT", [5.0] * 30, 1_003_000),
        *make_price_history("SIGNS", [1.0, -1.0] * 12 + [0.0, 2.0, 3.7], 1_004_000),
        *make_price_history("SHORT", random_walk(20, seed=4), 1_005_000),
        (-1, "WEEKENDS", day(100), NAN, INF, None, 77.0, LATE_ARRIVAL_TIME),
        (-2, "WEEKENDS", day(101), 1.0, 2.0, 1.0, NAN, LATE_ARRIVAL_TIME),
        (-3, "HALTED", day(150), 90.0, 89.0, 91.0, 90.0, LATE_ARRIVAL_TIME),
        (1_006_000, "WEEKENDS", day(100), None, None, -INF, 77.0, LATE_ARRIVAL_TIME),
        (1_006_001, "WEEKENDS", day(260), 1.0, None, None, 99.0, LATE_ARRIVAL_TIME),
        (1_006_002, "NO_DATE", None, 1.0, 1.0, 1.0, None, LATE_ARRIVAL_TIME),
        (1_006_003, "NO_CLOSE", day(0), 1.0, 1.0, 1.0, INF, LATE_ARRIVAL_TIME),
        (1_006_004, "", day(0), 1.0, 1.0, 1.0, 1.0, evening_timestamp(day(-3))),
        *[
            (
                1_007_000 + n,
                "FLAT",
                day(3),
                5.0,
                6.0,
                4.0,
                5.0 + n % 2,
                LATE_ARRIVAL_TIME,
            )
            for n in range(300)
        ],
    ],
    "forecasts": [
        *[
            (1_000_000 + n, "even", "WEEKENDS", day(2 * n), 0.5, LATE_ARRIVAL_TIME)
            for n in range(131)
        ],
        *[
            (
                1_001_000 + n,
                "Edges",
                "WEEKENDS",
                day(n),
                n % 101 / 100,
                LATE_ARRIVAL_TIME,
            )
            for n in range(250)
        ],
        *[(1_002_000, "one class", "FLAT", day(5), 0.9, LATE_ARRIVAL_TIME)] * 2,
        (-1, "Edges", "WEEKENDS", day(7), NAN, LATE_ARRIVAL_TIME),
        (-2, "Edges", "WEEKENDS", day(8), 55.0, LATE_ARRIVAL_TIME),
        (-3, "Edges", "WEEKENDS", day(9), 0.99, LATE_ARRIVAL_TIME),
        (-4, "Edges", "WEEKENDS", None, 0.5, LATE_ARRIVAL_TIME),
        (-5, "no bar", "HALTED", day(100), 0.5, LATE_ARRIVAL_TIME),
        (-6, "no bar", "weekends", day(1), None, LATE_ARRIVAL_TIME),
    ],
    "prediction_requests": [
        *[
            (1_000_000 + n, "HALTED", day(339), "all", LATE_ARRIVAL_TIME)
            for n in range(100)
        ],
        *[(-1, "WEEKENDS", day(50), None, LATE_ARRIVAL_TIME)] * 2,
        (-2, None, day(50), "all", LATE_ARRIVAL_TIME),
        (-3, "WEEKENDS", None, "all", LATE_ARRIVAL_TIME),
        (-4, "WEEKENDS", day(50), "ALL", LATE_ARRIVAL_TIME),
        (-5, "WEEKENDS", day(100), "all", LATE_ARRIVAL_TIME),
    ],
    "scenarios": [
        (101, "Edges", "long_short", 0.3, 150.0, 0.01, 1.0, None, None),
        (102, "even", None, None, -1.0, None, None, day(61), None),
        (103, "even", None, None, None, None, None, day(62), None),
        (104, "Edges", "long_only", NAN, 1.0, 0.0, 1.0, None, None),
        (105, "Edges", "long_only", 0.5, 1.0, 0.0, INF, None, None),
        (106, None, None, None, None, None, None, None, None),
    ],
    "stored_models": [
        ("Twice", 0.1, [_MODEL_TERM, _MODEL_TERM]),
        ("steep", 0.0, [{**_MODEL_TERM, "weight": -900.0}]),
        ("no terms", 0.0, []),
        ("null terms", 0.0, None),
        ("null term", 0.0, [_MODEL_TERM, None]),
        ("zero spread", 0.0, [{**_MODEL_TERM, "spread": 0.0}]),
        ("bad weight", 0.0, [{**_MODEL_TERM, "weight": NAN}]),
        ("bad intercept", INF, [_MODEL_TERM]),
    ],
    "packed_lines": [
        ("TWO_CLOSES", -5, " CLOSE ,date,close"),
        ("TWO_CLOSES", 9, "2,2020-01-02 17:00,9"),
        ("TWO_CLOSES", 7, "1e999,2020-01-02,9"),
        ("TWO_CLOSES", 8, " +.5 ,2020-01-02T09"),
        ("TWO_CLOSES", 10, None),
        ("NARROW", 1, "Date,Close,Volume"),
        ("NARROW", 2, "2020-01-02,1"),
        ("WIDE", 1, "Date,Close"),
        ("WIDE", 2, "2020-01-02,1,"),
        ("ONLY_HEADER", 1, "Date,Close"),
        ("NULL_HEADER", 1, None),
        ("NULL_DATA", 1, "Date,Close"),
        ("NULL_DATA", 2, None),
    ],
    "macro_files": [("VIX.csv", "date,other\n2017-07-03,999\n")],
    "series_files": [
        ("empty.csv", ""),
        ("lone.csv", "date\n2020-01-01\n"),
        (
            "quoted.csv",
            '\r\n\n\ufeff"v","a ""b"", c", "DATE" \r\n" 1.5 ","x,y","2020-01-01"\r\n',
        ),
    ],
}
