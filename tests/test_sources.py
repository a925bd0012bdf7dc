"""Tests for cell parsing and file readers. All malformed cells and files are synthetic."""

import datetime as dt

import pytest
from pyspark.sql.functions import col, transform
from closecall.frames import create_local_df
from closecall.functions.parsing import (
    csv_fields,
    parse_date,
    parse_number,
    serial_date,
    unquote,
)
from closecall.operators.bars import clean_bars
from closecall.sources.observations import read_series_folder
from tests.builders import NAN, make_workbook

HEADER = ["Date", "Open", "High", "Low", "Close"]
JAN_1_SERIAL = 43831


def january_date(day: int) -> dt.date:
    return dt.date(2020, 1, day)


def parse_cells(spark, parser, values, data_type="string"):
    df = create_local_df(spark, zip(values), f"cell {data_type}")
    return dict(df.select("cell", parser(col("cell"))).collect())


def test_parse_number_accepts_only_finite_ascii_decimals(spark):
    valid = {" 1.5 ": 1.5, "+.5": 0.5, "-2.": -2.0, "1E-2": 0.01}
    invalid = [
        "",
        ".",
        "NaN",
        "inf",
        "1e999",
        "1d",
        "0x1p3",
        "1.2.3",
        "１２",
        "1 2",
        "1\n",
        None,
    ]
    assert parse_cells(
        spark, parse_number, [*valid, *invalid]
    ) == valid | dict.fromkeys(invalid)


def test_parse_date_accepts_only_valid_iso_dates(spark):
    valid = dict.fromkeys(
        [" 2020-01-02 ", "2020-01-02T23:59", "2020-01-02 noon"], january_date(2)
    )
    invalid = [
        "2019-02-30",
        "2020-04",
        "2020-1-2",
        "01/02/2020",
        "2020-01-023",
        "0000-01-01",
        "",
        None,
    ]
    assert parse_cells(spark, parse_date, [*valid, *invalid]) == valid | dict.fromkeys(
        invalid
    )


def test_parse_date_accepts_custom_format_and_iso(spark):
    cases = {
        " 02/01/2020": january_date(2),
        "2020-01-03": january_date(3),
        "31/02/2020": None,
        "x": None,
    }
    assert (
        parse_cells(spark, lambda text: parse_date(text, "dd/MM/yyyy"), cases) == cases
    )


def test_serial_date_supports_years_1900_to_9999(spark):
    valid = {
        2.0: dt.date(1900, 1, 1),
        43831.99: january_date(1),
        2958465.5: dt.date(9999, 12, 31),
    }
    invalid = [1.99, -3.0, 2958466.0, 1e300]
    assert parse_cells(
        spark, serial_date, [*valid, *invalid], "double"
    ) == valid | dict.fromkeys(invalid)


def test_csv_fields_does_not_split_on_quoted_commas(spark):
    long_note = "x, " * 50_000 + "y"
    cases = {
        "a,,b,": ["a", "", "b", ""],
        ' "a, b" ,5" wide,""': ["a, b", '5" wide', ""],
        f'"{long_note}",1': [long_note, "1"],
    }
    assert (
        parse_cells(spark, lambda line: transform(csv_fields(line), unquote), cases)
        == cases
    )


def test_price_columns_are_case_insensitive_and_optional(spark):
    rows = [
        (2, "a", "2020-01-01", 2.0),
        (1, "a", "2020-01-01", NAN),
        (3, "a", "soon", 3.0),
    ]
    prices_df = create_local_df(
        spark, rows, "ROW_ID bigint, Symbol string, DATE string, Close double"
    )
    assert clean_bars(prices_df).collect() == [
        ("a", january_date(1), None, None, None, 2.0)
    ]
    with pytest.raises(ValueError, match=r"\['date'\]"):
        clean_bars(prices_df.drop("DATE"))


@pytest.fixture(scope="module")
def workbook_dir(tmp_path_factory):
    valid_workbook = make_workbook([HEADER, [JAN_1_SERIAL, 1, 1, 1, 1]])
    files = {
        "10_EUR%2FGBP.xlsx": make_workbook(
            [HEADER, [JAN_1_SERIAL, 9, 9, 9, 9], ["2020-01-03", 3, 3, 3, 3]]
        ),
        "9_EUR%2FGBP.xlsx": make_workbook(
            [
                ["CLOSE", "note", "date", "High", "close"],
                ["#N/A", None, JAN_1_SERIAL + 1],
                [" 2.5 ", None, JAN_1_SERIAL + 1.75, "#DIV/0!", 7],
                [8, None, JAN_1_SERIAL + 1],
                [8, None, str(JAN_1_SERIAL + 5)],
                [],
                [1, "a, b", " 2020-01-01T10:00", 1.5],
            ],
            shared=True,
        ),
        "C++ fund.xlsx": make_workbook(
            [["Date, Close "], ["2020-01-01,4"], [], [JAN_1_SERIAL]]
        ),
        "1_wide.xlsx": make_workbook([["Date,Close"], ["2020-01-01,4,5"]]),
        "2_padded.xlsx": make_workbook([["Date ", "Close"], [JAN_1_SERIAL, 1]]),
        "3_last.xlsx": make_workbook([["Date", "Last"], [JAN_1_SERIAL, 1]]),
        "4_header.xlsx": make_workbook([["Date,Close"]]),
        "5_cut.xlsx": valid_workbook[: len(valid_workbook) // 2],
        "6_zero.xlsx": b"",
        "7_torn.xlsx": make_workbook(
            [HEADER, *[[JAN_1_SERIAL, 1, 1, 1, 1]] * 500], sheet_end="<row>"
        ),
        "8_blank.xlsx": make_workbook([]),
        "notes.txt": b"not a workbook",
    }
    folder = tmp_path_factory.mktemp("workbooks")
    for name, content in files.items():
        (folder / name).write_bytes(content)
    return str(folder)


def write_files(folder, files: dict[str, str]) -> str:
    folder.mkdir()
    for name, content in files.items():
        (folder / name).write_bytes(content.encode())
    return str(folder)


def test_read_series_folder_ignores_subfolders_including_partition_dirs(
    spark, tmp_path
):
    folder = write_files(tmp_path / "series", {"own.csv": "date,v\n2020-01-01,1"})
    for name in ("older", "date_year=2020"):
        write_files(
            tmp_path / "series" / name,
            {"deeper.csv": "date,v\n2020-01-02,2", "0.csv": ""},
        )
    records_df, file_status_df = read_series_folder(spark, folder)
    assert (records_df.count(), file_status_df.collect()) == (1, [("own.csv", "ok")])
