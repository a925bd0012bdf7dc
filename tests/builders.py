"""Builders for small test inputs. All symbols, prices and corrupt files are synthetic."""

import datetime as dt
import io
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from xml.sax.saxutils import escape

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from closecall.frames import create_local_df
from closecall.sources.tables import SCHEMAS

NAN, INF = float("nan"), float("inf")
FIRST_DAY = dt.date(2017, 6, 1)


def day(offset: int, start: dt.date = FIRST_DAY) -> dt.date:
    return start + dt.timedelta(days=offset)


def evening_timestamp(date: dt.date) -> dt.datetime:
    return dt.datetime.combine(date, dt.time(22))


def random_walk(length: int, seed: int = 0, level: float = 100.0) -> list[float]:
    returns = np.random.default_rng(seed).normal(0, 0.01, length)
    return (level * np.cumprod(1 + returns)).tolist()


def make_bars_df(
    spark: SparkSession, closes: dict[str, Sequence[float]], start: dt.date = FIRST_DAY
) -> DataFrame:
    """Build daily OHLC bars for each symbol, with a constant open, high and low."""
    rows = [
        (symbol, day(offset, start), 1.0, 1.01, 0.99, float(close))
        for symbol, series in closes.items()
        for offset, close in enumerate(series)
    ]
    schema = (
        "symbol string, date date, open double, high double, low double, close double"
    )
    return create_local_df(spark, rows, schema)


def make_price_history(
    symbol: str,
    closes: Sequence[float],
    first_id: int,
    offsets: Iterable[int] | None = None,
) -> list[tuple]:
    """Build price rows, each with an arrival timestamp on the evening of its date."""
    dates = map(day, offsets or range(len(closes)))
    return [
        (
            first_id + index,
            symbol,
            date,
            close,
            close + 1,
            close - 1,
            close,
            evening_timestamp(date),
        )
        for index, (date, close) in enumerate(zip(dates, closes))
    ]


def make_source_table(name: str, rows: Iterable[Sequence]) -> pa.Table:
    """Build an Arrow table with the declared schema of the named source table."""
    schema = to_arrow_schema(
        StructType.fromDDL(SCHEMAS.get(name, SCHEMAS["macro_files"]))
    )
    return pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=True)) for row in rows], schema
    )


def append_source_file(data_dir: Path, name: str, table: pa.Table) -> None:
    """Append one Parquet file to the named table in ``data_dir``."""
    table_dir = data_dir / f"{name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        table, table_dir / f"delivery-{len(list(table_dir.iterdir()))}.parquet"
    )


@contextmanager
def running_ahead[T](
    request: pytest.FixtureRequest, run: Callable[[Callable], T]
) -> Iterator[dict[Callable, Future[T]]]:
    """Submit ``run(job)`` for each selected test that uses the fixture and has a ``job`` parameter.

    Query planning dominates runtime on small inputs, so running jobs concurrently is faster.
    """
    test_items = [
        item
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    jobs = dict.fromkeys(item.callspec.params["job"] for item in test_items)
    pool = ThreadPoolExecutor(4)
    try:
        yield {job: pool.submit(run, job) for job in jobs}
    finally:
        pool.shutdown(cancel_futures=True)


_SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
_RELATIONSHIPS_NAMESPACE = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)


def make_workbook(
    rows: Sequence[Sequence], *, shared: bool = False, sheet_end: str = ""
) -> bytes:
    """Build an ``.xlsx`` file with the rows in its first worksheet, stored as ``sheet2.xml``.

    Numbers become numeric cells, ``None`` is omitted, and text starting with ``#`` becomes an
    error cell.
    """
    shared_strings, body = [], ""
    for row_number, row in enumerate(rows, start=1):
        body += f'<row r="{row_number}">'
        for column_letter, value in zip("ABCDEFGH", row):
            cell_prefix = f'<c r="{column_letter}{row_number}"'
            if isinstance(value, int | float):
                body += f"{cell_prefix}><v>{value}</v></c>"
            elif value and value.startswith("#"):
                body += f'{cell_prefix} t="e"><v>{value}</v></c>'
            elif value and shared:
                body += f'{cell_prefix} t="s"><v>{len(shared_strings)}</v></c>'
                runs = (
                    f"<r><t>{escape(part)}</t></r>" for part in (value[:2], value[2:])
                )
                shared_strings.append(f"<si>{''.join(runs)}</si>")
            elif value:
                body += (
                    f'{cell_prefix} t="inlineStr"><is><t>{escape(value)}</t></is></c>'
                )
        body += "</row>"
    members = {
        "xl/workbook.xml": (
            f'<workbook {_SPREADSHEET_XMLNS} xmlns:r="{_RELATIONSHIPS_NAMESPACE}"><sheets>'
            '<sheet name="Prices" r:id="b"/><sheet name="Notes" r:id="a"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": (
            "<Relationships>"
            f'<Relationship Id="a" Type="{_RELATIONSHIPS_NAMESPACE}/worksheet" Target="worksheets/sheet1.xml"/>'
            f'<Relationship Id="b" Type="{_RELATIONSHIPS_NAMESPACE}/worksheet" Target="/xl/worksheets/sheet2.xml"/>'
            f'<Relationship Id="c" Type="{_RELATIONSHIPS_NAMESPACE}/sharedStrings" Target="sharedStrings.xml"/>'
            "</Relationships>"
        ),
        "xl/sharedStrings.xml": f"<sst {_SPREADSHEET_XMLNS}>{''.join(shared_strings)}</sst>",
        "xl/worksheets/sheet1.xml": f"<worksheet {_SPREADSHEET_XMLNS}><sheetData/></worksheet>",
        "xl/worksheets/sheet2.xml": (
            f"<worksheet {_SPREADSHEET_XMLNS}><sheetData>{body}{sheet_end}</sheetData></worksheet>"
        ),
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w", zipfile.ZIP_DEFLATED) as archive:
        for name, text in members.items():
            archive.writestr(name, text)
    return buffer.getvalue()
