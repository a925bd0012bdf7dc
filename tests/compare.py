"""Compare a job's result with DuckDB SQL or with another result."""

from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for table_path in Path(data_dir).glob("*.parquet"):
        files = table_path / "*.parquet" if table_path.is_dir() else table_path
        connection.execute(f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{files}'")
    return connection


def run_query(data_dir: str, sql: str, **tables: pa.Table) -> pa.Table:
    """Run SQL against the tables in ``data_dir`` and any additional Arrow tables."""
    with connect(data_dir) as connection:
        for name, table in tables.items():
            connection.register(name, table)
        return pa.table(connection.sql(sql))


def assert_same_rows(
    actual: DataFrame | pa.Table,
    expected: DataFrame | pa.Table,
    tolerance: float = 1e-9,
) -> None:
    """Assert that column names, types, nulls and values match, ignoring row order."""
    actual = _to_sorted_table(actual)
    expected = _to_sorted_table(expected)
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        left = actual[name].combine_chunks()
        right = expected[name].combine_chunks()
        _assert_column_equal(name, left, right, tolerance)


def _to_sorted_table(data: DataFrame | pa.Table) -> pa.Table:
    table = data.toArrow() if isinstance(data, DataFrame) else data
    sort_fields = [
        field for field in table.schema if not pa.types.is_nested(field.type)
    ]
    sort_fields.sort(key=lambda field: pa.types.is_floating(field.type))
    return table.sort_by([(field.name, "ascending") for field in sort_fields])


def _assert_column_equal(
    name: str, actual: pa.Array, expected: pa.Array, tolerance: float
) -> None:
    assert actual.is_null().equals(expected.is_null()), f"nulls differ in {name}"
    if pa.types.is_list(actual.type):
        assert pc.list_value_length(actual).equals(pc.list_value_length(expected)), name
        _assert_column_equal(name, actual.flatten(), expected.flatten(), tolerance)
    elif pa.types.is_struct(actual.type):
        assert actual.type.names == expected.type.names
        for field, left, right in zip(
            actual.type.names, actual.flatten(), expected.flatten()
        ):
            _assert_column_equal(f"{name}.{field}", left, right, tolerance)
    else:
        assert actual.type == expected.type, f"types differ in {name}"
        left, right = (
            array.to_numpy(zero_copy_only=False) for array in (actual, expected)
        )
        if pa.types.is_floating(actual.type):
            np.testing.assert_allclose(
                left, right, rtol=1e-11, atol=tolerance, err_msg=name
            )
        else:
            np.testing.assert_array_equal(left, right, err_msg=name)
