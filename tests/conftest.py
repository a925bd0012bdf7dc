import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from closecall.plans.datasets_sql import DATASET_SQL
from closecall.plans.preparation_sql import SPLIT_DAYS_SQL
from closecall.session import build_session
from tests.builders import append_source_file, make_source_table
from tests.compare import run_query
from tests.odd_rows import EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.sql.shuffle.partitions": "8",
        "spark.driver.memory": "4g",
        "spark.buffer.pageSize": "1m",
        "spark.log.level": "ERROR",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
    }
    session = build_session("local[*]", spark_conf)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def market(spark, tmp_path_factory) -> str:
    """Create a data directory containing the smallest sample tables plus edge-case rows."""
    sample_dir = Path(os.environ["TEST_DATA_DIR"], "sf0.001")
    data_dir = tmp_path_factory.mktemp("market")
    for name, rows in EDGE_CASE_ROWS.items():
        edge_cases = make_source_table(name, rows)
        sample = pq.read_table(
            sample_dir / f"{name}.parquet", columns=edge_cases.column_names
        )
        append_source_file(
            data_dir,
            name,
            pa.concat_tables([sample.cast(edge_cases.schema), edge_cases]),
        )
    return str(data_dir)


@pytest.fixture(scope="session")
def dataset(market):
    """Compute the modelling dataset and its splits in DuckDB and return a pandas DataFrame."""
    sql = f"""
        SELECT * FROM ({DATASET_SQL})
        JOIN (SELECT symbol, date, next_date, split FROM ({SPLIT_DAYS_SQL})) USING (symbol, date)
        ORDER BY symbol, date
    """
    return run_query(market, sql).to_pandas()
