"""Shared Spark session and test data fixtures."""

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from flatlake.session import create_local_session
from tests import odd_rows
from tests.support import TABLE_SCHEMAS, make_sql_runner


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    spark_conf = {
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        "spark.sql.shuffle.partitions": "4",
    }
    session = create_local_session(8, spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir() -> Path:
    """Return the directory containing the sample tables for each scale factor."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def data_dir(sample_dir, tmp_path_factory) -> str:
    """Return a directory of the smallest sample tables plus the edge cases from ``odd_rows``."""
    tables_dir = tmp_path_factory.mktemp("tables")
    for name, schema in TABLE_SCHEMAS.items():
        sample_rows = pq.read_table(
            sample_dir / "sf0.001" / f"{name}.parquet"
        ).to_pylist()
        table = pa.Table.from_pylist(
            sample_rows + odd_rows.EDGE_CASE_ROWS_BY_TABLE.get(name, []), schema
        )
        pq.write_table(table, tables_dir / f"{name}.parquet")
    return str(tables_dir)


@pytest.fixture(scope="session")
def duck(data_dir):
    """Provide a function that runs SQL on the ``data_dir`` tables and returns rows as dicts."""
    return make_sql_runner(data_dir)


@pytest.fixture
def root(tmp_path) -> str:
    """Return the root path of an empty data lake."""
    return str(tmp_path / "lake")


@pytest.fixture
def settings(spark):
    """Provide a function that sets Spark config values for the duration of one test."""
    overridden_keys = []

    def set_conf(key: str, value: str) -> None:
        overridden_keys.append(key)
        spark.conf.set(key, value)

    yield set_conf
    for key in overridden_keys:
        spark.conf.unset(key)
