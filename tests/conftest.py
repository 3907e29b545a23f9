"""Shared fixtures for the Spark session and input tables."""

import pandas as pd
import pyarrow.parquet as pq
import pytest

from barflow.session import build_session
from barflow.sql_statements import load_statements
from tests import odd_rows
from tests.support import INPUT_TABLES, append_input_file, get_sample_data_dir

# Test inputs are too small to benefit from the optimising JIT compiler.
FAST_STARTUP_JVM_OPTIONS = "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "barflow tests",
        {
            "spark.master": "local[8]",
            "spark.driver.memory": "4g",
            "spark.driver.extraJavaOptions": FAST_STARTUP_JVM_OPTIONS,
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.shuffle.partitions": "4",
            # Neither UTC nor exchange time, with its own DST rules: no job may depend on this setting.
            "spark.sql.session.timeZone": "Australia/Adelaide",
            "spark.ui.showConsoleProgress": "false",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def market(tmp_path_factory) -> str:
    """Create a data directory with the smallest sample tables plus the edge cases in ``odd_rows``."""
    data_dir = tmp_path_factory.mktemp("market")
    for table in INPUT_TABLES:
        append_input_file(
            data_dir,
            table,
            pq.read_table(f"{get_sample_data_dir('sf0.001')}/{table.name}.parquet"),
        )
        append_input_file(data_dir, table, getattr(odd_rows, table.name)())
    return str(data_dir)
