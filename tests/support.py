"""Helpers for comparing results and for building input tables."""

import os
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from barflow.sources import tables
from barflow.sources.tables import InputTable

INPUT_TABLES = [
    table for table in vars(tables).values() if isinstance(table, InputTable)
]

# These columns hold the run timestamp, which the reference SQL cannot reproduce.
WALL_CLOCK_COLUMNS = ("prediction_time", "run_stamp")


def get_sample_data_dir(scale_factor: str) -> str:
    """Return the sample data directory for a scale factor, such as ``sf0.01``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def utc(timestamp: str) -> datetime:
    """Parse an ISO 8601 string as a UTC datetime."""
    return datetime.fromisoformat(timestamp).replace(tzinfo=UTC)


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a Spark session config, resetting it to its default on exit."""
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


def append_input_file(
    data_dir: Path, table: InputTable, rows: Iterable[Sequence] | pa.Table
) -> None:
    """Append a Parquet file to an input table, with a later mtime than its existing files."""
    if not isinstance(rows, pa.Table):
        schema = to_arrow_schema(StructType.fromDDL(tables.to_ddl(table.types)))
        records = [dict(zip(table.types, row, strict=True)) for row in rows]
        rows = pa.Table.from_pylist(records, schema)
    table_dir = Path(data_dir) / f"{table.name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    part_number = len(list(table_dir.iterdir()))
    staging_path = table_dir / "_draft"
    pq.write_table(rows, staging_path)
    mtime = utc("2024-04-01").timestamp() + part_number
    os.utime(staging_path, (mtime, mtime))
    staging_path.rename(table_dir / f"part-{part_number:04d}.parquet")


def run_sql(statement: str, data_dir: str | Path) -> pa.Table:
    """Run a SQL statement in DuckDB against the input tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table in INPUT_TABLES:
            path = Path(data_dir) / f"{table.name}.parquet"
            if path.exists():
                files = path / "*.parquet" if path.is_dir() else path
                connection.sql(
                    f"CREATE VIEW {table.name} AS SELECT * FROM read_parquet('{files}')"
                )
        return connection.sql(statement).to_arrow_table()


def run_concurrently(
    request: pytest.FixtureRequest, run_job: Callable[[str], DataFrame]
) -> dict:
    """Run the job for each selected test using the fixture; return futures keyed by ``name``.

    Jobs on tiny inputs are dominated by single-threaded query planning, so several can run at once.
    """
    tests = [
        test
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]

    def collect_result(name: str) -> pa.Table:
        return run_job(name).drop(*WALL_CLOCK_COLUMNS).toArrow()

    with ThreadPoolExecutor(6) as pool:
        job_names = (test.callspec.params["name"] for test in tests)
        return {name: pool.submit(collect_result, name) for name in job_names}


def _is_floating_type(dtype: pa.DataType) -> bool:
    return (
        _is_floating_type(dtype.value_type)
        if pa.types.is_list(dtype)
        else pa.types.is_floating(dtype)
    )


def _to_numpy(column: pa.ChunkedArray) -> np.ndarray:
    if pa.types.is_list(column.type):
        column = pc.list_flatten(column, recursive=True)
    return column.to_numpy()


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that columns, types and rows match, ignoring row order and float rounding error."""
    actual, expected = (
        (
            data.drop(*WALL_CLOCK_COLUMNS).toArrow()
            if isinstance(data, DataFrame)
            else data
        )
        for data in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows
    exact_columns = [
        field.name for field in expected.schema if not _is_floating_type(field.type)
    ]
    sort_keys = [(name, "ascending") for name in exact_columns]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for name, actual_col, expected_col in zip(
        expected.column_names, actual.columns, expected.columns
    ):
        assert (
            actual_col.type.id == expected_col.type.id
        ), f"{name} is {actual_col.type}, not {expected_col.type}"
        if name in exact_columns:
            assert actual_col.cast(expected_col.type).equals(
                expected_col
            ), f"{name} differs"
        else:
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{name} differs in its nulls"
            np.testing.assert_allclose(
                _to_numpy(actual_col),
                _to_numpy(expected_col),
                rtol=1e-9,
                atol=1e-9,
                err_msg=name,
            )
