"""Tests that each job with a reference SQL statement matches it on sample and edge-case data."""

import pytest

from barflow.cli import jobs
from barflow.sql_statements import load_statements
from tests.support import (
    INPUT_TABLES,
    assert_same_rows,
    append_input_file,
    run_sql,
    run_concurrently,
)

STATEMENTS = load_statements()

# Streaming jobs are checked against their SQL in test_streaming, across micro-batches and restarts.
BATCH_JOBS = [
    name for name in STATEMENTS if jobs()[name].__module__.startswith("barflow.plans")
]


@pytest.fixture(scope="module")
def batch_results(request, spark, market):
    return run_concurrently(request, lambda name: jobs()[name](spark, market))


@pytest.mark.parametrize("name", BATCH_JOBS)
def test_job_matches_reference_sql(batch_results, market, name):
    assert_same_rows(batch_results[name].result(), run_sql(STATEMENTS[name], market))


@pytest.mark.parametrize(
    "name", ["describe_columns", "correlation_matrix", "upsert_minute_bars"]
)
def test_job_matches_reference_sql_on_empty_tables(spark, tmp_path, name):
    for table in INPUT_TABLES:
        append_input_file(tmp_path, table, [])
    assert_same_rows(
        jobs()[name](spark, str(tmp_path)), run_sql(STATEMENTS[name], tmp_path)
    )
