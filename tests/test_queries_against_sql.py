"""Test that each query matches its reference SQL statement, where one is defined."""

import sys
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime

import pyarrow as pa
import pytest

from cardsieve.cli import get_named_queries
from cardsieve.operators.skew import MIN_PIECE_ROWS_SETTING
from cardsieve.queries import records, steps, tuning
from tests.support import connect_duckdb, sort_rows, session_setting

QUERIES = get_named_queries()
STATEMENTS = {
    name: statement
    for name, query in QUERIES.items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
} | {
    "source_transactions": records.INGEST_JSON_SQL,
    "running_count_stream": steps.RUNNING_COUNT_SQL,
    "period_count_stream": steps.PERIOD_COUNT_SQL,
    "approx_threshold_calibration": tuning.THRESHOLD_CALIBRATION_SQL,
}

# Risk scores are floating-point sums, so rounding depends on summation order. All other columns must match exactly.
INEXACT_COLUMNS = {"risk"}


def normalize_rows(table: pa.Table) -> list[tuple]:
    return sort_rows(
        [
            value.replace(tzinfo=None) if isinstance(value, datetime) else value
            for value in row.values()
        ]
        for row in table.to_pylist()
    )


def run_selected_queries(request, spark, data_dir: str) -> dict[str, Future]:
    """Run the selected tests' queries concurrently, since Spark overhead dominates on small datasets."""
    names = [
        test.callspec.params["name"]
        for test in request.session.items
        if request.fixturename in test.fixturenames
    ]
    with ThreadPoolExecutor(max_workers=4) as pool:
        return {
            name: pool.submit(
                lambda query: query(spark, data_dir).toArrow(), QUERIES[name]
            )
            for name in names
        }


@pytest.fixture(scope="module")
def on_sample_data(request, spark, small_data) -> dict[str, Future]:
    return run_selected_queries(request, spark, small_data)


@pytest.fixture(scope="module")
def on_awkward_data(request, spark, awkward_data) -> dict[str, Future]:
    with session_setting(spark, MIN_PIECE_ROWS_SETTING, "1"):
        return run_selected_queries(request, spark, awkward_data)


def assert_matches_sql(actual: pa.Table, name: str, data_dir: str) -> None:
    expected = connect_duckdb(data_dir).sql(STATEMENTS[name]).to_arrow_table()
    assert actual.column_names == expected.column_names
    assert actual.num_rows == expected.num_rows > 0
    for actual_row, expected_row in zip(
        normalize_rows(actual), normalize_rows(expected)
    ):
        assert actual_row == tuple(
            pytest.approx(value, rel=1e-9) if column in INEXACT_COLUMNS else value
            for column, value in zip(expected.column_names, expected_row)
        )


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_sql_on_sample_data(on_sample_data, small_data, name):
    assert_matches_sql(on_sample_data[name].result(), name, small_data)


@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_sql_on_edge_cases_with_hot_keys(on_awkward_data, awkward_data, name):
    assert_matches_sql(on_awkward_data[name].result(), name, awkward_data)
