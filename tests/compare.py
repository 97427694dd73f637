"""Helpers for comparing DataFrames with expected rows and DuckDB query results."""

import math
from collections.abc import Iterable

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_type

from roadtick.plans.catalog import with_shared_views
from roadtick.sources.tables import SCHEMAS


def collect_rows(table: DataFrame | pa.Table) -> list[tuple]:
    """Collect rows as tuples, with timezone-aware timestamps rather than naive local times."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(zip(*[column.to_pylist() for column in table.columns]))


def run_sql(data_dir: str, query: str) -> pa.Table:
    """Run a DuckDB query against the input tables in ``data_dir``."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.execute(f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'")
    return pa.table(connection.sql(query))


def collect_sql_rows(data_dir: str, query: str) -> list[tuple]:
    """Collect the rows of a DuckDB query that may reference the shared views."""
    return collect_rows(run_sql(data_dir, with_shared_views(query)))


def assert_matches_sql(actual: DataFrame, data_dir: str, query: str) -> None:
    """Assert that ``actual`` has the same column names, types and rows as the DuckDB query result."""
    expected = run_sql(data_dir, query)
    expected_dtypes = [
        (field.name, from_arrow_type(field.type, True).simpleString())
        for field in expected.schema
    ]
    assert actual.dtypes == expected_dtypes
    assert_rows(actual, collect_rows(expected))


def assert_rows(
    actual: DataFrame | Iterable[tuple],
    expected: Iterable[tuple],
    tolerance: float = 1e-9,
) -> None:
    """Assert that ``actual`` has the expected rows, ignoring order and comparing floats within ``tolerance``."""
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual, key=_sort_key
    )
    expected_rows = sorted(expected, key=_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row, tolerance
        ), f"found {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"found {len(actual_rows)} rows, expected {len(expected_rows)}"


def _sort_key(row: tuple) -> tuple:
    """Return a sort key that orders by exactly comparable values first, then by approximate ones."""
    exact = [
        (i, value)
        for i, value in enumerate(row)
        if not isinstance(value, float | list | None)
    ]
    approximate = [
        f"{value:.6g}" if isinstance(value, float) else str(value is None)
        for value in row
    ]
    return exact, approximate


def _values_match(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, tuple | list) and isinstance(expected, tuple | list):
        return len(actual) == len(expected) and all(
            _values_match(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(
            actual, expected, rel_tol=tolerance, abs_tol=1e-9
        )
    return actual == expected
