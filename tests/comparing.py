"""Helpers for comparing results regardless of row order and querying test tables with DuckDB."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa


def collect_rows(result):
    """Collect a Spark DataFrame or an Arrow table into a list of tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return list(zip(*table.to_pydict().values()))


def run_sql(tables_dir, sql):
    with duckdb.connect() as connection:
        connection.execute("SET enable_progress_bar = false")
        for path in Path(tables_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return pa.table(connection.sql(sql).arrow())


def _order(value):
    if isinstance(value, (list, tuple)):
        return (2, [_order(item) for item in value])
    if value is None or value != value:
        return (0, value is None)
    return (1, value)


def _values_match(left, right, tolerance):
    if isinstance(left, (list, tuple)) and isinstance(right, (list, tuple)):
        return len(left) == len(right) and all(
            _values_match(a, b, tolerance) for a, b in zip(left, right)
        )
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=tolerance) or (
            math.isnan(left) and math.isnan(right)
        )
    return left == right


def assert_same_rows(actual, expected, tolerance=0.0):
    """Assert that rows match, ignoring order. Floats must be equal unless a relative ``tolerance`` is given."""
    actual, expected = (
        sorted(rows if isinstance(rows, list) else collect_rows(rows), key=_order)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or _values_match(
            actual_row, expected_row, tolerance
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(result, tables_dir, sql, tolerance=0.0):
    actual = result if isinstance(result, pa.Table) else result.toArrow()
    expected = run_sql(tables_dir, sql)
    assert actual.column_names == expected.column_names
    assert_same_rows(actual, expected, tolerance)
