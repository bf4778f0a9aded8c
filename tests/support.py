"""Helpers for order-insensitive comparison of results against DuckDB output or expected rows."""

import math
import os
from collections.abc import Iterable, Sequence
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from farewatch.sources.tables import TABLE_SCHEMAS


def get_sample_tables_dir(name: str) -> str:
    """Return the directory containing the named set of sample input tables."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def run_sql(sql: str, tables_dir: str) -> pa.Table:
    """Run a DuckDB query against the input tables in `tables_dir` and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLE_SCHEMAS:
            path = Path(tables_dir) / f"{name}.parquet"
            if path.exists():
                connection.read_parquet(
                    str(path / "*.parquet" if path.is_dir() else path)
                ).create_view(name)
        return connection.sql(sql).to_arrow_table()


def collect_rows(table: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as plain tuples, optionally selecting only the given columns."""
    table = table.toArrow() if isinstance(table, DataFrame) else table
    return list(
        zip(
            *(
                values.to_pylist()
                for values in (table.select(columns) if columns else table).columns
            )
        )
    )


def assert_rows(
    actual: DataFrame | Iterable[Sequence],
    expected: Iterable[Sequence],
    tolerance: float = 1e-9,
) -> None:
    """Assert that rows match in any order, counting duplicates and comparing floats with a relative tolerance."""
    actual = sorted(
        map(tuple, collect_rows(actual) if isinstance(actual, DataFrame) else actual),
        key=_sort_key,
    )
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            _values_equal(a, b, tolerance) for a, b in zip(actual_row, expected_row)
        ), (actual_row, expected_row)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def assert_matches_sql(result_df: DataFrame, sql: str, tables_dir: str) -> int:
    """Assert that column names, types and rows match the DuckDB result. Return the number of rows compared."""
    actual = result_df.toArrow()
    expected = run_sql(sql, tables_dir)
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert_rows(collect_rows(actual), collect_rows(expected))
    return len(actual)


def _values_equal(a: object, b: object, tolerance: float) -> bool:
    if isinstance(a, float) and isinstance(b, (int, float)):
        return math.isclose(a, b, rel_tol=tolerance, abs_tol=1e-12) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b


def _sort_key(row: tuple) -> tuple:
    return tuple(
        f"{value + 0.0:.12e}" if type(value) in (int, float) else repr(value)
        for value in row
    )
