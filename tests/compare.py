"""Helpers for comparing results regardless of row order, with a tolerance for floating-point sums."""

import math
from collections.abc import Iterable
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run DuckDB SQL over the tables of a dataset."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(data_dir).glob("*.parquet"):
            if path.stem in sql:
                file_pattern = path / "*.parquet" if path.is_dir() else path
                connection.execute(
                    f"CREATE TABLE {path.stem} AS FROM read_parquet('{file_pattern}')"
                )
        return pa.table(connection.sql(sql))


def to_sorted_rows(result: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Return the rows in a deterministic order, with timestamps normalized to UTC."""
    if isinstance(result, DataFrame):
        result = result.toArrow()
    if isinstance(result, pa.Table):
        result = zip(*(column.to_pylist() for column in result.columns), strict=True)
    return sorted((tuple(map(_to_utc, row)) for row in result), key=_sort_key)


def to_records(df: DataFrame) -> list[dict]:
    """Return the sorted rows as dictionaries."""
    return [dict(zip(df.columns, row, strict=True)) for row in to_sorted_rows(df)]


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that both results contain the same rows, counting duplicates and ignoring order."""
    actual = to_sorted_rows(actual)
    expected = to_sorted_rows(expected)
    for actual_row, expected_row in zip(actual, expected, strict=False):
        matches = all(
            _is_close(left, right, tolerance)
            for left, right in zip(actual_row, expected_row, strict=True)
        )
        assert matches, f"found {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"found {len(actual)} rows, expected {len(expected)}"


def assert_matches_sql(df: DataFrame, data_dir: str, sql: str) -> int:
    """Assert that a DataFrame's column names, types and rows match the reference SQL, and return the row count."""
    actual = df.toArrow()
    expected = run_sql(data_dir, sql)
    assert _column_types(actual) == _column_types(
        expected
    ), f"found {_column_types(actual)}, expected {_column_types(expected)}"
    assert_same_rows(actual, expected)
    return actual.num_rows


def _column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition("[")[0]) for field in table.schema]


def _to_utc(value):
    if isinstance(value, datetime):
        return value.astimezone(UTC) if value.tzinfo else value.replace(tzinfo=UTC)
    return value


def _sort_key(row: tuple) -> tuple:
    non_float_values = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_values, [
        f"{value + 0.0:.6e}" for value in row if isinstance(value, float)
    ]


def _is_close(left, right, tolerance: float) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        both_nan = math.isnan(left) and math.isnan(right)
        return both_nan or math.isclose(
            left, right, rel_tol=tolerance, abs_tol=tolerance
        )
    return left == right
