"""Assertion helpers that compare Spark results with DuckDB results or expected rows."""

import math
from datetime import datetime, timezone
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

_DUCKDB_TYPES = {"string": "VARCHAR", "int": "INTEGER", "array<string>": "VARCHAR[]"}


def plain(value):
    """Normalize a value: convert lists and structs to tuples, and aware datetimes to naive UTC."""
    if isinstance(value, dict):
        return plain(list(value.values()))
    if isinstance(value, (list, tuple)):
        return tuple(map(plain, value))
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(timezone.utc).replace(tzinfo=None)
    return value


def collect_rows(df: DataFrame) -> list[tuple]:
    """Collect a DataFrame as normalized tuples, preserving row order."""
    return [
        plain(
            [cell.astimezone() if isinstance(cell, datetime) else cell for cell in row]
        )
        for row in df.collect()
    ]


def _sort_key(row: tuple):
    non_floats = [repr(cell) for cell in row if not isinstance(cell, float)]
    return non_floats, [cell for cell in row if isinstance(cell, float)]


def _approx_equal(left, right) -> bool:
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return left == right


def assert_rows(df: DataFrame, expected, ordered: bool = False) -> None:
    """Assert that ``df`` has exactly these rows, including duplicates, within a float tolerance."""
    actual_rows = collect_rows(df)
    expected_rows = [plain(row) for row in expected]
    if not ordered:
        actual_rows = sorted(actual_rows, key=_sort_key)
        expected_rows = sorted(expected_rows, key=_sort_key)
    for left, right in zip(actual_rows, expected_rows):
        assert len(left) == len(right) and all(
            map(_approx_equal, left, right)
        ), f"{left} is not {right}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB database with a view for each Parquet table in a folder."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        source = path / "*.parquet" if path.is_dir() else path
        connection.execute(f"CREATE VIEW {path.stem} AS FROM read_parquet('{source}')")
    return connection


def assert_matches_sql(
    df: DataFrame, sql: str, folder: str, ordered: bool = False
) -> None:
    """Assert that ``df`` has the same column names, types and rows as a DuckDB query."""
    connection = connect_duckdb(folder)
    expected = connection.sql(sql)
    assert df.columns == expected.columns
    for (name, spark_type), duckdb_type in zip(df.dtypes, expected.types):
        if "struct" not in spark_type:
            assert _DUCKDB_TYPES.get(spark_type, spark_type.upper()) == str(
                duckdb_type
            ), (name, spark_type, duckdb_type)
    assert_rows(df, expected.fetchall(), ordered)
