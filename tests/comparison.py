"""Helpers for comparing Spark and DuckDB results over the same recorded tables."""

import math
from pathlib import Path

import duckdb
import pyarrow as pa

from tillstream.queries.recorded import TABLES


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    connection = duckdb.connect()
    connection.sql("SET TimeZone = 'UTC'")
    for table in TABLES:
        path = Path(data_dir, f"{table}.parquet")
        connection.read_parquet(
            str(path / "*.parquet" if path.is_dir() else path)
        ).to_view(table)
    return connection


def query_rows(sql: str, data_dir: str, result: pa.Table) -> list[tuple]:
    """Run SQL against the recorded tables and an extra ``result`` view, and return the rows."""
    return connect(data_dir).register("result", result).sql(sql).fetchall()


def assert_matches_sql(actual: pa.Table, sql: str, data_dir: str) -> None:
    """Assert that schema and rows match the SQL result, ignoring row order and float rounding."""
    expected = connect(data_dir).sql(sql).to_arrow_table()
    assert _columns(actual) == _columns(expected)
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(_sorted_rows(actual), _sorted_rows(expected)):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


def _columns(table: pa.Table) -> list[tuple[str, int]]:
    return [(field.name, field.type.id) for field in table.schema]


def _sorted_rows(table: pa.Table) -> list[tuple]:
    columns = [
        c.cast(pa.int64()) if pa.types.is_timestamp(c.type) else c
        for c in table.columns
    ]

    def sort_key(row: tuple) -> tuple[str, str]:
        exact = [value for value in row if not isinstance(value, float)]
        rounded = [f"{value + 0.0:.6g}" for value in row if isinstance(value, float)]
        return repr(exact), repr(rounded)

    return sorted(zip(*(column.to_pylist() for column in columns)), key=sort_key)


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        both_nan = math.isnan(got) and math.isnan(wanted)
        return both_nan or math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-6)
    return got == wanted
