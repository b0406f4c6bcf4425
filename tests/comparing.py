"""Order-insensitive row comparison, with a tolerance for floating-point summation order."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from filmstrata.queries.index import with_shared_ctes
from filmstrata.sources.dataset import TABLES, table_path

_SPARK_TYPES = {
    "BIGINT": "bigint",
    "BIGINT[]": "array<bigint>",
    "BOOLEAN": "boolean",
    "DATE": "date",
    "DOUBLE": "double",
    "INTEGER": "int",
    "TIMESTAMP": "timestamp_ntz",
    "VARCHAR": "string",
}


def connect(data_dir: str | Path):
    """Open a DuckDB connection with the dataset's tables registered as views."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(table_path(data_dir, name))
        files = path / "*.parquet" if path.is_dir() else path
        connection.execute(
            f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{files}')"
        )
    return connection


def fetch_sql_rows(data_dir: str | Path, sql: str) -> list[tuple]:
    return connect(data_dir).execute(sql).fetchall()


def get_sql_dtypes(data_dir: str | Path, sql: str) -> list[tuple[str, str]]:
    """Return a query's column names and types, mapping DuckDB types to Spark type names."""
    columns = fetch_sql_rows(data_dir, f"DESCRIBE {sql}")
    return [(name, _SPARK_TYPES.get(dtype, dtype)) for name, dtype, *_ in columns]


def fetch_reference_rows(data_dir: str | Path, sql: str) -> list[tuple]:
    """Run a query that references the shared CTEs and return its rows."""
    return fetch_sql_rows(data_dir, with_shared_ctes(sql))


def assert_matches_sql(result_df: DataFrame, data_dir: str | Path, sql: str) -> None:
    """Assert that the DataFrame and the SQL result have the same column names, types and rows."""
    assert result_df.dtypes == get_sql_dtypes(data_dir, sql)
    assert_same_rows(result_df, fetch_sql_rows(data_dir, sql))


def assert_same_rows(
    actual: DataFrame | Iterable, expected: DataFrame | Iterable
) -> None:
    left = _collect_sorted_rows(actual)
    right = _collect_sorted_rows(expected)
    for actual_row, expected_row in zip(left, right):
        assert len(actual_row) == len(
            expected_row
        ), f"{actual_row} and {expected_row} differ in width"
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"found {actual_row}, expected {expected_row}"
    assert len(left) == len(right), f"found {len(left)} rows, expected {len(right)}"


def _collect_sorted_rows(rows: DataFrame | Iterable) -> list[tuple]:
    collected = rows.collect() if isinstance(rows, DataFrame) else rows
    return sorted(map(tuple, collected), key=_sort_key)


def _sort_key(row: tuple) -> tuple:
    """Sort by non-float values first, so that floating-point error cannot reorder rows."""
    exact_values = ["" if isinstance(value, float) else repr(value) for value in row]
    return exact_values, [value for value in row if isinstance(value, float)]


def _values_match(found: object, wanted: object) -> bool:
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return found == wanted
