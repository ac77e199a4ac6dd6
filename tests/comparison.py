"""Compare Spark results with a DuckDB reference query or explicit expected rows."""

import contextlib
import io
import math
from collections.abc import Iterable
from decimal import Decimal
from pathlib import Path

import duckdb
from pyspark.sql import DataFrame

from sheetledger.schemas import STORE_TABLES, WORKBOOK_TABLES

SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


def connect(folder: str | Path):
    """Open a DuckDB connection with the tables in ``folder`` registered as views."""
    connection = duckdb.connect()
    for table in WORKBOOK_TABLES | STORE_TABLES:
        path = Path(folder, f"{table}.parquet")
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{files}')"
            )
    return connection


def assert_matches_sql(result_df: DataFrame, connection, query: str) -> None:
    """Assert that column names, types and rows match the query result, ignoring row order."""
    expected_schema = connection.sql(f"DESCRIBE {query}").fetchall()
    assert result_df.dtypes == [
        (name, SPARK_TYPES.get(dtype, dtype.lower()))
        for name, dtype, *_ in expected_schema
    ]
    assert_rows(result_df, connection.sql(query).fetchall())


def assert_rows(result: DataFrame | Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows match, ignoring order and allowing for floating-point rounding error."""
    actual = sorted(
        map(tuple, result.collect() if isinstance(result, DataFrame) else result),
        key=_sort_key,
    )
    expected = sorted(map(tuple, expected), key=_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        rows_match = all(
            _values_match(a, b) for a, b in zip(actual_row, expected_row, strict=True)
        )
        assert (
            rows_match
        ), f"got {actual_row}, expected {expected_row} ({len(actual)} and {len(expected)} rows)"
    assert actual[len(expected) :] == expected[len(actual) :]


def get_query_plan(*dfs: DataFrame) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as plan:
        for df in dfs:
            df.explain("formatted")
    return plan.getvalue()


def _is_amount(value: object) -> bool:
    return isinstance(value, (float, Decimal))


def _sort_key(row: tuple) -> list:
    return [
        (value is not None, float(f"{value:.9g}") if _is_amount(value) else value)
        for value in row
    ]


def _values_match(a: object, b: object) -> bool:
    if a is not None and b is not None and (_is_amount(a) or _is_amount(b)):
        return math.isclose(a, b, rel_tol=1e-11, abs_tol=1e-8)
    return a == b
