"""Helpers for comparing results with each other and with DuckDB, ignoring row order."""

import math
from pathlib import Path
from typing import Any

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from cartscore.schemas import TABLE_SCHEMAS


def run_sql(query: str, data_dir: str) -> pa.Table:
    """Run a DuckDB query against the tables in `data_dir`."""
    with duckdb.connect() as connection:
        for name in TABLE_SCHEMAS:
            path = Path(data_dir, f"{name}.parquet")
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM '{files}'")
        return connection.sql(query).to_arrow_table()


def to_records(
    result: DataFrame | pa.Table | list[dict[str, Any]],
) -> list[dict[str, Any]]:
    """Convert a result to a list of dictionaries."""
    if isinstance(result, DataFrame):
        return [row.asDict(recursive=True) for row in result.collect()]
    return result.to_pylist() if isinstance(result, pa.Table) else result


def index_by_key(df: DataFrame, key: str) -> dict[Any, dict[str, Any]]:
    """Index the rows by a key column, asserting that its values are unique."""
    rows = to_records(df)
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows)
    return rows_by_key


def assert_same_rows(actual: Any, expected: Any) -> None:
    """Assert that both results are the same multiset of rows, within floating-point tolerance."""
    actual_rows, expected_rows = (
        sorted(to_records(result), key=_sort_key) for result in (actual, expected)
    )
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"
    for left, right in zip(actual_rows, expected_rows):
        assert _is_close(left, right), f"\n   found {left}\nexpected {right}"


def assert_matches_sql(df: DataFrame, query: str, data_dir: str) -> None:
    """Assert that a DataFrame has the same columns, types and rows as a DuckDB query result."""
    expected = run_sql(query, data_dir)
    schema = from_arrow_schema(
        expected.schema, prefer_timestamp_ntz=True
    ).simpleString()
    assert df.schema.simpleString() == schema, f"\n{df.schema.simpleString()}\n{schema}"
    assert_same_rows(df, expected)


def _sort_key(row: dict[str, Any]) -> tuple[list[str], list[str]]:
    values = [row[name] for name in sorted(row)]
    exact_values = [repr(value) for value in values if not isinstance(value, float)]
    return exact_values, [
        f"{value:.6e}" for value in values if isinstance(value, float)
    ]


def _is_close(left: Any, right: Any) -> bool:
    if isinstance(left, dict) and isinstance(right, dict):
        return left.keys() == right.keys() and all(
            _is_close(left[k], right[k]) for k in left
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-10)
    return left == right
