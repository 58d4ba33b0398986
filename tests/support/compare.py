"""Helpers for comparing query results regardless of row order."""

import math
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from datetime import datetime
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from weekglass.sources.inputs import input_path
from weekglass.sources.schemas import INPUT_SCHEMAS


def collect_rows(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dicts, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def read_table(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table as a list of dicts."""
    return pq.read_table(input_path(data_dir, table_name)).to_pylist()


def run_sql(data_dir: str, sql: str) -> list[dict]:
    """Run a DuckDB query against the input tables in `data_dir` and return its rows."""
    with duckdb.connect() as conn:
        for table_name in INPUT_SCHEMAS:
            path = input_path(data_dir, table_name)
            if Path(path).exists():
                conn.read_parquet(path).create_view(table_name)
        result = conn.sql(sql)
        return [
            dict(zip(result.columns, row, strict=True)) for row in result.fetchall()
        ]


def assert_same_rows(
    actual: DataFrame | Iterable[dict], expected: DataFrame | Iterable[dict]
) -> None:
    """Assert that columns and rows match in any order, including duplicates. Floats are compared with a tolerance."""
    actual, expected = (
        _sort_rows(collect_rows(rows) if isinstance(rows, DataFrame) else rows)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected, strict=False):
        assert (
            actual_row.keys() == expected_row.keys()
        ), f"columns {list(actual_row)} instead of {list(expected_row)}"
        mismatched_columns = [
            name
            for name in expected_row
            if not _values_match(actual_row[name], expected_row[name])
        ]
        assert (
            not mismatched_columns
        ), f"{mismatched_columns} differ:\n  got {actual_row}\n  not {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _sort_rows(rows: Iterable[dict]) -> list[dict]:
    def sort_key(row: dict) -> tuple:
        non_numeric_values = [
            repr(value) for value in row.values() if not isinstance(value, int | float)
        ]
        return non_numeric_values, [
            float(f"{value:.9g}")
            for value in row.values()
            if isinstance(value, int | float)
        ]

    normalized_rows = (
        {name: _strip_timezone(row[name]) for name in sorted(row)} for row in rows
    )
    return sorted(normalized_rows, key=sort_key)


def _strip_timezone(value: object) -> object:
    return value.replace(tzinfo=None) if isinstance(value, datetime) else value


def _values_match(actual: object, expected: object) -> bool:
    if isinstance(actual, float) and isinstance(expected, int | float):
        return math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def run_queries_concurrently(
    queries: Mapping[str, Callable[[], DataFrame]],
) -> dict[str, Future]:
    """Run queries in a thread pool and return a future per query, holding its rows or exception.

    On small tables, single-threaded query planning dominates the runtime, so several queries run at once.
    """
    with ThreadPoolExecutor(max_workers=6) as pool:
        return {
            name: pool.submit(lambda query_fn=query: collect_rows(query_fn()))
            for name, query in queries.items()
        }
