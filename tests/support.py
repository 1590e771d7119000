"""Helpers for running queries and comparing their results."""

import math
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from hazeline.operators.trailing import MIN_BLOCK_ROWS_SETTING


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Set a Spark session config value on entry and unset it on exit."""
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


def force_hot_key_splitting(spark: SparkSession) -> AbstractContextManager:
    """Lower the minimum block size so that hot keys are split across tasks even in small tables."""
    return setting(spark, MIN_BLOCK_ROWS_SETTING, "4")


def run_duckdb_query(query: str, data_dir) -> pa.Table:
    """Run a query in DuckDB with the Parquet tables in `data_dir` registered as views."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_pattern = (
                table_path / "*.parquet" if table_path.is_dir() else table_path
            )
            connection.execute(
                f"CREATE VIEW {table_path.stem} AS SELECT * FROM '{file_pattern}'"
            )
        return pa.table(connection.sql(query))


def _normalize_value(value):
    if isinstance(value, datetime) and value.tzinfo:
        return value.astimezone(UTC).replace(tzinfo=None)
    return (
        [_normalize_value(item) for item in value] if isinstance(value, list) else value
    )


def collect_records(result: DataFrame | pa.Table) -> list[dict]:
    """Collect rows as dictionaries, converting timestamps to naive UTC datetimes."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return [
        {name: _normalize_value(value) for name, value in row.items()}
        for row in table.to_pylist()
    ]


def collect_by_key(df: DataFrame, key: str, *columns: str) -> dict:
    """Map each unique key to a value (one column given), a tuple (several) or the whole row (none)."""
    rows = collect_records(df)
    assert len({row[key] for row in rows}) == len(rows), f"{key} is repeated"
    if len(columns) == 1:
        return {row[key]: row[columns[0]] for row in rows}
    return {
        row[key]: tuple(row[name] for name in columns) if columns else row
        for row in rows
    }


def _sort_key(row: dict) -> tuple:
    exact_values = [
        repr(value) for value in row.values() if not isinstance(value, float | list)
    ]
    return exact_values, [
        round(value, 6)
        for value in row.values()
        if isinstance(value, float) and math.isfinite(value)
    ]


def _is_close(left, right) -> bool:
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected) -> None:
    """Assert that both results have the same columns and rows, ignoring row order and floating-point error."""
    actual, expected = (
        sorted(
            result if isinstance(result, list) else collect_records(result),
            key=_sort_key,
        )
        for result in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(
            expected_row
        ), f"{list(actual_row)} != {list(expected_row)}"
        assert _is_close(
            list(actual_row.values()), list(expected_row.values())
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
