"""Helpers for building test DataFrames and comparing rows in any order with float tolerance."""

from __future__ import annotations

import datetime
import json
import math
import os
from collections.abc import Iterable, Mapping
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from leadcast import schemas
from leadcast.operators.bounded import create_local_table

TARGET_ACTION = "sub_submit_success"
START_ACTION = "sub_car_claim_click"


def data_dir(name: str) -> str:
    """Return the path of the named dataset under ``TEST_DATA_DIR``."""
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


def july_date(day: int) -> datetime.date:
    return datetime.date(2024, 7, day)


def table(spark: SparkSession, schema: str | StructType, rows: Iterable) -> DataFrame:
    """Create a DataFrame from tuples or dicts. Columns missing from a dict are null."""
    schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    row_values = [
        [r.get(name) for name in schema.names] if isinstance(r, dict) else r
        for r in rows
    ]
    return create_local_table(spark, row_values, schema)


def sessions_table(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    return table(
        spark,
        schemas.SESSIONS_SCHEMA,
        [{"row_no": n, **row} for n, row in enumerate(rows, 1)],
    )


def hits_table(spark: SparkSession, rows: Iterable[Mapping]) -> DataFrame:
    numbered_rows = [
        {"row_no": n, "hit_number": n, **row} for n, row in enumerate(rows, 1)
    ]
    return table(spark, schemas.HITS_SCHEMA, numbered_rows)


def hit(session_id, source=None, item=None, converts=False, **columns) -> dict:
    """Build a synthetic hit record with the given UTM source and item in its URL."""
    url = f"shop.example/cars/all/{item}" if item else "shop.example/"
    return {
        "session_id": session_id,
        "hit_page_path": f"{url}?utm_source={source}" if source else url,
        "event_action": TARGET_ACTION if converts else "view",
        **columns,
    }


def make_daily_file(
    record_type: str, day: int, records: list, folder: str = "a"
) -> tuple[str, str]:
    """Return the path and JSON body of a daily file for the given day in July 2024."""
    body = json.dumps({str(july_date(day)): records}, default=str)
    return f"drop/{folder}/ga_{record_type}_new_{july_date(day)}.json", body


def files_table(spark: SparkSession, files: Iterable[tuple[str, str]]) -> DataFrame:
    return table(spark, "file_path string, body string", files)


def write_files(folder: Path, files: Iterable[tuple[str, str]]) -> str:
    for path, body in files:
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_text(body, encoding="utf-8")
    return str(folder)


def connect_duckdb(folder: str, **overrides: pa.Table) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB with a view for each Parquet table in ``folder`` or its override."""
    connection = duckdb.connect()
    for path in Path(folder).glob("*.parquet"):
        if path.stem not in overrides:
            connection.read_parquet(str(path)).create_view(path.stem)
    for name, arrow_table in overrides.items():
        connection.register(name, arrow_table)
    return connection


def run_duckdb_query(sql: str, folder: str, **overrides: pa.Table) -> pa.Table:
    with connect_duckdb(folder, **overrides) as connection:
        return connection.sql(sql).to_arrow_table()


def to_records(data: DataFrame | pa.Table) -> list[dict]:
    return (data.toArrow() if isinstance(data, DataFrame) else data).to_pylist()


def to_sorted_tuples(data: DataFrame | pa.Table | Iterable) -> list[tuple]:
    """Convert rows to nested tuples, sorted deterministically by value."""
    rows = to_records(data) if isinstance(data, DataFrame | pa.Table) else data
    return sorted(
        map(_to_nested_tuples, rows),
        key=lambda row: (_sort_key(row, False), _sort_key(row, True)),
    )


def assert_same_rows(actual, expected, tolerance: float = 1e-9) -> None:
    """Assert that rows match, ignoring order. If both inputs are tables, column names must match too."""
    column_names = [
        t.schema.names
        for t in (actual, expected)
        if isinstance(t, DataFrame | pa.Table)
    ]
    assert column_names[:1] * len(column_names) == column_names
    actual, expected = to_sorted_tuples(actual), to_sorted_tuples(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(
            actual_row, expected_row, tolerance
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"


def _to_nested_tuples(value):
    if isinstance(value, dict):
        value = list(value.values())
    return (
        tuple(map(_to_nested_tuples, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(value, include_floats: bool):
    if isinstance(value, tuple):
        return 1, tuple(_sort_key(element, include_floats) for element in value)
    if value is None:
        return 0, 0
    return 1, value if include_floats or not isinstance(value, float) else 0


def _is_close(actual, expected, tolerance: float) -> bool:
    if isinstance(actual, tuple) and isinstance(expected, tuple):
        return len(actual) == len(expected) and all(
            _is_close(a, b, tolerance) for a, b in zip(actual, expected)
        )
    if isinstance(actual, float) and isinstance(expected, float | int):
        return math.isclose(actual, expected, rel_tol=tolerance, abs_tol=tolerance)
    return actual == expected
