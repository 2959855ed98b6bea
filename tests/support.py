"""Helpers that build small inputs and compare results."""

import json
import math
import os
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession

from wardwatch.plans.sql import build_statement
from wardwatch.runtime import create_literal_df
from wardwatch.schemas import INPUT_TABLES

START = datetime(2025, 3, 1, tzinfo=UTC)

_ENVELOPE = ("event_id", "topic", "event_time", "received_at")
_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def at(seconds: float) -> datetime:
    """Return the timestamp `seconds` after `START`."""
    return START + timedelta(seconds=seconds)


def make_input_table(table_name: str, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the input table's schema, filling omitted columns with null."""
    schema = pa.schema(
        {
            column: _ARROW_TYPES[dtype]
            for column, dtype in INPUT_TABLES[table_name].items()
        }
    )
    return pa.Table.from_pylist(list(rows), schema)


def write_inputs(folder: Path, **tables: Iterable[Mapping]) -> str:
    """Write all input tables to `folder` as Parquet and return its path. Omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in INPUT_TABLES:
        pq.write_table(
            make_input_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def make_input_df(
    spark: SparkSession, table_name: str, rows: Iterable[Mapping]
) -> DataFrame:
    """Build a DataFrame from `rows` with the input table's schema."""
    return spark.createDataFrame(make_input_table(table_name, rows))


def write_stream_file(folder: Path, table_name: str, rows: Iterable[Mapping]) -> None:
    """Add a Parquet file to a streaming source directory, with a later mtime than existing files."""
    folder.mkdir(parents=True, exist_ok=True)
    file_index = len(list(folder.iterdir()))
    path = folder / f"{file_index}.parquet"
    pq.write_table(make_input_table(table_name, rows), path)
    os.utime(path, (at(file_index).timestamp(),) * 2)


def make_event(event_id: int, topic: str, seconds: float, **fields) -> dict:
    """Build an on-time event for patient 'p'. Pass `topic` without the 'health.' prefix."""
    timestamps = {"event_time": at(seconds), "received_at": at(seconds)}
    return {
        "event_id": event_id,
        "topic": f"health.{topic}",
        "patient_id": "p",
        **timestamps,
        **fields,
    }


def as_message(event: Mapping) -> dict:
    """Convert an event to a message with a JSON payload, truncating event time to milliseconds."""
    payload = {name: value for name, value in event.items() if name not in _ENVELOPE}
    if event["event_time"]:
        payload["timestamp"] = f"{event['event_time']:%Y-%m-%dT%H:%M:%S.%f}"[:-3] + "Z"
    return {
        "message_id": event["event_id"],
        "topic": event["topic"],
        "payload": json.dumps(payload),
        "received_at": event["received_at"],
    }


def read_input(data_dir: str, table_name: str) -> list[dict]:
    """Read an input table as a list of dictionaries."""
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def records(df: DataFrame) -> list[dict]:
    """Collect a DataFrame as a list of dictionaries, with timestamps in UTC."""
    return df.toArrow().to_pylist()


def evaluate_expression(
    spark: SparkSession, value: Column, schema: str, rows: Iterable[tuple]
) -> list:
    """Evaluate the column expression `value` for each row in `rows`."""
    return (
        create_literal_df(spark, rows, schema)
        .select(value)
        .toArrow()
        .column(0)
        .to_pylist()
    )


def sql_database(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with the input tables registered as views."""
    conn = duckdb.connect()
    conn.sql("SET TimeZone = 'UTC'")
    for name in INPUT_TABLES:
        conn.register(name, pq.read_table(f"{data_dir}/{name}.parquet"))
    return conn


def run_reference_sql(
    query_name: str, data_dir: str, events_table: str = "sensor_events"
) -> pa.Table:
    """Run a query's reference SQL in DuckDB and return the result as an Arrow table."""
    with sql_database(data_dir) as conn:
        return conn.sql(build_statement(query_name, events_table)).to_arrow_table()


def _sort_key(value) -> tuple:
    if isinstance(value, list | tuple):
        return (1, [_sort_key(item) for item in value])
    if isinstance(value, float):
        return (1, float(f"{value:.6g}"))
    if isinstance(value, datetime):
        return (1, value.astimezone(UTC))
    return (0,) if value is None else (1, value)


def _values_match(left, right) -> bool:
    if isinstance(left, list | tuple) and isinstance(right, list | tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9)
    return _sort_key(left) == _sort_key(right)


def assert_same_rows(actual: Iterable[Mapping], expected: Iterable[Mapping]) -> None:
    """Assert that rows match in any order, tolerating rounding errors in floating-point sums."""
    actual, expected = (
        sorted((tuple(row.items()) for row in rows), key=_sort_key)
        for rows in (actual, expected)
    )
    for actual_row, expected_row in zip(actual, expected):
        assert actual_row == expected_row or _values_match(
            actual_row, expected_row
        ), f"\n  actual: {dict(actual_row)}\nexpected: {dict(expected_row)}"
    assert len(actual) == len(expected)


def assert_matches_sql(
    df: DataFrame, query_name: str, data_dir: str, events_table: str = "sensor_events"
) -> None:
    """Assert that `df` matches a query's reference SQL on the columns that the SQL returns."""
    expected = run_reference_sql(query_name, data_dir, events_table)
    assert_same_rows(records(df.select(expected.column_names)), expected.to_pylist())
