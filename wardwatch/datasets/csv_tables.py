"""Read study tables from CSV files, resolving columns from each file's header."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from wardwatch.functions.values import parse_number
from wardwatch.operators.joins import look_up, total_bytes
from wardwatch.runtime import materialize, materialize_with_metrics
from wardwatch.schemas import INPUT_TABLES
from wardwatch.sources.csv_records import read_records

logger = logging.getLogger(__name__)

# Accepted header aliases for each spot-check column, in order of preference.
SPOT_CHECK_HEADERS = {
    "pulse": ("Pulse", "pulse", "Heart Rate", "heart_rate"),
    "body_temperature": (
        "Body Temperature",
        "body_temperature",
        "Temperature",
        "temperature",
    ),
    "spo2": ("SpO2", "spo2", "Oxygen Saturation"),
    "status": ("Status", "status"),
}

# Normalize headers to snake_case: 'Heart Rate (bpm)' becomes heart_rate_bpm.
_NORMALIZED_HEADERS_SQL = (
    "transform(header, h -> btrim(regexp_replace(lower(h), '[^a-z0-9]+', '_'), '_'))"
)
_MAX_NAMES_IN_WARNING = 10


def read_csv_table(spark: SparkSession, location: str, table_name: str) -> DataFrame:
    """Read a study table from a CSV file or directory, adding file_name and record_no.

    Records get monotonically increasing ids, and each file is one recording. Unreadable files, as
    defined by `audit.parse_files`, are logged and skipped. Large files are split across tasks.
    """
    files_df, lines_df = read_records(spark, location)
    headers_df = lines_df.groupBy("file_id").agg(
        expr("any_value(IF(record_no = 0, cells, NULL), true) AS header"),
        expr("max(size(cells)) AS widest"),
    )
    is_readable = expr("coalesce(widest <= size(header), false)")
    files_df, size_bytes, unreadable_count = materialize_with_metrics(
        files_df.join(headers_df, "file_id", "left").withColumn(
            "readable", is_readable
        ),
        total_bytes(),
        expr("count_if(NOT readable)"),
    )
    if unreadable_count:
        sample_rows = (
            files_df.filter("NOT readable")
            .select("file_name")
            .take(_MAX_NAMES_IN_WARNING)
        )
        file_names = ", ".join(row.file_name for row in sample_rows)
        logger.warning(
            "%d files in %s are unreadable, such as %s.",
            unreadable_count,
            location,
            file_names,
        )
    schema = INPUT_TABLES[table_name]
    columns = {
        column: parse_number(column) for column in schema if schema[column] == "double"
    }
    columns |= {"row_id": monotonically_increasing_id(), "recording_id": col("file_id")}
    positions_df = _with_column_positions(files_df, table_name).select(
        "file_id", "file_name", "readable", "places"
    )
    records_df = look_up(
        lines_df.filter("record_no > 0"),
        positions_df,
        size_bytes,
        ["file_id"],
        ["record_no"],
    )
    records_df = _select_named_columns(
        records_df.filter("readable"), table_name
    ).orderBy("file_id", "record_no")
    return materialize(
        records_df.withColumns(columns).select(*schema, "file_name", "record_no")
    )


def extract_table_columns(parsed_df: DataFrame, table_name: str) -> DataFrame:
    """Extract a study table's columns from parsed files as strings; missing columns are null."""
    records_df = _with_column_positions(parsed_df, table_name).selectExpr(
        "file_id", "file_name", "places", "posexplode(records) AS (index, cells)"
    )
    return _select_named_columns(
        records_df.withColumn("record_no", col("index") + 1), table_name
    )


def _get_header_aliases(table_name: str) -> Mapping[str, Sequence[str]]:
    if table_name == "spot_checks":
        return SPOT_CHECK_HEADERS
    columns = [
        column
        for column in INPUT_TABLES[table_name]
        if column not in ("row_id", "recording_id")
    ]
    return {column: [column] for column in columns}


def _with_column_positions(files_df: DataFrame, table_name: str) -> DataFrame:
    """Add `places`: the zero-based header position of each column's first matching alias."""

    def build_position_sql(aliases: Sequence[str]) -> str:
        candidates = ", ".join(
            f"nullif(array_position(header, '{alias}'), 0)" for alias in aliases
        )
        return f"int(coalesce({candidates})) - 1"

    if table_name != "spot_checks":
        files_df = files_df.withColumn("header", expr(_NORMALIZED_HEADERS_SQL))
    positions_sql = ", ".join(
        map(build_position_sql, _get_header_aliases(table_name).values())
    )
    return files_df.withColumn("places", expr(f"array({positions_sql})"))


def _select_named_columns(records_df: DataFrame, table_name: str) -> DataFrame:
    column_exprs = (
        f"get(cells, places[{i}]) AS {column}"
        for i, column in enumerate(_get_header_aliases(table_name))
    )
    return records_df.selectExpr(
        "file_id", "file_name", "int(record_no) AS record_no", *column_exprs
    )
