"""Load source CSV files into the training schema, resolving columns from each file's header."""

import logging
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, when

from wardwatch.datasets.audit import parse_files
from wardwatch.datasets.csv_tables import extract_table_columns
from wardwatch.datasets.study import unify_schema, with_status
from wardwatch.functions.csv_text import is_missing
from wardwatch.runtime import materialize_with_metrics
from wardwatch.sources.table import Table

logger = logging.getLogger(__name__)

RECORD_KEY = ("file_id", "record_no")
LAYOUTS = ("ward_monitoring", "vital_surveys", "wearable_health", "device_targets")
IMPORTED_COLUMNS = (
    *RECORD_KEY,
    "source",
    "heart_rate",
    "spo2",
    "temperature",
    "systolic_bp",
    "diastolic_bp",
    "respiratory_rate",
    "skin_temperature",
    "battery_level",
    "fall_detected",
    "risk_score",
    "status",
)


def study_records(parsed_df: DataFrame) -> DataFrame:
    """Return labelled records from the parsed files whose dataset is in `LAYOUTS`."""

    def extract_records(source: str) -> DataFrame:
        raw_df = extract_table_columns(
            parsed_df.filter(f"dataset = '{source}'"), source
        )
        return unify_schema(raw_df, source, RECORD_KEY)

    return with_status(
        reduce(DataFrame.union, map(extract_records, LAYOUTS))
    ).selectExpr(*IMPORTED_COLUMNS)


def spot_check_records(files_df: DataFrame) -> DataFrame:
    """Return labelled spot-check records, keeping the source's status code as original_status."""
    raw_df = extract_table_columns(
        parse_files(files_df.filter("dataset = 'spot_checks'")), "spot_checks"
    )
    raw_df = raw_df.withColumn(
        "original_status", when(~is_missing(raw_df.status), raw_df.status)
    )
    return with_status(
        unify_schema(raw_df, "spot_checks", [*RECORD_KEY, "original_status"])
    ).selectExpr(
        *RECORD_KEY, "heart_rate", "temperature", "spo2", "original_status", "status"
    )


def import_files(files_df: DataFrame, output_dir: str) -> DataFrame:
    """Upsert the `study_records` of `files_df` into the `records` table, and return that table.

    Unreadable files are recorded in the `unreadable` table and skipped.
    """
    spark = files_df.sparkSession
    parsed_df, unreadable_count = materialize_with_metrics(
        parse_files(files_df.filter(col("dataset").isin(*LAYOUTS))),
        expr("count_if(NOT readable)"),
    )
    if unreadable_count:
        unreadable_df = parsed_df.filter("NOT readable").select(
            "file_id", "dataset", "file_name"
        )
        Table(spark, f"{output_dir}/unreadable", ["file_id"]).upsert(unreadable_df)
        logger.warning(
            "%d files are unreadable; see %s/unreadable.", unreadable_count, output_dir
        )
    return (
        Table(spark, f"{output_dir}/records", RECORD_KEY)
        .upsert(study_records(parsed_df))
        .read()
    )
