"""Validate that the monitoring tables exist, are non-empty and contain the enriched columns."""

import logging
from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from wardwatch.monitoring.store import MonitorStore
from wardwatch.runtime import run_concurrently, create_literal_df
from wardwatch.sources.table import Table

logger = logging.getLogger(__name__)

PASS, FAIL, INFO = "PASS", "FAIL", "INFO"

_REPORT_SCHEMA = "table_name string, column_name string, row_count bigint, filled_count bigint, outcome string"


def validate(store: MonitorStore) -> DataFrame:
    """Return one row per checked column. Nulls are allowed; an empty alerts table reports INFO."""
    checks = [
        partial(
            _validate_table,
            store.readings,
            ["predicted_status", "risk_score", "is_anomaly"],
        ),
        partial(_validate_table, store.latest_status, ["predicted_next_heart_rate"]),
        partial(_validate_table, store.registry, ["sensor_id"]),
        partial(_validate_table, store.minutes, ["avg_heart_rate"]),
        partial(_validate_table, store.alerts, ["alert_type"], if_empty=INFO),
    ]
    report_rows = (
        row for rows in run_concurrently(store.spark, checks) for row in rows
    )
    return create_literal_df(store.spark, report_rows, _REPORT_SCHEMA)


def count_patient_rows(store: MonitorStore) -> DataFrame:
    """Count rows per patient across the stored tables to detect missing or duplicate records."""
    tables_by_metric = {
        "reading_count": store.readings,
        "alert_count": store.alerts,
        "minute_count": store.minutes,
        "sensor_count": store.registry,
        "notification_count": store.notification_log,
    }
    dfs = [
        *(
            tables_by_metric[name].read().selectExpr("patient_id", f"true AS {name}")
            for name in tables_by_metric
        ),
        store.minutes.read().selectExpr("patient_id", "reading_count AS in_minute"),
        store.latest_status.read().select(
            "patient_id", "reading_time", "predicted_status"
        ),
    ]
    return (
        reduce(partial(DataFrame.unionByName, allowMissingColumns=True), dfs)
        .groupBy("patient_id")
        .agg(
            *(F.count(name).alias(name) for name in tables_by_metric),
            expr("coalesce(sum(in_minute), 0) AS minute_reading_total"),
            expr("max(reading_time) AS latest_reading_time"),
            expr("max(predicted_status) AS latest_status"),
        )
        .filter("reading_count > 0")
    )


def _validate_table(
    table: Table, columns: Sequence[str], if_empty: str = FAIL
) -> list[tuple]:
    table_name = table.path.rpartition("/")[2]
    if not table.exists():
        logger.warning("Table %s is missing.", table_name)
        return [(table_name, column, 0, 0, FAIL) for column in columns]
    df = table.read()
    present_cols = [column for column in columns if column in df.columns]
    row_count, *non_null_counts = df.selectExpr(
        *(f"count({field})" for field in ("*", *present_cols))
    ).first()
    outcome = PASS if row_count else if_empty
    report = [
        (table_name, column, row_count, count, outcome)
        for column, count in zip(present_cols, non_null_counts)
    ]
    for column in columns:
        if column not in present_cols:
            logger.warning("Table %s lacks the column %s.", table_name, column)
            report.append((table_name, column, row_count, 0, FAIL))
    return report
