"""Retention job that removes expired readings and alerts from the stored tables."""

from datetime import datetime, timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from wardwatch.functions.times import Span, to_epoch_micros
from wardwatch.monitoring.store import MonitorStore
from wardwatch.runtime import materialize, run_concurrently
from wardwatch.sources.table import Table

READING_RETENTION_DAYS = 30
ALERT_RETENTION_DAYS = 90


def apply_retention(
    store: MonitorStore,
    as_of: datetime,
    reading_days: float = READING_RETENTION_DAYS,
    alert_days: float = ALERT_RETENTION_DAYS,
) -> DataFrame:
    """Remove expired readings and alerts, and return per-patient row counts for all five tables.

    Each table is rewritten atomically, so an interrupted run loses no data. Its previous load
    folders are then unused, but the library never deletes files: purge all but `Table.folders()`.
    """
    counts_before = materialize(
        _count_rows_per_patient(store).selectExpr(
            "table_name", "patient_id", "n AS rows_before"
        )
    )
    retention_days = {store.readings: reading_days, store.alerts: alert_days}
    delete_tasks = (
        partial(_delete_expired_rows, table, as_of - timedelta(days))
        for table, days in retention_days.items()
    )
    run_concurrently(store.spark, delete_tasks)
    return counts_before.join(
        _count_rows_per_patient(store), ["table_name", "patient_id"], "left"
    ).selectExpr(
        *counts_before.columns, "coalesce(n, 0) AS rows_kept", "oldest AS oldest_kept"
    )


def _delete_expired_rows(table: Table, limit: datetime) -> None:
    cutoff_micros = to_epoch_micros(limit)
    if not table.read(Span(until=cutoff_micros)).isEmpty():
        table.replace(table.read(Span(cutoff_micros)), Span(cutoff_micros))


def _count_rows_per_patient(store: MonitorStore) -> DataFrame:
    time_cols = {
        store.readings: "reading_time",
        store.alerts: "alert_time",
        store.latest_status: "reading_time",
        store.registry: "last_reading_time",
        store.minutes: "window_start",
    }
    counts = (
        table.read()
        .groupBy(lit(table.path.rpartition("/")[2]).alias("table_name"), "patient_id")
        .agg(count("*").alias("n"), F.min(time_col).alias("oldest"))
        for table, time_col in time_cols.items()
    )
    return reduce(DataFrame.union, counts)
