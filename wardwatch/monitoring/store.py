"""Monitoring output tables and the batch job that populates them."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import current_timestamp

from wardwatch.functions.alerts import is_serious
from wardwatch.monitoring import tables
from wardwatch.monitoring.readings import READING_KEY
from wardwatch.operators.joins import broadcast_if_small
from wardwatch.runtime import run_concurrently
from wardwatch.sources.table import Table


def with_processing_time(rows: DataFrame) -> DataFrame:
    """Add a `processed_at` column with the current timestamp."""
    return rows.withColumn("processed_at", current_timestamp())


def upsert_changes(
    table: Table, rows: DataFrame, withdrawn: DataFrame | None = None
) -> Table:
    """Upsert new and changed rows. Unchanged rows keep their `processed_at` timestamp."""
    if table.exists():
        existing_df = _lookup_existing_rows(table.add_columns(rows.schema), rows)
        rows = rows.subtract(existing_df.selectExpr(*rows.columns))
    return table.upsert(with_processing_time(rows), withdrawn=withdrawn)


def _lookup_existing_rows(table: Table, rows: DataFrame) -> DataFrame:
    """Return stored rows with keys in `rows`. Small key sets are broadcast to avoid a shuffle."""
    return table.read().join(
        broadcast_if_small(rows.select(table.key)), table.key, "left_semi"
    )


class MonitorStore:
    """The monitoring tables and notification documents folder under one base location."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self.readings = self._dated_table("sensor_readings", "reading_time")
        self.alerts = self._dated_table("patient_alerts", "alert_time")
        self.latest_status = self._table(
            "patient_latest_status", ["patient_id"], ["reading_time"]
        )
        self.registry = self._table(
            "sensor_metadata", ["sensor_id"], tables.REGISTRY_ORDER
        )
        self.minutes = self._table(
            "patient_minute_metrics", ["patient_id", "window_start"]
        )
        self.notification_log = self._table(
            "email_alert_log", ["patient_id", "sent_at"]
        )
        self.outbox = self._table("outbox", ["patient_id", "sent_at"])
        self.forecasts = self._table("heart_rate_forecasts", READING_KEY)
        self.recent_rates = self._table(
            "recent_heart_rates", ["patient_id"], ["reading_time"]
        )
        self.delivery_log = self._table("delivery_log", ["mail_id"])
        self.quarantine = self._table("rejected_messages", ["message_id"])
        self.journal_folder = f"{location}/events"
        self.documents_folder = f"{location}/documents"
        self.pickup_folder = f"{location}/pickup"

    def upsert_alerts(self, scored_df: DataFrame) -> Table:
        """Upsert alerts from `scored_df` and delete those whose reading is no longer serious."""
        withdrawn = None
        if self.alerts.exists():
            non_serious_df = scored_df.filter(~is_serious()).withColumnRenamed(
                "reading_time", "alert_time"
            )
            withdrawn = _lookup_existing_rows(self.alerts, non_serious_df)
        return upsert_changes(self.alerts, tables.alerts(scored_df), withdrawn)

    def upsert_all(self, scored_df: DataFrame) -> None:
        """Upsert into five tables. `scored_df` must cover whole minutes and is read for each."""
        writes = [
            partial(
                upsert_changes, self.readings, tables.build_readings_table(scored_df)
            ),
            partial(self.upsert_alerts, scored_df),
            partial(
                upsert_changes, self.latest_status, tables.latest_status(scored_df)
            ),
            partial(upsert_changes, self.registry, tables.sensor_registry(scored_df)),
            partial(upsert_changes, self.minutes, tables.minute_metrics(scored_df)),
        ]
        run_concurrently(self.spark, writes)

    def compact(self) -> None:
        """Compact each table's incremental loads to speed up reads after many repairs."""
        run_concurrently(self.spark, (table.compact for table in self.all_tables()))

    def all_tables(self) -> list[Table]:
        """Return every table in the store, including those not yet created."""
        return [value for value in vars(self).values() if isinstance(value, Table)]

    def _dated_table(self, name: str, time_col: str) -> Table:
        return Table(
            self.spark,
            f"{self.location}/{name}",
            ["patient_id", time_col],
            dated_by=time_col,
        )

    def _table(
        self, name: str, key: Sequence[str], version_cols: Sequence[str] = ()
    ) -> Table:
        return Table(self.spark, f"{self.location}/{name}", key, version_cols)
