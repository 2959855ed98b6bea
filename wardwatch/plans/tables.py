"""Queries that build, backfill, migrate and validate the monitoring tables."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from wardwatch.functions.grading import GRADED_VITALS
from wardwatch.monitoring import repair, retention, tables
from wardwatch.monitoring.readings import (
    READING_KEY,
    SOURCE_COLUMNS,
    enrich,
    get_latest_readings,
)
from wardwatch.monitoring.scoring import score, with_rule_status
from wardwatch.monitoring.store import upsert_changes
from wardwatch.monitoring.validation import validate
from wardwatch.operators.ranking import top_row_per_key
from wardwatch.plans import archive
from wardwatch.runtime import materialize
from wardwatch.sources.messages import is_late

# The readings table has recorded its source sensors since this time.
SOURCES_RECORDED_SINCE = "TIMESTAMP '2025-01-01 00:00:00Z'"
RETENTION_AS_OF = datetime(2026, 1, 1, tzinfo=UTC)

BACKFILL_COLUMNS = (
    *READING_KEY,
    "source_sensor_ids",
    *GRADED_VITALS,
    "steps",
    "fall_detected",
    "skin_temperature",
    "battery_level",
    "rule_status",
)


def patient_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the alerts table: every HIGH or CRITICAL reading with its message and vitals."""
    table = archive.create_monitor_store(spark).upsert_alerts(
        archive.scored(spark, data_dir)
    )
    return table.read().selectExpr(*tables.ALERT_COLUMNS)


def latest_patient_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the latest-status table: each patient's latest reading with its scores."""
    latest_df = tables.latest_status(
        score(get_latest_readings(archive.events(spark, data_dir)))
    )
    table = upsert_changes(archive.create_monitor_store(spark).latest_status, latest_df)
    return table.read().selectExpr(*tables.LATEST_COLUMNS)


def sensor_registry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the registry table: each sensor's latest patient, type, battery level and status."""
    registry_df = tables.sensor_registry(archive.scored(spark, data_dir))
    table = upsert_changes(archive.create_monitor_store(spark).registry, registry_df)
    return table.read().selectExpr(*tables.REGISTRY_COLUMNS)


def minute_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the table of vitals, risk and serious alert aggregates per patient and minute."""
    metrics_df = tables.minute_metrics(archive.scored(spark, data_dir))
    return (
        upsert_changes(archive.create_monitor_store(spark).minutes, metrics_df)
        .read()
        .drop("processed_at")
    )


def merge_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the latest status from on-time readings, then merge in late-arriving readings."""
    columns = (*READING_KEY, "heart_rate", "spo2", "rule_status", "risk_score")
    readings_df = with_rule_status(archive.readings(spark, data_dir))
    flagged_df = readings_df.select(*columns, is_late("reading_time").alias("delayed"))
    latest_df = materialize(
        top_row_per_key(flagged_df, ["patient_id", "delayed"], ["reading_time"])
    )
    table = archive.create_monitor_store(spark).latest_status
    table.upsert(latest_df.filter("NOT delayed").drop("delayed"))
    return repair.merge_latest(table, latest_df.filter("delayed").drop("delayed"))


def backfill_late_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write readings from on-time events, then backfill the readings affected by late events."""
    events_df = archive.events(spark, data_dir)
    initial_df = with_rule_status(enrich(events_df.filter(~is_late()))).selectExpr(
        *BACKFILL_COLUMNS
    )
    table = archive.create_monitor_store(spark).readings.upsert(initial_df)
    affected_df = with_rule_status(
        repair.readings_touched_by(events_df.filter(is_late()), events_df)
    )
    return repair.upsert_differences(table, affected_df.selectExpr(*BACKFILL_COLUMNS))


def upgrade_readings_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write legacy readings, add the source sensor columns, then append the newer readings."""
    readings_df = materialize(
        archive.readings(spark, data_dir).selectExpr(
            *READING_KEY, *SOURCE_COLUMNS, *GRADED_VITALS, "battery_level"
        )
    )
    table = archive.create_monitor_store(spark).readings
    table.append(
        readings_df.filter(f"reading_time < {SOURCES_RECORDED_SINCE}").drop(
            *SOURCE_COLUMNS
        )
    )
    table.add_columns(readings_df.selectExpr(*SOURCE_COLUMNS).schema)
    table.append(readings_df.filter(f"reading_time >= {SOURCES_RECORDED_SINCE}"))
    return table.read().selectExpr(*readings_df.columns)


def validate_monitor_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five monitoring tables and check for empty tables and missing enriched columns."""
    store = archive.create_monitor_store(spark)
    store.upsert_all(materialize(archive.scored(spark, data_dir)))
    return validate(store)


def expire_stored_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five tables, expire old readings and alerts, and report what is retained."""
    store = archive.create_monitor_store(spark)
    store.upsert_all(materialize(archive.scored(spark, data_dir)))
    return retention.apply_retention(store, RETENTION_AS_OF)
