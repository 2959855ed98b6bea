"""Dashboard panel and lookup queries over the event archive.

Queries for the most recent rows first compute a cutoff time, then join only the events from that
time onwards.
"""

import math
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, desc

from wardwatch.functions.times import DISTANT_PAST, MINUTE, Span, block_start
from wardwatch.monitoring import dashboard, tables
from wardwatch.monitoring.readings import (
    enrich,
    enrich_time_range,
    get_latest_readings,
    reading_keys,
)
from wardwatch.monitoring.scoring import score
from wardwatch.notifications import outbox
from wardwatch.plans import archive
from wardwatch.runtime import (
    materialize,
    materialize_with_metrics,
    run_concurrently,
    work_folder,
)
from wardwatch.sources.inputs import read_table

DEFAULT_PATIENT_ID = "pt-0000001"
REQUESTED_SEVERITIES = ("critical", "High")
# Pages across all patients try this many recent minutes or vitals events before the full archive.
RECENT_MINUTES = 1_000
RECENT_VITALS = 5_000


def _read_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "patient_roster")


def _get_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    return score(get_latest_readings(archive.events(spark, data_dir)))


def _score_recent_minutes(
    events: DataFrame, max_minutes: int, target_vitals: float = math.inf
) -> DataFrame:
    """Score the latest `max_minutes` minutes with readings, or fewer if `target_vitals` is met."""
    by_minute = reading_keys(events).groupBy(
        block_start("reading_time", MINUTE).alias("start")
    )
    cutoff, vitals_count = DISTANT_PAST, 0
    for minute_start, row_count in (
        by_minute.count().orderBy(desc("start")).take(max_minutes)
    ):
        if vitals_count < target_vitals:
            cutoff = minute_start
            vitals_count = vitals_count + row_count
    return score(enrich_time_range(events, Span(cutoff)))


def _get_recent_page(
    spark: SparkSession,
    data_dir: str,
    build_page: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Build a page from recent scored readings, falling back to all readings if it is not full."""
    events = archive.events(spark, data_dir)
    roster = _read_roster(spark, data_dir)
    recent_page = build_page(
        _score_recent_minutes(events, RECENT_MINUTES, RECENT_VITALS), roster
    )
    page_df, row_count = materialize_with_metrics(recent_page, count("*"))
    return (
        page_df
        if row_count == dashboard.PAGE_SIZE
        else build_page(score(enrich(events)), roster)
    )


def patient_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one card per roster patient with the latest status, or a placeholder if none."""
    return dashboard.patient_cards(
        _get_latest_status(spark, data_dir), _read_roster(spark, data_dir)
    )


def roster_latest_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full latest status record for each roster patient with a reading."""
    return dashboard.get_roster_latest_status(
        _get_latest_status(spark, data_dir), _read_roster(spark, data_dir)
    )


def patient_latest_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert each patient's latest status, then look up a known and an unknown patient."""
    store = archive.create_monitor_store(spark)
    store.latest_status.upsert(
        tables.latest_status(_get_latest_status(spark, data_dir))
    )
    return dashboard.get_patient_latest_status(store, DEFAULT_PATIENT_ID, "pt-unknown")


def high_risk_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return roster patients whose latest reading is high risk or raised a serious alert."""
    return dashboard.high_risk_patients(
        _get_latest_status(spark, data_dir), _read_roster(spark, data_dir)
    )


def recent_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 20 readings across all roster patients."""
    return _get_recent_page(spark, data_dir, dashboard.recent_readings)


def recent_readings_per_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 20 readings for each roster patient."""
    scored = archive.scored(spark, data_dir)
    return dashboard.recent_readings_per_patient(scored, _read_roster(spark, data_dir))


def recent_alerts(
    spark: SparkSession, data_dir: str, severity: str | None = None
) -> DataFrame:
    """Return the latest 20 serious alerts across roster patients, optionally of one `severity`."""

    def build_page(scored: DataFrame, roster: DataFrame) -> DataFrame:
        filtered = (
            dashboard.filter_by_severity(scored, severity) if severity else scored
        )
        return dashboard.recent_alerts(tables.alerts(filtered), roster)

    return _get_recent_page(spark, data_dir, build_page)


def recent_critical_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 20 CRITICAL alerts, applying the filter before the limit."""
    return recent_alerts(spark, data_dir, "CRITICAL")


def recent_alerts_by_severity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter the latest 20 alerts by requested severity, applying the limit before the filter."""
    return dashboard.match_requested_severities(
        recent_alerts(spark, data_dir), REQUESTED_SEVERITIES
    )


def patient_history(
    spark: SparkSession,
    data_dir: str,
    patient_id: str = DEFAULT_PATIENT_ID,
    limit: int = 50,
) -> DataFrame:
    """Return a patient's latest readings with status, forecast and alert."""
    events = dashboard.filter_by_patient(archive.events(spark, data_dir), patient_id)
    return dashboard.patient_history(
        _score_recent_minutes(events, limit), patient_id, limit
    )


def patient_recent_metrics(
    spark: SparkSession,
    data_dir: str,
    patient_id: str = DEFAULT_PATIENT_ID,
    limit: int = 20,
) -> DataFrame:
    """Return a patient's latest per-minute aggregates."""
    events = dashboard.filter_by_patient(archive.events(spark, data_dir), patient_id)
    minute_metrics = tables.minute_metrics(_score_recent_minutes(events, limit))
    return dashboard.patient_minutes(minute_metrics, patient_id, limit)


def sensor_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first 100 sensors in the registry."""
    return dashboard.sensor_list(
        tables.sensor_registry(archive.scored(spark, data_dir))
    )


def recent_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest 20 notification log entries."""
    audience = archive.get_notification_audience(spark, data_dir)
    alerts = archive.alerts(spark, data_dir).select(
        "patient_id", "alert_time", "alert_type", "alert_severity", "risk_score"
    )
    log = outbox.log_entries(outbox.select_notifications(alerts, audience), audience)
    return dashboard.recent_notifications(log)


def publish_dashboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the monitoring tables, publish the panels from them, and return the statistics."""
    store = archive.create_monitor_store(spark)
    audience = archive.get_notification_audience(spark, data_dir)
    scored = materialize(archive.scored(spark, data_dir))
    notify = partial(
        outbox.notify, store, tables.select_serious_alerts(scored), audience
    )
    run_concurrently(spark, [notify, partial(store.upsert_all, scored)])
    return dashboard.publish(
        store, _read_roster(spark, data_dir), work_folder(spark, "dashboard")
    )
