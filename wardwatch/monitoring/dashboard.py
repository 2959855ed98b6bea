"""Dashboard panel and lookup queries over the monitoring tables."""

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrays_zip, coalesce, col, desc, expr, inline, lit

from wardwatch.functions.alerts import is_low_battery, is_serious
from wardwatch.functions.times import format_utc
from wardwatch.functions.values import is_not_blank
from wardwatch.monitoring.store import MonitorStore
from wardwatch.monitoring.tables import LATEST_COLUMNS
from wardwatch.operators.ranking import first_n_rows, top_n_per_key
from wardwatch.runtime import run_concurrently
from wardwatch.sources.table import Table

PAGE_SIZE = 20
ALERTS_ON_DASHBOARD = 10
SENSORS_ON_DASHBOARD = 25


def get_roster_patients(roster: DataFrame) -> DataFrame:
    """Return the distinct, trimmed, non-blank patient ids in the manually maintained roster."""
    non_blank = roster.filter(is_not_blank("patient_id"))
    return non_blank.selectExpr("trim(patient_id) AS patient_id").distinct()


def filter_by_roster(df: DataFrame, roster: DataFrame) -> DataFrame:
    """Keep only rows for patients on the roster."""
    return df.join(get_roster_patients(roster), "patient_id", "left_semi")


def filter_by_patient(df: DataFrame, patient_id: str) -> DataFrame:
    """Keep only rows for the given patient."""
    return df.filter(col("patient_id") == patient_id)


def filter_by_severity(alerts: DataFrame, severity: str) -> DataFrame:
    """Keep only alerts with the given severity. The argument is case-insensitive."""
    return alerts.filter(col("alert_severity") == severity.upper())


def newest(df: DataFrame, time_col: str, limit: int = PAGE_SIZE) -> DataFrame:
    """Return the latest rows with their `position`, breaking ties by patient id."""
    return first_n_rows(df, [desc(time_col), "patient_id"], limit)


def get_latest_per_roster_patient(
    df: DataFrame, roster: DataFrame, time_col: str, limit: int = PAGE_SIZE
) -> DataFrame:
    """Return the latest rows per roster patient. Taking the top N first avoids a skewed join."""
    return filter_by_roster(
        top_n_per_key(df, ["patient_id"], [time_col], limit), roster
    )


def get_latest_across_roster(
    df: DataFrame, roster: DataFrame, time_col: str, limit: int = PAGE_SIZE
) -> DataFrame:
    """Return the latest rows across all roster patients."""
    return newest(
        get_latest_per_roster_patient(df, roster, time_col, limit), time_col, limit
    )


def _is_high_risk() -> Column:
    return is_serious("alert_severity") | is_serious("risk_level")


def patient_cards(latest_status: DataFrame, roster: DataFrame) -> DataFrame:
    """Build one card per roster patient, with status WAITING until the first reading arrives."""
    return (
        get_roster_patients(roster)
        .join(latest_status, "patient_id", "left")
        .select(
            "patient_id",
            expr("coalesce(predicted_status, 'WAITING') AS status"),
            expr("coalesce(risk_score, 0D) AS risk_score"),
            "risk_level",
            "heart_rate",
            "spo2",
            "temperature",
            "alert_type",
            "alert_severity",
            is_low_battery().alias("low_battery"),
            coalesce(format_utc("reading_time"), lit("")).alias("reading_time_text"),
        )
    )


def get_roster_latest_status(latest_status: DataFrame, roster: DataFrame) -> DataFrame:
    """Return the full latest status record for each roster patient who has one."""
    return filter_by_roster(latest_status, roster).selectExpr(*LATEST_COLUMNS)


def get_patient_latest_status(store: MonitorStore, *patient_ids: str) -> DataFrame:
    """Look up the given patients' latest status, ignoring the roster. Unknown ids are omitted."""
    statuses = store.latest_status.read().filter(col("patient_id").isin(*patient_ids))
    formatted_time = format_utc("reading_time").alias("reading_time_text")
    return statuses.select(
        *LATEST_COLUMNS, "is_anomaly", "anomaly_score", formatted_time
    )


def high_risk_patients(latest_status: DataFrame, roster: DataFrame) -> DataFrame:
    """Return roster patients whose latest reading is high risk or raised a serious alert."""
    return filter_by_roster(latest_status.filter(_is_high_risk()), roster).selectExpr(
        "patient_id",
        "reading_time",
        "predicted_status",
        "risk_score",
        "risk_level",
        "alert_type",
        "alert_severity",
        "alert_message",
    )


def recent_readings(
    scored: DataFrame, roster: DataFrame, limit: int = PAGE_SIZE
) -> DataFrame:
    """Return the latest readings across all roster patients."""
    page = get_latest_across_roster(scored, roster, "reading_time", limit)
    return page.withColumn("reading_time_text", format_utc("reading_time")).selectExpr(
        "position",
        "patient_id",
        "reading_time",
        "reading_time_text",
        "heart_rate",
        "spo2",
        "temperature",
        "systolic_bp",
        "diastolic_bp",
        "respiratory_rate",
        "source_sensor_ids",
        "rule_status",
        "risk_score",
        "alert_severity",
    )


def recent_readings_per_patient(
    scored: DataFrame, roster: DataFrame, limit: int = PAGE_SIZE
) -> DataFrame:
    """Return the latest readings for each roster patient."""
    return get_latest_per_roster_patient(
        scored, roster, "reading_time", limit
    ).selectExpr(
        "patient_id",
        "position",
        "reading_time",
        "heart_rate",
        "spo2",
        "temperature",
        "systolic_bp",
        "diastolic_bp",
        "respiratory_rate",
        "glucose_level",
        "rule_status",
    )


def recent_alerts(
    alerts: DataFrame, roster: DataFrame, limit: int = PAGE_SIZE
) -> DataFrame:
    """Return the latest serious alerts across all roster patients."""
    page = get_latest_across_roster(alerts, roster, "alert_time", limit)
    return page.withColumn("alert_time_text", format_utc("alert_time")).selectExpr(
        "position",
        "patient_id",
        "alert_time",
        "alert_time_text",
        "alert_type",
        "alert_severity",
        "alert_message",
        "heart_rate",
        "spo2",
        "temperature",
    )


def match_requested_severities(
    alerts: DataFrame, severities: Sequence[str]
) -> DataFrame:
    """Return the `recent_alerts` rows matching each `requested` severity (case-insensitive)."""
    normalized = lit([severity.upper() for severity in severities])
    severity_pairs = inline(arrays_zip(lit(list(severities)), normalized)).alias(
        "requested", "wanted"
    )
    return (
        alerts.select("*", severity_pairs)
        .filter("alert_severity = wanted")
        .selectExpr(
            "requested",
            "position",
            "patient_id",
            "alert_time",
            "alert_type",
            "alert_severity",
            "alert_message",
        )
    )


def patient_history(scored: DataFrame, patient_id: str, limit: int = 50) -> DataFrame:
    """Return a patient's latest readings with their status, forecast and alert."""
    return newest(
        filter_by_patient(scored, patient_id), "reading_time", limit
    ).selectExpr(
        "position",
        "patient_id",
        "reading_time",
        "heart_rate",
        "spo2",
        "temperature",
        "systolic_bp",
        "diastolic_bp",
        "respiratory_rate",
        "glucose_level",
        "steps",
        "fall_detected",
        "battery_level",
        "rule_status",
        "risk_score",
        "alert_type",
        "predicted_next_heart_rate",
    )


def patient_minutes(
    minute_metrics: DataFrame, patient_id: str, limit: int = PAGE_SIZE
) -> DataFrame:
    """Return a patient's latest per-minute metrics."""
    page = newest(filter_by_patient(minute_metrics, patient_id), "window_start", limit)
    return page.selectExpr("position", *minute_metrics.columns)


def sensor_list(registry: DataFrame, limit: int = 100) -> DataFrame:
    """Return the first `limit` sensors, ordered by id."""
    page = first_n_rows(registry, ["sensor_id"], limit)
    return page.withColumn(
        "last_reading_text", format_utc("last_reading_time")
    ).selectExpr(
        "position",
        "sensor_id",
        "patient_id",
        "sensor_type",
        "topic",
        "battery_level",
        "last_status",
        "last_reading_text",
    )


def recent_notifications(log: DataFrame, limit: int = PAGE_SIZE) -> DataFrame:
    """Return the latest notification log entries."""
    page = newest(log, "sent_at", limit)
    return page.withColumn("sent_at_text", format_utc("sent_at")).selectExpr(
        "position",
        "patient_id",
        "sent_at_text",
        "alert_type",
        "alert_severity",
        "recipient_email",
        "subject",
        "status",
    )


def delivery_outcomes(delivery_log: DataFrame, limit: int = PAGE_SIZE) -> DataFrame:
    """Return the latest notification outcomes. A notification fails if any of its emails fails."""
    notification_key = (
        "patient_id",
        "sent_at",
        "alert_type",
        "alert_severity",
        "subject",
    )
    outcomes = delivery_log.filter("status != 'sending'").groupBy(*notification_key)
    outcomes = outcomes.agg(
        expr(
            "concat_ws(', ', sort_array(collect_set(recipient_email))) AS recipient_email"
        ),
        expr("IF(every(status = 'sent'), 'sent', 'failed') AS status"),
        expr("max(error_message) AS error_message"),
    )
    page = newest(outcomes, "sent_at", limit).withColumn(
        "sent_at_text", format_utc("sent_at")
    )
    return page.selectExpr(
        "position",
        "patient_id",
        "sent_at_text",
        "alert_type",
        "alert_severity",
        "recipient_email",
        "subject",
        "status",
        "error_message",
    )


def statistics(store: MonitorStore, roster: DataFrame) -> DataFrame:
    """Return the summary counts as a single row. A missing notification log counts as empty."""
    roster_status = filter_by_roster(store.latest_status.read(), roster)
    log = store.notification_log
    metric_sources = {
        "patients_configured": get_roster_patients(roster),
        "patients_with_latest_status": roster_status,
        "high_risk_patients": roster_status.filter(_is_high_risk()),
        "sensor_readings_count": store.readings.read(),
        "patient_alerts_count": store.alerts.read(),
        "sensor_metadata_count": store.registry.read(),
        "email_alert_log_count": log.read() if log.exists() else roster_status.limit(0),
    }
    tagged = (
        df.selectExpr(f"{tag} AS tag") for tag, df in enumerate(metric_sources.values())
    )
    return reduce(DataFrame.union, tagged).selectExpr(
        *(f"count_if(tag = {tag}) AS {name}" for tag, name in enumerate(metric_sources))
    )


def publish(store: MonitorStore, roster: DataFrame, output_dir: str) -> DataFrame:
    """Overwrite the five panel tables under `output_dir` and return the stored statistics."""
    panels = {
        "statistics": statistics(store, roster),
        "patient_cards": patient_cards(store.latest_status.read(), roster),
        "recent_alerts": recent_alerts(
            store.alerts.read(), roster, ALERTS_ON_DASHBOARD
        ),
        "recent_readings": recent_readings(store.readings.read(), roster),
        "sensor_list": sensor_list(store.registry.read(), SENSORS_ON_DASHBOARD),
    }
    tables = {name: Table(store.spark, f"{output_dir}/{name}") for name in panels}
    run_concurrently(
        store.spark, (partial(tables[name].replace, panels[name]) for name in panels)
    )
    return tables["statistics"].read()
