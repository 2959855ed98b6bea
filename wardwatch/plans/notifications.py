"""Queries that select, throttle and deliver alert notifications to doctors."""

from pyspark.sql import DataFrame, SparkSession

from wardwatch.datasets.study import Study
from wardwatch.monitoring import dashboard
from wardwatch.notifications import delivery, outbox, tuning
from wardwatch.notifications.policy import (
    ALERT_KEY,
    COOLDOWN_KEY,
    DEFAULT_POLICY,
    apply_cooldown,
)
from wardwatch.operators import cooldown
from wardwatch.plans import archive
from wardwatch.runtime import materialize, work_folder
from wardwatch.sources.files import qualify_path

COMPARED_COOLDOWN_MINUTES = (1, 5, 15, 60)
SENDER = "monitor@localhost"


def notify_doctors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select alerts by the doctors' policy, throttle them, write their documents and log them."""
    alerts = archive.alerts(spark, data_dir)
    audience = archive.get_notification_audience(spark, data_dir)
    return outbox.notify(archive.create_monitor_store(spark), alerts, audience)


def notify_cooldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each alert is sent under a five-minute cooldown per patient and alert type."""
    alerts = archive.alerts(spark, data_dir)
    return cooldown.decisions(
        alerts, COOLDOWN_KEY, "alert_time", DEFAULT_POLICY.wait
    ).selectExpr(
        "patient_id",
        "alert_time",
        "alert_type",
        "last_passed_at = alert_time AS sent",
        "last_passed_at AS last_sent_at",
    )


def notify_throttle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each alert's outcome under the cooldown and a global cap of 20 per hour."""
    alerts = archive.alerts(spark, data_dir).select(
        "patient_id", "alert_time", "alert_type"
    )
    return DEFAULT_POLICY.throttle.decisions(materialize(alerts))


def notification_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a named HTML document with a subject line for each alert that passes the cooldown."""
    notifications = apply_cooldown(materialize(archive.alerts(spark, data_dir)))
    return outbox.write_documents(
        notifications, work_folder(spark, "documents")
    ).selectExpr(
        "patient_id",
        "sent_at AS alert_time",
        "file_name",
        "subject",
        "header_color",
        "forecast_text",
        "body",
    )


def notification_recipients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pair each alert that passes the cooldown with every doctor who has an email address."""
    alerts = materialize(
        archive.alerts(spark, data_dir).select(*ALERT_KEY, "alert_severity")
    )
    return outbox.addressed(
        apply_cooldown(alerts), archive.get_notification_audience(spark, data_dir)
    ).select(
        "patient_id",
        "sent_at",
        "doctor_id",
        "alert_type",
        "alert_severity",
        "recipient_email",
    )


def deliver_notifications(spark: SparkSession, data_dir: str) -> DataFrame:
    """Email each notification to its recipients via a pickup folder and return the delivery log."""
    store = archive.create_monitor_store(spark)
    audience = archive.get_notification_audience(spark, data_dir)
    notifications = outbox.select_notifications(
        archive.alerts(spark, data_dir), audience
    )
    transport = delivery.PickupFolderTransport(qualify_path(spark, store.pickup_folder))
    return delivery.deliver(
        notifications, audience, transport, SENDER, store.delivery_log
    )


def recent_delivery_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deliver the notifications and return the outcomes of the latest 20 from the delivery log."""
    return dashboard.delivery_outcomes(deliver_notifications(spark, data_dir))


def cooldown_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare notification counts across cooldown durations, to help reduce alert fatigue."""
    return tuning.compare_cooldowns(
        archive.alerts(spark, data_dir), COMPARED_COOLDOWN_MINUTES
    )


def alert_policy_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the alert rules and policy on study data, where risk and anomaly vary freely."""
    return tuning.backtest(Study(spark, data_dir).unified())
