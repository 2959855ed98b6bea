"""Shared inputs and helpers for queries over the event archive."""

from pyspark.sql import DataFrame, SparkSession

from wardwatch.monitoring import tables
from wardwatch.monitoring.readings import enrich
from wardwatch.monitoring.scoring import score
from wardwatch.monitoring.store import MonitorStore
from wardwatch.notifications.policy import Audience
from wardwatch.runtime import work_folder
from wardwatch.sources.inputs import read_table


def events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the archived sensor events."""
    return read_table(spark, data_dir, "sensor_events")


def readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build enriched readings from all archived events."""
    return enrich(events(spark, data_dir))


def scored(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all readings with rule-based scores."""
    return score(readings(spark, data_dir))


def alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scored readings that raise a serious alert."""
    return tables.select_serious_alerts(scored(spark, data_dir))


def get_notification_audience(spark: SparkSession, data_dir: str) -> Audience:
    """Load the notification recipients and alert preferences from the doctors table."""
    return Audience.of(read_table(spark, data_dir, "doctors"))


def create_monitor_store(spark: SparkSession) -> MonitorStore:
    """Create an empty store of monitoring tables in a working directory."""
    return MonitorStore(spark, work_folder(spark, "monitor"))
