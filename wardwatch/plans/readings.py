"""Queries that join sensor events into readings and apply rule-based scoring."""

from pyspark.sql import DataFrame, SparkSession

from wardwatch.functions.grading import risk_level, rule_forecast
from wardwatch.monitoring import matches
from wardwatch.monitoring.readings import (
    READING_COLUMNS,
    READING_KEY,
    deduplicate_vitals,
)
from wardwatch.monitoring.scoring import with_rule_status
from wardwatch.plans import archive


def interval_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each vitals event to the same patient's other events within ten seconds, if any."""
    return matches.matches(archive.events(spark, data_dir))


def interval_join_all_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each vitals event to every combination of matches from the four other sensors."""
    return matches.combinations(archive.events(spark, data_dir))


def enrich_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert one reading per patient and vitals time, enriched with each sensor's nearest event."""
    readings = archive.readings(spark, data_dir).selectExpr(*READING_COLUMNS)
    return archive.create_monitor_store(spark).readings.upsert(readings).read()


def reading_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's status under the serving thresholds, with its risk score and level."""
    graded = with_rule_status(archive.readings(spark, data_dir))
    risk_level_col = risk_level().alias("risk_level")
    return graded.select(*READING_KEY, "rule_status", "risk_score", risk_level_col)


def reading_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's alert type and severity."""
    scored = archive.scored(spark, data_dir)
    return scored.select(*READING_KEY, "alert_type", "alert_severity", "low_battery")


def alert_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the staff-facing alert message for each reading."""
    return archive.scored(spark, data_dir).select(
        *READING_KEY, "alert_type", "alert_message"
    )


def rule_heart_rate_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each reading's rule-based heart rate forecast, used when no model is available."""
    return deduplicate_vitals(archive.events(spark, data_dir)).select(
        *READING_KEY, "heart_rate", rule_forecast().alias("predicted_next_heart_rate")
    )
