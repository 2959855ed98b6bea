"""Reports on patients, sensor health and rule accuracy."""

from pyspark.sql import DataFrame, SparkSession

from wardwatch.datasets import training_sets
from wardwatch.datasets.study import Study
from wardwatch.ml import baselines, metrics
from wardwatch.monitoring import reports, sensor_health
from wardwatch.monitoring.readings import deduplicate_vitals
from wardwatch.monitoring.scoring import with_rule_status
from wardwatch.plans import archive


def vital_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often each patient's vitals fall in each clinical band, with the band's colour."""
    return reports.vital_bands(archive.readings(spark, data_dir))


def alert_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each patient's serious alerts into episodes that staff can review as one incident."""
    return reports.alert_episodes(archive.alerts(spark, data_dir))


def patient_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize time monitored, vitals, statuses and status changes per patient and day."""
    return reports.daily_summary(with_rule_status(archive.readings(spark, data_dir)))


def approximate_daily_vitals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the distinct patient count and heart rate distribution per day."""
    return reports.fleet_overview(archive.events(spark, data_dir))


def late_event_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events that exceed the 30-second allowed lateness, per topic and day."""
    return sensor_health.summarize_lateness(archive.events(spark, data_dir))


def sensor_match_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how often readings use a matched event instead of defaults, per patient and sensor."""
    return sensor_health.summarize_match_coverage(archive.events(spark, data_dir))


def unreported_falls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find detected falls that were not joined to any reading and so raised no alert."""
    return sensor_health.find_unreported_falls(archive.events(spark, data_dir))


def sensor_silences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find gaps of more than a minute in each sensor's events."""
    return sensor_health.find_sensor_gaps(archive.events(spark, data_dir))


def low_battery_spells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each sensor's low-battery periods and recharge times."""
    return sensor_health.find_low_battery_periods(archive.events(spark, data_dir))


def status_rule_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the confusion matrix of the serving thresholds against the training bands."""
    return baselines.rule_set_confusion_matrix(archive.readings(spark, data_dir))


def status_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report accuracy and per-class metrics of the serving thresholds against training bands."""
    return metrics.classification_report(
        baselines.rule_set_confusion_counts(archive.readings(spark, data_dir))
    )


def rule_forecast_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the rule-based heart rate forecast's errors with a naive no-change baseline."""
    return baselines.forecast_errors(
        deduplicate_vitals(archive.events(spark, data_dir))
    )


def rule_anomaly_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the status thresholds alone as a detector of the labelled anomalies."""
    study_df = Study(spark, data_dir).unified(training_sets.ANOMALY_SOURCES)
    return baselines.evaluate_status_as_detector(study_df)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the training and serving distributions of each risk model feature."""
    risk_set = training_sets.risk_set(Study(spark, data_dir))
    return baselines.risk_feature_drift(risk_set, archive.readings(spark, data_dir))
