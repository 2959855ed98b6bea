"""Transformations that build the monitoring tables from scored readings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, expr, timestamp_micros

from wardwatch.functions.alerts import is_serious
from wardwatch.functions.grading import GRADED_VITALS
from wardwatch.functions.times import MINUTE, block_start
from wardwatch.functions.values import is_not_blank
from wardwatch.monitoring.readings import READING_COLUMNS, READING_KEY, SOURCE_FIELDS
from wardwatch.monitoring.scoring import SCORE_COLUMNS
from wardwatch.operators.ranking import top_row_per_key
from wardwatch.schemas import TOPICS

ALERT_COLUMNS = (
    "patient_id",
    "alert_time",
    "alert_type",
    "alert_severity",
    "alert_message",
    "predicted_status",
    "risk_score",
    "is_anomaly",
    "fall_detected",
    "heart_rate",
    "spo2",
    "temperature",
    "systolic_bp",
    "diastolic_bp",
    "respiratory_rate",
)
BACKGROUND_COLUMNS = (
    "glucose_level",
    "anomaly_type",
    "predicted_next_heart_rate",
    "age",
    "gender",
    "chronic_condition",
    "smoker",
    "medication",
)
LATEST_COLUMNS = (
    *READING_KEY,
    "source_sensor_ids",
    "source_sensor_types",
    *GRADED_VITALS,
    "battery_level",
    "predicted_status",
    "risk_score",
    "risk_level",
    "alert_type",
    "alert_severity",
    "alert_message",
    "predicted_next_heart_rate",
)
REGISTRY_COLUMNS = (
    "sensor_id",
    "patient_id",
    "sensor_type",
    "topic",
    "last_reading_time",
    "battery_level",
    "last_status",
)
# Ordering columns for a sensor's records; the highest values identify the latest record.
REGISTRY_ORDER = ("last_reading_time", "event_id")


def build_readings_table(scored_df: DataFrame) -> DataFrame:
    """Return every reading with its scores."""
    return scored_df.selectExpr(*READING_COLUMNS, *SCORE_COLUMNS)


def select_serious_alerts(scored_df: DataFrame) -> DataFrame:
    """Return HIGH and CRITICAL alerts with all columns needed for a notification."""
    serious_df = scored_df.filter(is_serious()).withColumnRenamed(
        "reading_time", "alert_time"
    )
    return serious_df.selectExpr(*ALERT_COLUMNS, *BACKGROUND_COLUMNS)


def alerts(scored_df: DataFrame) -> DataFrame:
    """Return serious alerts with their message and vitals."""
    return select_serious_alerts(scored_df).selectExpr(*ALERT_COLUMNS)


def latest_status(scored_df: DataFrame) -> DataFrame:
    """Return the latest reading for each patient."""
    status_df = scored_df.selectExpr(*LATEST_COLUMNS, "is_anomaly", "anomaly_score")
    return top_row_per_key(status_df, ["patient_id"], ["reading_time"])


def sensor_registry(scored_df: DataFrame) -> DataFrame:
    """Return the latest record for each sensor, including the `event_id` tiebreaker."""
    stack_args = ", ".join(
        ", ".join(
            [f"'{topic.name}'", *(f"{topic.prefix}_{name}" for name in SOURCE_FIELDS)]
        )
        for topic in TOPICS
    )
    unpivoted_df = scored_df.selectExpr(
        "patient_id",
        "reading_time AS last_reading_time",
        "predicted_status AS last_status",
        f"stack({len(TOPICS)}, {stack_args}) AS (topic, {', '.join(SOURCE_FIELDS)})",
    )
    sensors_df = unpivoted_df.filter(is_not_blank("sensor_id")).selectExpr(
        *REGISTRY_COLUMNS, "event_id"
    )
    return top_row_per_key(sensors_df, ["sensor_id"], REGISTRY_ORDER)


def minute_metrics(scored_df: DataFrame) -> DataFrame:
    """Aggregate vitals, risk and serious alerts per patient in one-minute tumbling windows."""
    window_start = timestamp_micros(block_start("reading_time", MINUTE))
    return scored_df.groupBy("patient_id", window_start.alias("window_start")).agg(
        expr("count(*) AS reading_count"),
        expr("round(avg(heart_rate), 2) AS avg_heart_rate"),
        expr("round(min(spo2), 2) AS min_spo2"),
        expr("round(max(temperature), 2) AS max_temperature"),
        expr("max(systolic_bp) AS max_systolic_bp"),
        expr("max(risk_score) AS max_risk_score"),
        count_if(is_serious()).alias("high_or_critical_alerts"),
    )
