"""Alert rules that determine the alert type, severity and message for a scored row."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, expr, when

from wardwatch.functions.values import (
    fill_template,
    evaluate_once,
    format_value,
    format_decimal,
)

FALL = "FALL_DETECTED"
ANOMALY = "ANOMALY_DETECTED"
LOW_BATTERY = "LOW_SENSOR_BATTERY"
SERIOUS_LEVELS = ("HIGH", "CRITICAL")
LOW_BATTERY_PERCENT = 15


class AlertRule(NamedTuple):
    """An alert and the SQL condition that triggers it, unless an earlier rule matches."""

    alert_type: str
    severity: str
    condition: str


# Alert rules in order of precedence. A null risk score never meets a threshold.
ALERT_RULES = (
    AlertRule(FALL, "CRITICAL", "fall_detected AND risk_score >= 70"),
    AlertRule(FALL, "HIGH", "fall_detected"),
    AlertRule(
        "EMERGENCY_HEALTH_ALERT",
        "CRITICAL",
        "predicted_status = 'EMERGENCY' OR risk_score >= 85",
    ),
    AlertRule(
        "HIGH_RISK_ALERT", "HIGH", "predicted_status = 'CRITICAL' OR risk_score >= 70"
    ),
    AlertRule(
        "WARNING_HEALTH_ALERT",
        "MEDIUM",
        "predicted_status = 'WARNING' OR risk_score >= 45",
    ),
    AlertRule(ANOMALY, "MEDIUM", "is_anomaly"),
    AlertRule(LOW_BATTERY, "LOW", "low_battery"),
    AlertRule("NO_ALERT", "NONE", "true"),
)

# Staff-facing message templates per alert type, and the notes appended for secondary findings.
MESSAGES = {
    FALL: "Fall detected: patient may require immediate assistance.",
    "EMERGENCY_HEALTH_ALERT": (
        "Emergency alert: SpO2 at {spo2}% and heart rate at {heart_rate} bpm detected."
    ),
    "HIGH_RISK_ALERT": (
        "High risk alert: systolic BP at {systolic_bp} mmHg "
        "and respiratory rate at {respiratory_rate} breaths/min."
    ),
    "WARNING_HEALTH_ALERT": "Warning: heart rate elevated at {heart_rate} bpm. Monitor closely.",
    ANOMALY: "Anomaly detected: sensor values are unusual compared to learned patterns.",
    LOW_BATTERY: "Low sensor battery: device battery is below 15%.",
    "NO_ALERT": "No alert.",
}
ANOMALY_NOTE = " Anomaly also detected in sensor readings."
BATTERY_NOTE = " Sensor battery is critically low."


def is_low_battery(level_col: str = "battery_level") -> Column:
    """Return whether the battery is low. A level of 0 or null is treated as unknown, not low."""
    return expr(
        f"coalesce({level_col} < {LOW_BATTERY_PERCENT} AND {level_col} != 0, false)"
    )


def is_serious(level_col: str = "alert_severity") -> Column:
    """Return whether an alert severity or risk level is HIGH or CRITICAL."""
    return col(level_col).isin(*SERIOUS_LEVELS)


def with_alert(df: DataFrame) -> DataFrame:
    """Add low_battery, alert_type and alert_severity.

    The rules read fall_detected, predicted_status, risk_score, is_anomaly and battery_level.
    """
    types, severities, conditions = zip(*ALERT_RULES, strict=True)
    cases = " ".join(
        f"WHEN {condition} THEN {i}" for i, condition in enumerate(conditions)
    )
    return (
        df.withColumn("low_battery", is_low_battery())
        .withColumn("_rule", evaluate_once(expr(f"CASE {cases} END")))
        .selectExpr(
            "*",
            f"array{types}[_rule] AS alert_type",
            f"array{severities}[_rule] AS alert_severity",
        )
        .drop("_rule")
    )


def _format_vital(name: str) -> Column:
    return format_decimal(name) if name == "spo2" else format_value(name)


def alert_message() -> Column:
    """Build the alert message for a row from `with_alert`, interpolating its vitals."""
    message_cases = [
        when(
            expr(f"alert_type = '{alert_type}'"), fill_template(template, _format_vital)
        )
        for alert_type, template in MESSAGES.items()
    ]
    return concat(
        coalesce(*message_cases),
        expr(f"IF(is_anomaly AND alert_type != '{ANOMALY}', '{ANOMALY_NOTE}', '')"),
        expr(
            f"IF(low_battery AND alert_type != '{LOW_BATTERY}', '{BATTERY_NOTE}', '')"
        ),
    )
