"""Boundary value tests for the clinical rules."""

import pytest

from tests.support import evaluate_expression, records
from wardwatch.functions import grading
from wardwatch.functions.alerts import alert_message, with_alert
from wardwatch.runtime import create_literal_df

# Input values for each vital, grouped by expected grade (0 to 3).
SERVING_CASES = {
    "heart_rate": (
        [60, 100, None],
        [50, 59, 101, 130],
        [40, 49, 131, 150],
        [39, 151, -1],
    ),
    "spo2": ([95, 140], [90, 94.5], [85, 89.9], [84.9]),
    "temperature": ([36, 37.8], [35, 35.95, 37.85, 38.9], [39, 39.95], [34.9, 40]),
    "systolic_bp": ([80, 140], [141, 160], [161, 200], [79, 201]),
    "diastolic_bp": ([50, 90], [91, 100], [101, 130], [49, 131]),
    "respiratory_rate": ([12, 20], [10, 11, 21, 30], [8, 9, 31, 35], [7, 36]),
    "glucose_level": ([50, 140], [140.1, 180], [180.5, 250], [49.9, 250.1]),
}
TRAINING_CASES = {
    "heart_rate": ([60, 100], [50, 59, 101, 130], [40, 49, 131, 150], [39, 100.5, 151]),
    "spo2": ([95, 140], [90, 94], [85, 89], [84, 89.5, 94.5]),
    "temperature": (
        [36, 37.8],
        [35, 35.9, 37.9, 38.9],
        [39, 39.9],
        [35.95, 37.85, 39.95],
    ),
    "systolic_bp": ([90, 140], [80, 89, 140.5, 160.5], [161, 200], [79, 201]),
    "diastolic_bp": ([60, 90], [50, 59, 91, 100.5], [101, 130], [49, 131]),
    "respiratory_rate": ([12, 20], [10, 11, 21, 30], [8, 9, 31, 35], [7, 20.5, 36]),
    "glucose_level": ([70, 140], [50, 69, 141, 180.5], [181, 250], [49, 251]),
}
ALERT_INPUTS = {
    "fall_detected boolean": False,
    "predicted_status string": "NORMAL",
    "risk_score double": 20,
    "is_anomaly boolean": False,
    "battery_level double": 90,
    "heart_rate int": 105,
    "spo2 double": 97,
    "systolic_bp int": 140,
    "respiratory_rate int": None,
}


@pytest.mark.parametrize("vital", grading.GRADED_VITALS)
@pytest.mark.parametrize(
    ("rule", "cases"),
    [(grading.threshold_grade, SERVING_CASES), (grading.band_grade, TRAINING_CASES)],
    ids=["serving", "training"],
)
def test_grades_at_boundary_values(spark, rule, cases, vital):
    expected = {
        value: grade for grade, values in enumerate(cases[vital]) for value in values
    }
    assert evaluate_expression(
        spark, rule(vital), f"{vital} double", zip(expected)
    ) == [*expected.values()]


def test_detected_fall_escalates_status(spark):
    schema = ", ".join(f"{name} double" for name in grading.GRADED_VITALS)
    rows = [(heart_rate, *[None] * 6, True) for heart_rate in (70, 110, 140, 160)]
    status = grading.grade_to_status(grading.serving_grade())
    actual = evaluate_expression(
        spark, status, f"{schema}, fall_detected boolean", rows
    )
    assert actual == ["CRITICAL", "CRITICAL", "EMERGENCY", "EMERGENCY"]


def test_risk_level_upper_bounds_are_inclusive(spark):
    levels = {
        None: "LOW",
        30: "LOW",
        30.1: "MEDIUM",
        55: "MEDIUM",
        75: "HIGH",
        75.1: "CRITICAL",
    }
    actual = evaluate_expression(
        spark, grading.risk_level(), "risk_score double", zip(levels)
    )
    assert actual == list(levels.values())


def test_rule_forecast_adjusts_for_abnormal_vitals_and_clamps_to_range(spark):
    forecasts = {
        (80, 89.9, 39, 30): 86.5,
        (80, 90, 38, 10): 81.5,
        (80, 95, 35.4, 11): 81.0,
        (80, None, None, None): 80.0,
        (189, 80, 40, 40): 190.0,
        (0, 99, 37, 15): 30.0,
        (None, 80, 40, 40): None,
    }
    schema = "heart_rate int, spo2 double, temperature double, respiratory_rate int"
    assert evaluate_expression(
        spark, grading.rule_forecast(), schema, forecasts
    ) == list(forecasts.values())


def alert_for(spark, **changes) -> dict:
    row = [
        changes.get(column.split()[0], default)
        for column, default in ALERT_INPUTS.items()
    ]
    alert_df = with_alert(create_literal_df(spark, [row], ", ".join(ALERT_INPUTS)))
    return records(alert_df.withColumn("message", alert_message()))[0]


@pytest.mark.parametrize(
    ("changes", "alert_type", "severity"),
    [
        ({"fall_detected": True, "risk_score": 70}, "FALL_DETECTED", "CRITICAL"),
        (
            {"fall_detected": True, "predicted_status": "EMERGENCY"},
            "FALL_DETECTED",
            "HIGH",
        ),
        ({"risk_score": 85}, "EMERGENCY_HEALTH_ALERT", "CRITICAL"),
        ({"risk_score": 84.9}, "HIGH_RISK_ALERT", "HIGH"),
        (
            {"risk_score": None, "predicted_status": "CRITICAL"},
            "HIGH_RISK_ALERT",
            "HIGH",
        ),
        ({"risk_score": 45, "is_anomaly": True}, "WARNING_HEALTH_ALERT", "MEDIUM"),
        ({"risk_score": 44.9, "is_anomaly": True}, "ANOMALY_DETECTED", "MEDIUM"),
        ({"battery_level": 14.9}, "LOW_SENSOR_BATTERY", "LOW"),
        ({"battery_level": 15}, "NO_ALERT", "NONE"),
        ({"battery_level": 0}, "NO_ALERT", "NONE"),
        ({"battery_level": None}, "NO_ALERT", "NONE"),
    ],
)
def test_first_matching_rule_determines_alert(spark, changes, alert_type, severity):
    alert = alert_for(spark, **changes)
    assert (alert["alert_type"], alert["alert_severity"]) == (alert_type, severity)


@pytest.mark.parametrize(
    ("changes", "message"),
    [
        (
            {"risk_score": 90},
            "Emergency alert: SpO2 at 97.0% and heart rate at 105 bpm detected.",
        ),
        (
            {"risk_score": 75, "is_anomaly": True, "battery_level": 5},
            "High risk alert: systolic BP at 140 mmHg and respiratory rate at N/A breaths/min."
            " Anomaly also detected in sensor readings. Sensor battery is critically low.",
        ),
        (
            {"is_anomaly": True},
            "Anomaly detected: sensor values are unusual compared to learned patterns.",
        ),
        ({"battery_level": 5}, "Low sensor battery: device battery is below 15%."),
    ],
)
def test_alert_messages_include_vitals_and_secondary_findings(spark, changes, message):
    assert alert_for(spark, **changes)["message"] == message
