"""Definitions of the five sensor topics and the input table schemas."""

from collections.abc import Mapping
from typing import NamedTuple


class Topic(NamedTuple):
    """A sensor topic: its name on the broker, column prefix and topic-specific fields."""

    name: str
    prefix: str
    fields: Mapping[str, str]


PROFILE_FIELDS = {
    "age": "int",
    "gender": "string",
    "weight": "double",
    "height": "double",
    "bmi": "double",
    "chronic_condition": "string",
    "smoker": "string",
    "medication": "string",
    "stress_level": "string",
    "sleep_duration": "double",
    "sleep_quality": "string",
    "predicted_disease_simulated": "string",
}

VITALS = Topic(
    "health.vitals",
    "vitals",
    {
        "heart_rate": "int",
        "spo2": "double",
        "temperature": "double",
        "respiratory_rate": "int",
    },
)
BLOOD_PRESSURE = Topic(
    "health.blood_pressure", "bp", {"systolic_bp": "int", "diastolic_bp": "int"}
)
GLUCOSE = Topic("health.glucose", "glucose", {"glucose_level": "double"})
ACTIVITY = Topic(
    "health.activity",
    "activity",
    {
        "steps": "int",
        "activity_level": "string",
        "exercise_type": "string",
        "exercise_intensity": "string",
    },
)
FALL_SAFETY = Topic(
    "health.fall_safety",
    "fall",
    {"fall_detected": "boolean", "skin_temperature": "double"},
)

# Topics whose events are joined to a vitals event.
SECONDARY_TOPICS = (BLOOD_PRESSURE, GLUCOSE, ACTIVITY, FALL_SAFETY)
TOPICS = (VITALS, *SECONDARY_TOPICS)
TOPIC_NAMES = tuple(topic.name for topic in TOPICS)

MEASUREMENT_FIELDS = {
    name: dtype for topic in TOPICS for name, dtype in topic.fields.items()
}

EVENT_FIELDS = {
    "event_id": "bigint",
    "topic": "string",
    "patient_id": "string",
    "sensor_id": "string",
    "sensor_type": "string",
    "event_time": "timestamp",
    "received_at": "timestamp",
    "battery_level": "double",
    **MEASUREMENT_FIELDS,
    **PROFILE_FIELDS,
}


def to_ddl(fields: Mapping[str, str]) -> str:
    """Build a DDL schema string from a mapping of column names to types."""
    return ", ".join(f"`{name}` {dtype}" for name, dtype in fields.items())


def _build_string_schema(*columns: str) -> dict[str, str]:
    return {"row_id": "bigint", **dict.fromkeys(columns, "string")}


INPUT_TABLES = {
    "sensor_events": EVENT_FIELDS,
    "sensor_messages": {
        "message_id": "bigint",
        "topic": "string",
        "message_key": "string",
        "payload": "string",
        "received_at": "timestamp",
    },
    "patient_roster": {"patient_id": "string", "listed_at": "timestamp"},
    "doctors": {
        "doctor_id": "bigint",
        "doctor_name": "string",
        "email": "string",
        "receives_severity": "array<string>",
    },
    "dataset_files": {
        "file_id": "bigint",
        "dataset": "string",
        "file_name": "string",
        "content": "string",
    },
    "ward_monitoring": _build_string_schema(
        "heart_rate_bpm",
        "spo2_level",
        "systolic_blood_pressure_mmhg",
        "diastolic_blood_pressure_mmhg",
        "body_temperature_c",
        "fall_detection",
        "heart_rate_alert",
        "spo2_level_alert",
        "blood_pressure_alert",
        "temperature_alert",
    ),
    "vital_surveys": _build_string_schema(
        "heart_rate",
        "respiratory_rate",
        "body_temperature",
        "oxygen_saturation",
        "systolic_blood_pressure",
        "diastolic_blood_pressure",
        "age",
        "gender",
        "weight_kg",
        "height_m",
        "derived_bmi",
        "risk_category",
    ),
    "wearable_health": _build_string_schema(
        "heart_rate",
        "blood_oxygen_level",
        "skin_temperature",
        "sleep_duration",
        "stress_level",
        "medical_conditions",
        "age",
        "gender",
        "weight",
        "height",
        "health_score",
        "anomaly_flag",
    ),
    "device_targets": _build_string_schema(
        "temperature_c",
        "systolic_bp_mmhg",
        "diastolic_bp_mmhg",
        "heart_rate_bpm",
        "device_battery_level",
        "target_health_status",
    ),
    "spot_checks": _build_string_schema("pulse", "body_temperature", "spo2", "status"),
    "oxygen_therapy": {
        "row_id": "bigint",
        "spo2": "double",
        "pr": "double",
        "oxy_flow": "double",
    },
    "heart_rate_series": {
        "row_id": "bigint",
        "recording_id": "bigint",
        **dict.fromkeys(("t1", "t2", "t3", "t4"), "double"),
    },
}
