"""Tests for message decoding. The malformed payloads are synthetic."""

from tests.support import at, make_input_df, records
from wardwatch.sources.messages import decode

REQUIRED_FIELDS_JSON = '"patient_id": "p", "timestamp": "2025-03-01T00:00:00.000Z"'
VALID_PAYLOAD = f"{{{REQUIRED_FIELDS_JSON}}}"


def decoded(spark, payloads, topic="health.vitals", delay=0.0) -> list[dict]:
    rows = (
        {
            "message_id": message_id,
            "topic": topic,
            "payload": payload,
            "received_at": at(delay),
        }
        for message_id, payload in enumerate(payloads)
    )
    return records(decode(make_input_df(spark, "sensor_messages", rows)))


def get_rejection_reasons(spark, payloads, **kwargs) -> list[str | None]:
    return [row["reason"] for row in decoded(spark, payloads, **kwargs)]


def test_payload_must_be_single_valid_json_object(spark):
    payloads = [
        None,
        "",
        " ",
        "null",
        "7",
        '"text"',
        VALID_PAYLOAD[:-1],
        f"[{VALID_PAYLOAD}]",
        f"{VALID_PAYLOAD} x",
        VALID_PAYLOAD * 2,
        f"{VALID_PAYLOAD},{VALID_PAYLOAD}",
        f'{VALID_PAYLOAD},{{"_marker": 0}}]',
        VALID_PAYLOAD.replace('"', "'"),
        f"{{{REQUIRED_FIELDS_JSON},}}",
        f'{{{REQUIRED_FIELDS_JSON}, "spo2": NaN}}',
        f'{{{REQUIRED_FIELDS_JSON}, "trace": {{"a": [1}}}}',
        f'{{{REQUIRED_FIELDS_JSON}, "age": 07}}',
        f'{{{REQUIRED_FIELDS_JSON}, "gender": "\\x"}}',
        f'{{{REQUIRED_FIELDS_JSON}, "gender": "a\nb"}}',
    ]
    assert dict(zip(payloads, get_rejection_reasons(spark, payloads))) == dict.fromkeys(
        payloads, "bad_json"
    )
    assert get_rejection_reasons(spark, [f" \n{VALID_PAYLOAD}\t"]) == [None]


def test_rejects_invalid_malformed_and_missing_timestamps(spark):
    timestamps = [
        "2025-02-30T00:00:00.000Z",
        "2025-03-01T24:00:00.000Z",
        "2025-03-01T00:00:60.000Z",
        "2025-03-01T00:00:00Z",
        "2025-03-01T00:00:00.000+00:00",
        "2025-03-01 00:00:00.000Z",
        "2025-03-01T00:00:00.0000Z",
        "2025-03-01T00:00:00.000Z\\n",
    ]
    payloads = [
        f'{{"patient_id": "p", "timestamp": "{timestamp}"}}' for timestamp in timestamps
    ]
    assert set(get_rejection_reasons(spark, [*payloads, '{"patient_id": "p"}'])) == {
        "bad_time"
    }


def test_reports_first_matching_rejection_reason(spark):
    missing_patient_payloads = [
        "{}",
        VALID_PAYLOAD.replace('"p"', "null"),
        VALID_PAYLOAD.replace("patient_id", "Patient_ID"),
    ]
    assert set(get_rejection_reasons(spark, missing_patient_payloads)) == {"no_patient"}
    assert get_rejection_reasons(spark, ["{"], topic="Health.Vitals") == [
        "unknown_topic"
    ]
    assert get_rejection_reasons(spark, [VALID_PAYLOAD], delay=30) == [None]
    assert get_rejection_reasons(spark, [VALID_PAYLOAD], delay=30.000001) == ["late"]


def test_invalid_value_nulls_only_its_own_field(spark):
    values = [
        '"72"',
        "72.5",
        "true",
        "3000000000",
        "1e99999",
        '""',
        '"NaN"',
        "[1]",
        '{"spo2": 1}',
    ]
    rows = decoded(
        spark,
        [
            f'{{"heart_rate": {value}, {REQUIRED_FIELDS_JSON}, "spo2": 97}}'
            for value in values
        ],
    )
    actual = [(row["reason"], row["heart_rate"], row["spo2"]) for row in rows]
    assert dict(zip(values, actual)) == dict.fromkeys(values, (None, None, 97.0))


def test_double_overflow_decodes_to_null(spark):
    (row,) = decoded(
        spark,
        [
            f'{{{REQUIRED_FIELDS_JSON}, "spo2": 1e999, "battery_level": -1e999, "bmi": 1e99}}'
        ],
    )
    assert (row["spo2"], row["battery_level"], row["bmi"]) == (None, None, 1e99)


def test_double_fields_reject_strings_and_string_fields_accept_any_type(spark):
    fields = '"spo2": "97", "bmi": "NaN", "sensor_id": 12, "gender": {"a":[1,true]}'
    (row,) = decoded(spark, [f"{{{REQUIRED_FIELDS_JSON}, {fields}}}"])
    assert (row["spo2"], row["bmi"]) == (None, None)
    assert (row["sensor_id"], row["gender"]) == ("12", '{"a":[1,true]}')


def test_fields_outside_topic_schema_are_null(spark):
    payload = f'{{{REQUIRED_FIELDS_JSON}, "glucose_level": 90, "age": 70, "heart_rate": 60, "battery_level": 5}}'
    (row,) = decoded(spark, [payload], topic="health.glucose")
    columns = ("glucose_level", "battery_level", "age", "heart_rate")
    assert [row[column] for column in columns] == [90.0, 5.0, None, None]
