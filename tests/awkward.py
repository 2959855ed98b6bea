"""Small edge-case input tables with ties, boundary values, duplicates and malformed data.

All people, addresses, measurements and corrupted texts in this module are synthetic.
"""

import json
import math
from datetime import UTC, datetime, timedelta
from random import Random

from tests.support import as_message
from wardwatch.schemas import INPUT_TABLES, PROFILE_FIELDS, TOPICS, VITALS

# IDs that differ only in case or padding, and two that sort differently in UTF-8 and UTF-16.
PATIENTS = ("pt-0000001", "PT-0000001", "pt-0000001 ", "a/../b", "\uffee", "😀", "")
# Sessions cross the Unix epoch, a year boundary and a day boundary.
SESSION_STARTS = tuple(
    datetime(*day, 23, 54, tzinfo=UTC)
    for day in ((1969, 12, 31), (2024, 12, 31), (2025, 12, 30))
)
DELAYS = (0, 0, 0.5, 1, 2, 12, 29, 30, 30.000001, -5, 4000)

# For each field, a normal value followed by values at and around the clinical thresholds.
VALUES = {
    "heart_rate": (72, 0, 39, 40, 49, 50, 59, 60, 100, 101, 130, 131, 150, 151, 255),
    "spo2": (
        97.0,
        84.9,
        85.0,
        89.5,
        90.0,
        94.5,
        95.0,
        96.125,
        96.005,
        math.nan,
        math.inf,
    ),
    "temperature": (
        36.8,
        34.9,
        35.0,
        35.5,
        35.95,
        37.8,
        37.85,
        38.0,
        39.0,
        40.0,
        -math.inf,
    ),
    "respiratory_rate": (16, 7, 8, 10, 11, 12, 20, 21, 30, 31, 35, 36),
    "systolic_bp": (118, 79, 80, 89, 140, 141, 160, 161, 200, 201),
    "diastolic_bp": (76, 49, 50, 59, 90, 91, 100, 101, 130, 131),
    "glucose_level": (
        95.0,
        49.9,
        50.0,
        69.0,
        140.0,
        140.5,
        180.5,
        250.0,
        250.1,
        math.nan,
    ),
    "steps": (40, 0, 2000),
    "activity_level": ("Light", "light", "Unknown", ""),
    "exercise_type": ("Walking", "None"),
    "exercise_intensity": ("Low", "High"),
    "fall_detected": (False, True, True),
    "skin_temperature": (35.5, 40.0, math.nan),
    "battery_level": (80.0, 0.0, 3.0, 14.9, 15.0, -1.0, 120.0, math.nan),
    "age": (70, 24, 101),
    "gender": ("Female", "female", "Male"),
    "weight": (70.5, 120.0, math.inf),
    "height": (1.7, 1.5),
    "bmi": (24.0,),
    "chronic_condition": (
        "None",
        "Anémie",
        '<b>"long" & marked up</b>',
        "\uffee",
        "😀",
    ),
    "smoker": ("No", "Yes"),
    "medication": ("No", "Yes "),
    "stress_level": ("Low", "High"),
    "sleep_duration": (None,),
    "sleep_quality": ("Good", "Poor"),
    "predicted_disease_simulated": ("None", "Asthma"),
}
JUNK_CELLS = (
    None,
    "",
    " ",
    "n/a",
    "ERR",
    "inf",
    "NaN",
    "36,8",
    "98.6F",
    "７２",
    "1e999",
    "7d",
    "\t7",
)
LABELS = {
    "fall_detection": ("No", "Yes", "yes", " Yes"),
    "risk_category": (
        "Low Risk",
        "Medium Risk",
        "High Risk",
        "Critical Risk",
        "low risk",
    ),
    "target_health_status": ("Healthy", "Unhealthy", "Unhealthy "),
    "anomaly_flag": ("0", "1", "1.0", "2", "yes"),
    "heart_rate_alert": ("Normal", " high ", "élevé", "  ", "very  low"),
}
HEADERS = {
    "ward_monitoring": (
        "Heart Rate (bpm)",
        "SpO2 Level (%)",
        "Fall Detection",
        "heart_rate_bpm",
    ),
    "vital_surveys": ("Heart Rate", "Risk Category", " Body Temperature ", "Note"),
    "wearable_health": ("Heart_Rate", "Skin_Temperature", "Health_Score", ""),
    "device_targets": (
        "Temperature (°C)",
        "Device_Battery_Level (%)",
        "Target_Health_Status",
    ),
    "spot_checks": (
        "Pulse",
        "pulse",
        "Pulse",
        "Temperature",
        "SPO2",
        "spo2",
        "status",
        "Status",
    ),
    "room_climate": ("Room", "Degrees"),
    "Spot_Checks": ("Pulse",),
    None: ("a,b", 'say "c"'),
}


def tables(seed: int) -> dict[str, list[dict]]:
    """Generate the rows of every input table in random order."""
    rng = Random(seed)
    text_tables = [
        name for name, columns in INPUT_TABLES.items() if _is_text_table(columns)
    ]
    rows_by_table = {
        "sensor_events": _with_duplicates(rng, events(rng)),
        "sensor_messages": _with_duplicates(
            rng, [_random_message(rng, e) for e in events(rng)]
        ),
        "patient_roster": [
            {"patient_id": patient_id}
            for patient_id in (*PATIENTS[2:], " 😀", "unseen")
        ],
        "doctors": [
            {"doctor_id": 5, "email": " Night@ward.example ", "receives_severity": []},
            {"doctor_id": -1, "email": "day@ward.example"},
            {"doctor_id": 3, "email": "  ", "receives_severity": ["CRITICAL"]},
            {"doctor_id": 9, "email": "day@ward.example"},
            {"doctor_id": 7},
        ],
        "dataset_files": [_file(rng, file_id) for file_id in range(150)],
        "oxygen_therapy": [
            _random_numeric_row(rng, i, ("spo2", "pr")) for i in range(40)
        ],
        "heart_rate_series": [
            _random_numeric_row(rng, i**3, ("t1", "t2", "t3"))
            | {"recording_id": min(i % 7, 2)}
            for i in range(-40, 80)
        ],
        **{
            name: [_random_study_row(rng, name, i) for i in range(-5, 55)]
            for name in text_tables
        },
    }
    return {name: rng.sample(rows, len(rows)) for name, rows in rows_by_table.items()}


def events(rng: Random) -> list[dict]:
    """Generate events on a five-second grid, so ties and exact ten-second gaps are common."""
    event_ids = iter(rng.sample(range(-500, 9500), 10_000))
    sessions = [(PATIENTS[0], start, 500) for start in SESSION_STARTS]
    sessions += [
        (patient_id, rng.choice(SESSION_STARTS[1:]), 160) for patient_id in PATIENTS[1:]
    ]
    return [
        _random_event(rng, next(event_ids), patient_id, start)
        for patient_id, start, num_events in sessions
        for _ in range(num_events)
    ]


def _random_event(rng: Random, event_id: int, patient_id: str, start: datetime) -> dict:
    topic = rng.choice((VITALS, *TOPICS))
    jitter = rng.choice((0, 0, 0, 0, 1, -1, 1000))
    event_time = start + timedelta(seconds=5 * rng.randrange(170), microseconds=jitter)
    fields = (*topic.fields, "battery_level", *PROFILE_FIELDS, rng.choice(list(VALUES)))
    sensor_id = f"{topic.prefix}-{patient_id}"
    return {
        "event_id": event_id,
        "topic": _usual_or_random(
            rng, topic.name, "health.room", "Health.Vitals", odds=0.03
        ),
        "patient_id": _usual_or_random(rng, patient_id, None, odds=0.03),
        "sensor_id": _usual_or_random(
            rng, sensor_id, f"{sensor_id}b", "lent", f"s{event_id}", " ", None
        ),
        "sensor_type": _usual_or_random(rng, topic.prefix.upper(), None, ""),
        "event_time": _usual_or_random(rng, event_time, None, odds=0.03),
        "received_at": event_time + timedelta(seconds=rng.choice(DELAYS)),
        **{name: _usual_or_random(rng, *VALUES[name], None) for name in fields},
    }


def _usual_or_random(rng: Random, default, *alternatives, odds: float = 0.25):
    return rng.choice(alternatives) if rng.random() < odds else default


def _with_duplicates(rng: Random, rows: list[dict]) -> list[dict]:
    return rows + rng.choices(rows, k=len(rows) // 10)


def _random_message(rng: Random, event: dict) -> dict:
    finite_fields = {
        k: v for k, v in event.items() if not isinstance(v, float) or math.isfinite(v)
    }
    message = as_message(finite_fields)
    payload = message["payload"]
    fields = json.loads(payload)
    wrong_type = {
        rng.choice(list(fields)): rng.choice(("72", 72.5, 7, True, [1], {"a": 1}))
    }
    invalid_timestamp = {
        "timestamp": rng.choice(("2025-02-30T00:00:00.000Z", "2025-03-01T00:00:00Z"))
    }
    malformed = (
        payload[:-9],
        f"{payload} x",
        f"[{payload}]",
        payload.upper(),
        "",
        "null",
        None,
    )
    mutated = [
        json.dumps(fields | override)
        for override in (invalid_timestamp, *[wrong_type] * 6)
    ]
    return message | {
        "payload": _usual_or_random(rng, payload, *malformed, *mutated, odds=0.15)
    }


def _is_text_table(columns: dict[str, str]) -> bool:
    return "row_id" in columns and "string" in columns.values()


def _random_cell(rng: Random) -> str | None:
    number = rng.choice(
        [*VALUES["heart_rate"], *VALUES["temperature"][:-1], 94.5, 97, 16]
    )
    variants = (f" {number} ", f"+{number}", f"-{number}", f"{number}e0", ".5", "7.")
    return _usual_or_random(rng, str(number), *variants, *JUNK_CELLS, odds=0.4)


def _random_study_row(rng: Random, table_name: str, row_id: int) -> dict:
    cells = {
        column: (
            rng.choice((*LABELS[column], None))
            if column in LABELS
            else _random_cell(rng)
        )
        for column in INPUT_TABLES[table_name]
        if rng.random() < 0.6
    }
    return cells | {"row_id": row_id}


def _random_numeric_row(rng: Random, row_id: int, columns: tuple[str, ...]) -> dict:
    values = {
        column: _usual_or_random(
            rng, rng.randrange(600, 990) / 10, None, math.nan, math.inf
        )
        for column in columns
    }
    return {"row_id": row_id, **values}


def _file(rng: Random, file_id: int) -> dict:
    dataset = rng.choice(list(HEADERS))
    header = rng.sample(HEADERS[dataset], rng.randint(1, len(HEADERS[dataset])))
    text_cells = (
        "Yes",
        "High Risk",
        "Healthy",
        "NULL",
        "two\nlines",
        "a\r\n\r\nb",
        '5" tall',
        '"',
    )

    def format_cell(cell: str) -> str:
        should_quote = (
            cell.startswith('"') or "," in cell or "\n" in cell or rng.random() < 0.1
        )
        return '"' + cell.replace('"', '""') + '"' if should_quote else cell

    def generate_record() -> list[str]:
        width = _usual_or_random(rng, len(header), 0, 1, 1, len(header) + 1, odds=0.1)
        return [
            _usual_or_random(rng, _random_cell(rng) or "", *text_cells, odds=0.15)
            for _ in range(width)
        ]

    line_ending = rng.choice(("\n", "\r\n"))
    records = [header, *(generate_record() for _ in range(rng.randrange(7)))]
    text = line_ending.join(",".join(map(format_cell, cells)) for cells in records)
    variants = (
        f"\ufeff{text}",
        f"\ufeff\n{text}\n\n",
        text,
        f'{text}\n"open',
        "",
        "\n",
        None,
    )
    return {
        "file_id": file_id,
        "dataset": dataset,
        "file_name": _usual_or_random(
            rng, "part.csv", "part.CSV", "part.csv.txt", odds=0.1
        ),
        "content": _usual_or_random(rng, text + line_ending, *variants, odds=0.4),
    }
