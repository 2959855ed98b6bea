"""Tests for notification recipients, documents, logs and email. Addresses and secrets are fake."""

import email
import smtplib
from contextlib import contextmanager
from dataclasses import dataclass
from pathlib import Path
from unittest.mock import MagicMock

import pytest

from tests import by_hand
from tests.support import at, run_reference_sql, make_event, make_input_df, records
from wardwatch.monitoring import tables
from wardwatch.monitoring.dashboard import delivery_outcomes
from wardwatch.monitoring.readings import enrich
from wardwatch.monitoring.scoring import score
from wardwatch.monitoring.store import MonitorStore
from wardwatch.notifications import delivery
from wardwatch.notifications.policy import Audience
from wardwatch.plans import dashboard, notifications
from wardwatch.runtime import materialize

SENDER = "monitor@ward.example"
AUDIENCE = Audience(
    ["HIGH", "CRITICAL"], [(1, "a@ward.example"), (2, "b@ward.example")]
)


@pytest.fixture(scope="module")
def alerts(spark):
    events = [
        make_event(
            1,
            "vitals",
            0.9,
            heart_rate=140,
            spo2=93.0,
            chronic_condition="<i>Anémie</i>",
        ),
        make_event(2, "vitals", 60, heart_rate=140),
        make_event(3, "vitals", 120),
        make_event(4, "fall_safety", 121, fall_detected=True),
    ]
    readings = enrich(make_input_df(spark, "sensor_events", events))
    return materialize(tables.select_serious_alerts(score(readings)))


@pytest.fixture
def store(spark, tmp_path):
    return MonitorStore(spark, str(tmp_path))


@pytest.mark.parametrize(
    ("lists", "severities"),
    [
        ({}, []),
        ({2: ["HIGH"], 1: None}, ["HIGH", "CRITICAL"]),
        ({2: ["HIGH"], 1: []}, []),
        ({1: [None, "critical"]}, ["critical"]),
    ],
)
def test_audience_uses_severities_of_lowest_doctor_id(spark, lists, severities):
    doctors = [
        {"doctor_id": doctor_id, "receives_severity": lists[doctor_id]}
        for doctor_id in lists
    ]
    assert (
        list(Audience.of(make_input_df(spark, "doctors", doctors)).severities)
        == severities
    )


def test_notification_log_matches_alerts_sent_after_throttling(spark, awkward_dir):
    log = records(notifications.notify_doctors(spark, awkward_dir))
    sent_keys = by_hand.sent_keys(
        run_reference_sql("patient_alerts", awkward_dir).to_pylist()
    )
    assert sorted((row["patient_id"], row["sent_at"]) for row in log) == sorted(
        sent_keys
    )
    assert {
        (row["recipient_email"], row["status"], row["error_message"]) for row in log
    } == {("day@ward.example, Night@ward.example, day@ward.example", "saved", "")}
    latest_keys = sorted(sent_keys, key=lambda key: (-key[1].timestamp(), key[0]))[:20]
    recent = records(
        dashboard.recent_notifications(spark, awkward_dir).orderBy("position")
    )
    assert [(row["patient_id"], row["sent_at_text"]) for row in recent] == [
        (patient, f"{time:%Y-%m-%d %H:%M:%S}") for patient, time in latest_keys
    ]


def test_delivers_all_notifications_and_lists_latest_outcomes(spark, awkward_dir):
    sent_keys = by_hand.sent_keys(
        run_reference_sql("patient_alerts", awkward_dir).to_pylist()
    )
    addresses = ("Night@ward.example", "day@ward.example")
    emails = notifications.deliver_notifications(spark, awkward_dir)
    emails = records(
        emails.select("patient_id", "sent_at", "recipient_email", "status")
    )
    expected = [(*key, address, "sent") for key in sent_keys for address in addresses]
    assert sorted(tuple(row.values()) for row in emails) == sorted(expected)

    latest_keys = sorted(sent_keys, key=lambda key: (-key[1].timestamp(), key[0]))[:20]
    recent = records(
        notifications.recent_delivery_outcomes(spark, awkward_dir).orderBy("position")
    )
    assert [
        (row["patient_id"], row["sent_at_text"], row["recipient_email"])
        for row in recent
    ] == [
        (patient, f"{time:%Y-%m-%d %H:%M:%S}", ", ".join(addresses))
        for patient, time in latest_keys
    ]


@dataclass
class RecordingTransport:
    """Fake transport that rejects the recipient "refused" and records accepted mail IDs."""

    accepted: list[str]
    discards_repeats = False

    @contextmanager
    def connect(self):
        def send(mail_id, message):
            if message["To"] == "refused":
                raise smtplib.SMTPRecipientsRefused({})
            self.accepted.append(mail_id)

        yield send


def make_mails(**claimed_before: bool) -> list[dict]:
    content = {"subject": "Alert — p\nBcc: x", "body": "<p>é</p>"}
    return [
        {"mail_id": name, "recipient_email": name, "claimed_before": claimed, **content}
        for name, claimed in claimed_before.items()
    ]


def test_refused_and_unknown_outcome_emails_are_reported_as_failed():
    transport = RecordingTransport([])
    batch = make_mails(refused=False, doubtful=True, fine=False)
    errors = delivery.send_all(batch, transport, SENDER, is_retry=False)
    assert errors == ["SMTPRecipientsRefused({})", delivery.UNKNOWN_OUTCOME_MESSAGE, ""]
    retry_errors = delivery.send_all(batch, transport, SENDER, is_retry=True)
    assert set(retry_errors) == {delivery.UNKNOWN_OUTCOME_MESSAGE}
    assert transport.accepted == ["fine"]


def test_smtp_starts_tls_before_login(monkeypatch):
    mock_smtp = MagicMock()
    monkeypatch.setattr(smtplib, "SMTP", mock_smtp)
    transport = delivery.SmtpTransport(
        "mail.example", user="monitor", password="made-up"
    )
    delivery.send_all(make_mails(fine=False), transport, SENDER, is_retry=False)
    calls = [
        call[0] for call in mock_smtp.return_value.__enter__.return_value.method_calls
    ]
    assert calls == ["starttls", "login", "send_message"]
    assert "made-up" not in repr(transport)


def test_connection_error_fails_all_emails(monkeypatch):
    monkeypatch.setattr(smtplib, "SMTP", MagicMock(side_effect=ConnectionRefusedError))
    errors = delivery.send_all(
        make_mails(a=False, b=False), delivery.SmtpTransport("x"), SENDER, False
    )
    assert errors == [f"{delivery.CONNECTION_ERROR_PREFIX}ConnectionRefusedError()"] * 2
