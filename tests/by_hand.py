"""Slow, pure-Python reference implementations of Spark job logic that SQL cannot express."""

from collections.abc import Iterable, Mapping
from datetime import timedelta

HOUR = timedelta(hours=1)


def throttle_alerts(
    alerts: Iterable[Mapping], wait: timedelta = timedelta(minutes=5), cap: float = 20
) -> list[dict]:
    """Return each alert with its outcome, its key's last sent time and the hourly window start."""
    results = []
    last_sent = {}
    window_start = None
    sent_count = 0
    for alert in sorted(alerts, key=lambda row: (row["alert_time"], row["patient_id"])):
        key = (alert["patient_id"], alert["alert_type"])
        alert_time = alert["alert_time"]
        outcome = "cooldown"
        if key not in last_sent or alert_time - last_sent[key] >= wait:
            if window_start is None or alert_time - window_start > HOUR:
                window_start, sent_count = alert_time, 0
            outcome = "sent" if sent_count < cap else "capped"
        if outcome == "sent":
            last_sent[key], sent_count = alert_time, sent_count + 1
        state = {"counter_started_at": window_start, "last_sent_at": last_sent.get(key)}
        results.append({**alert, "outcome": outcome, **state})
    return results


def sent_keys(alerts: Iterable[Mapping], **limits) -> set[tuple]:
    """Return the (patient_id, alert_time) of each alert that `throttle_alerts` marks as sent."""
    results = throttle_alerts(alerts, **limits)
    return {
        (row["patient_id"], row["alert_time"])
        for row in results
        if row["outcome"] == "sent"
    }


def sent_over_runs(*runs: Iterable[Mapping], cap: float = 20) -> dict[tuple, int]:
    """Map each sent alert's (patient_id, alert_time) to its run, handling late-arriving alerts."""
    sent_by_key = {}
    window_counts = {}
    cooldown = timedelta(minutes=5)
    for run_number, alerts in enumerate(runs, start=1):
        for alert in sorted(
            alerts, key=lambda row: (row["alert_time"], row["patient_id"])
        ):
            alert_time = alert["alert_time"]
            history = sent_by_key.setdefault(
                (alert["patient_id"], alert["alert_type"]), {}
            )
            if all(abs(alert_time - sent_time) >= cooldown for sent_time in history):
                start = max(
                    (ts for ts in window_counts if ts <= alert_time <= ts + HOUR),
                    default=alert_time,
                )
                if window_counts.setdefault(start, 0) < cap:
                    window_counts[start], history[alert_time] = (
                        window_counts[start] + 1,
                        run_number,
                    )
    return {
        (patient_id, ts): history[ts]
        for (patient_id, _), history in sent_by_key.items()
        for ts in history
    }


def parse_csv(content: str | None) -> list[list[str]] | None:
    """Parse CSV by character into a header and records, or return None if empty or malformed."""
    text = (content or "").removeprefix("\ufeff")
    records, cells, state = [], [""], "line start"
    for index, character in enumerate(text + "\n"):
        if state == "quoted":
            if character == '"':
                state = "after quote"
            else:
                cells[-1] += character
        elif character == '"' and state != "plain":
            cells[-1] += '"' if state == "after quote" else ""
            state = "quoted"
        elif character == ",":
            cells, state = [*cells, ""], "cell start"
        elif character == "\n":
            records += [] if state == "line start" else [cells]
            cells, state = [""], "line start"
        elif text[index : index + 2] != "\r\n":
            cells[-1] += character
            state = "plain"
    is_valid = (
        records and state != "quoted" and max(map(len, records)) == len(records[0])
    )
    return records if is_valid else None
