"""Tests for loading, repairing and validating the monitoring tables."""

from collections import Counter

import pytest

from tests.support import (
    assert_same_rows,
    at,
    run_reference_sql,
    make_event,
    make_input_df,
    records,
)
from wardwatch.monitoring import retention, validation
from wardwatch.monitoring.readings import enrich
from wardwatch.monitoring.scoring import score
from wardwatch.monitoring.store import MonitorStore
from wardwatch.plans import dashboard, tables

ALARMING = make_event(1, "vitals", 0, heart_rate=160, sensor_id="v")
CORRECTION = make_event(2, "vitals", 0, heart_rate=70, sensor_id="v")


@pytest.fixture
def store(spark, tmp_path):
    return MonitorStore(spark, str(tmp_path))


def score_events(spark, *events):
    return score(enrich(make_input_df(spark, "sensor_events", events)))


def test_alert_upsert_is_idempotent_including_processing_times(spark, store):
    first, second = (
        records(store.upsert_alerts(score_events(spark, ALARMING)).read())
        for _ in range(2)
    )
    assert len(first) == 1
    assert_same_rows(second, first)


def test_correction_to_normal_reading_deletes_alert(spark, store):
    store.upsert_alerts(score_events(spark, ALARMING))
    assert (
        store.upsert_alerts(score_events(spark, ALARMING, CORRECTION)).read().isEmpty()
    )


def test_validation_reports_all_failures_without_raising(spark, store, caplog):
    normal_df = score_events(spark, CORRECTION)
    store.readings.upsert(
        normal_df.selectExpr(*store.readings.key, "double(NULL) AS risk_score")
    )
    store.upsert_alerts(normal_df)
    outcomes = {
        row["column_name"]: row["outcome"]
        for row in records(validation.validate(store))
    }
    assert outcomes == {
        "predicted_status": "FAIL",
        "risk_score": "PASS",
        "is_anomaly": "FAIL",
        "predicted_next_heart_rate": "FAIL",
        "sensor_id": "FAIL",
        "avg_heart_rate": "FAIL",
        "alert_type": "INFO",
    }
    assert "lacks the column is_anomaly" in caplog.text
    assert "sensor_metadata is missing" in caplog.text


def test_retention_keeps_rows_at_or_after_cutoff(spark, store):
    day = 86_400
    alert_events = [
        make_event(n, "vitals", second, heart_rate=160)
        for n, second in enumerate((-1, 0, day))
    ]
    store.upsert_all(score_events(spark, *alert_events))
    for counts_before in ((3, 3), (1, 2)):
        report = retention.apply_retention(
            store, at(3 * day), reading_days=2, alert_days=3
        )
        actual = {row["table_name"]: tuple(row.values())[2:] for row in records(report)}
        assert actual["sensor_readings"] == (counts_before[0], 1, at(day))
        assert actual["patient_alerts"] == (counts_before[1], 2, at(0))
        assert actual["patient_minute_metrics"] == (3, 3, at(-60))
    assert spark.read.parquet(*store.readings.folders()).count() == 1


def test_retention_query_counts_retained_rows_per_patient(spark, sample_dir):
    report = tables.expire_stored_rows(spark, sample_dir).filter(
        "table_name = 'sensor_readings'"
    )
    readings = run_reference_sql("enrich_vitals", sample_dir).to_pylist()
    unexpired = (
        row
        for row in readings
        if (tables.RETENTION_AS_OF - row["reading_time"]).days < 30
    )
    retained_counts = Counter(dict(report.select("patient_id", "rows_kept").collect()))
    assert retained_counts == Counter(row["patient_id"] for row in unexpired)


def test_latest_status_lookup_returns_only_known_patient(spark, sample_dir):
    latest = run_reference_sql("latest_patient_status", sample_dir)
    actual_df = dashboard.patient_latest_lookup(spark, sample_dir).select(
        latest.column_names
    )
    expected = [
        row
        for row in latest.to_pylist()
        if row["patient_id"] == dashboard.DEFAULT_PATIENT_ID
    ]
    assert_same_rows(records(actual_df), expected)
    assert all("patient_latest_status" in path for path in actual_df.inputFiles())
