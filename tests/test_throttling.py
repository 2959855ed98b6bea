"""Tests for the cooldown and hourly cap against a sequential reference implementation."""

import math
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql.functions import col, expr, spark_partition_id

from tests import by_hand
from tests.support import assert_same_rows, at, run_reference_sql, records
from wardwatch.functions.times import HOUR
from wardwatch.notifications.policy import (
    COOLDOWN_KEY,
    NotificationPolicy,
    apply_throttle,
)
from wardwatch.operators import cooldown, throttle
from wardwatch.plans import notifications
from wardwatch.runtime import materialize, create_literal_df


@pytest.fixture(scope="module")
def alerts(spark):
    """Generate dense and sparse alerts on whole minutes, so cooldowns end exactly on an alert."""
    rng = Random(11)
    burst_minutes = [
        minute for start in (0, 700, 1500) for minute in range(start, start + 400)
    ]
    minutes = [*burst_minutes, 460, 520, 581, 5000]
    rows = [
        (patient, at(60 * minute), rng.choice("AAAB"))
        for minute in minutes
        for patient in {"resident", *rng.sample("abcdefghij", rng.randrange(3))}
    ]
    schema = "patient_id string, alert_time timestamp, alert_type string"
    return create_literal_df(spark, rows, schema).repartition(4)


def assert_decisions_match_reference(decisions_df, alerts, **limits):
    expected = by_hand.throttle_alerts(alerts, **limits)
    columns = decisions_df.columns
    assert_same_rows(
        records(decisions_df),
        [{name: row[name] for name in columns} for row in expected],
    )


@pytest.mark.parametrize("minutes", [0, 1, 5, 7.5, 60])
def test_cooldown(alerts, minutes):
    decisions_df = cooldown.decisions(
        alerts, COOLDOWN_KEY, "alert_time", NotificationPolicy(minutes).wait
    )
    assert_decisions_match_reference(
        decisions_df.withColumnRenamed("last_passed_at", "last_sent_at"),
        records(alerts),
        wait=timedelta(minutes=minutes),
        cap=math.inf,
    )


@pytest.mark.parametrize(("minutes", "cap"), [(5, 20), (0, 1), (90, 3), (5, 13)])
@pytest.mark.parametrize("too_long_for_a_task", [False, True])
def test_cooldown_with_hourly_cap(
    alerts, monkeypatch, too_long_for_a_task, minutes, cap
):
    if too_long_for_a_task:
        monkeypatch.setattr(throttle, "EVENTS_PER_TASK", 100)
        monkeypatch.setattr(throttle, "SUMMARIZED_TOGETHER", 3 * HOUR)
    decisions_df = NotificationPolicy(minutes, cap).throttle.decisions(alerts)
    assert_decisions_match_reference(
        decisions_df, records(alerts), wait=timedelta(minutes=minutes), cap=cap
    )


def test_hot_key_alerts_are_summarized_before_sequential_pass(spark, monkeypatch):
    monkeypatch.setattr(throttle, "EVENTS_PER_TASK", 100)
    rng, partition_sizes = Random(5), []
    rows = [
        (key, at(second), "A")
        for key in "abc"
        for second in rng.sample(range(86400), 4000)
    ]
    burst_seconds = (second for second in range(0, 86400, 20) if second // 3600 % 6 < 2)
    rows += [(f"visitor {second}", at(second), "A") for second in burst_seconds]
    alerts = create_literal_df(
        spark, rows, "patient_id string, alert_time timestamp, alert_type string"
    )
    map_in_pandas = type(alerts).mapInPandas

    def record_partition_sizes(df, *args):
        partition_sizes.extend(
            row["count"] for row in df.groupBy(spark_partition_id()).count().collect()
        )
        return map_in_pandas(df, *args)

    assert_decisions_match_reference(
        NotificationPolicy().throttle.decisions(alerts), records(alerts)
    )
    monkeypatch.setattr(type(alerts), "mapInPandas", record_partition_sizes)
    hot_key_df = alerts.where(col("patient_id").isin(*"abc"))
    assert_decisions_match_reference(
        NotificationPolicy().throttle.decisions(hot_key_df), records(hot_key_df)
    )
    assert partition_sizes[0] < hot_key_df.count() / 50


@pytest.mark.parametrize("cap", [20, None])
def test_incremental_run_resumes_from_previous_state(alerts, cap):
    policy = NotificationPolicy(hourly_cap=cap)
    is_early = col("alert_time") < at(60 * 128)
    first_df = apply_throttle(alerts.where(is_early), policy)
    state_df = first_df.where(col("sent_at") >= at(60 * 128 - policy.memory / 1e6))
    second_df = apply_throttle(alerts.where(~is_early), policy, state_df)
    sent_keys = [
        (row["patient_id"], row["sent_at"])
        for row in records(first_df.union(second_df))
    ]
    assert sorted(sent_keys) == sorted(
        by_hand.sent_keys(records(alerts), cap=cap or math.inf)
    )


@pytest.mark.parametrize(("cap", "one_in"), [(20, 6), (None, 6), (5, 300)])
def test_incremental_run_handles_late_arriving_alerts(alerts, monkeypatch, cap, one_in):
    monkeypatch.setattr(throttle, "EVENTS_PER_TASK", 100)
    policy = NotificationPolicy(hourly_cap=cap)
    is_on_time = expr(f"pmod(hash(patient_id, alert_time), {one_in}) = 0")
    first_df = materialize(apply_throttle(alerts.where(is_on_time), policy))
    second_df = apply_throttle(alerts, policy, first_df)
    sent_keys = [
        (row["patient_id"], row["sent_at"])
        for row in records(first_df.union(second_df))
    ]
    batches = records(alerts.where(is_on_time)), records(alerts.where(~is_on_time))
    assert sorted(sent_keys) == sorted(
        by_hand.sent_over_runs(*batches, cap=cap or math.inf)
    )


def test_throttle_query(spark, awkward_dir):
    decisions_df = notifications.notify_throttle(spark, awkward_dir)
    assert {row["outcome"] for row in records(decisions_df)} == {
        "sent",
        "cooldown",
        "capped",
    }
    assert_decisions_match_reference(
        decisions_df, run_reference_sql("patient_alerts", awkward_dir).to_pylist()
    )


def test_rejects_zero_cap():
    with pytest.raises(ValueError, match="at least 1"):
        throttle.Throttle(COOLDOWN_KEY, "alert_time", wait=0, cap=0)
