"""Tests for the physical plan properties needed to scale to large inputs."""

import re

import pytest
from pyspark.sql.functions import expr

from tests.support import make_event, make_input_df
from wardwatch.monitoring.readings import enrich
from wardwatch.operators import proximity
from wardwatch.plans import archive, dashboard, datasets, readings, reports
from wardwatch.runtime import get_shared_root


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


def steps(plan: str, operator: str) -> int:
    return len(re.findall(rf"^\(\d+\) \w*{operator}", plan, re.MULTILINE))


def test_readings_plan_has_one_scan_one_shuffle_and_no_join(spark, sample_dir, plan_of):
    plan = plan_of(readings.alert_messages(spark, sample_dir))
    counts = {
        name: steps(plan, name)
        for name in ("Scan", "Exchange", "Sort", "Join", "Python")
    }
    assert counts == {"Scan": 1, "Exchange": 1, "Sort": 1, "Join": 0, "Python": 0}
    assert "chronic_condition" not in plan


@pytest.mark.parametrize(("thin_first", "counts"), [(False, 1), (True, 0)])
def test_enrich_triggers_at_most_one_count_job(spark, sample_dir, thin_first, counts):
    session = spark.newSession()
    sc = spark.sparkContext
    session.conf.set("spark.sql.adaptive.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "1")
    events = archive.events(session, sample_dir)
    sc.setLocalProperty("spark.jobGroup.id", f"enrich-{thin_first}")
    enrich(events, thin_first)
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup(f"enrich-{thin_first}")) == counts


@pytest.mark.parametrize(
    "query", [archive.scored, archive.alerts, datasets.risk_training_set]
)
def test_codegen_methods_stay_below_jit_size_limit(spark, sample_dir, capsys, query):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    query(session, sample_dir).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert max(map(int, method_sizes)) < 8000


def test_patient_history_filters_are_pushed_down(spark, sample_dir, plan_of):
    plan = plan_of(dashboard.patient_history(spark, sample_dir))
    (pushed_filters,) = re.findall("PushedFilters: .*", plan)
    assert "EqualTo(patient_id,pt-0000001)" in pushed_filters
    assert "GreaterThanOrEqual(event_time" in pushed_filters


@pytest.mark.parametrize(
    "query",
    [
        readings.interval_matches,
        readings.interval_join_all_sensors,
        reports.late_event_report,
    ],
)
def test_large_joins_avoid_broadcast_and_cartesian_product(
    spark, sample_dir, plan_of, query
):
    plan = plan_of(query(spark, sample_dir))
    assert steps(plan, "Join")
    assert "Broadcast" not in plan and "Cartesian" not in plan


def test_skewed_events_are_partially_deduplicated_before_shuffle(spark, plan_of):
    ids = expr(f"explode(sequence(0, {proximity.SKEWED_BLOCK_THRESHOLD}L))")
    duplicates_df = make_input_df(
        spark, "sensor_events", [make_event(0, "vitals", 0)]
    ).withColumn("event_id", ids)
    enriched_df = enrich(duplicates_df.repartition(4))
    assert re.search(r"row_number\(\), 1, Partial", plan_of(enriched_df))
    assert enriched_df.count() == 1


def test_shared_root_uses_session_checkpoint_dir(spark):
    assert get_shared_root(spark) == spark.conf.get("spark.checkpoint.dir")
    assert archive.create_monitor_store(spark).location.startswith(
        get_shared_root(spark)
    )
