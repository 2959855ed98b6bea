"""Tests for study tables, the holdout split and approximate aggregations."""

import pandas as pd
import pytest

from tests.support import run_reference_sql, read_input, records, write_inputs
from wardwatch.datasets import training_sets
from wardwatch.datasets.study import Study
from wardwatch.ml.holdout import with_holdout
from wardwatch.plans import datasets, reports


def assert_near_quantile(
    values: pd.Series, estimate: float, quantile: float, error: float
) -> None:
    assert (values == estimate).any()
    assert (values < estimate).mean() <= quantile + error
    assert (values <= estimate).mean() >= quantile - error


def test_falls_back_to_csv_files_and_skips_missing_sources(spark, tmp_path, caplog):
    (tmp_path / "ward_monitoring.csv").write_text(
        'No.,Fall Detection,Heart Rate (bpm),Body Temperature (°C)\n1,Yes,72,"36,8"\n2,No,ERR,37\n',
        encoding="utf-8",
    )
    (tmp_path / "heart_rate_series.csv").write_text("T1,T2\n0,\n1,\n2,\n3,\n4,\n5,\n")
    study = Study(spark, str(tmp_path))
    df = (
        study.unified()
        .select("heart_rate", "temperature", "fall_detected")
        .orderBy("row_id")
    )
    assert [tuple(row) for row in df.collect()] == [(72.0, None, 1), (None, 37.0, 0)]
    (sample,) = records(training_sets.forecast_set(study))
    assert (sample["hr_lag_5"], sample["hr_lag_1"], sample["next_heart_rate"]) == (
        0,
        4,
        5,
    )
    assert study.sources_used() == ["heart_rate_series", "ward_monitoring"]
    assert "spot_checks is absent or empty" in caplog.text


def test_each_csv_in_directory_is_parsed_with_its_own_header(spark, tmp_path, caplog):
    contents = (
        'Pulse,Note,SpO2\n60,"two\nlines",97\n',
        "spo2,Heart Rate\n98,61\n",
        'Pulse\n"open',
    )
    (tmp_path / "spot_checks").mkdir()
    for index, content in enumerate(contents):
        (tmp_path / "spot_checks" / f"{index}.csv").write_text(content)
    df = (
        Study(spark, str(tmp_path))
        .unified(["spot_checks"])
        .select("heart_rate", "spo2")
    )
    assert sorted(map(tuple, df.collect())) == [(60, 97), (61, 98)]
    assert "unreadable, such as 2.csv" in caplog.text


@pytest.mark.parametrize(
    ("tallest", "heights"), [("3", [1.7, 3.0]), ("180", [0.017, 1.8])]
)
def test_height_unit_is_inferred_per_table(spark, tmp_path, tallest, heights):
    rows = [{"row_id": 1, "height": "1.7"}, {"row_id": 2, "height": tallest}]
    df = Study(spark, write_inputs(tmp_path, wearable_health=rows)).demographics()
    assert sorted(row["height"] for row in records(df)) == pytest.approx(heights)


def test_prepare_overwrites_existing_training_sets(spark, tmp_path, sample_dir):
    single_row_dir = write_inputs(
        tmp_path / "source", spot_checks=[{"row_id": 1, "pulse": "72"}]
    )
    for source_dir in (sample_dir, single_row_dir):
        report = training_sets.prepare(spark, source_dir, str(tmp_path / "sets"))
    assert [tuple(row) for row in report.collect()] == [
        ("status", "NORMAL", 1, None, None)
    ]


def test_holdout_ignores_order_and_partitioning(spark):
    input_dfs = (
        spark.range(503, numPartitions=1),
        spark.range(502, -1, -1, numPartitions=7),
    )
    first, second = (
        set(with_holdout(df, ["id"]).where("is_test").collect()) for df in input_dfs
    )
    assert first == second
    assert len(first) == 101


def test_approximate_feature_quantiles(spark, study_dir):
    unified = run_reference_sql("unify_training_sources", study_dir).to_pandas()
    estimates = records(datasets.approximate_feature_quantiles(spark, study_dir))
    assert len(estimates) == 8
    for row in estimates:
        values = unified[row["feature"]].dropna()
        assert row["value_count"] == len(values)
        for percentile in (5, 50, 95):
            assert_near_quantile(
                values, row[f"p{percentile:02}"], percentile / 100, error=0.001
            )


def test_approximate_daily_vitals(spark, awkward_dir):
    events = pd.DataFrame(read_input(awkward_dir, "sensor_events"))
    vitals = events[events.topic == "health.vitals"].dropna(
        subset=["patient_id", "event_time"]
    )
    vitals_by_date = dict(list(vitals.groupby(vitals.event_time.dt.date)))
    estimates = records(reports.approximate_daily_vitals(spark, awkward_dir))
    assert sorted(row["reading_date"] for row in estimates) == sorted(vitals_by_date)
    for row in estimates:
        day = vitals_by_date[row["reading_date"]]
        assert (row["row_count"], row["patient_estimate"]) == (
            len(day),
            day.patient_id.nunique(),
        )
        for percentile in (5, 50, 95):
            estimate = row[f"heart_rate_p{percentile:02}"]
            assert_near_quantile(
                day.heart_rate.dropna(), estimate, percentile / 100, error=0.01
            )
