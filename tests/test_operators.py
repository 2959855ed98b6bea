"""Tests for the generic operators, covering the code paths for small and large or skewed input."""

from itertools import groupby
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from tests.support import assert_matches_sql, assert_same_rows, at, records
from wardwatch.functions.times import SECOND, block_start
from wardwatch.monitoring.readings import get_latest_readings
from wardwatch.monitoring.scoring import score
from wardwatch.operators import joins, quantiles, sequences
from wardwatch.operators.ranking import number_rows
from wardwatch.plans import archive
from wardwatch.runtime import create_literal_df

BLOCK_SECONDS = [1, 7, 1000]


@pytest.fixture(scope="module")
def series() -> dict[str, list[tuple[int, int]]]:
    """Return time-ordered (second, value) pairs for each key."""
    rng = Random(3)
    return {
        key: [
            (second, rng.randrange(3))
            for second in sorted(rng.sample(range(200), size))
        ]
        for key, size in {"dense": 150, "sparse": 12, "single": 1}.items()
    }


@pytest.fixture
def rows(spark, series):
    points = [
        (key, at(second), value) for key in series for second, value in series[key]
    ]
    return create_literal_df(
        spark, points, "key string, time timestamp, value int"
    ).repartition(5)


@pytest.mark.parametrize("seconds", BLOCK_SECONDS)
def test_lags_are_correct_across_block_boundaries(rows, series, seconds):
    lags = {"one": ("value", 1), "three": ("value", 3)}
    lagged_df = sequences.with_lags(
        rows, ["key"], "time", block_start("time", seconds * SECOND), lags
    )
    expected = []
    for key, points in series.items():
        previous_values = [None] * 3
        for second, value in points:
            row = {"key": key, "time": at(second), "value": value}
            expected.append(
                row | {"one": previous_values[-1], "three": previous_values[-3]}
            )
            previous_values.append(value)
    assert_same_rows(records(lagged_df), expected)


@pytest.mark.parametrize("seconds", BLOCK_SECONDS)
def test_runs_are_merged_across_block_boundaries(rows, series, seconds):
    block = block_start("time", seconds * SECOND)
    input_df = rows.withColumn("size", lit(1))
    runs_df = sequences.runs(
        input_df, ["key"], "time", block, {"size": F.sum}, same=["value"]
    )
    expected = []
    for key, points in series.items():
        runs = [
            [at(second) for second, _ in run]
            for _, run in groupby(points, lambda p: p[1])
        ]
        for run, next_run in zip(runs, [*runs[1:], [None]]):
            bounds = {"started_at": run[0], "ended_at": run[-1], "next_at": next_run[0]}
            expected.append({"key": key, **bounds, "size": len(run)})
    assert_same_rows(records(runs_df.drop("value")), expected)


@pytest.mark.parametrize("seconds", BLOCK_SECONDS)
def test_gap_equal_to_max_gap_does_not_split_run(rows, series, seconds):
    block = block_start("time", seconds * SECOND)
    actual = records(
        sequences.runs(rows, ["key"], "time", block, {}, max_gap=2 * SECOND)
    )
    assert sorted((row["key"], row["started_at"]) for row in actual) == sorted(
        (key, at(second))
        for key, points in series.items()
        for index, (second, _) in enumerate(points)
        if index == 0 or second - points[index - 1][0] > 2
    )


@pytest.mark.parametrize("values_per_task", [40, quantiles.VALUES_PER_TASK])
@pytest.mark.parametrize("fraction", [0.5, 0.9])
def test_quantiles_are_exact(spark, monkeypatch, fraction, values_per_task):
    monkeypatch.setattr(quantiles, "VALUES_PER_TASK", values_per_task)
    rng = Random(5)
    gaussian = [rng.gauss(0, 9) for _ in range(400)]
    skewed = [rng.choice((7.0, rng.random())) for _ in range(400)]
    values = zip(gaussian, skewed, [None] * 400)
    df = create_literal_df(
        spark, values, "spread double, crowded double, absent double"
    )
    assert quantiles.column_quantiles(df, df.columns, fraction) == pytest.approx(
        {
            "spread": np.quantile(gaussian, fraction),
            "crowded": np.quantile(skewed, fraction),
        },
        rel=1e-12,
    )


def test_rows_are_numbered_in_order_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    unsorted_df = session.range(500).select((col("id") * 7 % 500).alias("value"))
    numbered_df, row_count = number_rows(unsorted_df, ["value"], "number")
    assert numbered_df.rdd.getNumPartitions() > 1
    assert row_count == 500
    assert numbered_df.filter("number != value").isEmpty()


@pytest.mark.parametrize(
    ("size", "join"), [(2**40, "SortMergeJoin"), (99, "BroadcastHashJoin")]
)
def test_broadcasts_only_small_lookup_tables(spark, capsys, rows, size, join):
    lookup_df = create_literal_df(
        spark, [("dense", 1), ("unused", 2)], "key string, found int"
    )
    joined_df = joins.look_up(rows, lookup_df, size, ["key"], spread_by=["time"])
    joined_df.explain()
    assert join in capsys.readouterr().out
    assert dict(joined_df.groupBy("found").count().collect()) == {1: 150, None: 13}


def test_latest_readings_are_correct_without_broadcast(
    spark, monkeypatch, capsys, awkward_dir
):
    monkeypatch.setattr(joins, "BROADCAST_BYTES", 10)
    latest_df = score(get_latest_readings(archive.events(spark, awkward_dir)))
    latest_df.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert_matches_sql(latest_df, "latest_patient_status", awkward_dir)
