"""Tests for model training, persistence, inference and evaluation on holdout data."""

import math
from dataclasses import replace
from unittest.mock import patch

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr
from wardwatch.ml import ensembles, features, forecasting, metrics
from wardwatch.ml.isolation_forest import IsolationForest, _compute_anomaly_scores
from wardwatch.runtime import create_literal_df
from wardwatch.sources.files import CommitLog
from wardwatch.sources.inputs import read_table
from wardwatch.sources.messages import decode


def assert_metrics_acceptable(rows) -> None:
    actual = {(row["model"], row["metric"]): row["metric_value"] for row in rows}
    assert len(actual) == 15
    assert actual["status_classifier", "accuracy"] >= 0.95
    assert actual["status_classifier", "f1_macro"] >= 0.85
    assert actual["risk_regressor", "r2"] >= 0.55
    assert actual["heart_rate_forecaster", "r2"] >= 0.95
    assert actual["anomaly_detector", "recall"] >= 0.7
    assert 0.09 <= actual["anomaly_detector", "contamination_ratio"] <= 0.11


def assert_best_model_selected(
    predictions, target: str, metric_fn, min_score: float
) -> None:
    test = predictions[predictions.is_test]
    candidates = {
        "random_forest": f"forest_{target}",
        "gradient_boosting": f"boosted_{target}",
    }
    scores = {
        name: metric_fn(test.iloc[:, 2], test[column])
        for name, column in candidates.items()
    }
    best = max(scores, key=scores.get)
    assert min(scores.values()) >= min_score
    assert set(predictions.algorithm) == {best}
    assert predictions[f"predicted_{target}"].equals(predictions[candidates[best]])


def r2(y_true, y_pred) -> float:
    return 1 - ((y_pred - y_true) ** 2).mean() / y_true.var(ddof=0)


def macro_f1(y_true, y_pred) -> float:
    masks = [(y_true == label, y_pred == label) for label in {*y_true, *y_pred}]
    return np.mean(
        [2 * (true & pred).sum() / (true.sum() + pred.sum()) for true, pred in masks]
    )


def test_random_forest_is_deterministic_across_core_counts(spark):
    def fit_and_describe(cores: int) -> list[str]:
        df = spark.range(60_000, numPartitions=cores).selectExpr("id", "sin(id) AS x")
        with patch.object(type(spark.sparkContext), "defaultParallelism", cores):
            vectors = ensembles.build_labelled_vectors(
                df, 60_000, ["id"], ["x"], expr("id % 7")
            )
            model = ensembles.fit_forest(
                vectors, ["x"], [], {"numTrees": 3, "maxDepth": 2}
            )
        return model.pipeline.stages[0].toDebugString.splitlines()[1:]

    assert fit_and_describe(cores=2) == fit_and_describe(cores=4)


def test_isolation_forest_detects_outliers_regardless_of_partitioning(spark):
    def compute_scores(partitions: int) -> dict[int, float]:
        points_df = spark.range(3000, numPartitions=partitions).selectExpr(
            "id", "sin(id) + IF(id < 30, 4 + id, 0) AS x", "cos(id * 7) AS y"
        )
        _, scored_df = IsolationForest.fit(points_df, 3000, ["id"], ["x", "y"])
        return dict(scored_df.select("id", "anomaly_score").collect())

    scores = compute_scores(partitions=1)
    assert scores == compute_scores(partitions=5)
    assert all(scores[outlier_id] < 0 for outlier_id in range(30))
    sorted_scores = sorted(scores.values())
    assert sorted_scores[299] <= 0 <= sorted_scores[300]


def test_f1_is_zero_for_classes_without_predictions_or_support(spark):
    df = create_literal_df(
        spark, ["aa", "aa", "ac", "ba"], "truth string, guess string"
    )
    report = metrics.classification_report(
        metrics.confusion_counts(df, "truth", "guess")
    )
    scores = dict(report.select("label", F.round("f1_score", 4)).collect())
    assert scores == {"a": 0.6667, "b": 0, "c": 0, "macro": 0.2222, "weighted": 0.5}


def test_r2_of_constant_target_is_one_only_for_exact_predictions(spark):
    df = create_literal_df(
        spark, [(0.1, 0.1), (0.1, 0.3), (0.1, 0.1)], "truth double, off double"
    )
    errors_df = metrics.regression_errors(df, "truth", {"exact": "truth", "off": "off"})
    assert dict(errors_df.select("method", "r2").collect()) == {
        "exact": 1.0,
        "off": 0.0,
    }


def test_multi_step_forecast_uses_one_python_eval_and_matches_single_step(spark):
    lag_cols = features.LAG_FEATURES
    lag_exprs = (f"60 + id % {31 + n} AS {name}" for n, name in enumerate(lag_cols))
    df = spark.range(500).selectExpr("id", *lag_exprs)
    vectors = ensembles.build_labelled_vectors(
        df, 500, ["id"], lag_cols, (df[1] + df[3]) / 2
    )
    model = ensembles.fit_forest(vectors, lag_cols, [], {"numTrees": 3, "maxDepth": 6})
    heart_rates_df = spark.range(50).selectExpr(
        "id % 10 AS patient_id",
        "timestamp_seconds(id) AS reading_time",
        "60 + id % 29 heart_rate",
    )
    forecast_df = forecasting.forecast_multi_step(heart_rates_df, model, 6)
    assert (
        forecast_df._jdf.queryExecution()
        .optimizedPlan()
        .toString()
        .count("ArrowEvalPython")
        == 1
    )
    rows = model.predict(forecast_df, col("lags"), "single").collect()
    assert len(rows) == 60 and all(row.predicted_rate == row.single for row in rows)


def test_anomaly_scoring_uses_per_row_lookups_only_for_lower_tree_levels(spark):
    class LookupCountingArray(np.ndarray):
        def __getitem__(self, nodes):
            index_ndims.append(np.ndim(nodes))
            return np.asarray(self)[nodes]

        take = __getitem__

    def get_path_length(tree, row, node=1):
        while node < 256:
            node = 2 * node + (row[tree.feature[node]] > tree.cut[node])
        return tree.relative_length[node - 256]

    points_df = spark.range(300).selectExpr("id", "sin(id) AS x", "cos(id * 7) AS y")
    trees = IsolationForest.fit(points_df, 300, ["id"], ["x", "y"])[0].trees
    index_ndims = []
    rows = np.random.default_rng(1).normal(size=(20, 2))
    totals = sum(
        np.array([get_path_length(tree, row) for row in rows])
        for tree in trees.itertuples()
    )
    instrumented_trees = trees.assign(
        cut=trees.cut.map(lambda cuts: cuts.view(LookupCountingArray))
    )
    assert (
        _compute_anomaly_scores(instrumented_trees, rows.ravel(), 2).tolist()
        == np.exp2(-totals / 100).tolist()
    )
    assert sum(index_ndims) == 5 * len(trees)
