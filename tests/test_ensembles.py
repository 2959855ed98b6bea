"""Tests for random forests and gradient boosting: parity with Spark ML and driver footprint."""

import uuid
from unittest.mock import patch

import numpy as np
import pandas as pd
import pytest
from pyspark import cloudpickle
from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.regression import DecisionTreeRegressor, GBTRegressor
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, expr, lit, pandas_udf, udf
from wardwatch.ml import binning, ensembles, stored_trees
from wardwatch.ml.features import input_array
from wardwatch.ml.registry import ModelStore
from wardwatch.ml.trees import (
    Tree,
    to_sparse_histograms,
    build_sparse_histograms,
    build_histograms,
)

FEATURES = ["x", "y"]
SPARK_ML_PARAMS = {"featuresCol": "_features", "labelCol": "_label", "maxBins": 128}
NUM_ROWS = 3000


@pytest.fixture(scope="module")
def rows(spark):
    features_df = spark.range(NUM_ROWS).selectExpr(
        "id", "pmod(hash(id), 50) x", "pmod(hash(id, 1), 20) y"
    )
    return features_df.selectExpr(
        "*", "9 * sin(x / 7) + sqrt(y) * cos(x) + id % 2 AS z"
    )


def make_vectors(df, label_expr="z"):
    return ensembles.build_labelled_vectors(
        df, NUM_ROWS, ["id"], FEATURES, expr(label_expr)
    )


def predictions(model, df) -> list:
    scored_rows = model.predict(df, input_array(FEATURES), "predicted").collect()
    return [row.predicted for row in sorted(scored_rows)]


def spark_ml_model(estimator, df) -> ensembles.TreeModel:
    pipeline = PipelineModel([estimator.fit(make_vectors(df))])
    return ensembles.TreeModel(ensembles.BOOSTING, FEATURES, [], pipeline)


def test_loaded_forest_is_not_serialized_into_udf_closure(spark, rows, tmp_path):
    model = ensembles.fit_forest(
        make_vectors(rows), FEATURES, [], {"numTrees": 20, "maxDepth": 20}
    )
    store = ModelStore(spark, str(tmp_path))
    store.save("deep", model, {})
    with patch.object(F, "pandas_udf", wraps=pandas_udf) as udf_spy:
        assert predictions(store.load("deep"), rows) == predictions(model, rows)
    assert len(cloudpickle.dumps(udf_spy.call_args.args[0])) < 5000
    assert sum(len(tree.left) for tree in model.pipeline.stages[0].trees) > 5000


def test_boosting_matches_saved_spark_ml_model(spark, rows, tmp_path, monkeypatch):
    monkeypatch.setattr(binning, "FEWEST_ROWS_PER_TASK", 1000)
    params = {"maxIter": 4, "maxDepth": 3}
    store = ModelStore(spark, str(tmp_path))
    store.save(
        "former", spark_ml_model(GBTRegressor(**SPARK_ML_PARAMS, **params), rows), {}
    )
    model = ensembles.fit_boosting(
        make_vectors(rows).repartition(3), FEATURES, [], params
    )
    assert predictions(model, rows) == pytest.approx(
        predictions(store.load("former"), rows)
    )


def test_multiclass_boosting_matches_spark_ml_one_vs_rest_margins(rows):
    params = {"maxIter": 3, "maxDepth": 3}
    vectors_df = make_vectors(rows, "int(z > 0) + int(z > 6)")
    (stage,) = ensembles.fit_boosting(
        vectors_df, FEATURES, list("abc"), params
    ).pipeline.stages
    binary_df = vectors_df.withColumn("_label", expr("double(_label = 1)"))
    expected = (
        GBTClassifier(**SPARK_ML_PARAMS, **params)
        .fit(binary_df)
        .transform(binary_df)
        .collect()
    )
    bins = binning.to_bins(
        np.array([row["_features"] for row in expected]), stage.layout.borders
    )
    margins = sum(tree.value[tree.leaves(bins), 0] for tree in stage.trees[1::3])
    assert margins == pytest.approx([row.rawPrediction[1] for row in expected])


def test_boosting_curve_uses_bounded_number_of_input_scans(spark, rows):
    vectors_df = make_vectors(rows)
    rows_read = spark.sparkContext.accumulator(0)
    counting_udf = udf(lambda label: rows_read.add(1) or label, "double")
    curve_df = ensembles.compute_boosting_curve(
        vectors_df.withColumn("_label", counting_udf("_label")), 6, 2
    )
    actual = [row.rmse for row in sorted(curve_df.collect())]
    assert rows_read.value <= 3 * NUM_ROWS
    step = lit(rows.agg(avg("z")).first()[0])
    expected = []
    for _ in actual:
        vectors_df = vectors_df.select(
            "_features", (col("_label") - step).alias("_label")
        )
        expected.append(vectors_df.selectExpr("sqrt(avg(_label * _label))").first()[0])
        vectors_df = (
            DecisionTreeRegressor(**SPARK_ML_PARAMS, maxDepth=2)
            .fit(vectors_df)
            .transform(vectors_df)
        )
        step = 0.1 * col("prediction")
    assert actual == pytest.approx(expected)


def count_jobs(spark, action) -> int:
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))


def random_blocks(num_blocks: int) -> list[binning.BinnedBlock]:
    bins = np.random.default_rng(0).integers(0, 40, (num_blocks, 500, 3), np.uint8)
    labels = (bins.sum(axis=2) // 40).astype(float)
    counts = np.ones(500, np.int64)
    return [
        binning.BinnedBlock((n, 0), bins[n], labels[n], counts)
        for n in range(num_blocks)
    ]


def test_sparse_histograms_avoid_argsort_for_many_small_nodes():
    (block,), node_indices = random_blocks(1), np.arange(500) % 100
    args = (
        block.bins,
        np.stack([block.counts, block.labels]),
        node_indices,
        np.tile([2, 0], (100, 1)),
    )
    with patch.object(np, "unique", side_effect=AssertionError):
        actual = [np.vstack(histogram) for histogram in build_sparse_histograms(*args)]
    expected = [
        np.vstack(histogram)
        for histogram in to_sparse_histograms(build_histograms(*args))
    ]
    assert len(actual) == 2 and all(map(np.array_equal, actual, expected))


def test_task_loads_trees_once_for_a_million_rows(rows):
    model = ensembles.fit_forest(
        make_vectors(rows), FEATURES, [], {"numTrees": 3, "maxDepth": 8}
    )
    with patch.object(F, "pandas_udf", wraps=pandas_udf) as udf_spy:
        expected = predictions(model, rows)
    batch = pd.DataFrame([(row.x, row.y) for row in sorted(rows.collect())])
    with patch.object(stored_trees, "_read", wraps=stored_trees._read) as read_spy:
        with patch.object(stored_trees, "_ROWS_PER_DESCENT", 300):
            batch_outputs = list(udf_spy.call_args.args[0]([batch] * 334))
    assert read_spy.call_count == 1
    assert [(output + model.offset).tolist() for output in batch_outputs] == [
        expected
    ] * 334
