"""Random forest and gradient boosting models with a common interface."""

import math
from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, array_max, avg, col, get, lit, rint, struct

from wardwatch.ml.binning import BinnedDataset, binned
from wardwatch.ml.boosting import Boosting, ResidualBoosting, squared_errors
from wardwatch.ml.features import input_array
from wardwatch.ml.forest import Forest
from wardwatch.ml.stored_trees import EnsembleLayout, StoredTrees
from wardwatch.runtime import materialize, create_literal_df

FOREST = "random_forest"
BOOSTING = "gradient_boosting"

# Every task sends one histogram per tree node, so small tasks add more overhead than they save.
_ROWS_PER_TASK = (20_000, 1_000_000)
_MAX_SMALL_TASKS = 16
_MAX_DEPTH = 30
_ERROR_SCHEMA = "size bigint, squares array<double>"
_CURVE_SCHEMA = "round_no int, row_count bigint, baseline_rmse double, rmse double"


@dataclass(frozen=True)
class TreeModel:
    """A fitted tree ensemble whose pipeline has a single `StoredTrees` stage.

    Regression trees predict the difference from `offset`. Models saved as Spark ML pipelines can
    also be loaded; in that format, a boosted classifier has one stage per class.
    """

    algorithm: str
    features: Sequence[str]
    classes: Sequence[str]
    pipeline: PipelineModel
    offset: float = 0.0

    def predict(self, df: DataFrame, inputs: Column, output_col: str) -> DataFrame:
        """Set `output_col` to the prediction for `inputs`, an array of doubles."""
        if not self.classes:
            prediction = col("prediction") + self.offset
        elif self.algorithm == FOREST or self._is_stored:
            prediction = get(lit(list(self.classes)), col("prediction").cast("int"))
        else:
            margins = (
                struct(
                    vector_to_array(col(f"_margin_{index}"))[1], lit(name).alias("name")
                )
                for index, name in enumerate(self.classes)
            )
            prediction = array_max(array(*margins))["name"]
        inputs = inputs if self._is_stored else array_to_vector(inputs)
        predictions_df = self.pipeline.transform(df.withColumn("_features", inputs))
        columns = dict.fromkeys([*df.columns, output_col])
        return predictions_df.withColumn(output_col, prediction).selectExpr(*columns)

    def fed_back(self, lags: Column, steps: int) -> Column | None:
        """Return a regressor's recursive forecast using `StoredTrees.fed_back`.

        Returns None for Spark ML models, where the caller must chain `predict` calls instead.
        """
        stage = self.pipeline.stages[0]
        return stage.fed_back(lags, steps, self.offset) if self._is_stored else None

    def save(self, spark: SparkSession, path: str) -> dict:
        """Write the trees to a new directory and return the metadata required by `load`."""
        metadata = {"classes": list(self.classes), "offset": self.offset}
        if self._is_stored:
            return {**metadata, "layout": self.pipeline.stages[0].save(path)}
        self.pipeline.write().session(spark).save(path)
        return metadata

    @classmethod
    def load(cls, spark: SparkSession, path: str, model_card: Mapping) -> "TreeModel":
        """Load a saved model."""
        if "layout" in model_card:
            pipeline = PipelineModel(
                [StoredTrees.load(spark, path, model_card["layout"])]
            )
        else:
            pipeline = PipelineModel.read().session(spark).load(path)
        offset = model_card.get("offset", 0.0)
        return cls(
            model_card["algorithm"],
            model_card["features"],
            model_card["classes"],
            pipeline,
            offset,
        )

    @property
    def _is_stored(self) -> bool:
        return isinstance(self.pipeline.stages[0], StoredTrees)


def build_labelled_vectors(
    df: DataFrame,
    row_count: int,
    key_cols: Sequence[str],
    features: Sequence[str],
    label: Column,
) -> DataFrame:
    """Build labelled feature vectors with deterministic partitioning and row order.

    Tree resampling is seeded per partition, so this makes training reproducible on any cluster.
    """
    num_small_tasks, num_large_tasks = (
        math.ceil(row_count / task_size) for task_size in _ROWS_PER_TASK
    )
    return materialize(
        df.repartition(
            max(min(num_small_tasks, _MAX_SMALL_TASKS), num_large_tasks, 1), *key_cols
        )
        .sortWithinPartitions(*key_cols)
        .select(
            array_to_vector(input_array(features)).alias("_features"),
            label.cast("double").alias("_label"),
        )
    )


def fit_forest(
    vectors: DataFrame,
    features: Sequence[str],
    classes: Sequence[str],
    params: Mapping,
    binned_data: BinnedDataset | None = None,
) -> TreeModel:
    """Fit a random forest of `numTrees` trees, each at most `maxDepth` levels deep.

    If `classes` is non-empty, fits a classifier whose labels are indexes into it. Pass
    `binned_data` to reuse the output of `binned`; its labels are used without centering.
    """
    (num_trees, depth), offset = _get_size_and_depth(params, "numTrees"), 0.0
    if not classes and not binned_data:
        # A tree with an empty bootstrap sample predicts 0, so center the labels around 0.
        offset = vectors.agg(rint(avg("_label"))).first()[0]
        vectors = vectors.withColumn("_label", col("_label") - offset)
    with nullcontext(binned_data) if binned_data else binned(vectors) as (
        blocks,
        borders,
    ):
        tree_batches = Forest(num_trees, depth, len(features), len(classes)).waves(
            blocks
        )
        layout = EnsembleLayout(borders, depth, len(classes), divisor=num_trees)
        trees = StoredTrees(vectors.sparkSession, tree_batches, layout)
    return TreeModel(FOREST, features, classes, PipelineModel([trees]), offset)


def fit_boosting(
    vectors: DataFrame,
    features: Sequence[str],
    classes: Sequence[str],
    params: Mapping,
    binned_data: BinnedDataset | None = None,
) -> TreeModel:
    """Fit `maxIter` boosting rounds at `maxDepth`, using one-vs-rest if `classes` is non-empty."""
    spark, (num_rounds, depth) = vectors.sparkSession, _get_size_and_depth(
        params, "maxIter"
    )
    with nullcontext(binned_data) if binned_data else binned(vectors) as (
        blocks,
        borders,
    ):
        boosting = Boosting(num_rounds, depth, len(features), len(classes))
        fitted_trees = boosting.fit(boosting.dealt(blocks))
        tree_rows = [tree.to_row(tree_id) for tree_id, tree in enumerate(fitted_trees)]
    layout = EnsembleLayout(borders, depth, len(classes), by_class=bool(classes))
    trees = StoredTrees(spark, [spark.sparkContext.parallelize(tree_rows, 1)], layout)
    return TreeModel(BOOSTING, features, classes, PipelineModel([trees]))


def compute_boosting_curve(
    vectors: DataFrame, num_rounds: int, depth: int
) -> DataFrame:
    """Compute the training RMSE of squared-error boosting after 0 to `num_rounds` trees.

    Round 0 predicts the mean, and every tree is scaled by the learning rate. `fit_boosting` gives
    its first tree full weight instead, so its staged errors would not match this curve.
    """
    mean = vectors.agg(avg("_label")).first()[0]
    if mean is None:
        return create_literal_df(vectors.sparkSession, [], _CURVE_SCHEMA)
    with binned(vectors.withColumn("_label", col("_label") - mean)) as (
        blocks,
        borders,
    ):
        boosting = ResidualBoosting(num_rounds, depth, len(borders))
        trees = list(boosting.fit(boosting.dealt(blocks)))
        error_sums = blocks.map(partial(squared_errors, trees))
        error_sums = materialize(
            vectors.sparkSession.createDataFrame(error_sums, _ERROR_SCHEMA)
        )
    rmse_sql = ", ".join(
        f"sqrt(sum(squares[{n}]) / sum(size))" for n in range(num_rounds + 1)
    )
    return (
        error_sums.selectExpr("sum(size) AS row_count", f"array({rmse_sql}) AS errors")
        .selectExpr("*", "posexplode(errors) AS (round_no, rmse)")
        .selectExpr("round_no", "row_count", "errors[0] AS baseline_rmse", "rmse")
    )


def _get_size_and_depth(params: Mapping, size_param: str) -> tuple[int, int]:
    size = params.get(size_param, 20)
    depth = params.get("maxDepth", 5)
    if unknown := set(params) - {size_param, "maxDepth"}:
        raise ValueError(f"Unknown settings: {sorted(unknown)}.")
    if size < 1 or not 1 <= depth <= _MAX_DEPTH:
        raise ValueError(
            f"An ensemble needs at least one tree, of 1 to {_MAX_DEPTH} levels."
        )
    return size, depth
