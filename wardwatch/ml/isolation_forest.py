"""Isolation forest (Liu, Ting and Zhou, 2008), which Spark ML does not provide.

Spark samples the rows for each tree and builds the trees in parallel. The forest has a fixed size
of under 2 MB, so it is serialized in the task closure and scores Arrow batches without a shuffle.
"""

import math
import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from typing import ClassVar

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, expr, lit, pmod, xxhash64

from wardwatch.ml.features import input_array
from wardwatch.ml.holdout import SEED
from wardwatch.operators.quantiles import column_quantiles
from wardwatch.runtime import materialize

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

NUM_TREES = 100
ROWS_PER_TREE = 256
CONTAMINATION = 0.1

# Each tree is an array-backed complete binary tree: the root is 1 and node n has children 2n and
# 2n + 1. Below an unsplit node, every row goes left and keeps that node's path length.
_DEPTH = math.ceil(math.log2(ROWS_PER_TREE))
_NUM_LEAVES = 2**_DEPTH
# In the top levels, comparing a whole column per node is faster than per-row traversal.
_TOP_LEVELS = 3
_TREE_SCHEMA = (
    "tree int, feature array<int>, cut array<double>, relative_length array<double>"
)


@dataclass(frozen=True)
class IsolationForest:
    """A fitted forest. Predicts `threshold` minus the isolation score; negative means anomalous."""

    algorithm: ClassVar[str] = "isolation_forest"
    features: Sequence[str]
    trees: pd.DataFrame
    threshold: float = 0.0

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        row_count: int,
        key_cols: Sequence[str],
        features: Sequence[str],
    ) -> tuple["IsolationForest", DataFrame]:
        """Fit a forest that flags the most anomalous 10% of rows.

        Returns the forest and `df` with an added `anomaly_score` column.
        """
        inputs = input_array(features)
        trees_df = (
            _sample_candidates(
                df.select(*key_cols, inputs.alias("inputs")), row_count, key_cols
            )
            .groupBy("tree")
            .applyInPandas(_build_tree, _TREE_SCHEMA)
        )
        forest = cls(features, _collect_trees(trees_df))
        scored_df = materialize(df.withColumn("isolation", forest.isolation(inputs)))
        threshold = column_quantiles(scored_df, ["isolation"], 1 - CONTAMINATION)[
            "isolation"
        ]
        scored_df = scored_df.withColumn("anomaly_score", threshold - col("isolation"))
        return replace(forest, threshold=threshold), scored_df.drop("isolation")

    def isolation(self, inputs: Column) -> Column:
        """Compute the isolation score of `inputs`, from 0 to 1. Shorter paths score higher."""
        trees = self.trees
        num_features = len(self.features)

        @arrow_udf("double")
        def isolation_score(batch: pa.Array) -> pa.Array:
            return pa.array(
                _compute_anomaly_scores(trees, batch.flatten().to_numpy(), num_features)
            )

        return isolation_score(inputs)

    def predict(self, df: DataFrame, inputs: Column, output_col: str) -> DataFrame:
        """Set `output_col` to the anomaly score of `inputs`, an array of doubles."""
        return df.withColumn(output_col, self.threshold - self.isolation(inputs))

    def save(self, spark: SparkSession, path: str) -> dict:
        """Write the trees to a new directory and return the metadata required by `load`."""
        trees_df = spark.createDataFrame(pa.Table.from_pandas(self.trees), _TREE_SCHEMA)
        trees_df.coalesce(1).write.parquet(path)
        return {"threshold": self.threshold, "contamination": CONTAMINATION}

    @classmethod
    def load(
        cls, spark: SparkSession, path: str, model_card: Mapping
    ) -> "IsolationForest":
        """Load a saved forest."""
        trees = _collect_trees(spark.read.schema(_TREE_SCHEMA).parquet(path))
        if trees.empty:
            raise ValueError(f"There are no trees in {path}")
        return cls(model_card["features"], trees, model_card["threshold"])


def _collect_trees(trees_df: DataFrame) -> pd.DataFrame:
    return trees_df.toArrow().sort_by("tree").to_pandas()


def _hash_to_uniform(*cols: str | Column) -> Column:
    return pmod(xxhash64(lit(SEED), *cols), lit(2**53)) / 2**53


def _sample_candidates(
    df: DataFrame, row_count: int, key_cols: Sequence[str]
) -> DataFrame:
    """Sample about twice the rows each tree needs, with a pseudorandom sort key in `draw`."""
    pool_size = min(row_count, NUM_TREES * ROWS_PER_TREE)
    return (
        df.where(_hash_to_uniform(*key_cols) < pool_size / row_count)
        .withColumn("tree", expr(f"explode(sequence(0, {NUM_TREES - 1}))"))
        .select("tree", "inputs", _hash_to_uniform("tree", *key_cols).alias("draw"))
        .where(col("draw") < 2 * ROWS_PER_TREE / pool_size)
    )


def _expected_path_length(num_rows: int) -> float:
    """Return the average path length in a random isolation tree built on `num_rows` rows."""
    if num_rows <= 2:
        return float(num_rows == 2)
    return 2 * (math.log(num_rows - 1) + np.euler_gamma) - 2 * (num_rows - 1) / num_rows


def _build_tree(candidates: pd.DataFrame) -> pd.DataFrame:
    tree_id = int(candidates["tree"].iloc[0])
    sample = np.stack(candidates.nsmallest(ROWS_PER_TREE, "draw")["inputs"].to_list())
    rng = np.random.default_rng([SEED, tree_id])
    split_features = np.zeros(_NUM_LEAVES, np.int32)
    thresholds = np.full(_NUM_LEAVES, np.inf)
    path_lengths = np.zeros(_NUM_LEAVES)
    stack = [(1, 0, sample)]
    while stack:
        node, depth, rows = stack.pop()
        mins, maxs = rows.min(axis=0), rows.max(axis=0)
        splittable_features = np.flatnonzero(mins < maxs)
        if depth == _DEPTH or not len(splittable_features):
            path_lengths[(node << (_DEPTH - depth)) - _NUM_LEAVES] = (
                depth + _expected_path_length(len(rows))
            )
            continue
        feature = splittable_features[rng.integers(len(splittable_features))]
        fraction = rng.random()
        threshold = (1 - fraction) * mins[feature] + fraction * maxs[feature]
        split_features[node] = feature
        thresholds[node] = (
            threshold if mins[feature] <= threshold < maxs[feature] else mins[feature]
        )
        right_mask = rows[:, feature] > thresholds[node]
        stack += [
            (2 * node, depth + 1, rows[~right_mask]),
            (2 * node + 1, depth + 1, rows[right_mask]),
        ]
    relative_lengths = path_lengths / (_expected_path_length(len(sample)) or 1.0)
    tree_row = {
        "tree": tree_id,
        "feature": split_features,
        "cut": thresholds,
        "relative_length": relative_lengths,
    }
    return pd.DataFrame([tree_row])


def _compute_anomaly_scores(
    trees: pd.DataFrame, values: np.ndarray, num_features: int
) -> np.ndarray:
    """Compute an isolation score for each row of `values`, a flattened row-major matrix."""
    columns = np.ascontiguousarray(values.reshape(-1, num_features).T)
    row_indices = np.arange(columns.shape[1])
    total_lengths = np.zeros(columns.shape[1])
    for tree in trees.itertuples():
        nodes = np.zeros_like(row_indices) + _traverse_top_levels(tree, columns, 1)
        column_offsets = tree.feature.astype(np.intp) * len(row_indices)
        for _ in range(_TOP_LEVELS, _DEPTH):
            right_mask = columns.take(
                column_offsets.take(nodes) + row_indices
            ) > tree.cut.take(nodes)
            nodes += nodes
            nodes += right_mask
        total_lengths += tree.relative_length.take(nodes - _NUM_LEAVES)
    return np.exp2(-total_lengths / len(trees))


def _traverse_top_levels(
    tree: tuple, columns: np.ndarray, node: int
) -> np.ndarray | np.uint8:
    """Return the node each row reaches at depth `_TOP_LEVELS`, starting from `node`."""
    if node >> _TOP_LEVELS:
        return np.uint8(node)
    left, right = (
        _traverse_top_levels(tree, columns, child) for child in (2 * node, 2 * node + 1)
    )
    return left ^ (left ^ right) * (columns[tree.feature[node]] > tree.cut[node]).view(
        np.uint8
    )
