"""Tree ensembles backed by shared storage. Prediction tasks load a few trees at a time."""

from collections.abc import Iterable, Iterator, Mapping
from typing import NamedTuple, Self

import numpy as np
import pandas as pd
import pyarrow.parquet as pq
from pyarrow import fs
from pyspark import RDD
from pyspark.ml import Transformer
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, pandas_udf, struct

from wardwatch.llm.steps import ship_library, open_task_filesystem
from wardwatch.ml.binning import to_bins
from wardwatch.ml.trees import TREE_SCHEMA, Tree
from wardwatch.runtime import work_folder
from wardwatch.sources import files

_LEAVES_PER_FILE = 2**20
# Deep trees grow with the training set, so amortize each model read over many rows.
_ROWS_PER_MODEL_READ = 2**21
# Traverse each tree in chunks of rows to keep intermediate arrays small.
_ROWS_PER_DESCENT = 2**15


class EnsembleLayout(NamedTuple):
    """Ensemble input and output metadata. With `by_class`, trees map to classes round-robin."""

    borders: list[list[float]]
    depth: int
    classes: int
    by_class: bool = False
    divisor: int = 1


class StoredTrees(Transformer):
    """Adds a `prediction` column (regression value or class index) from the `_features` array."""

    def __init__(
        self,
        spark: SparkSession,
        parts: Iterable[RDD | DataFrame],
        layout: EnsembleLayout,
    ):
        super().__init__()
        self.spark = spark
        self.layout = layout
        self.folder = work_folder(spark, "trees")
        for part in parts:
            trees_df = (
                spark.createDataFrame(part, TREE_SCHEMA)
                if isinstance(part, RDD)
                else part
            )
            self._write(trees_df, self.folder, "append")

    @classmethod
    def load(cls, spark: SparkSession, folder: str, layout: Mapping) -> Self:
        """Load saved trees by copying them to shared storage that executors can read."""
        trees_df = spark.read.parquet(folder).select("number", *Tree._fields)
        return cls(spark, [trees_df], EnsembleLayout(**layout))

    def save(self, folder: str) -> dict:
        """Write the trees to a new directory and return the layout required by `load`."""
        self._write(self._table(), folder, "error")
        return self.layout._asdict()

    @property
    def trees(self) -> list[Tree]:
        """All trees, collected to the driver for inspection. Not needed to train or predict."""
        return [
            Tree.from_row(row)
            for row in self._table().orderBy("number").toLocalIterator()
        ]

    @property
    def toDebugString(self) -> str:
        """A header followed by a description of every node, like Spark ML's `toDebugString`."""
        lines = [f"Trees in {self.folder}", f"Borders of bins: {self.layout.borders}"]
        for tree_id, tree in enumerate(self.trees):
            for node, (feature, threshold, left, value) in enumerate(zip(*tree[1:])):
                rule = f"to {left} if feature {feature} is in bin {threshold} or below, else {left + 1}"
                lines.append(
                    f"{tree_id}.{node}: {value.tolist() if left == node else rule}"
                )
        return "\n".join(lines)

    def fed_back(self, lags: Column, steps: int, offset: float) -> Column:
        """Return a recursive forecast as an array of `steps` predictions.

        Each prediction includes `offset` and becomes the most recent lag for the next step.
        """
        ship_library(self.spark)
        uri = files.qualify_path(self.spark, self.folder)
        layout = self.layout
        num_lags = len(layout.borders)

        def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
            matrices = (batch.to_numpy(float) for batch in batches)
            for histories in _group_batches(matrices, _ROWS_PER_MODEL_READ // 4):
                for _ in range(steps):
                    bins = [
                        to_bins(history[:, :num_lags], layout.borders)
                        for history in histories
                    ]
                    step_results = zip(
                        _predict_batches(bins, uri, layout), histories, strict=True
                    )
                    histories = [
                        np.column_stack([preds + offset, history])
                        for preds, history in step_results
                    ]
                yield from (
                    pd.Series(np.fliplr(history[:, :steps]).tolist())
                    for history in histories
                )

        return pandas_udf(predict, "array<double>")(self._inputs(lags))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        ship_library(self.spark)
        uri = files.qualify_path(self.spark, self.folder)
        layout = self.layout

        def predict(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
            bins = (to_bins(batch.to_numpy(float), layout.borders) for batch in batches)
            for batch_group in _group_batches(bins, _ROWS_PER_MODEL_READ):
                yield from _predict_batches(batch_group, uri, layout)

        inputs = self._inputs(col("_features"))
        return dataset.withColumn("prediction", pandas_udf(predict, "double")(inputs))

    def _inputs(self, values: Column) -> Column:
        return struct(
            *(values[n].alias(f"x{n}") for n in range(len(self.layout.borders)))
        )

    def _table(self) -> DataFrame:
        return self.spark.read.schema(TREE_SCHEMA).parquet(self.folder)

    def _write(self, trees_df: DataFrame, folder: str, mode: str) -> None:
        trees_per_file = max(_LEAVES_PER_FILE >> self.layout.depth, 1)
        trees_df.write.option("maxRecordsPerFile", trees_per_file).parquet(
            folder, mode, compression="zstd"
        )


def _group_batches(
    batches: Iterable[np.ndarray], min_rows: int
) -> Iterator[list[np.ndarray]]:
    """Group batches into lists of at least `min_rows` rows. The last group may be smaller."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) >= min_rows:
            yield buffer
            buffer = []
    if buffer:
        yield buffer


def _read(uri: str) -> Iterator[tuple[int, Tree]]:
    """Yield (ID, tree) pairs in ID order so floating-point sums do not depend on file layout."""
    filesystem = open_task_filesystem(uri)
    paths = [
        f.path
        for f in filesystem.get_file_info(fs.FileSelector(""))
        if f.extension == "parquet"
    ]

    def read_rows(path: str, columns: list[str] | None = None) -> dict[int, dict]:
        with filesystem.open_input_file(path) as source:
            table = pq.ParquetFile(source).read(columns, use_threads=False)
        return {row["number"]: row for row in table.to_pylist()}

    cached_rows = {}
    for tree_id, path in sorted(
        (n, path) for path in paths for n in read_rows(path, ["number"])
    ):
        if tree_id not in cached_rows:
            cached_rows = read_rows(path)
        yield tree_id, Tree.from_row(cached_rows[tree_id])


def _predict_batches(
    batches: list[np.ndarray], uri: str, layout: EnsembleLayout
) -> Iterator[pd.Series]:
    num_features = len(layout.borders)
    packed_rows = np.concatenate(batches).view(f"V{num_features}").ravel()
    unique_rows, inverse_indices = np.unique(packed_rows, return_inverse=True)
    bins = unique_rows.view(np.uint8).reshape(-1, num_features)
    scores = np.zeros((len(bins), layout.classes or 1))
    for tree_id, tree in _read(uri):
        output_start = tree_id % layout.classes if layout.by_class else 0
        output_slice = slice(output_start, output_start + tree.value.shape[1])
        for start in range(0, len(bins), _ROWS_PER_DESCENT):
            row_slice = slice(start, start + _ROWS_PER_DESCENT)
            scores[row_slice, output_slice] += tree.value.take(
                tree.leaves(bins[row_slice]), axis=0
            )
    if layout.by_class:
        predictions = layout.classes - 1 - scores[:, ::-1].argmax(axis=1)
    else:
        predictions = (
            scores.argmax(axis=1) if layout.classes else scores[:, 0] / layout.divisor
        )
    batch_ends = np.cumsum([len(batch) for batch in batches])
    return map(
        pd.Series, np.split(predictions.astype(float)[inverse_indices], batch_ends[:-1])
    )
