"""Bin training rows into compact blocks: one byte per feature, deduplicated with row counts."""

import math
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from functools import reduce
from operator import add
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Row

from wardwatch.llm.steps import Batches, map_batches
from wardwatch.ml.holdout import SEED
from wardwatch.ml.trees import NUM_BINS

ROWS_PER_BLOCK = 2**16
# Below this size, Python task startup takes longer than computing the histograms.
FEWEST_ROWS_PER_TASK = 2**17

_MAX_DIRECT_RESULTS = 256
_MAX_DIRECT_ELEMENTS = 2**23
_BLOCK_SCHEMA = "first bigint, bins binary, labels binary, counts binary"

BinnedDataset = tuple[RDD, list[list[float]]]


class BinnedBlock(NamedTuple):
    """Distinct (bins, label) rows and their counts. `key` is the block's resampling seed."""

    key: tuple[int, int]
    bins: np.ndarray
    labels: np.ndarray
    counts: np.ndarray


def to_bins(values: np.ndarray, borders: Sequence[Sequence[float]]) -> np.ndarray:
    """Map each value in a matrix to its bin index. Values on a bin edge fall in the lower bin."""
    columns = (
        np.searchsorted(edges, column)
        for edges, column in zip(borders, values.T, strict=True)
    )
    return np.column_stack([column.astype(np.uint8) for column in columns])


@contextmanager
def binned(vectors: DataFrame) -> Iterator[BinnedDataset]:
    """Yield all rows as a cached RDD of `BinnedBlock`s, along with each feature's bin edges.

    As in Spark ML, only the bin edges are computed from a sample (about `NUM_BINS**2` rows).
    """
    df = vectors.select(vector_to_array("_features").alias("values"), "_label")
    row_count = vectors.count()
    num_partitions = min(
        vectors.rdd.getNumPartitions(), math.ceil(row_count / FEWEST_ROWS_PER_TASK)
    )
    sample_df = df.select("values").sample(
        fraction=min(NUM_BINS**2 / row_count, 1.0), seed=SEED
    )
    borders = [
        _compute_bin_edges(column)
        for column in np.array([row[0] for row in sample_df.collect()]).T
    ]
    counts_df = (
        map_batches(df, _bin_rows, "bins binary, label double", borders)
        .repartition(num_partitions, "bins", "label")
        .groupBy("bins", "label")
        .count()
        .sortWithinPartitions("bins", "label")
    )
    blocks = map_batches(
        counts_df, _serialize_blocks, _BLOCK_SCHEMA
    ).rdd.mapPartitionsWithIndex(_deserialize_blocks)
    try:
        yield blocks.persist(StorageLevel.MEMORY_AND_DISK), borders
    finally:
        blocks.unpersist()


def sum_in_task(blocks: Iterable, compute_stats: Callable) -> list[np.ndarray]:
    """Apply `compute_stats` to each block in a task and sum the resulting arrays element-wise."""
    return reduce(_add_elementwise, map(compute_stats, blocks))


def sum_across_tasks(
    blocks: RDD, compute_stats: Callable, num_elements: int = 0
) -> list[np.ndarray]:
    """Apply `compute_stats` to every block and sum the resulting arrays in a single Spark job.

    Uses `treeReduce` to pre-aggregate on the executors when there are many partitions or the
    result size, `num_elements`, is large.
    """
    block_stats = blocks.map(compute_stats)
    num_partitions = blocks.getNumPartitions()
    fits_on_driver = (
        num_partitions <= _MAX_DIRECT_RESULTS
        and num_partitions * num_elements <= _MAX_DIRECT_ELEMENTS
    )
    return (block_stats.reduce if fits_on_driver else block_stats.treeReduce)(
        _add_elementwise
    )


def _add_elementwise(
    one: list[np.ndarray], other: list[np.ndarray]
) -> list[np.ndarray]:
    return list(map(add, one, other))


def _compute_bin_edges(sample: np.ndarray) -> list[float]:
    """Choose midpoints between adjacent values that give roughly equal-frequency bins."""
    values, counts = np.unique(sample[np.isfinite(sample)], return_counts=True)
    midpoints = ((values[:-1] + values[1:]) / 2).tolist()
    if len(midpoints) < NUM_BINS:
        return midpoints
    edges = []
    cumulative_counts = counts.cumsum().tolist()
    for midpoint, current_count, next_count in zip(
        midpoints, cumulative_counts, cumulative_counts[1:]
    ):
        target_count = (len(edges) + 1) * cumulative_counts[-1] / NUM_BINS
        if abs(current_count - target_count) < abs(next_count - target_count):
            edges.append(midpoint)
    return edges


def _bin_rows(batches: Batches, borders: Sequence[Sequence[float]]) -> Batches:
    for batch in batches:
        bins = to_bins(
            batch["values"].flatten().to_numpy().reshape(-1, len(borders)), borders
        )
        packed_bins = pa.Array.from_buffers(
            pa.binary(len(borders)), len(bins), [None, pa.py_buffer(bins)]
        )
        yield pa.record_batch(
            [packed_bins.cast(pa.binary()), batch["_label"]], ["bins", "label"]
        )


def _serialize_blocks(batches: Batches) -> Batches:
    batches = list(batches)
    for offset in range(0, sum(map(len, batches)), ROWS_PER_BLOCK):
        table = pa.Table.from_batches(batches).slice(offset, ROWS_PER_BLOCK)
        yield pa.record_batch(
            {
                "first": [offset],
                "bins": [b"".join(table["bins"].to_numpy())],
                "labels": [table["label"].to_numpy().tobytes()],
                "counts": [table["count"].to_numpy().tobytes()],
            }
        )


def _deserialize_blocks(partition: int, rows: Iterable[Row]) -> Iterator[BinnedBlock]:
    for row in rows:
        labels = np.frombuffer(row.labels)
        counts = np.frombuffer(row.counts, np.int64)
        bins = np.frombuffer(row.bins, np.uint8).reshape(len(labels), -1)
        yield BinnedBlock((partition, row.first), bins, labels, counts)
