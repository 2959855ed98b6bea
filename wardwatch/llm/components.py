"""Distributed connected components for graphs that may not fit in a single task."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import array_min, coalesce, col, collect_set, explode, size

from wardwatch.llm.steps import Batches, map_batches, stored, materialize_with_counts

EDGE_SCHEMA = "node long, root long"
LINKS_PER_TASK = 500_000


def to_star_edges(src: np.ndarray, dst: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Contract each component to a star, with an edge from every other node to its smallest."""
    nodes, node_indices = np.unique(np.append(src, dst), return_inverse=True)
    edges = node_indices.reshape(2, -1)
    roots = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(next_roots := roots[roots], roots):
            roots = next_roots
        edges = roots[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_leaf = roots != np.arange(len(nodes))
    return nodes[is_leaf], nodes[roots[is_leaf]]


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root `node` to its `root`, the smallest node in its component.

    `edges` has the same two columns. Each iteration contracts every partition to stars and then
    points each edge at its root's root (pointer jumping), so the iteration count is logarithmic in
    the graph size. Edges are partitioned by their larger endpoint to avoid skew from large stars.
    """
    edges, num_edges = materialize_with_counts(edges, "links")
    while num_edges > LINKS_PER_TASK:
        partitioned = edges.repartition(math.ceil(num_edges / LINKS_PER_TASK), "node")
        stars = map_batches(partitioned, _contract_edges, EDGE_SCHEMA)
        stars = stars.groupBy("node").agg(collect_set("root").alias("roots"))
        stars, _, num_conflicts = materialize_with_counts(
            stars, "stars", size("roots") > 1
        )
        parents = stars.select(
            col("node").alias("root"), array_min("roots").alias("above")
        )
        joined = stars.select("node", explode("roots").alias("root")).join(
            parents, "root", "left"
        )
        joined, num_edges, num_updated = materialize_with_counts(
            joined, "links", col("above").isNotNull()
        )
        edges = joined.select("node", coalesce("above", "root").alias("root"))
        if not num_conflicts and not num_updated:
            return edges
    # The remaining edges fit in one partition, so a single contraction is enough.
    return stored(map_batches(edges.coalesce(1), _contract_edges, EDGE_SCHEMA), "links")


def _contract_edges(batches: Batches) -> Batches:
    if batches := list(batches):
        endpoints = (
            column.to_numpy() for column in pa.Table.from_batches(batches).columns
        )
        yield pa.record_batch(list(to_star_edges(*endpoints)), ["node", "root"])
