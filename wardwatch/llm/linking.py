"""Cluster similar items within candidate groups of any size, without materializing all pairs.

Each group is compared in blocks of bounded size, and each block emits only enough edges to span its
components. Each member of a larger group is assigned to two random blocks, which connects a cluster
of duplicates in linear time. Outliers outside the group's largest component are then compared with
all of its blocks, so no link is missed.
"""

from collections.abc import Callable
from itertools import islice, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_xor,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    max_by,
    pmod,
    sequence,
    struct,
    xxhash64,
)

from wardwatch.llm.arrays import find_run_bounds
from wardwatch.llm.components import EDGE_SCHEMA, connected_components, to_star_edges
from wardwatch.llm.steps import (
    Batches,
    join_groups,
    map_batches,
    get_shuffle_partitions,
    stored,
    materialize_with_counts,
)

# Takes items and left and right index arrays, and returns a boolean pairwise similarity matrix.
SimilarityFn = Callable[[pa.Array, np.ndarray, np.ndarray], np.ndarray]

_TILE_KEY = ["group", "stray_block", "block"]
_TILES_PER_BATCH = 1000


def link_within_groups(
    members: DataFrame, items: DataFrame, similar: SimilarityFn, block_size: int
) -> DataFrame:
    """Link similar members of each group and return the connected components (`node`, `root`).

    `members` has `group`, `node` and `size`, in the same unit as `block_size`. `items` has one
    `item` per `node`.
    """
    groups = members.groupBy("group").agg(
        count("*").alias("n_members"),
        _blocks(F.sum("size"), block_size).alias("blocks"),
        bit_xor(xxhash64("node")).alias("roster"),
    )
    groups = groups.filter("n_members > 1").groupBy("roster", "n_members", "blocks")
    groups, _, n_large = materialize_with_counts(
        groups.agg(F.min("group").alias("group")).drop("roster"),
        "groups",
        col("blocks") > 1,
    )
    members = stored(
        join_groups(members, groups, ["group"], "n_members", ["node"]), "members"
    )
    two_blocks = array_distinct(array(_block("blocks", 0), _block("blocks", 1)))
    tiles = _assign_tiles(members, lit(0), explode(two_blocks), left=True, right=True)
    roots = connected_components(_compare_tiles(tiles, items, similar))
    if not n_large:
        return roots

    clustered = members.filter("blocks > 1").join(roots, "node", "left")
    clustered = clustered.withColumn("root", coalesce("root", "node"))
    component_sizes = clustered.groupBy("group", "n_members", "root").agg(
        F.sum("size").alias("size")
    )
    mixed_groups = component_sizes.groupBy("group", "n_members").agg(
        max_by("root", struct("size", "root")).alias("main"),
        _blocks(F.sum("size") - F.max("size"), block_size).alias("stray_blocks"),
    )
    mixed_groups, n_mixed = materialize_with_counts(
        mixed_groups.filter("stray_blocks > 0"), "mixed-groups"
    )
    if not n_mixed:
        return roots
    clustered = join_groups(
        clustered.drop("n_members"), mixed_groups, ["group"], "n_members", ["node"]
    )
    clustered = stored(clustered, "mixed-members")
    outliers = clustered.filter("root != main")
    tiles = _assign_tiles(
        outliers,
        _block("stray_blocks", 2),
        _explode_range("blocks"),
        left=True,
        right=False,
    )
    tiles = tiles.union(
        _assign_tiles(
            clustered,
            _explode_range("stray_blocks"),
            _block("blocks", 0),
            left=False,
            right=True,
        )
    )
    return connected_components(roots.union(_compare_tiles(tiles, items, similar)))


def _blocks(size: Column, block_size: int) -> Column:
    return ceil(size / block_size)


def _block(count_col: str, seed: int) -> Column:
    return pmod(xxhash64("group", "node", lit(seed)), count_col)


def _explode_range(count_col: str) -> Column:
    return explode(sequence(lit(0), col(count_col) - 1))


def _assign_tiles(
    members: DataFrame, outlier_block: Column, block: Column, left: bool, right: bool
) -> DataFrame:
    side_flags = lit(left).alias("left"), lit(right).alias("right")
    block_cols = outlier_block.alias("stray_block"), block.alias("block")
    return members.select("group", *block_cols, "node", *side_flags)


def _compare_tiles(
    tiles: DataFrame, items: DataFrame, similar: SimilarityFn
) -> DataFrame:
    partitioned = tiles.join(items, "node").repartition(
        get_shuffle_partitions(tiles), *_TILE_KEY
    )
    return map_batches(
        partitioned.sortWithinPartitions(*_TILE_KEY), _link_tiles, EDGE_SCHEMA, similar
    )


def _rebatch_by_tile(batches: Batches) -> Batches:
    slices, current_key = [], None
    for batch in batches:
        key_columns = [batch[name].to_numpy() for name in _TILE_KEY]
        for start, end in pairwise(find_run_bounds(*key_columns).tolist()):
            tile_key = [column[start] for column in key_columns]
            if slices and tile_key != current_key:
                yield pa.concat_batches(slices)
                slices = []
            slices.append(batch.slice(start, end - start))
            current_key = tile_key
    if slices:
        yield pa.concat_batches(slices)


def _link_tiles(batches: Batches, similar: SimilarityFn) -> Batches:
    def find_edges(tile: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        nodes = tile["node"].to_numpy()
        left = np.flatnonzero(tile["left"])
        right = np.flatnonzero(tile["right"])
        rows, columns = np.nonzero(similar(tile["item"], left, right))
        return to_star_edges(nodes[left[rows]], nodes[right[columns]])

    tile_edges = map(find_edges, _rebatch_by_tile(batches))
    while chunk := list(islice(tile_edges, _TILES_PER_BATCH)):
        yield pa.record_batch(list(map(np.concatenate, zip(*chunk))), ["node", "root"])
