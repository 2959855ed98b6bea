"""Range-partition a corpus into shards of near-equal byte size using a size-weighted sample.

A row's sort key is its text hash followed by its id hash, so sorting by key gives a pseudo-random
order in which duplicate texts are adjacent. Sample quantiles split the key space into many ranges
per shard. Range sizes are computed on the full dataset, and oversized ranges are resampled and
split again. Whole ranges are then assigned to shards, so no sort has to span more than one range.
"""

import heapq
from collections.abc import Iterator
from itertools import count, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    expr,
    greatest,
    lit,
    octet_length,
    row_number,
    shiftleft,
    shiftrightunsigned,
    struct,
    xxhash64,
)

from wardwatch.llm.corpus import ROW_KEY, row_key, text_or_empty
from wardwatch.llm.steps import stored
from wardwatch.runtime import create_literal_df

RANGES_PER_SHARD = 64
BYTES_PER_RANGE = 256 * 2**20
# These two limits bound the size of the sample and of the broadcast range table.
MAX_RANGES = 2**16
SAMPLES_PER_RANGE = 16

_ID_BITS = 20


def assign_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Return each row of `docs` as the struct `row`, with its `size`, `shard` and `slot`.

    `size` is the text's UTF-8 byte length plus one, so 1 for a null text. Slots are consecutive
    from 0 within a shard. Duplicate texts share a shard unless they alone exceed its target size.
    Rows with the same id and text always share a shard, in adjacent slots. The result is
    independent of input order.
    """
    if not 0 < shards <= MAX_RANGES:
        raise ValueError(f"There can be 1 to {MAX_RANGES} shards.")
    size = (octet_length(text_or_empty()).cast("long") + 1).alias("size")
    key_prefix = shiftleft(shiftrightunsigned("text_hash", _ID_BITS + 2), _ID_BITS)
    sort_key = key_prefix + shiftrightunsigned(xxhash64(*ROW_KEY), 64 - _ID_BITS)
    keyed_df = docs.select(struct("*").alias("row"), *row_key(), size).withColumn(
        "key", sort_key
    )

    spark = docs.sparkSession
    boundaries, ranges = _split(
        stored(keyed_df.select("key", "size"), "shard-keys"), shards
    )
    assignments_df = create_literal_df(
        spark,
        _assign_ranges_to_shards(ranges, shards),
        "range int, shard int, first_slot long",
    )
    ranged_df = keyed_df.withColumn("range", _range_id_column(spark, boundaries))
    position = (
        row_number().over(Window.partitionBy("range").orderBy("key", *ROW_KEY)) - 1
    )
    slot = (col("first_slot") + position).alias("slot")
    return ranged_df.join(broadcast(assignments_df), "range", "left").select(
        "row", "size", "shard", slot
    )


def write_shards(docs: DataFrame, output_dir: str, shards: int = 16) -> None:
    """Write the result of `assign_shards` to a new directory as Parquet, partitioned by shard."""
    sharded_df = assign_shards(docs, shards).sortWithinPartitions("shard", "slot")
    sharded_df.write.partitionBy("shard").parquet(output_dir)


def _range_id_column(spark: SparkSession, boundaries: np.ndarray) -> Column:
    broadcast_boundaries = spark.sparkContext.broadcast(boundaries)

    @arrow_udf("int")
    def find_range(keys: pa.Array) -> pa.Array:
        return pa.array(
            np.searchsorted(broadcast_boundaries.value, keys, "right"), pa.int32()
        )

    return find_range("key")


def _split(sizes_df: DataFrame, shards: int) -> tuple[np.ndarray, list[Row]]:
    """Return the range boundaries and the statistics of each non-empty range.

    Ranges are split repeatedly until only single-key ranges can still be oversized.
    """
    spark = sizes_df.sparkSession
    agg_exprs = (
        "sum(size) AS size",
        "count(*) AS n_rows",
        "min(key) AS low",
        "max(key) AS high",
    )
    boundaries = np.empty(0, np.int64)
    ranged_df = sizes_df.withColumn("range", lit(0))
    for attempt in count():
        ranges = sorted(ranged_df.groupBy("range").agg(*map(expr, agg_exprs)).collect())
        total_bytes = sum(part.size for part in ranges)
        target_bytes = max(
            min(total_bytes / shards / RANGES_PER_SHARD, BYTES_PER_RANGE),
            total_bytes / MAX_RANGES,
        )
        oversized = [
            (part.range, _get_single_text_hash(part) is not None)
            for part in ranges
            if part.size > 2 * target_bytes and part.low < part.high
        ]
        if not oversized:
            return boundaries, ranges
        oversized = broadcast(
            create_literal_df(spark, oversized, "range int, one_text boolean")
        )
        boundaries = np.union1d(
            boundaries, _cuts(ranged_df.join(oversized, "range"), target_bytes, attempt)
        )
        ranged_df = sizes_df.withColumn("range", _range_id_column(spark, boundaries))


def _cuts(df: DataFrame, target_bytes: float, seed: int) -> np.ndarray:
    """Return boundary keys about `target_bytes` apart, estimated from a size-weighted sample."""
    bytes_per_sample = target_bytes / SAMPLES_PER_RANGE
    uniform_draw = shiftrightunsigned(xxhash64("key", lit(seed)), 11) / 2.0**53
    sample = df.filter(uniform_draw * bytes_per_sample < col("size")).groupBy(
        "key", "one_text"
    )
    sample = (
        sample.agg(F.sum(greatest("size", lit(bytes_per_sample))))
        .toArrow()
        .sort_by("key")
    )
    keys, is_single_text, weights = (column.to_numpy() for column in sample.columns)
    is_boundary = np.diff(np.cumsum(weights) // target_bytes, prepend=0) > 0
    # Split a multi-text range on both sides of a group of duplicates, never within it.
    ignored_bits = np.where(is_single_text[is_boundary], 0, _ID_BITS)
    key_prefixes = keys[is_boundary] >> ignored_bits
    return np.append(key_prefixes << ignored_bits, (key_prefixes + 1) << ignored_bits)


def _get_single_text_hash(part: Row) -> int | None:
    """Return the text hash if the range contains only one distinct text, otherwise None."""
    text_hash = part.low >> _ID_BITS
    return text_hash if text_hash == part.high >> _ID_BITS else None


def _assign_ranges_to_shards(
    ranges: list[Row], shards: int
) -> Iterator[tuple[int, int, int]]:
    """Yield (range, shard, first slot) for each range.

    Range groups are assigned greedily, largest first, to the least-loaded shard.
    """

    def total_size(range_group: list[Row]) -> int:
        return sum(part.size for part in range_group)

    range_groups = []
    target_shard_size = total_size(ranges) / shards
    for text_hash, parts in groupby(ranges, _get_single_text_hash):
        parts = list(parts)
        colocate = text_hash is not None and total_size(parts) <= target_shard_size
        range_groups += [parts] if colocate else [[part] for part in parts]
    shard_heap = [(0, shard, 0) for shard in range(shards)]
    for range_group in sorted(range_groups, key=total_size, reverse=True):
        load, shard, slot = shard_heap[0]
        for part in range_group:
            yield part.range, shard, slot
            slot += part.n_rows
        heapq.heapreplace(shard_heap, (load + total_size(range_group), shard, slot))
