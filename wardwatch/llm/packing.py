"""Pack tokenized documents into fixed-capacity training sequences with little padding.

Only a histogram of piece lengths is collected to the driver. `packing_plan` turns it into
placements for each length, and pieces are matched to placements by their index within that length.
"""

from collections import Counter
from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from wardwatch.llm import bpe
from wardwatch.llm.arrays import (
    chunk_batches,
    expand_counts,
    lengths_to_offsets,
    to_binary_array,
)
from wardwatch.llm.corpus import doc_id, valid_utf8_text
from wardwatch.llm.packing_plan import PackingPlan, plan_sequences
from wardwatch.llm.steps import Batches, map_batches, get_shuffle_partitions, stored
from wardwatch.llm.vocabulary import parse_vocabulary
from wardwatch.runtime import create_literal_df

PIECES_PER_BUCKET = 50_000

_PIECE_SCHEMA = "doc_id long, piece int, start long, length long, token_ids binary"
_PLACEMENT_SCHEMA = (
    "length long, first_number long, count long, first_sequence long, offset long"
)


def tokenize_into_pieces(
    docs: DataFrame, vocabulary_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenize each row, append `end_id` and split into pieces of at most `capacity` tokens.

    Returns `doc_id`, `piece`, `start`, `length` and `token_ids`. A document is split only if it
    exceeds `capacity`, in which case only its first piece may be shorter. A null or empty text
    yields one piece containing just `end_id`. Duplicate rows each produce their own pieces.
    """
    vocabulary_broadcast = bpe.broadcast_vocabulary(docs.sparkSession, vocabulary_path)
    texts = docs.select(doc_id(), valid_utf8_text())
    return map_batches(
        texts,
        _tokenize_and_split,
        _PIECE_SCHEMA,
        vocabulary_broadcast,
        capacity,
        end_id,
    )


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each `tokenize_into_pieces` row a `sequence_id` and a contiguous `offset` in it."""
    spark = pieces.sparkSession
    pieces = stored(pieces, "pieces")
    histogram = np.zeros(capacity + 1, np.int64)
    for length, count in pieces.groupBy("length").count().collect():
        histogram[length] = count
    # Safe to broadcast: the plan has a few patterns per length, so the capacity bounds its size.
    placements = broadcast(
        create_literal_df(
            spark, _iter_placements(plan_sequences(histogram)), _PLACEMENT_SCHEMA
        )
    )
    repeat_index = col("number") - col("first_number")
    packed = _number_pieces_by_length(pieces, histogram).join(placements, "length")
    packed = packed.filter((repeat_index >= 0) & (repeat_index < col("count")))
    sequence_id = (col("first_sequence") + repeat_index).alias("sequence_id")
    return packed.select(*pieces.columns, sequence_id, "offset")


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per sequence with its `token_ids` and its pieces' `doc_ids` and `offsets`."""
    pieces = sort_array(collect_list(struct("offset", "doc_id", "token_ids")))
    token_ids = aggregate(
        "pieces.token_ids", lit(b""), lambda acc, ids: concat(acc, ids)
    )
    sequences = packed.groupBy("sequence_id").agg(pieces.alias("pieces"))
    return sequences.select(
        "sequence_id",
        token_ids.alias("token_ids"),
        col("pieces.doc_id").alias("doc_ids"),
        col("pieces.offset").alias("offsets"),
    )


def _number_pieces_by_length(pieces: DataFrame, histogram: np.ndarray) -> DataFrame:
    """Number the pieces of each length from 0, bucketing frequent lengths to avoid skew."""
    bucket_size = np.clip(
        histogram.sum() // (8 * get_shuffle_partitions(pieces)), 1, PIECES_PER_BUCKET
    )
    buckets_per_length = enumerate((histogram // bucket_size + 1).tolist())
    buckets_per_length = broadcast(
        create_literal_df(
            pieces.sparkSession, buckets_per_length, "length long, lots long"
        )
    )
    row_hash = xxhash64(*pieces.columns)
    bucketed = pieces.join(buckets_per_length, "length").withColumn(
        "lot", pmod(row_hash, "lots")
    )
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("lot"))
    bucket_starts = bucketed.groupBy("length", "lot").count()
    bucket_starts = bucket_starts.select(
        "length", "lot", (running_count - col("count")).alias("lot_start")
    )
    position = (
        row_number().over(Window.partitionBy("length", "lot").orderBy(row_hash)) - 1
    )
    return bucketed.join(bucket_starts, ["length", "lot"]).withColumn(
        "number", col("lot_start") + position
    )


def _iter_placements(plan: PackingPlan) -> Iterator[tuple[int, ...]]:
    assigned_counts, first_sequence = Counter(), 0
    for lengths, count in plan:
        for length, offset in zip(lengths, accumulate(lengths, initial=0)):
            yield length, assigned_counts[length], count, first_sequence, offset
            assigned_counts[length] += count
        first_sequence += count


def _tokenize_and_split(
    batches: Batches, content: Broadcast, capacity: int, end_id: int
) -> Batches:
    for batch in chunk_batches(batches, bpe.CHUNK_BYTES):
        token_ids, offsets = bpe.tokenize(
            batch["text"], parse_vocabulary(content.value)
        )
        token_ids = np.insert(token_ids, offsets[1:], end_id)
        token_counts = np.diff(offsets) + 1
        piece_counts = -(-token_counts // capacity)
        doc_indices, piece_indices = expand_counts(piece_counts)
        ends = token_counts[doc_indices] - capacity * (
            piece_counts[doc_indices] - 1 - piece_indices
        )
        lengths = np.minimum(ends, capacity)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"].take(doc_indices),
                "piece": piece_indices.astype(np.int32),
                "start": ends - lengths,
                "length": lengths,
                "token_ids": to_binary_array(token_ids, lengths_to_offsets(lengths)),
            }
        )
