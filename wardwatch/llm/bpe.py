"""Byte-level BPE encoding and decoding of a corpus. Neither needs a shuffle.

Token ids and offsets are stored as binary columns of little-endian uint32 values. Training data
loaders read this format, and it transfers between Python and the JVM much faster than an array.
"""

import os
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, lit

from wardwatch.llm.arrays import (
    Texts,
    chunk_batches,
    lengths_to_offsets,
    to_binary_array,
)
from wardwatch.llm.corpus import doc_id, valid_utf8_text
from wardwatch.llm.pretokenize import find_slice_bounds
from wardwatch.llm.steps import Batches, map_batches
from wardwatch.llm.vocabulary import TOKEN_DTYPE, Vocabulary, parse_vocabulary

# Large chunks reuse BPE merges across repeated slices; small chunks keep scans in the CPU cache.
CHUNK_BYTES = 4 * 2**20
_SCAN_BYTES = 2**17


def tokenizer_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in `directory`, which defaults to $TOKENIZER_DIR."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


def broadcast_vocabulary(spark: SparkSession, path: str) -> Broadcast:
    """Read a vocabulary file on the driver and broadcast its raw bytes for tasks to parse."""
    return spark.sparkContext.broadcast(Path(path).read_bytes())


def tokenize(column: pa.Array, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of all texts and the per-text offsets into them."""
    slices, slice_counts = [], []
    for batch in chunk_batches([pa.record_batch({"text": column})], _SCAN_BYTES):
        texts = Texts(batch["text"])
        bounds = find_slice_bounds(texts)
        slices.append(to_binary_array(texts.data, bounds))
        slice_counts.append(np.diff(np.searchsorted(bounds, texts.offsets)))
    ids = Texts(vocabulary.encode(pa.concat_arrays(slices)))
    return (
        ids.data.view(TOKEN_DTYPE),
        ids.offsets[lengths_to_offsets(np.concatenate(slice_counts))]
        // TOKEN_DTYPE.itemsize,
    )


def encode(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Tokenize each input row into `doc_id`, `n_tokens`, `token_ids` and `token_starts`.

    `token_starts` holds each token's UTF-8 byte offset. Special token names are encoded as
    ordinary text. Null or empty text yields no tokens, and invalid UTF-8 is replaced with U+FFFD.
    """
    content = broadcast_vocabulary(docs.sparkSession, vocabulary_path)
    schema = "doc_id long, n_tokens long, token_ids binary, token_starts binary"
    return map_batches(
        docs.select(doc_id(), valid_utf8_text()), _encode, schema, content
    )


def decode(encoded_df: DataFrame, vocabulary_path: str) -> DataFrame:
    """Replace the `token_ids` column with a `decoded` column containing the decoded bytes.

    Null `token_ids` decode to empty bytes. An out-of-vocabulary id fails the job.
    """
    content = broadcast_vocabulary(encoded_df.sparkSession, vocabulary_path)
    input_df = encoded_df.drop("decoded").withColumn(
        "token_ids", coalesce("token_ids", lit(b""))
    )
    schema = input_df.drop("token_ids").withColumn("decoded", lit(b"")).schema
    return map_batches(input_df, _decode, schema.toDDL(), content)


def _encode(batches: Batches, content: Broadcast) -> Batches:
    for batch in chunk_batches(batches, CHUNK_BYTES):
        vocabulary = parse_vocabulary(content.value)
        ids, offsets = tokenize(batch["text"], vocabulary)
        counts = np.diff(offsets)
        starts = lengths_to_offsets(vocabulary.sizes.take(ids))
        starts = starts[:-1] - np.repeat(starts[offsets[:-1]], counts)
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_tokens": counts,
                "token_ids": to_binary_array(ids, offsets),
                "token_starts": to_binary_array(starts.astype(TOKEN_DTYPE), offsets),
            }
        )


def _decode(batches: Batches, content: Broadcast) -> Batches:
    for batch in chunk_batches(batches, CHUNK_BYTES, "token_ids"):
        ids = Texts(batch["token_ids"])
        tokens = parse_vocabulary(content.value).tokens.take(ids.data.view(TOKEN_DTYPE))
        if tokens.null_count:
            raise IndexError("A token id is not in the vocabulary.")
        tokens = Texts(tokens)
        decoded = to_binary_array(
            tokens.data, tokens.offsets[ids.offsets // TOKEN_DTYPE.itemsize]
        )
        yield batch.append_column("decoded", decoded).drop_columns("token_ids")
