"""Detect "foreign" words, such as abuse, that occur in rejected documents but rarely in good ones.

A count-min sketch tracks each word's document frequency in good and rejected documents. Each word
hashes to two cells and takes the minimum counts, so a single collision with a common word does not
cause a false negative, and one with a foreign word does not cause a false positive.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, log, try_divide, when

from wardwatch.llm.arrays import Texts, Words, chunk_batches, mix64, find_run_bounds
from wardwatch.llm.steps import Batches, map_batches

# A word is foreign if its count in good documents is below share * (expected count - margin).
_FOREIGN_SHARE, _FOREIGN_MARGIN = 0.15, 4.5
# Floor on the foreign word rate in good texts, for when none were observed.
_MIN_RATE = 1e-9
# Unrelated texts hardly ever share a shingle this long.
_FAMILY_SHINGLE_WORDS = 8
_WORD_BITS = 48

# Byte lookup table that lowercases ASCII letters and maps ASCII punctuation to spaces.
_NORMALIZATION_TABLE = np.frombuffer(bytes(range(256)).lower(), np.uint8).copy()
_NORMALIZATION_TABLE[list(string.punctuation.encode())] = ord(" ")


@dataclass(frozen=True)
class ForeignWords:
    """Count-min sketch of (rejected, good) document `counts`, with the good share of the total."""

    counts: np.ndarray
    good_share: float

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "ForeignWords":
        """Build a sketch from counts aggregated over the cells returned by `word_cells`."""
        downcast_counts = counts.astype(np.min_scalar_type(counts.max()))
        return cls(downcast_counts, counts[:, 1].sum() / max(counts.sum(), 1))

    def count_in(self, texts: pa.Array, words: Words) -> np.ndarray:
        """Count the distinct foreign words in each text."""
        cells, text_indices = word_cells(texts, words, len(self.counts))
        n_rejected, n_good = (
            self.counts.take(cells, axis=0).min(axis=0).astype(np.float32).T
        )
        is_foreign = n_good < _FOREIGN_SHARE * (
            (n_rejected + n_good) * self.good_share - _FOREIGN_MARGIN
        )
        return np.bincount(text_indices[is_foreign], minlength=len(texts))


def word_cells(
    texts: pa.Array, words: Words, num_cells: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sketch cells, shaped (2, n), and text indices for each text's distinct words.

    Includes both the original `words` and their normalized forms (lowercase, no punctuation).
    """
    normalized = Texts(texts)
    normalized.data[:] = _NORMALIZATION_TABLE[normalized.data]
    keys = [
        variant.owners.astype(np.uint64) << _WORD_BITS
        | variant.hashes >> (64 - _WORD_BITS)
        for variant in (words, normalized.words())
    ]
    keys = np.sort(np.concatenate(keys))
    keys = keys[find_run_bounds(keys)[:-1]]
    hashes = keys & ((1 << _WORD_BITS) - 1)
    cells = np.stack([hashes, mix64(hashes)]) % np.uint64(num_cells)
    return cells.view(np.int64), (keys >> _WORD_BITS).view(np.int64)


def select_family_representatives(rejected_docs: DataFrame) -> DataFrame:
    """Select one `order_id` per near-duplicate family, so duplicates do not inflate word counts.

    Texts in a family share a minimum shingle hash, as exact and most near duplicates do.
    """
    texts = rejected_docs.select("order_id", "text")
    families = map_batches(texts, _assign_families, "order_id long, family long")
    return (
        families.groupBy("family")
        .agg(F.min("order_id").alias("order_id"))
        .select("order_id")
    )


def chernoff_exponent(rate: float) -> Column:
    """Return the Chernoff bound exponent for observing `n_foreign` of `n_words` at `rate`."""
    observed = col("n_foreign")
    expected = max(rate, _MIN_RATE) * col("n_words")
    exponent = observed * log(try_divide(observed, expected)) - observed + expected
    return when(observed > expected, exponent).otherwise(0.0)


def _assign_families(batches: Batches) -> Batches:
    for batch in chunk_batches(batches):
        words = Texts(batch["text"]).words()
        shingles, starts = words.grams(_FAMILY_SHINGLE_WORDS)
        # Texts too short for a shingle fall back to the sum of their word hashes.
        families = np.zeros(len(batch), np.uint64)
        np.add.at(families, words.owners, words.hashes)
        np.minimum.at(families, words.owners[starts], mix64(shingles))
        yield pa.record_batch(
            {"order_id": batch["order_id"], "family": families.view(np.int64)}
        )
