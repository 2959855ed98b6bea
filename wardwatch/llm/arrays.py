"""NumPy utilities for processing a batch of texts as one contiguous byte array."""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view

# The constants of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)
_MIN_ROW_BYTES = 1024


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer to unsigned 64-bit integers."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def combine_hashes(hashes: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Combine each hash with the corresponding integer to produce a new hash."""
    return mix64(hashes + (values + 1).astype(np.uint64) * GOLDEN_GAMMA)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def expand_counts(counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return each index repeated by its count, and the zero-based position of each repetition."""
    indices = np.repeat(np.arange(len(counts)), counts)
    return indices, np.arange(len(indices)) - lengths_to_offsets(counts)[indices]


def find_run_bounds(*columns: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal rows, followed by the final end offset."""
    is_boundary = np.zeros(len(columns[0]) + 1, bool)
    is_boundary[[0, -1]] = True
    for column in columns:
        is_boundary[1:-1] |= column[1:] != column[:-1]
    return np.flatnonzero(is_boundary)


def lists(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array by splitting `values` at `offsets`."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Return a zero-copy binary array over the buffer of `values`, split at `offsets`."""
    byte_offsets = pa.array(offsets * values.itemsize).cast(pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(np.ascontiguousarray(values))]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def chunk_batches(
    batches: Iterable[pa.RecordBatch], target_bytes: int = 2**20, column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Yield chunks of whole rows with about `target_bytes` in `column`, to bound memory usage."""
    for batch in batches:
        row_sizes = np.maximum(
            pc.binary_length(batch[column]).to_numpy(), _MIN_ROW_BYTES
        )
        for start, end in pairwise(
            find_run_bounds(np.cumsum(row_sizes) // target_bytes)
        ):
            yield batch.slice(start, end - start)


@dataclass(frozen=True)
class Words:
    """Tokenized texts: each word's hash, byte size and text index, and each text's word count."""

    hashes: np.ndarray
    sizes: np.ndarray
    owners: np.ndarray
    counts: np.ndarray

    def grams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hash and first word index of each word n-gram within a single text."""
        num_windows = max(len(self.hashes) - n + 1, 0)
        hashes = self.hashes[:num_windows].copy()
        for offset in range(1, n):
            hashes *= GOLDEN_GAMMA
            hashes += self.hashes[offset : offset + num_windows]
        starts = np.flatnonzero(self.owners[:num_windows] == self.owners[n - 1 :])
        return hashes[starts], starts


class Texts:
    """A non-null text column stored as a contiguous byte array with per-text offsets."""

    def __init__(self, column: pa.Array):
        column = column.cast(pa.large_binary())
        _, offsets, data_buffer = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        padded = np.zeros(offsets[-1] - offsets[0] + 8, np.uint8)
        padded[:-8] = np.frombuffer(data_buffer or b"", np.uint8)[
            offsets[0] : offsets[-1]
        ]
        self.offsets = offsets - offsets[0]
        self.data = padded[:-8]
        # Overlapping view that reads the eight bytes starting at each position as a uint64.
        self.octets = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by `mask` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def cut(self, starts: np.ndarray, ends: np.ndarray) -> pa.BinaryArray:
        """Extract each byte range [start, end). Intended for short ranges, which may overlap."""
        sizes = ends - starts
        width = sizes.max(initial=1)
        windows = sliding_window_view(np.pad(self.data, (0, width)), width)[starts]
        return to_binary_array(
            windows[np.arange(width) < sizes[:, None]], lengths_to_offsets(sizes)
        )

    def words(self) -> Words:
        """Split each text into words on ASCII whitespace."""
        non_space = (self.data != ord(" ")) & (
            (self.data < ord("\t")) | (self.data > ord("\r"))
        )
        continues_word = np.zeros(len(non_space) + 1, bool)
        continues_word[1:-1] = non_space[1:] & non_space[:-1]
        continues_word[self.offsets] = False
        starts = np.flatnonzero(non_space & ~continues_word[:-1])
        sizes = np.flatnonzero(non_space & ~continues_word[1:]) + 1 - starts
        counts = np.diff(np.searchsorted(starts, self.offsets))
        text_indices = np.repeat(np.arange(len(self)), counts)
        return Words(self._hashes(starts, sizes), sizes, text_indices, counts)

    def _hashes(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        def hash_prefixes(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
            return combine_hashes(
                mix64(self.octets[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)]),
                sizes,
            )

        hashes = hash_prefixes(starts, sizes)
        long_words = np.flatnonzero(sizes > 8)
        word_indices, block_indices = expand_counts((sizes[long_words] - 1) // 8)
        word_indices = long_words[word_indices]
        offsets = 8 * (block_indices + 1)
        np.add.at(
            hashes,
            word_indices,
            hash_prefixes(
                starts[word_indices] + offsets, sizes[word_indices] - offsets
            ),
        )
        return hashes
