"""Column-wise construction of suffix and longest common prefix (LCP) arrays for short strings.

Implements the algorithm of Bauer, Cox, Rosone and Sciortino (2012). Step j inserts every string's
suffix of length j into the partial Burrows-Wheeler transform (BWT) and updates the adjacent LCP
values. Both are stored in a file that each step reads and writes in one sequential pass.
"""

import uuid
from contextlib import suppress
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyarrow import fs

from wardwatch.llm.arrays import Texts, lengths_to_offsets, find_run_bounds

PAGE_ENTRIES = 2**16


class _Insertions(NamedTuple):
    """Suffixes to insert, in sorted order, and their LCPs with the previous and next suffix."""

    places: np.ndarray
    strings: np.ndarray
    above: np.ndarray
    below: np.ndarray


def build_suffix_array(
    strings: Texts, folder: fs.FileSystem
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffix array, as offsets into `strings.data`, and the LCP array.

    The LCP array holds the number of leading bytes each suffix shares with its predecessor.
    Suffixes stop at the end of their string, and ties are broken by string order. Temporary
    files are created in `folder` and deleted afterwards.
    """
    builder = _BwtBuilder(strings)
    temp_files = [uuid.uuid4().hex for _ in range(len(builder.columns) + 1)]
    folder.open_output_stream(temp_files[0]).close()
    for input_file, output_file in pairwise(temp_files):
        try:
            with folder.open_input_stream(
                input_file
            ) as source, folder.open_output_stream(output_file) as sink:
                builder.insert_column(source, sink)
        except BaseException:
            with suppress(OSError):
                folder.delete_file(output_file)
            raise
        finally:
            folder.delete_file(input_file)
    with folder.open_input_stream(temp_files[-1]) as source:
        symbols, lcp = np.frombuffer(source.read(), builder.unit).reshape(-1, 2).T
    folder.delete_file(temp_files[-1])
    return _recover_suffix_starts(symbols, strings)[len(strings) :], lcp[len(strings) :]


class _BwtBuilder:
    """Incremental BWT builder that keeps the strings and one pending suffix each in memory."""

    def __init__(self, strings: Texts):
        num_strings = len(strings)
        lengths = np.diff(strings.offsets)
        max_length = int(lengths.max(initial=0))
        # Symbol codes start at 1, reserving 0 as the start-of-string sentinel.
        codes = np.cumsum(np.bincount(strings.data, minlength=256) > 0)
        self.unit = np.min_scalar_type(max(codes[-1], max_length) + 1)
        self.alphabet = np.arange(codes[-1] + 2, dtype=self.unit)
        self.columns = np.zeros((max_length + 1, num_strings), self.unit)
        for step, column in enumerate(self.columns):
            active_ids = np.flatnonzero(lengths > step)
            column[active_ids] = codes[
                strings.data[strings.offsets[active_ids + 1] - step - 1]
            ]
        self._next_columns = iter(self.columns)
        self._entry = np.dtype(f"u{2 * self.unit.itemsize}")
        zero_lcp = np.zeros(num_strings, self.unit)
        self._pending = _Insertions(
            np.arange(num_strings), np.arange(num_strings), zero_lcp, zero_lcp
        )
        # Offsets of the segments of suffixes that begin with the same symbol.
        self._segments = np.array([0, num_strings])

    def insert_column(self, source: pa.NativeFile, sink: pa.NativeFile) -> None:
        """Merge the pending suffixes into the BWT and position their one-symbol extensions."""
        column = next(self._next_columns)
        symbol_counts = np.zeros(len(self.alphabet) - 1, np.int64)
        extensions = []
        # Pages end at segment boundaries, where the LCP is 0, so only symbol counts carry over.
        page_bounds = self._segments[
            find_run_bounds(self._segments[:-1] // PAGE_ENTRIES)
        ]
        for start, end in pairwise(np.unique(page_bounds).tolist()):
            low, high = np.searchsorted(self._pending.places, (start, end))
            insertions = _Insertions(*(field[low:high] for field in self._pending))
            positions = insertions.places - start
            is_existing = np.ones(end - start, bool)
            is_existing[positions] = False
            entries = np.empty(len(is_existing) + 1, self._entry)
            buffer = source.read_buffer(
                (len(is_existing) - len(positions)) * self._entry.itemsize
            )
            entries[:-1][is_existing] = np.frombuffer(buffer, self._entry)
            symbols, lcp = entries.view(self.unit).reshape(-1, 2).T
            lcp[positions + 1] = insertions.below
            lcp[positions] = insertions.above
            symbols[positions] = column[insertions.strings]
            sink.write(entries[:-1])
            extensions.append(
                self._extend(
                    symbols[:-1],
                    lcp[:-1],
                    is_existing,
                    insertions.strings,
                    symbol_counts,
                )
            )
        if extensions:
            self._place(*map(np.concatenate, zip(*extensions)), symbol_counts)

    def _extend(self, symbols, lcp, is_existing, string_ids, symbol_counts) -> tuple:
        """Rank each new entry within its symbol and compute its extension's two adjacent LCPs."""
        symbols = np.ascontiguousarray(symbols)
        is_new = ~is_existing
        order = np.argsort(symbols, kind="stable")
        symbol_offsets = np.searchsorted(symbols, self.alphabet, sorter=order)
        ranks = np.flatnonzero(is_new.take(order))
        positions = order[ranks]
        new_symbols = symbols[positions]
        group_starts = symbol_offsets[new_symbols]
        range_starts = np.where(ranks > group_starts, order[ranks - 1] + 1, 0)
        has_next = ranks + 1 < symbol_offsets[1:][new_symbols]
        range_ends = np.where(has_next, order.take(ranks + 1, mode="clip"), 0)
        range_min = _RangeMinimumTable(lcp)
        prev_lcp = range_min.between(range_starts, positions) + 1
        next_lcp = range_min.between((positions + 1) * has_next, range_ends) + 1
        ranks += symbol_counts[new_symbols] - group_starts
        symbol_counts += np.diff(symbol_offsets)
        return (
            new_symbols,
            ranks,
            string_ids[np.argsort(symbols[is_new], kind="stable")],
            prev_lcp,
            next_lcp,
        )

    def _place(self, symbols, ranks, string_ids, prev_lcp, next_lcp, totals) -> None:
        prev_lcp[ranks == 0] = 0
        next_lcp[ranks == totals[symbols] - 1] = 0
        self._segments = lengths_to_offsets(
            np.append(self.columns.shape[1], totals[1:])
        )
        order = np.argsort(symbols, kind="stable")[np.count_nonzero(symbols == 0) :]
        positions = self._segments[symbols] + ranks
        self._pending = _Insertions(
            positions[order], string_ids[order], prev_lcp[order], next_lcp[order]
        )


class _RangeMinimumTable:
    """A sparse table storing the minimum of every range whose length is a power of two."""

    def __init__(self, values: np.ndarray):
        self._table = np.empty((len(values).bit_length(), len(values)), values.dtype)
        self._table[0] = values
        for level, (row, next_row) in enumerate(pairwise(self._table)):
            count = len(values) - (2 << level) + 1
            np.minimum(row[:count], row[1 << level :][:count], out=next_row[:count])

    def between(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Return the minimum of each inclusive range [start, end]."""
        levels = np.frexp(ends - starts + 1)[1].astype(np.int64) - 1
        offsets = levels * self._table.shape[1]
        table = self._table.ravel()
        return np.minimum(
            table.take(offsets + starts), table.take(offsets + ends + 1 - (1 << levels))
        )


def _recover_suffix_starts(symbols: np.ndarray, strings: Texts) -> np.ndarray:
    """Recover suffix offsets by traversing each string backwards with the BWT's LF mapping."""
    lf_mapping = np.empty(len(symbols), np.int32)
    lf_mapping[np.argsort(symbols, kind="stable")] = np.arange(
        len(symbols), dtype=np.int32
    )
    suffix_starts = np.empty(len(symbols), np.int32)
    rows = np.arange(len(strings))
    positions = strings.offsets[1:]
    string_starts = strings.offsets[:-1]
    while len(rows):
        suffix_starts[rows] = positions
        active = positions > string_starts
        rows = lf_mapping[rows[active]]
        positions = positions[active] - 1
        string_starts = string_starts[active]
    return suffix_starts
