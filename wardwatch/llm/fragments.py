"""Split texts into short overlapping fragments so that identical windows can be grouped.

Each window of `length` bytes selects an anchor, a substring just over half its length, based only
on its own content (the mod-minimizer of Groot Koerkamp and Pibiri, 2024). Identical windows
therefore select identical anchors. Consecutive windows usually share an anchor, and each such run
of windows forms a fragment.
"""

from typing import NamedTuple, Self

import numpy as np

from wardwatch.llm.arrays import (
    GOLDEN_GAMMA,
    Texts,
    expand_counts,
    mix64,
    find_run_bounds,
)

MIN_LENGTH = 16

_WINDOWS_PER_BATCH = 2**15
_POSITION_MASK = np.uint64(2**24 - 1)


class Fragments(NamedTuple):
    """Byte ranges of `Texts.data`, each with its text index, anchor offset and anchor hash."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray
    hashes: np.ndarray

    def take(self, selection: np.ndarray) -> Self:
        """Return the fragments selected by a boolean mask or an index array."""
        return Fragments(*(field[selection] for field in self))


def cut_fragments(texts: Texts, length: int) -> Fragments:
    """Split texts into fragments such that each window belongs to exactly one fragment."""
    anchors = np.empty(len(texts.data), np.int32)
    n_windows = len(anchors) - length + 1
    for start in range(0, n_windows, _WINDOWS_PER_BATCH):
        end = min(start + _WINDOWS_PER_BATCH, n_windows)
        anchors[start:end] = start + _pick_anchors(
            texts.octets[start:], end - start, length
        )
    text_ids, offsets = expand_counts(np.minimum(np.diff(texts.offsets), length - 1))
    anchors[texts.offsets[text_ids + 1] - 1 - offsets] = -1
    bounds = find_run_bounds(anchors)
    is_valid = anchors[bounds[:-1]] >= 0
    starts = bounds[:-1][is_valid]
    ends = bounds[1:][is_valid] + length - 1
    text_ids = np.repeat(
        np.arange(len(texts)), np.diff(np.searchsorted(starts, texts.offsets))
    )
    anchors = anchors[starts].astype(np.int64)
    hashes = _hashes(texts, anchors, length - _count_anchor_positions(length) + 1)
    return Fragments(text_ids, starts, ends, anchors, hashes)


def split_into_windows(
    texts: Texts, fragments: Fragments, mask: np.ndarray, length: int
) -> Fragments:
    """Replace the fragments selected by `mask` with their windows, each used as its own anchor."""
    parents = fragments.take(mask)
    parent_ids, offsets = expand_counts(parents.ends - parents.starts - length + 1)
    starts = parents.starts[parent_ids] + offsets
    hashes = _hashes(texts, starts, length)
    windows = Fragments(
        parents.owners[parent_ids], starts, starts + length, starts, hashes
    )
    return Fragments(*map(np.concatenate, zip(fragments.take(~mask), windows)))


def _count_anchor_positions(length: int) -> int:
    """Return the number of possible anchor start positions in a window."""
    return (length - 6) // 2


def _pick_anchors(octets: np.ndarray, n_windows: int, length: int) -> np.ndarray:
    n_positions = _count_anchor_positions(length)
    n_probes = 2 * n_positions
    # A probe is 7 or 8 bytes long. For 7, shifting the multiplier drops the eighth from the hash.
    multiplier = GOLDEN_GAMMA << np.uint64(8 * (7 - length + n_probes))
    minima = octets[: n_windows + n_probes - 1] * multiplier
    minima &= ~_POSITION_MASK
    minima |= np.arange(len(minima), dtype=np.uint64)
    span = 1
    while span < n_probes:
        step = min(span, n_probes - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    positions = (minima & _POSITION_MASK).astype(np.int32)
    needs_wrap = positions >= np.arange(
        n_positions, n_windows + n_positions, dtype=np.int32
    )
    return positions - needs_wrap * np.int32(n_positions)


def _hashes(texts: Texts, starts: np.ndarray, size: int) -> np.ndarray:
    hashes = np.zeros(len(starts), np.uint64)
    for offset in (*range(0, size - 8, 8), size - 8):
        hashes = mix64(hashes + texts.octets[starts + offset])
    return hashes
