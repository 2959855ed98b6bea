"""Weighted word shingle sets, DartMinHash signatures and exact weighted Jaccard similarity.

DartMinHash (Christiani, 2020) hashes each element to random points (darts) in a weight-rank plane.
A dart hits a set if its weight is below the element's weight. Each dart maps to one signature
position, which keeps the dart with the minimum rank. The probability that two sets match at a
position equals their weighted Jaccard similarity. Only the lowest-ranked darts are generated,
so the cost scales with the sum of the set and signature sizes rather than their product.
"""

import math
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wardwatch.llm.arrays import (
    Texts,
    combine_hashes,
    expand_counts,
    mix64,
    lengths_to_offsets,
    find_run_bounds,
)

_ELEMENT_BITS = np.uint64(48)
_COLUMNS_PER_BATCH = 2048
# Lookup table of Poisson(1) dart counts, indexed by the top 16 bits of an area's hash.
_POISSON_DART_COUNTS = np.searchsorted(
    np.cumsum([math.exp(-1) / math.factorial(count) for count in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
)


class WeightedSets(NamedTuple):
    """Up to 65,536 sets, stored as elements with integer weights and sorted by set index."""

    count: int
    owners: np.ndarray
    elements: np.ndarray
    weights: np.ndarray

    def totals(self) -> np.ndarray:
        """Return the total weight of each set."""
        return np.bincount(self.owners, self.weights, self.count)


def build_shingle_sets(texts: pa.Array, shingle_size: int) -> WeightedSets:
    """Build each text's set of lowercase word shingles, weighted by their count in that text.

    A text with fewer than `shingle_size` words yields one shingle, or the empty set if it has none.
    """
    words = Texts(pc.utf8_lower(texts)).words()
    hashes, starts = words.grams(shingle_size)
    short_texts = np.flatnonzero((words.counts > 0) & (words.counts < shingle_size))
    indices, positions = expand_counts(words.counts[short_texts])
    short_hashes = np.zeros(len(short_texts), np.uint64)
    word_hashes = words.hashes[
        lengths_to_offsets(words.counts)[short_texts[indices]] + positions
    ]
    np.add.at(short_hashes, indices, combine_hashes(word_hashes, positions))

    set_ids = np.append(words.owners[starts], short_texts).astype(np.uint64)
    keys = np.sort(
        set_ids << _ELEMENT_BITS
        | np.append(hashes, short_hashes) >> (64 - _ELEMENT_BITS)
    )
    bounds = find_run_bounds(keys)
    keys = keys[bounds[:-1]]
    set_ids = (keys >> _ELEMENT_BITS).view(np.int64)
    elements = keys & ((1 << _ELEMENT_BITS) - 1)
    return WeightedSets(len(texts), set_ids, elements, np.diff(bounds))


def signatures(sets: WeightedSets, num_hashes: int) -> np.ndarray:
    """Compute DartMinHash signatures, with one row of `num_hashes` hashes per set."""
    totals = sets.totals()
    min_ranks = np.full((sets.count, num_hashes), np.inf)
    incomplete, num_darts = totals > 0, num_hashes * (math.log(num_hashes) + 2)
    while incomplete.any():
        set_ids, elements, weights = (
            field[incomplete[sets.owners]] for field in sets[1:]
        )
        element_idx, ranks, random_bits = _throw_darts(
            elements, weights, num_darts / totals[set_ids]
        )
        np.minimum.at(
            min_ranks.ravel(),
            set_ids[element_idx] * num_hashes + (random_bits * num_hashes >> 32),
            ranks,
        )
        incomplete &= np.isinf(min_ranks).any(axis=1)
        num_darts *= 2
    return mix64(min_ranks.view(np.uint64))


def _throw_darts(
    elements: np.ndarray, weights: np.ndarray, max_ranks: np.ndarray
) -> tuple:
    """Return the element index, rank and 32 random bits of each dart hit up to `max_ranks`.

    Region v of an element spans the weights from 2^v - 1 to 2^(v+1) - 1, and is split along the
    rank axis into unit areas.
    """
    element_idx, region_idx = expand_counts(np.frexp(weights)[1])
    widths = 1 << region_idx
    region_hashes = combine_hashes(elements[element_idx], region_idx)
    scaled_limits = max_ranks[element_idx] * widths
    coverage = (weights[element_idx] + 1) / widths - 1

    region_idx, area_offsets = expand_counts(np.ceil(scaled_limits).astype(np.int64))
    area_hashes = combine_hashes(region_hashes[region_idx], area_offsets)
    area_idx, dart_idx = expand_counts(
        _POISSON_DART_COUNTS[(area_hashes >> 48).view(np.int64)]
    )
    hashes = combine_hashes(area_hashes[area_idx], dart_idx)
    region_idx = region_idx[area_idx]
    scaled_ranks = area_offsets[area_idx] + (hashes >> 11).view(np.int64) * 2.0**-53

    candidates = np.flatnonzero(scaled_ranks <= scaled_limits[region_idx])
    region_idx = region_idx[candidates]
    scaled_ranks = scaled_ranks[candidates]
    bits = mix64(hashes[candidates])
    hits = np.flatnonzero(bits.astype(np.uint32) * 2.0**-32 < coverage[region_idx])
    region_idx = region_idx[hits]
    return (
        element_idx[region_idx],
        scaled_ranks[hits] / widths[region_idx],
        (bits[hits] >> 32).view(np.int64),
    )


def pairwise_weighted_jaccard(
    sets: WeightedSets, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the weighted Jaccard similarity matrix for the sets indexed by `left` and `right`."""
    # Expand an element of weight n into n tokens, so intersections are dot products of indicators.
    element_idx, copy_idx = expand_counts(sets.weights)
    tokens = combine_hashes(sets.elements[element_idx], copy_idx)
    order = np.argsort(tokens)
    token_counts = np.diff(find_run_bounds(tokens[order]))
    set_ids = sets.owners[element_idx[order[np.repeat(token_counts > 1, token_counts)]]]
    columns, _ = expand_counts(token_counts[token_counts > 1])
    intersections = np.zeros((len(left), len(right)))
    bounds = find_run_bounds(columns // _COLUMNS_PER_BATCH)
    for batch_slice in map(slice, bounds, bounds[1:]):
        batch_columns = columns[batch_slice] % _COLUMNS_PER_BATCH
        indicators = np.zeros((sets.count, batch_columns[-1] + 1), np.float32)
        indicators[set_ids[batch_slice], batch_columns] = 1
        intersections += indicators[left] @ indicators[right].T
    totals = sets.totals()
    intersections = np.where(left[:, None] == right, totals[right], intersections)
    return intersections / np.maximum(
        totals[left, None] + totals[right] - intersections, 1
    )
