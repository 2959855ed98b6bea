"""Build a sequence packing plan from a histogram of piece lengths.

Following Krell et al. (2021), enumerate all patterns of up to three lengths that fill a sequence,
then fit their repeat counts to the histogram with non-negative least squares (NNLS). The counts are
rounded and the remaining pieces are packed with best-fit decreasing. The cost depends on the
sequence capacity, not on the number of pieces.
"""

from bisect import bisect_left, insort

import numpy as np

# Lengths up to this value may be planned without matching pieces, in which case they are padding.
PADDING_LENGTHS = 8
_PADDING_WEIGHT = 0.01
# The fit has converged once every pattern's shortfall is below this many repeats.
_TOLERANCE = 0.25

PackingPlan = list[tuple[tuple[int, ...], int]]


def plan_sequences(histogram: np.ndarray) -> PackingPlan:
    """Return (piece lengths, sequence count) pairs that together cover every piece.

    `histogram[n]` is the number of pieces of length n, for n from 0 to the sequence capacity.
    """
    patterns = enumerate_full_patterns(histogram)
    weights = np.where(np.arange(len(histogram)) > PADDING_LENGTHS, 1, _PADDING_WEIGHT)
    weights[0] = 0
    repeats = fit_pattern_counts(patterns, histogram, weights)
    floored = np.floor(repeats)
    round_ups = np.rint(repeats % 1)
    # Also try rounding down: rounding to nearest can use up pieces that a small remainder needs.
    plans = [
        _build_rounded_plan(patterns, histogram, passes)
        for passes in ([floored, round_ups], [floored])
    ]
    return min(plans, key=lambda plan: sum(count for _, count in plan))


def _build_rounded_plan(
    patterns: np.ndarray, histogram: np.ndarray, passes: list[np.ndarray]
) -> PackingPlan:
    """Apply each pass's repeat counts, capped by the available pieces, then best-fit the rest."""
    plan, remaining = [], histogram.copy()
    for repeats in passes:
        for index in np.flatnonzero(repeats):
            lengths, occurrences = np.unique(patterns[index], return_counts=True)
            non_padding = (lengths > PADDING_LENGTHS) | (
                remaining[lengths] >= occurrences * repeats[index]
            )
            lengths = lengths[non_padding]
            occurrences = occurrences[non_padding]
            count = (
                int(min(repeats[index], *(remaining[lengths] // occurrences)))
                if non_padding.any()
                else 0
            )
            if count:
                plan.append((tuple(np.repeat(lengths, occurrences).tolist()), count))
                remaining[lengths] -= occurrences * count
    return pack_best_fit_decreasing(plan, remaining)


def enumerate_full_patterns(histogram: np.ndarray) -> np.ndarray:
    """Return all sorted triples of usable lengths that sum to the capacity; 0 means no piece."""
    capacity = len(histogram) - 1
    usable = (histogram > 0) | (np.arange(capacity + 1) <= PADDING_LENGTHS)
    patterns = []
    for first in np.flatnonzero(usable[: capacity // 3 + 1]):
        second = np.arange(first, (capacity - first) // 2 + 1)
        triples = np.column_stack(
            (np.full(len(second), first), second, capacity - first - second)
        )
        patterns.append(triples[usable[triples].all(axis=1)])
    return np.concatenate(patterns)


def fit_pattern_counts(
    patterns: np.ndarray, histogram: np.ndarray, weights: np.ndarray
) -> np.ndarray:
    """Fit pattern repeat counts by weighted NNLS, using the Lawson-Hanson active set method.

    The inverse Gram matrix is updated incrementally as patterns enter and leave the active set.
    Active patterns stay linearly independent, so there are never more of them than lengths.
    """
    n_lengths = len(histogram)
    slots = np.ascontiguousarray(patterns.T)
    squared_norms = sum(weights[slot] * (slots == slot).sum(axis=0) for slot in slots)
    rhs = (weights * histogram)[slots].sum(axis=0)
    active = []
    repeats = np.empty(0)
    gram_inv = np.zeros((n_lengths, n_lengths))
    while len(patterns):
        fitted = np.bincount(
            patterns[active].ravel(), np.repeat(repeats, len(slots)), n_lengths
        )
        shortfalls = (weights * (histogram - fitted)).take(slots).sum(
            axis=0
        ) / squared_norms
        entering = shortfalls.argmax()
        n_active = len(active)
        inner_products = (
            weights * np.bincount(patterns[entering], minlength=n_lengths)
        )[patterns[active]].sum(1)
        direction = np.append(gram_inv[:n_active, :n_active] @ inner_products, -1)
        schur_complement = squared_norms[entering] - inner_products @ direction[:-1]
        if (
            shortfalls[entering] < max(_TOLERANCE, 1e-9 * rhs.max())
            or schur_complement < 1e-9
        ):
            break
        gram_inv[n_active], gram_inv[:, n_active] = 0, 0
        gram_inv[: n_active + 1, : n_active + 1] += np.outer(
            direction, direction / schur_complement
        )
        active.append(entering)
        repeats = np.append(repeats, 0)

        while (
            unconstrained := gram_inv[: len(active), : len(active)] @ rhs[active]
        ).min() < 0:
            negative = np.flatnonzero(unconstrained < 0)
            step_sizes = repeats[negative] / (repeats - unconstrained)[negative]
            repeats += step_sizes.min() * (unconstrained - repeats)
            leaving = negative[step_sizes.argmin()]
            last = len(active) - 1
            column = gram_inv[leaving, : last + 1].copy()
            gram_inv[: last + 1, : last + 1] -= np.outer(
                column, column / column[leaving]
            )
            gram_inv[leaving] = gram_inv[last]
            gram_inv[:, leaving] = gram_inv[:, last]
            active[leaving], repeats[leaving] = active[last], repeats[last]
            active, repeats = active[:last], repeats[:last]
        repeats = unconstrained
        if entering not in active:
            break
    return np.bincount(np.array(active, int), repeats, len(patterns))


def pack_best_fit_decreasing(plan: PackingPlan, histogram: np.ndarray) -> PackingPlan:
    """Return `plan` extended with the pieces in `histogram`, using best-fit decreasing.

    Identical sequences are filled as a group, which is split only when a length is exhausted.
    """
    capacity = len(histogram) - 1
    groups = sorted(
        (capacity - sum(lengths), lengths, count) for lengths, count in plan
    )
    groups.append((capacity, (), int(histogram.sum())))
    for length in range(capacity, 0, -1):
        remaining = int(histogram[length])
        while remaining:
            free_space, lengths, count = groups.pop(bisect_left(groups, (length,)))
            per_sequence = min(free_space // length, remaining)
            n_filled = min(count, remaining // per_sequence)
            insort(
                groups,
                (
                    free_space - per_sequence * length,
                    lengths + (length,) * per_sequence,
                    n_filled,
                ),
            )
            if n_filled < count:
                insort(groups, (free_space, lengths, count - n_filled))
            remaining -= per_sequence * n_filled
    return [(lengths, count) for _, lengths, count in groups if lengths]
