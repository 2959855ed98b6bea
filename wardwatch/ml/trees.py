"""Array-backed decision trees over binned features, grown level by level from histograms."""

from collections.abc import Iterable, Iterator, Mapping, Sequence
from typing import NamedTuple, Self

import numpy as np

# The usual 32 bins are too coarse to find the clinical thresholds.
NUM_BINS = 128
TREE_SCHEMA = (
    "number int, depth int, feature binary, cut binary, left binary, value binary"
)

_NO_SPLIT = 255
_ARRAY_DTYPES = {
    "feature": np.uint16,
    "cut": np.uint8,
    "left": np.int32,
    "value": np.float64,
}
_ROUNDING_TOLERANCE = 1e-15
# Up to this many nodes, comparing a whole column per split is faster than row-wise traversal.
_SMALL_NODE_COUNT = 63


class Tree(NamedTuple):
    """A decision tree stored as parallel arrays indexed by node id.

    A row is routed to node `left`, or to `left + 1` if its bin for `feature` exceeds `cut`.
    A leaf points to itself. `value` holds the mean of each target per node.
    """

    depth: int
    feature: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    value: np.ndarray

    @classmethod
    def root(cls, num_targets: int) -> Self:
        """Create a single-leaf tree that predicts 0."""
        return cls(0, *_make_leaves(0, np.zeros((1, num_targets))))

    @classmethod
    def from_row(cls, row: Mapping) -> Self:
        """Deserialize a tree from a `TREE_SCHEMA` row."""
        *structure, value = (
            np.frombuffer(row[name], dtype) for name, dtype in _ARRAY_DTYPES.items()
        )
        return cls(row["depth"], *structure, value.reshape(len(structure[0]), -1))

    def to_row(self, tree_index: int) -> tuple:
        """Serialize the tree to a `TREE_SCHEMA` row."""
        arrays = (
            getattr(self, name).astype(dtype).tobytes()
            for name, dtype in _ARRAY_DTYPES.items()
        )
        return tree_index, self.depth, *arrays

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """Return the leaf id of each row. Small trees are fastest on column-major `bins`."""
        if len(self.left) <= _SMALL_NODE_COUNT:
            return self._leaves_by_column(bins, 0) + np.zeros(len(bins), np.intp)
        row_offsets = np.arange(len(bins)) * bins.shape[1]
        nodes = np.zeros(len(bins), np.intp)
        for _ in range(self.depth):
            goes_right = bins.take(
                row_offsets + self.feature.take(nodes)
            ) > self.cut.take(nodes)
            nodes = np.add(self.left.take(nodes), goes_right, dtype=np.intp)
        return nodes

    def split(
        self, nodes: np.ndarray, candidates: np.ndarray, histograms: Iterable[tuple]
    ) -> tuple[Self, np.ndarray, np.ndarray]:
        """Split the deepest leaves, `nodes`, each on its best feature in `candidates`.

        The best split minimizes squared error, which equals Gini impurity for one-hot labels.
        Returns the new tree, its new leaf ids and their summed statistics.
        """
        targets = slice(1, self.value.shape[1] + 1)
        node_idx = np.arange(len(nodes))
        splits = [
            _find_best_splits(*hist, targets) for hist in histograms if len(hist[0])
        ]
        if not splits:
            return self, nodes[:0], np.zeros((1, 0))
        gains, thresholds, left_sums, totals = map(np.stack, zip(*splits))
        best, total = gains.argmax(axis=0), totals[0]
        has_gain = gains[best, node_idx] > 0
        best = best[has_gain]
        node_idx = node_idx[has_gain]
        parents = nodes[has_gain]
        sibling_sums = np.stack(
            [
                left_sums[best, :, node_idx],
                total.T[node_idx] - left_sums[best, :, node_idx],
            ],
            axis=1,
        )
        sums = sibling_sums.reshape(-1, len(total)).T
        new_leaves = _make_leaves(len(self.left), (sums[targets] / sums[0]).T)
        tree = Tree(
            self.depth + bool(len(parents)),
            *map(np.concatenate, zip(self[1:], new_leaves)),
        )
        children = tree.left[len(self.left) :].copy()
        tree.value[nodes] = (total[targets] / total[0]).T
        tree.feature[parents], tree.cut[parents] = (
            candidates[node_idx, best],
            thresholds[best, node_idx],
        )
        tree.left[parents] = children[::2]
        return tree, children, sums

    def grafted(self, subtrees: Iterable[tuple[int, int, Self]]) -> Self:
        """Return a copy with leaves replaced by subtrees, given as (leaf, leaf depth, subtree)."""
        parts = [self[1:]]
        size = len(self.left)
        depth = self.depth
        roots = {}
        for leaf, leaf_depth, subtree in sorted(subtrees, key=lambda entry: entry[0]):
            parts.append(subtree._replace(left=subtree.left + size)[1:])
            roots[leaf], size = size, size + len(subtree.left)
            depth = max(depth, leaf_depth + subtree.depth)
        arrays = [np.concatenate(part) for part in zip(*parts)]
        for array in arrays:
            array[list(roots)] = array[list(roots.values())]
        return Tree(depth, *arrays)

    def _leaves_by_column(self, bins: np.ndarray, node: int) -> np.ndarray | np.uint8:
        left = self.left[node]
        if self.cut[node] == _NO_SPLIT:
            return np.uint8(left)
        left_ids, right_ids = (
            self._leaves_by_column(bins, child) for child in (left, left + 1)
        )
        return left_ids ^ (left_ids ^ right_ids) * (
            bins[:, self.feature[node]] > self.cut[node]
        ).view(np.uint8)


class NodeTransition(NamedTuple):
    """Routes rows from parent to child nodes, each identified by its index in a node list."""

    feature: np.ndarray
    cut: np.ndarray
    children: np.ndarray

    @classmethod
    def between(cls, tree: Tree, parents: np.ndarray, children: np.ndarray) -> Self:
        """Build the transition from `parents` to the `children` that are still being grown."""
        child_idx = np.full(len(tree.left) + 1, -1)
        child_idx[children] = np.arange(len(children))
        child_pairs = tree.left[parents, None] + np.arange(2)
        return cls(
            tree.feature[parents], tree.cut[parents], child_idx[child_pairs].ravel()
        )

    def move(
        self, bins: np.ndarray, row_idx: np.ndarray, node_idx: np.ndarray
    ) -> tuple:
        """Return the positions in `row_idx` that reach an active child, and that child's index."""
        row_bins = bins.take(row_idx * bins.shape[1] + self.feature.take(node_idx))
        node_idx = self.children.take(
            2 * node_idx + (row_bins > self.cut.take(node_idx))
        )
        active_rows = np.flatnonzero(node_idx >= 0)
        return active_rows, node_idx.take(active_rows)


def build_histograms(
    bins: np.ndarray,
    stats: Sequence[np.ndarray],
    node_idx: np.ndarray,
    candidates: np.ndarray,
) -> np.ndarray:
    """Build one histogram per column of `candidates`, summing `stats` by (node index, bin) cell.

    `stats` holds the row weights, then the weighted targets, then any other values to sum.
    """
    size = len(candidates) * NUM_BINS
    return np.array(
        [
            _sum_by_cell(cells, stats, size)
            for cells in _iter_cell_indices(bins, node_idx, candidates)
        ]
    )


def build_leaf_histograms(
    tree: Tree,
    nodes: np.ndarray,
    bins: np.ndarray,
    weights: np.ndarray,
    target: np.ndarray,
) -> np.ndarray:
    """Build single-target histograms for the leaves in `nodes`, with every feature as a candidate.

    Other rows go to a dummy node instead of being filtered out. Weight and weighted target are
    packed into a complex number so that both are summed in one pass.
    """
    size = len(nodes) * NUM_BINS
    node_offsets = np.full(len(tree.left), len(nodes) * NUM_BINS)
    node_offsets[nodes] = np.arange(0, size, NUM_BINS)
    node_offsets = node_offsets.take(tree.leaves(bins))
    stats = np.empty(len(bins), complex)
    stats.real, stats.imag = weights, weights * target
    histograms = np.zeros((bins.shape[1], size + NUM_BINS), complex)
    for histogram, column in zip(histograms, bins.T, strict=True):
        np.add.at(histogram, node_offsets + column, stats)
    return np.stack([histograms.real[:, :size], histograms.imag[:, :size]], axis=1)


def to_sparse_histograms(histograms: np.ndarray) -> Iterator[tuple]:
    """Yield the indices and sums of each histogram's non-empty cells."""
    for histogram in histograms:
        cells = np.flatnonzero(histogram[0] > 0)
        yield cells, histogram.take(cells, axis=1)


def build_sparse_histograms(
    bins: np.ndarray, stats: np.ndarray, node_idx: np.ndarray, candidates: np.ndarray
) -> Iterator[tuple]:
    """Yield sparse histograms, using memory proportional to the row count, not the node count."""
    if len(candidates) * NUM_BINS <= 4 * len(bins):
        yield from to_sparse_histograms(
            build_histograms(bins, stats, node_idx, candidates)
        )
        return
    for cells in _iter_cell_indices(bins, node_idx, candidates):
        unique_cells, inverse = _factorize_cells(cells)
        yield unique_cells, _sum_by_cell(inverse, stats, len(unique_cells))


def _iter_cell_indices(
    bins: np.ndarray, node_idx: np.ndarray, candidates: np.ndarray
) -> Iterator[np.ndarray]:
    row_offsets = np.arange(len(bins)) * bins.shape[1]
    node_offsets = node_idx * NUM_BINS
    for features in candidates.T:
        same_feature = (features == features[0]).all()
        yield node_offsets + (
            bins[:, features[0]]
            if same_feature
            else bins.take(row_offsets + features[node_idx])
        )


def _factorize_cells(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the unique cells and inverse indices. Sorting packed keys is faster than `argsort`."""
    shift = len(cells).bit_length()
    packed = np.sort(cells << shift | np.arange(len(cells)))
    sorted_cells = packed >> shift
    inverse = np.empty(len(cells), np.intp)
    is_first = np.diff(sorted_cells, prepend=-1) > 0
    inverse[packed & (1 << shift) - 1] = is_first.cumsum() - 1
    return sorted_cells.compress(is_first), inverse


def _sum_by_cell(cells: np.ndarray, stats: np.ndarray, size: int) -> np.ndarray:
    return np.array([np.bincount(cells, values, size) for values in stats], float)


def _make_leaves(first_id: int, value: np.ndarray) -> tuple:
    ids = np.arange(first_id, first_id + len(value), dtype=np.int32)
    return (
        np.zeros(len(ids), np.uint16),
        np.full(len(ids), _NO_SPLIT, np.uint8),
        ids,
        value,
    )


def _find_best_splits(cells: np.ndarray, sums: np.ndarray, targets: slice) -> tuple:
    """Return each node's best gain, its threshold (lowest on ties), left sums and total sums."""
    sizes = np.bincount(cells // NUM_BINS)
    starts = sizes.cumsum() - sizes
    total = np.add.reduceat(sums, starts, axis=1)
    cumulative = sums.cumsum(axis=1)
    left = cumulative - (cumulative[:, starts] - sums[:, starts]).repeat(sizes, axis=1)
    right = total.repeat(sizes, axis=1) - left
    weight = left[0] + right[0]
    numerator = np.square(left[targets] * right[0] - right[targets] * left[0]).sum(
        axis=0
    )
    tolerance = np.square(
        _ROUNDING_TOLERANCE * np.abs(cumulative[targets]).max() * weight
    )
    is_valid = (right[0] > 0) & (numerator > tolerance)
    gain = np.divide(
        numerator, left[0] * right[0] * weight, out=np.zeros(len(cells)), where=is_valid
    )
    max_gain_idx = np.flatnonzero(
        gain == np.maximum.reduceat(gain, starts).repeat(sizes)
    )
    best = max_gain_idx[max_gain_idx.searchsorted(starts)]
    return gain[best], cells[best] % NUM_BINS, left[:, best], total
