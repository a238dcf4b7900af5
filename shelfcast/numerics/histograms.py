"""Per-task histogram aggregation and split finding for growing a regression tree level by level.

A histogram is indexed by node, feature and bin. Each cell is a complex number, with the label sum of the
bootstrap samples as the real part and their count as the imaginary part, so one addition updates both.
"""

import math
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import NamedTuple

import numpy as np

# Inverse CDF lookup table mapping 16 random bits to a row's Poisson(1) bootstrap weight.
_POISSON_LOOKUP = np.searchsorted(
    np.cumsum([1 / (math.e * math.factorial(k)) for k in range(12)]),
    (np.arange(2**16) + 0.5) / 2**16,
).astype(np.uint8)

# Limits on bin combinations per feature group. A block caches its row codes for each limit it uses.
_GROUP_SIZES = (1, 2**8, 2**10, 2**13)


def _take_unchecked(values: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Take values at indices known to be valid. NumPy's default bounds-checked mode takes twice as long."""
    return values.take(indices, axis=0, mode="wrap")


class LevelSplits(NamedTuple):
    """The best split of each node in one tree level. A node with zero ``gain`` is a leaf.

    ``cut`` is ``feature * bins + bin`` for the last bin in the left child. ``totals`` holds one histogram
    cell per child. The children of the k-th split node are nodes 2k and 2k + 1 of the next level.
    """

    cut: np.ndarray
    gain: np.ndarray
    totals: np.ndarray

    def smaller_children(self) -> np.ndarray:
        """Return the index of the node with fewer samples in each sibling pair of the next level."""
        sample_counts = self.totals[self.gain > 0].imag
        return 2 * np.arange(len(sample_counts)) + sample_counts.argmin(axis=1)


class FeatureGroups:
    """Feature groups whose bins are packed into one code per row, so one addition updates a whole group.

    A group is either a single feature or has at most ``size`` bin combinations over the observed bin ranges.
    """

    def __init__(self, columns: np.ndarray, size: int):
        bin_ranges = [
            range(int(values.min()), int(values.max()) + 1) for values in columns
        ]
        self.groups: list[dict[int, range]] = []
        for feature, bin_range in sorted(
            enumerate(bin_ranges), key=lambda entry: -len(entry[1])
        ):
            for group in self.groups:
                if len(bin_range) * math.prod(map(len, group.values())) <= size:
                    group[feature] = bin_range
                    break
            else:
                self.groups.append({feature: bin_range})
        self.codes = np.zeros((len(self.groups), columns.shape[1]), np.uint16)
        for group, codes in zip(self.groups, self.codes, strict=True):
            for feature, bin_range in group.items():
                codes *= len(bin_range)
                codes += columns[feature] - bin_range.start

    def fill(
        self,
        histogram: np.ndarray,
        rows: np.ndarray,
        nodes: np.ndarray,
        row_stats: np.ndarray,
    ) -> None:
        """Sum ``row_stats`` into an empty histogram. ``nodes`` and ``row_stats`` are aligned with ``rows``."""
        sizes = [math.prod(map(len, group.values())) for group in self.groups]
        joint_hist = np.empty((len(histogram), max(sizes)), complex)
        node_offsets = nodes.astype(np.min_scalar_type(joint_hist.size)) * max(sizes)
        for group, codes, size in zip(self.groups, self.codes, sizes, strict=True):
            sums = joint_hist[:, :size]
            sums[:] = 0
            np.add.at(
                joint_hist.reshape(-1),
                (node_offsets + _take_unchecked(codes, rows)).astype(np.intp),
                row_stats,
            )
            for feature, bin_range in group.items():
                sums = sums.reshape(len(histogram), len(bin_range), -1)
                histogram[:, feature, bin_range.start : bin_range.stop] = sums.sum(
                    axis=2
                )
                sums = sums.sum(axis=1)


class BinnedBlock:
    """A block of binned feature rows and their labels. ``key`` seeds the bootstrap sampling."""

    def __init__(
        self, key: Sequence[int], binned: np.ndarray, labels: np.ndarray, n_bins: int
    ):
        self.key = key
        self.columns = binned.T.copy()
        self.cells = labels + 1j
        self._groups_by_size = {}
        # For each candidate split, precompute a bitmask of the rows routed to the right child.
        thresholds = np.arange(n_bins, dtype=np.uint8)[:, None]
        self.goes_right = np.concatenate(
            [np.packbits(values > thresholds, axis=1) for values in self.columns]
        )

    def _groups(self, rows_per_node: float) -> FeatureGroups:
        """Return the largest cost-effective grouping: a node should have no more cells to sum than rows."""
        size = max(size for size in _GROUP_SIZES if size <= max(rows_per_node, 1))
        if size not in self._groups_by_size:
            self._groups_by_size[size] = FeatureGroups(self.columns, size)
        return self._groups_by_size[size]

    def _any_of(self, row_masks: Iterable[np.ndarray]) -> np.ndarray:
        return np.unpackbits(reduce(np.bitwise_or, row_masks), count=len(self.cells))

    def _members(self, levels: Sequence[LevelSplits]) -> dict[int, np.ndarray]:
        """Map each sibling pair below ``levels`` to the row bitmask of its smaller node, omitting empty masks."""
        node_masks = {0: np.packbits(np.ones(len(self.cells), bool))}
        for level in levels:
            pairs = {
                node: pair
                for pair, node in enumerate(np.flatnonzero(level.gain > 0).tolist())
            }
            children = {}
            for node in node_masks.keys() & pairs.keys():
                right_mask = node_masks[node] & self.goes_right[level.cut[node]]
                children[2 * pairs[node]], children[2 * pairs[node] + 1] = (
                    node_masks[node] ^ right_mask,
                    right_mask,
                )
            if level is levels[-1]:
                children = {
                    node // 2: children[node]
                    for node in level.smaller_children().tolist()
                    if node in children
                }
            node_masks = {
                node: mask for node, mask in children.items() if np.count_nonzero(mask)
            }
        return node_masks

    def add_to(
        self, histogram: np.ndarray, tree: int, levels: Sequence[LevelSplits]
    ) -> None:
        """Add this block's bootstrap sample for ``tree`` to a histogram with one node per sibling pair."""
        node_masks = self._members(levels)
        if not node_masks:
            return
        random_bits = (
            np.random.PCG64([*self.key, tree])
            .random_raw(math.ceil(len(self.cells) / 4))
            .view(np.uint16)
        )
        is_sampled = random_bits[: len(self.cells)] >= int(
            _POISSON_LOOKUP.searchsorted(np.uint8(1))
        )
        rows = np.flatnonzero(is_sampled & self._any_of(node_masks.values()).view(bool))
        # A block reaches few of a level's nodes, so reindex those and allocate cells only for them.
        nodes = np.zeros(len(self.cells), np.min_scalar_type(len(node_masks) - 1))
        for bit in reversed(range((len(node_masks) - 1).bit_length())):
            nodes += nodes + self._any_of(
                mask for node, mask in enumerate(node_masks.values()) if node >> bit & 1
            )
        row_stats = _take_unchecked(self.cells, rows)
        row_stats *= _take_unchecked(
            _POISSON_LOOKUP, _take_unchecked(random_bits, rows)
        )
        block_hist = np.zeros((len(node_masks), *histogram.shape[1:]), complex)
        self._groups(len(rows) / len(node_masks)).fill(
            block_hist, rows, _take_unchecked(nodes, rows), row_stats
        )
        histogram[list(node_masks)] += block_hist


def tally(
    blocks: Sequence[BinnedBlock], tree: int, levels: Sequence[LevelSplits], n_bins: int
) -> np.ndarray:
    """Build the histogram for a tree's root, or for the smaller node of each sibling pair below ``levels``."""
    n_nodes = len(levels[-1].smaller_children()) if levels else 1
    histogram = np.zeros((n_nodes, len(blocks[0].columns), n_bins), complex)
    for block in blocks:
        block.add_to(histogram, tree, levels)
    return histogram


def add_sibling_histograms(
    smaller_hist: np.ndarray, parents: np.ndarray, parent_splits: LevelSplits
) -> np.ndarray:
    """Build a full level by histogram subtraction: each larger sibling is its parent minus the smaller one."""
    histogram = np.repeat(parents - smaller_hist, 2, axis=0)
    histogram[parent_splits.smaller_children()] = smaller_hist
    return histogram


def find_best_splits(histogram: np.ndarray) -> LevelSplits:
    """Find each node's split with the largest variance reduction over all features, taking the first on ties."""
    cumulative = np.cumsum(histogram, axis=2)
    left, right = (
        side.reshape(len(histogram), -1)
        for side in (cumulative, cumulative[:, :, -1:] - cumulative)
    )
    mean_diff = left.real / np.maximum(left.imag, 1) - right.real / np.maximum(
        right.imag, 1
    )
    gain = (
        left.imag
        * right.imag
        * (mean_diff / np.maximum(left.imag + right.imag, 1)) ** 2
    )
    best = np.arange(len(gain)), gain.argmax(axis=1)
    return LevelSplits(best[1], gain[best], np.column_stack([left[best], right[best]]))
