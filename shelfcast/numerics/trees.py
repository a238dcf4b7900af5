"""Array-based random forest regression for per-series training and prediction inside a Spark task.

MLlib fits one model per Spark job and cannot be called from a task, so it supports neither fitting
a separate model to each of many series nor recursive forecasting.
"""

from typing import NamedTuple

import numpy as np

_PRECISION_BITS = 30


class TreeEnsemble(NamedTuple):
    """Flat node arrays. A row goes ``left`` if its ``feature`` is below ``threshold``; leaves point to themselves."""

    roots: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    depth: int


def reduce_precision(values: np.ndarray) -> np.ndarray:
    """Round to about nine significant digits so that trees do not split on floating-point error in means."""
    mantissa, exponent = np.frexp(values)
    return np.ldexp(
        np.rint(np.ldexp(mantissa, _PRECISION_BITS)), exponent - _PRECISION_BITS
    )


def predict(trees: TreeEnsemble, inputs: np.ndarray) -> np.ndarray:
    """Return the mean prediction across trees for each row of ``inputs``."""
    nodes = np.tile(trees.roots, (len(inputs), 1))
    for _ in range(trees.depth):
        goes_left = (
            np.take_along_axis(inputs, trees.feature[nodes], axis=1)
            < trees.threshold[nodes]
        )
        nodes = np.where(goes_left, trees.left[nodes], trees.right[nodes])
    return trees.value[nodes].mean(axis=1)


def _find_best_splits(
    values: np.ndarray,
    sort_orders: list[np.ndarray],
    node: np.ndarray,
    weight: np.ndarray,
    residual: np.ndarray,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return whether each active node can be split, and the feature and threshold that minimise squared error.

    ``sort_orders`` holds the active sample indices for each feature, sorted by node and then by feature value.
    """
    sizes = np.bincount(node[sort_orders[0]])
    ends = np.cumsum(sizes)
    starts = ends - sizes
    cum_weight = np.cumsum(weight[sort_orders[0]])
    end_weight = np.repeat(cum_weight[ends - 1], sizes)
    start_weight = np.repeat(np.r_[0, cum_weight[ends[:-1] - 1]], sizes)

    best_gain = np.zeros(len(sizes))
    feature = np.zeros(len(sizes), int)
    threshold = np.zeros(len(sizes))
    for feature_index, order in enumerate(sort_orders):
        x = values[feature_index][order]
        cum_weight = np.cumsum(weight[order])
        # Residuals sum to 0 within a node, so their cumulative sum resets at each node boundary.
        gain = np.cumsum(residual[order]) ** 2 / np.maximum(
            (cum_weight - start_weight) * (end_weight - cum_weight), 1
        )
        gain[:-1] *= x[:-1] < x[1:]
        gain[ends - 1] = 0
        max_gain = np.maximum.reduceat(gain, starts)
        max_positions = np.flatnonzero(gain == np.repeat(max_gain, sizes))
        # Many features tie in small nodes, so add a slight jitter to break ties at random.
        max_gain *= 1 + 1e-9 * rng.random(len(max_gain))
        improved = np.flatnonzero(max_gain > best_gain)
        position = max_positions[np.searchsorted(max_positions, starts[improved])]
        low, high = x[position], x[position + 1]
        best_gain[improved], feature[improved] = max_gain[improved], feature_index
        threshold[improved] = np.maximum(low / 2 + high / 2, np.nextafter(low, high))
    return best_gain > 0, feature, threshold


def grow_forest(
    inputs: np.ndarray, labels: np.ndarray, n_trees: int, max_depth: int, seed: int
) -> TreeEnsemble:
    """Grow all trees together, level by level, on bootstrap samples with exact splits over all features."""
    rng = np.random.default_rng(seed)
    counts = rng.multinomial(
        len(labels), np.full(len(labels), 1 / len(labels)), size=n_trees
    )
    # Each sample is an in-bag row of one tree. Its node index is relative to the current level.
    node, row = np.nonzero(counts)
    weight = counts[node, row].astype(float)
    label = labels[row]
    values = reduce_precision(inputs)[row].T.copy()
    ranks = np.argsort(np.argsort(inputs.T))
    sort_orders = [np.argsort(node * len(labels) + rank[row]) for rank in ranks]

    levels, level_offset = [], 0
    while len(samples := sort_orders[0]):
        node_idx = node[samples]
        mean = np.bincount(node_idx, (weight * label)[samples]) / np.bincount(
            node_idx, weight[samples]
        )
        is_split = np.zeros(len(mean), bool)
        feature = np.zeros(len(mean), int)
        threshold = np.zeros(len(mean))
        if len(levels) < max_depth:
            residual = weight * (label - mean.take(node, mode="clip"))
            is_split, feature, threshold = _find_best_splits(
                values, sort_orders, node, weight, residual, rng
            )
            is_split &= (
                np.bincount(
                    node_idx,
                    label[samples]
                    != label[samples[np.searchsorted(node_idx, node_idx)]],
                )
                > 0
            )

        left_child = 2 * (np.cumsum(is_split) - 1)
        global_id = level_offset + np.arange(len(mean))
        level_offset += len(mean)
        left = np.where(is_split, level_offset + left_child, global_id)
        levels.append((feature, threshold, left, left + is_split, mean))

        # Samples in leaves get a sentinel above every child index, so they sort last.
        sentinel = 2 * is_split.sum()
        child = np.full(len(node), sentinel, np.min_scalar_type(sentinel))
        child[samples] = np.where(
            is_split[node_idx],
            left_child[node_idx]
            + (values[feature[node_idx], samples] >= threshold[node_idx]),
            sentinel,
        )
        n_active = is_split[node_idx].sum()
        sort_orders = [
            order[np.argsort(child[order], kind="stable")[:n_active]]
            for order in sort_orders
        ]
        node = child.astype(int)
    return TreeEnsemble(
        np.arange(n_trees), *map(np.concatenate, zip(*levels, strict=True)), max_depth
    )
