"""Train a random forest on a large binned table, with one Spark job per depth level across all trees.

As in MLlib, tasks build partial histograms per node, feature and bin, and a shuffle merges them.
However, MLlib stores a bootstrap count per row and tree, and scans every row for every tree and level.
Here a row takes one byte per feature plus its label, bootstrap samples are regenerated from their seed,
and only the sampled rows of the smaller sibling node are aggregated. Only splits are collected to the driver.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.ml.regression import RandomForestRegressionModel, RandomForestRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, explode_outer, length, lit, pmod, xxhash64

from shelfcast.functions.values import finite, named
from shelfcast.numerics.histograms import (
    BinnedBlock,
    LevelSplits,
    find_best_splits,
    tally,
    add_sibling_histograms,
)
from shelfcast.sources.models import build_forest_from_nodes
from shelfcast.sources.scratch import checkpointed, staged

# A bin index must fit in a byte, and the histogram for one tree level must fit in a task's memory.
MAX_BINS = 256
MAX_DEPTH = 12

# Each sort adds less than one stride of rank error. At 10,000 rows per batch, that is within
# the error bound of ``percentile_approx``.
_BATCHES_PER_SORT = 50
_MAX_SAMPLE_STRIDE = 32
_SAMPLES_PER_TASK = 16_000

# Small enough for a block's arrays to stay in the CPU cache.
_BLOCK_ROWS = 2**17

# Sentinel task ID that marks the parent level's histogram, as opposed to a task's partial histogram.
_PARENT_TASK_ID = -1
_HISTOGRAM_SCHEMA = "tree bigint, task bigint, nodes binary, cells binary"
_SPLITS_SCHEMA = "tree bigint, cut binary, gain binary, totals binary, cells binary"

Batches = Iterator[pa.RecordBatch]


def _record(**fields: int | np.ndarray) -> pa.RecordBatch:
    return pa.record_batch(
        {
            name: [value.tobytes() if isinstance(value, np.ndarray) else value]
            for name, value in fields.items()
        }
    )


def _iter_records(batches: Batches) -> Iterator[dict]:
    return (record for batch in batches for record in batch.to_pylist())


def _sample_sorted_values(run: int, batches: Batches) -> Batches:
    for batch_group in batched(batches, _BATCHES_PER_SORT):
        for index, column in enumerate(pa.Table.from_batches(batch_group).columns):
            sorted_values = np.sort(column.drop_null().to_numpy())
            sampled_values = np.r_[sorted_values[:-1:run], sorted_values[-1:]]
            yield pa.record_batch(
                {
                    "column_index": [index],
                    "values": pa.array([sampled_values], pa.list_(pa.float64())),
                }
            )


def sample_feature_quantiles(
    df: DataFrame, features: Sequence[str], n_rows: int
) -> DataFrame:
    """Return a sample of ``column_index`` and ``value`` that approximates the quantiles of each feature's finite values.

    Each task sorts its values in chunks and emits the minimum, the maximum and values at a fixed stride.
    """
    numeric_df = df.select(
        *[finite(named(name)).alias(f"_{index}") for index, name in enumerate(features)]
    )
    stride = min(
        _MAX_SAMPLE_STRIDE,
        max(1, n_rows // (numeric_df.rdd.getNumPartitions() * _SAMPLES_PER_TASK)),
    )
    samples_df = numeric_df.mapInArrow(
        partial(_sample_sorted_values, stride),
        "column_index bigint, values array<double>",
    )
    return samples_df.select("column_index", explode_outer("values").alias("value"))


def _pack_blocks(batches: Batches) -> Batches:
    """Sort a partition's rows by value so bootstrap sampling is deterministic, then pack them into blocks."""
    batch_arrays = [
        [column.to_numpy() for column in batch.columns] for batch in batches
    ]
    if not batch_arrays:
        return
    *binned, labels = map(np.concatenate, zip(*batch_arrays, strict=True))
    binned = np.array(binned, np.uint8)
    sorted_indices = np.lexsort([labels, *binned[::-1]])
    for start in range(0, len(sorted_indices), _BLOCK_ROWS):
        row_indices = sorted_indices[start : start + _BLOCK_ROWS]
        yield _record(
            task=TaskContext.get().partitionId(),
            start=start,
            binned=binned.T[row_indices],
            labels=labels[row_indices],
        )


def _compute_partial_histograms(
    growing: Broadcast, seed: int, shape: tuple[int, int], batches: Batches
) -> Batches:
    """Yield a partial histogram for each active tree, covering only the nodes that this partition's rows reach."""
    blocks = []
    for record in _iter_records(batches):
        task_id = record["task"]
        binned = np.frombuffer(record["binned"], np.uint8).reshape(-1, shape[0])
        blocks.append(
            BinnedBlock(
                (seed, task_id, record["start"]),
                binned,
                np.frombuffer(record["labels"]),
                shape[1],
            )
        )
    for tree_id, levels in growing.value.items() if blocks else ():
        histogram = tally(
            blocks, tree_id, [LevelSplits(*level) for level in levels], shape[1]
        )
        node_indices = np.flatnonzero(histogram[:, 0].imag.any(axis=1))
        yield _record(
            tree=tree_id,
            task=task_id,
            nodes=node_indices,
            cells=histogram[node_indices],
        )


def _compute_tree_splits(
    growing: Broadcast, shape: tuple[int, int], is_last: bool, batches: Batches
) -> Batches:
    """Merge each tree's partial histograms and yield its best splits, plus the parent histograms for the next level."""
    for tree_id, records in groupby(_iter_records(batches), itemgetter("tree")):
        parent_splits = (
            LevelSplits(*growing.value[tree_id][-1]) if growing.value[tree_id] else None
        )
        histogram = np.zeros(
            (len(parent_splits.smaller_children()) if parent_splits else 1, *shape),
            complex,
        )
        for record in records:
            cells = np.frombuffer(record["cells"], complex).reshape(-1, *shape)
            if record["task"] == _PARENT_TASK_ID:
                parent_histogram = cells
            else:
                histogram[np.frombuffer(record["nodes"], int)] += cells
        if parent_splits:
            histogram = add_sibling_histograms(
                histogram, parent_histogram, parent_splits
            )
        splits = find_best_splits(histogram)
        yield _record(
            tree=tree_id,
            **splits._asdict(),
            cells=histogram[(splits.gain > 0) & (not is_last)],
        )


def _grow_levels(
    blocks_df: DataFrame,
    n_trees: int,
    max_depth: int,
    seed: int,
    shape: tuple[int, int],
) -> list[list[LevelSplits]]:
    """Grow all trees breadth-first and return each tree's splits by level. ``shape`` is ``(n_features, n_bins)``."""
    sc = blocks_df.sparkSession.sparkContext
    trees = [[] for _ in range(n_trees)]
    parent_histograms_df = None
    for depth in range(1, max_depth + 1):
        active_tree_ids = [
            tree_id
            for tree_id, levels in enumerate(trees)
            if not levels or (levels[-1].gain > 0).any()
        ]
        if not active_tree_ids:
            break
        # Broadcast plain tuples: classes are pickled by reference, and executors cannot import this package.
        trees_broadcast = sc.broadcast(
            {tree_id: list(map(tuple, trees[tree_id])) for tree_id in active_tree_ids}
        )
        histograms_df = blocks_df.mapInArrow(
            partial(_compute_partial_histograms, trees_broadcast, seed, shape),
            _HISTOGRAM_SCHEMA,
        )
        if parent_histograms_df is not None:
            histograms_df = histograms_df.unionByName(
                parent_histograms_df, allowMissingColumns=True
            )
        # Merge histograms in a fixed order so floating-point rounding is the same on any cluster.
        partitioned_df = histograms_df.repartition(
            min(n_trees, sc.defaultParallelism), "tree"
        )
        compute_splits = partial(
            _compute_tree_splits, trees_broadcast, shape, depth == max_depth
        )
        splits_df = staged(
            partitioned_df.sortWithinPartitions("tree", "task").mapInArrow(
                compute_splits, _SPLITS_SCHEMA
            ),
            "tree-level",
        )
        for tree_id, cut, gain, totals in splits_df.drop("cells").collect():
            child_totals = np.frombuffer(totals, complex).reshape(-1, 2)
            trees[tree_id].append(
                LevelSplits(np.frombuffer(cut, int), np.frombuffer(gain), child_totals)
            )
        trees_broadcast.unpersist()
        parent_histograms_df = splits_df.filter(length("cells") > 0).select(
            "tree", lit(_PARENT_TASK_ID).alias("task"), "cells"
        )
    return trees


def _build_node_table(
    tree_id: int,
    levels: Sequence[LevelSplits],
    n_bins: int,
    label_range: tuple[float, float],
) -> pa.Table:
    """Build an Arrow table of a tree's nodes, numbered in breadth-first order."""
    cut, gain, child_totals = map(np.concatenate, zip(*levels, strict=True))
    node_totals = np.r_[child_totals[0].sum(), child_totals[gain > 0].ravel()]
    cut, gain = (
        np.pad(values, (0, len(node_totals) - len(values))) for values in (cut, gain)
    )
    return pa.table(
        {
            "tree": np.full(len(node_totals), tree_id),
            "node": np.arange(len(node_totals)),
            "draws": node_totals.imag,
            # Clip so that rounding errors cannot push a mean outside the label range.
            "mean": np.clip(
                node_totals.real / np.maximum(node_totals.imag, 1), *label_range
            ),
            "gain": gain,
            "left": pa.array(2 * np.cumsum(gain > 0) - 1, mask=~(gain > 0)),
            "feature": cut // n_bins,
            "threshold": cut % n_bins + 0.5,
        }
    )


def fit_large_forest(
    regressor: RandomForestRegressor,
    train_df: DataFrame,
    bin_cols: Sequence[str],
    partition_col: str,
    identity_cols: Sequence[Column],
    n_tasks: int,
) -> RandomForestRegressionModel:
    """Train bootstrapped trees on all rows with the ``regressor`` parameters, considering all ``bin_cols`` per split.

    Rows are range-partitioned evenly across ``n_tasks`` by ``partition_col``, the bin column of the feature
    most correlated with the label, so each task reaches few nodes and shuffles few histograms. Within
    a bin, rows are distributed by a hash that includes ``identity_cols``.
    """
    label_col = regressor.getLabelCol()
    n_bins = regressor.getMaxBins()
    bin_index = col(partition_col).cast("int")
    observed_bins, counts, min_labels, max_labels = zip(
        *train_df.groupBy(bin_index)
        .agg(count("*"), F.min(label_col), F.max(label_col))
        .collect(),
        strict=True,
    )
    bin_sizes = np.bincount(observed_bins, counts).astype(int)
    offset_in_bin = pmod(xxhash64(*identity_cols, *bin_cols), lit(bin_sizes)[bin_index])
    position = lit(np.cumsum(bin_sizes) - bin_sizes)[bin_index] + offset_in_bin
    projected_df = train_df.select(
        (position * n_tasks / sum(counts)).cast("int").alias("_task"),
        *[col(name).cast("short") for name in bin_cols],
        label_col,
    )
    partitioned_df = projected_df.repartitionById(n_tasks, col("_task")).drop("_task")
    blocks_df = checkpointed(
        partitioned_df.mapInArrow(
            _pack_blocks, "task bigint, start bigint, binned binary, labels binary"
        )
    )

    seed = regressor.getSeed() % 2**64
    trees = _grow_levels(
        blocks_df,
        regressor.getNumTrees(),
        regressor.getMaxDepth(),
        seed,
        (len(bin_cols), n_bins),
    )
    node_tables = [
        _build_node_table(tree_id, levels, n_bins, (min(min_labels), max(max_labels)))
        for tree_id, levels in enumerate(trees)
    ]
    return build_forest_from_nodes(
        train_df.sparkSession.createDataFrame(pa.concat_tables(node_tables)),
        regressor,
        len(bin_cols),
    )
