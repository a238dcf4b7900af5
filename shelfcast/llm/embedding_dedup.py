"""Near-duplicate detection for embeddings using sorted random-projection signatures (Charikar, 2002).

Each pass sorts the vectors of a label by a random-hyperplane signature and compares every vector exactly with a
sliding window of preceding vectors. When a run of vectors with the same signature prefix exceeds the window, the
window extends over the whole run, tile by tile, so large groups of near-duplicates lose no edges.

Only the signatures are sorted. A vector with no similar signature nearby is skipped in that pass, so the passes
mostly shuffle vectors that have near-duplicates.

Similar vectors are always compared in a pass where their prefixes match and their Hamming distance is small. The
number of passes is derived from that probability, keeping the chance of a missed edge below ``miss_rate`` at any scale.
"""

import math
from collections.abc import Iterator
from functools import partial, reduce
from itertools import accumulate, batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    array_remove,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    expr,
    greatest,
    inline,
    least,
    lit,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    xxhash64,
)

from shelfcast.execution import repartition_by_keys
from shelfcast.llm.components import connected_components, union_edges
from shelfcast.llm.salting import SaltedTable
from shelfcast.llm.staging import stage_with_shuffle_cleanup
from shelfcast.llm.texts import run_starts
from shelfcast.llm.vectors import scaled_matrix, normalize_rows, prepare_vectors
from shelfcast.operators.ranking import add_row_numbers
from shelfcast.sources.scratch import staged

SIGNATURE_BITS = 63
# Per-pass probability that the Hamming distance prefilter rejects a pair at the similarity threshold.
PREFILTER_MISS_RATE = 0.01
TILE_SIZE = 1024
# Each pass shuffles its vectors once, so this bounds peak shuffle disk usage.
PASSES_PER_BATCH = 3
SORT_GROUP_KEYS = ["pass", "label", "dimension"]


def compute_num_passes(
    threshold: float,
    prefix_bits: int,
    miss_rate: float,
    prefilter_miss_rate: float = 0.0,
) -> int:
    """Return the number of passes needed to miss a pair at the threshold with probability at most ``miss_rate``."""
    hit_prob = (1 - math.acos(threshold) / math.pi) ** prefix_bits * (
        1 - prefilter_miss_rate
    )
    return math.ceil(math.log(miss_rate) / math.log1p(-hit_prob)) if hit_prob < 1 else 1


def compute_hamming_tolerance(
    threshold: float, prefilter_miss_rate: float = PREFILTER_MISS_RATE
) -> int:
    """Return the Hamming distance that a pair at the threshold exceeds with probability at most ``prefilter_miss_rate``."""
    flip_prob = math.acos(threshold) / math.pi
    pmf = (
        math.comb(SIGNATURE_BITS, bits)
        * flip_prob**bits
        * (1 - flip_prob) ** (SIGNATURE_BITS - bits)
        for bits in range(SIGNATURE_BITS)
    )
    return sum(
        cumulative_prob < 1 - prefilter_miss_rate for cumulative_prob in accumulate(pmf)
    )


def _compute_sort_keys(
    passes: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dimensions = batch["dimension"].to_numpy()
        for dimension in np.unique(dimensions):
            rows = batch.filter(dimensions == dimension)
            vectors = scaled_matrix(rows["vector"])
            metadata = rows.select(["node", "label", "dimension"])
            for pass_id in range(passes):
                hyperplanes = np.random.default_rng([seed, pass_id]).standard_normal(
                    (dimension, SIGNATURE_BITS)
                )
                keys = pa.array(
                    (vectors @ hyperplanes > 0) @ (1 << np.arange(SIGNATURE_BITS))
                )
                yield metadata.append_column(
                    "pass", pa.repeat(pass_id, len(rows))
                ).append_column("key", keys)


def _prefilter_keys(
    reach: int, tolerance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Drop sorted keys with no neighbor within Hamming distance ``tolerance`` in the ``reach`` rows on either side.

    A key is only dropped if all those rows are in its batch and its run ends within them, so no match is lost
    at a boundary.
    """
    for batch in batches:
        sort_groups, positions, runs, keys = (
            batch[name].to_numpy() for name in ("ordering", "position", "run", "key")
        )
        segment_ids = np.cumsum(
            run_starts(sort_groups, positions - np.arange(len(batch)))
        )
        keep_mask = np.ones(len(batch), bool)
        interior = np.arange(reach, len(batch) - reach)
        before, after = interior - reach, interior + reach
        in_long_run = (runs[before] == runs[interior]) | (runs[after] == runs[interior])
        keep_mask[interior] = in_long_run | (segment_ids[before] != segment_ids[after])
        for offset in range(1, min(reach + 1, len(batch))):
            similar = np.bitwise_count(keys[offset:] ^ keys[:-offset]) <= tolerance
            keep_mask[offset:] |= similar
            keep_mask[:-offset] |= similar
        yield batch.filter(keep_mask)


def _find_candidates(
    distinct_vectors: DataFrame,
    passes: int,
    prefix_bits: int,
    window: int,
    tolerance: int,
    seed: int,
) -> DataFrame:
    """Return each node's ``position`` and ``run`` for every pass in which the prefilter keeps it."""
    schema = f"{distinct_vectors.select('node', 'label', 'dimension').schema.toDDL()}, pass long, key long"
    keys = distinct_vectors.mapInArrow(
        partial(_compute_sort_keys, passes, seed), schema
    )
    ranked = add_row_numbers(
        keys, ["key", "node"], "position", SORT_GROUP_KEYS
    ).sortWithinPartitions(*SORT_GROUP_KEYS, "position")
    prefix = shiftright("key", SIGNATURE_BITS - prefix_bits)
    ranked = ranked.withColumns({"ordering": xxhash64(*SORT_GROUP_KEYS), "run": prefix})
    candidates = ranked.mapInArrow(
        partial(_prefilter_keys, 2 * window, tolerance), ranked.schema
    )
    return stage_with_shuffle_cleanup(candidates.drop("ordering", "key"), "contenders")


def _build_windows(
    distinct_vectors: DataFrame, candidates: DataFrame, window: int
) -> DataFrame:
    """Return each candidate's vector with ``places``: its position, window start and run end in each pass."""
    runs = candidates.groupBy(*SORT_GROUP_KEYS, "run").agg(
        F.min("position").alias("start"), F.max("position").alias("last")
    )
    window_start = greatest(lit(1), least("start", col("position") - window)).alias(
        "first"
    )
    bounds = (
        SaltedTable(candidates, [*SORT_GROUP_KEYS, "run"]).join(runs).groupBy("node")
    )
    bounds = bounds.agg(
        sort_array(
            collect_list(struct("pass", "position", window_start, "last"))
        ).alias("places")
    )
    return stage_with_shuffle_cleanup(distinct_vectors.join(bounds, "node"), "windows")


def _assign_tile_pairs(
    windows: DataFrame, passes: tuple[int, ...], tile_size: int
) -> DataFrame:
    """Replicate each vector to its comparison groups, keyed by ``tile`` and the pair index ``sitting``.

    A vector is a query (``guest``) for every tile its window covers and a reference (``host``) for its own tile.
    Pair index 0 compares a tile with itself and the next tile; each later tile gets its own index.
    """

    def get_tile_index(position_column: str) -> Column:
        return expr(f"({position_column} - 1) div {tile_size}")

    def build_assignment(
        tile: Column, pair_index: Column, is_reference: Column, is_query: Column
    ) -> Column:
        return struct(
            tile.alias("tile"),
            pair_index.alias("sitting"),
            is_reference.alias("host"),
            is_query.alias("guest"),
        )

    own_tile = get_tile_index("position")
    pair_indices = sequence(
        lit(0), greatest(lit(0), get_tile_index("last") - own_tile - 1)
    )
    preceding_tiles = array_remove(
        sequence(get_tile_index("first"), own_tile), own_tile
    )
    assignments = concat(
        transform(
            pair_indices,
            lambda pair_index: build_assignment(
                own_tile, pair_index, lit(True), pair_index == 0
            ),
        ),
        transform(
            preceding_tiles,
            lambda tile: build_assignment(
                tile, own_tile - tile - 1, lit(False), lit(True)
            ),
        ),
    )
    history = F.slice(
        "places", 1, array_position("places.pass", col("pass")).cast("int")
    )
    history_columns = (
        history["pass"].alias("passes"),
        history["position"].alias("positions"),
        history["first"].alias("firsts"),
    )
    rows = windows.select("*", inline("places")).filter(col("pass").isin(*passes))
    return rows.select(
        *SORT_GROUP_KEYS,
        "node",
        "copies",
        "vector",
        *history_columns,
        inline(assignments),
    )


def _get_window_bounds(tile_pair: pa.Table) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return the positions and window starts for each pass. Skipped vectors get position 0, outside every window."""
    passes, position_lists, start_lists = (
        tile_pair[name].combine_chunks() for name in ("passes", "positions", "firsts")
    )
    indices = passes.flatten().to_numpy(), np.repeat(
        np.arange(len(tile_pair)), passes.value_lengths()
    )
    positions = np.zeros((indices[0].max() + 1, len(tile_pair)), np.int64)
    window_starts = np.ones_like(positions)
    positions[indices], window_starts[indices] = (
        position_lists.flatten().to_numpy(),
        start_lists.flatten().to_numpy(),
    )
    return list(zip(positions, window_starts, strict=True))


def _compare_tile_pair(tile_pair: pa.Table, threshold: float) -> pa.Table:
    """Find the new edges in a tile pair and return each matched node's edge count and smallest connected node."""
    tile_pair = tile_pair.sort_by("node")
    nodes = tile_pair["node"].to_numpy()
    copies = tile_pair["copies"].to_numpy()
    reference_indices = np.flatnonzero(tile_pair["host"])
    query_indices = np.flatnonzero(tile_pair["guest"])
    unit_vectors = normalize_rows(scaled_matrix(tile_pair["vector"]))
    *previous_bounds, (positions, window_starts) = _get_window_bounds(tile_pair)
    a, b = np.nonzero(
        unit_vectors[reference_indices] @ unit_vectors[query_indices].T >= threshold
    )
    a, b = reference_indices[a], query_indices[b]
    is_new = (window_starts[b] <= positions[a]) & (positions[a] < positions[b])
    a, b = a[is_new], b[is_new]
    # Count a pair only in the first pass that compares it, so pairs need not be stored for deduplication.
    for positions, window_starts in previous_bounds:
        is_new = (positions[a] < window_starts[b]) | (positions[b] < window_starts[a])
        a, b = a[is_new], b[is_new]
    degrees = (
        np.bincount(a, copies[b], len(nodes)) + np.bincount(b, copies[a], len(nodes))
    ).astype(np.int64)
    roots = np.arange(len(nodes))
    union_edges(roots, a, b)
    return pa.table({"node": nodes, "parent": nodes[roots], "links": degrees}).filter(
        degrees > 0
    )


def _find_similarity_edges(
    distinct_vectors: DataFrame,
    threshold: float,
    window: int,
    miss_rate: float,
    seed: int,
    tile_size: int,
) -> DataFrame:
    """Union the ``_compare_tile_pair`` results of all passes. The prefix is sized so runs are about one window long."""
    max_group_size = (
        distinct_vectors.groupBy("label", "dimension")
        .count()
        .agg(F.max("count"))
        .first()[0]
        or 1
    )
    prefix_bits = min(
        SIGNATURE_BITS, max(1, math.ceil(math.log2(max_group_size / window)))
    )
    passes = compute_num_passes(threshold, prefix_bits, miss_rate, PREFILTER_MISS_RATE)
    candidates = _find_candidates(
        distinct_vectors,
        passes,
        prefix_bits,
        window,
        compute_hamming_tolerance(threshold),
        seed,
    )
    windows = _build_windows(distinct_vectors, candidates, window)

    def compare(tile_pair: pa.Table) -> pa.Table:
        return _compare_tile_pair(tile_pair, threshold)

    edge_dfs = []
    keys = [*SORT_GROUP_KEYS, "tile", "sitting"]
    for pass_batch in batched(range(passes), PASSES_PER_BATCH):
        tile_pairs = repartition_by_keys(
            _assign_tile_pairs(windows, pass_batch, tile_size), keys
        ).groupBy(*keys)
        edge_dfs.append(
            stage_with_shuffle_cleanup(
                tile_pairs.applyInArrow(compare, "node long, parent long, links long"),
                "links",
            )
        )
    return reduce(DataFrame.union, edge_dfs)


def cluster_embeddings(
    embeddings: DataFrame,
    threshold: float = 0.98,
    window: int = 64,
    miss_rate: float = 1e-5,
    seed: int = 0,
    tile_size: int = TILE_SIZE,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = None,
) -> DataFrame:
    """Cluster near-duplicate embeddings and return one row per id with ``n_links`` and ``component_id``.

    ``n_links`` counts the other vectors with cosine similarity of at least ``threshold``, and ``component_id`` is
    the smallest id in the connected component. Only vectors of the same dimension are compared, and with
    ``label_column`` only those with the same non-null label. ``prepare_vectors`` handles duplicate and null ids,
    and vectors it marks as invalid match nothing. Identical vectors are deduplicated before the search. Other
    columns are ignored, and empty input gives an empty result.
    """
    if not 0 < threshold <= 1 or not 0 < miss_rate < 1 or not 0 < window <= tile_size:
        raise ValueError(
            "threshold and miss_rate must lie between 0 and 1, and window between 1 and tile_size"
        )
    vectors = staged(
        prepare_vectors(embeddings, id_column, vector_column, label_column), "vectors"
    )
    valid_vectors = vectors.dropna(subset=["label", "vector"])
    dedup_keys = ["label", "dimension", "vector"]
    distinct_vectors = valid_vectors.groupBy(*dedup_keys).agg(
        F.min("id").alias("node"), count("*").alias("copies")
    )
    distinct_vectors = stage_with_shuffle_cleanup(distinct_vectors, "distinct-vectors")
    edges = _find_similarity_edges(
        distinct_vectors, threshold, window, miss_rate, seed, tile_size
    )
    degrees = edges.groupBy("node").agg(F.sum("links").alias("links"))
    matched_nodes = staged(
        degrees.join(
            connected_components(edges.select("node", "parent")), "node", "left"
        ),
        "linked-nodes",
    )

    duplicate_groups = (
        distinct_vectors.filter("copies > 1")
        .join(matched_nodes, "node", "left")
        .fillna({"links": 0})
    )
    group_summary = struct(
        (col("links") + col("copies") - 1).alias("links"),
        least("component_id", "node").alias("id"),
    )
    exact_duplicates = (
        SaltedTable(valid_vectors, dedup_keys)
        .join(duplicate_groups)
        .select("id", group_summary.alias("twins"))
    )
    members = (
        vectors.select("id")
        .join(exact_duplicates, "id", "left")
        .join(matched_nodes.withColumnRenamed("node", "id"), "id", "left")
    )
    return members.select(
        col("id").alias(id_column),
        coalesce("twins.links", "links", lit(0)).alias("n_links"),
        coalesce("twins.id", "component_id", "id").alias("component_id"),
    )
