"""Near-duplicate document detection using SimHash and a Gray-ordered hierarchical index.

Distinct fingerprints are sorted by Gray rank, so that neighbours share most of their leading bits. Each
index node stores the bits common to all fingerprints in its subtree: ``ones`` where all are set and
``zeros`` where all are clear. The search traverses node pairs top-down and prunes a pair and its subtrees
as soon as their common bits differ in too many positions (Tang et al., EDBT 2015).

The index is built for ``d + 1`` bit rotations, where ``d`` is the maximum Hamming distance. If two
fingerprints differ in at most ``d`` bits, then in some rotation the first ``i`` of their ``d + 1`` segments
contain fewer than ``i`` differences, for every ``i`` (the cycle lemma). This tight bound allows pruning near
the root without missing any matches.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import repeat
from operator import and_

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_and,
    bit_count,
    bitwise_not,
    coalesce,
    col,
    collect_list,
    expr,
    posexplode,
    shiftleft,
    shiftrightunsigned,
    sort_array,
    struct,
    when,
)

from shelfcast.execution import repartition_by_keys
from shelfcast.functions.values import named
from shelfcast.llm.components import connected_components, union_edges
from shelfcast.llm.salting import SaltedTable
from shelfcast.llm.texts import map_texts
from shelfcast.operators.ranking import add_row_numbers
from shelfcast.sources.scratch import staged

BITS = 64
PAGE_SIZE = 4096
# Children per node above the pages (traversed by Spark joins) and within a page (traversed inside a task).
UPPER_FANOUT = 16
PAGE_FANOUT = 4
PAIRS_PER_STEP = 1 << 14


def _fingerprint(text: bytes, shingle_words: int, seed: int) -> bytes:
    words = text.split()
    width = min(shingle_words, len(words))
    shingles = map(b" ".join, zip(*(words[offset:] for offset in range(width))))
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(seed)), "<u8")
    bit_counts = (
        np.unpackbits(hashes.view(np.uint8))
        .reshape(-1, BITS)
        .sum(axis=0, dtype=np.uint32)
    )
    return np.packbits(bit_counts > len(hashes) // 2).tobytes()


def simhash(text_column: str, shingle_words: int = 4, seed: int = 42) -> Column:
    """Compute the 64-bit SimHash of each text as a long.

    ASCII letters are lowercased, and a bit is set if it is set in over half of the XXH64 hashes of the word
    shingles, including duplicates. A text with fewer than ``shingle_words`` words is a single shingle. Null
    texts and texts without words hash to 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        lowered = (text.lower() for text in texts.cast(pa.large_binary()).to_pylist())
        return pa.array(
            np.frombuffer(
                b"".join(_fingerprint(text, shingle_words, seed) for text in lowered),
                "<i8",
            )
        )

    return map_texts(text_column, compute_fingerprints, "long")


def _prefix_distance_limits(max_distance: int) -> list[tuple[int, int]]:
    """Return bit masks for prefixes of increasing length, each with its maximum Hamming distance."""
    n_segments = max_distance + 1
    return [
        (-1 << (BITS - BITS * (limit + 1) // n_segments), limit)
        for limit in range(n_segments)
    ]


def _build_pages(distinct: DataFrame, max_distance: int, page_size: int) -> DataFrame:
    """Sort each rotation of the fingerprints by Gray rank, split it into pages and compute their common bits."""
    shifts = [
        BITS * segment // (max_distance + 1) for segment in range(max_distance + 1)
    ]
    rotations = [
        shiftleft("fingerprint", n).bitwiseOR(
            shiftrightunsigned("fingerprint", BITS - n)
        )
        for n in shifts
    ]
    codes = distinct.select(
        "id", posexplode(array(*rotations)).alias("rotation", "code")
    )
    codes = codes.withColumn("gray_rank", col("code"))
    for shift in (1, 2, 4, 8, 16, 32):
        codes = codes.withColumn(
            "gray_rank",
            col("gray_rank").bitwiseXOR(shiftrightunsigned("gray_rank", shift)),
        )
    ordered = add_row_numbers(codes, ["gray_rank"], "position", ["rotation"])
    return ordered.groupBy(
        "rotation", expr(f"(position - 1) div {page_size}").alias("node")
    ).agg(
        bit_and("code").alias("ones"),
        bit_and(bitwise_not("code")).alias("zeros"),
        sort_array(collect_list(struct("gray_rank", "code", "id"))).alias("entries"),
    )


def _find_candidate_node_pairs(
    nodes: DataFrame, n_nodes: int, max_distance: int
) -> DataFrame:
    """Find pairs ``a <= b`` among a level's ``n_nodes`` nodes that may have fingerprints within ``max_distance``."""
    children = nodes.withColumn("parent", expr(f"node div {UPPER_FANOUT}"))
    parents = children.groupBy("rotation", col("parent").alias("node")).agg(
        bit_and("ones").alias("ones"), bit_and("zeros").alias("zeros")
    )
    if n_nodes > UPPER_FANOUT:
        pairs = _find_candidate_node_pairs(
            parents, -(-n_nodes // UPPER_FANOUT), max_distance
        )
    else:
        pairs = parents.select(
            "rotation", col("node").alias("a"), col("node").alias("b")
        )
    for key, side in (("a", "left"), ("b", "right")):
        lookup = children.select(
            "rotation",
            col("parent").alias(key),
            struct("node", "ones", "zeros").alias(side),
        )
        pairs = pairs.join(lookup, ["rotation", key])
    diff_bits = expr("(left.ones & right.zeros) | (left.zeros & right.ones)")
    within_limits = [
        bit_count(diff_bits.bitwiseAND(mask)) <= limit
        for mask, limit in _prefix_distance_limits(max_distance)
    ]
    candidates = pairs.filter(
        reduce(and_, within_limits, col("left.node") <= col("right.node"))
    )
    return candidates.select(
        "rotation", col("left.node").alias("a"), col("right.node").alias("b")
    )


def _page_levels(codes: np.ndarray, height: int) -> list[np.ndarray]:
    """Compute the ``ones`` and ``zeros`` masks for each level of a page's tree, from leaves to root."""
    levels = [np.stack([codes, ~codes])]
    for _ in range(height):
        levels.append(
            np.bitwise_and.reduceat(
                levels[-1], np.arange(0, levels[-1].shape[1], PAGE_FANOUT), axis=1
            )
        )
    return levels


def _find_close_fingerprints(
    left: np.ndarray, right: np.ndarray, max_distance: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Continue the traversal within two pages, yielding the indices of matching fingerprints in batches."""
    height = 1
    while PAGE_FANOUT**height < max(len(left), len(right)):
        height += 1
    left_levels = _page_levels(left, height)
    right_levels = _page_levels(right, height)
    left_child, right_child = np.divmod(np.arange(PAGE_FANOUT**2), PAGE_FANOUT)
    stack = [(height - 1, np.zeros(1, int), np.zeros(1, int))]
    while stack:
        level, a, b = stack.pop()
        (left_ones, left_zeros), (right_ones, right_zeros) = (
            left_levels[level],
            right_levels[level],
        )
        a = np.add.outer(a * PAGE_FANOUT, left_child)
        b = np.add.outer(b * PAGE_FANOUT, right_child)
        in_bounds = (a < len(left_ones)) & (b < len(right_ones))
        a, b = a[in_bounds], b[in_bounds]
        diff_bits = left_ones[a] & right_zeros[b] | left_zeros[a] & right_ones[b]
        for mask, limit in _prefix_distance_limits(max_distance):
            within_limit = np.bitwise_count((diff_bits & mask).view(np.uint64)) <= limit
            a = a[within_limit]
            b = b[within_limit]
            diff_bits = diff_bits[within_limit]
        if level == 0:
            yield a, b
        else:
            for start in range(0, len(a), PAIRS_PER_STEP):
                stack.append(
                    (
                        level - 1,
                        a[start : start + PAIRS_PER_STEP],
                        b[start : start + PAIRS_PER_STEP],
                    )
                )


def _link_pages(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield at most one edge per fingerprint for each page pair, preserving the connectivity of all matches."""
    for batch in batches:
        for left, right in zip(batch["left"], batch["right"], strict=True):
            pages = left.values, right.values
            ids, id_indices = np.unique(
                np.concatenate([page.field("id") for page in pages]),
                return_inverse=True,
            )
            roots = np.arange(len(ids))
            for a, b in _find_close_fingerprints(
                *(page.field("code").to_numpy() for page in pages), max_distance
            ):
                union_edges(roots, id_indices[a], id_indices[len(left) + b])
            has_parent = ids != ids[roots]
            yield pa.record_batch(
                {"node": ids[has_parent], "parent": ids[roots[has_parent]]}
            )


def _find_similarity_edges(
    distinct: DataFrame, max_distance: int, page_size: int
) -> DataFrame:
    pages = staged(_build_pages(distinct, max_distance, page_size), "simhash-pages")
    pairs = _find_candidate_node_pairs(
        pages.drop("entries"), -(-distinct.count() // page_size), max_distance
    )
    for key, side in (("a", "left"), ("b", "right")):
        entries = pages.select(
            "rotation", col("node").alias(key), col("entries").alias(side)
        )
        pairs = pairs.join(entries, ["rotation", key])
    pairs = repartition_by_keys(pairs, ["rotation", "a", "b"])
    return pairs.mapInArrow(
        partial(_link_pages, max_distance), "node long, parent long"
    )


def hamming_components(
    fingerprints: DataFrame, max_distance: int = 4, page_size: int = PAGE_SIZE
) -> DataFrame:
    """Add ``component_id``, the smallest id in the connected component, to rows of ``id`` and ``fingerprint``.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Duplicate fingerprints are
    indexed once. Rows that share an id are also connected. A row with a null id is not connected to any other
    and gets a null component.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must be between 0 and {BITS - 1}")
    fingerprints = fingerprints.select("id", "fingerprint")
    rows_with_id = fingerprints.filter(col("id").isNotNull())
    distinct = staged(
        rows_with_id.groupBy("fingerprint").agg(F.min("id").alias("id")),
        "simhash-distinct",
    )
    members = SaltedTable(fingerprints, ["fingerprint"]).join(
        distinct.withColumnRenamed("id", "node"), "left"
    )
    members = staged(
        members.withColumn("node", when(col("id").isNotNull(), col("node"))),
        "simhash-members",
    )
    multi_node_ids = (
        members.groupBy("id")
        .agg(F.min("node").alias("parent"), F.max("node").alias("last"))
        .filter("parent < last")
    )
    same_id_edges = staged(
        SaltedTable(members, ["id"]).join(multi_node_ids).select("node", "parent"),
        "simhash-shared-ids",
    )
    components = connected_components(
        _find_similarity_edges(distinct, max_distance, page_size).unionByName(
            same_id_edges
        )
    )
    labelled = SaltedTable(members, ["node"]).join(components, "left")
    return labelled.select(
        "id", "fingerprint", coalesce("component_id", "node").alias("component_id")
    )


def cluster_by_simhash(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return the integer id, ``fingerprint`` and cluster ``component_id`` for each input row.

    Null and empty texts have fingerprint 0 and so form one cluster. Duplicate rows get the same result, and
    null ids get a null component. Other columns are ignored, and empty input produces an empty result.
    """
    fingerprints = docs.select(
        named(id_column).cast("long").alias("id"),
        simhash(text_column, shingle_words).alias("fingerprint"),
    )
    return hamming_components(
        staged(fingerprints, "simhash"), max_distance
    ).withColumnRenamed("id", id_column)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 4,
    max_distance: int = 4,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep the row with the smallest id in each ``cluster_by_simhash`` cluster, preserving all columns.

    Ties on id are broken by text in ascending order. All rows with a null id are kept.
    """
    doc_id = named(id_column)
    clusters = cluster_by_simhash(
        docs, shingle_words, max_distance, id_column, text_column
    )
    rows = docs.select(
        doc_id.cast("long").alias("component_id"),
        struct(*map(named, docs.columns)).alias("row"),
    )
    # Each task writes one row per id to the window's shuffle, which the join then reuses.
    row_number = F.row_number().over(
        Window.partitionBy("component_id").orderBy(col("row")[text_column])
    )
    deduplicated = rows.withColumn("copy", row_number).filter("copy = 1")
    representatives = deduplicated.join(
        clusters.select("component_id").distinct(), "component_id"
    )
    return representatives.select("row.*").union(docs.filter(doc_id.isNull()))
