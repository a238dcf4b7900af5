"""Approximate nearest neighbour search by cosine similarity with random-projection forests (Dasgupta and Freund, 2008).

Vectors are hash-partitioned by id into shards of bounded size, with one forest per shard. A query visits the leaves
of all trees through a shared priority queue, nearest first, and candidates are reranked by exact similarity. The
search budget is calibrated per shard as the number of leaves that probe vectors needed to reach the target recall.
"""

import io
import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from heapq import heappop, heappush
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    collect_list,
    desc,
    lit,
    pmod,
    row_number,
    struct,
    xxhash64,
)

from shelfcast.execution import ensure_min_partitions, repartition_by_keys
from shelfcast.llm.vectors import scaled_matrix, normalize_rows, prepare_vectors
from shelfcast.sources.scratch import create_scratch_folder, staged
from shelfcast.sources.tables import write_table

# Vector components per shard and per query block. These limit task memory and broadcast size.
SHARD_VALUES = 1 << 20
BLOCK_VALUES = 1 << 21
PROBES = 100
SEARCH_RESULT_SCHEMA = "query_id long, id long, score double"


@dataclass
class _Forest:
    """Balanced trees over a shard's distinct vectors. Node ``n`` has children ``2n`` and ``2n + 1``."""

    vectors: np.ndarray
    norms: np.ndarray
    # The ids that share vector ``v`` are ``ids[id_borders[v] : id_borders[v + 1]]``, in ascending order.
    ids: np.ndarray
    id_borders: np.ndarray
    # Indexed by tree and node: the normal of the splitting plane followed by its negated offset.
    planes: np.ndarray
    # Indexed by tree and leaf: the indices of the leaf's vectors.
    leaves: np.ndarray
    budget: int = 0

    def leaves_by_distance(self, query: np.ndarray) -> Iterator[np.ndarray]:
        """Yield all leaves, ordered by summed squared distance to the planes separating them from the query."""
        num_trees, first_leaf = self.leaves.shape[:2]
        point = np.append(query / np.linalg.norm(query), 1).astype(np.float32)
        queue = [(0.0, tree, 1) for tree in range(num_trees)]
        while queue:
            distance, tree, node = heappop(queue)
            while node < first_leaf:
                margin = float(self.planes[tree, node].dot(point))
                node = 2 * node + (margin > 0)
                heappush(queue, (distance + margin * margin, tree, node ^ 1))
            yield self.leaves[tree, node - first_leaf]

    def cosines(self, query: np.ndarray, rows: np.ndarray | slice) -> np.ndarray:
        return np.einsum("ij,j->i", self.vectors[rows], query) / (
            self.norms[rows] * np.linalg.norm(query)
        )

    def leaves_needed(self, probe: int, k: int) -> Iterator[int]:
        """Yield the number of leaves visited to find each of an indexed vector's ``k`` nearest neighbours."""
        is_missing = np.zeros(len(self.vectors), bool)
        is_missing[
            np.argsort(self.cosines(self.vectors[probe], slice(None)))[-k - 1 :]
        ] = True
        is_missing[probe] = False
        remaining = is_missing.sum()
        for num_visited, leaf in enumerate(
            self.leaves_by_distance(self.vectors[probe]), 1
        ):
            num_found = len(set(leaf[is_missing[leaf]]))
            yield from [num_visited] * num_found
            is_missing[leaf], remaining = False, remaining - num_found
            if not remaining:
                return

    def nearest(
        self, query: np.ndarray, k: int, excluded_id: int | None
    ) -> list[tuple[int, float]]:
        """Return the top ``k`` (id, cosine similarity) pairs from the visited leaves."""
        is_candidate = np.zeros(len(self.vectors), bool)
        leaves = self.leaves_by_distance(query)
        while is_candidate.sum() <= k and (
            visited := list(islice(leaves, int(self.budget)))
        ):
            is_candidate[np.concatenate(visited)] = True
        rows = np.flatnonzero(is_candidate)
        scores = self.cosines(query, rows)
        top_mask = scores >= (
            np.partition(scores, -k - 1)[-k - 1] if len(rows) > k else -np.inf
        )
        neighbours = [
            (vector_id, score)
            for row, score in zip(
                rows[top_mask], scores[top_mask].tolist(), strict=True
            )
            for vector_id in self.ids[self.id_borders[row] : self.id_borders[row + 1]][
                : k + 1
            ].tolist()
            if vector_id != excluded_id
        ]
        return sorted(neighbours, key=lambda pair: (-pair[1], pair[0]))[:k]


def _build_tree(
    unit_vectors: np.ndarray, depth: int, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Build a tree by median splits, one level at a time. Pad with repeated vectors to keep node sizes equal."""
    members = np.resize(
        rng.permutation(len(unit_vectors)),
        (1, math.ceil(len(unit_vectors) / 2**depth) << depth),
    )
    planes = np.zeros((2**depth, unit_vectors.shape[1] + 1), np.float32)
    for level in range(depth):
        points = unit_vectors[members]
        # A random linear combination of a node's centred points favours high-variance directions.
        coefficients = rng.standard_normal(members.shape, np.float32)
        normals = np.einsum(
            "np,npd->nd",
            coefficients - coefficients.mean(axis=1, keepdims=True),
            points,
        )
        normals /= np.maximum(np.linalg.norm(normals, axis=1, keepdims=True), 1e-12)
        projections = np.einsum("npd,nd->np", points, normals)
        planes[2**level : 2 ** (level + 1)] = np.column_stack(
            [normals, -np.median(projections, axis=1)]
        )
        split_order = np.argpartition(projections, members.shape[1] // 2, axis=1)
        members = np.take_along_axis(members, split_order, axis=1).reshape(
            2 ** (level + 1), -1
        )
    return planes, members.astype(np.int32)


def _build_forest(
    shard: pa.Table, trees: int, leaf_size: int, k: int, recall: float, seed: int
) -> _Forest:
    ids = shard["id"].to_numpy()
    vectors, inverse, counts = np.unique(
        scaled_matrix(shard["vector"]), axis=0, return_inverse=True, return_counts=True
    )
    rng = np.random.default_rng(seed)
    unit_vectors = normalize_rows(vectors).astype(np.float32)
    depth = max(0, math.ceil(math.log2(len(vectors) / leaf_size)))
    planes, leaves = map(
        np.stack,
        zip(
            *(_build_tree(unit_vectors, depth, rng) for _ in range(trees)), strict=True
        ),
    )
    norms = np.linalg.norm(vectors, axis=1)
    id_offsets = np.append(0, np.cumsum(counts))
    forest = _Forest(
        vectors, norms, ids[np.lexsort((ids, inverse))], id_offsets, planes, leaves
    )
    leaf_counts = [
        n
        for probe in rng.permutation(len(vectors))[:PROBES]
        for n in forest.leaves_needed(probe, k)
    ]
    forest.budget = max(trees, math.ceil(np.quantile(leaf_counts or [0], recall)))
    return forest


def _partition_vectors(
    df: DataFrame, values_per_part: int, id_column: str, vector_column: str
) -> tuple[DataFrame, int]:
    """Hash valid vectors into ``part`` buckets of about the given size. Return the vectors and the bucket count."""
    vectors = staged(
        prepare_vectors(df, id_column, vector_column)
        .filter("vector IS NOT NULL")
        .drop("label"),
        "vectors",
    )
    num_parts = math.ceil(
        (vectors.agg(F.sum("dimension")).first()[0] or 1) / values_per_part
    )
    return vectors.withColumn("part", pmod(xxhash64("id"), lit(num_parts))), num_parts


def build_index(
    embeddings: DataFrame,
    trees: int = 32,
    leaf_size: int = 64,
    k: int = 5,
    recall: float = 0.98,
    seed: int = 0,
    shard_values: int = SHARD_VALUES,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Build an index table with one ``forest`` per shard and ``dimension``, which can be persisted and reused.

    All valid vectors from ``prepare_vectors`` are indexed, and other columns are ignored. Each forest's search
    budget is calibrated on ``PROBES`` of its vectors to reach the target ``recall`` at ``k``.
    """

    def index_shard(shard: pa.Table) -> pa.Table:
        buffer = io.BytesIO()
        np.savez(
            buffer, **vars(_build_forest(shard, trees, leaf_size, k, recall, seed))
        )
        return pa.table(
            {"dimension": shard["dimension"][:1], "forest": [buffer.getvalue()]}
        )

    vectors, _ = _partition_vectors(embeddings, shard_values, id_column, vector_column)
    shards = repartition_by_keys(vectors, ["dimension", "part"]).groupBy(
        "dimension", "part"
    )
    return staged(
        shards.applyInArrow(index_shard, "dimension int, forest binary"), "forests"
    )


def _search_shards(
    k: int, exclude_self: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    result_type = pa.struct(
        {"query_id": pa.int64(), "id": pa.int64(), "score": pa.float64()}
    )
    for batch in batches:
        for forest_bytes, block in zip(batch["forest"], batch["queries"], strict=True):
            forest = _Forest(**np.load(io.BytesIO(forest_bytes.as_py())))
            queries = zip(
                block.values.field("id").to_pylist(),
                scaled_matrix(block.values.field("vector")),
            )
            results = [
                (query_id, *neighbour)
                for query_id, query in queries
                for neighbour in forest.nearest(
                    query, k, query_id if exclude_self else None
                )
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(results, result_type))


def search(
    index: DataFrame,
    queries: DataFrame,
    k: int = 5,
    exclude_self: bool = True,
    block_values: int = BLOCK_VALUES,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each query's approximate top ``k``: ``query_id``, 1-based ``rank``, neighbour id and cosine ``score``.

    Ties go to the smaller id, and ``exclude_self`` excludes the query's own id. Only vectors of the same dimension
    are compared. A query without an id or a valid vector returns no rows, as does an empty index. Queries are
    deduplicated and broadcast to the shards in blocks of bounded size, so the join does not shuffle the index.
    """
    spark = index.sparkSession
    folder = create_scratch_folder(spark, "neighbours")
    partitioned_queries, num_blocks = _partition_vectors(
        queries, block_values, id_column, vector_column
    )
    partitioned_queries = write_table(
        partitioned_queries.repartition("part"), f"{folder}/queries", split_by="part"
    )
    rank = (
        row_number()
        .over(Window.partitionBy("query_id").orderBy(desc("score"), "id"))
        .alias("rank")
    )
    for block_id in range(num_blocks):
        block = partitioned_queries.filter(col("part") == block_id).groupBy("dimension")
        block = block.agg(collect_list(struct("id", "vector")).alias("queries"))
        shard_queries = ensure_min_partitions(index).join(broadcast(block), "dimension")
        candidates = shard_queries.mapInArrow(
            partial(_search_shards, k, exclude_self), SEARCH_RESULT_SCHEMA
        )
        top_k = candidates.select(
            "query_id", rank, col("id").alias(id_column), "score"
        ).filter(col("rank") <= k)
        top_k.write.parquet(f"{folder}/found/{block_id}")
    return spark.read.parquet(f"{folder}/found", recursiveFileLookup=True)
