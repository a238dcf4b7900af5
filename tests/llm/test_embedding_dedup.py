import math

import numpy as np
import pytest

from shelfcast.llm import queries, queries_sql
from shelfcast.llm.embedding_dedup import (
    SIGNATURE_BITS,
    PREFILTER_MISS_RATE,
    _find_candidates,
    cluster_embeddings,
    compute_hamming_tolerance,
    compute_num_passes,
)
from tests.llm.corpora import (
    INVALID_VECTORS,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_rows_equal, settings, table

SCHEMA = "vec_id bigint, embedding array<float>, label int"


def generate_test_vectors():
    """Generate singletons, pairs near the threshold, exact duplicates, a long chain and one large cluster."""
    rng = np.random.default_rng(0)
    base = rng.standard_normal((300, 16))
    angles = np.arange(12)[:, None] * 0.19
    chain = np.cos(angles) * np.eye(16)[0] + np.sin(angles) * np.eye(16)[1]
    pairs = base[:150] + rng.normal(0, 0.2, (150, 16))
    cluster = base[0] + rng.normal(0, 0.11, (250, 16))
    return rng.permutation(
        np.vstack([base, pairs, base[:20], base[:5], chain, cluster]).astype(np.float32)
    )


def test_query_matches_reference_sql(spark, folder):
    vectors = [*generate_test_vectors().tolist(), *INVALID_VECTORS * 2]
    rows = [
        (vec_id, vector, [0, 0, 1, None][vec_id % 4])
        for vec_id, vector in enumerate(vectors)
    ]
    table(spark, SCHEMA, rows).write.parquet(f"{folder}/embeddings.parquet")
    assert_matches_sql(
        queries.embedding_duplicates(spark, folder),
        queries_sql.EMBEDDING_DUPLICATES,
        folder,
    )


def test_clusters_larger_than_window_and_tile_keep_all_edges(spark):
    vectors = generate_test_vectors().astype(float)
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.98
    assert adjacency.sum(axis=1).max() > 100
    components = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    df = table(
        spark,
        SCHEMA,
        [(vec_id, vector, None) for vec_id, vector in enumerate(vectors.tolist())],
    )
    expected = [
        (vec_id, int(degree) - 1, components[vec_id])
        for vec_id, degree in enumerate(adjacency.sum(axis=1))
    ]
    assert_rows_equal(cluster_embeddings(df, window=4, tile_size=24), expected)


def test_prefilter_prunes_singletons_and_keeps_pairs_across_batch_boundaries(spark):
    base = np.random.default_rng(1).standard_normal((2000, 64))
    rows = [
        (vec_id, 0, 64, vector)
        for vec_id, vector in enumerate(np.vstack([2 * base[:100], base]).tolist())
    ]
    distinct_df = table(
        spark, "node bigint, label int, dimension int, vector array<double>", rows
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "100"}):
        nodes = [
            row.node
            for row in _find_candidates(
                distinct_df, 3, 12, 2, compute_hamming_tolerance(0.98), 0
            ).collect()
        ]
    assert sum(node < 200 for node in nodes) == 3 * 200
    assert sum(node >= 200 for node in nodes) < 0.15 * 3 * 1900


@pytest.mark.parametrize("threshold", [0.5, 0.9, 0.98, 1.0])
def test_num_passes_compensates_for_prefilter_misses(threshold):
    bit_flips = (
        np.random.default_rng(2).random((200_000, SIGNATURE_BITS))
        < math.acos(threshold) / math.pi
    )
    is_candidate = ~bit_flips[:, :4].any(axis=1) & (
        bit_flips.sum(axis=1) <= compute_hamming_tolerance(threshold)
    )
    assert (1 - is_candidate.mean()) ** compute_num_passes(
        threshold, 4, 1e-5, PREFILTER_MISS_RATE
    ) <= 1e-5


def test_handles_edge_case_rows(spark):
    rows = [
        (1, [1.0, 0.0], 7),
        (1, [1.0, 0.0], 7),
        (2, [5.0, -0.0], 7),
        (3, [1.0, 0.0, 0.0], 7),
        (None, [1.0, 0.0], 7),
    ]
    rows += [
        (4, [1.0, 0.0], 8),
        (5, [1.0, 0.0], None),
        (6, [1.0, 0.0], None),
        (7, None, 7),
        (7, [1.0, 0.0], 7),
    ]
    clusters_df = cluster_embeddings(
        with_conflicting_columns(table(spark, SCHEMA, rows)), label_column="label"
    )
    assert_rows_equal(
        clusters_df,
        [(1, 2, 1), (2, 2, 1), (3, 0, 3), (4, 0, 4), (5, 0, 5), (6, 0, 6), (7, 2, 1)],
    )


def test_handles_empty_input(spark):
    assert cluster_embeddings(table(spark, SCHEMA, [])).collect() == []


@pytest.mark.parametrize("bits", [1, 8, 25])
def test_num_passes_is_minimal_for_target_miss_rate(bits):
    miss_rate = 1 - (1 - math.acos(0.98) / math.pi) ** bits
    num_passes = compute_num_passes(0.98, bits, 1e-5)
    assert miss_rate**num_passes <= 1e-5 < miss_rate ** (num_passes - 1)
