import os

import numpy as np
import pytest

from shelfcast.llm import queries
from shelfcast.llm.neighbours import build_index, search
from tests.llm.corpora import INVALID_VECTORS, with_conflicting_columns
from tests.support import assert_rows_equal, run_sql, table


def make_embeddings_df(spark, rows):
    return table(spark, "vec_id bigint, embedding array<double>", rows).repartition(3)


def compute_recall(results, vectors, query_ids):
    """Return recall@5 against exact search, asserting that ranks and scores are correct regardless of recall."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    hits = 0
    assert len(results) == 5 * len(query_ids)
    for query_id in query_ids:
        similarities = unit_vectors @ unit_vectors[query_id]
        similarities[query_id] = -2
        _, ranks, ids, scores = zip(
            *sorted(row for row in results if row.query_id == query_id)
        )
        assert (ranks, len(set(ids))) == ((1, 2, 3, 4, 5), 5)
        assert sorted(scores, reverse=True) == pytest.approx(
            similarities[list(ids)], abs=1e-12
        )
        hits += len(set(ids) & set(np.argsort(similarities)[-5:]))
    return hits / len(results)


def test_query_meets_recall_target(spark, sample_tables):
    data_dir = os.path.join(sample_tables, "sf0.1")
    vectors = np.array(
        [
            vector
            for (vector,) in run_sql(
                "SELECT embedding FROM embeddings ORDER BY vec_id", data_dir
            )[1]
        ]
    )
    assert (
        compute_recall(
            queries.nearest_embeddings(spark, data_dir).collect(),
            vectors,
            range(0, len(vectors), 50),
        )
        >= 0.95
    )


def test_recall_with_multiple_shards_and_query_blocks(spark):
    rng = np.random.default_rng(0)
    vectors = rng.standard_normal((6000, 16)) * rng.uniform(0.01, 100, (6000, 1))
    df = make_embeddings_df(spark, enumerate(vectors.tolist()))
    index = build_index(df, trees=8, leaf_size=16, shard_values=30_000)
    assert index.count() == 4
    results = search(index, df.filter("vec_id % 100 = 0"), block_values=400).collect()
    assert compute_recall(results, vectors, range(0, 6000, 100)) >= 0.95


def test_breaks_ties_by_smallest_id_among_many_duplicates(spark):
    random_vectors = np.random.default_rng(1).standard_normal((1000, 4)).tolist()
    df = make_embeddings_df(
        spark, enumerate(random_vectors + [[1.0, 2.0, 3.0, 4.0]] * 1000)
    )
    index = build_index(df, trees=2, leaf_size=4, shard_values=3000)
    result_df = search(index, df.filter("vec_id IN (1002, 1900)"), k=3)
    expected = {1002: [1000, 1001, 1003], 1900: [1000, 1001, 1002]}
    assert_rows_equal(
        result_df.drop("score"),
        [(key, *entry) for key, ids in expected.items() for entry in enumerate(ids, 1)],
    )


def test_handles_edge_case_rows_and_fewer_than_k_candidates(spark):
    valid_rows = [
        (1, [1e300, 0.0]),
        (2, [3e-300, 4e-300]),
        (2, [3e-300, 4e-300]),
        (3, [-1.0, 0.0]),
        (4, [1.0, 1.0, 1.0]),
    ]
    df = with_conflicting_columns(
        make_embeddings_df(
            spark, [*valid_rows, (None, [1.0, 0.0]), *enumerate(INVALID_VECTORS, 10)]
        )
    )
    expected = [
        (1, 1, 2, 0.6),
        (1, 2, 3, -1.0),
        (2, 1, 1, 0.6),
        (2, 2, 3, -0.6),
        (3, 1, 2, -0.6),
        (3, 2, 1, -1.0),
    ]
    assert_rows_equal(search(build_index(df), df), expected)


def test_handles_empty_and_single_row_input(spark):
    single_row_df = make_embeddings_df(spark, [(1, [2.0])])
    empty_df = make_embeddings_df(spark, [])
    assert (
        search(build_index(empty_df), single_row_df).collect()
        == search(build_index(single_row_df), empty_df).collect()
        == []
    )
    assert_rows_equal(
        search(build_index(single_row_df), single_row_df, exclude_self=False),
        [(1, 1, 1, 1.0)],
    )
