"""Tests that salting spreads hot keys across tasks without changing results. All phone numbers are fictional."""

import pytest
from pyspark.sql.functions import col, spark_partition_id

from shelfcast.llm import mixing, queries, salting
from shelfcast.llm.components import connected_components
from shelfcast.llm.embedding_dedup import cluster_embeddings
from shelfcast.llm.pii import redact_personal_data
from shelfcast.llm.salting import SaltedTable
from shelfcast.llm.simhash import drop_near_duplicates
from shelfcast.llm.substrings import remove_repeated_passages
from tests.llm.corpora import make_documents_df, generate_text
from tests.llm.test_substrings import brute_force_substring_dedup
from tests.support import assert_rows_equal, settings, table

SHUFFLE_JOIN_CONF = {
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
}


@pytest.fixture(autouse=True)
def small_groups_are_hot(monkeypatch):
    monkeypatch.setattr(salting, "ROWS_PER_SALT", 5)


@pytest.mark.parametrize("how", ["inner", "left"])
def test_salted_join_matches_unsalted_join(spark, monkeypatch, how):
    monkeypatch.setattr(salting, "MAX_HOT_KEYS", 3)
    keys = [1] * 40 + [None] * 30 + [2] * 20 + [3] * 10 + [4, 5]
    skewed_df = table(
        spark, "key bigint, number int", [(key, i % 7) for i, key in enumerate(keys)]
    )
    lookup_df = table(
        spark,
        "key int, name string",
        [(1, "a"), (1, "b"), (None, "c"), (3, "d"), (4, "e"), (6, "f")],
    )
    assert_rows_equal(
        SaltedTable(skewed_df, ["key"]).join(lookup_df, how),
        skewed_df.join(lookup_df, "key", how).collect(),
    )


@pytest.mark.parametrize("columns", [["key", "id"], ["key"]])
def test_hot_key_is_spread_across_partitions_even_with_identical_rows(spark, columns):
    skewed_df = (
        spark.range(3000, numPartitions=40)
        .withColumn("key", col("id") % 3 * col("id"))
        .select(columns)
    )
    with settings(spark, SHUFFLE_JOIN_CONF):
        joined_df = SaltedTable(skewed_df, ["key"]).join(spark.range(6000).toDF("key"))
        partition_ids = [
            partition_id
            for key, partition_id in joined_df.select(
                "key", spark_partition_id()
            ).collect()
            if key == 0
        ]
    assert len(partition_ids) == 1000
    assert max(map(partition_ids.count, set(partition_ids))) < 350


def test_large_star_graph_forms_one_component(spark):
    edges_df = table(
        spark, "a bigint, b bigint", [(leaf, 100) for leaf in range(60)]
    ).repartition(3)
    assert_rows_equal(
        connected_components(edges_df), [(node, 0) for node in [*range(1, 60), 100]]
    )


def test_keeps_one_copy_of_heavily_duplicated_document(spark):
    rows = [
        *((doc_id, generate_text(0)) for doc_id in range(30)),
        *[(50, generate_text(1))] * 30,
        (60, generate_text(2)),
    ]
    assert_rows_equal(
        drop_near_duplicates(make_documents_df(spark, rows)),
        [(0, generate_text(0)), (50, generate_text(1)), (60, generate_text(2))],
    )


def test_removes_frequent_passage_from_all_later_documents(spark):
    deduped_df = remove_repeated_passages(
        make_documents_df(
            spark, [f"own{doc_id} {generate_text(0, 20)}" for doc_id in range(30)]
        )
    )
    assert_rows_equal(
        deduped_df.select("doc_id", "n_removed"),
        [(doc_id, 20 if doc_id else 0) for doc_id in range(30)],
    )


def test_substring_dedup_handles_many_ranges_from_one_source_document(spark):
    words = generate_text(0, 60).split()
    rows = [(i, " ".join([*words[:i], f"own{i}", *words[i + 1 :]])) for i in range(60)]
    assert_rows_equal(
        remove_repeated_passages(make_documents_df(spark, rows)).drop("removed"),
        brute_force_substring_dedup(rows, 13),
    )


def test_clustering_keeps_all_edges_between_identical_and_parallel_vectors(spark):
    vectors = (
        [[3.0, 0.0]]
        + [[1.0, 0.0]] * 20
        + [[4.0 + step, 0.0] for step in range(9)]
        + [[0.0, 1.0]] * 10
    )
    clusters_df = cluster_embeddings(
        table(spark, "vec_id bigint, embedding array<float>", list(enumerate(vectors)))
    )
    assert_rows_equal(
        clusters_df,
        [(vec_id, 29, 0) if vec_id < 30 else (vec_id, 9, 30) for vec_id in range(40)],
    )


def test_redacts_frequent_identifier_in_frequent_context_pattern(spark):
    texts = [f"call us on +1 202 555 01{i:02}" for i in range(20)] + [
        "call us on 555-0178"
    ] * 20
    assert_rows_equal(
        redact_personal_data(make_documents_df(spark, texts)).select("text"),
        [("call us on [PHONE]",)] * 40,
    )


def test_mix_is_unchanged_when_sources_exceed_broadcast_limit(spark, monkeypatch):
    rows = [
        (doc_id, generate_text(doc_id, doc_id % 9), [None, None, "a", "b"][doc_id % 4])
        for doc_id in range(80)
    ]
    docs_df = table(spark, "doc_id bigint, text string, source string", rows)
    expected = mixing.build_mix_report(*queries.build_standard_mix(docs_df)).collect()
    monkeypatch.setattr(mixing, "MAX_BROADCAST_SOURCES", 0)
    assert_rows_equal(
        mixing.build_mix_report(*queries.build_standard_mix(docs_df)), expected
    )
