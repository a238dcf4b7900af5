import random
from collections import Counter
from itertools import accumulate, cycle

import pytest

from shelfcast.llm import mixing, queries
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.support import assert_rows_equal, run_sql, settings, table

SCHEMA = "doc_id bigint, text string, source string"


def generate_corpus(doc_counts_by_source):
    rng = random.Random(0)
    sources = Counter(doc_counts_by_source).elements()
    return [
        (doc_id, "word " * rng.randrange(20), source)
        for doc_id, source in enumerate(sources)
    ]


def reference_targets(sizes):
    """Allocate the word budget by weight, repeatedly redistributing any excess over a source's cap."""
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle((5, 2, 1))
        )
    )
    targets = dict.fromkeys(sizes, 0.0)
    remaining = sum(sizes.values())
    while remaining > 1e-9:
        active_weights = {
            source: weights[source]
            for source in sizes
            if targets[source] < 3 * sizes[source]
        }
        for source, weight in active_weights.items():
            targets[source] = min(
                3 * sizes[source],
                targets[source] + remaining * weight / sum(active_weights.values()),
            )
        remaining = sum(sizes.values()) - sum(targets.values())
    return targets


def assert_mix_matches_targets(report, rows):
    word_counts = {
        doc_id: len((text or "").encode().split()) for doc_id, text, _ in rows
    }
    sizes = Counter()
    for doc_id, _, source in rows:
        sizes[source] += word_counts[doc_id]
    assert sorted((row.doc_id, row.size) for row in report) == sorted(
        word_counts.items()
    )
    assert all(row.taken in (0, row.size, 2 * row.size, 3 * row.size) for row in report)
    assert (
        0
        <= sum(word_counts.values()) - sum(row.taken for row in report)
        < max(word_counts.values())
    )
    for source, target in reference_targets(sizes).items():
        source_rows = [row for row in report if row.source == source]
        assert all(
            (row.source_size, row.target) == pytest.approx((sizes[source], target))
            for row in source_rows
        )
        assert abs(sum(row.taken for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


def test_query_meets_source_targets(spark, medium_tables):
    rows = run_sql("SELECT doc_id, text, source FROM documents", medium_tables)[1]
    assert_mix_matches_targets(queries.source_mix(spark, medium_tables).collect(), rows)


def test_caps_cascade_and_mix_is_independent_of_partitioning(spark, folder):
    rows = generate_corpus(
        {"B": 4, "a": 600, "z": 25, "é": 120, "\uffff": 30, "😀": 300, None: 10, "": 80}
    )
    rows.append((-1, None, "mute"))
    table(spark, SCHEMA, rows).write.parquet(f"{folder}/documents.parquet")
    report = queries.source_mix(spark, folder).collect()
    assert_mix_matches_targets(report, rows)
    assert all(row.taken == 3 * row.size for row in report if row.source == "B")
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        assert_rows_equal(queries.source_mix(spark, folder), report)


def test_every_mix_prefix_has_target_proportions(spark):
    sizes = mixing.document_sizes(
        table(spark, SCHEMA, generate_corpus({"a": 300, "b": 300, "unwanted": 50}))
    )
    targets = mixing.compute_source_targets(
        sizes,
        table(spark, "source string, weight int", [("a", 3), ("b", 1)]),
        share=0.8,
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        mix = (
            mixing.build_fair_queue_mix(sizes, targets)
            .orderBy("words_so_far")
            .collect()
        )
    assert [row.words_so_far for row in mix] == list(
        accumulate(row.size for row in mix)
    )
    assert [row.finish_time for row in mix] == sorted(row.finish_time for row in mix)
    assert {row.source for row in mix} == {"a", "b"}
    for row, cumulative_a_words in zip(
        mix, accumulate(row.size * (row.source == "a") for row in mix)
    ):
        assert abs(cumulative_a_words - 0.75 * row.words_so_far) < 20
    assert {
        row.id for row in mixing.build_fair_queue_mix(sizes, targets, seed=1).collect()
    } != {row.id for row in mix}


def test_apply_mix_in_order_preserves_order_and_repeats(spark):
    docs = table(spark, SCHEMA, generate_corpus({"a": 20, "b": 150}))
    _, _, mix = queries.build_standard_mix(docs)
    expected_ids = [row.id for row in mix.orderBy("words_so_far").collect()]
    assert len(set(expected_ids)) < len(expected_ids)
    assert [
        row.doc_id for row in mixing.apply_mix(docs, mix, in_order=True).collect()
    ] == expected_ids


def test_edge_case_rows_appear_as_often_as_sampled(spark):
    rows = [
        (doc_id, text, "big") for doc_id in (None, 1) for text in EDGE_CASE_TEXTS
    ] + [(2, "a b", None)] * 2
    docs = with_conflicting_columns(table(spark, SCHEMA, rows))
    sizes, _, mix = queries.build_standard_mix(docs)
    mixed_df = mixing.apply_mix(docs, mix)
    assert mixed_df.dtypes == docs.dtypes
    assert (
        sizes.filter("id = 2").count(),
        mixed_df.filter("doc_id = 2").count(),
        mixed_df.count(),
    ) == (1, 3, mix.count())
    assert mixed_df.filter("text IS NULL OR text = ''").isEmpty()


@pytest.mark.parametrize("rows", [[], [(1, None, None)]])
def test_handles_empty_input_and_null_text(spark, folder, rows):
    table(spark, SCHEMA, rows).write.parquet(f"{folder}/documents.parquet")
    assert_rows_equal(
        queries.source_mix(spark, folder), [(1, 0, 0, 0.0, 0, None)] * len(rows)
    )
