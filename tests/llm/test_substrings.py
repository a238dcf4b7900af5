import random
import re

import numpy as np
import pytest

from shelfcast.llm import queries, queries_sql, substrings
from shelfcast.llm.substrings import remove_repeated_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_matches_sql, assert_rows_equal, table


def brute_force_substring_dedup(rows, window):
    tokenised_docs = [
        (doc_id, re.findall(r"[^\x20\x09-\x0D]+", text or "")) for doc_id, text in rows
    ]
    first_doc_by_ngram = {}
    for doc_id, words in sorted(row for row in tokenised_docs if row[0] is not None):
        for start in range(len(words) - window + 1):
            first_doc_by_ngram.setdefault(tuple(words[start : start + window]), doc_id)
    results = []
    for doc_id, words in tokenised_docs:
        starts = [] if doc_id is None else range(len(words) - window + 1)
        removed_positions = {
            start + offset
            for start in starts
            if first_doc_by_ngram[tuple(words[start : start + window])] < doc_id
            for offset in range(window)
        }
        deduped_text = " ".join(
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        )
        results.append((doc_id, deduped_text, len(words), len(removed_positions)))
    return results


def test_repeated_passages_query_matches_reference_sql(spark, medium_tables):
    assert_matches_sql(
        queries.repeated_passages(spark, medium_tables),
        queries_sql.REPEATED_PASSAGES,
        medium_tables,
    )


def test_keeps_passage_in_first_document_and_ignores_matches_shorter_than_window(spark):
    shared_words = generate_text(0, 20).split()
    texts = [
        shared_words * 2,
        ["a", *shared_words[2:15], "b", "c", *shared_words],
        ["d", *shared_words[:12], "e"],
    ]
    deduped_rows = (
        remove_repeated_passages(
            make_documents_df(spark, ["\n ".join(words) for words in texts])
        )
        .orderBy("doc_id")
        .collect()
    )
    assert [row.text for row in deduped_rows] == [
        " ".join(texts[0]),
        "a b c",
        " ".join(texts[2]),
    ]
    assert [list(map(tuple, row.removed)) for row in deduped_rows] == [
        [],
        [(1, 14), (16, 36)],
        [],
    ]


@pytest.mark.parametrize(
    ("window", "vocabulary", "chunk_bytes"), [(1, 3000, 500), (5, 5, 1), (13, 2, 2000)]
)
def test_matches_brute_force_on_densely_branching_graphs(
    spark, monkeypatch, window, vocabulary, chunk_bytes
):
    monkeypatch.setattr(substrings, "EDGE_CHUNK_BYTES", chunk_bytes)
    rng = random.Random(window)
    rows = [
        (
            rng.randrange(-(2**63), 2**63),
            generate_text(seed, rng.randrange(80), vocabulary),
        )
        for seed in range(120)
    ]
    rows += [
        (doc_id, f"{generate_text(doc_id, 5)} {generate_text('common', 30)}")
        for doc_id in range(60)
    ]
    assert_rows_equal(
        remove_repeated_passages(make_documents_df(spark, rows), window).drop(
            "removed"
        ),
        brute_force_substring_dedup(rows, window),
    )


def test_handles_edge_case_rows(spark):
    a, b = generate_text(1), generate_text(2)
    rows = [
        *enumerate(EDGE_CASE_TEXTS * 2),
        (50, a),
        (50, a),
        (51, a),
        (51, a),
        (51, b),
        (52, b),
        (None, a),
        (None, None),
    ]
    deduped_df = remove_repeated_passages(
        with_conflicting_columns(make_documents_df(spark, rows))
    )
    assert_rows_equal(deduped_df.drop("removed"), brute_force_substring_dedup(rows, 13))


def test_hash_collisions_do_not_remove_text(spark, monkeypatch):
    # With a hash base of zero, all windows that end in the same word collide.
    monkeypatch.setattr(substrings, "HASH_BASE", np.uint64(0))
    deduped_df = remove_repeated_passages(
        make_documents_df(
            spark, [generate_text(seed, vocabulary=30) for seed in range(20)]
        )
    )
    assert [row.n_removed for row in deduped_df.collect()] == [0] * 20


def test_edge_blocks_are_independent_of_input_row_order(spark, monkeypatch):
    monkeypatch.setattr(substrings, "EDGE_CHUNK_BYTES", 1000)
    rows = [(i // 2, generate_text(i % 7, 30).encode()) for i in range(40)]
    original_blocks, reordered_blocks = (
        substrings._build_edge_blocks(
            table(spark, "doc_id bigint, text binary", input_rows).coalesce(1), 13, 4
        ).collect()
        for input_rows in (rows, random.Random(0).sample(rows, len(rows)))
    )
    assert original_blocks == reordered_blocks


def test_duplicate_rows_emit_each_edge_once(spark):
    docs_df = table(
        spark, "doc_id bigint, text binary", [(1, generate_text(0, 30).encode())] * 200
    ).coalesce(1)
    assert (
        sum(
            len(block.edge)
            for block in substrings._build_edge_blocks(docs_df, 13, 4).collect()
        )
        == 30 - 13 + 1
    )


def test_handles_empty_input(spark):
    assert remove_repeated_passages(make_documents_df(spark, [])).collect() == []
