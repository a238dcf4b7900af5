import random
import re
from itertools import combinations

import pytest
import xxhash
from pyspark.sql.functions import col

from shelfcast.llm import queries, simhash
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    generate_text,
    reference_connected_components,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, run_sql, table


def reference_fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 4])
        for start in range(max(len(words) - 3, bool(words)))
    ]
    hash_bits = [
        f"{xxhash.xxh64(shingle, seed=42).intdigest():064b}" for shingle in shingles
    ]
    return int(
        "".join("01"[2 * votes.count("1") > len(votes)] for votes in zip(*hash_bits))
        or "0",
        2,
    )


def reference_components(fingerprints, max_distance):
    edges = [
        (a, b)
        for (a, x), (b, y) in combinations(fingerprints.items(), 2)
        if (x ^ y).bit_count() <= max_distance
    ]
    return reference_connected_components(fingerprints, edges)


def to_signed_int64(value):
    return value - (value >> 63 << 64)


def test_simhash_query_matches_brute_force(spark, medium_tables):
    texts = run_sql("SELECT doc_id, text FROM documents", medium_tables)[1]
    fingerprints = {doc_id: reference_fingerprint(text) for doc_id, text in texts}
    components = reference_components(fingerprints, 4)
    assert len(set(components.values())) < len(set(fingerprints.values())) < len(texts)
    expected = [
        (doc_id, f"{fingerprint:016x}", components[doc_id])
        for doc_id, fingerprint in fingerprints.items()
    ]
    assert_rows_equal(queries.simhash_duplicates(spark, medium_tables), expected)


def test_fingerprints_match_reference_for_edge_case_texts(spark):
    texts = [*EDGE_CASE_TEXTS, "A b", "a B c d", "ÄÖ a b c d"]
    actual_df = make_documents_df(spark, texts).select(
        "doc_id", simhash.simhash("text")
    )
    assert_rows_equal(
        actual_df,
        [
            (doc_id, to_signed_int64(reference_fingerprint(text)))
            for doc_id, text in enumerate(texts)
        ],
    )


@pytest.mark.parametrize(
    ("distance", "page_size"), [(4, 4), (4, 300), (0, 50), (9, 50)]
)
def test_hamming_components_match_brute_force(spark, distance, page_size):
    rng = random.Random(distance)

    def flip_random_bits(value, n_bits, positions=range(64)):
        return value ^ sum(1 << bit for bit in rng.sample(positions, n_bits))

    values = [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(400))]
    values += [
        flip_random_bits(value, distance + extra)
        for value in values
        for extra in (0, 1)
    ]
    values += [
        flip_random_bits(values[5], 5, range(0, 64, 4)) for _ in range(300)
    ] + values[:20]
    fingerprints = dict(zip(rng.sample(range(-5000, 5000), len(values)), values))
    fingerprints_df = table(
        spark,
        "id bigint, fingerprint bigint",
        [(key, to_signed_int64(value)) for key, value in fingerprints.items()],
    )
    actual_df = simhash.hamming_components(fingerprints_df, distance, page_size).select(
        "id", "component_id"
    )
    assert dict(actual_df.collect()) == reference_components(fingerprints, distance)


def test_handles_duplicate_rows_duplicate_ids_and_null_ids(spark):
    a = generate_text(1)
    b = generate_text(2)
    c = generate_text(3)
    rows = [
        (5, a),
        (5, a),
        (6, a.upper()),
        (6, b),
        (7, b),
        (None, a),
        (None, c),
        (8, None),
        (9, " "),
        (10, c),
    ]
    docs_df = with_conflicting_columns(make_documents_df(spark, rows))
    clusters_df = simhash.cluster_by_simhash(docs_df).select("doc_id", "component_id")
    assert_rows_equal(
        clusters_df,
        [
            (5, 5),
            (5, 5),
            (6, 5),
            (6, 5),
            (7, 5),
            (None, None),
            (None, None),
            (8, 8),
            (9, 8),
            (10, 10),
        ],
    )
    deduped_df = simhash.drop_near_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert_rows_equal(
        deduped_df.select("doc_id", "text"),
        [(5, a), (None, a), (None, c), (8, None), (10, c)],
    )
    assert deduped_df.filter(col("component_id") != "own").isEmpty()


def test_handles_empty_input(spark):
    assert simhash.drop_near_duplicates(make_documents_df(spark, [])).collect() == []
