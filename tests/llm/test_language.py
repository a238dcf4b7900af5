import re
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from shelfcast.llm import queries
from shelfcast.llm.language import identify_language, build_language_profiles
from shelfcast.sources.tables import load_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_column, table

SAMPLES = {
    "en": "The weather is fine, and the children think that they should go outside with their mother.",
    "de": "Das Wetter ist schön, und die Kinder möchten mit ihrer Mutter nach draußen gehen.",
    "ru": "Погода хорошая, и дети думают, что им стоит пойти на улицу вместе с мамой.",
}


def reference_profile(text, size):
    padded = [f" {word} " for word in re.findall(r"[^\W\d_]+", text.lower())]
    counts = Counter(
        word[i : i + n]
        for word in padded
        for n in (1, 2, 3)
        for i in range(len(word) - n + 1)
    )
    del counts[" "]
    return sorted(counts, key=lambda ngram: (-counts[ngram], len(ngram), ngram))[:size]


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [*SAMPLES.items(), (None, "unlabelled text"), ("en", None), ("xx", "123")]
    return build_language_profiles(
        with_conflicting_columns(table(spark, "lang string, text string", rows)),
        size=100,
    )


def test_scores_use_out_of_place_distance(spark, profiles):
    texts = [
        "They think the mother is outside",
        "DIE KINDER GEHEN",
        "дети на улице",
        "i",
    ]
    expected = []
    for doc_id, text in enumerate(texts):
        ngrams, distances = reference_profile(text, 30), {}
        for language, sample in sorted(SAMPLES.items()):
            profile = reference_profile(sample, 100)
            penalties = [
                abs(profile.index(ngram) - rank) if ngram in profile else 100
                for rank, ngram in enumerate(ngrams)
            ]
            distances[language] = sum(penalties)
        expected.append(
            (
                doc_id,
                min(distances, key=distances.get),
                1 - min(distances.values()) / (100 * len(ngrams)),
            )
        )
    assert [language for _, language, _ in expected[:3]] == list(SAMPLES)
    assert_rows_equal(
        identify_language(
            make_documents_df(spark, texts), profiles, document_size=30
        ).drop("text"),
        expected,
    )


def test_prediction_uses_full_text(spark, profiles):
    text = SAMPLES["en"] * 200 + SAMPLES["ru"] * 5000
    assert (
        identify_language(make_documents_df(spark, [text]), profiles, document_size=100)
        .first()
        .lang_pred
        == "ru"
    )


def test_handles_edge_case_rows(spark, profiles):
    docs = with_conflicting_columns(
        make_documents_df(spark, [*EDGE_CASE_TEXTS, "\u0301"])
    )
    result_df = identify_language(docs.union(docs), profiles)
    assert result_df.columns == docs.columns
    undetermined_df = result_df.filter("lang_pred = 'und' AND score = 0")
    assert collect_column(undetermined_df, "doc_id", "doc_id") == sorted(
        [0, 1, 2, 4, len(EDGE_CASE_TEXTS)] * 2
    )
    assert result_df.filter("score BETWEEN 0 AND 1").count() == 2 * docs.count()


def test_breaks_ties_alphabetically(spark):
    tied_profiles = build_language_profiles(
        table(spark, "lang string, text string", [("b", "same"), ("a", "same")])
    )
    assert collect_column(
        identify_language(make_documents_df(spark, ["same", "漢字"]), tied_profiles),
        "lang_pred",
        "doc_id",
    ) == ["a", "a"]


def test_handles_empty_input_and_empty_profiles(spark, profiles):
    assert identify_language(make_documents_df(spark, []), profiles).collect() == []
    empty_profiles = build_language_profiles(
        table(spark, "lang string, text string", [])
    )
    assert_rows_equal(
        identify_language(make_documents_df(spark, ["words"]), empty_profiles),
        [(0, "words", "und", 0.0)],
    )


def test_holdout_accuracy_without_label_leakage(spark, medium_tables, folder):
    docs = load_table(spark, medium_tables, "documents")
    masked_df = docs.withColumn(
        "lang", when(queries.held_out(), "leak").otherwise(col("lang"))
    )
    masked_df.write.parquet(f"{folder}/documents.parquet")
    holdout_rows = (
        queries.document_languages(spark, folder)
        .filter("held_out")
        .join(docs, "doc_id")
        .collect()
    )
    assert (
        sum(row.lang_pred == row.lang for row in holdout_rows)
        >= 0.98 * len(holdout_rows)
        > 100
    )
