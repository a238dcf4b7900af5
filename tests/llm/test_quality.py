"""Tests for quality scoring. All texts are synthetic, and the low-quality ones are deliberately corrupted."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col

from shelfcast.llm import queries
from shelfcast.llm.quality import (
    drop_low_quality,
    estimate_prior,
    fit_quality,
    minimise_pu_risk,
    score_quality,
)
from shelfcast.llm.quality_signals import SIGNALS
from shelfcast.sources.tables import load_table
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    with_conflicting_columns,
)
from tests.support import assert_rows_equal, collect_column, table


def sentences(seed):
    rng = random.Random(seed)
    words = [
        "".join(rng.choices("aeioulmnrst", k=rng.randint(2, 8)))
        for _ in range(rng.randint(40, 120))
    ]
    return " ".join(words).capitalize() + "."


def ids(spark, doc_ids):
    return table(spark, "doc_id bigint", [(doc_id,) for doc_id in doc_ids])


@pytest.fixture(scope="module")
def corpus(spark):
    """Build a corpus where documents 0 to 299 are sentence case and 300 to 499 are uppercase."""
    return make_documents_df(
        spark, [sentences(n) if n < 300 else sentences(n).upper() for n in range(500)]
    )


@pytest.fixture(scope="module")
def model(spark, corpus):
    return fit_quality(corpus, ids(spark, range(0, 300, 2)))


def test_holdout_accuracy_does_not_depend_on_negative_or_holdout_labels(
    spark, medium_tables, folder
):
    labels_df = load_table(spark, medium_tables, "labels")
    scores_df = queries.quality_scores(spark, medium_tables)
    holdout_rows = scores_df.filter("held_out").join(labels_df, "doc_id").collect()
    for label, min_recall in ((1, 0.98), (0, 0.9)):
        assert (
            np.mean(
                [row.predicted == label for row in holdout_rows if row.quality == label]
            )
            >= min_recall
        )
    load_table(spark, medium_tables, "documents").repartition(5).write.parquet(
        f"{folder}/documents.parquet"
    )
    labels_df.filter(~queries.held_out() & (col("quality") == 1)).write.parquet(
        f"{folder}/labels.parquet"
    )
    assert_rows_equal(queries.quality_scores(spark, folder), scores_df)


def test_trusted_documents_define_positive_class(spark, corpus, model):
    uppercase_model = fit_quality(corpus, ids(spark, range(300, 500, 2)))
    assert (model.prior, uppercase_model.prior) == pytest.approx((0.6, 0.4), abs=0.03)
    assert collect_column(
        drop_low_quality(corpus, model, 0.5), "doc_id", "doc_id"
    ) == list(range(300))
    assert collect_column(
        drop_low_quality(corpus, uppercase_model, 0.5), "doc_id", "doc_id"
    ) == list(range(300, 500))


def test_scores_full_text_without_truncation(spark, model):
    text = " ".join(map(sentences, range(30))) + sentences(0).upper() * 1000
    assert score_quality(make_documents_df(spark, [text]), model).first().score < 0.1


def test_pu_risk_on_negative_class_stays_non_negative():
    cells = np.zeros((2, len(SIGNALS)), int)
    cells[1, 0] = 1
    trusted_counts = np.array([1000, 0])
    unlabelled_counts = np.array([500, 500])
    assert estimate_prior(cells, trusted_counts, unlabelled_counts) == pytest.approx(
        0.5
    )
    # With this overestimated prior, the unbiased risk on the negative class could fall to -0.2.
    weights = minimise_pu_risk(cells, trusted_counts, unlabelled_counts, prior=0.7)
    scores = 1 / (1 + np.exp(-weights[np.arange(len(SIGNALS)), cells].sum(axis=1)))
    assert scores @ [-0.2, 0.5] == pytest.approx(0, abs=0.02)
    assert scores[0] > scores[1]


def test_handles_edge_case_rows(spark, corpus, model):
    docs_df = with_conflicting_columns(
        make_documents_df(
            spark, [(doc_id, text) for doc_id in (None, 1) for text in EDGE_CASE_TEXTS]
        )
    )
    scored_df = score_quality(
        docs_df,
        fit_quality(docs_df, with_conflicting_columns(ids(spark, [1, 1, None, 99]))),
    )
    assert scored_df.filter("score BETWEEN 0 AND 1").count() == docs_df.count()
    assert (
        scored_df.filter("text IS NULL OR text = ''").select("score").distinct().count()
        == 1
    )
    assert_rows_equal(drop_low_quality(docs_df, model, 0), docs_df)


def test_scores_are_neutral_without_trusted_documents(spark, corpus):
    for docs_df in (corpus, corpus.limit(0)):
        assert {
            row.score
            for row in score_quality(
                corpus, fit_quality(docs_df, ids(spark, []))
            ).collect()
        } == {0.5}
