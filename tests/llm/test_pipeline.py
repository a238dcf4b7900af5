"""Stage-by-stage tests for the corpus pipeline. The injected email address is synthetic."""

from collections import Counter

import pytest
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

import corpus_pipeline
from shelfcast.sources.scratch import staged
from shelfcast.sources.tables import load_table, load_published_table
from tests.llm.corpora import EDGE_CASE_TEXTS, with_conflicting_columns
from tests.llm.test_bpe import tokenizer_path
from tests.llm.test_pii import reference_spans
from tests.llm.test_simhash import reference_components, reference_fingerprint
from tests.support import assert_rows_equal, table


def collect_stage_outputs(spark, docs, data_dir):
    """Collect the input rows, followed by the output rows of each stage."""
    stage_dfs = [docs]
    for name, stage in corpus_pipeline.STAGES:
        assert stage_dfs[-1].dtypes == docs.dtypes
        stage_dfs.append(staged(stage(spark, stage_dfs[-1], data_dir), name))
    return [df.collect() for df in stage_dfs]


@pytest.fixture(scope="module")
def results(spark, medium_tables):
    return collect_stage_outputs(
        spark, load_table(spark, medium_tables, "documents"), medium_tables
    )


def test_quality_filter_drops_low_quality_and_keeps_clean_documents(
    spark, medium_tables, results
):
    assert set(results[1]) < set(results[0])
    retained_ids = {row.doc_id for row in results[1]}
    labels = load_table(spark, medium_tables, "labels").collect()
    confusion = Counter((row.quality, row.doc_id in retained_ids) for row in labels)
    assert (
        confusion[1, False] <= 0.01 * confusion[1, True]
        and confusion[0, True] <= 0.1 * confusion[0, False]
    )


def test_deduplication_keeps_one_document_per_cluster(results):
    components = reference_components(
        {row.doc_id: reference_fingerprint(row.text) for row in results[1]}, 4
    )
    assert_rows_equal(
        results[2], [row for row in results[1] if components[row.doc_id] == row.doc_id]
    )


def test_redaction_changes_only_documents_with_pii(results):
    assert len(results[3]) == len(results[2])
    assert (
        set(results[2]) - set(results[3])
        == {row for row in results[2] if reference_spans(row.text)}
        != set()
    )
    assert all(
        row.n_chars == len(row.text) and not reference_spans(row.text)
        for row in results[3]
    )


def test_mixing_upsamples_and_downsamples_documents(results):
    assert set(results[4]) < set(results[3])
    assert max(Counter(results[4]).values()) in (2, 3)
    words_before, words_after = (
        sum(len(row.text.split()) for row in rows) for rows in results[3:5]
    )
    assert words_after == pytest.approx(words_before, rel=0.02)


def test_pipeline_publishes_token_ids_for_mixed_documents(
    spark, medium_tables, results, folder
):
    corpus_pipeline.main([medium_tables, folder])
    reference = Tokenizer.from_file(tokenizer_path())
    expected = [
        (row.doc_id, row.source, reference.encode(row.text).ids) for row in results[4]
    ]
    assert_rows_equal(load_published_table(spark, folder).drop("n_tokens"), expected)


def test_every_stage_handles_edge_case_rows(spark, small_tables):
    docs = load_table(spark, small_tables, "documents")
    edge_cases = [
        (doc_id, text, None, None, None)
        for doc_id in (None, 1, 1)
        for text in [*EDGE_CASE_TEXTS, "kim@example.org"]
    ]
    docs = with_conflicting_columns(
        docs.union(table(spark, docs.schema.toDDL(), edge_cases))
    )
    for _, stage in corpus_pipeline.STAGES:
        assert stage(spark, docs, small_tables).collect()


def test_every_stage_handles_empty_input(spark, small_tables):
    empty_df = load_table(spark, small_tables, "documents").filter(lit(False))
    assert collect_stage_outputs(spark, empty_df, small_tables) == [[]] * 6
