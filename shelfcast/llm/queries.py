"""Named queries that apply each corpus operator to a full table in a directory of Parquet tables."""

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    crc32,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from shelfcast.execution import ensure_min_partitions
from shelfcast.llm import bpe, mixing, neighbours
from shelfcast.llm.bpe_model import BpeModel
from shelfcast.llm.embedding_dedup import cluster_embeddings
from shelfcast.llm.html_text import extract_text
from shelfcast.llm.language import identify_language, build_language_profiles
from shelfcast.llm.pii import find_personal_data
from shelfcast.llm.pii_rules import KINDS
from shelfcast.llm.quality import QualityModel, fit_quality, score_quality
from shelfcast.llm.simhash import cluster_by_simhash
from shelfcast.llm.substrings import remove_repeated_passages
from shelfcast.sources.tables import load_table

FOLDS = 5
QUALITY_THRESHOLD = 0.3
SHINGLE_WORDS, MAX_BIT_DISTANCE = 4, 4
PASSAGE_WORDS = 13
SOURCE_WEIGHTS, MAX_REPEATS = (5, 2, 1), 3
QUERY_EVERY, NEIGHBOURS = 50, 5
DUPLICATE_COSINE = 0.98
TOKENIZER_FILE = "word_bpe_49k.json"


def held_out() -> Column:
    """Flag documents in the 20% holdout set, which is excluded from all model training."""
    return coalesce(crc32(col("doc_id").cast("string")) % FOLDS == 0, lit(False)).alias(
        "held_out"
    )


def load_word_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> BpeModel:
    """Load the word-level tokenizer from ``tokenizer_dir``, defaulting to the local path in ``TOKENIZER_DIR``."""
    tokenizer_dir = (
        tokenizer_dir or f"file://{Path(os.environ['TOKENIZER_DIR']).resolve()}"
    )
    return bpe.load_tokenizer(spark, f"{tokenizer_dir}/{TOKENIZER_FILE}")


def train_quality_model(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Train with documents labelled 1 as positives and all documents as unlabelled, excluding the holdout from both."""
    return fit_quality(docs.filter(~held_out()), labels.filter(col("quality") == 1))


def build_standard_mix(docs: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return document sizes, source targets and the mix for ``SOURCE_WEIGHTS``, sized to the corpus word count."""
    sizes = mixing.document_sizes(docs)
    targets = mixing.compute_source_targets(
        sizes, mixing.assign_cyclic_weights(sizes, SOURCE_WEIGHTS), 1.0, MAX_REPEATS
    )
    return sizes, targets, mixing.build_fair_queue_mix(sizes, targets)


def _load_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return ensure_min_partitions(load_table(spark, data_dir, "documents"))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles built from the non-holdout documents."""
    docs = _load_documents(spark, data_dir)
    predictions = identify_language(
        docs, build_language_profiles(docs.filter(~held_out()))
    )
    return predictions.select("doc_id", held_out(), "lang_pred", "score")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each web page, preserving its layout."""
    return extract_text(
        ensure_min_partitions(load_table(spark, data_dir, "pages"))
    ).select("page_id", "url", "text")


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token ids and decoded text."""
    encoded = bpe.encode(
        _load_documents(spark, data_dir),
        load_word_tokenizer(spark, tokenizer_dir),
        with_decoded=True,
    )
    return encoded.select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's PII spans, along with counts and a digest of the rule-based matches."""

    def filter_by_kind(spans: Column, kind: str) -> Column:
        return F.filter(spans, lambda span: span["kind"] == kind)

    def serialize_spans(spans: Column) -> Column:
        ordered_spans = concat(*(filter_by_kind(spans, kind) for kind in KINDS))
        formatted = transform(
            ordered_spans,
            lambda span: concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return array_join(formatted, ",")

    rule_spans = F.filter("spans", lambda span: span["by_rule"])
    return find_personal_data(_load_documents(spark, data_dir)).select(
        "doc_id",
        *(
            size(filter_by_kind(rule_spans, kind)).cast("long").alias(f"n_{kind}")
            for kind in KINDS
        ),
        sha2(serialize_spans(rule_spans), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
        (size("spans") - size(rule_spans)).cast("long").alias("n_by_context"),
    )


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50, excluding self-matches."""
    embeddings = load_table(spark, data_dir, "embeddings")
    index = neighbours.build_index(embeddings, k=NEIGHBOURS)
    return neighbours.search(
        index, embeddings.filter(col("vec_id") % QUERY_EVERY == 0), NEIGHBOURS
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each embedding's same-label near-duplicate count, its cluster, and whether it is the representative."""
    clusters = cluster_embeddings(
        load_table(spark, data_dir, "embeddings"),
        DUPLICATE_COSINE,
        label_column="label",
    )
    return clusters.withColumn("kept", col("vec_id") == col("component_id"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and predicted label from a model trained without negative labels."""
    docs = _load_documents(spark, data_dir)
    scored = score_quality(
        docs, train_quality_model(docs, load_table(spark, data_dir, "labels"))
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return scored.select("doc_id", held_out(), "score", predicted.alias("predicted"))


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words each document contributes to the standard mix."""
    report = mixing.build_mix_report(
        *build_standard_mix(_load_documents(spark, data_dir))
    )
    return report.select(
        col("id").alias("doc_id"), "size", "source_size", "target", "taken", "source"
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words removed as duplicates of earlier documents' passages, and hash the remaining text."""
    deduplicated = remove_repeated_passages(
        _load_documents(spark, data_dir), PASSAGE_WORDS
    )
    return deduplicated.select(
        "doc_id", "n_words", "n_removed", sha2("text", 256).alias("kept_sha256")
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and the smallest id in its near-duplicate cluster."""
    clusters = cluster_by_simhash(
        _load_documents(spark, data_dir), SHINGLE_WORDS, MAX_BIT_DISTANCE
    )
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )
