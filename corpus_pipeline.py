"""Corpus pipeline from raw documents to token IDs: filter, deduplicate, redact, mix and encode.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. Null text is treated as empty, and every stage accepts an empty DataFrame.
"""

import argparse
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, length, nvl2, size

from shelfcast.execution import ensure_min_partitions
from shelfcast.llm import bpe, mixing, pii, quality, queries, simhash
from shelfcast.llm.staging import stage_with_shuffle_cleanup
from shelfcast.session import build_session
from shelfcast.sources.tables import load_table, publish_table


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop low-quality documents using a classifier trained with those marked good in ``labels`` as positives."""
    docs = ensure_min_partitions(docs)
    model = queries.train_quality_model(docs, load_table(spark, sf_dir, "labels"))
    return quality.drop_low_quality(docs, model, queries.QUALITY_THRESHOLD)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove near-duplicates by SimHash fingerprint, keeping the row with the smallest ID in each cluster."""
    return simhash.drop_near_duplicates(
        ensure_min_partitions(docs), queries.SHINGLE_WORDS, queries.MAX_BIT_DISTANCE
    )


def redact(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as ``[EMAIL]`` and recompute ``n_chars`` where present and non-null."""
    redacted = pii.redact_personal_data(ensure_min_partitions(docs))
    n_chars = nvl2("n_chars", coalesce(length("text"), "n_chars"), "n_chars")
    return (
        redacted.withColumn("n_chars", n_chars)
        if "n_chars" in docs.columns
        else redacted
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents to match the source mix. Each appears zero to three times under the same ID."""
    _, _, mix = queries.build_standard_mix(ensure_min_partitions(docs))
    return mixing.apply_mix(docs, mix)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token IDs and token count for each row."""
    encoded = bpe.encode(
        ensure_min_partitions(docs), queries.load_word_tokenizer(spark)
    )
    return encoded.select(
        "doc_id", "source", size("ids").cast("long").alias("n_tokens"), "ids"
    )


STAGES = [
    ("quality_classifier", filter_quality),
    ("simhash_near_dedup", drop_near_copies),
    ("pii_redaction", redact),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table. Each result is written as Parquet to shared storage and reread."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stage_with_shuffle_cleanup(stage(spark, docs, sf_dir), name)
    return docs


def main(argv: Sequence[str] | None = None) -> None:
    """Run the pipeline and publish its token ids."""
    parser = argparse.ArgumentParser(description=main.__doc__)
    parser.add_argument(
        "input", help="folder that holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="folder to write")
    args = parser.parse_args(argv)
    publish_table(run(build_session("corpus-pipeline"), args.input), args.output)


if __name__ == "__main__":
    main()
