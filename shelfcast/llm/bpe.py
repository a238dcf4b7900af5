"""BPE encoding and decoding, with a precompiled lexicon of frequent words to speed up encoding.

Spark counts words across the corpus and tokenizes the most frequent ones once. The results are compiled into
a transducer file that every executor memory-maps. Encoding looks words up in this lexicon and applies BPE
merges only on a miss, so the token IDs are exact regardless of the lexicon's contents.
"""

import uuid
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import SparkFiles
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, desc, octet_length

from shelfcast.functions.values import named
from shelfcast.llm.bpe_model import BpeModel, plain_text
from shelfcast.llm.texts import chunk_slices, interleave, map_texts, to_valid_text
from shelfcast.llm.transducer import Lexicon, compile_lexicon
from shelfcast.sources.scratch import create_scratch_folder
from shelfcast.sources.storage import create_file_atomically, read_text

# Together these limit how much data is collected to the driver for compilation.
LEXICON_SIZE = 200_000
MAX_LEXICON_WORD_LENGTH = 40
CHUNK_BYTES = 2 << 20


def load_tokenizer(spark: SparkSession, path: str) -> BpeModel:
    """Load a ``tokenizer.json`` file from any filesystem that Spark supports."""
    return BpeModel(read_text(spark, path))


def _pre_tokenize(model: BpeModel, texts: pa.Array) -> pa.ListArray:
    return pa.array(
        [model.words(text) for text in texts.to_pylist()], pa.list_(pa.string())
    )


def _count_words(
    model: BpeModel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in chunk_slices(batch["text"], CHUNK_BYTES):
            counts = _pre_tokenize(
                model, batch["text"][row_slice]
            ).values.value_counts()
            yield pa.record_batch(counts.flatten(), ["word", "count"])


def build_lexicon(
    docs: DataFrame,
    model: BpeModel,
    folder: str,
    max_words: int = LEXICON_SIZE,
    text_column: str = "text",
) -> str:
    """Compile the ``max_words`` most frequent repeated words into a new file in ``folder`` and return its path."""

    def encode_words(words: pa.Array) -> pa.Array:
        return model.merge_all(words)

    texts = docs.select(to_valid_text(text_column).alias("text"))
    counts = texts.mapInArrow(partial(_count_words, model), "word string, count long")
    counts = counts.filter(octet_length("word") <= MAX_LEXICON_WORD_LENGTH)
    totals = (
        counts.groupBy("word").agg(F.sum("count").alias("count")).filter("count > 1")
    )
    top_words = (
        totals.orderBy(desc("count"), "word").limit(max_words).repartition("word")
    )
    encoded = top_words.select(
        col("word").cast("binary"),
        arrow_udf(encode_words, "array<int>")("word").alias("ids"),
    )
    batches = encoded.toArrow().sort_by("word").to_batches(max_chunksize=10_000)
    entries = (
        (row["word"], row["ids"]) for batch in batches for row in batch.to_pylist()
    )
    # Executors cache distributed files by name, so each lexicon needs a unique file name.
    file_name = f"lexicon-{uuid.uuid4().hex}.bin"
    create_file_atomically(
        docs.sparkSession, folder, file_name, compile_lexicon(entries)
    )
    return f"{folder}/{file_name}"


def _encode(model: BpeModel, lexicon: Lexicon, texts: pa.Array) -> pa.ListArray:
    words = _pre_tokenize(model, texts)
    dict_encoded = words.values.dictionary_encode()
    cached_ids = lexicon.look_up(dict_encoded.dictionary)
    is_miss = cached_ids.is_null().to_numpy(zero_copy_only=False)
    computed_ids = model.merge_all(dict_encoded.dictionary.filter(is_miss))
    ids = interleave(is_miss, computed_ids, cached_ids.drop_null()).take(
        dict_encoded.indices
    )
    return pa.ListArray.from_arrays(ids.offsets.take(words.offsets), ids.values)


def _decode(model: BpeModel, ids: pa.ListArray) -> pa.Array:
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    masked_ids = pa.array(
        flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(model.tokens))
    )
    tokens = pa.array(model.tokens).take(masked_ids)
    offsets = np.append(0, np.cumsum(ids.value_lengths().fill_null(0)))
    offsets -= np.searchsorted(np.flatnonzero(tokens.is_null()), offsets)
    joined = pc.binary_join(
        pa.ListArray.from_arrays(offsets, tokens.drop_null()),
        "" if model.decodes_bytes else " ",
    )
    return (
        pa.array(map(plain_text, joined.to_pylist()), pa.string())
        if model.decodes_bytes
        else joined
    )


def encode(
    docs: DataFrame,
    model: BpeModel,
    lexicon_path: str | None = None,
    text_column: str = "text",
    with_decoded: bool = False,
) -> DataFrame:
    """Add or replace an ``ids`` column with the token IDs of each full text.

    ``lexicon_path`` must come from ``build_lexicon`` for the same model; by default a lexicon is built from ``docs``.
    ``with_decoded`` also adds ``decoded`` as ``decode`` would, in the same pass. No special tokens are added,
    but those in the text are recognised. Null or empty text yields no IDs. Rows are encoded independently.
    """
    spark = docs.sparkSession
    lexicon_path = lexicon_path or build_lexicon(
        docs, model, create_scratch_folder(spark, "lexicon"), text_column=text_column
    )
    spark.sparkContext.addFile(lexicon_path)
    file_name = lexicon_path.rpartition("/")[2]
    output_types = (
        {"ids": "array<int>", "decoded": "string"}
        if with_decoded
        else {"ids": "array<int>"}
    )

    def encode_chunk(texts: pa.Array) -> pa.Array:
        ids = _encode(model, Lexicon(SparkFiles.get(file_name)), texts)
        return pa.StructArray.from_arrays(
            [ids, _decode(model, ids)] if with_decoded else [ids], list(output_types)
        )

    encoded = map_texts(
        text_column,
        encode_chunk,
        ", ".join(map(" ".join, output_types.items())),
        CHUNK_BYTES,
    )
    return docs.withColumns({name: encoded[name] for name in output_types})


def decode(encoded: DataFrame, model: BpeModel, ids_column: str = "ids") -> DataFrame:
    """Add or replace a ``decoded`` column with the text for each row's token IDs, preserving special tokens.

    If the tokenizer has no decoder, tokens are joined with spaces. Null and unknown IDs are skipped, and a
    null list decodes to an empty string.
    """

    def decode_batch(ids: pa.Array) -> pa.Array:
        return _decode(model, ids)

    return encoded.withColumn(
        "decoded", arrow_udf(decode_batch, "string")(named(ids_column))
    )
