"""Remove passages that occur in an earlier document by compacting a word-level de Bruijn graph.

Every window of ``k`` words is an edge, from the node of its first ``k - 1`` words to the node of its last
``k - 1``, and a document is a walk through that graph.

1. Edges are grouped by hash. An edge shared by several documents is identified by its *source coordinates*:
   the document and position of its first occurrence. All other edges are dropped.
2. Each edge is coloured by the documents that contain it, and the graph is compacted per document, which
   also splits up paths shared by many documents. Joining the edges on their nodes contracts every node
   that the document and its source enter and leave together. This leaves the branch nodes and the
   nonbranching paths between them.
3. Each path's words are read at its source coordinates and compared with the document's own, so a hash
   collision never removes a word.
"""

import math
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    get,
    lead,
    lit,
    octet_length,
    substring,
)

from shelfcast.functions.values import named
from shelfcast.llm.salting import SaltedTable
from shelfcast.llm.staging import stage_with_shuffle_cleanup
from shelfcast.llm.texts import as_lists, chunk_slices, run_starts, to_valid_text

EDGE_CHUNK_BYTES = 4 << 20
TEXT_BYTES_PER_BUCKET = 12 << 20
# Base of the polynomial hash over a window's words. Any large odd number works.
HASH_BASE = np.uint64(0x9E3779B97F4A7C15)

ALIGNMENT_KEYS = ["doc_id", "source_id", "shift"]
SOURCE_RANGE = ["source_id", "source_start", "source_end"]
BLOCK_SCHEMA = "bucket int, edge array<long>, doc_id array<long>, position array<int>"
REPEAT_SCHEMA = "doc_id long, source_id long, shift int, from_node int"
RESULT_SCHEMA = "doc_id long, text string, n_words long, n_removed long, removed array<struct<start: int, end: int>>"


def _hash_windows(
    doc_ids: np.ndarray, texts: list[bytes], window: int
) -> tuple[np.ndarray, ...]:
    """Return the hash, document id and position of every word window in the given documents."""
    hashes_by_doc = [
        np.fromiter(map(xxhash.xxh3_64_intdigest, text.split()), np.uint64)
        for text in texts
    ]
    lengths = np.array([len(word_hashes) for word_hashes in hashes_by_doc])
    word_hashes = np.concatenate([*hashes_by_doc, np.zeros(window, np.uint64)])
    edges = np.zeros(lengths.sum(), np.uint64)
    for offset in range(window):
        edges *= HASH_BASE
        edges += word_hashes[offset : offset + len(edges)]
    positions = (
        np.arange(len(edges)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    ).astype(np.int32)
    is_complete = positions <= np.repeat(lengths - window, lengths)
    return (
        edges[is_complete].view(np.int64),
        np.repeat(doc_ids, lengths)[is_complete],
        positions[is_complete],
    )


def _drop_singleton_edges(edges: np.ndarray, indices: np.ndarray) -> np.ndarray:
    """Keep the indices whose edge occurs more than once. ``indices`` must be sorted by edge."""
    is_run_start = run_starts(edges[indices])
    return indices[~(is_run_start & np.roll(is_run_start, -1))]


def _find_duplicate_indices(
    edges: np.ndarray, doc_ids: np.ndarray, positions: np.ndarray
) -> np.ndarray:
    """Return the indices of edges that occur more than once, sorted by edge, document and position."""
    indices = _drop_singleton_edges(edges, np.argsort(edges))
    return indices[np.lexsort((positions[indices], doc_ids[indices], edges[indices]))]


def _pack_edge_blocks(
    window: int, buckets: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pack each chunk's edges into one row per hash bucket.

    Only an edge's first occurrence in a chunk goes to its hash bucket. Occurrences in the chunk's other documents
    are deduplicated by id and grouped with that first occurrence in a chunk-specific bucket. This prevents task
    skew from common passages and heavily duplicated rows.
    """
    for batch in batches:
        for chunk in chunk_slices(batch["text"], EDGE_CHUNK_BYTES):
            occurrences = _hash_windows(
                batch["doc_id"][chunk].to_numpy(),
                batch["text"][chunk].to_pylist(),
                window,
            )
            edges, doc_ids, _ = occurrences
            dup_idx = _find_duplicate_indices(*occurrences)
            first_idx = np.delete(
                np.arange(len(edges)), dup_idx[~run_starts(edges[dup_idx])]
            )
            bucket_ids = (edges[first_idx] % buckets).astype(
                np.min_scalar_type(buckets)
            )
            order = np.argsort(bucket_ids, kind="stable")
            shared_idx = _drop_singleton_edges(
                edges, dup_idx[run_starts(edges[dup_idx], doc_ids[dup_idx])]
            )
            chunk_bucket = ~(xxhash.xxh32_intdigest(doc_ids[shared_idx].tobytes()) >> 1)
            bucket_ids = np.append(
                bucket_ids[order], np.full(len(shared_idx), chunk_bucket)
            ).astype(np.int32)
            output_idx, starts = np.append(
                first_idx[order], shared_idx
            ), np.flatnonzero(run_starts(bucket_ids))
            columns = [
                bucket_ids[starts],
                *(as_lists(values[output_idx], starts) for values in occurrences),
            ]
            yield pa.record_batch(columns, ["bucket", "edge", "doc_id", "position"])


def _build_edge_blocks(texts: DataFrame, window: int, buckets: int) -> DataFrame:
    """Build the edge blocks for all texts.

    Bucket assignment depends on which documents share a chunk. A task retried after executor loss may read its
    rows in a different order, so each partition is sorted. Otherwise, completed buckets could miss edges.
    """
    ordered = texts.sortWithinPartitions("doc_id", "text")
    return ordered.mapInArrow(partial(_pack_edge_blocks, window, buckets), BLOCK_SCHEMA)


def _find_repeats_in_bucket(blocks: pa.Table) -> pa.Table:
    """Find each document's first occurrence of every edge in a bucket that also occurs under a smaller document id."""
    occurrences = [
        blocks[name].combine_chunks().flatten().to_numpy()
        for name in ("edge", "doc_id", "position")
    ]
    dup_idx = _find_duplicate_indices(*occurrences)
    edges, doc_ids, positions = (values[dup_idx] for values in occurrences)
    is_source = run_starts(edges)
    repeat_idx = np.flatnonzero(run_starts(doc_ids) & ~is_source)
    repeat_idx = repeat_idx[np.lexsort((positions[repeat_idx], doc_ids[repeat_idx]))]
    source_idx = np.flatnonzero(is_source)[np.cumsum(is_source)[repeat_idx] - 1]
    shifts = positions[repeat_idx] - positions[source_idx]
    return pa.table(
        [doc_ids[repeat_idx], doc_ids[source_idx], shifts, positions[source_idx]],
        [*ALIGNMENT_KEYS, "from_node"],
    )


def _find_repeated_edges(texts: DataFrame, window: int) -> DataFrame:
    """Find the repeated edges in each document. Nodes are numbered by their position in the source document."""
    text_bytes = texts.agg(F.sum(octet_length("text"))).first()[0] or 0
    partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    buckets = max(partitions, math.ceil(text_bytes / TEXT_BYTES_PER_BUCKET))
    blocks = _build_edge_blocks(texts, window, buckets).repartitionById(
        buckets, "bucket"
    )
    edges = blocks.groupBy("bucket").applyInArrow(
        _find_repeats_in_bucket, REPEAT_SCHEMA
    )
    return stage_with_shuffle_cleanup(edges, "repeated-edges").withColumn(
        "to_node", col("from_node") + 1
    )


def _compact_paths(edges: DataFrame, window: int) -> DataFrame:
    """Contract nodes with both an incoming and an outgoing edge, and pair each path's first node with its last."""
    outgoing = edges.select(
        *ALIGNMENT_KEYS, col("from_node").alias("node"), lit(True).alias("leaves")
    )
    incoming = edges.select(
        *ALIGNMENT_KEYS, col("to_node").alias("node"), lit(True).alias("enters")
    )
    endpoints = (
        outgoing.join(incoming, ["node", *ALIGNMENT_KEYS], "full")
        .filter("leaves IS NULL OR enters IS NULL")
        .distinct()
    )
    last_node = lead("node").over(Window.partitionBy(*ALIGNMENT_KEYS).orderBy("node"))
    paths = endpoints.withColumn("source_end", last_node + window - 1).filter("leaves")
    return paths.select(
        "doc_id", "source_id", col("node").alias("source_start"), "source_end"
    )


def _index_source_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Normalize each source's whitespace to single spaces and add the byte offset of every word."""
    for batch in batches:
        for chunk in chunk_slices(batch["text"]):
            texts = [
                b" ".join(text.split()) for text in batch["text"][chunk].to_pylist()
            ]
            offsets = [
                np.flatnonzero(np.frombuffer(b" %b " % text, np.uint8) == ord(" "))
                for text in texts
            ]
            normalized = (
                batch[chunk]
                .drop_columns("text")
                .append_column("text", pa.array(texts, pa.binary()))
            )
            yield normalized.append_column(
                "offsets", pa.array(offsets, pa.list_(pa.int32()))
            )


def _extract_source_passages(paths: DataFrame, texts: DataFrame) -> DataFrame:
    """Collect the source passages referenced by each document's paths.

    Near-duplicates each reference different ranges of the same source, so the ranges are kept as separate rows
    and salted like the paths.
    """
    ranges = stage_with_shuffle_cleanup(
        paths.select(SOURCE_RANGE).distinct(), "source-ranges"
    )
    sources = (
        ranges.select("source_id")
        .distinct()
        .join(texts, col("source_id") == col("doc_id"))
        .drop("doc_id")
    )
    indexed_sources = sources.mapInArrow(
        _index_source_words, "source_id long, text binary, offsets array<int>"
    )
    start = get("offsets", col("source_start"))
    end = get("offsets", col("source_end"))
    passage = substring("text", start + 1, end - start - 1).alias("passage")
    passages = (
        SaltedTable(ranges, ["source_id"])
        .join(indexed_sources)
        .select(*SOURCE_RANGE, passage)
    )
    path_passages = SaltedTable(paths, SOURCE_RANGE).join(passages)
    return path_passages.groupBy("doc_id").agg(
        collect_list("passage").alias("passages")
    )


def _windows(words: list[bytes], window: int) -> Iterator[tuple[bytes, ...]]:
    return zip(*(words[offset:] for offset in range(window)))


def _verified_spans(
    words: list[bytes], passages: list[bytes], window: int
) -> list[tuple[int, int]]:
    """Return the word ranges covered by windows that have an exact match in one of the passages."""
    if not passages or len(words) < window:
        return []
    source_windows = set().union(
        *(_windows(passage.split(), window) for passage in passages)
    )
    is_repeated = np.fromiter(
        map(source_windows.__contains__, _windows(words, window)), bool
    )
    is_covered = np.convolve(is_repeated, np.ones(window, bool))
    boundaries = np.flatnonzero(
        np.diff(is_covered, prepend=False, append=False)
    ).tolist()
    return list(zip(boundaries[::2], boundaries[1::2], strict=True))


def _remove_verified_spans(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    spans_type = pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
    result_type = pa.struct(
        {
            "text": pa.string(),
            "n_words": pa.int64(),
            "n_removed": pa.int64(),
            "removed": spans_type,
        }
    )
    for batch in batches:
        for chunk in chunk_slices(batch["text"]):
            results = []
            for text, passages in zip(
                batch["text"][chunk].to_pylist(), batch["passages"][chunk].to_pylist()
            ):
                words = text.split()
                n_words = len(words)
                spans = _verified_spans(words, passages, window)
                for start, end in reversed(spans):
                    del words[start:end]
                results.append((b" ".join(words), n_words, n_words - len(words), spans))
            result_batch = pa.RecordBatch.from_struct_array(
                pa.array(results, result_type)
            )
            yield result_batch.add_column(0, "doc_id", batch["doc_id"][chunk])


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 13,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every sequence of ``window`` consecutive words that also occurs in a document with a smaller id.

    Windows are matched against the original input, and repeats confined to one document are kept. Returns one
    row per input row: its integer id, the remaining words joined by single spaces as ``text``, ``n_words``,
    ``n_removed`` and the ``removed`` word ranges (zero-based, end-exclusive).

    Null text is treated as empty. Rows that share an id are not deduplicated against each other, and rows with
    a null id are excluded from matching. Other columns are ignored, and empty input produces an empty result.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    rows = docs.select(
        named(id_column).cast("long").alias("doc_id"),
        to_valid_text(text_column).cast("binary").alias("text"),
    )
    texts = rows.filter(col("doc_id").isNotNull())
    paths = stage_with_shuffle_cleanup(
        _compact_paths(_find_repeated_edges(texts, window), window), "repeated-paths"
    )
    with_passages = texts.join(_extract_source_passages(paths, texts), "doc_id", "left")
    # This union order gives both joins the same plan for the texts, so they reuse one shuffle.
    with_passages = rows.filter(col("doc_id").isNull()).unionByName(
        with_passages, allowMissingColumns=True
    )
    return with_passages.mapInArrow(
        partial(_remove_verified_spans, window), RESULT_SCHEMA
    ).withColumnRenamed("doc_id", id_column)
