"""Detect and redact PII using bootstrapped contextual extraction (Agichtein and Gravano, 2000).

Identifiers matched by ``pii_rules`` are the seeds. The words around each candidate identifier form its context
patterns, giving a bipartite graph of patterns and instances over the corpus. Each iteration scores a pattern by
the fraction of its instances labelled with the same kind, and trusted patterns propagate that label to their
other instances. For example, the seed +1 (202) 555-0143 supports the pattern "call us on", which labels 555-0178
as a phone number. Such numbers can then make "or text" a trusted pattern in the next iteration.
"""

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    concat_ws,
    count,
    explode,
    lit,
    lower,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from shelfcast.functions.values import named
from shelfcast.llm.pii_rules import (
    find_identifier_spans,
    may_contain_identifiers,
    find_rule_spans,
)
from shelfcast.llm.salting import SaltedTable
from shelfcast.llm.texts import chunk_slices, to_valid_text
from shelfcast.sources.scratch import staged

CONTEXT_CHARACTERS = 60
CONTEXT_WORD = re.compile(r"[^\W\d_]+")
# Context window of each pattern, as the number of words before and after the mention.
PATTERN_SHAPES = ((1, 0), (2, 0), (1, 1), (0, 2))

MENTION_SCHEMA = "document binary, start int, end int, instance string, kind string, patterns array<string>"
MENTION_TYPE = pa.struct(
    {
        "document": pa.binary(),
        "start": pa.int32(),
        "end": pa.int32(),
        "instance": pa.string(),
        "kind": pa.string(),
        "patterns": pa.list_(pa.string()),
    }
)


def _extract_context_patterns(text: str, start: int, end: int) -> list[str]:
    before = CONTEXT_WORD.findall(
        text[max(0, start - CONTEXT_CHARACTERS) : start].lower()
    )
    after = CONTEXT_WORD.findall(text[end : end + CONTEXT_CHARACTERS].lower())
    return [
        " ".join([*before[len(before) - left :], "_", *after[:right]])
        for left, right in PATTERN_SHAPES
        if left <= len(before) and right <= len(after)
    ]


def _extract_mentions(text: str) -> list[tuple]:
    """Extract seed mentions, plus unlabelled candidates that do not overlap a seed."""
    spans, is_seed = list(find_rule_spans(text)), bytearray(len(text))
    for _, start, end in spans:
        is_seed[start:end] = b"\1" * (end - start)
    spans += [
        (None, start, end)
        for start, end in find_identifier_spans(text)
        if 1 not in is_seed[start:end]
    ]
    return [
        (
            start,
            end,
            text[start:end].lower(),
            kind,
            _extract_context_patterns(text, start, end),
        )
        for kind, start, end in spans
    ]


def _find_mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in chunk_slices(batch["text"]):
            texts = zip(
                batch["document"][chunk].to_pylist(),
                batch["text"][chunk].to_pylist(),
                strict=True,
            )
            rows = [
                (key, *mention)
                for key, text in texts
                if may_contain_identifiers(text)
                for mention in _extract_mentions(text)
            ]
            yield pa.RecordBatch.from_struct_array(pa.array(rows, MENTION_TYPE))


def _document_key(id_column: str, text_column: str) -> Column:
    """Build a key from the text hash and id to distinguish duplicate texts, and different texts sharing an id."""
    return concat_ws(
        ":", xxhash64(to_valid_text(text_column)), named(id_column).cast("string")
    ).cast("binary")


def find_mentions(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Return each candidate identifier with its position, context ``patterns`` and, for seeds, ``kind``."""
    texts = docs.select(
        _document_key(id_column, text_column).alias("document"),
        to_valid_text(text_column).alias("text"),
    )
    return staged(texts.mapInArrow(_find_mentions, MENTION_SCHEMA), "mentions")


def select_trusted_patterns(
    by_instance: SaltedTable,
    labelled: DataFrame,
    min_confidence: float,
    min_support: int,
    unknown_weight: float = 1.0,
) -> DataFrame:
    """Return ``pattern``, ``kind`` and ``confidence`` for patterns meeting ``min_support`` and ``min_confidence``.

    Support is the number of instances labelled with the kind. Confidence is their summed confidence divided by
    the pattern's instance count plus one, where an unlabelled instance counts as ``unknown_weight``. Each instance
    counts once regardless of how often it is mentioned, so duplicate documents add no evidence.
    """
    votes = by_instance.join(labelled, "left").groupBy("pattern", "kind")
    votes = votes.agg(count("*").alias("support"), F.sum("confidence").alias("weight"))
    weighted_support = col("support") * when(
        col("kind").isNull(), unknown_weight
    ).otherwise(1.0)
    patterns = votes.groupBy("pattern").agg(
        F.max(struct("weight", "kind", "support")).alias("best"),
        F.sum(weighted_support).alias("instances"),
    )
    confidence = F.round(col("best.weight") / (col("instances") + 1), 9)
    trusted = patterns.filter(
        (col("best.support") >= min_support) & (confidence >= min_confidence)
    )
    return trusted.select("pattern", "best.kind", confidence.alias("confidence"))


def score_instances(
    by_pattern: SaltedTable, patterns: DataFrame, min_share: float
) -> DataFrame:
    """Label each ``instance`` with the ``kind`` and ``confidence`` of its highest-confidence pattern.

    At least ``min_share`` of its patterns must be trusted, so that a common string, such as a date, is not
    flagged throughout the corpus because of a single matching context.
    """
    votes = by_pattern.join(patterns, "left").groupBy("instance")
    trusted_share = count("kind") / count("*")
    scored = votes.agg(
        F.max(struct("confidence", "kind")).alias("best"), trusted_share.alias("share")
    )
    return (
        scored.filter(col("share") >= min_share)
        .select("instance", "best.kind", "best.confidence")
        .dropna()
    )


def bootstrap(
    mentions: DataFrame,
    seeds: DataFrame | None = None,
    min_confidence: float = 0.7,
    min_support: int = 4,
    min_share: float = 0.05,
    iterations: int = 4,
    unknown_weight: float = 1.0,
) -> DataFrame:
    """Return ``instance``, ``kind`` and ``confidence`` for seeds and instances inferred from trusted patterns.

    ``seeds`` can supply extra identifiers of any ``kind`` by their ``instance`` text. ``iterations`` limits how many
    hops a label can propagate from a seed. ``unknown_weight`` sets how much an unlabelled instance penalises a
    pattern. Use 1 for the rules, which match most instances of their kinds, and a value near 0 for a small seed set.
    """
    seed_labels = mentions.select("instance", "kind")
    if seeds is not None:
        seed_labels = seed_labels.union(seeds.select(lower("instance"), "kind"))
    seed_labels = seed_labels.dropna().withColumn("confidence", lit(1.0))
    graph = staged(
        mentions.select(explode("patterns").alias("pattern"), "instance").distinct(),
        "pattern-graph",
    )
    by_instance = SaltedTable(graph, ["instance"])
    by_pattern = SaltedTable(graph, ["pattern"])

    def select_best_labels(candidates: DataFrame) -> DataFrame:
        best = candidates.groupBy("instance").agg(
            F.max(struct("confidence", "kind")).alias("best")
        )
        return staged(
            best.select("instance", "best.kind", "best.confidence"), "instances"
        )

    labelled = select_best_labels(seed_labels)
    for _ in range(iterations):
        patterns = select_trusted_patterns(
            by_instance, labelled, min_confidence, min_support, unknown_weight
        )
        inferred_labels = score_instances(
            by_pattern, staged(patterns, "trusted-patterns"), min_share
        )
        prev_count = labelled.count()
        labelled = select_best_labels(seed_labels.unionByName(inferred_labels))
        if labelled.count() == prev_count:
            break
    return labelled


def _rows_with_spans(
    docs: DataFrame, id_column: str, text_column: str, **settings
) -> DataFrame:
    mentions = find_mentions(docs, id_column, text_column)
    rule_matches = mentions.filter("kind IS NOT NULL").withColumns(
        {"confidence": lit(1.0), "by_rule": lit(True)}
    )
    context_matches = SaltedTable(
        mentions.filter("kind IS NULL").drop("kind"), ["instance"]
    ).join(bootstrap(mentions, **settings))
    matches = rule_matches.unionByName(
        context_matches.withColumn("by_rule", lit(False))
    )
    span = struct("start", "end", "kind", "by_rule", "confidence")
    spans = matches.groupBy("document").agg(
        sort_array(collect_set(span)).alias("spans")
    )
    row = struct(*map(named, docs.columns)).alias("row")
    rows = docs.select(_document_key(id_column, text_column).alias("document"), row)
    return rows.join(spans, "document", "left").select(
        "row", coalesce("spans", array()).alias("spans")
    )


def find_personal_data(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **settings
) -> DataFrame:
    """Add or replace a ``spans`` column of detected PII. ``settings`` are passed to ``bootstrap``.

    Each span has ``start`` and exclusive ``end`` offsets in code points, ``kind``, ``by_rule`` and ``confidence``.
    Spans are sorted by position, and spans of different kinds may overlap. Null or empty text has no spans.
    All rows are preserved, including those with null or duplicate ids, and identical rows get identical spans.
    """
    annotated = _rows_with_spans(docs, id_column, text_column, **settings)
    return annotated.select(
        *(
            col("row")[name].alias(name)
            for name in docs.columns
            if name.lower() != "spans"
        ),
        "spans",
    )


def _redact_text(text: str, spans: list[dict]) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span["start"] >= cursor:
            parts += [text[cursor : span["start"]], f"[{span['kind'].upper()}]"]
        cursor = max(cursor, span["end"])
    return "".join([*parts, text[cursor:]])


def _redact_batch(texts: pa.Array, spans: pa.Array) -> pa.Array:
    return pa.array(
        (
            _redact_text(text.as_py(), text_spans.as_py())
            for text, text_spans in zip(texts, spans, strict=True)
        ),
        pa.string(),
    )


def redact_personal_data(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", **settings
) -> DataFrame:
    """Replace each span from ``find_personal_data`` with a placeholder for its kind, such as ``[EMAIL]``.

    Overlapping spans are merged and use the first span's kind. Everything else, including null text, is unchanged.
    """
    annotated = _rows_with_spans(docs, id_column, text_column, **settings).withColumn(
        "text", col("row")[text_column]
    )
    has_spans = size("spans") > 0
    redacted = arrow_udf(_redact_batch, "string")(
        when(has_spans, to_valid_text("text")).otherwise(""), "spans"
    )
    text = when(has_spans, redacted).otherwise(col("text"))
    return annotated.select(
        *(
            (text if name == text_column else col("row")[name]).alias(name)
            for name in docs.columns
        )
    )
