"""Mix sources to target weights using weighted fair queueing (Demers, Keshav and Shenker, 1989).

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is the source's
cumulative word count, including that document, divided by the source's target. Queues are merged by finish time
and truncated at the word budget, so any contiguous range of the mix approximates the target proportions.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    ceil,
    col,
    collect_list,
    count_if,
    explode,
    get,
    least,
    lit,
    regexp_count,
    sequence,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from shelfcast.functions.values import named
from shelfcast.llm.salting import SaltedTable
from shelfcast.llm.texts import WORD, to_valid_text
from shelfcast.operators.joins import join_null_safe
from shelfcast.operators.ranking import MAX_BROADCAST_SLICES, add_row_numbers
from shelfcast.sources.scratch import checkpointed, staged

MAX_BROADCAST_SOURCES = 100_000
# Rows with the same id, source and text are treated as one document.
DOCUMENT_KEYS = ["id", "content"]


def _with_cumulative_size(
    df: DataFrame, order_by: Sequence[str], output: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add the running total of ``size`` per group, range-partitioning the groups across tasks."""
    partitioned = checkpointed(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "range", spark_partition_id()
        )
    )
    slice_totals = partitioned.groupBy(*keys, "range").agg(F.sum("size").alias("size"))
    preceding_size = F.sum("size").over(
        Window.partitionBy(*keys).orderBy("range")
    ) - col("size")
    offsets = slice_totals.select(*keys, "range", preceding_size.alias("offset"))
    if not keys or slice_totals.count() <= MAX_BROADCAST_SLICES:
        offsets = broadcast(offsets)
    slice_window = (
        Window.partitionBy(*keys, "range")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    local_totals = partitioned.withColumn(output, F.sum("size").over(slice_window))
    with_offsets = join_null_safe(local_totals, offsets, [*keys, "range"])
    return with_offsets.withColumn(output, col(output) + col("offset")).drop(
        "range", "offset"
    )


def _with_targets(sizes: DataFrame, targets: DataFrame) -> DataFrame:
    """Join source targets to documents, broadcasting or salting to avoid skew from a dominant source."""
    if targets.count() <= MAX_BROADCAST_SOURCES:
        return join_null_safe(sizes, broadcast(targets), ["source"])
    # Wrap the join key in a struct to make the join null-safe.
    rows, lookup = (df.withColumn("queue", struct("source")) for df in (sizes, targets))
    return SaltedTable(rows, ["queue"]).join(lookup.drop("source")).drop("queue")


def _document_key_columns(
    id_column: str, text_column: str, source_column: str
) -> list[Column]:
    content_hash = xxhash64(
        named(source_column).cast("string"), to_valid_text(text_column)
    )
    return [named(id_column).alias("id"), content_hash.alias("content")]


def document_sizes(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
) -> DataFrame:
    """Return one row per document with ``id``, a ``content`` hash, ``source`` and ``size`` in words.

    Null text has size 0, and null is a valid source or id. Rows are deduplicated by id, source and text.
    Other columns are ignored.
    """
    sizes = docs.select(
        *_document_key_columns(id_column, text_column, source_column),
        named(source_column).cast("string").alias("source"),
        regexp_count(to_valid_text(text_column), lit(WORD)).cast("long").alias("size"),
    )
    return staged(sizes.distinct(), "document-sizes")


def assign_cyclic_weights(sizes: DataFrame, pattern: Sequence[float]) -> DataFrame:
    """Assign the weights in ``pattern`` to sources round-robin, in code point order with nulls last."""
    ranked = add_row_numbers(
        sizes.select("source").distinct(), [asc_nulls_last("source")], "place"
    )
    weight = get(
        lit([float(weight) for weight in pattern]),
        ((col("place") - 1) % len(pattern)).cast("int"),
    )
    return ranked.select("source", weight.alias("weight"))


def compute_source_targets(
    sizes: DataFrame, weights: DataFrame, share: float = 1.0, max_repeats: int = 3
) -> DataFrame:
    """Allocate a ``share`` of all words by ``weight``, returning ``source``, ``source_size`` and ``target``.

    Targets are capped at ``max_repeats`` times the source size; the excess is redistributed by weight.
    ``weights`` must have one row per ``source``. A source without a positive weight has target 0.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    weighted = join_null_safe(
        totals, weights.filter(col("weight") > 0), ["source"], "left"
    )
    sources = staged(weighted.fillna({"weight": 0}), "sources")
    max_target = max_repeats * col("source_size")
    scale = 0.0
    prev_num_capped = None
    while True:
        is_capped = scale * col("weight") > max_target
        total_words, num_capped, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            count_if(is_capped),
            F.sum(when(is_capped, max_target).otherwise(0)),
            F.sum(when(~is_capped, col("weight"))),
        ).first()
        if num_capped == prev_num_capped or not uncapped_weight:
            break
        scale = max(scale, (share * total_words - capped_words) / uncapped_weight)
        prev_num_capped = num_capped
    return sources.select(
        "source",
        "source_size",
        least(scale * col("weight"), max_target).alias("target"),
    )


def build_fair_queue_mix(
    sizes: DataFrame, targets: DataFrame, seed: int = 0
) -> DataFrame:
    """Return one row per sampled document occurrence, with ``epoch``, ``finish_time`` and ``words_so_far``.

    Whole documents are selected in ``words_so_far`` order, up to the sum of the targets. Each source deviates
    from its target by less than one of its documents. Documents with no words are excluded. The result is
    deterministic for the given rows and seed: ties in finish time are broken by the documents' shuffle keys.
    """
    budget = round(targets.agg(F.sum("target")).first()[0] or 0)
    eligible = _with_targets(sizes.filter("size > 0"), targets.filter("target > 0"))
    epochs = sequence(lit(1), ceil(col("target") / col("source_size")).cast("int"))
    queued = eligible.select(
        *DOCUMENT_KEYS, "source", "size", "target", explode(epochs).alias("epoch")
    )
    queued = queued.withColumn("draw", xxhash64(lit(seed), "epoch", *DOCUMENT_KEYS))
    queued = _with_cumulative_size(
        queued, ["epoch", "draw", *DOCUMENT_KEYS], "source_words", ["source"]
    )
    selected = queued.filter(col("source_words") - col("size") < col("target"))
    scheduled = selected.withColumn(
        "finish_time", col("source_words") / col("target")
    ).drop("source_words", "target")
    merged = _with_cumulative_size(
        scheduled, ["finish_time", "draw", *DOCUMENT_KEYS], "words_so_far"
    )
    return merged.filter(col("words_so_far") <= budget).drop("draw")


def build_mix_report(sizes: DataFrame, targets: DataFrame, mix: DataFrame) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` (sampled words, including repeats) to each row of ``sizes``."""
    sampled_words = mix.groupBy(*DOCUMENT_KEYS).agg(F.sum("size").alias("taken"))
    return join_null_safe(
        _with_targets(sizes, targets), sampled_words, DOCUMENT_KEYS, "left"
    ).fillna({"taken": 0})


def apply_mix(
    docs: DataFrame,
    mix: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    in_order: bool = False,
) -> DataFrame:
    """Return the rows of ``docs`` with all columns, once per occurrence in the mix.

    ``in_order`` range-sorts the rows into mix order, so each output file approximates the target source
    proportions. This requires an extra shuffle of the text data.
    """
    row = struct(*map(named, docs.columns)).alias("row")
    rows = docs.select(
        struct(*_document_key_columns(id_column, text_column, source_column)).alias(
            "document"
        ),
        row,
    )
    positions = mix.groupBy(struct(*DOCUMENT_KEYS).alias("document")).agg(
        collect_list("words_so_far").alias("places")
    )
    # Each task sends one row per document into the window's shuffle, which the join then reuses.
    row_number = F.row_number().over(Window.partitionBy("document").orderBy("document"))
    sampled = (
        rows.withColumn("copy", row_number)
        .filter("copy = 1")
        .join(positions, "document")
    )
    sampled = sampled.select("row", explode("places").alias("place"))
    return (sampled.orderBy("place") if in_order else sampled).select("row.*")
