"""Exact quantiles without a global sort or collecting a column into a single task.

Spark's ``percentile`` keeps every distinct value of a group in one buffer. This module instead uses
a histogram with exact counts to find the bins (``cells``) that contain the target ranks. Each further
pass filters to the values in those bins and subdivides them, until every bin has one distinct value.
For uniformly distributed data, one such pass handles about ten million values per group, and two
handle about a hundred billion. Each bin tracks its count ``n`` and its rank offset ``below``, the
number of smaller values in its group.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    floor,
    greatest,
    lit,
    log2,
    signum,
    when,
)

from shelfcast.operators.joins import join_null_safe
from shelfcast.operators.summaries import summary_aggregates
from shelfcast.sources.scratch import checkpointed

BINS_PER_DOUBLING = 32
PIECES_PER_CELL = 16_384
# Bins with at most this many values are split directly into their distinct values.
MAX_LISTED_VALUES = 200_000
MAX_BROADCAST_CELLS = 200_000


def _magnitude(column: str) -> Column:
    return floor(log2(F.abs(column)) * BINS_PER_DOUBLING).alias("_magnitude")


def _aggregate_by_log_bin(
    values: DataFrame, keys: Sequence[str], aggregates: Sequence[Column]
) -> DataFrame:
    bins = values.groupBy(*keys, signum("value").alias("_sign"), _magnitude("value"))
    return bins.agg(*aggregates).drop("_sign", "_magnitude")


def build_log_histogram(values: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Summarise ``value`` per group in logarithmic bins, which need no prior knowledge of its range."""
    return checkpointed(_aggregate_by_log_bin(values, keys, summary_aggregates()))


def _position(probability: float) -> Column:
    return (col("group_size") - 1) * probability


def _contains_rank(rank: Column) -> Column:
    return (col("below") <= rank) & (rank < col("below") + col("n"))


def _select_quantile_bins(
    cells: DataFrame, keys: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    rank_filters = [
        _contains_rank(round_fn(_position(p)))
        for p in probabilities
        for round_fn in (floor, ceil)
    ]
    return cells.filter(greatest(*rank_filters)).select(
        *keys, "group_size", "below", "n", "min_value", "max_value"
    )


def _split_bins(
    values: DataFrame, cells: DataFrame, keys: Sequence[str], n_bins: int
) -> DataFrame:
    """Split small bins into their distinct values and large bins into equal-width sub-bins."""
    if n_bins <= MAX_BROADCAST_CELLS:
        joined_df = join_null_safe(values, broadcast(cells), keys)
    else:
        # Pre-aggregate values and add the log bin to the join key to spread a skewed group across tasks.
        value_counts = values.groupBy(*keys, "value", _magnitude("value")).agg(
            F.sum("weight").alias("weight")
        )
        joined_df = join_null_safe(
            value_counts,
            cells.select("*", _magnitude("min_value")),
            [*keys, "_magnitude"],
        )
    value = col("value")
    bin_min = col("min_value")
    bin_max = col("max_value")
    sub_bin_key = when(col("n") <= MAX_LISTED_VALUES, value).otherwise(
        floor((value - bin_min) / (bin_max - bin_min) * PIECES_PER_CELL)
    )
    sub_bins = (
        joined_df.filter(value.between(bin_min, bin_max))
        .groupBy(*keys, "group_size", "below", sub_bin_key.alias("piece"))
        .agg(
            F.sum("weight").alias("n"),
            F.min(value).alias("min_value"),
            F.max(value).alias("max_value"),
        )
    )
    bin_window = Window.partitionBy(*keys, "below").orderBy("piece")
    return sub_bins.withColumn(
        "below", col("below") + F.sum("n").over(bin_window) - col("n")
    )


def _interpolate_quantile(probability: float) -> Column:
    position = _position(probability)
    lower = F.max(when(_contains_rank(floor(position)), col("min_value")))
    upper = F.max(when(_contains_rank(ceil(position)), col("min_value")))
    fraction = F.max(position - floor(position))
    return when(lower == upper, lower).otherwise(
        lower * (1 - fraction) + upper * fraction
    )


def compute_exact_quantiles(
    values: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float],
    histogram: DataFrame | None = None,
) -> DataFrame:
    """Compute linearly interpolated quantiles of ``value`` for each group with non-null values.

    ``value`` must be finite or null. ``quantiles`` maps output columns to probabilities.
    ``values`` is read more than once, so it should be a plain scan. Pass its
    ``build_log_histogram`` result as ``histogram`` to save one pass.
    """
    histogram = build_log_histogram(values, keys) if histogram is None else histogram
    return _refine_quantiles(
        values.withColumn("weight", lit(1)), keys, quantiles, histogram
    )


def compute_weighted_quantiles(
    counts: DataFrame, keys: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute quantiles like ``compute_exact_quantiles``, with ``weight`` as the frequency of each ``value``."""
    bin_aggs = (
        F.sum("weight").alias("n"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    )
    return _refine_quantiles(
        counts,
        keys,
        quantiles,
        _aggregate_by_log_bin(counts.filter("value IS NOT NULL"), keys, bin_aggs),
    )


def _refine_quantiles(
    values: DataFrame,
    keys: Sequence[str],
    quantiles: Mapping[str, float],
    histogram: DataFrame,
) -> DataFrame:
    probabilities = list(quantiles.values())
    cumulative_window = Window.partitionBy(*keys).orderBy("min_value")
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    bins = histogram.filter(col("n") > 0).withColumns(
        {
            "group_size": F.sum("n").over(group_window),
            "below": F.sum("n").over(cumulative_window) - col("n"),
        }
    )
    quantile_bins = _select_quantile_bins(bins, keys, probabilities)

    needs_split = col("min_value") < col("max_value")
    resolved = False
    while not resolved:
        quantile_bins = checkpointed(quantile_bins)
        bins_to_split = quantile_bins.filter(needs_split)
        n_bins, max_bin_size = bins_to_split.agg(count("*"), F.max("n")).first()
        if n_bins:
            sub_bins = _select_quantile_bins(
                _split_bins(values, bins_to_split, keys, n_bins), keys, probabilities
            )
            quantile_bins = quantile_bins.filter(~needs_split).unionByName(sub_bins)
        resolved = not n_bins or max_bin_size <= MAX_LISTED_VALUES
    return quantile_bins.groupBy(*keys).agg(
        *[_interpolate_quantile(p).alias(name) for name, p in quantiles.items()]
    )
