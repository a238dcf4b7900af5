"""Mergeable summary statistics for numeric columns: counts, mean, variance, min and max.

Each summary stores the sum of squared deviations from its own mean, and summaries are merged with the
parallel variance algorithm of Chan, Golub and LeVeque (1979). Naive sums of squares would suffer from
catastrophic cancellation for large values.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    lit,
    posexplode,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from shelfcast.functions.values import finite, named


def unpivot_numeric(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Unpivot ``columns`` into rows of ``keys``, ``column_index`` and ``value``. Non-finite values become null."""
    values = array(*[finite(named(name)) for name in columns]).cast("array<double>")
    return df.select(*keys, posexplode(values).alias("column_index", "value"))


def summary_aggregates() -> list[Column]:
    """Return the aggregate expressions that summarise the ``value`` column."""
    n = count("value")
    return [
        n.alias("n"),
        (count("*") - n).alias("n_missing"),
        avg("value").alias("mean"),
        (var_pop("value") * n).alias("squared_deviations"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    ]


def sample_std() -> Column:
    """Return a summary's sample standard deviation: null for fewer than two values, exactly 0 if constant."""
    squared_deviations = when(col("min_value") == col("max_value"), 0.0).otherwise(
        col("squared_deviations")
    )
    return when(col("n") > 1, sqrt(squared_deviations / (col("n") - 1)))


def merge_summaries(
    summaries: DataFrame, keys: Sequence[str], sum_cols: Sequence[str] = ()
) -> DataFrame:
    """Merge summaries of disjoint subsets into one per group, also summing the columns in ``sum_cols``."""
    group_window = Window.partitionBy(*keys)
    n, mean = col("n"), col("mean")
    delta = mean - try_divide(
        F.sum(n * mean).over(group_window), F.sum(n).over(group_window)
    )
    recentred_df = summaries.withColumn(
        "squared_deviations", col("squared_deviations") + n * delta * delta
    )
    return recentred_df.groupBy(*keys).agg(
        F.sum(n).alias("n"),
        F.sum("n_missing").alias("n_missing"),
        try_divide(F.sum(n * mean), F.sum(n)).alias("mean"),
        F.sum("squared_deviations").alias("squared_deviations"),
        F.min("min_value").alias("min_value"),
        F.max("max_value").alias("max_value"),
        *[F.sum(name).alias(name) for name in sum_cols],
    )


def summarise_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the summary and ``n_distinct`` per group from distinct ``value`` rows with frequency ``weight``.

    Values with the same frequency are aggregated together. A group of n values has fewer than sqrt(2n) distinct weights.
    """
    partial_summaries = counts.groupBy(*keys, "weight").agg(
        *summary_aggregates(), count("value").alias("n_distinct")
    )
    weighted_cols = {
        name: col(name) * col("weight")
        for name in ("n", "n_missing", "squared_deviations")
    }
    return merge_summaries(
        partial_summaries.withColumns(weighted_cols), keys, ["n_distinct"]
    )


def compute_cumulative_summaries(
    summaries: DataFrame, period: str, keys: Sequence[str]
) -> DataFrame:
    """Merge each period's summary with those of all preceding periods in its group."""
    period_window = Window.partitionBy(*keys).orderBy(period)
    preceding_window = period_window.rowsBetween(Window.unboundedPreceding, -1)
    cumulative_window = period_window.rowsBetween(Window.unboundedPreceding, 0)
    n, mean = col("n"), col("mean")
    n_preceding = F.sum(n).over(preceding_window)
    delta = mean - try_divide(F.sum(n * mean).over(preceding_window), n_preceding)
    correction = coalesce(
        try_divide(delta * delta * n_preceding * n, n_preceding + n), lit(0.0)
    )
    return summaries.withColumn(
        "squared_deviations", col("squared_deviations") + correction
    ).select(
        period,
        *keys,
        F.sum(n).over(cumulative_window).alias("n"),
        F.sum("n_missing").over(cumulative_window).alias("n_missing"),
        try_divide(
            F.sum(n * mean).over(cumulative_window), F.sum(n).over(cumulative_window)
        ).alias("mean"),
        F.sum("squared_deviations").over(cumulative_window).alias("squared_deviations"),
        F.min("min_value").over(cumulative_window).alias("min_value"),
        F.max("max_value").over(cumulative_window).alias("max_value"),
    )
