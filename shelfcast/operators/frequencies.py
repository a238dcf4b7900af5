"""Frequency tables for bar charts and histograms."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    floor,
    least,
    lit,
    posexplode,
    sequence,
)
from pyspark.sql.types import IntegralType, StructField

from shelfcast.functions.values import finite, name_at, named, nan_to_null
from shelfcast.operators.ranking import add_row_numbers
from shelfcast.sources.scratch import checkpointed

# Empty bins are generated in blocks of this size, so a large gap caused by an outlier is spread across tasks.
BINS_PER_BLOCK = 65_536


def unpivot_as_text(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot ``columns`` into ``column_index`` and ``value_text``, dropping nulls and NaNs."""
    string_values = array(
        [nan_to_null(df.schema[name]).cast("string") for name in columns]
    )
    return df.select(
        posexplode(string_values).alias("column_index", "value_text")
    ).filter(col("value_text").isNotNull())


def value_counts(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows per non-missing value in each column. ``place`` ranks values by descending count, then by text."""
    counts_df = (
        unpivot_as_text(df, columns)
        .groupBy("column_index", "value_text")
        .agg(count("*").alias("n"))
    )
    ranked_df = add_row_numbers(
        counts_df, [desc("n"), "value_text"], "place", ["column_index"]
    )
    return ranked_df.select(
        name_at(columns, col("column_index")).alias("column_name"),
        "value_text",
        "n",
        "place",
    )


def two_way_counts(df: DataFrame, first: str, second: str) -> DataFrame:
    """Count rows for each observed pair of non-missing categories."""
    pairs_df = df.select(
        [nan_to_null(df.schema[name]).alias(name) for name in (first, second)]
    )
    non_null_df = pairs_df.filter(named(first).isNotNull() & named(second).isNotNull())
    return non_null_df.groupBy(named(first), named(second)).agg(count("*").alias("n"))


def _bin_centre(field: StructField) -> Column:
    if isinstance(field.dataType, IntegralType):
        return named(field.name).cast("bigint")
    # Avoid floor(value + 0.5), which would round the largest double below 0.5 into the next bin.
    value = finite(named(field.name))
    return floor(value) + (value - floor(value) >= 0.5).cast("bigint")


def compute_discrete_histogram(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count values in unit-width bins centred on integers, rounding halves up.

    The result includes every bin between a column's minimum and maximum, including empty bins.
    """
    bin_centres = array([_bin_centre(df.schema[name]) for name in columns])
    binned_df = df.select(
        posexplode(bin_centres).alias("column_index", "bin_centre")
    ).dropna()
    counts_df = checkpointed(
        binned_df.groupBy("column_index", "bin_centre").agg(count("*").alias("n"))
    )

    bounds_df = counts_df.groupBy("column_index").agg(
        F.min("bin_centre").alias("low"), F.max("bin_centre").alias("high")
    )
    blocks_df = bounds_df.withColumn(
        "start", explode(sequence("low", "high", lit(BINS_PER_BLOCK)))
    )
    block_end = col("start") + least(
        col("high") - col("start"), lit(BINS_PER_BLOCK - 1)
    )
    empty_bins_df = blocks_df.repartition(
        df.sparkSession.sparkContext.defaultParallelism
    ).select(
        "column_index",
        explode(sequence("start", block_end)).alias("bin_centre"),
        lit(0).alias("n"),
    )
    histogram_df = (
        counts_df.unionByName(empty_bins_df)
        .groupBy("column_index", "bin_centre")
        .agg(F.sum("n").alias("n"))
    )
    return histogram_df.select(
        name_at(columns, col("column_index")).alias("column_name"), "bin_centre", "n"
    )
