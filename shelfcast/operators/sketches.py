"""Approximate profiling with fixed-size sketches, for tables too large for exact counts."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    struct,
    when,
    xxhash64,
)

from shelfcast.execution import with_columns_once
from shelfcast.functions.values import name_at, named, nan_to_null
from shelfcast.operators.frequencies import unpivot_as_text

# A HyperLogLog sketch with 2^14 registers has a standard error of 0.8% and takes about 8 kB.
DISTINCT_SKETCH_BITS = 14

# The count error of a frequent-items sketch that tracks k values is at most this factor times n_rows / k.
_FREQUENT_ITEMS_ERROR = 3.5


def build_distinct_sketches(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str] = ()
) -> DataFrame:
    """Return ``n_present`` and a mergeable HyperLogLog ``sketch`` of non-missing values per group and column."""
    # Hash first to support all data types and to count empty strings, which the sketch would otherwise ignore.
    hash_cols = {
        f"_hash_{index}": when(
            nan_to_null(df.schema[name]).isNotNull(), xxhash64(named(name))
        )
        for index, name in enumerate(columns)
    }
    summaries = [
        struct(
            lit(name).alias("column_name"),
            count(hash_col).alias("n_present"),
            hll_sketch_agg(hash_col, DISTINCT_SKETCH_BITS).alias("sketch"),
        )
        for name, hash_col in zip(columns, hash_cols, strict=True)
    ]
    sketches = (
        with_columns_once(df, hash_cols)
        .groupBy(*keys)
        .agg(array(summaries).alias("_summaries"))
    )
    return sketches.select(*keys, inline("_summaries"))


def estimate_distinct(sketches: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Merge sketches per group and column into ``n_present`` and ``approx_distinct``."""
    return sketches.groupBy(*keys, "column_name").agg(
        F.sum("n_present").alias("n_present"),
        least(hll_sketch_estimate(hll_union_agg("sketch")), F.sum("n_present")).alias(
            "approx_distinct"
        ),
    )


def find_frequent_values(
    df: DataFrame, columns: Sequence[str], share: float, error: float
) -> DataFrame:
    """Find values that make up at least ``share`` of a column's non-missing values, with approximate counts.

    There are no false negatives, and no value below ``share - error`` is returned. The count error is
    less than ``error`` times ``n_present``. Only sketches are shuffled, regardless of cardinality.
    """
    if not 0 < error < share <= 1:
        raise ValueError("Expected 0 < error < share <= 1")
    k = math.ceil(1 / (share - error))
    max_items_tracked = max(k, math.ceil(2 * _FREQUENT_ITEMS_ERROR / error))
    top_k = call_function(
        "approx_top_k", col("value_text"), lit(k), lit(max_items_tracked)
    )
    top_k_df = (
        unpivot_as_text(df, columns)
        .groupBy("column_index")
        .agg(count("*").alias("n_present"), top_k.alias("top"))
    )
    candidates = top_k_df.select(
        "column_index", "n_present", inline("top").alias("value_text", "approx_count")
    )
    return candidates.filter(
        col("approx_count") >= col("n_present") * (share - error / 2)
    ).select(
        name_at(columns, col("column_index")).alias("column_name"),
        "value_text",
        "n_present",
        "approx_count",
    )
