"""Operations on daily time series.

Inputs must have one row per series and date, as produced by the aggregations in ``daily``. Each
window partition is then bounded by the date range, regardless of the raw row count. Without ``keys``
the whole table is a single series, so these functions must not be called on unaggregated data.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    explode,
    lag,
    last,
    lead,
    lit,
    sequence,
    when,
)

from shelfcast.functions.values import nan_to_null

HOLDOUT_ROWS = 30

# Minimum number of days required to fit a seasonal model.
MIN_SERIES_DAYS = 30


def series_window(date: str, keys: Sequence[str] = ()) -> WindowSpec:
    """Return the per-series window ordered by date. Operations that use it share one shuffle and sort."""
    return Window.partitionBy(*keys).orderBy(date)


def forward_fill(
    daily_df: DataFrame,
    columns: Sequence[str],
    date: str,
    keys: Sequence[str] = (),
    source_dates: Mapping[str, str] | None = None,
) -> DataFrame:
    """Forward-fill each column with its last non-missing value. Leading nulls remain and no dates are added.

    ``source_dates`` maps a filled column to a new column holding the date its value was observed.
    """
    cumulative_window = series_window(date, keys).rowsBetween(
        Window.unboundedPreceding, 0
    )
    fill_cols = {name: nan_to_null(daily_df.schema[name]) for name in columns}
    for name, output in (source_dates or {}).items():
        fill_cols[output] = when(fill_cols[name].isNotNull(), col(date))
    return daily_df.withColumns(
        {
            name: last(value, ignorenulls=True).over(cumulative_window)
            for name, value in fill_cols.items()
        }
    )


def zero_fill(
    daily_df: DataFrame, target: str, date: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Fill date gaps within each series with rows that have a target of 0 and are flagged ``is_added``.

    Other columns are null in the added rows.
    """
    gap_end = coalesce(
        date_sub(lead(date).over(series_window(date, keys)), 1), col(date)
    )
    gaps_df = daily_df.withColumn("_gap", datediff(gap_end, date))
    exploded_df = gaps_df.withColumn("_offset", explode(sequence(lit(0), "_gap")))
    is_added = col("_offset") > 0
    other_cols = [
        name for name in daily_df.columns if name not in (*keys, date, target)
    ]
    return exploded_df.withColumns(
        {
            date: date_add(date, col("_offset")),
            target: when(is_added, 0).otherwise(col(target)),
            **{name: when(~is_added, col(name)) for name in other_cols},
            "is_added": is_added,
        }
    ).drop("_gap", "_offset")


def count_missing_days(date: str) -> Column:
    """Return an aggregate expression counting the missing days between a series' first and last dates."""
    return datediff(F.max(date), F.min(date)) + 1 - count(date)


def series_status(date: str) -> Column:
    """Return an aggregate expression for the status: ``short``, ``gaps`` or ``ok`` (ready for a seasonal model)."""
    return (
        when(count(date) < MIN_SERIES_DAYS, "short")
        .when(count_missing_days(date) > 0, "gaps")
        .otherwise("ok")
    )


def assess_series_readiness(
    daily_df: DataFrame, target: str, date: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Report each series' date range, zero-sales days, gaps and ``series_status``."""
    gap_days = datediff(date, lag(date).over(series_window(date, keys))) - 1
    return (
        daily_df.withColumn("_gap", gap_days)
        .groupBy(*keys)
        .agg(
            F.min(date).alias("first_date"),
            F.max(date).alias("last_date"),
            count(date).alias("n_days"),
            count_if(col(target) == 0).alias("zero_days"),
            count_missing_days(date).alias("missing_days"),
            coalesce(F.max("_gap"), lit(0)).cast("bigint").alias("longest_gap"),
            series_status(date).alias("status"),
        )
    )


def mark_holdout_rows(
    daily_df: DataFrame, date: str, keys: Sequence[str] = (), n: int = HOLDOUT_ROWS
) -> DataFrame:
    """Flag the last ``n`` rows of each series with ``is_test``. Using ``lead`` avoids a descending sort."""
    return daily_df.withColumn(
        "is_test", lead(date, n).over(series_window(date, keys)).isNull()
    )
