"""Aggregate raw rows to one row per series and day.

Every roll-up partially aggregates before the shuffle, so even a heavily skewed series is reduced to
a few rows per day. Rows with a null date or key are dropped, and rows are not deduplicated.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    col,
    count,
    lit,
    posexplode,
    struct,
    try_divide,
    when,
)

from shelfcast.functions.values import (
    all_not_null,
    finite,
    name_at,
    nan_to_null,
    sum_or_zero,
)
from shelfcast.operators.series import forward_fill


def _group_by_day(
    df: DataFrame, date: str, keys: Sequence[str], category_cols: Sequence[str] = ()
) -> GroupedData:
    category_exprs = [
        nan_to_null(df.schema[name]).alias(name) for name in category_cols
    ]
    return df.filter(all_not_null([*keys, date])).groupBy(*keys, date, *category_exprs)


def _add_category_counts(
    partials_df: DataFrame, category_cols: Sequence[str], day_keys: Sequence[str]
) -> DataFrame:
    """Add the daily row count of each category value. With a single category column, this is just ``n_rows``."""
    if len(category_cols) == 1:
        return partials_df.withColumn(f"{category_cols[0]}_votes", col("n_rows"))
    return partials_df.withColumns(
        {
            f"{name}_votes": F.sum("n_rows").over(Window.partitionBy(*day_keys, name))
            for name in category_cols
        }
    )


def _mode_expr(name: str) -> Column:
    sort_key = struct((-col(f"{name}_votes")).alias("rank"), col(name).alias("value"))
    return F.min(when(col(name).isNotNull(), sort_key))["value"].alias(name)


@dataclass(frozen=True)
class DailyRollup:
    """Daily aggregation spec: the sum of ``target``, the mean of each of ``means`` and the mode of each of ``modes``.

    Aggregation has two phases. ``tally`` computes partial sums and counts per day and combination of mode
    values, which needs only a hash aggregate and can be merged with later batches. ``settle`` finalises them.
    """

    target: str
    means: Sequence[str]
    modes: Sequence[str]
    date: str
    keys: Sequence[str] = ()

    @property
    def day(self) -> list[str]:
        """The key columns that identify a daily row."""
        return [*self.keys, self.date]

    @property
    def additive(self) -> list[str]:
        """The partial aggregate columns that can be summed across batches."""
        return [
            "n_rows",
            self.target,
            *[f"{name}_{suffix}" for name in self.means for suffix in ("sum", "count")],
        ]

    def tally(self, df: DataFrame) -> DataFrame:
        """Compute partial sums and counts. NaN is treated as missing, as are infinities in the ``means`` columns."""
        aggs = [count("*"), sum_or_zero(nan_to_null(df.schema[self.target]))]
        aggs += [
            agg_fn(finite(col(name)))
            for name in self.means
            for agg_fn in (F.sum, count)
        ]
        return _group_by_day(df, self.date, self.keys, self.modes).agg(
            *[expr.alias(name) for expr, name in zip(aggs, self.additive, strict=True)]
        )

    def _partitioned(self, partials_df: DataFrame) -> DataFrame:
        # Partitioning by series lets the usual downstream window functions run without another shuffle.
        # Free text can have one distinct value per row, so also partition by date if a mode column is a string.
        has_string_mode = any(
            dict(partials_df.dtypes)[name] == "string" for name in self.modes
        )
        return partials_df.repartition(
            *(self.day if has_string_mode or not self.keys else self.keys)
        )

    def add_up(self, partials_df: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Merge the partial aggregates of several batches, also computing any ``extra_aggs``."""
        sums = [F.sum(name).alias(name) for name in self.additive]
        return (
            self._partitioned(partials_df)
            .groupBy(*self.day, *self.modes)
            .agg(*sums, *extra_aggs)
        )

    def settle(self, partials_df: DataFrame, *extra_aggs: Column) -> DataFrame:
        """Finalise partial aggregates into daily rows with ``n_rows``, the sum, means, modes and any ``extra_aggs``."""
        counts_df = _add_category_counts(
            self._partitioned(partials_df), self.modes, self.day
        )
        return counts_df.groupBy(*self.day).agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum(self.target).alias(self.target),
            *[
                try_divide(F.sum(f"{name}_sum"), F.sum(f"{name}_count")).alias(name)
                for name in self.means
            ],
            *map(_mode_expr, self.modes),
            *extra_aggs,
        )


def compute_daily_sum(
    df: DataFrame, target: str, date: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Sum the target per series and day, returning 0 where all values are missing."""
    return _group_by_day(df, date, keys).agg(
        sum_or_zero(nan_to_null(df.schema[target])).alias(target)
    )


def compute_daily_mean(
    df: DataFrame, columns: Sequence[str], date: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute the unweighted mean of each column's finite values per series and day."""
    return _group_by_day(df, date, keys).agg(
        *[avg(finite(col(name))).alias(name) for name in columns]
    )


def compute_daily_mode(
    df: DataFrame, columns: Sequence[str], date: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute each column's mode per series and day, ignoring missing values and taking the smallest on ties."""
    day_keys = [*keys, date]
    partials_df = _group_by_day(df, date, keys, columns).agg(count("*").alias("n_rows"))
    return (
        _add_category_counts(partials_df.repartition(*day_keys), columns, day_keys)
        .groupBy(*day_keys)
        .agg(*map(_mode_expr, columns))
    )


def build_daily_table(
    df: DataFrame,
    target: str,
    mean_cols: Sequence[str],
    mode_cols: Sequence[str],
    date: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute the daily sum, means and modes in a single scan, then forward-fill missing values."""
    rollup = DailyRollup(target, mean_cols, mode_cols, date, keys)
    return forward_fill(
        rollup.settle(rollup.tally(df)).drop("n_rows"),
        [*mean_cols, *mode_cols],
        date,
        keys,
    )


def compute_daily_sum_by_level(
    df: DataFrame, target: str, date: str, levels: Mapping[str, str | None]
) -> DataFrame:
    """Compute daily row counts and sums at several hierarchy levels with one scan and one shuffle.

    ``levels`` maps each ``series_level`` to its id column, or to None to aggregate all rows under id 0.
    """
    series_ids = array([lit(0) if key is None else col(key) for key in levels.values()])
    exploded_df = df.filter(all_not_null([date])).select(
        date, target, posexplode(series_ids).alias("_level", "series_id")
    )
    sums_df = _group_by_day(exploded_df, date, ["_level", "series_id"]).agg(
        count("*").alias("n_rows"),
        sum_or_zero(nan_to_null(df.schema[target])).alias(target),
    )
    return sums_df.select(
        name_at(list(levels), col("_level")).alias("series_level"), *sums_df.columns[1:]
    )
