"""Pearson correlation matrices, feature-target correlations and autocorrelations.

Each row is exploded into column pairs and partially aggregated in the same stage. The generated code
stays small for any number of columns, and only one partial aggregate per pair and task is shuffled.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    posexplode,
    regr_count,
    signum,
    when,
)

from shelfcast.functions.metrics import pearson
from shelfcast.functions.values import finite, name_at, named
from shelfcast.operators.profile import get_numeric_columns
from shelfcast.operators.series import series_window
from shelfcast.operators.summaries import unpivot_numeric
from shelfcast.sources.tables import create_metadata_df

# Daily means of a constant differ by floating-point error, so treat a range below this as constant.
CONSTANT_TOLERANCE = 1e-9


def compute_correlation_matrix(df: DataFrame) -> DataFrame:
    """Compute the correlation of every ordered pair of numeric columns, using rows where both are finite."""
    columns = get_numeric_columns(df)
    values_df = df.select(
        array(*[finite(named(name)) for name in columns])
        .cast("array<double>")
        .alias("values")
    )
    pairs_df = (
        values_df.select("values", posexplode("values").alias("first", "x"))
        .filter(col("x").isNotNull())
        .select("first", "x", posexplode("values").alias("second", "y"))
        .filter((col("second") >= col("first")) & col("y").isNotNull())
    )
    coefficient = pearson(col("x"), col("y"))
    on_diagonal = col("first") == col("second")
    upper_triangle_df = pairs_df.groupBy("first", "second").agg(
        count("*").alias("n_pairs"),
        when(on_diagonal, signum(coefficient))
        .otherwise(coefficient)
        .alias("correlation"),
    )
    column_pairs_df = create_metadata_df(
        df.sparkSession,
        [
            (a, b, min(i, j), max(i, j))
            for i, a in enumerate(columns)
            for j, b in enumerate(columns)
        ],
        "column_a string, column_b string, first int, second int",
    )
    # Safe to broadcast: the upper triangle has one row per column pair, regardless of the input row count.
    matrix_df = column_pairs_df.join(
        broadcast(upper_triangle_df), ["first", "second"], "left"
    ).fillna(0, ["n_pairs"])
    return matrix_df.select("column_a", "column_b", "n_pairs", "correlation")


def compute_target_correlations(
    df: DataFrame, feature_cols: Sequence[str], target: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Correlate each ``feature`` with the target per group, using the ``n`` rows where both are finite."""
    long_df = unpivot_numeric(
        df.withColumn("_target", finite(named(target))),
        feature_cols,
        [*keys, "_target"],
    )
    value, label = col("value"), col("_target")
    stats_df = long_df.groupBy(*keys, "column_index").agg(
        count(value + label).alias("n"),
        pearson(value, label, CONSTANT_TOLERANCE).alias("correlation"),
    )
    return stats_df.select(
        *keys,
        name_at(feature_cols, col("column_index")).alias("feature"),
        "n",
        "correlation"
    )


def compute_autocorrelation(
    daily_df: DataFrame,
    target: str,
    date: str,
    keys: Sequence[str] = (),
    max_lag: int = 30,
) -> DataFrame:
    """Compute each series' autocorrelation at lags of 1 to ``max_lag`` rows."""
    window = series_window(date, keys)
    lags_df = daily_df.withColumn(
        "_lags",
        array([F.lag(target, lag).over(window) for lag in range(1, max_lag + 1)]),
    )
    pairs_df = lags_df.select(
        *keys, target, posexplode("_lags").alias("_index", "_earlier")
    )
    return pairs_df.groupBy(
        *keys, (col("_index") + 1).cast("bigint").alias("lag_rows")
    ).agg(
        regr_count(target, "_earlier").alias("n_pairs"),
        pearson(col(target), col("_earlier")).alias("correlation"),
    )
