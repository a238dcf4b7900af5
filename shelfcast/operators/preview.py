"""Previews of large tables: first rows, scatter plot points and uniform samples."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, lit, row_number, xxhash64

from shelfcast.functions.values import named, nan_to_null
from shelfcast.operators.joins import join_null_safe


def get_first_rows(df: DataFrame, order_by: Sequence[str], n: int = 5) -> DataFrame:
    """Return the first ``n`` rows by a unique sort key. Each task keeps its top ``n``, avoiding a global sort."""
    return df.orderBy(*map(named, order_by)).limit(n)


def scatter_points(
    df: DataFrame, x_col: str, y_col: str, order_by: Sequence[str], n: int
) -> DataFrame:
    """Return the first ``n`` rows as points: ``point_no``, the sort columns, ``x``, ``y_text`` and ``y_number``.

    A string ``y_col`` populates ``y_text`` and any other type populates ``y_number``, so charts can share one table.
    """
    is_string = dict(df.dtypes)[y_col] == "string"
    y_value = nan_to_null(df.schema[y_col])
    null_value = lit(None)
    sort_cols = [named(name) for name in order_by]
    return get_first_rows(df, order_by, n).select(
        row_number().over(Window.orderBy(*sort_cols)).cast("bigint").alias("point_no"),
        *sort_cols,
        nan_to_null(df.schema[x_col]).alias("x"),
        (y_value if is_string else null_value).cast("string").alias("y_text"),
        (null_value if is_string else y_value).cast("double").alias("y_number"),
    )


def sample_per_group(
    df: DataFrame, keys: Sequence[str], row_id_col: str, n: int, seed: int
) -> DataFrame:
    """Sample up to ``n`` rows uniformly from each group and add the group size as ``n_group``.

    Rows with the lowest hashes of the unique ``row_id_col`` are selected, so the sample is independent of
    row order and partitioning. Spark applies the limit in each task before the shuffle, which prevents
    skew from a large group. This only applies up to a configured threshold, so a larger ``n`` raises ValueError.
    """
    config_key = "spark.sql.optimizer.windowGroupLimitThreshold"
    if n > int(df.sparkSession.conf.get(config_key)):
        raise ValueError(f"Raise {config_key} to sample {n} rows per group")
    sample_window = Window.partitionBy(*keys).orderBy(
        xxhash64(lit(seed), row_id_col), row_id_col
    )
    sample_df = (
        df.withColumn("_draw", row_number().over(sample_window))
        .filter(col("_draw") <= n)
        .drop("_draw")
    )
    return join_null_safe(
        sample_df, df.groupBy(*keys).agg(count("*").alias("n_group")), keys
    )
