"""Column profiling for any table: data types, missing values, distinct counts and summary statistics."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    inline,
    isnotnull,
    lit,
    percentile_approx,
    posexplode,
    struct,
    when,
)
from pyspark.sql.types import (
    DataType,
    DoubleType,
    FloatType,
    IntegralType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from shelfcast.functions.values import finite, name_at, named, nan_to_null, sum_or_zero
from shelfcast.operators.joins import join_null_safe
from shelfcast.operators.quantiles import (
    compute_weighted_quantiles,
    compute_exact_quantiles,
    build_log_histogram,
)
from shelfcast.operators.sketches import build_distinct_sketches, estimate_distinct
from shelfcast.operators.summaries import (
    merge_summaries,
    unpivot_numeric,
    sample_std,
    summarise_counts,
    summary_aggregates,
)
from shelfcast.sources.scratch import staged
from shelfcast.sources.tables import create_metadata_df

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}
STATISTICS = ("mean", "std", "min_value", *QUARTILES, "max_value")

# The relative rank error of approximate quartiles is at most 1 / QUARTILE_ACCURACY.
QUARTILE_ACCURACY = 2_000

_TYPE_FAMILIES = (
    (IntegralType, "integer"),
    ((FloatType, DoubleType), "float"),
    (StringType, "text"),
    ((TimestampType, TimestampNTZType), "timestamp"),
)


def _get_type_family(data_type: DataType) -> str:
    return next(
        (name for types, name in _TYPE_FAMILIES if isinstance(data_type, types)),
        data_type.typeName(),
    )


def get_numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns in schema order."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def select_numeric(df: DataFrame) -> DataFrame:
    """Select only the numeric columns."""
    return df.select([named(name) for name in get_numeric_columns(df)])


def get_column_types(df: DataFrame) -> DataFrame:
    """Return ``column_no``, ``column_name`` and ``data_type`` for each column without scanning the data."""
    rows = [
        (column_no, field.name, _get_type_family(field.dataType))
        for column_no, field in enumerate(df.schema, 1)
    ]
    return create_metadata_df(
        df.sparkSession, rows, "column_no bigint, column_name string, data_type string"
    )


def get_table_info(df: DataFrame) -> DataFrame:
    """Return each column's type and its total, non-missing and missing (null or NaN) counts."""
    counts = df.agg(
        count("*").alias("n_rows"),
        array([count(nan_to_null(field)) for field in df.schema]).alias("n"),
    )
    index = col("index")
    return counts.select("n_rows", posexplode("n").alias("index", "n_present")).select(
        (index + 1).cast("bigint").alias("column_no"),
        name_at(df.columns, index).alias("column_name"),
        name_at([_get_type_family(field.dataType) for field in df.schema], index).alias(
            "data_type"
        ),
        "n_rows",
        "n_present",
        (col("n_rows") - col("n_present")).alias("n_missing"),
    )


def count_nulls(df: DataFrame) -> DataFrame:
    """Count the null or NaN values in each column."""
    return get_table_info(df).select("column_name", "n_missing")


def _add_column_names(
    stats: DataFrame,
    columns: Sequence[str],
    keys: Sequence[str],
    count_cols: Sequence[str],
) -> DataFrame:
    """Add ``column_name``. Without keys, return one row per column, even for an empty table."""
    if not keys:
        indexes = stats.sparkSession.range(0, len(columns), 1, 1).select(
            col("id").cast("int").alias("column_index")
        )
        stats = indexes.join(broadcast(stats), "column_index", "left").fillna(
            0, list(count_cols)
        )
    return stats.withColumn("column_name", name_at(columns, col("column_index")))


def _count_column_values(
    df: DataFrame, columns: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Compute value counts per column, returning ``n``, ``is_present`` and ``number`` (finite or null).

    Columns are unpivoted into one value column per data type, so values keep their type and compare
    exactly. The width of a shuffled row therefore depends on the number of types, whereas multiple
    ``count_distinct`` calls in one aggregation would make it as wide as the table.
    """
    fields = [df.schema[name] for name in columns]
    value_cols = {
        f"_slot_{index}": dtype
        for index, dtype in enumerate(dict.fromkeys(field.dataType for field in fields))
    }
    typed_nulls = {
        name: lit(None).cast(dtype).alias(name) for name, dtype in value_cols.items()
    }
    structs = [
        struct(
            lit(index).alias("column_index"),
            *[
                (
                    nan_to_null(field).alias(name)
                    if field.dataType == dtype
                    else typed_nulls[name]
                )
                for name, dtype in value_cols.items()
            ],
        )
        for index, field in enumerate(fields)
    ]
    value_counts = (
        df.select(*keys, inline(array(structs)))
        .groupBy(*keys, "column_index", *value_cols)
        .count()
    )
    numeric_values = [
        finite(col(name))
        for name, dtype in value_cols.items()
        if isinstance(dtype, NumericType)
    ]
    return value_counts.select(
        *keys,
        "column_index",
        col("count").alias("n"),
        greatest(lit(False), *map(isnotnull, value_cols)).alias("is_present"),
        coalesce(*numeric_values, lit(None).cast("double")).alias("number"),
    )


def count_distinct_values(
    df: DataFrame, keys: Sequence[str] = (), exact: bool = True
) -> DataFrame:
    """Return ``n_distinct`` per group and column, excluding null and NaN.

    With ``exact=False``, counts are approximate (about 1% error) and no raw values are shuffled.
    """
    columns = [name for name in df.columns if name not in keys]
    if not exact:
        estimates = estimate_distinct(build_distinct_sketches(df, columns, keys), keys)
        return estimates.select(
            *keys, "column_name", col("approx_distinct").alias("n_distinct")
        )
    value_counts = _count_column_values(df, columns, keys)
    distinct_counts = value_counts.groupBy(*keys, "column_index").agg(
        count_if("is_present").alias("n_distinct")
    )
    return _add_column_names(distinct_counts, columns, keys, ["n_distinct"]).select(
        *keys, "column_name", "n_distinct"
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Compute row, missing and distinct counts per column, plus numeric min, mean and max, in one scan."""
    n, numeric_value = col("n"), col("number")
    stats = (
        _count_column_values(df, df.columns, ())
        .groupBy("column_index")
        .agg(
            F.sum(n).alias("n_rows"),
            sum_or_zero(when(~col("is_present"), n)).alias("n_missing"),
            count_if("is_present").alias("n_distinct"),
            F.min(numeric_value).alias("min_value"),
            (
                F.sum(numeric_value * n) / F.sum(when(numeric_value.isNotNull(), n))
            ).alias("mean"),
            F.max(numeric_value).alias("max_value"),
        )
    )
    return _add_column_names(
        stats, df.columns, (), ["n_rows", "n_missing", "n_distinct"]
    ).select(
        (col("column_index") + 1).cast("bigint").alias("column_no"),
        "column_name",
        *stats.columns[1:],
    )


def describe_numeric(
    df: DataFrame, keys: Sequence[str] = (), exact: bool = True
) -> DataFrame:
    """Compute counts, mean, sample standard deviation, min, max and quartiles per group and numeric column.

    Null, NaN and infinite values count as missing. Exact quartiles are interpolated and require a
    second pass over the table; approximate quartiles do not. All other statistics are always exact.
    """
    columns = [name for name in get_numeric_columns(df) if name not in keys]
    values = unpivot_numeric(df, columns, keys)
    group_keys = [*keys, "column_index"]
    if exact:
        histogram = build_log_histogram(values, group_keys)
        quartiles = compute_exact_quantiles(values, group_keys, QUARTILES, histogram)
        stats = join_null_safe(
            merge_summaries(histogram, group_keys), quartiles, group_keys, "left"
        )
    else:
        approx_quartiles = percentile_approx(
            "value", list(QUARTILES.values()), QUARTILE_ACCURACY
        )
        stats = values.groupBy(*group_keys).agg(
            *summary_aggregates(),
            *[
                approx_quartiles[index].alias(name)
                for index, name in enumerate(QUARTILES)
            ],
        )
    stats = _add_column_names(
        stats.withColumn("std", sample_std()), columns, keys, ["n", "n_missing"]
    )
    return stats.select(*keys, "column_name", "n", "n_missing", *STATISTICS)


def profile_numeric_columns(df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute the exact ``describe_numeric`` statistics plus ``n_distinct`` in one scan of the table.

    Distinct counts already require value counts, so all other statistics are derived from those.
    """
    columns = [name for name in get_numeric_columns(df) if name not in keys]
    group_keys = [*keys, "column_index"]
    counts = (
        unpivot_numeric(df, columns, keys)
        .groupBy(*group_keys, "value")
        .agg(count("*").alias("weight"))
    )
    counts = staged(counts, "value-counts")
    stats = join_null_safe(
        summarise_counts(counts, group_keys),
        compute_weighted_quantiles(counts, group_keys, QUARTILES),
        group_keys,
        "left",
    )
    stats = _add_column_names(
        stats.withColumn("std", sample_std()),
        columns,
        keys,
        ["n", "n_missing", "n_distinct"],
    )
    return stats.select(
        *keys, "column_name", "n", "n_missing", "n_distinct", *STATISTICS
    )
