"""One-hot encoding. Categories are sorted by value, so the encoding is independent of frequency and row order."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_insert, array_repeat, col, concat, lit, when

from shelfcast.functions.values import named, nan_to_null, deduplicate_column_names
from shelfcast.operators.ranking import add_row_numbers

# Maximum number of indicator columns inferred by ``one_hot_encode``. ``one_hot_flags`` has no such limit.
MAX_INDICATOR_COLUMNS = 10_000


def _get_distinct_values(df: DataFrame, column: str) -> DataFrame:
    return (
        df.select(nan_to_null(df.schema[column]).alias("category")).dropna().distinct()
    )


def get_sorted_categories(df: DataFrame, column: str) -> list:
    """Return a column's sorted distinct values. Raise ValueError if there are more than ``MAX_INDICATOR_COLUMNS``."""
    category_rows = _get_distinct_values(df, column).take(MAX_INDICATOR_COLUMNS + 1)
    if len(category_rows) > MAX_INDICATOR_COLUMNS:
        raise ValueError(
            f"{column} has too many categories for one column each; use one_hot_flags"
        )
    return sorted(value for (value,) in category_rows)


def one_hot_encode(
    df: DataFrame,
    column: str,
    categories: Sequence | None = None,
    drop_first: bool = True,
) -> DataFrame:
    """Replace a column with one 0/1 column ``<column>_<value>`` per category. Nulls are encoded as all zeros."""
    categories = get_sorted_categories(df, column) if categories is None else categories
    encoded_categories = categories[1:] if drop_first else categories
    indicator_names = deduplicate_column_names(
        f"{column}_{value}" for value in encoded_categories
    )
    indicator_cols = [
        named(column).eqNullSafe(value).cast("bigint").alias(name)
        for value, name in zip(encoded_categories, indicator_names, strict=True)
    ]
    return df.select(
        *[named(name) for name in df.columns if name != column], *indicator_cols
    )


def build_indicator_table(df: DataFrame, column: str) -> DataFrame:
    """Build a lookup of ``indicator_no`` (1-based), ``category`` and ``indicator`` name, dropping the first category."""
    ranked_df = add_row_numbers(_get_distinct_values(df, column), ["category"], "place")
    return ranked_df.filter(col("place") > 1).select(
        (col("place") - 1).alias("indicator_no"),
        "category",
        concat(lit(f"{column}_"), col("category").cast("string")).alias("indicator"),
    )


def one_hot_flags(
    df: DataFrame, column: str, indicators_df: DataFrame, output: str
) -> DataFrame:
    """Add the one-hot array ``output`` and the name of the active ``indicator``.

    ``indicators_df`` should be a stored result of ``build_indicator_table``: Spark has size statistics
    for a stored table and broadcasts it only if it is small.
    """
    n_indicators = indicators_df.count()
    zero = lit(0).cast("bigint")
    position = col("indicator_no").cast("int")
    flags = when(position.isNull(), array_repeat(zero, n_indicators)).otherwise(
        array_insert(array_repeat(zero, n_indicators - 1), position, zero + 1)
    )
    lookup_df = indicators_df.withColumnRenamed("category", "_category")
    joined_df = df.join(lookup_df, named(column) == col("_category"), "left")
    return joined_df.select(*map(named, df.columns), flags.alias(output), "indicator")
