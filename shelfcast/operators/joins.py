"""Joins on group and series keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe inner or left join. Null keys match each other, as they do in ``groupBy``."""
    right_key_aliases = {key: f"_right_{key}" for key in keys}
    # Plain equality produces a narrower join key, so use it for non-nullable columns.
    join_conditions = [
        (
            col(key).eqNullSafe(col(right_key))
            if left_df.schema[key].nullable
            else col(key) == col(right_key)
        )
        for key, right_key in right_key_aliases.items()
    ]
    return left_df.join(
        right_df.withColumnsRenamed(right_key_aliases), join_conditions, how
    ).drop(*right_key_aliases.values())


def align_series(
    base_df: DataFrame,
    other_dfs: Iterable[DataFrame],
    date_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Left join other daily DataFrames to ``base_df`` on the series keys and date."""
    return reduce(
        lambda left_df, right_df: left_df.join(right_df, [*keys, date_col], "left"),
        other_dfs,
        base_df,
    )


def compare_forecasts(
    actuals_df: DataFrame,
    forecast_dfs: Iterable[DataFrame],
    date_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Full outer join actuals and forecasts on the series keys and date, keeping unmatched dates."""
    return reduce(
        lambda left_df, right_df: left_df.join(right_df, [*keys, date_col], "full"),
        forecast_dfs,
        actuals_df,
    )
