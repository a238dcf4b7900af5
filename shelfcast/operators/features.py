"""Feature engineering for daily series. Lags count rows, not days, and exclude the current row's target."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    date_add,
    explode,
    lead,
    lit,
    sequence,
    when,
)

from shelfcast.functions.dates import calendar_parts
from shelfcast.functions.values import quote_identifier
from shelfcast.operators.series import series_window

LAGS = (1, 7, 30)
TRAILING_ROWS = 7
TRAILING_MEAN = f"rolling_mean_{TRAILING_ROWS}"
LAG_FEATURES = (*[f"lag_{lag}" for lag in LAGS], TRAILING_MEAN)

# Number of preceding rows needed to compute a row's features.
LOOKBACK_ROWS = max(*LAGS, TRAILING_ROWS)


def add_calendar_features(df: DataFrame, date_col: str) -> DataFrame:
    """Add ``dayofweek``, ``dayofyear``, ``weekofyear``, ``month`` and ``year``."""
    return df.withColumns(calendar_parts(col(date_col)))


def add_lag_features(
    daily_df: DataFrame,
    target: str,
    date_col: str,
    keys: Sequence[str] = (),
    lags: Sequence[int] = LAGS,
) -> DataFrame:
    """Add ``lag_<k>``: the target ``k`` rows earlier in the series."""
    window = series_window(date_col, keys)
    return daily_df.withColumns(
        {f"lag_{lag}": F.lag(target, lag).over(window) for lag in lags}
    )


def add_trailing_mean(
    daily_df: DataFrame,
    target: str,
    date_col: str,
    keys: Sequence[str] = (),
    window_size: int = TRAILING_ROWS,
) -> DataFrame:
    """Add ``rolling_mean_<window_size>``: the mean target over that many preceding rows, or null if any is missing."""
    trailing_window = series_window(date_col, keys).rowsBetween(-window_size, -1)
    mean = when(
        count(target).over(trailing_window) == window_size,
        avg(target).over(trailing_window),
    )
    return daily_df.withColumn(f"rolling_mean_{window_size}", mean)


def add_history_features(
    daily_df: DataFrame, target: str, date_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add the standard lags and trailing mean, keeping the warm-up rows where they are null."""
    return add_trailing_mean(
        add_lag_features(daily_df, target, date_col, keys), target, date_col, keys
    )


def drop_incomplete(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Drop rows with a null or NaN in any of ``columns`` (all columns by default)."""
    return df.dropna(
        subset=[
            quote_identifier(name)
            for name in (df.columns if columns is None else columns)
        ]
    )


def build_feature_table(
    daily_df: DataFrame, target: str, date_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Add the calendar and history features, then drop warm-up rows and other incomplete rows."""
    return drop_incomplete(
        add_history_features(
            add_calendar_features(daily_df, date_col), target, date_col, keys
        )
    )


def get_feature_names(
    features_df: DataFrame, target: str, date_col: str, keys: Sequence[str] = ()
) -> list[str]:
    """Return all column names except the keys, date and target, in schema order."""
    return [
        name for name in features_df.columns if name not in (*keys, date_col, target)
    ]


def select_features(
    features_df: DataFrame, target: str, date_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Reorder the columns as keys, date, target and then the features in model order."""
    return features_df.select(
        *keys, date_col, target, *get_feature_names(features_df, target, date_col, keys)
    )


def build_next_day_features(
    daily_df: DataFrame, target: str, date_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Build features for the day after each series ends, carrying forward the last day's other inputs.

    The new day is appended to the series and passed through ``build_feature_table``, so features
    are computed identically for training and inference.
    """
    flagged_df = daily_df.withColumn(
        "_is_last", lead(date_col).over(series_window(date_col, keys)).isNull()
    )
    extended_df = flagged_df.withColumn(
        "_days_ahead", explode(sequence(lit(0), col("_is_last").cast("int")))
    )
    features_df = build_feature_table(
        extended_df.withColumn(date_col, date_add(date_col, col("_days_ahead"))),
        target,
        date_col,
        keys,
    )
    return features_df.filter(col("_days_ahead") == 1).drop(
        target, "_is_last", "_days_ahead"
    )
