"""Forecast evaluation against actuals, and naive baselines for benchmarking models."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    floor,
    get,
    inline,
    lag,
    lit,
    struct,
    when,
)

from shelfcast.functions.metrics import mape, mape_nonzero, rmse
from shelfcast.operators.features import LAG_FEATURES, add_history_features
from shelfcast.operators.joins import compare_forecasts
from shelfcast.operators.series import HOLDOUT_ROWS, mark_holdout_rows, series_window


def compute_error_metrics(
    df: DataFrame,
    actual_col: str,
    forecast_col: str,
    group_by: Sequence[Column | str] = (),
) -> DataFrame:
    """Compute ``n``, ``n_zero_actuals``, ``rmse``, ``mape`` and ``mape_nonzero``, skipping rows missing either value."""
    actual = col(actual_col)
    forecast = col(forecast_col)
    return (
        df.dropna(subset=[actual_col, forecast_col])
        .groupBy(*group_by)
        .agg(
            count("*").alias("n"),
            count_if(actual == 0).alias("n_zero_actuals"),
            rmse(actual, forecast).alias("rmse"),
            mape(actual, forecast).alias("mape"),
            mape_nonzero(actual, forecast).alias("mape_nonzero"),
        )
    )


def unpivot_series(
    df: DataFrame,
    series_names: Mapping[str, str],
    date_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Unpivot columns into ``series_name`` and ``value``. ``series_names`` maps each column to its series name."""
    series_structs = [
        struct(
            lit(name).alias("series_name"), col(column).cast("double").alias("value")
        )
        for column, name in series_names.items()
    ]
    # Unlike unpivot, a generator preserves partitioning, so grouping by series needs no extra shuffle.
    return df.select(*keys, date_col, inline(array(series_structs)))


def compute_model_metrics(
    comparison_df: DataFrame,
    actual_col: str,
    model_names: Mapping[str, str],
    date_col: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Compute ``n``, ``rmse`` and ``mape`` per series and ``model``. ``model_names`` maps forecast columns to models."""
    long_df = unpivot_series(
        comparison_df, model_names, date_col, [*keys, actual_col]
    ).withColumnRenamed("series_name", "model")
    return compute_error_metrics(long_df, actual_col, "value", [*keys, "model"]).select(
        *keys, "model", "n", "rmse", "mape"
    )


def join_forecasts_with_fallback(
    base_df: DataFrame, forecasts_df: DataFrame, date_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Join a second model's forecasts to ``base_df``, falling back to the base for failed series.

    A series fails if any ``status`` is not ``ok``. It keeps its base columns, with nulls for the
    second model and ``failed`` set to true.
    """
    value_cols = [
        name for name in forecasts_df.columns if name not in (*keys, date_col, "status")
    ]
    has_failed = coalesce(
        bool_or(col("status") != "ok").over(Window.partitionBy(*keys)), lit(False)
    )
    joined_df = compare_forecasts(base_df, [forecasts_df], date_col, keys).withColumn(
        "failed", has_failed
    )
    return joined_df.withColumns(
        {name: when(~col("failed"), col(name)) for name in value_cols}
    )


def compute_baseline_metrics(
    daily_df: DataFrame,
    target: str,
    date_col: str,
    keys: Sequence[str] = (),
    holdout_size: int = HOLDOUT_ROWS,
) -> DataFrame:
    """Evaluate each lag and the trailing mean as a baseline on the last ``holdout_size`` rows of each series."""
    holdout_df = mark_holdout_rows(
        add_history_features(daily_df, target, date_col, keys),
        date_col,
        keys,
        holdout_size,
    ).filter("is_test")
    return compute_model_metrics(
        holdout_df, target, {name: name for name in LAG_FEATURES}, date_col, keys
    )


def cross_validate_seasonal_naive(
    daily_df: DataFrame,
    target: str,
    date_col: str,
    keys: Sequence[str] = (),
    n_folds: int = 5,
    holdout_size: int = HOLDOUT_ROWS,
    period: int = 7,
) -> DataFrame:
    """Cross-validate a seasonal naive forecast over successive holdouts of ``holdout_size`` rows.

    The forecast repeats the last ``period`` training rows, and fold 1 tests the latest rows. Each
    forecast is the target lagged by a whole number of periods, so all folds share one window and
    no training rows are duplicated.
    """
    window = series_window(date_col, keys)
    n_rows = count("*").over(
        window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    )
    row_number = F.row_number().over(window)
    fold = floor((n_rows - row_number) / holdout_size) + 1
    n_train = n_rows - holdout_size * fold
    seasonal_lags = array(
        [
            lag(target, period * k).over(window)
            for k in range(1, math.ceil(holdout_size / period) + 1)
        ]
    )
    forecast = get(
        seasonal_lags, floor((row_number - n_train - 1) / period).cast("int")
    )
    folds_df = daily_df.withColumns(
        {"fold": fold, "n_train": n_train, "_forecast": forecast}
    )
    return (
        folds_df.filter((col("fold") <= n_folds) & (col("n_train") >= period))
        .groupBy(*keys, "fold", "n_train")
        .agg(
            F.min(date_col).alias("first_date"),
            F.max(date_col).alias("last_date"),
            rmse(col(target), col("_forecast")).alias("rmse"),
            mape(col(target), col("_forecast")).alias("mape"),
        )
    )
