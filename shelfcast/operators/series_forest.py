"""Per-series random forest training and recursive multi-step forecasting."""

from collections.abc import Sequence

import pandas as pd
from pyspark.ml import PipelineModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    date_add,
    element_at,
    explode,
    lit,
    sequence,
    size,
    sort_array,
    struct,
)
from pyspark.sql.types import StructType

from shelfcast.execution import repartition_by_keys
from shelfcast.functions.dates import calendar_parts
from shelfcast.functions.values import array_mean
from shelfcast.numerics.trees import grow_forest, predict
from shelfcast.operators.features import (
    LAGS,
    LOOKBACK_ROWS,
    TRAILING_MEAN,
    TRAILING_ROWS,
)
from shelfcast.operators.forest import ForestSettings, add_forest_predictions
from shelfcast.operators.series import mark_holdout_rows
from shelfcast.sources.scratch import checkpointed

STEPS_PER_CHECKPOINT = 6


def fit_predict_per_series(
    split_df: DataFrame,
    features: Sequence[str],
    target: str,
    date: str,
    keys: Sequence[str],
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Train a random forest on each series' training rows and predict its ``is_test`` rows.

    Returns the test rows with ``n_train`` and ``prediction``, omitting series without training rows.
    The input has one row per series and date, so each group's size is bounded by the date range.
    """
    features = list(features)
    n_trees = settings.trees
    depth = settings.depth
    seed = settings.seed

    def fit_and_predict(series: pd.DataFrame) -> pd.DataFrame:
        train = series[~series["is_test"]].sort_values(date)
        test = series[series["is_test"]]
        if train.empty:
            return pd.DataFrame()
        trees = grow_forest(
            train[features].to_numpy(float),
            train[target].to_numpy(float),
            n_trees,
            depth,
            seed,
        )
        return test.assign(
            n_train=len(train),
            prediction=predict(trees, test[features].to_numpy(float)),
        )

    schema = (
        StructType([*split_df.schema])
        .add("n_train", "long")
        .add("prediction", "double")
    )
    return (
        repartition_by_keys(split_df, keys)
        .groupBy(*keys)
        .applyInPandas(fit_and_predict, schema)
    )


def _build_step_history_features(units: Column, step: Column) -> dict[str, Column]:
    """Build a step's lag and trailing mean features from an array of recent actuals followed by predictions."""
    position = step + LOOKBACK_ROWS
    lags = {f"lag_{lag}": element_at(units, position - lag) for lag in LAGS}
    return lags | {
        TRAILING_MEAN: array_mean(
            F.slice(units, position - TRAILING_ROWS, TRAILING_ROWS)
        )
    }


def forecast_recursively(
    model: PipelineModel | None,
    daily_df: DataFrame,
    target: str,
    date: str,
    keys: Sequence[str],
    horizon: int,
) -> DataFrame:
    """Forecast ``horizon`` days past the end of each series, using earlier predictions for unobserved lags.

    The model may only use calendar and history features. Returns ``step``, the date, the history
    features and ``prediction`` for every series with enough history, or no rows if ``model`` is None.
    """
    flagged_df = mark_holdout_rows(
        daily_df.where(lit(model is not None)), date, keys, LOOKBACK_ROWS
    )
    observations = sort_array(
        collect_list(struct(date, col(target).cast("double").alias("value")))
    )
    history_df = (
        flagged_df.where("is_test")
        .groupBy(*keys)
        .agg(F.max(date).alias("_end"), observations["value"].alias("_units"))
    )
    units = col("_units")
    forecast_df = history_df.where(size(units) == LOOKBACK_ROWS)
    for step in range(1, horizon + 1):
        features = calendar_parts(
            date_add("_end", step)
        ) | _build_step_history_features(units, lit(step))
        predictions = add_forest_predictions(model, forecast_df.withColumns(features))
        forecast_df = predictions.select(
            *keys, "_end", concat(units, array("prediction")).alias("_units")
        )
        if step % STEPS_PER_CHECKPOINT == 0:
            forecast_df = checkpointed(forecast_df)

    return forecast_df.withColumn(
        "step", explode(sequence(lit(1), lit(horizon)))
    ).select(
        *keys,
        col("step").cast("bigint"),
        date_add("_end", "step").alias(date),
        *[
            value.alias(name)
            for name, value in _build_step_history_features(units, col("step")).items()
        ],
        element_at(units, col("step") + LOOKBACK_ROWS).alias("prediction"),
    )
