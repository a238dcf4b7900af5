"""Transformations on the log of issued store forecasts. Duplicate log rows are counted once."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, when

from shelfcast.functions.metrics import mape
from shelfcast.functions.values import finite
from shelfcast.operators.evaluation import join_forecasts_with_fallback
from shelfcast.operators.joins import align_series
from shelfcast.retail import DATE, STORE_KEY, UNITS

RUN_KEY = ("run_id", *STORE_KEY)
CURRENT_FORECAST_KEY = (*STORE_KEY, "model", DATE)

# SARIMA is selected only if its MAPE is lower than the forest's by more than this relative tolerance.
TIE_TOLERANCE = 1e-9


def _valid_forecast_expr(model: str | None = None) -> Column:
    is_ok = col("status") == "ok"
    return when(
        is_ok if model is None else is_ok & (col("model") == model),
        finite(col("forecast")),
    )


def filter_valid_forecasts(log_df: DataFrame) -> DataFrame:
    """Return log rows with status ``ok`` and a finite forecast."""
    return log_df.filter((col("status") == "ok") & finite(col("forecast")).isNotNull())


def join_forecasts_to_actuals(log_df: DataFrame, actuals_df: DataFrame) -> DataFrame:
    """Deduplicate valid forecasts and join them to actuals by store and date, dropping days without actuals."""
    forecasts_df = (
        filter_valid_forecasts(log_df)
        .select(*RUN_KEY, "model", "origin_date", DATE, "forecast")
        .distinct()
    )
    return forecasts_df.join(actuals_df, [*STORE_KEY, DATE])


def build_run_comparisons(log_df: DataFrame, actuals_df: DataFrame) -> DataFrame:
    """Return ``actual_sales``, both models' forecasts and ``sarima_failed`` for each run and date.

    If SARIMA failed on any date, the whole run falls back to the forest.
    """
    forest_grouped, sarima_grouped = (
        log_df.filter(col("model") == model).groupBy(*RUN_KEY, DATE)
        for model in ("forest", "sarima")
    )
    forecasts_df = join_forecasts_with_fallback(
        forest_grouped.agg(F.max(_valid_forecast_expr()).alias("forest_forecast")),
        sarima_grouped.agg(
            F.max(_valid_forecast_expr()).alias("sarima_forecast"),
            F.max("status").alias("status"),
        ),
        DATE,
        RUN_KEY,
    )
    return align_series(forecasts_df, [actuals_df], DATE, STORE_KEY).select(
        DATE,
        col(UNITS).alias("actual_sales"),
        "forest_forecast",
        "sarima_forecast",
        *RUN_KEY,
        col("failed").alias("sarima_failed"),
    )


def select_best_models(log_df: DataFrame, actuals_df: DataFrame) -> DataFrame:
    """Select the best model for each store by MAPE, using only dates where a run has both forecasts."""
    daily_forecasts_df = log_df.groupBy(*RUN_KEY, DATE).agg(
        *[
            F.max(_valid_forecast_expr(model)).alias(model)
            for model in ("forest", "sarima")
        ]
    )
    paired_actual = when(
        col("forest").isNotNull() & col("sarima").isNotNull(), col(UNITS)
    )
    metrics_df = (
        align_series(daily_forecasts_df, [actuals_df], DATE, STORE_KEY)
        .groupBy(*STORE_KEY)
        .agg(
            count(paired_actual).alias("n_pairs"),
            mape(paired_actual, col("forest")).alias("forest_mape"),
            mape(paired_actual, col("sarima")).alias("sarima_mape"),
        )
    )
    is_sarima_better = col("sarima_mape") < col("forest_mape") * (1 - TIE_TOLERANCE)
    return metrics_df.withColumn(
        "best_model", when(is_sarima_better, "sarima").otherwise("forest")
    )


def get_latest_forecasts(forecasts_df: DataFrame) -> DataFrame:
    """Return the most recently issued forecast per store, model and date, breaking ties by highest ``run_id``."""
    latest_record = F.max(struct("issued_at", "run_id", "forecast")).alias("winner")
    latest_df = forecasts_df.groupBy(*CURRENT_FORECAST_KEY).agg(latest_record)
    return latest_df.select(
        *CURRENT_FORECAST_KEY, "winner.run_id", "winner.issued_at", "winner.forecast"
    )
