"""Accuracy metrics for logged and baseline forecasts, plus feature and lag correlations with sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, datediff

from shelfcast.functions.dates import month_start
from shelfcast.functions.values import all_not_null, finite
from shelfcast.operators.correlation import (
    compute_autocorrelation,
    compute_target_correlations,
)
from shelfcast.operators.evaluation import (
    compute_baseline_metrics,
    compute_error_metrics,
    cross_validate_seasonal_naive,
)
from shelfcast.operators.forecast_log import (
    select_best_models,
    join_forecasts_to_actuals,
)
from shelfcast.operators.sales import aggregate_daily_units, build_model_features
from shelfcast.retail import DATE, FEATURES, ITEM_KEY, STORE_KEY, UNITS
from shelfcast.sources.tables import load_table_with_small_partitions, load_table


def _load_store_daily_units(spark: SparkSession, data_dir: str) -> DataFrame:
    return aggregate_daily_units(
        load_table(spark, data_dir, "store_inventory"), STORE_KEY
    )


def logged_forecast_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute RMSE and MAPE of the logged forecasts per store and model."""
    joined_df = join_forecasts_to_actuals(
        load_table(spark, data_dir, "forecast_log"),
        _load_store_daily_units(spark, data_dir),
    )
    return compute_error_metrics(
        joined_df, UNITS, "forecast", [*STORE_KEY, "model"]
    ).drop("mape_nonzero")


def error_by_horizon(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics per model and forecast horizon in days."""
    joined_df = join_forecasts_to_actuals(
        load_table(spark, data_dir, "forecast_log"),
        _load_store_daily_units(spark, data_dir),
    )
    horizon = datediff(DATE, "origin_date").cast("bigint").alias("horizon")
    return compute_error_metrics(joined_df, UNITS, "forecast", ["model", horizon]).drop(
        "n_zero_actuals"
    )


def best_model_per_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the more accurate model, random forest or SARIMA, for each store."""
    return select_best_models(
        load_table(spark, data_dir, "forecast_log"),
        _load_store_daily_units(spark, data_dir),
    )


def baseline_holdout_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the lag and rolling mean baselines on each item's holdout set as a benchmark for models."""
    daily_df = aggregate_daily_units(
        load_table_with_small_partitions(spark, data_dir, "store_inventory"), ITEM_KEY
    )
    return compute_baseline_metrics(daily_df, UNITS, DATE, ITEM_KEY).withColumnRenamed(
        "model", "baseline"
    )


def planner_forecast_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute error metrics for the planners' demand forecast per product and month from unaggregated rows."""
    inventory_df = load_table(spark, data_dir, "store_inventory").filter(
        all_not_null(["product_id", DATE])
    )
    forecast_df = inventory_df.withColumn("forecast", finite(col("demand_forecast")))
    month = month_start(col(DATE)).alias("month_start")
    return compute_error_metrics(
        forecast_df, UNITS, "forecast", ["product_id", month]
    ).drop("n_zero_actuals")


def rolling_origin_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the weekly seasonal naive baseline for each store over five rolling-origin folds."""
    return cross_validate_seasonal_naive(
        _load_store_daily_units(spark, data_dir), UNITS, DATE, STORE_KEY
    )


def feature_target_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between each model feature and daily units sold, per store."""
    features_df = build_model_features(
        load_table(spark, data_dir, "store_inventory"), STORE_KEY
    )
    return compute_target_correlations(features_df, FEATURES, UNITS, STORE_KEY)


def store_autocorrelation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the autocorrelation of each store's daily units sold at lags 1 to 30."""
    return compute_autocorrelation(
        _load_store_daily_units(spark, data_dir), UNITS, DATE, STORE_KEY
    )
