"""Random forest deployment, holdout evaluation, cross-validation, forecasting and backtests against SARIMA."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from shelfcast.jobs.forecast import (
    backtest_stores,
    backtest_total,
    deploy_forest,
    forecast_from_csv,
    forecast_from_records,
    forecast_next_day,
)
from shelfcast.jobs.validation import (
    OUTCOME,
    compare_inputs,
    cross_validate_stores,
    validate_item_forest,
)
from shelfcast.operators.backtest import MODELS, summarise_backtest
from shelfcast.operators.features import build_feature_table
from shelfcast.operators.forest import (
    get_feature_importances,
    forest_fit,
    predict_or_empty,
)
from shelfcast.operators.sales import aggregate_daily_inputs, build_model_features
from shelfcast.operators.sarima import HORIZON_DAYS
from shelfcast.operators.series import mark_holdout_rows
from shelfcast.operators.series_forest import (
    fit_predict_per_series,
    forecast_recursively,
)
from shelfcast.retail import DATE, FEATURES, HISTORY_FEATURES, STORE_KEY, UNITS
from shelfcast.sources.archive import (
    RECORD_SEPARATOR,
    parse_archived_records,
    restore_lines,
)
from shelfcast.sources.models import load_model
from shelfcast.sources.scratch import checkpointed, create_scratch_folder
from shelfcast.sources.tables import (
    load_table_with_small_partitions,
    load_table,
    load_published_table,
)


def forecast_job_from_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the archived inventory files, run the forecast job on them, and return its comparison table."""
    scratch_dir = create_scratch_folder(spark, "forecast-job")
    restore_lines(
        load_table(spark, data_dir, "inventory_lines"), f"{scratch_dir}/files"
    )
    return forecast_from_csv(
        spark,
        f"{scratch_dir}/files",
        f"{scratch_dir}/outputs",
        separator=RECORD_SEPARATOR,
    ).comparison


def forecast_job_from_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the forecast job on the archived CSV files, parsed by header, and left join its forecasts onto all daily rows."""
    output_dir = create_scratch_folder(spark, "export-forecast")
    outputs = forecast_from_records(
        parse_archived_records(load_table(spark, data_dir, "inventory_lines")),
        output_dir,
    )
    holdout_df = outputs.comparison.select(DATE, lit(True).alias("is_holdout"), *MODELS)
    return (
        load_published_table(spark, output_dir, "days")
        .join(holdout_df, DATE, "left")
        .fillna({"is_holdout": False})
    )


def total_backtest_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the random forest and SARIMA on the last 30 days of chain-level sales and flag the better model."""
    comparison_df = backtest_total(
        aggregate_daily_inputs(load_table(spark, data_dir, "store_inventory"))
    )
    return summarise_backtest(comparison_df, UNITS, DATE)


def store_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest a pooled random forest and per-store SARIMA models on each store's last 30 days."""
    return backtest_stores(
        load_table(spark, data_dir, "store_inventory"),
        create_scratch_folder(spark, "store-backtest"),
    )


def forest_deploy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy the chain-level random forest and return predictions from the trained and reloaded models for comparison."""
    features_df = checkpointed(
        build_model_features(load_table(spark, data_dir, "store_inventory"))
    )
    model_dir = create_scratch_folder(spark, "model")
    trained_model = deploy_forest(features_df, model_dir)
    reloaded_model = None if trained_model is None else load_model(spark, model_dir)
    predictions_df = predict_or_empty(
        reloaded_model,
        predict_or_empty(trained_model, features_df),
        "reloaded_prediction",
    )
    return predictions_df.select(DATE, UNITS, "prediction", "reloaded_prediction")


def forest_feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy the chain-level random forest and return the saved model's feature importances."""
    model_dir = create_scratch_folder(spark, "model")
    trained_model = deploy_forest(
        checkpointed(
            build_model_features(load_table(spark, data_dir, "store_inventory"))
        ),
        model_dir,
    )
    return get_feature_importances(
        spark, None if trained_model is None else load_model(spark, model_dir)
    )


def forest_pooled_item_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each item's holdout set with a pooled random forest, and publish the model and its error metrics."""
    inventory_df = load_table_with_small_partitions(spark, data_dir, "store_inventory")
    return validate_item_forest(
        inventory_df, create_scratch_folder(spark, "item-forest")
    )


def forest_per_store_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train one random forest per store and predict that store's holdout set."""
    split_df = mark_holdout_rows(
        build_model_features(load_table(spark, data_dir, "store_inventory"), STORE_KEY),
        DATE,
        STORE_KEY,
    )
    return fit_predict_per_series(split_df, FEATURES, UNITS, DATE, STORE_KEY).select(
        *STORE_KEY, DATE, "n_train", *OUTCOME
    )


def forest_rolling_origin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the pooled store-level random forest over three 30-day folds and publish per-fold error metrics."""
    return cross_validate_stores(
        load_table(spark, data_dir, "store_inventory"),
        create_scratch_folder(spark, "folds"),
    )


def forest_input_ablation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the store holdout sets with and without same-day features and publish error metrics per variant."""
    return compare_inputs(
        load_table(spark, data_dir, "store_inventory"),
        create_scratch_folder(spark, "ablation"),
    )


def forest_recursive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each store's next 30 days recursively, using the random forest's earlier predictions as inputs."""
    daily_df = checkpointed(
        aggregate_daily_inputs(
            load_table(spark, data_dir, "store_inventory"), STORE_KEY
        )
    )
    model = forest_fit(
        build_feature_table(daily_df, UNITS, DATE, STORE_KEY), HISTORY_FEATURES, UNITS
    )
    return forecast_recursively(model, daily_df, UNITS, DATE, STORE_KEY, HORIZON_DAYS)


def next_day_store_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly job and return the published next-day forecast for each store."""
    return forecast_next_day(
        load_table(spark, data_dir, "store_inventory"),
        create_scratch_folder(spark, "nightly"),
    )
