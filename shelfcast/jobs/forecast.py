"""Forecasting jobs: from raw rows or files to backtests, deployed models and published forecasts."""

import uuid
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count

from shelfcast.execution import run_concurrently
from shelfcast.functions.dates import month_label
from shelfcast.functions.values import all_not_null, round_units, sum_or_zero
from shelfcast.jobs.delivery import write_chart_series, write_comparison_csv
from shelfcast.jobs.ingest import ingest_exports, write_inventory
from shelfcast.operators.backtest import MODELS, run_backtest
from shelfcast.operators.evaluation import compute_model_metrics
from shelfcast.operators.features import (
    TRAILING_MEAN,
    build_feature_table,
    build_next_day_features,
)
from shelfcast.operators.forest import ForestSettings, refit_forest, predict_or_empty
from shelfcast.operators.sales import aggregate_daily_inputs, aggregate_daily_units
from shelfcast.operators.sarima import (
    SarimaSettings,
    explode_forecasts,
    build_sarima_models,
)
from shelfcast.retail import DATE, ITEM_KEY, SERIES_HEADERS, STORE_KEY, UNITS
from shelfcast.sources.csv_files import read_file_records
from shelfcast.sources.csv_records import CsvOptions
from shelfcast.sources.models import save_model, write_model
from shelfcast.sources.scratch import checkpointed
from shelfcast.sources.stored_table import StoredTable
from shelfcast.sources.tables import write_table
from shelfcast.sources.versions import publishing


class ForecastOutputs(NamedTuple):
    """Published outputs of a forecasting job, reloaded from storage."""

    comparison: DataFrame
    metrics: DataFrame
    chart_series: DataFrame


def backtest_total(
    daily_df: DataFrame, forest: ForestSettings = ForestSettings()
) -> DataFrame:
    """Backtest both models on the chain-level series. The result is empty if the random forest has no training rows.

    With only one series to fit, exact maximum likelihood estimation is cheap enough for the ARIMA.
    """
    comparison = run_backtest(
        daily_df, UNITS, DATE, forest=forest, sarima=SarimaSettings(method="likelihood")
    )
    return comparison.filter(col("forest_n_train") > 0)


def _write_forecast(
    inventory: DataFrame, path: str, forest: ForestSettings
) -> ForecastOutputs:
    daily_df = checkpointed(aggregate_daily_inputs(inventory))

    def write_backtest_outputs() -> ForecastOutputs:
        results = checkpointed(backtest_total(daily_df, forest)).withColumnRenamed(
            UNITS, "actual_sales"
        )
        chart_df = results.withColumn("sarima_failed", col("sarima_status") != "ok")
        return ForecastOutputs(
            write_comparison_csv(
                results.select(DATE, *SERIES_HEADERS), f"{path}/comparison"
            ),
            write_table(
                compute_model_metrics(results, "actual_sales", MODELS, DATE),
                f"{path}/metrics",
            ),
            write_chart_series(chart_df, f"{path}/chart_series"),
        )

    def refit_and_write_model() -> None:
        model = refit_forest(
            build_feature_table(daily_df, UNITS, DATE), UNITS, DATE, settings=forest
        )
        if model is not None:
            write_model(model, path)

    outputs, _ = run_concurrently(
        inventory.sparkSession, [write_backtest_outputs, refit_and_write_model]
    )
    return outputs


def forecast_total(
    inventory: DataFrame, output_folder: str, forest: ForestSettings = ForestSettings()
) -> ForecastOutputs:
    """Run the end-to-end forecasting job for the chain's total units.

    Publishes the backtest's ``comparison``, ``metrics`` and ``chart_series``, and a ``model``
    refitted on the full history. The outputs are published atomically, and scoring jobs can use
    the output folder as their model folder.
    """
    with publishing(inventory.sparkSession, output_folder) as path:
        return _write_forecast(inventory, path, forest)


def forecast_from_csv(
    spark: SparkSession,
    csv_folder: str,
    output_folder: str,
    forest: ForestSettings = ForestSettings(),
    separator: str | None = None,
) -> ForecastOutputs:
    """Run the ``forecast_total`` job on inventory feed files, also publishing the typed and quarantined rows."""
    with publishing(spark, output_folder) as path:
        inventory = write_inventory(
            spark, csv_folder, f"{path}/inventory", separator
        ).accepted
        return _write_forecast(inventory, path, forest)


def forecast_from_records(
    records: DataFrame,
    output_folder: str,
    forest: ForestSettings = ForestSettings(),
    options: CsvOptions = CsvOptions(),
) -> ForecastOutputs:
    """Run the ``forecast_total`` job on sales export records, resolving columns by header name.

    Also publishes the ``quarantine``, a per-file ``report``, and daily record counts and unit totals in ``days``.
    """
    with publishing(records.sparkSession, output_folder) as path:
        sales = ingest_exports(records, path, options)
        agg_exprs = count("*").alias("n_records"), sum_or_zero(col(UNITS)).alias(
            "actual_sales"
        )
        write_table(
            sales.filter(all_not_null([DATE])).groupBy(DATE).agg(*agg_exprs),
            f"{path}/days",
        )
        return _write_forecast(sales, path, forest)


def forecast_from_exports(
    spark: SparkSession,
    path: str,
    output_folder: str,
    forest: ForestSettings = ForestSettings(),
    options: CsvOptions = CsvOptions(),
) -> ForecastOutputs:
    """Run ``forecast_from_records`` on a CSV file or folder with one record per line."""
    return forecast_from_records(
        read_file_records(spark, path, multi_line=False), output_folder, forest, options
    )


def forecast_items(inventory: DataFrame, output_folder: str) -> DataFrame:
    """Fit a seasonal ARIMA per item, zero-filling missing days, and publish ``models`` and 30-day ``forecasts``."""
    fitted_models = build_sarima_models(
        aggregate_daily_units(inventory, ITEM_KEY),
        UNITS,
        DATE,
        ITEM_KEY,
        settings=SarimaSettings(on_gap="zero"),
    )
    with publishing(inventory.sparkSession, output_folder) as path:
        models = write_table(fitted_models, f"{path}/models")
        write_table(explode_forecasts(models, DATE, ITEM_KEY), f"{path}/forecasts")
    return models


def backtest_stores(
    inventory: DataFrame, output_folder: str, forest: ForestSettings = ForestSettings()
) -> DataFrame:
    """Backtest every store, publish the ``comparison`` and its ``metrics``, and return the comparison."""
    results = run_backtest(
        aggregate_daily_inputs(inventory, STORE_KEY),
        UNITS,
        DATE,
        STORE_KEY,
        forest=forest,
    )
    results = results.select(
        *STORE_KEY, DATE, col(UNITS).alias("actual_sales"), *MODELS, "sarima_status"
    )
    with publishing(inventory.sparkSession, output_folder) as path:
        comparison = write_table(results, f"{path}/comparison")
        write_table(
            compute_model_metrics(comparison, "actual_sales", MODELS, DATE, STORE_KEY),
            f"{path}/metrics",
        )
    return comparison


def deploy_forest(
    features: DataFrame,
    model_folder: str,
    keys: tuple[str, ...] = (),
    forest: ForestSettings = ForestSettings(),
) -> PipelineModel | None:
    """Refit the random forest on the full feature table and deploy it. Empty input keeps the existing model."""
    model = refit_forest(features, UNITS, DATE, keys, forest)
    if model is not None:
        save_model(features.sparkSession, model, model_folder)
    return model


def forecast_next_day(
    inventory: DataFrame, output_folder: str, forest: ForestSettings = ForestSettings()
) -> DataFrame:
    """Run the nightly job: refit on all store history and publish each store's next-day forecast.

    Deploys the random forest to ``model`` and returns the ``forecasts`` table. The table retains rows
    from earlier runs and is upserted by store and date, so reruns do not create duplicates.
    """
    daily_df = checkpointed(aggregate_daily_inputs(inventory, STORE_KEY))
    model = deploy_forest(
        build_feature_table(daily_df, UNITS, DATE, STORE_KEY),
        f"{output_folder}/model",
        STORE_KEY,
        forest,
    )
    predictions = predict_or_empty(
        model, build_next_day_features(daily_df, UNITS, DATE, STORE_KEY)
    ).select(
        *STORE_KEY,
        DATE,
        TRAILING_MEAN,
        "prediction",
        round_units(col("prediction")).alias("forecast_units"),
    )
    forecasts = StoredTable(
        inventory.sparkSession, f"{output_folder}/forecasts", month_label(col(DATE))
    )
    forecasts.upsert(uuid.uuid4().hex, predictions, [*STORE_KEY, DATE])
    return forecasts.read()
