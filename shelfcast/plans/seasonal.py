"""Per-store and per-item SARIMA plans with weekly seasonality."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs.forecast import forecast_items
from shelfcast.operators.sales import aggregate_daily_units
from shelfcast.operators.sarima import SarimaSettings, fit_sarima, sarima_forecast
from shelfcast.retail import DATE, STORE_KEY, UNITS
from shelfcast.sources.scratch import checkpointed, create_scratch_folder
from shelfcast.sources.tables import (
    load_table_with_small_partitions,
    load_table,
    publish_table,
)

# Coefficients used for store forecasts when no fitted coefficients are available.
DEFAULT_COEFFICIENTS = {"ar": 0.2, "ma": -0.7, "sar": 0.1, "sma": -0.8}


def sarima_fixed_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 30 days for each store with a sufficiently long, gap-free series, using the default coefficients."""
    daily = aggregate_daily_units(
        load_table(spark, data_dir, "store_inventory"), STORE_KEY
    )
    return sarima_forecast(daily, UNITS, DATE, STORE_KEY, params=DEFAULT_COEFFICIENTS)


def sarima_store_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each store's coefficients by least squares and publish them as a table for ``sarima_forecast`` to reuse."""
    fits = fit_sarima(
        aggregate_daily_units(
            load_table(spark, data_dir, "store_inventory"), STORE_KEY
        ),
        UNITS,
        DATE,
        STORE_KEY,
    )
    return publish_table(fits, create_scratch_folder(spark, "store-coefficients")).drop(
        "log_likelihood", "converged"
    )


def sarima_store_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 30 days for each store with a sufficiently long, gap-free series, using its published coefficients."""
    daily = checkpointed(
        aggregate_daily_units(load_table(spark, data_dir, "store_inventory"), STORE_KEY)
    )
    coefficients = publish_table(
        fit_sarima(daily, UNITS, DATE, STORE_KEY),
        create_scratch_folder(spark, "store-coefficients"),
    )
    return sarima_forecast(daily, UNITS, DATE, STORE_KEY, params=coefficients)


def sarima_likelihood_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each store's coefficients by exact Gaussian likelihood, without enforcing stationarity or invertibility."""
    daily = aggregate_daily_units(
        load_table(spark, data_dir, "store_inventory"), STORE_KEY
    )
    return fit_sarima(
        daily, UNITS, DATE, STORE_KEY, SarimaSettings(method="likelihood")
    )


def sarima_item_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a model per item, zero-filling missing days, and publish a 30-day forecast by store, product and date."""
    inventory = load_table_with_small_partitions(spark, data_dir, "store_inventory")
    models = forecast_items(inventory, create_scratch_folder(spark, "item-forecasts"))
    return models.drop("log_likelihood", "converged")
