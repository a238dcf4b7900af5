"""Incremental update plans that replay the archived tables as batches and streams."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shelfcast.jobs.incremental import (
    CurrentForecasts,
    DailyTable,
    LagFeatureTable,
    RunningProfile,
)
from shelfcast.retail import MEASURES, STORE_KEY
from shelfcast.sources.archive import RECORD_SEPARATOR
from shelfcast.sources.batches import split_by_arrival, split_at_boundaries
from shelfcast.sources.scratch import create_scratch_folder
from shelfcast.sources.tables import load_table
from shelfcast.streaming.inventory import (
    DailyTotalsWithCutOff,
    CsvDailyTotals,
    ForecastScores,
    ItemLagState,
)

# Arrival dates on which the second and third inventory loads start.
LOAD_START_DATES = (date(2021, 2, 1), date(2021, 3, 1))


def _split_inventory_loads(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return split_at_boundaries(
        load_table(spark, data_dir, "store_inventory"), "received_at", LOAD_START_DATES
    )


def _load_inventory_batches(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return split_by_arrival(
        load_table(spark, data_dir, "store_inventory"), "received_at"
    )


def daily_table_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the three inventory loads into the per-store daily rollup and return the resulting table."""
    table = DailyTable(spark, create_scratch_folder(spark, "daily-table"), STORE_KEY)
    for batch_id, batch_df in enumerate(_split_inventory_loads(spark, data_dir), 1):
        table.apply(batch_id, batch_df)
    return table.read()


def lag_features_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the item feature rows inserted or updated by the last inventory load."""
    history, latest_batch = split_at_boundaries(
        load_table(spark, data_dir, "store_inventory"),
        "received_at",
        LOAD_START_DATES[-1:],
    )
    table = LagFeatureTable(spark, create_scratch_folder(spark, "lag-features"))
    table.build(history)
    return table.refresh(1, latest_batch)


def latest_forecast_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the forecast log in three batches and return the latest forecast per store, model and day."""
    table = CurrentForecasts(spark, create_scratch_folder(spark, "current-forecasts"))
    for batch_id, batch_df in enumerate(
        split_by_arrival(load_table(spark, data_dir, "forecast_log"), "issued_at")
    ):
        table.apply(batch_id, batch_df)
    return table.read()


def profile_incremental_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the cumulative inventory profile as of each arrival month, using only persisted summaries."""
    profile = RunningProfile(
        spark, create_scratch_folder(spark, "running-profile"), MEASURES, "received_at"
    )
    for batch_id, batch_df in enumerate(_split_inventory_loads(spark, data_dir), 1):
        profile.apply(batch_id, batch_df)
    return profile.read()


def stream_csv_daily_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the archived CSV lines as a file stream and return the chain-level daily totals."""
    totals = CsvDailyTotals(
        spark, create_scratch_folder(spark, "csv-totals"), RECORD_SEPARATOR
    )
    return totals.replay(
        split_by_arrival(load_table(spark, data_dir, "inventory_lines"), "line_id")
    )


def stream_closed_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each store's daily totals up to the cutoff, with separate totals for late-arriving rows."""
    return DailyTotalsWithCutOff(
        spark, create_scratch_folder(spark, "closed-days")
    ).replay(_load_inventory_batches(spark, data_dir))


def stream_item_lag_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's latest lags and rolling mean from the streaming state used for next-day scoring."""
    return ItemLagState(spark, create_scratch_folder(spark, "lag-state")).replay(
        _load_inventory_batches(spark, data_dir)
    )


def stream_forecast_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return RMSE and MAPE for each logged run and model after streaming all actual sales."""
    scores = ForecastScores(
        spark,
        create_scratch_folder(spark, "run-scores"),
        load_table(spark, data_dir, "forecast_log"),
    )
    return scores.replay(_load_inventory_batches(spark, data_dir))
