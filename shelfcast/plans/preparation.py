"""Build daily time series and model features from inventory rows at the chain, store and item levels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, lit

from shelfcast.functions.values import named
from shelfcast.jobs.prepare import (
    PrepareOutputs,
    prepare_features,
    prepare_from_records,
)
from shelfcast.operators.daily import (
    compute_daily_mean,
    compute_daily_mode,
    compute_daily_sum_by_level,
    build_daily_table,
)
from shelfcast.operators.encoding import build_indicator_table, one_hot_flags
from shelfcast.operators.features import add_history_features, build_next_day_features
from shelfcast.operators.sales import (
    aggregate_daily_inputs,
    aggregate_daily_units,
    build_model_features,
)
from shelfcast.operators.series import (
    forward_fill,
    mark_holdout_rows,
    assess_series_readiness,
    zero_fill,
)
from shelfcast.retail import (
    DATE,
    FEATURES,
    ITEM_KEY,
    MEAN_INPUTS,
    PROMOTION,
    STORE_KEY,
    UNITS,
    WEATHER,
)
from shelfcast.sources.archive import parse_archived_records
from shelfcast.sources.scratch import create_scratch_folder
from shelfcast.sources.tables import (
    load_table_with_small_partitions,
    load_table,
    publish_table,
)


def total_daily_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate chain-level daily units with forward-filled mean prices and weather and promotion modes."""
    return build_daily_table(
        load_table(spark, data_dir, "store_inventory"),
        UNITS,
        MEAN_INPUTS,
        [WEATHER, PROMOTION],
        DATE,
    )


def _with_weather_flags(outputs: PrepareOutputs) -> DataFrame:
    flags = array(*map(named, outputs.indicators)).cast("array<bigint>")
    return outputs.features.select(DATE, UNITS, *FEATURES, flags.alias("weather_flags"))


def total_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the chain-level daily feature table with one-hot encoded weather.

    The written table has one named column per weather indicator; the result collects them in the ``weather_flags`` array.
    """
    inventory_df = load_table(spark, data_dir, "store_inventory")
    return _with_weather_flags(
        prepare_features(inventory_df, create_scratch_folder(spark, "total-features"))
    )


def preparation_job_from_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the chain-level feature table from the archived CSV files, parsed as exports with columns mapped by header."""
    records = parse_archived_records(load_table(spark, data_dir, "inventory_lines"))
    outputs = prepare_from_records(
        records, create_scratch_folder(spark, "export-features")
    )
    indicator_names = lit(
        [f"{WEATHER}_{weather}" for weather in outputs.indicators.values()]
    ).cast("array<string>")
    return _with_weather_flags(outputs).withColumn("weather_names", indicator_names)


def store_daily_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish store-level daily units with forward-filled mean prices and weather and promotion modes."""
    inventory_df = load_table(spark, data_dir, "store_inventory")
    daily_df = build_daily_table(
        inventory_df, UNITS, MEAN_INPUTS, [WEATHER, PROMOTION], DATE, STORE_KEY
    )
    return publish_table(daily_df, create_scratch_folder(spark, "store-days"))


def store_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and publish the model features per store and day."""
    features_df = build_model_features(
        load_table(spark, data_dir, "store_inventory"), STORE_KEY
    )
    return publish_table(features_df, create_scratch_folder(spark, "store-features"))


def daily_units_all_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum daily units sold at the chain, store and product levels."""
    levels = {"total": None, "store": "store_id", "product": "product_id"}
    return compute_daily_sum_by_level(
        load_table(spark, data_dir, "store_inventory"), UNITS, DATE, levels
    )


def product_daily_promotions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a promotion calendar from the most frequent promotion flag per product and day."""
    return compute_daily_mode(
        load_table(spark, data_dir, "store_inventory"),
        [PROMOTION],
        DATE,
        ["product_id"],
    )


def item_forward_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward-fill each item's daily price and competitor price, recording the source date of each value."""
    source_date_columns = {
        "price": "price_date",
        "competitor_pricing": "competitor_date",
    }
    prices_df = compute_daily_mean(
        load_table_with_small_partitions(spark, data_dir, "store_inventory"),
        list(source_date_columns),
        DATE,
        ITEM_KEY,
    )
    filled_df = forward_fill(
        prices_df, list(source_date_columns), DATE, ITEM_KEY, source_date_columns
    )
    return filled_df.select(
        *ITEM_KEY,
        DATE,
        *[name for pair in source_date_columns.items() for name in pair],
    )


def item_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add lag and rolling mean features to each item's daily units, keeping the warm-up rows."""
    inventory_df = load_table_with_small_partitions(spark, data_dir, "store_inventory")
    return add_history_features(
        aggregate_daily_units(inventory_df, ITEM_KEY), UNITS, DATE, ITEM_KEY
    )


def item_zero_filled_units(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's daily units, zero-filling missing days between its first and last date."""
    inventory_df = load_table_with_small_partitions(spark, data_dir, "store_inventory")
    return zero_fill(
        aggregate_daily_units(inventory_df, ITEM_KEY), UNITS, DATE, ITEM_KEY
    )


def item_series_readiness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each item's series is gap-free and long enough for the seasonal model."""
    inventory_df = load_table_with_small_partitions(spark, data_dir, "store_inventory")
    return assess_series_readiness(
        aggregate_daily_units(inventory_df, ITEM_KEY), UNITS, DATE, ITEM_KEY
    )


def item_train_test_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the item-level model features, partitioned into training and holdout sets."""
    inventory_df = load_table_with_small_partitions(spark, data_dir, "store_inventory")
    split_df = mark_holdout_rows(
        build_model_features(inventory_df, ITEM_KEY), DATE, ITEM_KEY
    )
    return publish_table(
        split_df, create_scratch_folder(spark, "item-sets"), split_by="is_test"
    )


def weather_one_hot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One-hot encode each inventory row's weather and publish the ordered indicator names."""
    weather_df = load_table(spark, data_dir, "store_inventory").select(
        "row_id", WEATHER
    )
    indicators_df = publish_table(
        build_indicator_table(weather_df, WEATHER),
        create_scratch_folder(spark, "weather-indicators"),
    )
    return one_hot_flags(weather_df, WEATHER, indicators_df, "weather_flags").drop(
        WEATHER
    )


def next_day_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a scoring request from each store's history for the day after its latest date."""
    return build_next_day_features(
        aggregate_daily_inputs(
            load_table(spark, data_dir, "store_inventory"), STORE_KEY
        ),
        UNITS,
        DATE,
        STORE_KEY,
    )
