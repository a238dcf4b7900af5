"""Daily aggregates and model features from inventory data, chain-wide or grouped by ``keys``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from shelfcast.operators.daily import compute_daily_sum, build_daily_table
from shelfcast.operators.features import build_feature_table, select_features
from shelfcast.retail import DATE, MEAN_INPUTS, PROMOTION, UNITS


def aggregate_daily_units(inventory: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Sum units sold per series and day."""
    return compute_daily_sum(inventory, UNITS, DATE, keys)


def aggregate_daily_inputs(inventory: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate and forward-fill units sold and the five same-day model inputs per series and day."""
    return build_daily_table(inventory, UNITS, MEAN_INPUTS, [PROMOTION], DATE, keys)


def build_model_features(inventory: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return units sold and the 14 model features per series and day, dropping incomplete rows."""
    return select_features(
        build_feature_table(aggregate_daily_inputs(inventory, keys), UNITS, DATE, keys),
        UNITS,
        DATE,
        keys,
    )
