"""Evaluate the pooled random forests on held-out data. Each job publishes ``predictions`` and ``metrics``."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfcast.operators.backtest import (
    run_feature_ablation,
    cross_validate_rolling_origin,
)
from shelfcast.operators.evaluation import compute_error_metrics
from shelfcast.operators.forest import ForestSettings, forest_fit, predict_or_empty
from shelfcast.operators.sales import build_model_features
from shelfcast.operators.series import mark_holdout_rows
from shelfcast.retail import (
    DATE,
    FEATURES,
    HISTORY_FEATURES,
    ITEM_KEY,
    STORE_KEY,
    UNITS,
)
from shelfcast.sources.models import write_model
from shelfcast.sources.scratch import staged
from shelfcast.sources.tables import write_table
from shelfcast.sources.versions import publishing

# The feature sets that the ablation compares.
INPUT_VARIANTS = {
    "all": FEATURES,
    "no_demand_forecast": tuple(name for name in FEATURES if name != "demand_forecast"),
    "history_only": HISTORY_FEATURES,
}

# Holdout rows include the actual units and the previous day's units, which serve as the naive baseline.
OUTCOME = (UNITS, "lag_1", "prediction")


def _write_with_metrics(
    predictions: DataFrame, path: str, group_by: Sequence[str] = ()
) -> DataFrame:
    written = write_table(predictions, f"{path}/predictions")
    write_table(
        compute_error_metrics(written, UNITS, "prediction", group_by), f"{path}/metrics"
    )
    return written


def validate_item_forest(
    inventory: DataFrame, output_folder: str, forest: ForestSettings = ForestSettings()
) -> DataFrame:
    """Evaluate a single random forest on every item's holdout set, and also publish the fitted ``model``."""
    split = staged(
        mark_holdout_rows(build_model_features(inventory, ITEM_KEY), DATE, ITEM_KEY),
        "item-sets",
    )
    model = forest_fit(split.filter(~col("is_test")), FEATURES, UNITS, forest)
    with publishing(inventory.sparkSession, output_folder) as path:
        if model is not None:
            write_model(model, path)
        return _write_with_metrics(
            predict_or_empty(model, split.filter("is_test")).select(
                *ITEM_KEY, DATE, *OUTCOME
            ),
            path,
        )


def cross_validate_stores(
    inventory: DataFrame, output_folder: str, forest: ForestSettings = ForestSettings()
) -> DataFrame:
    """Run expanding-window cross-validation on the stores' last three 30-day periods, with metrics per ``fold``."""
    features = staged(build_model_features(inventory, STORE_KEY), "store-features")
    folds = cross_validate_rolling_origin(
        features, FEATURES, UNITS, DATE, settings=forest
    )
    with publishing(inventory.sparkSession, output_folder) as path:
        return _write_with_metrics(
            folds.select("fold", *STORE_KEY, DATE, "n_train", *OUTCOME), path, ["fold"]
        )


def compare_inputs(
    inventory: DataFrame, output_folder: str, forest: ForestSettings = ForestSettings()
) -> DataFrame:
    """Predict the store holdout sets with and without same-day features, with metrics per ``variant``."""
    split = staged(
        mark_holdout_rows(build_model_features(inventory, STORE_KEY), DATE, STORE_KEY),
        "store-sets",
    )
    variants = run_feature_ablation(split, INPUT_VARIANTS, UNITS, forest)
    with publishing(inventory.sparkSession, output_folder) as path:
        return _write_with_metrics(
            variants.select("variant", *STORE_KEY, DATE, *OUTCOME), path, ["variant"]
        )
