"""Tests for random forest training on tables that are too large for MLlib's built-in trainer."""

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from shelfcast.numerics.histograms import BinnedBlock, tally
from shelfcast.operators import forest
from shelfcast.operators.backtest import (
    run_feature_ablation,
    cross_validate_rolling_origin,
)
from shelfcast.operators.forest import (
    ForestSettings,
    get_feature_importances,
    forest_fit,
    add_forest_predictions,
)
from shelfcast.sources.models import load_model, save_model
from tests.support import assert_rows_equal, collect_column, table
from tests.test_forest import fit_reference_tree

TINY_FOREST_SETTINGS = ForestSettings(trees=3, depth=2)


@pytest.fixture(autouse=True)
def without_mllib_training(monkeypatch):
    def fail_on_fit(*_):
        raise AssertionError(
            "MLlib's trainer stores a draw count for every row and tree"
        )

    monkeypatch.setattr(RandomForestRegressor, "fit", fail_on_fit)


@pytest.fixture
def every_table_is_large(monkeypatch):
    monkeypatch.setattr(forest, "MAX_MLLIB_ROWS", 0)


def get_bootstrap_counts(block_key, tree_id, n_rows):
    """Return a tree's bootstrap count for each row of a block by assigning every row its own bin."""
    block = BinnedBlock(
        block_key, np.arange(n_rows, dtype=np.uint8)[:, None], np.zeros(n_rows), n_rows
    )
    return tally([block], tree_id, [], n_rows)[0, 0].imag


def test_large_forest_trains_on_full_table_and_can_be_reloaded(spark, folder):
    df = spark.range(600_000).selectExpr(
        "id", "id % 7 noise", "id % 4 signal", "1000 + 10 * (id % 4) y"
    )
    save_model(
        spark, forest_fit(df, ["noise", "signal"], "y", TINY_FOREST_SETTINGS), folder
    )
    model = load_model(spark, folder)
    assert (
        add_forest_predictions(model, df.filter("id < 28"))
        .filter("prediction = y")
        .count()
        == 28
    )
    assert_rows_equal(
        get_feature_importances(spark, model),
        [(1, "noise", 0.0, 2), (2, "signal", 1.0, 1)],
    )
    model.stages[-2].save(f"{folder}/trees")
    roots = (
        spark.read.parquet(f"{folder}/trees/data").filter("nodeData.id = 0").collect()
    )
    assert [root.nodeData.rawCount for root in roots] == pytest.approx(
        [600_000] * 3, rel=0.005
    )


def test_bootstrap_samples_are_distinct_per_tree_and_block():
    samples = np.array(
        [
            get_bootstrap_counts((42, task_id, 0), tree_id, 250)
            for task_id in range(10)
            for tree_id in range(20)
        ]
    )
    assert len(np.unique(samples, axis=0)) == 200
    assert (samples.mean(), samples.var(), (samples == 0).mean()) == pytest.approx(
        (1, 1, 1 / np.e), rel=0.03
    )


def test_tree_matches_exhaustive_search_on_bootstrap_sample(
    spark, every_table_is_large
):
    rng = np.random.default_rng(3)
    features = np.column_stack(
        [np.repeat(range(30), 5), np.tile(range(5), 30), rng.integers(0, 9, 150)]
    )
    labels = (
        features[:, 0]
        + 3 * features[:, 1]
        + 6 * (features[:, 2] == 4)
        + rng.normal(size=150)
    )
    df = table(
        spark,
        "a int, b int, c int, y double",
        list(zip(*features.T.tolist(), labels.tolist(), strict=True)),
    )
    model = forest_fit(df, ["a", "b", "c"], "y", ForestSettings(trees=1, depth=6))
    # The rows are already sorted by their features, so each of the three tasks gets 50 consecutive rows.
    weights = np.concatenate(
        [get_bootstrap_counts((42, task_id, 0), 0, 50) for task_id in range(3)]
    )
    in_bag = weights > 0
    predictions = np.array(
        [
            row.prediction
            for row in add_forest_predictions(model, df).orderBy("a", "b").collect()
        ]
    )
    assert predictions[in_bag] == pytest.approx(
        fit_reference_tree(features[in_bag], labels[in_bag], weights[in_bag], 6)
    )


def test_forest_is_independent_of_parallelism_and_row_order(
    spark, every_table_is_large, monkeypatch
):
    df = spark.range(900).selectExpr(
        "id", "id % 97 / 97 a", "id % 89 / 89 b", "id % 89 + id % 13 / 7 y"
    )
    predictions = []
    for parallelism, train in [(1, df), (64, df.orderBy(desc("a")).repartition(5))]:
        monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)
        predictions.append(
            collect_column(
                add_forest_predictions(
                    forest_fit(train, ["a", "b"], "y", TINY_FOREST_SETTINGS), df
                ),
                "prediction",
                "id",
            )
        )
    assert predictions[0] == predictions[1]


def test_trees_without_samples_or_splits_predict_within_label_range(
    spark, every_table_is_large
):
    df = table(spark, "x double, y bigint", [(1.5, -70)])
    model = forest_fit(df, ["x"], "y", ForestSettings(trees=20))
    assert_rows_equal(add_forest_predictions(model, df), [(1.5, -70, -70.0)])
    assert_rows_equal(get_feature_importances(spark, model), [(1, "x", 0.0, 1)])


def test_large_rolling_origin_folds_train_only_on_earlier_dates(spark):
    df = spark.range(660_000).selectExpr(
        "id", "date_from_unix_date(int(id % 10)) t", "id % 10 x", "id % 10 y"
    )
    predictions = cross_validate_rolling_origin(
        df, ["x"], "y", "t", folds=2, n=1, settings=ForestSettings(trees=2, depth=4)
    )
    actual = predictions.groupBy("fold", "n_train", "prediction").count()
    assert_rows_equal(actual, [(1, 594_000, 8.0, 66_000), (2, 528_000, 7.0, 66_000)])


def test_large_ablation_variants_use_only_their_own_features(spark):
    df = spark.range(600_000).selectExpr(
        "id", "id < 100 is_test", "id % 2 signal", "1 constant", "id % 2 * 10 y"
    )
    predictions = run_feature_ablation(
        df,
        {"with": ["constant", "signal"], "without": ["constant"]},
        "y",
        TINY_FOREST_SETTINGS,
    )
    actual = predictions.groupBy("variant", "y", F.round("prediction")).count()
    expected = [
        ("with", 0, 0.0, 50),
        ("with", 10, 10.0, 50),
        ("without", 0, 5.0, 50),
        ("without", 10, 5.0, 50),
    ]
    assert_rows_equal(actual, expected)
