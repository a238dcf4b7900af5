import math
from unittest.mock import Mock

import numpy as np
import pytest
from pyspark import SparkContext
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc

from shelfcast.numerics.trees import grow_forest, predict
from shelfcast.operators import forest
from shelfcast.operators.backtest import (
    run_backtest,
    summarise_backtest,
    run_feature_ablation,
    cross_validate_rolling_origin,
)
from shelfcast.operators.features import add_calendar_features, build_feature_table
from shelfcast.operators.forest import (
    ForestSettings,
    compute_bin_edges,
    get_feature_importances,
    get_model_feature_names,
    forest_fit,
    add_forest_predictions,
    refit_forest,
    predict_or_empty,
)
from shelfcast.operators.sarima import SarimaSettings
from shelfcast.operators.series import mark_holdout_rows
from shelfcast.operators.series_forest import (
    fit_predict_per_series,
    forecast_recursively,
)
from shelfcast.retail import HISTORY_FEATURES
from shelfcast.sources.models import (
    ModelUnavailableError,
    load_model,
    save_model,
    write_model,
)
from shelfcast.sources.versions import publishing
from tests.support import assert_rows_equal, collect_column, day, make_series_df, table

SMALL_FOREST_SETTINGS = ForestSettings(trees=5, depth=5)
FEATURE_COLUMNS = ["noise", "signal", "constant"]


def generate_weekly_series(n_days, level=100):
    return [level + 10 * (i % 7) + i % 3 for i in range(n_days)]


@pytest.fixture(scope="module")
def planted(spark):
    rng = np.random.default_rng(0)
    rows = [
        (i, rng.random(), x, 1, round(100 * x)) for i, x in enumerate(rng.random(400))
    ]
    return table(
        spark, "i int, noise double, signal double, constant int, y bigint", rows
    )


@pytest.fixture(scope="module")
def model(planted):
    return forest_fit(
        planted.filter("i < 300"), FEATURE_COLUMNS, "y", SMALL_FOREST_SETTINGS
    )


def fit_reference_tree(features, labels, weights, depth):
    """Fit a regression tree by exhaustive split search and return the fitted value for each sampled row."""

    def squared_error(mask):
        return (
            weights[mask]
            @ (labels[mask] - np.average(labels[mask], weights=weights[mask])) ** 2
        )

    fitted = np.full(len(labels), np.average(labels, weights=weights))
    splits = [
        values <= threshold
        for values in features.T
        for threshold in np.unique(values)[:-1]
    ]
    if depth and splits:
        best_split = min(
            splits,
            key=lambda left_mask: squared_error(left_mask) + squared_error(~left_mask),
        )
        for child_mask in (best_split, ~best_split):
            fitted[child_mask] = fit_reference_tree(
                features[child_mask], labels[child_mask], weights[child_mask], depth - 1
            )
    return fitted


@pytest.mark.parametrize("depth", [0, 1, 3, 10])
def test_each_tree_matches_exhaustive_search_on_its_bootstrap_sample(depth):
    rng = np.random.default_rng(1)
    features = np.column_stack(
        [rng.random(60), rng.integers(0, 4, 60), np.ones(60), rng.normal(size=60)]
    )
    labels = 5 * features[:, 1] + rng.normal(size=60)
    features[1] = features[0]
    trees = grow_forest(features, labels, 4, depth, seed=7)
    bootstrap_weights = np.random.default_rng(7).multinomial(
        60, np.full(60, 1 / 60), size=4
    )
    for root, weights in enumerate(bootstrap_weights):
        in_bag = weights > 0
        expected = fit_reference_tree(
            features[in_bag], labels[in_bag], weights[in_bag], depth
        )
        assert predict(
            trees._replace(roots=np.array([root])), features[in_bag]
        ) == pytest.approx(expected)


def test_trees_do_not_split_single_row_or_constant_labels():
    assert predict(
        grow_forest(np.ones((1, 2)), np.array([7.0]), 3, 10, 0), np.zeros((2, 2))
    ).tolist() == [7, 7]
    assert (
        len(
            grow_forest(
                np.arange(40.0).reshape(20, 2), np.full(20, 0.1), 3, 10, 0
            ).value
        )
        == 3
    )


def test_bin_edges_cover_long_tail_and_separate_low_cardinality_values():
    edges = np.array(
        compute_bin_edges(
            np.r_[np.linspace(0, 100, 3960), np.linspace(5000, 9000, 41)], 32
        )
    )
    assert len(edges) <= 33
    assert ((edges > 100) & (edges < 9000)).sum() >= 4
    assert ((edges > 0) & (edges < 100)).sum() >= 16
    assert compute_bin_edges(np.array([0, 0, 0, 1, 4.0]), 32) == [
        -math.inf,
        0.5,
        2.5,
        math.inf,
    ]


def test_feature_varying_only_by_rounding_error_is_treated_as_constant():
    noisy_values = np.array([0.3, 0.1 + 0.2] * 10)
    assert len(set(np.digitize(noisy_values, compute_bin_edges(noisy_values, 32)))) == 1
    assert len(grow_forest(noisy_values[:, None], np.arange(20.0), 3, 10, 0).value) == 3


def test_forest_learns_synthetic_signal(spark, planted, model):
    errors_df = add_forest_predictions(model, planted.filter("i >= 300")).select(
        F.abs(col("y") - col("prediction"))
    )
    assert max(row[0] for row in errors_df.collect()) < 6
    importances = get_feature_importances(spark, model).orderBy("place").collect()
    assert [(row.feature, row.feature_no) for row in importances] == [
        ("signal", 2),
        ("noise", 1),
        ("constant", 3),
    ]
    assert (sum(row.importance for row in importances), importances[-1].importance) == (
        pytest.approx(1),
        0,
    )


def test_training_ignores_row_order_and_partitioning(planted, model):
    retrained_model = forest_fit(
        planted.filter("i < 300").orderBy(desc("noise")).repartition(3),
        FEATURE_COLUMNS,
        "y",
        SMALL_FOREST_SETTINGS,
    )
    assert_rows_equal(
        add_forest_predictions(retrained_model, planted),
        add_forest_predictions(model, planted),
    )


def test_empty_training_set_produces_no_model(spark, planted):
    assert (
        forest_fit(planted.filter("i < 0"), FEATURE_COLUMNS, "y", SMALL_FOREST_SETTINGS)
        is None
    )
    assert (
        add_forest_predictions(None, planted).filter("prediction IS NULL").count()
        == 400
    )
    assert predict_or_empty(None, planted).isEmpty()
    assert get_feature_importances(spark, None).isEmpty()


def test_single_training_row_produces_forest_without_splits(spark, planted):
    single_row_model = forest_fit(
        planted.filter("i = 0"), FEATURE_COLUMNS, "y", SMALL_FOREST_SETTINGS
    )
    assert set(
        collect_column(
            add_forest_predictions(single_row_model, planted), "prediction", "i"
        )
    ) == {planted.filter("i = 0").first().y}
    assert_rows_equal(
        get_feature_importances(spark, single_row_model),
        [
            (feature_no, name, 0.0, feature_no)
            for feature_no, name in enumerate(FEATURE_COLUMNS, 1)
        ],
    )


@pytest.mark.parametrize(
    ("n_rows", "shift"), [(1, 1000), (2, -1000), (5, 1000), (19, 1000)]
)
def test_small_training_sets_are_bootstrapped_and_predictions_stay_in_label_range(
    planted, n_rows, shift
):
    train_df = planted.filter(col("i") < n_rows).withColumn("y", col("y") + shift)
    small_sample_model = forest_fit(
        train_df, FEATURE_COLUMNS, "y", ForestSettings(trees=30)
    )
    assert small_sample_model.stages[-2].getBootstrap()
    labels, fitted = (
        collect_column(add_forest_predictions(small_sample_model, train_df), name, "i")
        for name in ("y", "prediction")
    )
    assert (fitted == labels) == (n_rows == 1)
    assert (
        add_forest_predictions(small_sample_model, planted)
        .filter(~col("prediction").between(min(labels), max(labels)))
        .isEmpty()
    )


def test_model_is_independent_of_parallelism_and_small_table_threshold(
    spark, planted, monkeypatch
):
    train_df = spark.range(90_000).selectExpr(
        "id", "id % 97 / 97 noise", "id % 89 / 89 signal", "id % 89 + id % 13 y"
    )
    predictions = []
    for parallelism, small_table_rows in [(2, 10**6), (64, 10**6), (64, 0)]:
        monkeypatch.setattr(SparkContext, "defaultParallelism", parallelism)
        monkeypatch.setattr(forest, "_SMALL_TABLE_ROWS", small_table_rows)
        predictions.append(
            collect_column(
                add_forest_predictions(
                    forest_fit(
                        train_df, FEATURE_COLUMNS[:2], "y", SMALL_FOREST_SETTINGS
                    ),
                    planted,
                ),
                "prediction",
                "i",
            )
        )
    assert predictions[0] == predictions[1] == predictions[2]


def test_null_or_nan_feature_produces_null_prediction(spark, model):
    rows = [(0.5, None, 1), (math.nan, 0.5, 2), (0.5, 0.5, 3)]
    features_df = table(spark, "noise double, signal double, constant int", rows)
    assert collect_column(
        add_forest_predictions(model, features_df), "prediction", "constant"
    ) == [None, None, pytest.approx(50, abs=6)]


def test_model_deployment_is_atomic(spark, planted, model, folder):
    with pytest.raises(ModelUnavailableError):
        load_model(spark, folder)
    save_model(spark, model, folder)
    new_model = forest_fit(planted, ["signal"], "y", SMALL_FOREST_SETTINGS)
    with pytest.raises(InterruptedError), publishing(spark, folder) as path:
        write_model(new_model, path)
        raise InterruptedError
    loaded_model = load_model(spark, folder)
    assert get_model_feature_names(loaded_model) == FEATURE_COLUMNS
    assert_rows_equal(
        add_forest_predictions(loaded_model, planted),
        add_forest_predictions(model, planted),
    )
    save_model(spark, new_model, folder)
    assert get_model_feature_names(load_model(spark, folder)) == ["signal"]


def test_per_series_forest_is_independent_of_other_series(spark):
    def fit_and_predict(values_by_key):
        split_df = mark_holdout_rows(
            build_feature_table(make_series_df(spark, values_by_key), "y", "t", ["k"]),
            "t",
            ["k"],
        )
        return fit_predict_per_series(
            split_df, HISTORY_FEATURES, "y", "t", ["k"], SMALL_FOREST_SETTINGS
        )

    predictions_df = fit_and_predict(
        {
            "a": generate_weekly_series(120),
            "large": generate_weekly_series(61, level=10**6),
            "all holdout": generate_weekly_series(60),
        }
    )
    assert_rows_equal(
        predictions_df.groupBy("k", "n_train").count(),
        [("a", 60, 30), ("large", 1, 30)],
    )
    assert_rows_equal(
        predictions_df.filter("k = 'a'"),
        fit_and_predict({"a": generate_weekly_series(120)}),
    )
    assert predictions_df.filter("k = 'a' AND abs(y - prediction) > 5").isEmpty()


def test_each_recursive_step_matches_model_prediction_on_extended_series(spark):
    histories = {
        "a": generate_weekly_series(90),
        "gappy": [*generate_weekly_series(20), None, None, *generate_weekly_series(10)],
        "too short": generate_weekly_series(29),
    }
    daily_df = make_series_df(spark, histories)
    model = refit_forest(
        build_feature_table(daily_df, "y", "t", ["k"]),
        "y",
        "t",
        ["k"],
        SMALL_FOREST_SETTINGS,
    )
    forecast_df = forecast_recursively(model, daily_df, "y", "t", ["k"], horizon=35)
    rows = (
        add_forest_predictions(
            model, add_calendar_features(forecast_df, "t"), "expected"
        )
        .orderBy("step")
        .collect()
    )
    assert len(rows) == 70
    extended_histories = {
        key: [value for value in values if value is not None]
        for key, values in histories.items()
    }
    for row in rows:
        units = extended_histories[row.k]
        assert row.t == day(len(histories[row.k]) - 1 + row.step)
        assert (row.lag_1, row.lag_7, row.lag_30) == (units[-1], units[-7], units[-30])
        assert (row.rolling_mean_7, row.prediction) == pytest.approx(
            (np.mean(units[-7:]), row.expected)
        )
        units.append(row.prediction)
    assert forecast_recursively(None, daily_df, "y", "t", ["k"], horizon=35).isEmpty()


def test_backtest_keeps_forest_forecast_when_sarima_cannot_run(spark):
    trend_series = [100 + i + 10 * (i % 7) for i in range(100)]
    daily_df = make_series_df(
        spark,
        {
            "ok": trend_series,
            "late gap": [*generate_weekly_series(90), None, 100],
            "new": generate_weekly_series(31),
            "none": generate_weekly_series(30),
        },
    )
    comparison_df = run_backtest(
        daily_df, "y", "t", ["k"], forest=SMALL_FOREST_SETTINGS
    ).cache()
    counts_df = comparison_df.groupBy("k", "sarima_status").agg(
        count("forest_forecast"), count("sarima_forecast")
    )
    assert_rows_equal(
        counts_df,
        [("ok", "ok", 30, 30), ("late gap", "gaps", 30, 0), ("new", "ok", 1, 1)],
    )
    assert (
        collect_column(comparison_df.filter("k = 'ok'"), "sarima_forecast", "t")
        == trend_series[70:]
    )
    summary_df = summarise_backtest(comparison_df, "y", "t", ["k"]).filter("k != 'new'")
    expected = [
        ("ok", "forest", 40, False),
        ("ok", "sarima", 70, True),
        ("late gap", "forest", 31, True),
    ]
    assert_rows_equal(summary_df.select("k", "model", "n_train", "is_best"), expected)


def test_backtest_can_zero_fill_missing_days(spark):
    daily_df = make_series_df(
        spark, {"a": [*generate_weekly_series(50), None, None, 100]}
    )
    comparison_rows = run_backtest(
        daily_df,
        "y",
        "t",
        ["k"],
        forest=SMALL_FOREST_SETTINGS,
        sarima=SarimaSettings(on_gap="zero"),
    ).collect()
    assert sorted(row.t for row in comparison_rows) == [day(i) for i in range(30, 53)]
    assert all(
        row.forest_forecast is None and row.sarima_forecast is not None
        for row in comparison_rows
    )


def test_rolling_origin_folds_train_only_on_earlier_dates(spark):
    increasing_df = make_series_df(spark, {"a": range(25), "b": range(25)}).withColumn(
        "x", col("y")
    )
    folds_df = cross_validate_rolling_origin(
        increasing_df, ["x"], "y", "t", folds=3, n=10, settings=SMALL_FOREST_SETTINGS
    )
    actual_df = folds_df.groupBy("fold", "n_train").agg(
        count("*"), F.min("t"), F.max("prediction") < F.min("y")
    )
    assert_rows_equal(
        actual_df, [(1, 30, 20, day(15), True), (2, 10, 20, day(5), True)]
    )


def test_each_ablation_variant_uses_only_its_own_features(planted):
    split_df = planted.withColumn("is_test", col("i") >= 300)
    ablation_df = run_feature_ablation(
        split_df,
        {"with": ["signal"], "without": ["constant"]},
        "y",
        SMALL_FOREST_SETTINGS,
    )
    actual_df = ablation_df.groupBy("variant").agg(
        count("*"), count_distinct("prediction") > 1
    )
    assert_rows_equal(actual_df, [("with", 100, True), ("without", 100, False)])


@pytest.mark.parametrize("max_mllib_rows", [0, forest.MAX_MLLIB_ROWS])
def test_ablation_profiles_features_once_and_matches_standalone_forests(
    spark, monkeypatch, max_mllib_rows
):
    monkeypatch.setattr(forest, "MAX_MLLIB_ROWS", max_mllib_rows)
    spies = {
        name: Mock(wraps=getattr(forest, name))
        for name in ("_profile_features", "_even_quantiles")
    }
    for name, spy in spies.items():
        monkeypatch.setattr(forest, name, spy)
    split_df = spark.range(400).selectExpr(
        "id", "id < 20 is_test", "id % 97 a", "id % 5 b", "id / 7 c", "9 + a + 4 * c y"
    )
    variants = {"first": ["a", "b"], "second": ["b", "c", "a"]}
    settings = ForestSettings(trees=2, depth=3)

    actual_df = run_feature_ablation(split_df, variants, "y", settings)
    assert [spy.call_count for spy in spies.values()] == [1, 1]
    for name, features in variants.items():
        expected_df = add_forest_predictions(
            forest_fit(split_df.filter("NOT is_test"), features, "y", settings),
            split_df.filter("is_test"),
        )
        assert collect_column(
            actual_df.filter(col("variant") == name), "prediction", "id"
        ) == collect_column(expected_df, "prediction", "id")
