import math

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, when

from shelfcast.operators import encoding
from shelfcast.operators.daily import (
    compute_daily_mean,
    compute_daily_mode,
    compute_daily_sum,
    build_daily_table,
)
from shelfcast.operators.encoding import (
    build_indicator_table,
    one_hot_encode,
    one_hot_flags,
)
from shelfcast.operators.evaluation import (
    join_forecasts_with_fallback,
    cross_validate_seasonal_naive,
    unpivot_series,
)
from shelfcast.operators.features import (
    drop_incomplete,
    build_feature_table,
    add_lag_features,
    build_next_day_features,
    select_features,
    add_trailing_mean,
)
from shelfcast.operators.joins import align_series, compare_forecasts
from shelfcast.operators.sales import build_model_features
from shelfcast.operators.series import forward_fill, mark_holdout_rows, zero_fill
from shelfcast.retail import (
    DATE,
    FEATURES,
    MEAN_INPUTS,
    PROMOTION,
    STORE_KEY,
    UNITS,
    WEATHER,
)
from shelfcast.sources.tables import load_table
from tests.support import assert_rows_equal, collect_column, day, make_series_df, table


def test_daily_sum_treats_missing_values_as_zero_and_drops_null_dates(spark):
    df = table(
        spark,
        "t date, y double",
        [(day(0), None), (day(0), math.nan), (None, 5.0), (day(1), -2.0)],
    )
    assert_rows_equal(compute_daily_sum(df, "y", "t"), [(day(0), 0.0), (day(1), -2.0)])


def test_daily_mode_breaks_ties_by_smallest_value_and_ignores_nulls(spark):
    rows = [(day(0), flag) for flag in [1, 0, 1, 0, None, None, None]] + [
        (day(1), None)
    ]
    assert_rows_equal(
        compute_daily_mode(table(spark, "t date, flag int", rows), ["flag"], "t"),
        [(day(0), 0), (day(1), None)],
    )


def test_daily_mode_is_computed_independently_per_column(spark):
    pairs = [("a", 1), ("a", 2), ("a", 3), ("b", 4), ("b", 4)]
    df = table(
        spark, "t date, sky string, flag int", [(day(0), *pair) for pair in pairs]
    )
    assert_rows_equal(compute_daily_mode(df, ["sky", "flag"], "t"), [(day(0), "a", 4)])


def test_daily_table_matches_aligned_and_forward_filled_aggregates(spark, odd_tables):
    inventory_df = load_table(spark, odd_tables, "store_inventory")
    mode_cols = [WEATHER, PROMOTION]
    covariate_dfs = [
        compute_daily_mean(inventory_df, MEAN_INPUTS, DATE, STORE_KEY),
        compute_daily_mode(inventory_df, mode_cols, DATE, STORE_KEY),
    ]
    aligned_df = align_series(
        compute_daily_sum(inventory_df, UNITS, DATE, STORE_KEY),
        covariate_dfs,
        DATE,
        STORE_KEY,
    )
    assert_rows_equal(
        build_daily_table(inventory_df, UNITS, MEAN_INPUTS, mode_cols, DATE, STORE_KEY),
        forward_fill(aligned_df, [*MEAN_INPUTS, *mode_cols], DATE, STORE_KEY),
    )


def test_grouped_features_match_single_series_in_any_row_order(spark, odd_tables):
    inventory_df = load_table(spark, odd_tables, "store_inventory")
    single_store_df = build_model_features(
        inventory_df.filter("store_id = 3").orderBy(desc("row_id")).repartition(5)
    )
    assert single_store_df.columns == [DATE, UNITS, *FEATURES]
    assert_rows_equal(
        single_store_df,
        build_model_features(inventory_df, STORE_KEY)
        .filter("store_id = 3")
        .drop("store_id"),
    )


def test_forward_fill_preserves_leading_nulls(spark):
    df = table(
        spark,
        "t date, x double",
        [(day(i), x) for i, x in enumerate([None, 5.0, math.nan, None, 7.0])],
    )
    filled_df = forward_fill(df, ["x"], "t", source_dates={"x": "since"})
    assert collect_column(filled_df, "x", "t") == [None, 5, 5, 5, 7]
    assert collect_column(filled_df, "since", "t") == [
        None,
        day(1),
        day(1),
        day(1),
        day(4),
    ]


def test_zero_fill_only_adds_dates_within_series_range(spark):
    filled_df = zero_fill(
        make_series_df(spark, {"a": [3, None, None, 0], "b": [None, 1]}),
        "y",
        "t",
        ["k"],
    )
    added_rows = [("a", day(1), 0.0, True), ("a", day(2), 0.0, True)]
    assert_rows_equal(
        filled_df,
        [
            ("a", day(0), 3.0, False),
            *added_rows,
            ("a", day(3), 0.0, False),
            ("b", day(1), 1.0, False),
        ],
    )


def test_lags_offset_by_rows_not_days(spark):
    lagged_df = add_lag_features(
        make_series_df(spark, {"a": [10, 20, None, None, 30]}), "y", "t", lags=[1]
    )
    assert collect_column(lagged_df, "lag_1", "t") == [None, 10, 20]


def test_trailing_mean_requires_full_window_and_excludes_current_row(spark):
    means_df = add_trailing_mean(make_series_df(spark, {"a": range(1, 10)}), "y", "t")
    assert collect_column(means_df, "rolling_mean_7", "t") == [None] * 7 + [4, 5]


def test_holdout_splits_100_days_into_40_train_and_30_test_rows(spark):
    features_df = build_feature_table(
        make_series_df(spark, {"long": range(100), "short": range(35)}), "y", "t", ["k"]
    )
    counts_df = (
        mark_holdout_rows(features_df, "t", ["k"])
        .groupBy("k", "is_test")
        .agg(count("*"), F.min("t"))
    )
    assert_rows_equal(
        counts_df,
        [
            ("long", False, 40, day(30)),
            ("long", True, 30, day(70)),
            ("short", True, 5, day(30)),
        ],
    )


def test_features_have_no_target_leakage(spark):
    original_df = make_series_df(spark, {"a": range(80)})
    modified_df = original_df.withColumn(
        "y", when(col("t") == day(50), 1e6).otherwise(col("y"))
    )
    before_df, after_df = (
        build_feature_table(df, "y", "t", ["k"]).drop("y")
        for df in (original_df, modified_df)
    )
    assert min(row.t for row in before_df.exceptAll(after_df).collect()) == day(51)


def test_next_day_features_match_training_features(spark):
    history_df = make_series_df(
        spark, {"a": [i * i for i in range(31)], "too short": range(29)}
    )
    next_day_df = build_next_day_features(
        history_df.filter(col("t") < day(30)), "y", "t", ["k"]
    )
    assert next_day_df.count() == 1
    assert_rows_equal(
        next_day_df, build_feature_table(history_df, "y", "t", ["k"]).drop("y")
    )


def test_drops_incomplete_rows_and_selects_label_before_features(spark):
    df = table(
        spark,
        "x double, y int, t date",
        [(1.0, 1, day(0)), (math.nan, 2, day(1)), (3.0, None, day(2))],
    )
    assert_rows_equal(
        select_features(drop_incomplete(df), "y", "t"), [(day(0), 1, 1.0)]
    )
    assert drop_incomplete(df, ["y"]).count() == 2


def test_one_hot_drops_first_sorted_category(spark):
    df = table(spark, "i int, c string", enumerate(["b", "a", "c", None]))
    encoded_df = one_hot_encode(df, "c")
    assert encoded_df.columns == ["i", "c_b", "c_c"]
    assert_rows_equal(encoded_df, [(0, 1, 0), (1, 0, 0), (2, 0, 1), (3, 0, 0)])
    assert one_hot_encode(df, "c", ["B", "b"], drop_first=False).columns == [
        "i",
        "c_B",
        "c_b_",
    ]


def test_high_cardinality_one_hot_requires_array_encoding(spark, monkeypatch):
    monkeypatch.setattr(encoding, "MAX_INDICATOR_COLUMNS", 2)
    df = table(spark, "c string", [("b",), ("",), ("c",), (None,)])
    with pytest.raises(ValueError, match="one_hot_flags"):
        one_hot_encode(df, "c")
    expected = [
        ("b", [1, 0], "c_b"),
        ("", [0, 0], None),
        ("c", [0, 1], "c_c"),
        (None, [0, 0], None),
    ]
    assert_rows_equal(
        one_hot_flags(df, "c", build_indicator_table(df, "c"), "flags"), expected
    )


def test_forecasts_are_joined_on_date_and_unpivoted(spark):
    actuals_df = table(spark, "t date, y int", [(day(0), 1), (day(1), 2)])
    comparison_df = compare_forecasts(
        actuals_df,
        [table(spark, "t date, f double", [(day(2), 9.0), (day(1), 8.0)])],
        "t",
    )
    assert_rows_equal(
        comparison_df, [(day(0), 1, None), (day(1), 2, 8.0), (day(2), None, 9.0)]
    )
    unpivoted_df = unpivot_series(
        comparison_df.filter(col("t") == day(0)), {"y": "Sold", "f": "Plan"}, "t"
    )
    assert_rows_equal(unpivoted_df, [(day(0), "Sold", 1.0), (day(0), "Plan", None)])


def test_failed_day_nulls_secondary_forecast_for_affected_series_only(spark):
    secondary_rows = [
        ("a", day(0), 5.0, "ok"),
        ("a", day(1), 6.0, "failed"),
        ("b", day(0), 7.0, "ok"),
    ]
    joined_df = join_forecasts_with_fallback(
        make_series_df(spark, {"a": [1, 2], "b": [3], "c": [4]}),
        table(spark, "k string, t date, f double, status string", secondary_rows),
        "t",
        ["k"],
    )
    expected = [
        (1.0, None, True),
        (2.0, None, True),
        (3.0, 7.0, False),
        (4.0, None, False),
    ]
    assert_rows_equal(joined_df.select("y", "f", "failed"), expected)


def test_seasonal_naive_is_exact_for_weekly_pattern(spark):
    weekly_df = make_series_df(
        spark, {"a": [1 + i % 7 for i in range(67)], "too short": range(36)}
    )
    expected = [
        ("a", 1, 37, day(37), day(66), 0.0, 0.0),
        ("a", 2, 7, day(7), day(36), 0.0, 0.0),
    ]
    assert_rows_equal(
        cross_validate_seasonal_naive(weekly_df, "y", "t", ["k"]), expected
    )
