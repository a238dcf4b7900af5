"""Backtests that train models on historical data and evaluate them on held-out rows."""

from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    count,
    count_if,
    date_add,
    datediff,
    desc,
    element_at,
    explode,
    inline,
    lit,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
)

from shelfcast.execution import map_concurrently, run_concurrently
from shelfcast.functions.metrics import mape, rmse
from shelfcast.operators.features import get_feature_names, build_feature_table
from shelfcast.operators.forest import (
    ForestSettings,
    forest_fit,
    add_forest_predictions,
    predict_or_empty,
    build_training_profile,
)
from shelfcast.operators.joins import align_series
from shelfcast.operators.sarima import SarimaSettings, build_sarima_models
from shelfcast.operators.series import (
    HOLDOUT_ROWS,
    forward_fill,
    mark_holdout_rows,
    zero_fill,
)
from shelfcast.sources.scratch import checkpointed

# Maps each forecast column in the backtest output to its model name.
MODELS = {"forest_forecast": "forest", "sarima_forecast": "sarima"}


def run_backtest(
    daily_df: DataFrame,
    target: str,
    date: str,
    keys: Sequence[str] = (),
    n: int = HOLDOUT_ROWS,
    forest: ForestSettings = ForestSettings(),
    sarima: SarimaSettings = SarimaSettings(),
) -> DataFrame:
    """Forecast each series' last ``n`` feature rows with a pooled forest and a per-series seasonal ARIMA.

    Returns the target and, per model, ``<model>_forecast`` and ``<model>_n_train`` (the series'
    training row count). The forest uses each day's actual inputs and lags, while the ARIMA uses only
    the history before the holdout. Where ``sarima_status`` is not ``ok``, only the forest forecast is
    available. ``daily_df`` must be forward-filled, as returned by ``build_daily_table``.
    """
    if sarima.on_gap == "zero":
        # Fill missing dates before the split so that both models are evaluated on the same dates.
        feature_cols = get_feature_names(daily_df, target, date, keys)
        daily_df = forward_fill(
            zero_fill(daily_df, target, date, keys).drop("is_added"),
            feature_cols,
            date,
            keys,
        )
    daily_df = checkpointed(daily_df)
    features_df = build_feature_table(daily_df, target, date, keys)
    split_df = checkpointed(mark_holdout_rows(features_df, date, keys, n))

    window = Window.partitionBy(*keys)
    span = datediff(F.max(date).over(window), F.min(date).over(window)) + 1
    aligned_df = align_series(
        daily_df.select(*keys, date, target), [split_df.drop(target)], date, keys
    ).withColumns(
        {
            "_has_gaps": span > count("*").over(window),
            "forest_n_train": count_if(~col("is_test")).over(window),
        }
    )
    history_df = aligned_df.filter(~col("is_test").eqNullSafe(True) & ~col("_has_gaps"))
    steps_df = build_sarima_models(
        history_df, target, date, keys, n, settings=sarima
    ).select("*", explode(sequence(lit(1), lit(n))).alias("_step"))
    sarima_df = steps_df.select(
        *keys,
        date_add("last_date", col("_step")).alias(date),
        element_at("forecasts", col("_step")).alias("sarima_forecast"),
        col("n_days").alias("sarima_n_train"),
        "status",
    )
    train_df = split_df.filter(~col("is_test"))
    feature_cols = get_feature_names(features_df, target, date, keys)
    fit_jobs = [
        partial(forest_fit, train_df, feature_cols, target, forest),
        partial(checkpointed, sarima_df),
    ]
    model, sarima_df = run_concurrently(daily_df.sparkSession, fit_jobs)
    holdout_df = add_forest_predictions(
        model, aligned_df.filter("is_test"), "forest_forecast"
    )
    return align_series(holdout_df, [sarima_df], date, keys).select(
        *keys,
        date,
        target,
        *MODELS,
        when(col("_has_gaps"), "gaps").otherwise(col("status")).alias("sarima_status"),
        "forest_n_train",
        "sarima_n_train",
    )


def summarise_backtest(
    backtest_df: DataFrame, target: str, date: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Summarise holdout values and error metrics for each series and model that has forecasts.

    ``is_best`` flags the model with the lowest MAPE, breaking ties in favour of the forest.
    """
    structs = [
        struct(
            lit(name).alias("model"),
            col(f"{name}_n_train").alias("n_train"),
            col(column).alias("forecast"),
        )
        for column, name in MODELS.items()
    ]
    long_df = backtest_df.select(*keys, date, target, inline(array(structs))).dropna(
        subset=["forecast"]
    )
    points = sort_array(collect_list(struct(date, target, "forecast")))
    summary_df = long_df.groupBy(*keys, "model").agg(
        F.min(date).alias("first_date"),
        F.max(date).alias("last_date"),
        F.max("n_train").alias("n_train"),
        points[target].alias("actuals"),
        points["forecast"].alias("forecasts"),
        rmse(col(target), col("forecast")).alias("rmse"),
        mape(col(target), col("forecast")).alias("mape"),
    )
    rank_window = Window.partitionBy(*keys).orderBy("mape", col("model") != "forest")
    return summary_df.withColumn("is_best", row_number().over(rank_window) == 1)


def cross_validate_rolling_origin(
    df: DataFrame,
    feature_cols: Sequence[str],
    target: str,
    date: str,
    folds: int = 3,
    n: int = HOLDOUT_ROWS,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Predict consecutive folds of ``n`` dates, each with a forest trained on all earlier rows.

    Returns the test rows with ``fold``, ``n_train`` and ``prediction``. Fold 1 is the most recent.
    ``df`` is read several times and should be materialised.
    """
    latest_first = Window.orderBy(desc(date))
    dates_df = (
        df.groupBy(date)
        .count()
        .withColumns(
            {
                "fold": ceil(row_number().over(latest_first) / n),
                "n_earlier": F.sum("count").over(
                    latest_first.rowsBetween(0, Window.unboundedFollowing)
                )
                - col("count"),
            }
        )
    )
    periods_df = (
        dates_df.filter(col("fold") <= folds)
        .groupBy("fold")
        .agg(
            F.min(date).alias("first"),
            F.max(date).alias("last"),
            F.min("n_earlier").alias("n_train"),
        )
    )

    def add_fold_columns(
        fold_df: DataFrame, fold: int | None, n_train: int | None
    ) -> DataFrame:
        return fold_df.withColumns(
            {"fold": lit(fold).cast("bigint"), "n_train": lit(n_train).cast("bigint")}
        )

    def run_fold(period: Row) -> DataFrame:
        model = forest_fit(
            df.filter(col(date) < period.first), feature_cols, target, settings
        )
        test_df = df.filter(col(date).between(period.first, period.last))
        return add_fold_columns(
            predict_or_empty(model, test_df), period.fold, period.n_train
        )

    fold_dfs = map_concurrently(df.sparkSession, run_fold, periods_df.collect())
    return reduce(
        DataFrame.unionByName,
        fold_dfs,
        add_fold_columns(predict_or_empty(None, df), None, None),
    )


def run_feature_ablation(
    split_df: DataFrame,
    variants: Mapping[str, Sequence[str]],
    target: str,
    settings: ForestSettings = ForestSettings(),
) -> DataFrame:
    """Predict the ``is_test`` rows once per ``variant``, using a forest trained on that variant's features.

    ``split_df`` is read several times and should be materialised. Features are profiled once for all variants.
    """
    train_df = split_df.filter(~col("is_test"))
    feature_cols = list(
        dict.fromkeys(
            name for variant_cols in variants.values() for name in variant_cols
        )
    )
    profile = build_training_profile(train_df, feature_cols, target, settings)

    def run_variant(name: str) -> DataFrame:
        model = forest_fit(train_df, variants[name], target, settings, profile)
        return predict_or_empty(model, split_df.filter("is_test")).withColumn(
            "variant", lit(name)
        )

    return reduce(
        DataFrame.unionByName,
        map_concurrently(split_df.sparkSession, run_variant, variants),
    )
