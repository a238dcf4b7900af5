"""Tests for queries that train a full-size forest. Rows are checked against SQL, predictions against holdout data."""

import shutil

import numpy as np
import pandas as pd
import pytest

from shelfcast.plans import forests, preparation_sql, serving, serving_sql, updates_sql
from shelfcast.plans.common_sql import ACCEPTED_EXPORT_RECORDS
from shelfcast.retail import FEATURES
from tests.support import assert_matches_sql, assert_rows_equal, run_sql

pytestmark = pytest.mark.slow

STORE_TRAIN_TEST_SQL = f"""
    SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY sale_date DESC) <= 30 AS is_test,
        count(*) OVER (PARTITION BY store_id) - 30 AS n_train
    FROM ({preparation_sql.STORE_FEATURE_TABLE})"""


@pytest.fixture(scope="module")
def sql_frame(small_tables):
    def run_query(sql):
        schema, rows = run_sql(sql, small_tables)
        return pd.DataFrame(rows, columns=[name for name, _ in schema])

    return run_query


@pytest.fixture(scope="module")
def batch_answers(spark, small_tables):
    return serving.score_requests_batch(spark, small_tables)


def median_absolute_error(actuals, forecasts):
    return np.median(np.abs(np.subtract(actuals, forecasts)))


def median_absolute_percentage_error(actuals, forecasts):
    return 100 * np.median(
        np.abs(np.subtract(actuals, forecasts)) / np.maximum(np.abs(actuals), 1e-9)
    )


def assert_beats_naive_baseline(pdf):
    assert pdf.prediction.notna().all()
    assert median_absolute_error(
        pdf.units_sold, pdf.prediction
    ) < median_absolute_error(pdf.units_sold, pdf.lag_1)


def test_forecast_job_beats_training_mean(spark, small_tables, sql_frame):
    daily_totals = sql_frame(
        f"{updates_sql.STREAM_CSV_DAILY_TOTALS} ORDER BY sale_date"
    )
    train = daily_totals.units_sold[30:-30]
    test = daily_totals[-30:]
    pdf = (
        forests.forecast_job_from_csv(spark, small_tables)
        .orderBy("sale_date")
        .toPandas()
    )
    assert (list(pdf.sale_date), list(pdf.actual_sales)) == (
        list(test.sale_date),
        list(test.units_sold),
    )
    assert pdf.forest_forecast.between(train.min(), train.max()).all()
    assert median_absolute_error(
        pdf.actual_sales, pdf.forest_forecast
    ) < median_absolute_error(pdf.actual_sales, train.mean())
    assert median_absolute_percentage_error(pdf.actual_sales, pdf.sarima_forecast) < 35


def test_export_forecast_matches_daily_totals_and_beats_training_mean(
    spark, small_tables
):
    result = forests.forecast_job_from_export(spark, small_tables)
    expected_sql = f"""SELECT sale_date, count(*) AS n_records, coalesce(sum(units_sold), 0)::BIGINT AS actual_sales
        FROM ({ACCEPTED_EXPORT_RECORDS}) WHERE sale_date IS NOT NULL GROUP BY ALL"""
    assert_matches_sql(result.select(result.columns[:3]), expected_sql, small_tables)
    pdf = result.orderBy("sale_date").toPandas()
    assert (
        pdf.is_holdout.tolist()
        == pdf.forest_forecast.notna().tolist()
        == [False] * (len(pdf) - 30) + [True] * 30
    )
    train, test = pdf.actual_sales[30:-30], pdf[-30:]
    assert median_absolute_error(
        test.actual_sales, test.forest_forecast
    ) < median_absolute_error(test.actual_sales, train.mean())
    assert (
        median_absolute_percentage_error(test.actual_sales, test.sarima_forecast) < 35
    )


def test_total_backtest_evaluates_both_models_on_same_holdout(
    spark, small_tables, sql_frame
):
    units = sql_frame(
        f"{preparation_sql.TOTAL_DAILY_TABLE} ORDER BY sale_date"
    ).units_sold.tolist()
    forest, sarima = (
        forests.total_backtest_kpis(spark, small_tables).orderBy("model").collect()
    )
    assert (forest.n_train, sarima.n_train) == (len(units) - 60, len(units) - 30)
    assert (forest.is_best, sarima.is_best) == (
        forest.mape <= sarima.mape,
        forest.mape > sarima.mape,
    )
    for row in (forest, sarima):
        errors = np.subtract(row.actuals, row.forecasts)
        assert row.actuals == units[-30:]
        assert row.rmse == pytest.approx(np.sqrt(np.mean(errors**2)))
        assert row.mape == pytest.approx(100 * np.mean(np.abs(errors / row.actuals)))
    assert median_absolute_error(
        forest.actuals, forest.forecasts
    ) < median_absolute_error(forest.actuals, np.mean(units[30:-30]))
    assert median_absolute_percentage_error(sarima.actuals, sarima.forecasts) < 35


def test_store_backtest_beats_naive_baseline(spark, small_tables, sql_frame):
    holdout = sql_frame(f"SELECT * FROM ({STORE_TRAIN_TEST_SQL}) WHERE is_test")
    pdf = (
        forests.store_backtest(spark, small_tables)
        .toPandas()
        .merge(holdout, how="outer", validate="1:1")
    )
    assert pdf.actual_sales.equals(pdf.units_sold)
    assert_beats_naive_baseline(pdf.assign(prediction=pdf.forest_forecast))
    assert pdf.sarima_status.equals(
        pdf.sarima_forecast.isna().map({True: "gaps", False: "ok"})
    )
    assert (
        median_absolute_percentage_error(
            *pdf.dropna()[["actual_sales", "sarima_forecast"]].to_numpy().T
        )
        < 35
    )


def test_deployed_forest_fits_training_data_and_matches_reloaded_model(
    spark, small_tables
):
    result = forests.forest_deploy(spark, small_tables)
    expected_sql = (
        f"SELECT sale_date, units_sold FROM ({preparation_sql.TOTAL_FEATURE_TABLE})"
    )
    assert_matches_sql(
        result.select("sale_date", "units_sold"), expected_sql, small_tables
    )
    pdf = result.toPandas()
    assert pdf.prediction.equals(pdf.reloaded_prediction)
    assert (
        np.sqrt(np.mean((pdf.units_sold - pdf.prediction) ** 2))
        < pdf.units_sold.std() / 2
    )


def test_demand_forecast_is_most_important_feature(spark, small_tables):
    pdf = (
        forests.forest_feature_importance(spark, small_tables)
        .orderBy("feature_no")
        .toPandas()
    )
    assert tuple(pdf.feature) == FEATURES
    assert pdf.importance.sum() == pytest.approx(1)
    assert pdf.feature[pdf.place == 1].item() == "demand_forecast"


def test_pooled_item_forest_beats_naive_baseline(spark, small_tables):
    result = forests.forest_pooled_item_holdout(spark, small_tables)
    expected_sql = f"""SELECT store_id, product_id, sale_date, units_sold, lag_1
        FROM ({preparation_sql.ITEM_TRAIN_TEST_SETS}) WHERE is_test"""
    assert_matches_sql(result.drop("prediction"), expected_sql, small_tables)
    assert_beats_naive_baseline(result.toPandas())


def test_per_store_forests_beat_naive_baseline(spark, small_tables):
    result = forests.forest_per_store_holdout(spark, small_tables)
    expected_sql = f"""SELECT store_id, sale_date, n_train, units_sold, lag_1
        FROM ({STORE_TRAIN_TEST_SQL}) WHERE is_test AND n_train > 0"""
    assert_matches_sql(result.drop("prediction"), expected_sql, small_tables)
    assert_beats_naive_baseline(result.toPandas())


def test_every_rolling_origin_fold_beats_naive_baseline(spark, small_tables):
    result = forests.forest_rolling_origin(spark, small_tables)
    expected_sql = f"""
        SELECT fold, store_id, sale_date,
            count(*) OVER (ORDER BY fold RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS n_train,
            units_sold, lag_1
        FROM (SELECT *, (dense_rank() OVER (ORDER BY sale_date DESC) + 29) // 30 AS fold FROM ({STORE_TRAIN_TEST_SQL}))
        QUALIFY fold <= 3"""
    assert_matches_sql(result.drop("prediction"), expected_sql, small_tables)
    for _, fold in result.toPandas().groupby("fold"):
        assert_beats_naive_baseline(fold)


def test_every_ablation_variant_beats_naive_baseline(spark, small_tables):
    result = forests.forest_input_ablation(spark, small_tables)
    expected_sql = f"""
        SELECT unnest(['all', 'no_demand_forecast', 'history_only']) AS variant, store_id, sale_date, units_sold, lag_1
        FROM ({STORE_TRAIN_TEST_SQL}) WHERE is_test"""
    assert_matches_sql(result.drop("prediction"), expected_sql, small_tables)
    for _, variant in result.toPandas().groupby("variant"):
        assert_beats_naive_baseline(variant)


def test_recursive_forecasts_stay_near_store_rolling_mean(
    spark, small_tables, sql_frame
):
    store_means = sql_frame(
        f"""
        SELECT store_id, list_avg(list(units_sold ORDER BY sale_date DESC)[1:30]) AS level
        FROM ({preparation_sql.STORE_DAILY_TABLE}) GROUP BY store_id HAVING count(*) >= 30"""
    ).set_index("store_id")
    predictions_by_store = (
        forests.forest_recursive_forecast(spark, small_tables)
        .toPandas()
        .groupby("store_id")
        .prediction
    )
    assert predictions_by_store.count().to_dict() == dict.fromkeys(
        store_means.index, 30
    )
    assert (
        abs(predictions_by_store.mean() / store_means.level - 1) < 0.25
    ).mean() > 0.7


def test_next_day_forecasts_stay_near_store_rolling_mean(spark, small_tables):
    published = forests.next_day_store_forecast(spark, small_tables)
    expected_sql = f"SELECT store_id, sale_date, rolling_mean_7 FROM ({preparation_sql.NEXT_DAY_REQUESTS})"
    assert_matches_sql(
        published.drop("prediction", "forecast_units"), expected_sql, small_tables
    )
    pdf = published.toPandas()
    assert (pdf.forecast_units == pdf.prediction.round()).all()
    assert (abs(pdf.prediction / pdf.rolling_mean_7 - 1) < 0.35).mean() > 0.7


def test_batch_predictions_correlate_with_demand_forecast(batch_answers, sql_frame):
    pdf = batch_answers.toPandas().merge(sql_frame(serving_sql.REQUEST_VALIDATION))
    assert len(pdf) == len(sql_frame("SELECT request_id FROM score_requests"))
    assert pdf.prediction.notna().equals(pdf.status == "ok")
    assert (
        pdf.dropna()[["prediction", "demand_forecast"]].rank().corr().iloc[0, 1] > 0.5
    )


def test_stream_scoring_matches_batch_scoring(spark, small_tables, batch_answers):
    assert_rows_equal(
        serving.score_requests_stream(spark, small_tables).drop("received_at"),
        batch_answers,
    )


def test_form_post_scoring_matches_batch_scoring(spark, small_tables, folder):
    posts = serving.form_post_decode(spark, small_tables).withColumnRenamed(
        "post_id", "request_id"
    )
    posts.write.parquet(f"{folder}/score_requests.parquet")
    shutil.copy(f"{small_tables}/store_inventory.parquet", folder)
    scored_posts = serving.form_post_scores(spark, small_tables)
    assert_rows_equal(scored_posts, serving.score_requests_batch(spark, folder))
    assert_rows_equal(
        scored_posts.dropna().select("post_id"),
        posts.where("status = 'ok'").select("request_id"),
    )


def test_original_and_refitted_forests_score_every_valid_request(
    spark, small_tables, sql_frame
):
    valid_requests = sql_frame(
        f"SELECT request_id, demand_forecast FROM ({serving_sql.REQUEST_VALIDATION}) WHERE status = 'ok'"
    )
    pdf = (
        serving.rescore_after_refit(spark, small_tables)
        .toPandas()
        .merge(valid_requests, how="outer", validate="1:1")
    )
    assert pdf.notna().all(axis=None)
    assert pdf.unit_change.equals(pdf.new_units - pdf.old_units)
    assert pdf.unit_change.any()
    assert (pdf.rank().corr().demand_forecast[["old_units", "new_units"]] > 0.5).all()


CHAIN_FEATURES_SQL = preparation_sql.TOTAL_FEATURE_TABLE
STORE_FEATURES_SQL = preparation_sql.STORE_FEATURE_TABLE
ITEM_TRAIN_TEST_SQL = preparation_sql.ITEM_TRAIN_TEST_SETS
STORE_HOLDOUT_SQL = f"FROM ({STORE_TRAIN_TEST_SQL}) WHERE is_test"
STORE_TRAINING_SQL = f"FROM ({STORE_TRAIN_TEST_SQL}) WHERE NOT is_test"
STORE_FORECAST_STEPS_SQL = f"""SELECT store_id, max(sale_date) AS last_date, unnest(range(1, 31)) AS step
    FROM ({preparation_sql.STORE_DAILY_TABLE}) GROUP BY store_id HAVING count(*) >= 30"""

# Maps each query to (prediction column, training data SQL, reference SQL for the other expected columns).
EDGE_CASES = {
    forests.forest_deploy: (
        "reloaded_prediction",
        CHAIN_FEATURES_SQL,
        f"SELECT sale_date, units_sold FROM ({CHAIN_FEATURES_SQL})",
    ),
    forests.store_backtest: (
        "forest_forecast",
        STORE_TRAINING_SQL,
        f"""SELECT store_id, sale_date, units_sold AS actual_sales,
            CASE WHEN store_id IN (5, -8) THEN 'gaps' ELSE 'ok' END AS sarima_status {STORE_HOLDOUT_SQL}""",
    ),
    forests.forest_pooled_item_holdout: (
        "prediction",
        f"FROM ({ITEM_TRAIN_TEST_SQL}) WHERE NOT is_test",
        f"SELECT store_id, product_id, sale_date, units_sold, lag_1 FROM ({ITEM_TRAIN_TEST_SQL}) WHERE is_test",
    ),
    forests.forest_per_store_holdout: (
        "prediction",
        STORE_TRAINING_SQL,
        f"SELECT store_id, sale_date, n_train, units_sold, lag_1 {STORE_HOLDOUT_SQL} AND n_train > 0",
    ),
    forests.forest_rolling_origin: (
        "prediction",
        STORE_FEATURES_SQL,
        f"""SELECT fold, store_id, sale_date, units_sold, lag_1,
            count(*) OVER (ORDER BY fold RANGE BETWEEN 1 FOLLOWING AND UNBOUNDED FOLLOWING) AS n_train
        FROM (SELECT *, (dense_rank() OVER (ORDER BY sale_date DESC) + 29) // 30 AS fold FROM ({STORE_FEATURES_SQL}))
        QUALIFY fold <= 3 AND n_train > 0""",
    ),
    forests.forest_input_ablation: (
        "prediction",
        STORE_TRAINING_SQL,
        f"""SELECT unnest(['all', 'no_demand_forecast', 'history_only']) AS variant,
            store_id, sale_date, units_sold, lag_1 {STORE_HOLDOUT_SQL}""",
    ),
    forests.forest_recursive_forecast: (
        "prediction",
        STORE_FEATURES_SQL,
        f"SELECT store_id, step, last_date + step::INTEGER AS sale_date FROM ({STORE_FORECAST_STEPS_SQL})",
    ),
    forests.next_day_store_forecast: (
        "prediction",
        STORE_FEATURES_SQL,
        f"SELECT store_id, sale_date, rolling_mean_7 FROM ({preparation_sql.NEXT_DAY_REQUESTS})",
    ),
    serving.rescore_after_refit: (
        "old_units",
        f"FROM ({CHAIN_FEATURES_SQL}) ORDER BY sale_date DESC OFFSET 30",
        f"SELECT request_id FROM ({serving_sql.REQUEST_VALIDATION}) WHERE status = 'ok'",
    ),
}


@pytest.mark.parametrize("query", EDGE_CASES)
def test_edge_case_results_match_sql_with_predictions_in_training_range(
    spark, odd_tables, query
):
    prediction_col, training_sql, expected_sql = EDGE_CASES[query]
    expected_schema, expected_rows = run_sql(expected_sql, odd_tables)
    _, [(min_label, max_label)] = run_sql(
        f"SELECT min(units_sold), max(units_sold) FROM ({training_sql})", odd_tables
    )
    result = query(spark, odd_tables).select(prediction_col, *dict(expected_schema))
    rows = result.collect()
    assert result.dtypes[1:] == expected_schema
    assert_rows_equal([row[1:] for row in rows], expected_rows)
    assert (
        min_label
        <= min(row[0] for row in rows)
        <= max(row[0] for row in rows)
        <= max_label
    )
