"""Compare the schema and values of every SQL-expressible query against its DuckDB reference."""

import pytest

from shelfcast.plans import (
    accuracy,
    accuracy_sql,
    files,
    files_sql,
    preparation,
    preparation_sql,
    profiling,
    profiling_sql,
    seasonal,
    seasonal_sql,
    serving,
    serving_sql,
    updates,
    updates_sql,
)
from tests.support import assert_matches_sql

REFERENCE_SQL_BY_QUERY = {
    profiling.inventory_table_info: profiling_sql.INVENTORY_TABLE_INFO,
    profiling.inventory_describe: profiling_sql.INVENTORY_DESCRIBE,
    profiling.inventory_distinct_counts: profiling_sql.INVENTORY_DISTINCT_COUNTS,
    profiling.store_profiles: profiling_sql.STORE_PROFILES,
    profiling.multi_table_profile: profiling_sql.MULTI_TABLE_PROFILE,
    profiling.passenger_null_counts: profiling_sql.PASSENGER_NULL_COUNTS,
    profiling.passenger_value_counts: profiling_sql.PASSENGER_VALUE_COUNTS,
    profiling.class_survival_counts: profiling_sql.CLASS_SURVIVAL_COUNTS,
    profiling.passenger_histograms: profiling_sql.PASSENGER_HISTOGRAMS,
    profiling.passenger_correlations: profiling_sql.PASSENGER_CORRELATIONS,
    profiling.passenger_scatter_points: profiling_sql.PASSENGER_SCATTER_POINTS,
    profiling.profile_job_from_csv: profiling_sql.PROFILE_JOB_FROM_CSV,
    files.inventory_csv_ingest: files_sql.INVENTORY_CSV_INGEST,
    files.inventory_csv_quarantine: files_sql.INVENTORY_CSV_QUARANTINE,
    files.manifest_csv_read: files_sql.MANIFEST_CSV_READ,
    files.manifest_type_inference: files_sql.MANIFEST_TYPE_INFERENCE,
    files.passenger_csv_export: files_sql.PASSENGER_CSV_EXPORT,
    files.comparison_csv_publish: files_sql.COMPARISON_CSV_PUBLISH,
    files.chart_json_publish: files_sql.CHART_JSON_PUBLISH,
    files.chart_json_reload: files_sql.CHART_JSON_RELOAD,
    files.csv_load_job: files_sql.CSV_LOAD_JOB,
    files.saved_chart_review: files_sql.SAVED_CHART_REVIEW,
    preparation.total_daily_table: preparation_sql.TOTAL_DAILY_TABLE,
    preparation.total_feature_table: preparation_sql.TOTAL_FEATURE_TABLE,
    preparation.preparation_job_from_export: preparation_sql.PREPARATION_JOB_FROM_EXPORT,
    preparation.store_daily_table: preparation_sql.STORE_DAILY_TABLE,
    preparation.store_feature_table: preparation_sql.STORE_FEATURE_TABLE,
    preparation.daily_units_all_levels: preparation_sql.DAILY_UNITS_ALL_LEVELS,
    preparation.product_daily_promotions: preparation_sql.PRODUCT_DAILY_PROMOTIONS,
    preparation.item_forward_fill: preparation_sql.ITEM_FORWARD_FILL,
    preparation.item_lag_features: preparation_sql.ITEM_LAG_FEATURES,
    preparation.item_zero_filled_units: preparation_sql.ITEM_ZERO_FILLED_UNITS,
    preparation.item_series_readiness: preparation_sql.ITEM_SERIES_READINESS,
    preparation.item_train_test_sets: preparation_sql.ITEM_TRAIN_TEST_SETS,
    preparation.weather_one_hot: preparation_sql.WEATHER_ONE_HOT,
    preparation.next_day_requests: preparation_sql.NEXT_DAY_REQUESTS,
    accuracy.logged_forecast_kpis: accuracy_sql.LOGGED_FORECAST_KPIS,
    accuracy.error_by_horizon: accuracy_sql.ERROR_BY_HORIZON,
    accuracy.best_model_per_store: accuracy_sql.BEST_MODEL_PER_STORE,
    accuracy.baseline_holdout_kpis: accuracy_sql.BASELINE_HOLDOUT_KPIS,
    accuracy.planner_forecast_kpis: accuracy_sql.PLANNER_FORECAST_KPIS,
    accuracy.rolling_origin_baseline: accuracy_sql.ROLLING_ORIGIN_BASELINE,
    accuracy.feature_target_correlations: accuracy_sql.FEATURE_TARGET_CORRELATIONS,
    accuracy.store_autocorrelation: accuracy_sql.STORE_AUTOCORRELATION,
    seasonal.sarima_fixed_forecast: seasonal_sql.SARIMA_FIXED_FORECAST,
    serving.request_validation: serving_sql.REQUEST_VALIDATION,
    serving.request_form_limits: serving_sql.REQUEST_FORM_LIMITS,
    serving.request_training_range: serving_sql.REQUEST_TRAINING_RANGE,
    serving.request_history_audit: serving_sql.REQUEST_HISTORY_AUDIT,
    serving.stream_request_errors_hourly: serving_sql.STREAM_REQUEST_ERRORS_HOURLY,
    updates.daily_table_upsert: updates_sql.DAILY_TABLE_UPSERT,
    updates.lag_features_refresh: updates_sql.LAG_FEATURES_REFRESH,
    updates.latest_forecast_upsert: updates_sql.LATEST_FORECAST_UPSERT,
    updates.profile_incremental_merge: updates_sql.PROFILE_INCREMENTAL_MERGE,
    updates.stream_csv_daily_totals: updates_sql.STREAM_CSV_DAILY_TOTALS,
    updates.stream_closed_days: updates_sql.STREAM_CLOSED_DAYS,
    updates.stream_item_lag_state: updates_sql.STREAM_ITEM_LAG_STATE,
    updates.stream_forecast_kpis: updates_sql.STREAM_FORECAST_KPIS,
}
CASES = [
    pytest.param(query, sql, id=query.__name__)
    for query, sql in REFERENCE_SQL_BY_QUERY.items()
]


@pytest.mark.parametrize(("query", "sql"), CASES)
def test_matches_sql_on_sample_tables(spark, medium_tables, query, sql):
    assert_matches_sql(query(spark, medium_tables), sql, medium_tables)


@pytest.mark.parametrize(("query", "sql"), CASES)
def test_matches_sql_on_edge_case_tables(spark, odd_tables, query, sql):
    assert_matches_sql(query(spark, odd_tables), sql, odd_tables)
