"""DuckDB queries for the accuracy reports."""

from shelfcast.plans.common_sql import (
    ITEM_KEY,
    FORECASTS_WITH_ACTUALS,
    STORE_KEY,
    aggregate_daily_units,
    features,
    mape,
    pearson,
    rmse,
    union,
    with_lags,
)
from shelfcast.retail import FEATURES

ERROR_METRICS = f"{rmse('units_sold', 'forecast')} AS rmse, {mape('units_sold', 'forecast')} AS mape"
_MAPE_NONZERO = f"{mape('units_sold', 'forecast', 'units_sold <> 0')} AS mape_nonzero"

_NUMBERED_DAYS = f"""
    SELECT *, row_number() OVER (PARTITION BY store_id ORDER BY sale_date) AS row_no FROM ({aggregate_daily_units(STORE_KEY)})"""

LOGGED_FORECAST_KPIS = f"""
SELECT store_id, model, count(*) AS n, count(*) FILTER (units_sold = 0) AS n_zero_actuals, {ERROR_METRICS}
FROM ({FORECASTS_WITH_ACTUALS}) GROUP BY ALL"""

ERROR_BY_HORIZON = f"""
SELECT model, sale_date - origin_date AS horizon, count(*) AS n, {ERROR_METRICS}, {_MAPE_NONZERO}
FROM ({FORECASTS_WITH_ACTUALS}) GROUP BY ALL"""

BEST_MODEL_PER_STORE = f"""
WITH scored AS ({FORECASTS_WITH_ACTUALS}),
pairs AS (
    SELECT store_id, f.units_sold, f.forecast AS forest, s.forecast AS sarima
    FROM scored f JOIN scored s USING (run_id, store_id, sale_date) WHERE f.model = 'forest' AND s.model = 'sarima')
SELECT store_id, count(units_sold) AS n_pairs,
    {mape("units_sold", "forest")} AS forest_mape, {mape("units_sold", "sarima")} AS sarima_mape,
    CASE WHEN sarima_mape < forest_mape * (1 - 1e-9) THEN 'sarima' ELSE 'forest' END AS best_model
FROM (SELECT DISTINCT store_id FROM forecast_log) LEFT JOIN pairs USING (store_id) GROUP BY store_id"""

_BASELINES = union(
    "SELECT *, '{name}' AS baseline, {name}::DOUBLE AS forecast FROM holdout",
    ["lag_1", "lag_7", "lag_30", "rolling_mean_7"],
)

BASELINE_HOLDOUT_KPIS = f"""
WITH holdout AS (
    SELECT * FROM ({with_lags(aggregate_daily_units(ITEM_KEY), ITEM_KEY)})
    QUALIFY row_number() OVER (PARTITION BY {ITEM_KEY} ORDER BY sale_date DESC) <= 30)
SELECT {ITEM_KEY}, baseline, count(*) AS n, {ERROR_METRICS} FROM ({_BASELINES}) WHERE forecast IS NOT NULL GROUP BY ALL"""

PLANNER_FORECAST_KPIS = f"""
SELECT product_id, date_trunc('month', sale_date)::DATE AS month_start, count(*) AS n, {ERROR_METRICS}, {_MAPE_NONZERO}
FROM (SELECT product_id, sale_date, units_sold, demand_forecast AS forecast FROM store_inventory)
WHERE COLUMNS(*) IS NOT NULL AND isfinite(forecast) GROUP BY ALL"""

ROLLING_ORIGIN_BASELINE = f"""
WITH days AS ({_NUMBERED_DAYS}),
folds AS (
    SELECT store_id, fold, n - 30 * fold AS n_train
    FROM (SELECT store_id, count(*) AS n, unnest(range(1, 6)) AS fold FROM days GROUP BY store_id)),
tests AS (
    SELECT f.*, t.sale_date, t.units_sold, s.units_sold AS forecast
    FROM folds f
    JOIN days t ON t.store_id = f.store_id AND t.row_no BETWEEN n_train + 1 AND n_train + 30
    JOIN days s ON s.store_id = f.store_id AND s.row_no = n_train - 6 + (t.row_no - n_train - 1) % 7
    WHERE n_train >= 7)
SELECT store_id, fold, n_train, min(sale_date) AS first_date, max(sale_date) AS last_date, {ERROR_METRICS}
FROM tests GROUP BY ALL"""

FEATURE_TARGET_CORRELATIONS = f"""
WITH features AS ({features(STORE_KEY)})
SELECT store_id, feature, count(*) AS n, {pearson("v", "units_sold", 1e-9)} AS correlation
FROM ({union("SELECT store_id, units_sold, '{name}' AS feature, {name}::DOUBLE AS v FROM features", FEATURES)})
GROUP BY ALL"""

STORE_AUTOCORRELATION = f"""
WITH days AS ({_NUMBERED_DAYS})
SELECT a.store_id, lag_rows, count(b.units_sold) AS n_pairs, {pearson("a.units_sold", "b.units_sold")} AS correlation
FROM (SELECT *, unnest(range(1, 31)) AS lag_rows FROM days) a
LEFT JOIN days b ON a.store_id = b.store_id AND b.row_no = a.row_no - lag_rows
GROUP BY ALL"""
