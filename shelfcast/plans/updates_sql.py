"""DuckDB reference queries for the incremental update plans, each written as a full recompute."""

from shelfcast.plans.accuracy_sql import ERROR_METRICS
from shelfcast.plans.common_sql import (
    ACCEPTED_LINES,
    ITEM_KEY,
    FORECASTS_WITH_ACTUALS,
    STORE_KEY,
    build_daily_rollup,
    aggregate_daily_units,
    with_lags,
)

DAILY_TABLE_UPSERT = f"""
SELECT * EXCLUDE (weather_condition) FROM ({build_daily_rollup(STORE_KEY)})
JOIN (
    SELECT store_id, sale_date,
        max(CASE WHEN received_at < '2021-02-01' THEN 1 WHEN received_at < '2021-03-01' THEN 2 ELSE 3 END)::BIGINT
            AS last_batch
    FROM store_inventory GROUP BY ALL)
USING (store_id, sale_date)"""

_EARLIER_ROWS = "(SELECT * FROM store_inventory WHERE received_at < '2021-03-01')"

LAG_FEATURES_REFRESH = f"""
WITH earlier AS ({with_lags(aggregate_daily_units(ITEM_KEY, _EARLIER_ROWS), ITEM_KEY)}),
rebuilt AS ({with_lags(aggregate_daily_units(ITEM_KEY), ITEM_KEY)})
SELECT {ITEM_KEY}, sale_date, CASE WHEN earlier.units_sold IS NULL THEN 'inserted' ELSE 'updated' END AS change_type,
    changed.* EXCLUDE ({ITEM_KEY}, sale_date)
FROM (SELECT * FROM rebuilt EXCEPT SELECT * FROM earlier) changed LEFT JOIN earlier USING ({ITEM_KEY}, sale_date)"""

LATEST_FORECAST_UPSERT = """
SELECT store_id, model, sale_date, run_id, issued_at, forecast,
    try_cast(round_even(forecast, 0) AS BIGINT) AS forecast_units
FROM forecast_log WHERE status = 'ok' AND isfinite(forecast)
QUALIFY row_number() OVER (PARTITION BY store_id, model, sale_date ORDER BY issued_at DESC, run_id DESC) = 1"""

PROFILE_INCREMENTAL_MERGE = """
WITH cells AS (
    SELECT load_month, column_name, CASE WHEN isfinite(cell) THEN cell END AS v
    FROM (
        SELECT date_trunc('month', received_at)::DATE AS load_month,
            COLUMNS('units_sold|price|discount|competitor_pricing|demand_forecast|holiday_promotion')::DOUBLE
        FROM store_inventory)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (load_month)))))
SELECT loads.load_month, column_name, count(v) AS n, count(*) - count(v) AS n_missing,
    avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min_value, max(v) AS max_value
FROM (SELECT DISTINCT load_month FROM cells) loads JOIN cells ON cells.load_month <= loads.load_month
GROUP BY ALL"""

STREAM_CSV_DAILY_TOTALS = f"""
WITH accepted AS (SELECT 0 AS chain, * FROM ({ACCEPTED_LINES}))
SELECT * EXCLUDE (chain, weather_condition) FROM ({build_daily_rollup("chain", "accepted")})"""

STREAM_CLOSED_DAYS = """
SELECT store_id, sale_date,
    count(*) FILTER (NOT is_late) AS n_rows, coalesce(sum(units) FILTER (NOT is_late), 0)::BIGINT AS units_sold,
    count(*) FILTER (is_late) AS late_rows, coalesce(sum(units) FILTER (is_late), 0)::BIGINT AS late_units
FROM (SELECT *, units_sold AS units, received_at::DATE - sale_date > 7 AS is_late FROM store_inventory)
WHERE store_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY ALL"""

STREAM_ITEM_LAG_STATE = f"""
SELECT {ITEM_KEY}, last_date, units[1] AS lag_1, units[7] AS lag_7, units[30] AS lag_30,
    CASE WHEN len(units) >= 7 THEN list_avg(units[1:7]) END AS rolling_mean_7
FROM (SELECT {ITEM_KEY}, max(sale_date) AS last_date, list(units_sold ORDER BY sale_date DESC) AS units
    FROM ({aggregate_daily_units(ITEM_KEY)}) GROUP BY ALL)"""

STREAM_FORECAST_KPIS = f"SELECT run_id, model, count(*) AS n, {ERROR_METRICS} FROM ({FORECASTS_WITH_ACTUALS}) GROUP BY ALL"
