"""DuckDB reference query for the fixed-coefficient SARIMA forecast, evaluated recursively one day at a time."""

from shelfcast.plans.common_sql import STORE_KEY, aggregate_daily_units

# The lists y, w and e hold the last eight values, differenced values and residuals, most recent first.
SARIMA_FIXED_FORECAST = f"""
WITH RECURSIVE stores AS (
    SELECT store_id, max(sale_date) AS last_date, count(*) AS n, list(units_sold::DOUBLE ORDER BY sale_date) AS units
    FROM ({aggregate_daily_units(STORE_KEY)}) GROUP BY store_id
    HAVING n >= 30 AND max(sale_date) - min(sale_date) + 1 = n),
walk(store_id, day, y, w, e) AS (
    SELECT store_id, 8::BIGINT, list_reverse(units[1:8]), repeat([0::DOUBLE], 8), repeat([0::DOUBLE], 8) FROM stores
    UNION ALL
    SELECT store_id, day + 1, [value] || y[1:7], [value - base] || w[1:7], [value - base - expected] || e[1:7]
    FROM (
        SELECT walk.*, y[1] + y[7] - y[8] AS base,
            0.2 * w[1] + 0.1 * w[7] - 0.2 * 0.1 * w[8] - 0.7 * e[1] - 0.8 * e[7] + 0.7 * 0.8 * e[8] AS expected,
            coalesce(units[day + 1], base + expected) AS value
        FROM walk JOIN stores USING (store_id) WHERE day < n + 30))
SELECT store_id, day - n AS step, last_date + (day - n)::INTEGER AS sale_date, y[1] AS forecast
FROM walk JOIN stores USING (store_id) WHERE day > n"""
