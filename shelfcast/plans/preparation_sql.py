"""DuckDB queries for the daily time series and feature tables."""

from shelfcast.plans.common_sql import (
    ACCEPTED_EXPORT_RECORDS,
    CALENDAR_COLUMNS,
    CHAIN_FEATURES,
    CHAIN_ROWS,
    ITEM_KEY,
    STORE_KEY,
    build_daily_rollup,
    aggregate_daily_units,
    features,
    build_filled_daily_rollup,
    with_lags,
)

TOTAL_DAILY_TABLE = (
    f"SELECT * EXCLUDE (chain) FROM ({build_filled_daily_rollup('chain', CHAIN_ROWS)})"
)

TOTAL_FEATURE_TABLE = f"""
WITH days AS (SELECT sale_date, weather_condition AS weather FROM ({TOTAL_DAILY_TABLE})),
listed AS (SELECT *, (SELECT list_sort(list_distinct(list(weather)))[2:] FROM days) AS categories FROM days)
SELECT f.*, list_transform(categories, lambda c: (c IS NOT DISTINCT FROM weather)::BIGINT) AS weather_flags
FROM ({CHAIN_FEATURES}) f JOIN listed USING (sale_date)"""

PREPARATION_JOB_FROM_EXPORT = f"""
WITH store_inventory AS MATERIALIZED ({ACCEPTED_EXPORT_RECORDS})
SELECT *, (SELECT list_sort(list_distinct(list('weather_condition_' || weather_condition)))[2:]
    FROM ({TOTAL_DAILY_TABLE})) AS weather_names
FROM ({TOTAL_FEATURE_TABLE})"""

STORE_DAILY_TABLE = build_filled_daily_rollup(STORE_KEY)

STORE_FEATURE_TABLE = features(STORE_KEY)

DAILY_UNITS_ALL_LEVELS = """
SELECT series_level, series_id, sale_date, count(*) AS n_rows, coalesce(sum(units_sold), 0)::BIGINT AS units_sold
FROM (
    SELECT 'total' AS series_level, 0::BIGINT AS series_id, * FROM store_inventory
    UNION ALL SELECT 'store', store_id, * FROM store_inventory
    UNION ALL SELECT 'product', product_id, * FROM store_inventory)
WHERE series_id IS NOT NULL AND sale_date IS NOT NULL GROUP BY ALL"""

PRODUCT_DAILY_PROMOTIONS = f"SELECT product_id, sale_date, holiday_promotion FROM ({build_daily_rollup('product_id')})"

ITEM_FORWARD_FILL = f"""
WITH days AS ({build_daily_rollup(ITEM_KEY)})
SELECT d.store_id, d.product_id, d.sale_date, p.price, p.sale_date AS price_date,
    c.competitor_pricing, c.sale_date AS competitor_date
FROM days d
ASOF LEFT JOIN (SELECT * FROM days WHERE price IS NOT NULL) p
    ON d.store_id = p.store_id AND d.product_id = p.product_id AND d.sale_date >= p.sale_date
ASOF LEFT JOIN (SELECT * FROM days WHERE competitor_pricing IS NOT NULL) c
    ON d.store_id = c.store_id AND d.product_id = c.product_id AND d.sale_date >= c.sale_date"""

ITEM_LAG_FEATURES = with_lags(aggregate_daily_units(ITEM_KEY), ITEM_KEY)

ITEM_ZERO_FILLED_UNITS = f"""
WITH days AS ({aggregate_daily_units(ITEM_KEY)}),
calendar AS (
    SELECT {ITEM_KEY}, unnest(generate_series(min(sale_date), max(sale_date), INTERVAL 1 DAY))::DATE AS sale_date
    FROM days GROUP BY {ITEM_KEY})
SELECT {ITEM_KEY}, sale_date, coalesce(days.units_sold, 0) AS units_sold, days.units_sold IS NULL AS is_added
FROM calendar LEFT JOIN days USING ({ITEM_KEY}, sale_date)"""

ITEM_SERIES_READINESS = f"""
SELECT {ITEM_KEY}, min(sale_date) AS first_date, max(sale_date) AS last_date, count(*) AS n_days,
    count(*) FILTER (units_sold = 0) AS zero_days, coalesce(sum(gap), 0)::BIGINT AS missing_days,
    coalesce(max(gap), 0) AS longest_gap,
    CASE WHEN n_days < 30 THEN 'short' WHEN missing_days > 0 THEN 'gaps' ELSE 'ok' END AS status
FROM (SELECT *, sale_date - lag(sale_date) OVER (PARTITION BY {ITEM_KEY} ORDER BY sale_date) - 1 AS gap
    FROM ({aggregate_daily_units(ITEM_KEY)}))
GROUP BY {ITEM_KEY}"""

ITEM_TRAIN_TEST_SETS = f"""
SELECT *, row_number() OVER (PARTITION BY {ITEM_KEY} ORDER BY sale_date DESC) <= 30 AS is_test FROM ({features(ITEM_KEY)})"""

WEATHER_ONE_HOT = """
SELECT row_id, list_transform(categories, lambda c: (c IS NOT DISTINCT FROM weather)::BIGINT) AS weather_flags,
    CASE WHEN list_contains(categories, weather) THEN 'weather_condition_' || weather END AS indicator
FROM (
    SELECT row_id, weather_condition AS weather,
        (SELECT list_sort(list_distinct(list(weather_condition)))[2:] FROM store_inventory) AS categories
    FROM store_inventory)"""

NEXT_DAY_REQUESTS = f"""
WITH days AS (SELECT * EXCLUDE (weather_condition) FROM ({build_filled_daily_rollup(STORE_KEY)})),
history AS (
    SELECT store_id, max(sale_date) AS sale_date, list(units_sold ORDER BY sale_date DESC) AS units
    FROM days GROUP BY store_id),
next_days AS (SELECT * REPLACE (sale_date + 1 AS sale_date) FROM days JOIN history USING (store_id, sale_date))
SELECT * FROM (
    SELECT * EXCLUDE (units_sold, units), {CALENDAR_COLUMNS},
        units[1] AS lag_1, units[7] AS lag_7, units[30] AS lag_30, list_avg(units[1:7]) AS rolling_mean_7
    FROM next_days)
WHERE COLUMNS(*) IS NOT NULL"""
