"""DuckDB reference queries for the request validation and monitoring plans."""

from shelfcast.plans.common_sql import (
    CHAIN_FEATURES,
    WHITE_SPACE,
    checked_requests,
    parse_as,
    union,
)
from shelfcast.retail import FEATURES, FORM_LIMITS

REQUEST_VALIDATION = checked_requests(
    "SELECT DISTINCT * FROM score_requests", "request_id"
)

_VALUES_WITH_LIMITS = "\nUNION ALL ".join(
    f"""SELECT request_id, '{name}' AS feature, {parse_as(name, "bigint", WHITE_SPACE)} AS given_value,
        {low}::BIGINT AS low, {high}::BIGINT AS high FROM score_requests"""
    for name, (low, high) in FORM_LIMITS.items()
)

REQUEST_FORM_LIMITS = f"SELECT DISTINCT * FROM ({_VALUES_WITH_LIMITS}) WHERE given_value NOT BETWEEN low AND high"

_TRAINING_RANGES = union(
    """SELECT '{name}' AS feature, min({name})::DOUBLE AS train_min, avg({name}) AS train_mean,
        max({name})::DOUBLE AS train_max FROM training""",
    FEATURES,
)

REQUEST_TRAINING_RANGE = f"""
WITH training AS ({CHAIN_FEATURES}),
valid AS (SELECT * FROM ({REQUEST_VALIDATION}) WHERE status = 'ok'),
asked AS ({union("SELECT '{name}' AS feature, {name}::DOUBLE AS v FROM valid", FEATURES)})
SELECT feature, train_min, train_mean, train_max, count(v) AS n_requests,
    count(*) FILTER (v < train_min - 1e-6) AS n_below, count(*) FILTER (v > train_max + 1e-6) AS n_above,
    quantile_cont(v, 0.5) AS request_median
FROM ({_TRAINING_RANGES}) LEFT JOIN asked USING (feature) GROUP BY ALL"""

STREAM_REQUEST_ERRORS_HOURLY = f"""
SELECT date_trunc('hour', received_at) AS hour_start, count(*) AS n_deliveries,
    count(DISTINCT request_id) AS n_requests,
    count(DISTINCT request_id) FILTER (status = 'ok') AS n_ok,
    count(DISTINCT request_id) FILTER (status = 'missing') AS n_missing,
    count(DISTINCT request_id) FILTER (status = 'invalid') AS n_invalid
FROM ({checked_requests("SELECT * FROM score_requests", "request_id, received_at")}) GROUP BY ALL"""

REQUEST_HISTORY_AUDIT = f"""
WITH counted AS (
    SELECT *, CASE WHEN year BETWEEN 1 AND 9999 AND dayofyear BETWEEN 1 AND 366
        THEN make_date(year, 1, 1) + (dayofyear - 1)::INTEGER END AS day
    FROM ({REQUEST_VALIDATION}) WHERE status = 'ok'),
dated AS MATERIALIZED (SELECT *, CASE WHEN year(day) = year THEN day END AS sale_date FROM counted),
history AS (
    SELECT sale_date AS past, coalesce(sum(units_sold), 0)::BIGINT AS units FROM store_inventory
    WHERE sale_date IS NOT NULL GROUP BY ALL),
earlier AS (
    SELECT sale_date, list(units ORDER BY past DESC) AS units
    FROM (SELECT DISTINCT sale_date FROM dated) JOIN history ON past < sale_date
    WHERE sale_date <= (SELECT max(past) + 1 FROM history) GROUP BY ALL)
SELECT request_id, sale_date,
    coalesce(dayofweek = isodow(sale_date) - 1 AND weekofyear = weekofyear(sale_date) AND month = month(sale_date),
        false) AS calendar_agrees,
    units[1] AS true_lag_1, units[7] AS true_lag_7, units[30] AS true_lag_30,
    CASE WHEN len(units) >= 7 THEN list_avg(units[1:7]) END AS true_rolling_mean_7,
    greatest(abs(true_lag_1::DOUBLE - lag_1), abs(true_lag_7::DOUBLE - lag_7), abs(true_lag_30::DOUBLE - lag_30),
        abs(true_rolling_mean_7 - rolling_mean_7)) AS max_lag_error
FROM dated LEFT JOIN earlier USING (sale_date)"""
