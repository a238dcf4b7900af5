"""DuckDB queries for the file ingestion and export jobs."""

from shelfcast.plans.common_sql import (
    ACCEPTED_LINES,
    COMMON_NULL_MARKERS,
    CSV_FIELD_PATTERN,
    NULL_MARKERS,
    PARSED_LINES,
    STORE_KEY,
    split_csv_fields,
    aggregate_daily_units,
    format_each,
    mape,
    parse_as,
    rmse,
)
from shelfcast.retail import MANIFEST_FIELDS

INVENTORY_CSV_INGEST = ACCEPTED_LINES

INVENTORY_CSV_QUARANTINE = f"""
SELECT line_id, file_name, line_no,
    CASE WHEN NOT well_shaped THEN 'shape' WHEN bad_fields LIKE 'sale_date%' THEN 'date' ELSE 'number' END AS reason,
    bad_fields, line_text
FROM ({PARSED_LINES}) WHERE NOT well_shaped OR bad_fields <> ''"""

_RECORDS = r"""regexp_extract_all(content, '(?:"[^"]*"|[^"\r\n])+')"""

_MANIFEST_RECORDS = f"""
SELECT file_id, record_no, {split_csv_fields("record")} AS f
FROM (SELECT file_id, unnest(records) AS record, generate_subscripts(records, 1) AS record_no
    FROM (SELECT file_id, {_RECORDS} AS records FROM manifest_files))"""

MANIFEST_CELLS = f"""
SELECT *, CASE WHEN text NOT IN {NULL_MARKERS} THEN text END AS cell
FROM (SELECT file_id, record_no, len(f) AS width, generate_subscripts(f, 1) AS column_no, unnest(f) AS text
    FROM ({_MANIFEST_RECORDS}))"""

_MANIFEST_VALUES = ", ".join(
    f"CASE WHEN f[{position}] NOT IN {NULL_MARKERS} THEN {parse_as(f'f[{position}]', data_type)} END AS {name}"
    for position, (name, data_type) in enumerate(MANIFEST_FIELDS.items(), 1)
)

MANIFEST_CSV_READ = f"""
SELECT file_id, {_MANIFEST_VALUES} FROM ({_MANIFEST_RECORDS}) WHERE record_no > 1 AND len(f) = 10"""

MANIFEST_TYPE_INFERENCE = f"""
WITH cells AS ({MANIFEST_CELLS}),
headers AS (SELECT file_id, width, column_no, text AS column_name FROM cells WHERE record_no = 1)
SELECT file_id, column_no, column_name,
    CASE WHEN count(record_no) = 0 THEN 'string'
        WHEN count({parse_as("cell", "bigint")}) = count(record_no) THEN 'int64'
        WHEN count({parse_as("cell", "double")}) = count(cell) THEN 'float64' ELSE 'string' END AS data_type,
    count(record_no) AS n_records, count(record_no) - count(cell) AS n_missing
FROM headers LEFT JOIN (SELECT * FROM cells WHERE record_no > 1) USING (file_id, width, column_no)
GROUP BY ALL"""

_FLOAT = r"(?i) *[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity) *"

CSV_LOAD_JOB = f"""
WITH files AS (
    SELECT file_id, list_filter({_RECORDS}, lambda r: trim(r, ' ') <> '') AS records FROM manifest_files
    WHERE len(regexp_extract_all(content, '"')) % 2 = 0),
accepted_files AS MATERIALIZED (
    SELECT *, {split_csv_fields("records[1]")} AS h FROM files
    WHERE list_bool_and(list_transform(records, lambda r: regexp_full_match(r, '{CSV_FIELD_PATTERN}(,{CSV_FIELD_PATTERN})*')))
        AND len(list_distinct(h)) = len(h) AND NOT list_contains(h, '')),
records AS (
    SELECT *, {split_csv_fields("record")} AS f
    FROM (SELECT file_id, h, unnest(records) AS record, generate_subscripts(records, 1) - 1 AS record_no
        FROM accepted_files)),
cells AS (
    SELECT file_id, record_no, column_name, f[list_position(h, column_name)] AS text,
        CASE WHEN text NOT IN {COMMON_NULL_MARKERS} THEN text END AS cell
    FROM records, (SELECT DISTINCT unnest(h) AS column_name FROM accepted_files)
    WHERE record_no > 0 AND len(f) <= len(h)),
types AS (
    SELECT column_name, CASE WHEN count({parse_as("cell", "bigint")}) = count(*) THEN 'int64'
        WHEN bool_and(regexp_full_match(coalesce(cell, '0'), '{_FLOAT}')) THEN 'float64'
        WHEN bool_and(lower(cell) IN ('true', 'false')) THEN 'bool' ELSE 'string' END AS data_type
    FROM cells GROUP BY ALL)
SELECT file_id, record_no, column_name, data_type,
    CASE data_type WHEN 'bool' THEN (lower(cell) = 'true')::DOUBLE WHEN 'string' THEN NULL
        ELSE try_cast(cell AS DOUBLE) END AS number_value,
    CASE WHEN data_type = 'string' THEN cell END AS text_value
FROM cells JOIN types USING (column_name)"""

PASSENGER_CSV_EXPORT = f"""
SELECT * REPLACE (
    {format_each("CASE WHEN NOT isnan({name}) THEN {name} END AS {name}", ["age", "fare", "refund"])},
    {format_each("nullif({name}, '') AS {name}", ["name", "ticket", "cabin", "port", "remarks"])})
FROM passengers"""

COMPARISON_CSV_PUBLISH = f"""
WITH days AS (
    SELECT run_id, store_id, sale_date,
        max(forecast) FILTER (model = 'forest' AND status = 'ok' AND isfinite(forecast)) AS forest,
        max(forecast) FILTER (model = 'sarima' AND status = 'ok' AND isfinite(forecast)) AS sarima
    FROM forecast_log WHERE model IN ('forest', 'sarima') GROUP BY ALL),
runs AS (SELECT run_id, store_id, bool_or(model = 'sarima' AND status <> 'ok') AS failed FROM forecast_log GROUP BY ALL)
SELECT sale_date, units_sold AS actual_sales, forest AS forest_forecast,
    CASE WHEN NOT failed THEN sarima END AS sarima_forecast, run_id, store_id, failed AS sarima_failed
FROM days JOIN runs USING (run_id, store_id) LEFT JOIN ({aggregate_daily_units(STORE_KEY)}) USING (store_id, sale_date)"""

CHART_JSON_PUBLISH = f"""
WITH days AS ({COMPARISON_CSV_PUBLISH}),
points AS (
    SELECT *, 'Actual Sales' AS series_name, actual_sales::DOUBLE AS value FROM days
    UNION ALL SELECT *, 'Random Forest Forecast', forest_forecast FROM days
    UNION ALL SELECT *, 'SARIMAX Forecast', sarima_forecast FROM days WHERE NOT sarima_failed)
SELECT run_id, store_id, series_name, list(sale_date ORDER BY sale_date) AS x, list(value ORDER BY sale_date) AS y
FROM points GROUP BY ALL"""

CHART_JSON_RELOAD = f"""
WITH charts AS (
    SELECT chart_id, content, CASE WHEN json_valid(content) THEN json_extract(content, '$.data') END AS data
    FROM chart_files),
series AS (
    SELECT chart_id, generate_subscripts(members, 1) AS series_no, unnest(members, max_depth := 2)
    FROM (SELECT chart_id, from_json(data, '[{{"name": "VARCHAR", "x": ["VARCHAR"], "y": ["DOUBLE"]}}]') AS members
        FROM charts WHERE json_type(data) = 'ARRAY')),
points AS (
    SELECT chart_id, series_no, name, unnest(x) AS x, unnest(y) AS y,
        unnest(generate_series(1, greatest(len(x), len(y)))) AS point_no
    FROM series)
SELECT chart_id, series_no, point_no, 'ok' AS status, name AS series_name,
    {parse_as("left(x, 10)", "date")} AS sale_date, y AS units
FROM points
UNION ALL
SELECT chart_id, 0, 0,
    CASE WHEN content IS NULL THEN 'not_found' WHEN json_type(data) = 'ARRAY' THEN 'empty' ELSE 'unreadable' END,
    NULL, NULL, NULL
FROM charts ANTI JOIN points USING (chart_id)"""

SAVED_CHART_REVIEW = f"""
WITH loaded AS MATERIALIZED ({CHART_JSON_RELOAD}),
days AS (
    SELECT chart_id, series_no, sale_date, arg_min(units, point_no) AS units FROM loaded
    WHERE sale_date IS NOT NULL AND isfinite(units) GROUP BY ALL),
actuals AS (
    SELECT chart_id, sale_date, units AS actual FROM days
    JOIN (SELECT chart_id, min(series_no) AS series_no FROM loaded WHERE series_name = 'Actual Sales' GROUP BY ALL)
    USING (chart_id, series_no))
SELECT chart_id, series_no, status, series_name, count(sale_date) AS n_days, min(sale_date) AS first_date,
    max(sale_date) AS last_date, count(actual) AS n_pairs, {rmse("actual", "units")} AS rmse,
    {mape("actual", "units")} AS mape
FROM (SELECT DISTINCT chart_id, series_no, status, series_name FROM loaded)
LEFT JOIN days USING (chart_id, series_no) LEFT JOIN actuals USING (chart_id, sale_date) GROUP BY ALL"""
