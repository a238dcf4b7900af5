"""DuckDB reference queries for the profiling plans."""

from shelfcast.plans.common_sql import finite_or_null, parse_as, pearson, union
from shelfcast.plans.files_sql import MANIFEST_CELLS
from shelfcast.retail import MANIFEST_FIELDS, MEASURES

_INVENTORY_NUMERIC_COLUMNS = ("row_id", "store_id", "product_id", *MEASURES)
_PASSENGER_NUMERIC_COLUMNS = (
    "passenger_id",
    "survived",
    "pclass",
    "age",
    "relatives",
    "fare",
    "form_version",
    "refund",
)

_STATISTICS = """avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min_value, quantile_cont(v, 0.25) AS q25,
    quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max_value"""

# Unpivot table {name} to one row per cell, with the value as a string and its column's position and type.
_CELLS = """
    SELECT column_no, column_name, column_type,
        CASE WHEN column_type <> 'DOUBLE' THEN cell WHEN NOT isnan(try_cast(cell AS DOUBLE))
            THEN (try_cast(cell AS DOUBLE) + 0.0)::VARCHAR END AS cell
    FROM (SELECT COLUMNS(*)::VARCHAR FROM {name}) UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    JOIN (SELECT row_number() OVER () AS column_no, column_name, column_type FROM (DESCRIBE {name}))
        USING (column_name)"""

INVENTORY_TABLE_INFO = f"""
SELECT column_no, column_name,
    CASE column_type WHEN 'BIGINT' THEN 'integer' WHEN 'DOUBLE' THEN 'float' WHEN 'VARCHAR' THEN 'text'
        ELSE lower(column_type) END AS data_type,
    count(*) AS n_rows, count(cell) AS n_present, count(*) - count(cell) AS n_missing
FROM ({_CELLS.format(name="store_inventory")}) GROUP BY ALL"""

INVENTORY_DISTINCT_COUNTS = f"""
SELECT column_name, count(DISTINCT cell) AS n_distinct FROM ({_CELLS.format(name="store_inventory")}) GROUP BY ALL"""

_INVENTORY_VALUES = f"SELECT store_id, '{{name}}' AS column_name, {finite_or_null('{name}')} AS v FROM store_inventory"

INVENTORY_DESCRIBE = f"""
SELECT column_name, count(v) AS n, {_STATISTICS} FROM ({union(_INVENTORY_VALUES, _INVENTORY_NUMERIC_COLUMNS)}) GROUP BY ALL"""

STORE_PROFILES = f"""
SELECT store_id, column_name, count(v) AS n, count(*) - count(v) AS n_missing, count(DISTINCT v) AS n_distinct,
    {_STATISTICS}
FROM ({union(_INVENTORY_VALUES, MEASURES)}) WHERE store_id IS NOT NULL GROUP BY ALL"""

_BUSINESS_CELLS = union(
    f"SELECT '{{name}}' AS table_name, * FROM ({_CELLS})",
    ["customer", "supplier", "part", "orders", "lineitem", "events"],
)

MULTI_TABLE_PROFILE = f"""
SELECT table_name, column_no, column_name, count(*) AS n_rows, count(*) - count(cell) AS n_missing,
    count(DISTINCT cell) AS n_distinct, min(v) AS min_value, avg(v) AS mean, max(v) AS max_value
FROM (
    SELECT *, CASE WHEN column_type IN ('INTEGER', 'BIGINT', 'DOUBLE')
        THEN {finite_or_null("try_cast(cell AS DOUBLE)")} END AS v
    FROM ({_BUSINESS_CELLS}))
GROUP BY ALL"""

PASSENGER_NULL_COUNTS = f"""
SELECT column_name, count(*) - count(cell) AS n_missing FROM ({_CELLS.format(name="passengers")}) GROUP BY ALL"""

PASSENGER_VALUE_COUNTS = union(
    """SELECT '{name}' AS column_name, {name}::VARCHAR AS value_text, count(*) AS n,
        row_number() OVER (ORDER BY count(*) DESC, {name}::VARCHAR) AS place
    FROM passengers WHERE {name} IS NOT NULL GROUP BY {name}""",
    ["survived", "pclass", "port", "cabin", "ticket"],
)

CLASS_SURVIVAL_COUNTS = """
SELECT pclass, survived, count(*) AS n FROM passengers WHERE pclass IS NOT NULL AND survived IS NOT NULL GROUP BY ALL"""

_PASSENGER_VALUES = f"SELECT passenger_id, '{{name}}' AS column_name, {finite_or_null('{name}')} AS v FROM passengers"

PASSENGER_HISTOGRAMS = f"""
WITH counts AS (
    SELECT column_name, floor(v + 0.5)::BIGINT AS bin_centre, count(*) AS n
    FROM ({union(_PASSENGER_VALUES, ["survived", "relatives", "age"])}) WHERE v IS NOT NULL GROUP BY ALL),
bins AS (
    SELECT column_name, unnest(generate_series(min(bin_centre), max(bin_centre))) AS bin_centre
    FROM counts GROUP BY column_name)
SELECT column_name, bin_centre, coalesce(n, 0) AS n FROM bins LEFT JOIN counts USING (column_name, bin_centre)"""

PASSENGER_CORRELATIONS = f"""
WITH cells AS ({union(_PASSENGER_VALUES, _PASSENGER_NUMERIC_COLUMNS)})
SELECT a.column_name AS column_a, b.column_name AS column_b, count(a.v + b.v) AS n_pairs,
    {pearson("a.v", "b.v")} AS correlation
FROM cells a JOIN cells b USING (passenger_id) GROUP BY ALL"""

PASSENGER_SCATTER_POINTS = """
WITH numbered AS (SELECT row_number() OVER (ORDER BY passenger_id) AS point_no, * FROM passengers)
SELECT 'name' AS chart, point_no, passenger_id, survived AS x, name AS y_text, NULL::DOUBLE AS y_number
FROM numbered WHERE point_no <= 25
UNION ALL
SELECT 'age', point_no, passenger_id, survived, NULL, CASE WHEN NOT isnan(age) THEN age END
FROM numbered WHERE point_no <= 50"""

PROFILE_JOB_FROM_CSV = f"""
WITH cells AS (
    SELECT column_no, cell, {parse_as("cell", "bigint")} AS whole, {parse_as("cell", "double")} AS number
    FROM ({MANIFEST_CELLS}) WHERE record_no > 1 AND width = 10),
types AS (
    SELECT column_no, CASE WHEN count(whole) = count(*) THEN 'int64' WHEN count(number) = count(cell) THEN 'float64'
        ELSE 'string' END AS data_type
    FROM cells GROUP BY ALL)
SELECT column_no, {list(MANIFEST_FIELDS)}[column_no] AS column_name, data_type, count(*) - count(cell) AS n_missing,
    CASE data_type WHEN 'int64' THEN count(DISTINCT whole) WHEN 'float64' THEN count(DISTINCT number)
        ELSE count(DISTINCT cell) END AS n_distinct,
    {_STATISTICS}
FROM (SELECT *, CASE WHEN data_type <> 'string' THEN number END AS v FROM cells JOIN types USING (column_no))
GROUP BY column_no, data_type"""
