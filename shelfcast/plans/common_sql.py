"""DuckDB SQL fragments shared across queries."""

from collections.abc import Iterable

from shelfcast.retail import (
    EXPORT_HEADERS,
    INVENTORY_FIELDS,
    MEAN_INPUTS,
    REQUEST_TYPES,
)

STORE_KEY = "store_id"
ITEM_KEY = "store_id, product_id"
NULL_MARKERS = "('', 'NA', 'N/A', 'NaN', 'null', 'NULL')"
COMMON_NULL_MARKERS = """('', 'NA', 'N/A', 'n/a', 'NaN', 'nan', '-NaN', '-nan', 'null', 'NULL', 'None', '<NA>',
    '#NA', '#N/A', '#N/A N/A', '1.#IND', '-1.#IND', '1.#QNAN', '-1.#QNAN')"""
CSV_FIELD_PATTERN = '(?:"(?:[^"]|"")*"|[^",]*)'

CALENDAR_COLUMNS = """isodow(sale_date) - 1 AS dayofweek, dayofyear(sale_date) AS dayofyear,
    weekofyear(sale_date) AS weekofyear, month(sale_date) AS month, year(sale_date) AS year"""


def format_each(template: str, names: Iterable[str], separator: str = ", ") -> str:
    """Format the template with each ``{name}`` and its 1-based position ``{no}``, and join the results."""
    return separator.join(
        template.format(name=name, no=position)
        for position, name in enumerate(names, 1)
    )


def union(template: str, names: Iterable[str]) -> str:
    """Combine one templated SELECT per name with UNION ALL."""
    return format_each(template, names, "\nUNION ALL ")


def finite_or_null(expr: str) -> str:
    """Build an expression that casts to DOUBLE and replaces non-finite values with null."""
    return f"CASE WHEN isfinite({expr}::DOUBLE) THEN {expr}::DOUBLE END"


def parse_as(expr: str, data_type: str, trim_chars: str = " ") -> str:
    """Build an expression that strictly parses a string as ``data_type``, returning null for invalid input."""
    if data_type == "string":
        return expr
    if data_type == "date":
        pattern = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"
        return f"CASE WHEN regexp_full_match({expr}, '{pattern}') THEN try_cast(left({expr}, 10) AS DATE) END"
    trimmed = f"trim({expr}, '{trim_chars}')"
    number = f"try_cast({trimmed} AS {data_type})"
    pattern = (
        r"[+-]?\d+"
        if data_type == "bigint"
        else r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
    )
    return f"CASE WHEN regexp_full_match({trimmed}, '{pattern}') AND isfinite({number}) THEN {number} END"


def split_csv_fields(record: str) -> str:
    """Build an expression that splits a well-formed CSV record into a list of unquoted fields."""
    return f"""list_transform(regexp_extract_all({record} || ',', '({CSV_FIELD_PATTERN}),', 1),
        lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END)"""


def rmse(actual: str, forecast: str) -> str:
    """Build an aggregate expression for the root mean squared error."""
    return f"sqrt(avg(pow({actual} - {forecast}, 2)))"


def mape(actual: str, forecast: str, condition: str = "true") -> str:
    """Build an aggregate expression for the mean absolute percentage error over rows matching ``condition``."""
    return f"100 * avg(abs({actual} - {forecast}) / greatest(abs({actual}), pow(2, -52))) FILTER ({condition})"


def pearson(x: str, y: str, tolerance: float = 0) -> str:
    """Build a Pearson correlation aggregate that is null if either input is constant over the non-null pairs."""
    not_null_filter = f"FILTER ({x} IS NOT NULL AND {y} IS NOT NULL)"
    min_range = f"least(max({x}) {not_null_filter} - min({x}) {not_null_filter}, max({y}) {not_null_filter} - min({y}) {not_null_filter})"
    return f"CASE WHEN {min_range} > 0 AND {min_range} >= {tolerance} THEN corr({x}, {y}) END"


def _keys_not_null(keys: str) -> str:
    return format_each("{name} IS NOT NULL", [*keys.split(", "), "sale_date"], " AND ")


def aggregate_daily_units(keys: str, source: str = "store_inventory") -> str:
    """Build a query that sums units sold per series and day."""
    return f"""SELECT {keys}, sale_date, coalesce(sum(units_sold), 0)::BIGINT AS units_sold
        FROM {source} WHERE {_keys_not_null(keys)} GROUP BY ALL"""


def build_daily_rollup(keys: str, source: str = "store_inventory") -> str:
    """Build a query for row counts, total units, input means, and weather and promotion modes per series and day."""
    mode_joins = format_each(
        f"""LEFT JOIN (SELECT {keys}, sale_date, {{name}} FROM {source} WHERE {{name}} IS NOT NULL
            GROUP BY {keys}, sale_date, {{name}}
            QUALIFY row_number() OVER (PARTITION BY {keys}, sale_date ORDER BY count(*) DESC, {{name}}) = 1)
        USING ({keys}, sale_date)""",
        ["weather_condition", "holiday_promotion"],
        "\n",
    )
    return f"""SELECT * FROM (
        SELECT {keys}, sale_date, count(*) AS n_rows, coalesce(sum(units_sold), 0)::BIGINT AS units_sold,
            {format_each(f"avg({finite_or_null('{name}')}) AS {{name}}", MEAN_INPUTS)}
        FROM {source} WHERE {_keys_not_null(keys)} GROUP BY ALL) {mode_joins}"""


def build_filled_daily_rollup(keys: str, source: str = "store_inventory") -> str:
    """Build the daily rollup query with means and modes forward-filled."""
    fill_columns = [*MEAN_INPUTS, "weather_condition", "holiday_promotion"]
    return f"""SELECT {keys}, sale_date, units_sold, {format_each("last_value({name} IGNORE NULLS) OVER w AS {name}", fill_columns)}
        FROM ({build_daily_rollup(keys, source)}) WINDOW w AS (PARTITION BY {keys} ORDER BY sale_date)"""


def with_lags(daily_query: str, keys: str) -> str:
    """Add lag and trailing rolling mean columns to a daily query."""
    return f"""SELECT *, {format_each("lag(units_sold, {name}) OVER w AS lag_{name}", ["1", "7", "30"])},
            ({format_each("lag(units_sold, {name}) OVER w", "1234567", " + ")}) / 7 AS rolling_mean_7
        FROM ({daily_query}) WINDOW w AS (PARTITION BY {keys} ORDER BY sale_date)"""


def features(keys: str, source: str = "store_inventory") -> str:
    """Build a query for the label and model features, dropping rows that contain nulls."""
    daily_query = f"SELECT * EXCLUDE (weather_condition), {CALENDAR_COLUMNS} FROM ({build_filled_daily_rollup(keys, source)})"
    return (
        f"SELECT * FROM ({with_lags(daily_query, keys)}) WHERE COLUMNS(*) IS NOT NULL"
    )


CHAIN_ROWS = "(SELECT 0 AS chain, * FROM store_inventory)"
CHAIN_FEATURES = f"SELECT * EXCLUDE (chain) FROM ({features('chain', CHAIN_ROWS)})"

FORECASTS_WITH_ACTUALS = f"""SELECT * FROM (SELECT DISTINCT * FROM forecast_log WHERE status = 'ok' AND isfinite(forecast))
    JOIN ({aggregate_daily_units(STORE_KEY)}) USING (store_id, sale_date)"""

_LINE_VALUES = ", ".join(
    f"CASE WHEN f[{position}] NOT IN {NULL_MARKERS} THEN {parse_as(f'f[{position}]', data_type)} END AS {name}"
    for position, (name, data_type) in enumerate(INVENTORY_FIELDS.items(), 1)
)
_LINE_PARSE_FAILURES = format_each(
    f"CASE WHEN f[{{no}}] NOT IN {NULL_MARKERS} AND {{name}} IS NULL THEN '{{name}}' END",
    INVENTORY_FIELDS,
)
PARSED_LINES = f"""
SELECT *, CASE WHEN well_shaped THEN concat_ws(',', {_LINE_PARSE_FAILURES}) ELSE '' END AS bad_fields
FROM (SELECT *, {_LINE_VALUES} FROM (
    SELECT *, regexp_full_match(line_text, '{CSV_FIELD_PATTERN}(,{CSV_FIELD_PATTERN}){{9}}') AS well_shaped,
        {split_csv_fields("line_text")} AS f
    FROM inventory_lines WHERE line_text <> '' AND line_text NOT LIKE 'Date,%'))"""
ACCEPTED_LINES = f"SELECT {', '.join(INVENTORY_FIELDS)} FROM ({PARSED_LINES}) WHERE well_shaped AND bad_fields = ''"


def _parse_export_value(expr: str, data_type: str) -> str:
    if data_type != "date":
        return parse_as(expr, data_type)
    alt_date_pattern = r"\d\d?/\d\d?/\d{4}|\d{4}-\d\d?-\d\d?|\d{8}"
    return f"""CASE WHEN regexp_full_match({expr}, '{alt_date_pattern}')
        THEN try_strptime({expr}, ['%m/%d/%Y', '%Y-%m-%d', '%Y%m%d'])::DATE ELSE {parse_as(expr, "date")} END"""


_EXPORT_TEXTS = ", ".join(
    f"f[list_position(h, '{header}')] AS t_{name}"
    for name, header in EXPORT_HEADERS.items()
)
_EXPORT_VALUES = ", ".join(
    f"CASE WHEN t_{name} NOT IN {COMMON_NULL_MARKERS} THEN {_parse_export_value(f't_{name}', data_type)} END AS {name}"
    for name, data_type in INVENTORY_FIELDS.items()
    if name in EXPORT_HEADERS
)
_EXPORT_FIELD_IS_VALID = (
    f"(coalesce(t_{{name}}, '') IN {COMMON_NULL_MARKERS} OR {{name}} IS NOT NULL)"
)
ACCEPTED_EXPORT_RECORDS = f"""
SELECT {", ".join(EXPORT_HEADERS)} FROM (SELECT *, {_EXPORT_VALUES} FROM (SELECT {_EXPORT_TEXTS} FROM (
    SELECT *, first_value(f) OVER w AS h, row_number() OVER w AS record_no
    FROM (SELECT *, {split_csv_fields("line_text")} AS f FROM inventory_lines WHERE line_text <> '')
    WINDOW w AS (PARTITION BY file_name ORDER BY line_no, line_id))
    WHERE record_no > 1 AND len(f) <= len(h) AND list_has_all(h, {list(EXPORT_HEADERS.values())})
        AND regexp_full_match(line_text, '{CSV_FIELD_PATTERN}(,{CSV_FIELD_PATTERN})*')))
WHERE {format_each(_EXPORT_FIELD_IS_VALID, EXPORT_HEADERS, " AND ")}"""

WHITE_SPACE = " \t\n\v\f\r"


def checked_requests(requests_query: str, key: str) -> str:
    """Build a query that parses and validates request features, adding ``status`` and ``bad_fields``."""
    parsed_columns = ", ".join(
        f"{parse_as(f'r.{name}', data_type, WHITE_SPACE)} AS {name}"
        for name, data_type in REQUEST_TYPES.items()
    )
    return f"""SELECT * EXCLUDE (texts),
        CASE WHEN {format_each("(texts.{name} IS NOT NULL AND {name} IS NULL)", REQUEST_TYPES, " OR ")} THEN 'invalid'
            WHEN {format_each("{name} IS NULL", REQUEST_TYPES, " OR ")} THEN 'missing' ELSE 'ok' END AS status,
        concat_ws(',', {format_each("CASE WHEN {name} IS NULL THEN '{name}' END", REQUEST_TYPES)}) AS bad_fields
    FROM (SELECT {key}, r AS texts, {parsed_columns} FROM ({requests_query}) r)"""
