"""Read and write chart data as JSON: named series with parallel arrays of dates and values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    exists,
    forall,
    from_json,
    greatest,
    json_array_length,
    lit,
    posexplode_outer,
    schema_of_variant,
    size,
    sort_array,
    struct,
    substring,
    try_validate_utf8,
    when,
)

from shelfcast.execution import with_columns_once
from shelfcast.functions.parsing import parse_date
from shelfcast.sources.named_files import read_file_content
from shelfcast.sources.tables import to_ddl_schema

SERIES_FIELDS = {"series_name": "string", "x": "array<date>", "y": "array<double>"}

# Names and dates are variants because string fields would also accept objects and arrays as raw JSON text.
_FIGURE_SCHEMA = (
    "struct<data: array<struct<name: variant, x: array<variant>, y: array<double>>>>"
)
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "error",
}


def chart_series(
    points: DataFrame, date_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Aggregate rows of ``series_name``, date and ``value`` into one row per series, with points sorted by date.

    A series has one point per date, so its size is bounded by the date range. Nulls are preserved in position.
    """
    point = struct(col(date_col).alias("x"), col("value").alias("y"))
    aggregated = points.groupBy(*keys, "series_name").agg(
        sort_array(collect_list(point)).alias("points")
    )
    return aggregated.select(*keys, "series_name", "points.x", "points.y")


def write_series_json(
    points: DataFrame, path: str, date_col: str, keys: Sequence[str] = ()
) -> None:
    """Write one JSON record per series to a new folder."""
    chart_series(points, date_col, keys).write.json(path)


def read_series_json(
    spark: SparkSession, path: str, key_types: Mapping[str, str] | None = None
) -> DataFrame:
    """Read the output of ``write_series_json``. ``key_types`` maps key column names to data types."""
    return spark.read.json(
        path,
        schema=to_ddl_schema({**(key_types or {}), **SERIES_FIELDS}),
        mode="FAILFAST",
    )


def _parse_figure(content: Column) -> Column:
    """Parse figure JSON, rejecting trailing content that Spark would otherwise ignore.

    The content is wrapped in both an object and an array, because only a single JSON value is valid in both.
    """
    wrapped_json = concat(lit('{"figure":'), content, lit(',"complete":true}'))
    parsed = from_json(
        wrapped_json,
        f"figure {_FIGURE_SCHEMA}, complete boolean, error string",
        _STRICT_JSON_OPTIONS,
    )
    return when(json_array_length(concat(lit("["), content, lit(",0]"))) == 2, parsed)


def _is_text(value: Column) -> Column:
    return value.isNull() | schema_of_variant(value).isin("STRING", "VOID")


def _is_series(series: Column) -> Column:
    return (
        series.isNotNull()
        & _is_text(series["name"])
        & (series["x"].isNull() | forall(series["x"], _is_text))
    )


def extract_figure_points(
    files: DataFrame, content_col: str, keys: Sequence[str]
) -> DataFrame:
    """Explode saved figures (JSON objects with a ``data`` array of series) into one row per point.

    Returns ``series_no``, ``point_no``, ``status``, ``series_name``, ``x`` and ``y``. A figure without
    points yields one placeholder row numbered 0, with status ``not_found``, ``unreadable`` or ``empty``.
    """
    parsed = with_columns_once(files, {"_file": _parse_figure(col(content_col))})
    file = col("_file")
    data = file["figure"]["data"]
    is_valid = file["complete"] & file["error"].isNull() & forall(data, _is_series)
    has_points = exists(
        data, lambda series: greatest(size(series["x"]), size(series["y"])) > 0
    )
    status = (
        when(col(content_col).isNull(), "not_found")
        .when(is_valid & has_points, "ok")
        .when(is_valid, "empty")
        .otherwise("unreadable")
    )
    figures = with_columns_once(parsed, {"status": status})

    is_ok = col("status") == "ok"
    series = figures.select(
        *keys,
        "status",
        posexplode_outer(when(is_ok, data)).alias("_series_index", "_series"),
    )
    axis_arrays = [
        coalesce(col("_series")[axis], array()).alias(axis) for axis in ("x", "y")
    ]
    points = series.select(
        "*", posexplode_outer(arrays_zip(*axis_arrays)).alias("_point_index", "_point")
    )
    return points.filter(~is_ok | col("_point_index").isNotNull()).select(
        *keys,
        coalesce(col("_series_index") + 1, lit(0)).cast("bigint").alias("series_no"),
        coalesce(col("_point_index") + 1, lit(0)).cast("bigint").alias("point_no"),
        "status",
        col("_series.name").cast("string").alias("series_name"),
        parse_date(
            substring(col("_point.x").cast("string"), 1, len("yyyy-MM-dd"))
        ).alias("x"),
        "_point.y",
    )


def load_figures(paths: DataFrame, path_col: str, keys: Sequence[str]) -> DataFrame:
    """Read each file in ``path_col`` and apply ``extract_figure_points``. Missing files get status ``not_found``."""
    files = paths.withColumn("_bytes", read_file_content(col(path_col)))
    text = coalesce(try_validate_utf8(col("_bytes").cast("string")), lit(""))
    return extract_figure_points(
        files.select(*keys, when(col("_bytes").isNotNull(), text).alias("_text")),
        "_text",
        keys,
    )
