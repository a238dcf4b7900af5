"""Export a forecast comparison as CSV for spreadsheets and as JSON series for charts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from shelfcast.operators.evaluation import unpivot_series
from shelfcast.retail import DATE, DATE_HEADER, SERIES_HEADERS
from shelfcast.sources.charts import read_series_json, write_series_json
from shelfcast.sources.csv_files import reload_csv, write_csv


def write_comparison_csv(comparison: DataFrame, path: str) -> DataFrame:
    """Write a comparison as CSV with display headers and the date column first, and return the reloaded rows."""
    headers = {DATE: DATE_HEADER, **SERIES_HEADERS}
    reordered_df = comparison.select(
        *headers, *[name for name in comparison.columns if name not in headers]
    )
    renamed_df = reordered_df.withColumnsRenamed(headers)
    write_csv(renamed_df.sortWithinPartitions(DATE_HEADER), path)
    return reload_csv(comparison.sparkSession, path, renamed_df.schema).toDF(
        *reordered_df.columns
    )


def write_chart_series(
    comparison: DataFrame, path: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Write one JSON record per series and return the reloaded records. SARIMA is omitted where ``sarima_failed``."""
    points = unpivot_series(comparison, SERIES_HEADERS, DATE, [*keys, "sarima_failed"])
    is_failed_sarima = col("sarima_failed") & (
        col("series_name") == SERIES_HEADERS["sarima_forecast"]
    )
    write_series_json(points.filter(~is_failed_sarima), path, DATE, keys)
    return read_series_json(
        comparison.sparkSession, path, dict(comparison.select(*keys).dtypes)
    )
