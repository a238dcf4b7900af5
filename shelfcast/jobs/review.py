"""Report the load status and forecast accuracy of saved comparison charts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, min_by, when

from shelfcast.functions.metrics import mape, rmse
from shelfcast.functions.values import finite
from shelfcast.retail import SERIES_HEADERS
from shelfcast.sources.charts import load_figures
from shelfcast.sources.storage import qualify_path
from shelfcast.sources.tables import create_metadata_df


def review_charts(
    charts: DataFrame, path_column: str = "path", keys: Sequence[str] = ("path",)
) -> DataFrame:
    """Load the figures in ``path_column`` and return each series' date range and error metrics against the actuals.

    ``keys`` uniquely identify a chart. Each series is deduplicated to its first finite point per date, and the first
    series with the actuals label is the ground truth. A missing, corrupt or empty figure yields one row.
    """
    series_keys = [*keys, "series_no", "status", "series_name"]
    chart_window = Window.partitionBy(*keys)
    points = load_figures(charts, path_column, keys).withColumn(
        "x", when(finite(col("y")).isNotNull(), col("x"))
    )
    first_value = min_by(when(col("x").isNotNull(), col("y")), "point_no").alias("y")
    daily = points.repartition(*keys).groupBy(*series_keys, "x").agg(first_value)
    actuals_no = F.min(
        when(col("series_name") == SERIES_HEADERS["actual_sales"], col("series_no"))
    ).over(chart_window)
    daily = daily.withColumn("actual", when(col("series_no") == actuals_no, col("y")))
    with_actuals = daily.withColumn(
        "actual", F.max("actual").over(Window.partitionBy(*keys, "x"))
    )
    return with_actuals.groupBy(*series_keys).agg(
        count("x").alias("n_days"),
        F.min("x").alias("first_date"),
        F.max("x").alias("last_date"),
        count("actual").alias("n_pairs"),
        rmse(col("actual"), col("y")).alias("rmse"),
        mape(col("actual"), col("y")).alias("mape"),
    )


def review_paths(spark: SparkSession, *paths: str) -> DataFrame:
    """Run ``review_charts`` on a small set of explicit paths."""
    return review_charts(
        create_metadata_df(
            spark, {(qualify_path(spark, path),) for path in paths}, "path string"
        )
    )
