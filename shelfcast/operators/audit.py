"""Validate caller-supplied features in scoring requests against the calendar and actual sales history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    date_add,
    datediff,
    explode,
    greatest,
    lead,
    least,
    lit,
    make_date,
    sequence,
    when,
)

from shelfcast.functions.dates import calendar_parts
from shelfcast.operators.features import (
    LAG_FEATURES,
    LAGS,
    TRAILING_MEAN,
    TRAILING_ROWS,
)
from shelfcast.operators.series import series_window

TRUE_FEATURES = tuple(f"true_{name}" for name in LAG_FEATURES)


def _build_daily_history_features(
    daily_df: DataFrame, target: str, date: str
) -> DataFrame:
    """Compute history features for every calendar day after a series' first, through the day after its last."""
    window = series_window(date, ())
    trailing = window.rowsBetween(1 - TRAILING_ROWS, 0)
    features = {f"true_lag_{lag}": F.lag(target, lag - 1).over(window) for lag in LAGS}
    features[f"true_{TRAILING_MEAN}"] = when(
        count("*").over(trailing) == TRAILING_ROWS, avg(target).over(trailing)
    )
    next_day = date_add(date, 1)
    history_df = daily_df.withColumns(
        features | {"until": coalesce(lead(date).over(window), next_day)}
    )
    exploded_df = history_df.select(
        "*", explode(sequence(lit(1), datediff("until", date))).alias("ahead")
    )
    return exploded_df.select(date_add(date, "ahead").alias(date), *features)


def audit_requests(
    requests_df: DataFrame, daily_df: DataFrame, target: str, date: str
) -> DataFrame:
    """Add the requested date, a ``calendar_agrees`` flag and the true history features to parsed requests.

    ``max_lag_error`` is the largest absolute difference between a true feature and its supplied value.
    ``daily_df`` holds a single series, so the right side of the join has at most one row per calendar day.
    """
    year, day = col("year"), col("dayofyear")
    request_date = date_add(
        make_date(year.cast("int"), lit(1), lit(1)), (day - 1).cast("int")
    )
    dated_df = requests_df.withColumn(
        date, when(year.between(1, 9999) & day.between(1, 366), request_date)
    )
    dated_df = dated_df.withColumn(date, when(F.year(date) == year, col(date)))
    calendar_agrees = least(
        *[
            col(name).eqNullSafe(part)
            for name, part in calendar_parts(col(date)).items()
        ]
    )
    errors = [
        F.abs(col(actual).cast("double") - col(name))
        for name, actual in zip(LAG_FEATURES, TRUE_FEATURES)
    ]
    joined_df = dated_df.join(
        _build_daily_history_features(daily_df, target, date), date, "left"
    )
    return joined_df.withColumns(
        {"calendar_agrees": calendar_agrees, "max_lag_error": greatest(*errors)}
    )
