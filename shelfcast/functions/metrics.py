"""Aggregate metrics that compare two columns. Rows where either is null are ignored."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    covar_pop,
    greatest,
    isnan,
    least,
    lit,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)


def rmse(actual: Column, forecast: Column) -> Column:
    """Compute the root mean squared error."""
    error = actual.cast("double") - forecast
    return sqrt(avg(error * error))


def mape(actual: Column, forecast: Column) -> Column:
    """Compute the mean absolute percentage error, in percent.

    The denominator is floored at machine epsilon, so a nonzero forecast for a zero actual yields a
    very large value instead of a division-by-zero error.
    """
    actual = actual.cast("double")
    return 100 * avg(
        F.abs(actual - forecast) / greatest(F.abs(actual), lit(sys.float_info.epsilon))
    )


def mape_nonzero(actual: Column, forecast: Column) -> Column:
    """Compute ``mape`` over rows with nonzero actuals, which keeps it interpretable for slow-moving items."""
    return mape(when(actual != 0, actual), forecast)


def pearson(left: Column, right: Column, tolerance: float = 0.0) -> Column:
    """Compute the Pearson correlation, or null if either column is constant or its range is below ``tolerance``.

    Constant columns are detected by range, because rounding error can make their variance nonzero.
    Spark's ``corr`` would return numerical noise for such a column, or fail in ANSI mode.
    """
    x = when(right.isNotNull(), left.cast("double"))
    y = when(left.isNotNull(), right.cast("double"))
    min_range = least(F.max(x) - F.min(x), F.max(y) - F.min(y))
    coefficient = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    is_defined = (
        (min_range > 0)
        & (min_range >= tolerance)
        & ~isnan(coefficient)
        & coefficient.isNotNull()
    )
    return when(is_defined, greatest(lit(-1.0), least(lit(1.0), coefficient)))
