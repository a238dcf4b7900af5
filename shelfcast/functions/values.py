"""Missing-value handling and rounding shared by all operators."""

import math
import operator
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, col, isnan, lit, rint, size, when
from pyspark.sql.types import DoubleType, FloatType, StructField


def quote_identifier(name: str) -> str:
    """Quote a column name so that Spark treats it literally, even if it contains dots or backticks."""
    return "`" + name.replace("`", "``") + "`"


def named(name: str) -> Column:
    """Reference a column by its literal name."""
    return col(quote_identifier(name))


def deduplicate_column_names(names: Iterable[str]) -> list[str]:
    """Append underscores to duplicate column names, comparing case-insensitively as Spark does."""
    unique_names: dict[str, str] = {}
    for name in names:
        while name.upper().casefold() in unique_names:
            name += "_"
        unique_names[name.upper().casefold()] = name
    return list(unique_names.values())


def finite(value: Column) -> Column:
    """Cast to double, returning null for NaN and infinities. Spark orders NaN above infinity."""
    number = value.try_cast("double")
    return when(F.abs(number) < math.inf, number)


def nan_to_null(field: StructField) -> Column:
    """Return the field's column with NaN replaced by null."""
    column = named(field.name)
    return (
        when(~isnan(column), column)
        if isinstance(field.dataType, (FloatType, DoubleType))
        else column
    )


def all_not_null(column_names: Iterable[str]) -> Column:
    """Check that all the columns are non-null, in a form that supports predicate pushdown to file scans."""
    return reduce(
        operator.and_, (named(name).isNotNull() for name in column_names), lit(True)
    )


def sum_or_zero(value: Column) -> Column:
    """Sum a column, returning 0 if there are no non-null values."""
    return coalesce(F.sum(value), lit(0))


def array_mean(values: Column) -> Column:
    """Compute the mean of a non-empty numeric array."""
    return aggregate(values, lit(0.0), lambda acc, value: acc + value) / size(values)


def name_at(names: Sequence[str], index: Column) -> Column:
    """Look up a name by zero-based index, so that wide transformations can use small integers instead of strings."""
    return lit(list(names)).cast("array<string>")[index]


def round_units(forecast: Column) -> Column:
    """Round a forecast to whole units using half-even rounding, returning null on 64-bit overflow."""
    rounded = rint(forecast)
    return when((rounded >= -(2.0**63)) & (rounded < 2.0**63), rounded.cast("bigint"))
