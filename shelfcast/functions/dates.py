"""Calendar expressions. None of them depends on the session's time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    dayofyear,
    hour,
    month,
    substring_index,
    timestamp_add,
    trunc,
    weekday,
    weekofyear,
    year,
)


def calendar_parts(date: Column) -> dict[str, Column]:
    """Extract calendar features from a date. Monday is day 0, weeks are ISO weeks, years are calendar years."""
    parts = {
        "dayofweek": weekday(date),
        "dayofyear": dayofyear(date),
        "weekofyear": weekofyear(date),
        "month": month(date),
        "year": year(date),
    }
    return {name: part.cast("bigint") for name, part in parts.items()}


def month_start(moment: Column) -> Column:
    """Truncate a date or ``timestamp_ntz`` to the first day of its month."""
    return trunc(moment.cast("date"), "month")


def month_label(moment: Column) -> Column:
    """Format a date or ``timestamp_ntz`` as ``yyyy-MM``."""
    return substring_index(moment.cast("date").cast("string"), "-", 2)


def hour_start(moment: Column) -> Column:
    """Truncate a ``timestamp_ntz`` to the hour. ``date_trunc`` would shift hours that fall in a DST gap."""
    return timestamp_add(
        "HOUR", hour(moment), moment.cast("date").cast("timestamp_ntz")
    )
