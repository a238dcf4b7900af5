"""Split an archived table into arrival batches that can be replayed to rebuild a persisted result."""

from collections.abc import Sequence
from itertools import pairwise

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit


def split_at_boundaries(
    df: DataFrame, arrival_col: str, boundaries: Sequence
) -> list[DataFrame]:
    """Split all rows into consecutive batches. Each boundary is the inclusive start of a new batch."""
    column = col(arrival_col)
    bounds = [
        lit(str(boundary)).cast(df.schema[arrival_col].dataType)
        for boundary in boundaries
    ]
    middle_batches = [
        df.filter((column >= start) & (column < end)) for start, end in pairwise(bounds)
    ]
    return (
        [
            df.filter((column < bounds[0]) | column.isNull()),
            *middle_batches,
            df.filter(column >= bounds[-1]),
        ]
        if bounds
        else [df]
    )


def split_by_arrival(
    df: DataFrame, arrival_col: str, num_batches: int = 3
) -> list[DataFrame]:
    """Split into ``num_batches`` equal-width ranges of arrival time or sequence number. Empty input yields one batch."""
    start, end = df.agg(F.min(arrival_col), F.max(arrival_col)).first()
    return split_at_boundaries(
        df,
        arrival_col,
        (
            []
            if start is None
            else [
                start + (end - start) * k // num_batches for k in range(1, num_batches)
            ]
        ),
    )
