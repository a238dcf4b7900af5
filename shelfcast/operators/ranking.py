"""Distributed row numbering for groups that are too large for a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    monotonically_increasing_id,
    spark_partition_id,
)

from shelfcast.operators.joins import join_null_safe
from shelfcast.sources.scratch import checkpointed

# Row limit for broadcasting the offsets table, which has one row per partition plus, with keys, up to one per group.
MAX_BROADCAST_SLICES = 200_000


def add_row_numbers(
    df: DataFrame,
    order_by: Sequence[Column | str],
    output: str,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Add 1-based row numbers per group, like ``row_number`` but with groups distributed across tasks.

    Rows are range-partitioned and numbered within each partition. The numbers are then offset by
    the group's row count in preceding partitions.
    """
    sorted_df = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    # Range boundaries are sampled, so checkpoint to give both downstream branches the same partitioning.
    partitioned_df = checkpointed(
        sorted_df.withColumns(
            {
                "_partition": spark_partition_id(),
                "_serial": monotonically_increasing_id(),
            }
        )
    )
    partition_stats = partitioned_df.groupBy(*keys, "_partition").agg(
        count("*").alias("_rows"), F.min("_serial").alias("_first")
    )
    n_preceding = F.sum("_rows").over(
        Window.partitionBy(*keys).orderBy("_partition")
    ) - col("_rows")
    offsets = partition_stats.select(
        *keys, "_partition", (n_preceding + 1 - col("_first")).alias("_offset")
    )
    if not keys or partition_stats.count() <= MAX_BROADCAST_SLICES:
        offsets = broadcast(offsets)
    joined_df = join_null_safe(partitioned_df, offsets, [*keys, "_partition"])
    return joined_df.withColumn(output, col("_serial") + col("_offset")).drop(
        "_partition", "_serial", "_offset"
    )
