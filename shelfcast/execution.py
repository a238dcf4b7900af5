"""Execution helpers for evaluation, caching, partitioning and concurrency. None of them changes a job's results."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from functools import partial
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, inline, struct

Item = TypeVar("Item")
Result = TypeVar("Result")

CONCURRENT_JOBS = 4
TASKS_PER_CORE = 3


def with_columns_once(df: DataFrame, columns: Mapping[str, Column]) -> DataFrame:
    """Add new columns that are evaluated once per row, regardless of downstream use.

    Predicate pushdown inlines a projected expression into every filter pushed past the projection,
    which repeats expensive parsing. Catalyst cannot push these filters past a generator.
    """
    struct_col = struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select("*", inline(array(struct_col)))


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame in memory or on disk for the block. Lost partitions are recomputed from lineage."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


def ensure_min_partitions(df: DataFrame) -> DataFrame:
    """Repartition to the default parallelism if at most half the cores would be used. Otherwise skip the shuffle."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism)
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def repartition_by_keys(df: DataFrame, keys: Iterable[str]) -> DataFrame:
    """Repartition by ``keys`` for work that is expensive for its data size, such as fitting models or creating files.

    The partition count is explicit because AQE coalesces partitions by size alone. It must also
    differ from the default, or Spark would optimize this step away after a shuffle on the same keys.
    """
    spark = df.sparkSession
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(
        max(
            shuffle_partitions + 1,
            TASKS_PER_CORE * spark.sparkContext.defaultParallelism,
        ),
        *keys
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently to use cores that would otherwise be idle."""
    with ThreadPoolExecutor(CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently and return the results in input order."""
    return run_concurrently(spark, [partial(action, item) for item in items])
