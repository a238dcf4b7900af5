"""Parquet table I/O: load the inputs of the named queries and publish results atomically."""

import math
from collections.abc import Iterable, Mapping, Sequence
from contextlib import suppress

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from shelfcast.functions.values import named, quote_identifier
from shelfcast.sources.storage import get_size_in_bytes
from shelfcast.sources.versions import get_published_path, publishing

# Rows expand to over ten times their Parquet size in a hash table or a sort.
STORED_BYTES_PER_TASK = 16 * 2**20


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load the table at ``<data_dir>/<name>.parquet``, which may be a file or a folder."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def load_table_with_small_partitions(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Like ``load_table``, but for high-cardinality aggregations whose tasks hold their entire input in memory.

    Scan and shuffle partition counts scale with the table's size. They can only be set through session config,
    so a large table is read in a copy of the session to leave the caller's config unchanged.
    """
    num_partitions = math.ceil(
        get_size_in_bytes(spark, f"{data_dir}/{name}.parquet") / STORED_BYTES_PER_TASK
    )
    scan_conf = "spark.sql.files.minPartitionNum"
    shuffle_conf = "spark.sql.shuffle.partitions"
    current_counts = {
        key: int(spark.conf.get(key) or spark.sparkContext.defaultParallelism)
        for key in (scan_conf, shuffle_conf)
    }
    if num_partitions <= min(current_counts.values()):
        return load_table(spark, data_dir, name)
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # A reused session can list cluster configs that were set too late to apply and cannot be set at runtime.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    for key, count in current_counts.items():
        session.conf.set(key, max(count, num_partitions))
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    return load_table(session, data_dir, name)


def to_ddl_schema(fields: Mapping[str, str]) -> str:
    """Build a DDL schema string from an ordered mapping of column names to types."""
    return ", ".join(
        f"{quote_identifier(name)} {data_type}" for name, data_type in fields.items()
    )


def create_metadata_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small metadata DataFrame through Arrow, so reading it does not start a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def write_table(df: DataFrame, path: str, split_by: str | None = None) -> DataFrame:
    """Write Parquet to a new path and return the written table.

    If ``split_by`` is given, the output is partitioned by that column in the same pass.
    """
    df.write.parquet(path, partitionBy=split_by)
    return (
        df.sparkSession.read.schema(df.schema)
        .parquet(path)
        .select(*map(named, df.columns))
    )


def publish_table(df: DataFrame, folder: str, split_by: str | None = None) -> DataFrame:
    """Publish a Parquet table as the folder's current version and return the written table."""
    with publishing(df.sparkSession, folder) as path:
        return write_table(df, path, split_by)


def load_published_table(spark: SparkSession, folder: str, name: str = "") -> DataFrame:
    """Load the folder's latest published table, or the job output called ``name``."""
    return spark.read.parquet(f"{get_published_path(spark, folder)}/{name}")
