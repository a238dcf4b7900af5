"""Checkpoint and stage intermediate results on shared storage so they survive executor loss."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.storage import create_temp_folder


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory. ``spark.checkpoint.dir`` may be left unset only in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if configured_dir is None and sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        parent = configured_dir or f"file:{tempfile.gettempdir()}"
        sc.setCheckpointDir(create_temp_folder(spark, parent, "shelfcast-checkpoints"))
    return configured_dir or sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create an empty folder on shared storage that is deleted when the application exits."""
    return create_temp_folder(spark, get_checkpoint_dir(spark), f"shelfcast-{label}")


def checkpointed(df: DataFrame) -> DataFrame:
    """Materialise a DataFrame and truncate its lineage, preserving its partitions and their row order."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def staged(df: DataFrame, label: str) -> DataFrame:
    """Materialise a large DataFrame as temporary Parquet, so later scans read only the data they need."""
    path = f"{create_scratch_folder(df.sparkSession, label)}/rows"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
