"""Stage intermediate tables with eager cleanup of their shuffle files."""

from pyspark.sql import DataFrame

from shelfcast.sources.scratch import staged

SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def stage_with_shuffle_cleanup(df: DataFrame, label: str) -> DataFrame:
    """Run ``staged`` and have Spark delete its shuffle files immediately instead of waiting for garbage collection."""
    conf = df.sparkSession.conf
    previous_value = conf.get(SHUFFLE_CLEANUP_CONF)
    conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        return staged(df, label)
    finally:
        conf.set(SHUFFLE_CLEANUP_CONF, previous_value)
