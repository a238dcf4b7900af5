"""Salted lookup joins for skewed join keys.

Adaptive query execution splits a skewed join only under some settings, and not when an aggregation reuses the
join's shuffle. Salting works in any session: the rows of a hot key are distributed across several tasks, and its
few lookup rows are replicated to each of them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    xxhash64,
)

ROWS_PER_SALT = 10_000
# Limits the collect and broadcast size. Any key beyond this limit accounts for less than 1/100,000 of the rows.
MAX_HOT_KEYS = 100_000


class SaltedTable:
    """A materialized DataFrame whose hot ``keys`` are counted once and reused across joins.

    Each row's salt is derived from its values and input partition id, so duplicate rows are also distributed
    and task retries assign the same salts.
    """

    def __init__(self, df: DataFrame, keys: Sequence[str]):
        self._rows, self._keys = df, list(keys)
        key_counts = (
            df.groupBy(xxhash64(*keys).alias("_key"))
            .count()
            .filter(col("count") > ROWS_PER_SALT)
        )
        salt_counts = key_counts.select(
            "_key", ceil(col("count") / ROWS_PER_SALT).alias("_salts")
        )
        self._hot = salt_counts.orderBy(desc("_salts")).limit(MAX_HOT_KEYS).toArrow()

    def _with_salts(self, df: DataFrame) -> DataFrame:
        key_hash = xxhash64(
            *(col(name).cast(self._rows.schema[name].dataType) for name in self._keys)
        )
        hot_keys = broadcast(df.sparkSession.createDataFrame(self._hot))
        return (
            df.withColumn("_key", key_hash)
            .join(hot_keys, "_key", "left")
            .drop("_key")
            .fillna({"_salts": 1})
        )

    def join(self, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Run a salted equivalent of ``df.join(lookup, keys, how)``. Valid only for inner and left joins."""
        if not len(self._hot):
            return self._rows.join(lookup, self._keys, how)
        row_salt = pmod(xxhash64(spark_partition_id(), *self._rows.columns), "_salts")
        all_salts = explode(sequence(lit(0), col("_salts") - 1))
        salted_rows = (
            self._with_salts(self._rows).withColumn("_salt", row_salt).drop("_salts")
        )
        replicated_lookup = (
            self._with_salts(lookup).withColumn("_salt", all_salts).drop("_salts")
        )
        return salted_rows.join(replicated_lookup, [*self._keys, "_salt"], how).drop(
            "_salt"
        )
