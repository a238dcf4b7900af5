"""A Parquet table that applies each batch of changes exactly once."""

from collections import Counter
from collections.abc import Callable, Collection, Sequence
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, pmod, xxhash64
from pyspark.sql.types import StructType

from shelfcast.sources import storage
from shelfcast.sources.scratch import checkpointed
from shelfcast.sources.versions import CommitLog, new_version_path

# A partition is compacted once appends have fragmented it into this many folders.
MAX_FOLDERS_PER_PERIOD = 32

_PARTITION_COLUMN = "stored_period"
_UNDATED_PARTITION = "all"


def _parse_partition_value(path: str) -> str:
    return unquote(path.rpartition("=")[2])


class StoredTable:
    """A table that is updated by rewriting only the partitions affected by a batch.

    ``period`` is the partition expression: either a calendar period, such as the month, or one of a fixed
    number of buckets. Without it, the whole table is rewritten.

    Each commit records its batch ID and the current folders of every partition, so replayed batches
    are skipped and a failure before the commit is invisible to readers.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        period: Column | None = None,
        layout: dict | None = None,
    ):
        self._spark = spark
        self._folder = folder
        self._layout = layout or {}
        self._has_periods = period is not None
        self._period = (
            lit(_UNDATED_PARTITION)
            if period is None
            else coalesce(period.cast("string"), lit(_UNDATED_PARTITION))
        )

    @classmethod
    def bucketed(
        cls, spark: SparkSession, folder: str, keys: Sequence[str], buckets: int
    ) -> "StoredTable":
        """Return a table hash-partitioned by ``keys``. An existing table keeps its bucket count."""
        commit_log = CommitLog(spark, folder)
        buckets = commit_log.latest()["buckets"] if commit_log else buckets
        return cls(
            spark, folder, pmod(xxhash64(*keys), lit(buckets)), {"buckets": buckets}
        )

    def exists(self) -> bool:
        """Return whether any batch has been committed."""
        return bool(CommitLog(self._spark, self._folder))

    def has_batch(self, batch: int | str) -> bool:
        """Return whether the given batch has been committed."""
        return str(batch) in CommitLog(self._spark, self._folder)

    def last_batch(self) -> str:
        """Return the ID of the most recently committed batch."""
        return CommitLog(self._spark, self._folder).latest()["batch"]

    def periods_of(self, df: DataFrame) -> set[str]:
        """Collect the distinct partition values of ``df``. Cardinality is bounded by the calendar or bucket count."""
        if not self._has_periods:
            return {_UNDATED_PARTITION}
        return {
            partition for (partition,) in df.select(self._period).distinct().collect()
        }

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table, or of the given partitions. Later batches do not affect the result."""
        return self._scan(CommitLog(self._spark, self._folder).latest(), partitions)

    def merge(
        self,
        batch: int | str,
        df: DataFrame,
        merge_fn: Callable[[DataFrame | None, DataFrame], DataFrame],
    ) -> None:
        """Overwrite the partitions affected by ``df`` with ``merge_fn(existing_df, df)``.

        ``existing_df`` holds the current rows of those partitions, and is None for the first batch.
        """
        commit_log = CommitLog(self._spark, self._folder)
        if str(batch) in commit_log:
            return
        snapshot = commit_log.latest() if commit_log else {"paths": []}
        if self._has_periods:
            df = checkpointed(df)
        affected_partitions = self.periods_of(df)
        merged_df = merge_fn(
            self._scan(snapshot, affected_partitions) if commit_log else None, df
        )
        self._commit(
            commit_log,
            batch,
            merged_df,
            [
                path
                for path in snapshot["paths"]
                if _parse_partition_value(path) not in affected_partitions
            ],
        )

    def upsert(self, batch: int | str, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert rows, replacing existing rows with the same non-null keys. The keys must determine the partition."""

        def upsert_rows(
            existing_df: DataFrame | None, updates_df: DataFrame
        ) -> DataFrame:
            return (
                updates_df
                if existing_df is None
                else updates_df.unionByName(
                    existing_df.join(updates_df, list(keys), "left_anti")
                )
            )

        self.merge(batch, df, upsert_rows)

    def add(self, batch: int | str, df: DataFrame, keys: Sequence[str]) -> None:
        """Add the non-key columns of ``df`` to the running totals for each key."""

        def sum_by_key(
            existing_df: DataFrame | None, updates_df: DataFrame
        ) -> DataFrame:
            combined_df = (
                updates_df
                if existing_df is None
                else updates_df.unionByName(existing_df)
            )
            return combined_df.groupBy(*keys).agg(
                *[
                    F.sum(name).alias(name)
                    for name in updates_df.columns
                    if name not in keys
                ]
            )

        self.merge(batch, df, sum_by_key)

    def append(self, batch: int | str, df: DataFrame) -> None:
        """Append rows, rewriting existing data only to compact fragmented partitions."""
        commit_log = CommitLog(self._spark, self._folder)
        if str(batch) in commit_log:
            return
        snapshot = commit_log.latest() if commit_log else {"paths": []}
        folder_counts = Counter(map(_parse_partition_value, snapshot["paths"]))
        if fragmented := {
            partition
            for partition, count in folder_counts.items()
            if count >= MAX_FOLDERS_PER_PERIOD
        }:
            df = df.unionByName(self._scan(snapshot, fragmented))
        self._commit(
            commit_log,
            batch,
            df,
            [
                path
                for path in snapshot["paths"]
                if _parse_partition_value(path) not in fragmented
            ],
        )

    def _scan(self, snapshot: dict, partitions: Collection[str] | None) -> DataFrame:
        schema = StructType.fromJson(snapshot["schema"])
        paths = [
            f"{self._folder}/{path}"
            for path in snapshot["paths"]
            if partitions is None or _parse_partition_value(path) in partitions
        ]
        if not paths:
            return self._spark.range(0).select(
                [lit(None).cast(field.dataType).alias(field.name) for field in schema]
            )
        return self._spark.read.schema(schema).parquet(*paths)

    def _commit(
        self,
        commit_log: CommitLog,
        batch: int | str,
        df: DataFrame,
        retained_paths: Sequence[str],
    ) -> None:
        """Write ``df`` as a new version and commit it, along with ``retained_paths``, as the current snapshot."""
        version = new_version_path()
        output_df = df.withColumn(_PARTITION_COLUMN, self._period)
        # Rebalance to avoid writing one file per task per partition. Large partitions are still split across tasks.
        rebalanced_df = (
            output_df.hint("rebalance", _PARTITION_COLUMN)
            if self._has_periods
            else output_df
        )
        rebalanced_df.write.parquet(
            f"{self._folder}/{version}", partitionBy=_PARTITION_COLUMN
        )
        partition_folders = storage.matching_names(
            self._spark, f"{self._folder}/{version}/{_PARTITION_COLUMN}=*"
        )
        paths = [*retained_paths, *[f"{version}/{name}" for name in partition_folders]]
        commit_log.commit(
            {
                "batch": str(batch),
                "schema": df.schema.jsonValue(),
                "paths": paths,
                **self._layout,
            }
        )
