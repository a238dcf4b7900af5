"""Base classes for streaming jobs: triggers, checkpointing and state management."""

from abc import ABC, abstractmethod
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter, StreamingQuery
from pyspark.sql.types import StructType

# Approximate input size of each micro-batch when processing a backlog.
BYTES_PER_BATCH = 8 << 30


class FolderStream(ABC):
    """A job that streams files from an input directory and stores its results in ``folder``."""

    schema: str

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def source(self, reader: DataStreamReader, input_dir: str) -> DataFrame:
        """Return the input stream. Defaults to Parquet files with the job's declared ``schema``."""
        return reader.schema(self.schema).parquet(input_dir)

    def deliver(self, df: DataFrame, input_dir: str) -> None:
        """Append rows to the input directory in the format that ``source`` reads."""
        df.select(*StructType.fromDDL(self.schema).names).write.mode("append").parquet(
            input_dir
        )

    @abstractmethod
    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        """Return the writer that processes the input stream."""

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result for all rows processed so far."""

    def start(
        self,
        input_dir: str,
        interval: str | None = None,
        batch_bytes: int = BYTES_PER_BATCH,
    ) -> StreamingQuery:
        """Start or resume the query. Trigger every ``interval``, or if unset, process available data and stop.

        The checkpoint is stored alongside the results, because its batch IDs are only valid for those results.
        """
        trigger = (
            {"availableNow": True} if interval is None else {"processingTime": interval}
        )
        stream_df = self.source(
            self.spark.readStream.option("maxBytesPerTrigger", batch_bytes), input_dir
        )
        writer = self.sink(stream_df).option(
            "checkpointLocation", f"{self.folder}/checkpoint"
        )
        return writer.trigger(**trigger).start()

    def replay(self, batches: Iterable[DataFrame]) -> DataFrame:
        """Backfill from archived batches, restarting the query for each one, and return the result."""
        input_dir = f"{self.folder}/inbox"
        for batch_df in batches:
            self.deliver(batch_df, input_dir)
            self.start(input_dir).awaitTermination()
        return self.read()


class MergingStream(FolderStream):
    """A job that aggregates each micro-batch and merges it into stored tables.

    Arbitrarily late data must be counted, so no watermark could ever evict state from Spark's
    state store. With a stored table, a batch touches only its own time partitions and the rest stay
    on disk. On restart, Spark retries the last batch with the same batch ID. Writes are idempotent:
    any table that has already committed that batch skips it.
    """

    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self.apply)

    @abstractmethod
    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Merge one micro-batch."""
