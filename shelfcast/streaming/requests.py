"""Streaming jobs that process incoming scoring requests."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit
from pyspark.sql.streaming import DataStreamReader, DataStreamWriter

from shelfcast.functions.dates import hour_start
from shelfcast.operators.scoring import STATUSES, score_requests, validate_features
from shelfcast.retail import FEATURES, REQUEST_TYPES
from shelfcast.sources.models import load_model
from shelfcast.sources.scratch import checkpointed
from shelfcast.sources.stored_table import StoredTable
from shelfcast.sources.tables import to_ddl_schema
from shelfcast.streaming.runner import FolderStream, MergingStream

_REQUEST_ID_FIELDS = {"request_id": "bigint", "received_at": "timestamp_ntz"}
_RESPONSE_FIELDS = {
    "status": "string",
    "bad_fields": "string",
    "prediction": "double",
    "forecast_units": "bigint",
}

REQUEST_SCHEMA = to_ddl_schema(_REQUEST_ID_FIELDS | dict.fromkeys(FEATURES, "string"))


class RequestScorer(FolderStream):
    """Scoring service that appends one prediction or error per delivered request.

    The model is loaded once at startup, and the job fails to start without one. Spark's file sink
    logs the files of committed batches, so responses are written exactly once across restarts.
    """

    schema = REQUEST_SCHEMA

    def __init__(self, spark: SparkSession, folder: str, model_folder: str):
        super().__init__(spark, folder)
        self._model_folder = model_folder
        self._answers = f"{folder}/answers"

    def sink(self, stream_df: DataFrame) -> DataStreamWriter:
        responses_df = score_requests(
            load_model(self.spark, self._model_folder), stream_df, REQUEST_TYPES
        )
        return responses_df.writeStream.format("parquet").option("path", self._answers)

    def read(self) -> DataFrame:
        return self.spark.read.schema(
            to_ddl_schema(_REQUEST_ID_FIELDS | _RESPONSE_FIELDS)
        ).parquet(self._answers)


class HourlyRequestCounts(MergingStream):
    """Counts deliveries and deduplicated requests (valid, incomplete and unreadable) per hour.

    A redelivery is an exact duplicate, including its arrival time. Seen IDs are therefore
    partitioned by day, and each batch is deduplicated only against the days it contains.
    """

    schema = REQUEST_SCHEMA

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.hours = StoredTable(spark, f"{folder}/hours")
        self.seen = StoredTable(spark, f"{folder}/seen", col("hour_start").cast("date"))

    def source(self, reader: DataStreamReader, input_dir: str) -> DataFrame:
        validated_df = validate_features(
            super().source(reader, input_dir), REQUEST_TYPES
        )
        return validated_df.select(
            "request_id", hour_start(col("received_at")).alias("hour_start"), "status"
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        requests_df = checkpointed(
            batch_df.groupBy(*batch_df.columns).agg(count("*").alias("n_deliveries"))
        )
        flagged_df = self._mark_new(requests_df)
        is_new = col("is_new")
        counts_df = flagged_df.groupBy("hour_start").agg(
            F.sum("n_deliveries").alias("n_deliveries"),
            count_if(is_new).alias("n_requests"),
            *[
                count_if(is_new & (col("status") == status)).alias(f"n_{status}")
                for status in STATUSES
            ],
        )
        # Commit counts before IDs, so a batch retried between the two commits finds the same new IDs.
        self.hours.add(batch_id, counts_df, ["hour_start"])
        self.seen.append(
            batch_id, flagged_df.filter(is_new).select("request_id", "hour_start")
        )

    def _mark_new(self, requests_df: DataFrame) -> DataFrame:
        if not self.seen.exists():
            return requests_df.withColumn("is_new", lit(True))
        seen_df = self.seen.read(self.seen.periods_of(requests_df)).select(
            "request_id", lit(False).alias("is_new")
        )
        return checkpointed(
            requests_df.join(seen_df, "request_id", "left").fillna(True, ["is_new"])
        )

    def read(self) -> DataFrame:
        return self.hours.read()
