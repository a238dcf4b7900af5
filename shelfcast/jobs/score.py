"""Batch jobs that validate and score requests."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, struct, when

from shelfcast.functions.values import round_units
from shelfcast.operators.forest import predict_or_empty
from shelfcast.operators.scoring import score_requests, validate_features
from shelfcast.retail import FEATURES, REQUEST_TYPES
from shelfcast.sources.models import load_model
from shelfcast.sources.tables import publish_table


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Remove duplicate requests. Duplicates are exact copies, so most are dropped map-side before the shuffle."""
    return requests.select("request_id", *FEATURES).distinct()


def get_valid_requests(requests: DataFrame) -> DataFrame:
    """Return the parsed features of each valid, deduplicated request."""
    validated = validate_features(deduplicate_requests(requests), REQUEST_TYPES)
    return validated.filter(col("status") == "ok").select("request_id", *FEATURES)


def validate_requests(requests: DataFrame, output_folder: str) -> DataFrame:
    """Publish deduplicated requests with their parsed features, partitioned by ``status``.

    ``status=ok`` holds the valid typed rows. The other partitions hold quarantined rows, with the original strings in ``raw``.
    """
    validated = validate_features(
        deduplicate_requests(requests).withColumn("raw", struct(*FEATURES)),
        REQUEST_TYPES,
    )
    raw_if_invalid = when(col("status") != "ok", col("raw"))
    return publish_table(
        validated.withColumn("raw", raw_if_invalid), output_folder, split_by="status"
    )


def score_batch(
    model_folder: str, requests: DataFrame, output_folder: str
) -> DataFrame:
    """Score requests with the deployed random forest and publish predictions and errors partitioned by ``status``.

    If the model cannot be loaded, this raises before anything is scored or written.
    """
    model = load_model(requests.sparkSession, model_folder)
    return publish_table(
        score_requests(model, requests, REQUEST_TYPES), output_folder, split_by="status"
    )


def compare_predictions(
    old_model: PipelineModel | None,
    new_model: PipelineModel | None,
    requests: DataFrame,
) -> DataFrame:
    """Return both models' predictions for each valid request, rounded to whole units, and their difference."""
    predictions = predict_or_empty(
        new_model,
        predict_or_empty(old_model, get_valid_requests(requests), "old"),
        "new",
    )
    units = predictions.select(
        "request_id",
        *[round_units(col(name)).alias(f"{name}_units") for name in ("old", "new")],
    )
    return units.withColumn("unit_change", col("new_units") - col("old_units"))
