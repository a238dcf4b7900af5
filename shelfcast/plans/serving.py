"""Model serving plans: request decoding, validation, scoring and monitoring."""

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from shelfcast.execution import map_concurrently, ensure_min_partitions
from shelfcast.jobs.forecast import deploy_forest
from shelfcast.jobs.score import (
    validate_requests,
    compare_predictions,
    score_batch,
    get_valid_requests,
)
from shelfcast.operators.audit import TRUE_FEATURES, audit_requests
from shelfcast.operators.sales import aggregate_daily_units, build_model_features
from shelfcast.operators.scoring import (
    decode_forms,
    find_limit_violations,
    build_training_range_report,
    validate_features,
)
from shelfcast.operators.series import mark_holdout_rows
from shelfcast.retail import (
    DATE,
    FEATURES,
    FORM_LIMITS,
    FORM_NAMES,
    REQUEST_TYPES,
    UNITS,
)
from shelfcast.sources.batches import split_by_arrival
from shelfcast.sources.models import load_model
from shelfcast.sources.scratch import checkpointed, create_scratch_folder, staged
from shelfcast.sources.tables import load_table
from shelfcast.streaming.requests import HourlyRequestCounts, RequestScorer


def _deploy_model(spark: SparkSession, data_dir: str) -> str:
    folder = create_scratch_folder(spark, "model")
    deploy_forest(
        checkpointed(
            build_model_features(load_table(spark, data_dir, "store_inventory"))
        ),
        folder,
    )
    return folder


def _load_form_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return decode_forms(
        ensure_min_partitions(
            load_table(spark, data_dir, "form_posts").select("post_id", "body")
        ),
        "body",
        FORM_NAMES,
    )


def request_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each request's parsed features and status, publishing a typed table and a quarantine table."""
    raw_requests = load_table(spark, data_dir, "score_requests")
    return validate_requests(
        raw_requests, create_scratch_folder(spark, "checked-requests")
    ).drop("raw")


def form_post_decode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw feature strings and validation status of each logged form post."""
    requests = _load_form_requests(spark, data_dir).withColumn(
        "texts", struct(*FEATURES)
    )
    return validate_features(requests, REQUEST_TYPES).select(
        "post_id", "texts.*", "status"
    )


def request_form_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find request values that parse successfully but fall outside the form's stated ranges."""
    return find_limit_violations(
        load_table(spark, data_dir, "score_requests"), FORM_LIMITS, ["request_id"]
    ).distinct()


def request_training_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid requests outside the chain-level random forest's training range, per feature."""
    requests = staged(
        get_valid_requests(load_table(spark, data_dir, "score_requests")),
        "valid-requests",
    )
    return build_training_range_report(
        requests,
        build_model_features(load_table(spark, data_dir, "store_inventory")),
        FEATURES,
    )


def request_history_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each valid request's calendar features for consistency and compare its lag features with actual sales."""
    history = aggregate_daily_units(load_table(spark, data_dir, "store_inventory"))
    audited = audit_requests(
        get_valid_requests(load_table(spark, data_dir, "score_requests")),
        history,
        UNITS,
        DATE,
    )
    return audited.select(
        "request_id", DATE, "calendar_agrees", *TRUE_FEATURES, "max_lag_error"
    )


def score_requests_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy the chain-level random forest and return an integer prediction or an error for each received request."""
    requests = ensure_min_partitions(
        load_table(spark, data_dir, "score_requests").select("request_id", *FEATURES)
    )
    return score_batch(
        _deploy_model(spark, data_dir),
        requests,
        create_scratch_folder(spark, "answers"),
    )


def form_post_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy the chain-level random forest and return an integer prediction or an error for each logged form post."""
    model_folder = _deploy_model(spark, data_dir)
    return score_batch(
        model_folder,
        _load_form_requests(spark, data_dir),
        create_scratch_folder(spark, "form-answers"),
    )


def score_requests_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deploy the chain-level random forest and replay the requests through the scoring stream, with restarts."""
    scorer = RequestScorer(
        spark,
        create_scratch_folder(spark, "scoring-stream"),
        _deploy_model(spark, data_dir),
    )
    return scorer.replay(
        split_by_arrival(load_table(spark, data_dir, "score_requests"), "received_at")
    )


def stream_request_errors_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid, incomplete and invalid requests per hour by replaying them through the monitoring stream."""
    monitor = HourlyRequestCounts(
        spark, create_scratch_folder(spark, "request-monitor")
    )
    return monitor.replay(
        split_by_arrival(load_table(spark, data_dir, "score_requests"), "received_at")
    )


def rescore_after_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare predictions from the backtested random forest with those from a refit on the full history."""
    features = checkpointed(
        mark_holdout_rows(
            build_model_features(load_table(spark, data_dir, "store_inventory")), DATE
        )
    )
    training_sets = {"old": features.filter(~col("is_test")), "new": features}
    folder = create_scratch_folder(spark, "models")

    def deploy_and_load(name: str) -> PipelineModel | None:
        trained = deploy_forest(training_sets[name].drop("is_test"), f"{folder}/{name}")
        return None if trained is None else load_model(spark, f"{folder}/{name}")

    old_model, new_model = map_concurrently(spark, deploy_and_load, training_sets)
    return compare_predictions(
        old_model, new_model, load_table(spark, data_dir, "score_requests")
    )
