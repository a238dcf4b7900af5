from pathlib import Path
from urllib.parse import parse_qs

import pytest
from pyspark.sql.functions import col, floor, isnotnull

from shelfcast.cli import main
from shelfcast.jobs.forecast import deploy_forest
from shelfcast.jobs.score import validate_requests, score_batch
from shelfcast.operators.forest import ForestSettings, add_forest_predictions
from shelfcast.operators.sales import build_model_features
from shelfcast.operators.scoring import (
    coerce_features,
    score_requests,
    validate_features,
)
from shelfcast.plans import serving
from shelfcast.plans.common_sql import checked_requests
from shelfcast.retail import FEATURES, FORM_NAMES, REQUEST_TYPES
from shelfcast.sources.models import ModelUnavailableError, load_model
from shelfcast.sources.scratch import checkpointed
from shelfcast.sources.tables import load_table
from shelfcast.sources.versions import get_published_path
from shelfcast.streaming.requests import RequestScorer
from tests.support import (
    assert_matches_sql,
    assert_rows_equal,
    collect_column,
    split_into_batches,
    table,
)


@pytest.fixture(scope="module")
def features(spark, odd_tables):
    return checkpointed(
        build_model_features(load_table(spark, odd_tables, "store_inventory"))
    )


@pytest.fixture(scope="module")
def model_folder(features, tmp_path_factory):
    model_dir = str(tmp_path_factory.mktemp("model"))
    deploy_forest(features, model_dir, forest=ForestSettings(trees=5, depth=5))
    return model_dir


@pytest.fixture
def deliveries(spark, odd_tables):
    return load_table(spark, odd_tables, "score_requests").drop("extra")


def test_invalid_status_takes_precedence_over_missing(spark):
    raw_values = [("10", "1"), (" 10 ", "1e3"), ("10.5", "1"), ("", None), (None, "1")]
    requests_df = table(
        spark,
        "id int, n string, x string",
        [(index, *pair) for index, pair in enumerate(raw_values)],
    )
    types = {"x": "double", "n": "bigint"}
    assert coerce_features(requests_df, types).dtypes == [
        ("id", "int"),
        ("x", "double"),
        ("n", "bigint"),
    ]
    validated_df = validate_features(requests_df, types)
    assert collect_column(validated_df, "status", "id") == [
        "ok",
        "ok",
        "invalid",
        "invalid",
        "missing",
    ]
    assert collect_column(validated_df, "bad_fields", "id") == ["", "", "n", "x,n", "n"]


@pytest.mark.parametrize("tables", ["medium_tables", "odd_tables"])
def test_form_decoding_matches_parse_qs(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    expected = []
    for post in load_table(spark, data_dir, "form_posts").collect():
        values = parse_qs(post.body or "", keep_blank_values=True)
        expected.append(
            (
                post.post_id,
                *[values.get(name, [None])[0] for name in FORM_NAMES.values()],
            )
        )
    decoded_df = checkpointed(serving.form_post_decode(spark, data_dir))
    assert_rows_equal(decoded_df.drop("status"), expected)
    revalidated_df = validate_features(decoded_df.drop("status"), REQUEST_TYPES)
    assert_rows_equal(
        decoded_df.select("post_id", "status"),
        revalidated_df.select("post_id", "status"),
    )


def test_quarantines_invalid_requests_with_raw_values(spark, deliveries, folder):
    validate_requests(deliveries, folder)
    valid_df, invalid_df = (
        spark.read.parquet(f"{get_published_path(spark, folder)}/status={status}")
        for status in ("ok", "invalid")
    )
    assert valid_df.dropna(subset=list(FEATURES)).count() == valid_df.count() > 0
    raw_df = (
        deliveries.join(invalid_df, "request_id", "left_semi")
        .select("request_id", *FEATURES)
        .distinct()
    )
    assert_rows_equal(invalid_df.select("request_id", "raw.*"), raw_df)


def test_string_requests_match_model_predictions_in_any_column_order(
    spark, features, model_folder
):
    model = load_model(spark, model_folder)
    floored_df = features.withColumn("discount", floor("discount"))
    requests_df = floored_df.select(
        "sale_date", *[col(name).cast("string") for name in reversed(FEATURES)]
    )
    expected = add_forest_predictions(model, floored_df).collect()
    assert_rows_equal(
        score_requests(model, requests_df, dict(reversed(REQUEST_TYPES.items()))),
        [
            (row.sale_date, "ok", "", row.prediction, round(row.prediction))
            for row in expected
        ],
    )
    with pytest.raises(ValueError, match="lag_1"):
        score_requests(model, requests_df, {"price": "double"})


def test_every_request_gets_prediction_or_error(
    deliveries, model_folder, odd_tables, folder
):
    scored_df = score_batch(model_folder, deliveries, folder)
    validation_sql = checked_requests("SELECT * FROM score_requests", "request_id")
    assert_matches_sql(
        scored_df.select(
            "request_id",
            "status",
            "bad_fields",
            isnotnull("forecast_units").alias("answered"),
        ),
        f"SELECT request_id, status, bad_fields, status = 'ok' AS answered FROM ({validation_sql})",
        odd_tables,
    )


def test_stream_matches_batch_scoring_after_micro_batch_replay(
    spark, deliveries, model_folder, folder
):
    scorer, (first_batch, second_batch) = RequestScorer(
        spark, folder, model_folder
    ), split_into_batches(deliveries, 2)
    scorer.deliver(first_batch, f"{folder}/inbox")
    main(["score-stream", f"{folder}/inbox", folder, "--model", model_folder])
    # Delete the commit log so Spark treats the first micro-batch as incomplete and replays it.
    for commit_file in Path(folder, "checkpoint", "commits").iterdir():
        commit_file.unlink()
    assert_rows_equal(
        scorer.replay([second_batch]),
        score_batch(model_folder, deliveries, f"{folder}/batch"),
    )


def test_missing_model_raises_without_writing_output(spark, deliveries, tmp_path):
    with pytest.raises(ModelUnavailableError):
        score_batch(f"{tmp_path}/model", deliveries, f"{tmp_path}/answers")
    with pytest.raises(ModelUnavailableError):
        RequestScorer(spark, f"{tmp_path}/stream", f"{tmp_path}/model").start(
            str(tmp_path)
        )
    assert not list(tmp_path.iterdir())
