"""Scoring of requests with string-valued features. Bad requests get an error status without affecting others.

Decoding, validation and scoring are row-level operations, so they support both batch and streaming DataFrames.
"""

from collections.abc import Mapping, Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    broadcast,
    col,
    concat_ws,
    count,
    count_if,
    get,
    inline,
    isnull,
    lit,
    split,
    struct,
    transform,
    when,
)

from shelfcast.execution import with_columns_once
from shelfcast.functions.forms import pair_name, pair_value
from shelfcast.functions.parsing import WHITE_SPACE, parse_as, parse_integer
from shelfcast.functions.values import name_at, round_units
from shelfcast.operators.forest import get_model_feature_names, add_forest_predictions
from shelfcast.operators.quantiles import compute_exact_quantiles
from shelfcast.operators.summaries import unpivot_numeric
from shelfcast.sources.scratch import checkpointed

STATUSES = ("ok", "missing", "invalid")

# A value is out of range only if it falls outside the training range by more than this tolerance.
RANGE_TOLERANCE = 1e-6


def decode_forms(
    requests: DataFrame, body_col: str, form_fields: Mapping[str, str]
) -> DataFrame:
    """Replace a URL-encoded body with one string column per form field. Duplicate fields use the first value."""
    pairs_df = with_columns_once(requests, {"_pairs": split(body_col, "&")})
    decoded_cols = {
        "_names": transform("_pairs", pair_name),
        "_values": transform("_pairs", pair_value),
    }
    values = {
        column: get("_values", (array_position("_names", name) - 1).cast("int"))
        for column, name in form_fields.items()
    }
    return (
        with_columns_once(pairs_df, decoded_cols)
        .withColumns(values)
        .drop(body_col, "_pairs", *decoded_cols)
    )


def coerce_features(requests: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Parse feature strings into their data types, in the order of ``types``. Unparseable values become null."""
    raw_cols = {name: f"_text_{name}" for name in types}
    parsed_cols = {
        name: parse_as(col(raw_cols[name]), data_type, WHITE_SPACE)
        for name, data_type in types.items()
    }
    return with_columns_once(requests.withColumnsRenamed(raw_cols), parsed_cols).drop(
        *raw_cols.values()
    )


def validate_features(requests: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Parse the features and add ``status`` and ``bad_fields``, which lists the features that are null.

    ``status`` is ``invalid`` if any value fails to parse, ``missing`` if any is absent, and otherwise ``ok``.
    """
    null_fields = concat_ws(",", *[when(isnull(name), name) for name in types])
    parsed_df = coerce_features(requests.withColumn("_absent", null_fields), types)
    # Parsing introduces additional nulls if and only if some value is unparseable.
    bad_fields = col("_bad_fields")
    status = (
        when(bad_fields != col("_absent"), "invalid")
        .when(bad_fields != "", "missing")
        .otherwise("ok")
    )
    validated_df = with_columns_once(parsed_df, {"_bad_fields": null_fields})
    return validated_df.withColumns({"status": status, "bad_fields": bad_fields}).drop(
        "_absent", "_bad_fields"
    )


def score_requests(
    model: PipelineModel, requests: DataFrame, types: Mapping[str, str]
) -> DataFrame:
    """Replace the raw feature columns with ``status``, ``bad_fields``, ``prediction`` and ``forecast_units``."""
    if missing_features := [
        name for name in get_model_feature_names(model) if name not in types
    ]:
        raise ValueError(
            f"The model needs features that requests do not carry: {missing_features}"
        )
    scored_df = add_forest_predictions(model, validate_features(requests, types))
    prediction = when(col("status") == "ok", col("prediction"))
    result_df = scored_df.withColumn("prediction", prediction).drop(*types)
    return result_df.withColumn("forecast_units", round_units(col("prediction")))


def find_limit_violations(
    requests: DataFrame, limits: Mapping[str, tuple[int, int]], keys: Sequence[str]
) -> DataFrame:
    """Return one row per request and ``feature`` that parses to an integer outside its inclusive limits."""
    checks = [
        struct(
            lit(name).alias("feature"),
            parse_integer(col(name), WHITE_SPACE).alias("given_value"),
            lit(low).cast("bigint").alias("low"),
            lit(high).cast("bigint").alias("high"),
        )
        for name, (low, high) in limits.items()
    ]
    checks_df = requests.select(*keys, inline(array(checks)))
    return checks_df.filter(~col("given_value").between(col("low"), col("high")))


def build_training_range_report(
    requests: DataFrame, train_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Report each feature's training range, out-of-range request counts and exact median over all requests.

    A random forest cannot extrapolate, so predictions for out-of-range requests are unreliable.
    ``requests`` holds parsed features and should be materialised because it is read several times.
    The broadcast tables have only one row per feature.
    """
    value = col("value")
    train_ranges = checkpointed(
        unpivot_numeric(train_df, features)
        .groupBy("column_index")
        .agg(
            F.min(value).alias("train_min"),
            avg(value).alias("train_mean"),
            F.max(value).alias("train_max"),
        )
    )
    request_values = unpivot_numeric(requests, features)
    counts = (
        request_values.join(broadcast(train_ranges), "column_index", "left")
        .groupBy("column_index")
        .agg(
            count("*").alias("n_requests"),
            count_if(value < col("train_min") - RANGE_TOLERANCE).alias("n_below"),
            count_if(value > col("train_max") + RANGE_TOLERANCE).alias("n_above"),
        )
    )
    medians = compute_exact_quantiles(
        request_values, ["column_index"], {"request_median": 0.5}
    )

    index = col("id").cast("int")
    report = requests.sparkSession.range(0, len(features), 1, 1)
    report = report.select(
        index.alias("column_index"), name_at(features, index).alias("feature")
    )
    for feature_stats in (train_ranges, counts, medians):
        report = report.join(broadcast(feature_stats), "column_index", "left")
    return report.fillna(0, counts.columns).drop("column_index")
