"""Distributed training and inference for a single global random forest, stored as an MLlib model."""

import math
import sys
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.feature import Bucketizer, SQLTransformer, VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    percentile_approx,
    split,
    when,
)
from pyspark.sql.types import DateType, IntegralType, StringType

from shelfcast.functions.metrics import pearson
from shelfcast.functions.values import named, nan_to_null
from shelfcast.numerics.trees import reduce_precision
from shelfcast.operators.features import get_feature_names
from shelfcast.operators.large_forest import (
    MAX_BINS,
    MAX_DEPTH,
    sample_feature_quantiles,
    fit_large_forest,
)
from shelfcast.operators.summaries import unpivot_numeric
from shelfcast.sources.tables import create_metadata_df

MIN_TASKS = 3
# Above this many tasks, merging histograms becomes expensive, so the task count grows more slowly.
CHEAP_TASKS = 8
MAX_ROWS_PER_TASK = 1_000_000

# Above this many rows, MLlib's trainer takes minutes to hours, so ``fit_large_forest`` is used instead.
MAX_MLLIB_ROWS = 500_000

# On small tables, training time is dominated by building histograms and sending trees to tasks, so it
# is faster to split few nodes per pass and cache node IDs. On large tables, the number of passes and
# per-row memory dominate. Both configurations produce the same model.
_SMALL_TABLE_ROWS = 1_000_000
_SMALL_TABLE_TUNING = {"maxMemoryInMB": 32, "cacheNodeIds": True}
_LARGE_TABLE_TUNING = {"maxMemoryInMB": 256, "cacheNodeIds": False}

# Bin edges are chosen from this many evenly spaced quantiles of a feature.
_QUANTILE_STEPS = 4_000

_EXACT_TYPES = (IntegralType, DateType, StringType)
_LABEL = "_forest_label"
_VECTOR = "_forest_inputs"
_SHIFTED = "_forest_shifted"
_PREDICTION = "_forest_prediction"


@dataclass(frozen=True)
class ForestSettings:
    """Hyperparameters for bootstrapped regression trees that consider every feature at each split.

    ``bins`` is the maximum number of bins per feature.
    """

    trees: int = 100
    depth: int = 10
    seed: int = 42
    bins: int = 32


@dataclass(frozen=True)
class TrainingProfile:
    """Training data statistics required before fitting a forest.

    ``strength`` (absolute correlation with the label) and bin ``edges`` are keyed by feature name.
    """

    n_rows: int
    offset: float
    strength: Mapping[str, float]
    edges: Mapping[str, list[float]]


def compute_bin_edges(quantiles: np.ndarray, max_bins: int) -> list[float]:
    """Compute edges for at most ``max_bins`` bins from a feature's evenly spaced quantiles.

    MLlib uses equal-frequency bins, which can group a store with others a tenth of its size.
    Here half of the bins are allocated by frequency and half by the distance between values,
    which preserves resolution in a long tail without slowing down training.
    """
    values, counts = np.unique(reduce_precision(quantiles), return_counts=True)
    edges = values[:-1] / 2 + values[1:] / 2
    if len(values) > max_bins:
        cum_counts = np.cumsum(counts[:-1])
        cum_distances = np.cumsum(np.sqrt(np.diff(values)))
        blended_cdf = (
            cum_counts / cum_counts[-1] + cum_distances / cum_distances[-1]
        ) / 2
        edges = edges[np.searchsorted(blended_cdf, np.arange(1, max_bins) / max_bins)]
    # A constant feature still needs an interior edge, so use the largest float, which splits no values.
    return [-math.inf, *(np.unique(edges).tolist() or [sys.float_info.max]), math.inf]


def _profile_features(df: DataFrame, features: Sequence[str]) -> list[Row]:
    """Return the row count and absolute label correlation (``strength``) for each feature, in feature order.

    ``offset`` is the value closest to 0 within the label range.
    """
    abs_correlation = coalesce(
        F.round(F.abs(pearson(col("value"), col(_LABEL))), 6), lit(0.0)
    )
    return sorted(
        unpivot_numeric(df, features, [_LABEL])
        .groupBy("column_index")
        .agg(
            count("*").alias("n"),
            abs_correlation.alias("strength"),
            greatest(F.min(_LABEL), least(F.max(_LABEL), lit(0.0))).alias("offset"),
        )
        .collect()
    )


def _even_quantiles(values: DataFrame) -> list[np.ndarray]:
    """Compute evenly spaced quantiles of ``value`` for each ``column_index``, in index order."""
    # A string literal takes a single Py4J call, whereas a list would take one call per element.
    probabilities = split(
        lit(",".join(map(str, np.linspace(0, 1, _QUANTILE_STEPS + 1)))), ","
    ).cast("array<double>")
    quantiles_df = values.groupBy("column_index").agg(
        percentile_approx("value", probabilities)
    )
    return [np.array(quantiles) for _, quantiles in sorted(quantiles_df.collect())]


def _choose_task_count(n_rows: int) -> int:
    """Scale the task count with the square root of the row count, since each task sends a histogram per active node.

    Cluster size is deliberately ignored because partitioning determines the bootstrap samples.
    """
    preferred_tasks = max(
        min(CHEAP_TASKS, math.sqrt(n_rows / 1000)), math.sqrt(n_rows / 10_000)
    )
    return math.ceil(max(MIN_TASKS, preferred_tasks, n_rows / MAX_ROWS_PER_TASK))


def _get_identity_columns(df: DataFrame) -> list[Column]:
    return [
        named(field.name)
        for field in df.schema
        if isinstance(field.dataType, _EXACT_TYPES)
    ]


def _repartition_and_sort(
    df: DataFrame, binned: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition and sort training rows deterministically. ``binned`` must be ordered by descending ``strength``.

    MLlib draws bootstrap samples by partition and position, so this makes the forest independent of
    the storage layout. Floats are excluded from the partition key because the low-order bits of means
    vary between runs. Adjacent sorted rows also reach the same tree nodes, which keeps those nodes'
    histograms in the CPU cache.
    """
    n_tasks = _choose_task_count(n_rows)
    identity_cols = _get_identity_columns(df)
    return (
        df.repartition(n_tasks, *identity_cols, *binned)
        .select(*binned, _LABEL)
        .sortWithinPartitions(*binned, _LABEL)
    )


def _should_use_large_forest(n_rows: int, settings: ForestSettings) -> bool:
    return (
        n_rows > MAX_MLLIB_ROWS
        and 0 < settings.depth <= MAX_DEPTH
        and settings.bins <= MAX_BINS
    )


def build_training_profile(
    train: DataFrame,
    features: Sequence[str],
    target: str,
    settings: ForestSettings = ForestSettings(),
) -> TrainingProfile | None:
    """Profile the training data in two passes, for use with any subset of ``features``. Return None if it is empty."""
    labeled_df = train.withColumn(_LABEL, col(target).cast("double"))
    feature_stats = _profile_features(labeled_df, features)
    if not feature_stats:
        return None
    n_rows = feature_stats[0].n
    offset = feature_stats[0].offset
    values_df = (
        sample_feature_quantiles(labeled_df, features, n_rows)
        if _should_use_large_forest(n_rows, settings)
        else unpivot_numeric(labeled_df, features)
    )
    edges = [
        compute_bin_edges(quantiles, settings.bins)
        for quantiles in _even_quantiles(values_df)
    ]
    abs_correlations = {
        features[stats.column_index]: stats.strength for stats in feature_stats
    }
    return TrainingProfile(
        n_rows, offset, abs_correlations, dict(zip(features, edges, strict=True))
    )


def forest_fit(
    train: DataFrame,
    features: Sequence[str],
    target: str,
    settings: ForestSettings = ForestSettings(),
    profile: TrainingProfile | None = None,
) -> PipelineModel | None:
    """Train a forest on all rows, which must have no missing values. Return None if there are no rows or features.

    The returned pipeline selects features by name and stores their order.
    ``train`` is scanned several times and should be a stored or checkpointed table. Forests that differ
    only in their features can share one profile from ``build_training_profile`` that covers them all.
    """
    profile = profile or build_training_profile(train, features, target, settings)
    if profile is None or not features:
        return None
    n_rows, offset = profile.n_rows, profile.offset
    # A tree with an empty bootstrap sample predicts 0; the offset shifts that into the label range.
    labeled_df = train.withColumn(_LABEL, col(target).cast("double") - offset)
    offset_restorer = SQLTransformer(
        statement=f"SELECT *, {_SHIFTED} + {offset!r}D AS {_PREDICTION} FROM __THIS__"
    )

    bin_cols = [f"_forest_bin_{index}" for index in range(len(features))]
    edges = [profile.edges[name] for name in features]
    bucketizer = Bucketizer(
        splitsArray=edges,
        inputCols=list(features),
        outputCols=bin_cols,
        handleInvalid="keep",
    )
    assembler = VectorAssembler(
        inputCols=bin_cols, outputCol=_VECTOR, handleInvalid="keep"
    )
    regressor = RandomForestRegressor(
        featuresCol=_VECTOR,
        labelCol=_LABEL,
        predictionCol=_SHIFTED,
        numTrees=settings.trees,
        maxDepth=settings.depth,
        maxBins=settings.bins,
        seed=settings.seed,
        featureSubsetStrategy="all",
        bootstrap=True,
        **(_SMALL_TABLE_TUNING if n_rows <= _SMALL_TABLE_ROWS else _LARGE_TABLE_TUNING),
    )

    ranked_bin_cols = sorted(
        bin_cols, key=lambda name: -profile.strength[features[bin_cols.index(name)]]
    )
    labeled_df = bucketizer.transform(labeled_df)
    if _should_use_large_forest(n_rows, settings):
        forest_model = fit_large_forest(
            regressor,
            labeled_df,
            bin_cols,
            ranked_bin_cols[0],
            _get_identity_columns(labeled_df),
            _choose_task_count(n_rows),
        )
    else:
        assembled_df = assembler.transform(
            _repartition_and_sort(labeled_df, ranked_bin_cols, n_rows)
        )
        # Clear the metadata so MLlib treats the bins as continuous rather than categorical.
        forest_model = regressor.fit(assembled_df.withMetadata(_VECTOR, {}))
    return PipelineModel([bucketizer, assembler, forest_model, offset_restorer])


def refit_forest(
    table: DataFrame,
    target: str,
    date_col: str,
    keys: Sequence[str] = (),
    settings: ForestSettings = ForestSettings(),
) -> PipelineModel | None:
    """Train the production forest on all rows and features of a feature table, including the holdout."""
    return forest_fit(
        table, get_feature_names(table, target, date_col, keys), target, settings
    )


def get_model_feature_names(model: PipelineModel) -> list[str]:
    """Return the model's feature names in training order."""
    return list(model.stages[0].getInputCols())


def add_forest_predictions(
    model: PipelineModel | None, df: DataFrame, output: str = "prediction"
) -> DataFrame:
    """Add the mean tree prediction as ``output``, or null if ``model`` is None or any feature is null or NaN.

    No shuffle is needed, and the trees are not evaluated for rows with missing features.
    """
    if model is None:
        return df.withColumn(output, lit(None).cast("double"))
    has_all_features = least(
        lit(True),
        *[
            nan_to_null(df.schema[name]).isNotNull()
            for name in get_model_feature_names(model)
        ],
    )
    return model.transform(df).select(
        *map(named, df.columns), when(has_all_features, col(_PREDICTION)).alias(output)
    )


def predict_or_empty(
    model: PipelineModel | None, df: DataFrame, output: str = "prediction"
) -> DataFrame:
    """Apply ``add_forest_predictions``, returning an empty DataFrame if ``model`` is None."""
    return add_forest_predictions(model, df.filter(lit(model is not None)), output)


def get_feature_importances(
    spark: SparkSession, model: PipelineModel | None
) -> DataFrame:
    """Return each feature's importance (its share of the total impurity reduction) and rank (``place``)."""
    importances = (
        [] if model is None else model.stages[-2].featureImportances.toArray().tolist()
    )
    ranked_indices = sorted(
        range(len(importances)), key=lambda index: -importances[index]
    )
    rows = [
        (index + 1, get_model_feature_names(model)[index], importances[index], rank)
        for rank, index in enumerate(ranked_indices, 1)
    ]
    return create_metadata_df(
        spark,
        rows,
        "feature_no bigint, feature string, importance double, place bigint",
    )
