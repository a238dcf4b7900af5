"""A quality classifier trained on trusted (positive) and unlabelled documents, without negative examples.

The unlabelled documents contain an unknown fraction of positives, the class prior. Given the prior, the
negative risk is the unlabelled risk minus the contribution of positives, constrained to be non-negative
(non-negative PU learning; Kiryo et al., 2017). The prior is estimated from the region where trusted
documents are densest (best bin estimation; Garg et al., 2021).

Spark aggregates documents into counts per *cell*, a combination of one bin per signal. The model sums one weight
per bin, so these counts give its exact risk. No sampling is used, and results are independent of partitioning.
"""

import math
from collections.abc import Callable
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, posexplode

from shelfcast.functions.values import named
from shelfcast.llm.quality_signals import LEVELS, SIGNALS, compute_signals
from shelfcast.llm.texts import as_lists, map_texts
from shelfcast.sources.scratch import staged

# At most BINS ** len(SIGNALS) cells are collected to the driver, regardless of corpus size.
BINS = 4
# Minimum log-likelihood gain for a split, and the tolerance within which two splits are considered tied.
LEAST_GAIN, EQUAL_GAIN = 3.0, 1.5
PRIOR_RISK = 0.1
STEPS, STEP_SIZE, WEIGHT_DECAY = 500, 0.5, 1e-5


@dataclass(frozen=True)
class QualityModel:
    """A fitted model with each signal's level-to-bin mapping and bin weights, and the positive class prior."""

    bins: np.ndarray
    weights: np.ndarray
    prior: float

    def score(self, texts: pa.Array) -> pa.Array:
        signals = np.arange(len(SIGNALS))
        return pa.array(
            _sigmoid(
                self.weights[signals, self.bins[signals, compute_signals(texts)]].sum(
                    axis=1
                )
            )
        )


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


def _log_likelihood(counts: np.ndarray) -> np.ndarray:
    """Compute the log-likelihood of trusted and unlabelled counts (last axis) under their empirical proportions."""
    proportions = np.maximum(counts, 1) / np.maximum(
        counts.sum(axis=-1, keepdims=True), 1
    )
    return (counts * np.log(proportions)).sum(axis=-1)


def _find_best_split(counts: np.ndarray, start: int, end: int) -> tuple[float, int]:
    """Return the gain and level of the best split in a range, breaking ties by the widest gap between levels."""
    levels = start + np.flatnonzero(counts[start:end].sum(axis=1))
    if len(levels) < 2:
        return 0.0, start
    *left_counts, total = np.cumsum(counts[levels], axis=0)
    gains = (
        _log_likelihood(np.array(left_counts))
        + _log_likelihood(total - left_counts)
        - _log_likelihood(total)
    )
    best_index = np.where(
        gains >= gains.max() - EQUAL_GAIN, np.diff(levels), 0
    ).argmax()
    return gains.max(), (levels[best_index] + levels[best_index + 1] + 1) // 2


def _bin_levels(counts: np.ndarray) -> np.ndarray:
    """Bin one signal's levels, splitting where the ratio of trusted to unlabelled documents changes most."""
    splits = []
    for _ in range(BINS - 1):
        gain, split = max(
            _find_best_split(counts, start, end)
            for start, end in pairwise([0, *splits, LEVELS])
        )
        if gain >= LEAST_GAIN:
            splits = sorted([*splits, split])
    return np.searchsorted(splits, np.arange(LEVELS), side="right")


def _run_adagrad(
    cells: np.ndarray, gradient_fn: Callable[[np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """Return weights and cell scores fitted by AdaGrad. ``gradient_fn`` maps scores to per-logit risk gradients."""
    weight_indices = cells + BINS * np.arange(len(SIGNALS))
    weights, squared_gradient_sum = np.zeros((2, len(SIGNALS) * BINS))
    for _ in range(STEPS):
        logit_gradients = np.repeat(
            gradient_fn(_sigmoid(weights[weight_indices].sum(axis=1))), len(SIGNALS)
        )
        gradient = (
            np.bincount(weight_indices.ravel(), logit_gradients, len(weights))
            + WEIGHT_DECAY * weights
        )
        squared_gradient_sum += gradient**2
        weights -= STEP_SIZE * gradient / np.sqrt(squared_gradient_sum + 1e-6)
    return weights.reshape(-1, BINS), _sigmoid(weights[weight_indices].sum(axis=1))


def estimate_prior(
    cells: np.ndarray, trusted: np.ndarray, unlabelled: np.ndarray
) -> float:
    """Estimate the fraction of positives among unlabelled documents from per-cell counts.

    In any region, the ratio of the unlabelled fraction to the trusted fraction is at least the prior. Cells are ranked
    by a trusted-vs-unlabelled classifier, and the top region with the lowest upper bound on that ratio is used.
    """
    p = trusted / trusted.sum()
    u = unlabelled / unlabelled.sum()
    _, scores = _run_adagrad(cells, lambda scores: u * scores - p * (1 - scores))
    order = np.argsort(-scores, kind="stable")
    top_p = np.maximum(np.cumsum(p[order]), 1e-12)
    top_u = np.cumsum(u[order])
    error_bound = sum(
        math.sqrt(math.log(4 / PRIOR_RISK) / (2 * counts.sum()))
        for counts in (trusted, unlabelled)
    )
    best_index = ((top_u + error_bound) / top_p).argmin()
    return min(1.0, float(top_u[best_index] / top_p[best_index]))


def minimise_pu_risk(
    cells: np.ndarray, trusted: np.ndarray, unlabelled: np.ndarray, prior: float
) -> np.ndarray:
    """Return the weights that minimise ``positive risk + max(0, negative risk)`` under the sigmoid loss."""
    pos_mass = prior * trusted / trusted.sum()
    neg_mass = unlabelled / unlabelled.sum() - pos_mass

    def compute_gradient(scores: np.ndarray) -> np.ndarray:
        # A negative-class risk below zero can only come from overfitting, so take a gradient ascent step on it.
        return (
            (neg_mass - pos_mass if neg_mass @ scores >= 0 else -neg_mass)
            * scores
            * (1 - scores)
        )

    return _run_adagrad(cells, compute_gradient)[0]


def _signal_lists(texts: pa.Array) -> pa.Array:
    return as_lists(
        compute_signals(texts).ravel(), len(SIGNALS) * np.arange(len(texts))
    )


def fit_quality(
    docs: DataFrame,
    trusted: DataFrame,
    prior: float | None = None,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> QualityModel:
    """Learn from all of ``docs`` as unlabelled text, and from those whose id is in ``trusted`` as positives.

    ``prior`` replaces the estimated share of good documents. A null text counts as empty, a null id is never
    trusted, and repeated documents count as often as they occur. Without a trusted document every score is 0.5.
    """
    levels = map_texts(text_column, _signal_lists, "array<int>")
    trusted_ids = trusted.select(
        named(id_column).alias("id"), lit(True).alias("trusted")
    ).distinct()
    features = docs.select(named(id_column).alias("id"), levels.alias("levels")).join(
        trusted_ids, "id", "left"
    )
    features = staged(features.drop("id"), "quality-signals")
    count_exprs = count("trusted").alias("trusted"), count("*").alias("unlabelled")

    histogram = np.zeros((len(SIGNALS), LEVELS, 2))
    by_level = features.select(
        "trusted", posexplode("levels").alias("signal", "level")
    ).groupBy("signal", "level")
    for signal, level, *counts in by_level.agg(*count_exprs).collect():
        histogram[signal, level] = counts
    bins = np.array([_bin_levels(signal_counts) for signal_counts in histogram])
    if not histogram[..., 0].any():
        return QualityModel(bins, np.zeros((len(SIGNALS), BINS)), 0.5)

    # Encode the cell id in base BINS, with one digit per signal: the number of split points its level has reached.
    splits = np.argwhere(np.diff(bins)).tolist()
    cell_id = sum(
        (
            (col("levels")[signal] > level).cast("long") * BINS**signal
            for signal, level in splits
        ),
        lit(0),
    )
    cell_counts = (
        features.withColumn("cell", cell_id)
        .groupBy("cell")
        .agg(*count_exprs)
        .toArrow()
        .sort_by("cell")
    )
    cell_ids, *counts = (column.to_numpy() for column in cell_counts.columns)
    cells = cell_ids[:, None] // BINS ** np.arange(len(SIGNALS)) % BINS
    prior = estimate_prior(cells, *counts) if prior is None else prior
    return QualityModel(bins, minimise_pu_risk(cells, *counts, prior), prior)


def score_quality(
    docs: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Add or replace a ``score`` column in [0, 1], based only on the full text. Null text is treated as empty."""
    return docs.withColumn("score", map_texts(text_column, model.score, "double"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float, text_column: str = "text"
) -> DataFrame:
    """Keep the rows whose ``score_quality`` is at least ``threshold``, with their columns unchanged."""
    return docs.filter(map_texts(text_column, model.score, "double") >= threshold)
