"""Per-series seasonal ARIMA. Each series is collected into one row, and tasks fit them in batches.

The input has one row per series and date, so the array size is bounded by the date range. Series
that cannot be fitted get the status ``short``, ``gaps`` or ``failed`` and never fail the job.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    date_add,
    lit,
    pandas_udf,
    posexplode,
    sort_array,
    struct,
    when,
)

from shelfcast.execution import repartition_by_keys
from shelfcast.functions.values import finite
from shelfcast.numerics.arima import COEFFICIENTS, Orders, SeriesBatch
from shelfcast.operators.series import series_status, zero_fill

HORIZON_DAYS = 30
ESTIMATES = (*COEFFICIENTS, "sigma2", "log_likelihood")

# Daily observations per batch. Smaller for likelihood fitting, which evaluates many candidates per series at once.
_BATCH_SIZES = {"least_squares": 60_000, "likelihood": 4_000}


@dataclass(frozen=True)
class SarimaSettings:
    """Model orders, estimation method and handling of missing days (skip the series or zero-fill)."""

    orders: Orders = Orders()
    method: Literal["least_squares", "likelihood"] = "least_squares"
    on_gap: Literal["fail", "zero"] = "fail"

    def __post_init__(self):
        if self.method not in _BATCH_SIZES or self.on_gap not in ("fail", "zero"):
            raise ValueError(
                f"Unknown method {self.method!r} or gap rule {self.on_gap!r}"
            )


def _pack_series(
    daily_df: DataFrame,
    target: str,
    date: str,
    keys: Sequence[str],
    settings: SarimaSettings,
) -> DataFrame:
    series_df = daily_df.select(*keys, date, target)
    if keys and settings.method == "likelihood":
        series_df = repartition_by_keys(series_df, keys)
    if settings.on_gap == "zero":
        series_df = zero_fill(series_df, target, date, keys)
    observations = sort_array(
        collect_list(struct(date, col(target).cast("double").alias("value")))
    )
    packed_df = series_df.groupBy(*keys).agg(
        count(date).alias("n_days"),
        F.max(date).alias("last_date"),
        series_status(date).alias("status"),
        observations["value"].alias("_values"),
    )
    return packed_df.where(col("n_days") > 0)


def _with_coefficients(
    series_df: DataFrame, params: Mapping[str, float] | DataFrame, keys: Sequence[str]
) -> DataFrame:
    if isinstance(params, DataFrame):
        if keys:
            return series_df.join(
                params.select(*keys, *COEFFICIENTS), list(keys), "left"
            )
        params = params.first() or dict.fromkeys(COEFFICIENTS)
    return series_df.withColumns(
        {name: lit(params[name]).cast("double") for name in COEFFICIENTS}
    )


def _batch_by_length(values: pd.Series, batch_size: int) -> Iterator[np.ndarray]:
    """Yield batches of indices of non-empty series, grouping similar lengths to reduce padding."""
    lengths = np.array([0 if series is None else len(series) for series in values])
    remaining = np.argsort(-lengths, kind="stable")[: np.count_nonzero(lengths)]
    while len(remaining):
        batch, remaining = np.split(
            remaining, [max(1, batch_size // lengths[remaining[0]])]
        )
        yield batch


def _build_model_column(
    settings: SarimaSettings, horizon: int, has_coefficients: bool
) -> Column:
    """Build an array column with each series' estimates, convergence flag (1 or 0) and forecasts.

    The array is null if any coefficient, ``sigma2`` or any forecast is not finite.
    """
    orders, method = settings.orders, settings.method

    @pandas_udf("array<double>")
    def fit_and_forecast(values: pd.Series, coefficients: pd.Series) -> pd.Series:
        results: list[np.ndarray | None] = [None] * len(values)
        for indices in _batch_by_length(values, _BATCH_SIZES[method]):
            with np.errstate(all="ignore"):
                batch = SeriesBatch(values.iloc[indices].tolist(), orders)
                if has_coefficients:
                    fit = batch.with_coefficients(
                        np.vstack(coefficients.iloc[indices].tolist())
                    )
                else:
                    fit = (
                        batch.fit_likelihood()
                        if method == "likelihood"
                        else batch.fit_least_squares()
                    )
                forecasts = batch.forecast(fit, horizon)
            is_finite = np.isfinite(
                np.column_stack([fit.coefficients, fit.sigma2, forecasts])
            ).all(axis=1)
            converged = np.broadcast_to(fit.converged, len(indices))
            rows = np.column_stack(
                [fit.coefficients, fit.sigma2, fit.log_likelihood, converged, forecasts]
            )
            for index, row in zip(indices[is_finite], rows[is_finite], strict=True):
                results[index] = row
        return pd.Series(results, dtype=object)

    values = when(col("status") == "ok", col("_values"))
    # Mark the UDF as nondeterministic so Catalyst does not evaluate it again for a filter on its output.
    return fit_and_forecast.asNondeterministic()(
        values, array(*COEFFICIENTS) if has_coefficients else lit(0.0)
    )


def build_sarima_models(
    daily_df: DataFrame,
    target: str,
    date: str,
    keys: Sequence[str] = (),
    horizon: int = HORIZON_DAYS,
    params: Mapping[str, float] | DataFrame | None = None,
    settings: SarimaSettings = SarimaSettings(),
) -> DataFrame:
    """Return one row per series with ``n_days``, ``last_date``, ``status``, estimates and a ``forecasts`` array.

    If the optimiser hits the iteration limit, ``converged`` is false and the best estimates found are used.
    Passing ``params`` skips fitting. It is either one set of coefficients for all series or a
    DataFrame from ``fit_sarima``; series without coefficients in it are marked as failed.
    """
    series_df = _pack_series(daily_df, target, date, keys, settings)
    if params is not None:
        series_df = _with_coefficients(series_df, params, keys)
    model, status = col("_model"), col("status")
    return series_df.withColumn(
        "_model", _build_model_column(settings, horizon, params is not None)
    ).select(
        *keys,
        "n_days",
        "last_date",
        when((status == "ok") & model.isNull(), "failed")
        .otherwise(status)
        .alias("status"),
        *[finite(model[index]).alias(name) for index, name in enumerate(ESTIMATES)],
        (model[len(ESTIMATES)] == 1).alias("converged"),
        F.slice(model, len(ESTIMATES) + 2, horizon).alias("forecasts"),
    )


def fit_sarima(
    daily_df: DataFrame,
    target: str,
    date: str,
    keys: Sequence[str] = (),
    settings: SarimaSettings = SarimaSettings(),
) -> DataFrame:
    """Return one row of fitted coefficients per series. A perfect fit's non-finite ``log_likelihood`` becomes null."""
    return build_sarima_models(daily_df, target, date, keys, 0, settings=settings).drop(
        "last_date", "forecasts"
    )


def explode_forecasts(
    models: DataFrame, date: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Explode the forecasts from ``build_sarima_models`` into one row per series and ``step``."""
    exploded_df = models.select(
        *keys, "last_date", posexplode("forecasts").alias("_index", "forecast")
    )
    step = col("_index") + 1
    return exploded_df.select(
        *keys,
        step.cast("bigint").alias("step"),
        date_add("last_date", step).alias(date),
        "forecast",
    )


def sarima_forecast(
    daily_df: DataFrame,
    target: str,
    date: str,
    keys: Sequence[str] = (),
    horizon: int = HORIZON_DAYS,
    params: Mapping[str, float] | DataFrame | None = None,
    settings: SarimaSettings = SarimaSettings(),
) -> DataFrame:
    """Return a ``forecast`` for each of the ``horizon`` days after the end of every series with status ``ok``."""
    return explode_forecasts(
        build_sarima_models(daily_df, target, date, keys, horizon, params, settings),
        date,
        keys,
    )
