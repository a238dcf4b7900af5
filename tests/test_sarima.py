"""Test SARIMA against a reference implementation that evaluates the model equations one day at a time."""

import math

import numpy as np
import pytest

from shelfcast.numerics import optimise
from shelfcast.numerics.arima import COEFFICIENTS, Orders, SeriesBatch
from shelfcast.operators.sarima import (
    SarimaSettings,
    fit_sarima,
    sarima_forecast,
    build_sarima_models,
)
from shelfcast.plans import preparation_sql, seasonal
from shelfcast.plans.common_sql import STORE_KEY, aggregate_daily_units
from tests.support import assert_rows_equal, collect_column, run_sql, make_series_df

TRUE_COEFFICIENTS = (0.4, -0.6, 0.2, -0.7)
WEEKLY_PATTERN = [0, 5, 3, 8, 1, 9, 4]


def expected_change(w, e, t, coefficients):
    ar, ma, sar, sma = coefficients
    return (
        ar * w[t - 1]
        + sar * w[t - 7]
        - ar * sar * w[t - 8]
        + ma * e[t - 1]
        + sma * e[t - 7]
        + ma * sma * e[t - 8]
    )


def run_sarima_recursion(values, coefficients, future_errors=(0.0,) * 30):
    """Return the one-step-ahead mean squared error and the forecast for a series."""
    y, w, e = list(values), [0.0] * 8, [0.0] * 8
    for t in range(8, len(values) + len(future_errors)):
        base = y[t - 1] + y[t - 7] - y[t - 8]
        change = expected_change(w, e, t, coefficients)
        if t >= len(values):
            y.append(base + change + future_errors[t - len(values)])
        w.append(y[t] - base)
        e.append(w[t] - change)
    return (
        np.sum(np.square(e[: len(values)])) / max(len(values) - 8, 1),
        y[len(values) :],
    )


def simulate_series(n, seed):
    return np.array(
        run_sarima_recursion(
            [100.0] * 8, TRUE_COEFFICIENTS, np.random.default_rng(seed).normal(0, 2, n)
        )[1]
    )


def dense_model(values, coefficients, horizon=0):
    """Return the moving-average component and its covariance matrix, extended over the forecast horizon."""
    ar, ma, sar, sma = coefficients
    w = np.convolve(values, [1, -1, 0, 0, 0, 0, 0, -1, 1], "valid")
    z = np.convolve(w, [1, -ar, 0, 0, 0, 0, 0, -sar, ar * sar], "valid")[1:]
    size = len(z) + horizon
    weights = sum(
        c * np.eye(size, size + 8, 8 - lag)
        for lag, c in {0: 1, 1: ma, 7: sma, 8: ma * sma}.items()
    )
    return z, weights @ weights.T


def dense_log_likelihood(values, coefficients):
    z, covariance = dense_model(values, coefficients)
    sigma2 = z @ np.linalg.solve(covariance, z) / len(z)
    return (
        -(
            len(z) * (math.log(2 * math.pi * sigma2) + 1)
            + np.linalg.slogdet(covariance)[1]
        )
        / 2
    )


def perturb_coefficients(coefficients):
    return [
        np.array(coefficients) + step
        for step in np.vstack([np.eye(4), -np.eye(4)]) * 0.01
    ]


def assert_least_squares_minimum(values, coefficients, sigma2):
    assert max(abs(coefficients[1]), abs(coefficients[3])) < 1
    assert sigma2 == pytest.approx(
        run_sarima_recursion(values, coefficients, ())[0], rel=1e-8, abs=1e-12
    )
    assert sigma2 <= run_sarima_recursion(values, [0] * 4, ())[0] * (1 + 1e-12)
    for perturbed in perturb_coefficients(coefficients):
        perturbed[[1, 3]] = np.clip(perturbed[[1, 3]], -1, 1)
        assert run_sarima_recursion(values, perturbed, ())[0] >= sigma2 * 0.999


def get_coefficients(row):
    return [row[name] for name in COEFFICIENTS]


def units_by_key(sql, data_dir, keys):
    _, rows = run_sql(
        f"SELECT {keys}, list(units_sold ORDER BY sale_date) FROM ({sql}) GROUP BY ALL",
        data_dir,
    )
    return {tuple(row[:-1]): row[-1] for row in rows}


@pytest.mark.parametrize(
    "method", [SeriesBatch.fit_least_squares, SeriesBatch.fit_likelihood]
)
def test_fit_recovers_true_coefficients(method):
    fit = method(SeriesBatch([simulate_series(6000, seed=3)], Orders()))
    assert fit.coefficients[0] == pytest.approx(TRUE_COEFFICIENTS, abs=0.08)
    assert fit.sigma2[0] == pytest.approx(4, rel=0.06)


def test_least_squares_reaches_local_minimum_on_edge_cases():
    rng = np.random.default_rng(5)
    edge_cases = [
        *[
            rng.poisson(rate, n).astype(float)
            for rate in (0.03, 1, 50)
            for n in (30, 31, 45, 200)
        ],
        *[np.eye(40)[spike] * 900 for spike in (0, 8, 20, 38, 39)],
        np.r_[np.zeros(50), np.full(50, 1e9)],
        np.array([0.0, 7.0] * 30),
        1.3 ** np.arange(60),
        np.arange(50.0) ** 2,
    ]
    with np.errstate(all="ignore"):
        batch = SeriesBatch(edge_cases, Orders())
        fit = batch.fit_least_squares()
    for values, coefficients, sigma2, forecast in zip(
        edge_cases, *fit[:2], batch.forecast(fit, 30), strict=True
    ):
        assert_least_squares_minimum(values, coefficients, sigma2)
        assert forecast == pytest.approx(
            run_sarima_recursion(values, coefficients)[1], rel=1e-7, abs=1e-6
        )


def test_likelihood_fit_maximises_exact_gaussian_likelihood():
    series = [simulate_series(n, seed=n) for n in (30, 90, 250)] + [
        np.random.default_rng(1).normal(50, 3, 200)
    ]
    fit = SeriesBatch(series, Orders()).fit_likelihood()
    for values, coefficients, log_likelihood in zip(
        series, fit.coefficients, fit.log_likelihood, strict=True
    ):
        assert log_likelihood == pytest.approx(
            dense_log_likelihood(values, coefficients), rel=1e-7
        )
        assert all(
            dense_log_likelihood(values, perturbed) <= log_likelihood + 1e-3
            for perturbed in perturb_coefficients(coefficients)
        )


def test_likelihood_forecast_matches_conditional_expectation():
    values = simulate_series(60, seed=9)
    batch = SeriesBatch([values], Orders())
    fit = batch.fit_likelihood()
    z, covariance = dense_model(values, fit.coefficients[0], horizon=12)
    expected = covariance[len(z) :, : len(z)] @ np.linalg.solve(
        covariance[: len(z), : len(z)], z
    )
    extended_z, _ = dense_model(
        np.r_[values, batch.forecast(fit, 12)[0]], fit.coefficients[0]
    )
    assert extended_z[-12:] == pytest.approx(expected, abs=1e-6)


def test_likelihood_fit_supports_explosive_series():
    values = run_sarima_recursion(
        [0.0] * 8, (1.05, 0, 0, 0), np.random.default_rng(2).normal(0, 1, 150)
    )[1]
    assert SeriesBatch([np.array(values)], Orders()).fit_likelihood().coefficients[
        0, 0
    ] == pytest.approx(1.05, 0.01)


@pytest.mark.parametrize(
    "method", [SeriesBatch.fit_least_squares, SeriesBatch.fit_likelihood]
)
def test_terms_with_order_zero_have_zero_coefficients(method):
    innovations = np.random.default_rng(4).normal(size=2001)
    fit = method(
        SeriesBatch(
            [np.cumsum(innovations[1:] + 0.5 * innovations[:-1])],
            Orders((0, 1, 1), (0, 0, 0, 7)),
        )
    )
    assert fit.coefficients[0].tolist() == [0, pytest.approx(0.5, abs=0.05), 0, 0]


def test_rejects_unsupported_settings():
    with pytest.raises(ValueError, match="orders"):
        Orders(order=(2, 1, 1))
    with pytest.raises(ValueError, match="method"):
        SarimaSettings(method="guess")


@pytest.mark.parametrize("method", ["least_squares", "likelihood"])
def test_forecast_is_exact_for_seasonal_trend_and_constant_series(spark, method):
    pattern = [100 + 2 * i + WEEKLY_PATTERN[i % 7] for i in range(100)]
    daily_df = make_series_df(spark, {"pattern": pattern[:70], "constant": [4] * 30})
    models_df = build_sarima_models(
        daily_df, "y", "t", ["k"], settings=SarimaSettings(method=method)
    )
    assert collect_column(models_df, "forecasts", "k") == [[4] * 30, pattern[70:]]


@pytest.mark.parametrize("method", ["least_squares", "likelihood"])
def test_invalid_series_report_status_without_affecting_other_fits(spark, method):
    valid_series = simulate_series(80, seed=1)
    settings = SarimaSettings(method=method)
    invalid_series = {
        "short": range(29),
        "gaps": [*range(40), None, 1],
        "failed": [1e308, -1e308] * 60,
    }
    fits = fit_sarima(
        make_series_df(spark, {"ok": valid_series, **invalid_series}),
        "y",
        "t",
        ["k"],
        settings,
    ).collect()
    assert {row.k: (row.status, row.ar is None) for row in fits} == {
        k: (k, k != "ok") for k in ["ok", *invalid_series]
    }
    single_fit = fit_sarima(
        make_series_df(spark, {"ok": valid_series}), "y", "t", settings=settings
    ).first()
    grouped_fit = next(row for row in fits if row.k == "ok")
    assert get_coefficients(grouped_fit) == pytest.approx(
        get_coefficients(single_fit), abs=1e-4
    )


@pytest.mark.parametrize("keys", [[], ["k"]])
def test_forecast_from_stored_coefficients_matches_refit(spark, keys):
    daily_df = make_series_df(spark, {"a": simulate_series(90, seed=2)})
    forecast_df = sarima_forecast(
        daily_df, "y", "t", keys, params=fit_sarima(daily_df, "y", "t", keys)
    )
    assert forecast_df.count() == 30
    assert_rows_equal(forecast_df, sarima_forecast(daily_df, "y", "t", keys))


def test_only_series_without_stored_coefficients_fail(spark):
    daily_df = make_series_df(
        spark,
        {
            "known": simulate_series(50, seed=1),
            "new": simulate_series(50, seed=2),
            "was short": range(50),
        },
    )
    params_df = fit_sarima(
        daily_df.filter("k = 'known' OR k = 'was short' AND y < 5"), "y", "t", ["k"]
    )
    assert collect_column(
        build_sarima_models(daily_df, "y", "t", ["k"], params=params_df), "status", "k"
    ) == ["ok", "failed", "failed"]


@pytest.fixture(params=["small_tables", "odd_tables"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def test_store_fits_and_forecasts_match_reference(spark, data_dir):
    units_by_store = units_by_key(
        aggregate_daily_units(STORE_KEY), data_dir, "store_id"
    )
    fits = seasonal.sarima_store_fit(spark, data_dir).collect()
    forecasts = (
        seasonal.sarima_store_forecast(spark, data_dir).orderBy("step").collect()
    )
    assert {(row.store_id,): row.n_days for row in fits} == {
        key: len(values) for key, values in units_by_store.items()
    }
    assert {row.status for row in fits} == {"ok", "short", "gaps"}
    for row in fits:
        store_forecast, values = [
            step.forecast for step in forecasts if step.store_id == row.store_id
        ], units_by_store[
            row.store_id,
        ]
        if row.status == "ok":
            assert_least_squares_minimum(values, get_coefficients(row), row.sigma2)
            assert store_forecast == pytest.approx(
                run_sarima_recursion(values, get_coefficients(row))[1]
            )
        else:
            assert (store_forecast, row.sigma2, *get_coefficients(row)) == (
                [],
                *[None] * 5,
            )


def test_store_likelihoods_match_dense_formula(spark, data_dir):
    units_by_store = units_by_key(
        aggregate_daily_units(STORE_KEY), data_dir, "store_id"
    )
    fits = (
        seasonal.sarima_likelihood_fit(spark, data_dir)
        .filter("status = 'ok'")
        .collect()
    )
    assert len(fits) >= 5
    for row in fits:
        assert row.log_likelihood == pytest.approx(
            dense_log_likelihood(units_by_store[row.store_id,], get_coefficients(row))
        )


def test_item_forecasts_match_reference_on_zero_filled_series(spark, data_dir):
    units_by_item = units_by_key(
        preparation_sql.ITEM_ZERO_FILLED_UNITS, data_dir, "store_id, product_id"
    )
    rows = seasonal.sarima_item_forecast(spark, data_dir).collect()
    assert len(rows) == len(units_by_item)
    for row in rows:
        values = units_by_item[row.store_id, row.product_id]
        assert (row.n_days, row.status) == (
            len(values),
            "ok" if len(values) >= 30 else "short",
        )
        if row.status == "ok":
            assert_least_squares_minimum(values, get_coefficients(row), row.sigma2)
            assert row.forecasts == pytest.approx(
                run_sarima_recursion(values, get_coefficients(row))[1], abs=1e-6
            )
        else:
            assert row.forecasts is None


@pytest.mark.parametrize("method", ["least_squares", "likelihood"])
def test_reports_non_convergence_at_max_iterations(spark, monkeypatch, method):
    daily_df = make_series_df(
        spark,
        {
            "noisy": np.random.default_rng(0).normal(100, 10, 90),
            "flat": [5] * 90,
            "short": [1],
        },
    )
    settings = SarimaSettings(method=method)
    assert collect_column(
        fit_sarima(daily_df, "y", "t", ["k"], settings), "converged", "k"
    ) == [True, True, None]
    monkeypatch.setattr(optimise, "MAX_ITERATIONS", 1)
    assert collect_column(
        fit_sarima(daily_df, "y", "t", ["k"], settings), "converged", "k"
    ) == [True, False, None]
