"""Vectorised seasonal ARIMA fitting and forecasting for a batch of series, one series per matrix row.

With backshift operator B and seasonal period s, the differenced series w and the one-step errors e satisfy

    (1 - ar B)(1 - sar B^s) w = (1 + ma B)(1 + sma B^s) e

as in Box and Jenkins, *Time Series Analysis* (1970). Rows are left-padded with zeros, which matches
the model's assumption that presample values are zero.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from shelfcast.numerics.optimise import minimise, make_numeric_derivatives

COEFFICIENTS = ("ar", "ma", "sar", "sma")

# The error recursion diverges unless ma and sma stay strictly between -1 and 1.
INVERTIBLE_LIMIT = 1 - 1e-6


@dataclass(frozen=True)
class Orders:
    """SARIMA orders ``(p, d, q)`` and ``(P, D, Q, period)``. Each of p, q, P and Q must be 0 or 1."""

    order: tuple[int, int, int] = (1, 1, 1)
    seasonal: tuple[int, int, int, int] = (1, 1, 1, 7)

    def __post_init__(self):
        if (
            not set(self.terms) <= {0, 1}
            or min(self.order[1], self.seasonal[1]) < 0
            or self.period < 2
        ):
            raise ValueError(f"Unsupported orders {self.order}{self.seasonal}")

    @property
    def period(self) -> int:
        return self.seasonal[3]

    @property
    def terms(self) -> tuple[int, ...]:
        """Flags indicating which of ``COEFFICIENTS`` the model includes."""
        return self.order[0], self.order[2], self.seasonal[0], self.seasonal[2]

    @property
    def difference_lags(self) -> list[int]:
        return [1] * self.order[1] + [self.period] * self.seasonal[1]

    @property
    def memory(self) -> int:
        """The maximum lag, in days, of the AR and MA polynomials."""
        return self.period + 1


class Fit(NamedTuple):
    """Per-series fit results: coefficients, error variance, log-likelihood and one-step errors.

    ``converged`` is false where the optimiser reached its iteration limit.
    """

    coefficients: np.ndarray
    sigma2: np.ndarray
    log_likelihood: np.ndarray
    errors: np.ndarray
    converged: np.ndarray | bool = True


def _shift(x: np.ndarray, lag: int) -> np.ndarray:
    shifted = np.zeros_like(x)
    shifted[:, lag:] = x[:, :-lag]
    return shifted


def _apply_lag_polynomial(
    x: np.ndarray, factor: np.ndarray | float, lag: int
) -> np.ndarray:
    """Apply the lag polynomial ``1 + factor B^lag``."""
    product = x.copy()
    product[:, lag:] += factor * x[:, :-lag]
    return product


def _invert_lag_polynomial(x: np.ndarray, factor: np.ndarray, lag: int) -> np.ndarray:
    """Apply the inverse of ``1 + factor B^lag``, vectorised using 1/(1-z) = (1+z)(1+z^2)(1+z^4)..."""
    quotient, factor = x.copy(), -factor
    while lag < x.shape[1] and factor.any():
        quotient[:, lag:] += factor * quotient[:, :-lag]
        factor = np.where(np.abs(factor) < 1e-10, 0.0, factor * factor)
        lag = 2 * lag
    return quotient


def _extend_series(
    history: np.ndarray, future: np.ndarray, factor: np.ndarray | float, lag: int
) -> np.ndarray:
    """Return the continuation of ``history`` that yields ``future`` when filtered by ``1 - factor B^lag``."""
    values = np.hstack([history[:, -lag:], future])
    for step in range(future.shape[1]):
        values[:, [lag + step]] += factor * values[:, [step]]
    return values[:, lag:]


def _columns(coefficients: np.ndarray) -> np.ndarray:
    return coefficients.T[:, :, None]


def _sum_of_squares(x: np.ndarray) -> np.ndarray:
    return np.einsum("st,st->s", x, x)


def _log_likelihood(variance: np.ndarray, n_obs: np.ndarray) -> np.ndarray:
    return -n_obs / 2 * (np.log(2 * np.pi * variance) + 1)


def _to_invertible_ma(coefficients: np.ndarray) -> np.ndarray:
    """Replace MA coefficients outside [-1, 1] with their reciprocals, which give the same likelihood."""
    non_invertible = (np.abs(coefficients) > 1) & [
        name.endswith("ma") for name in COEFFICIENTS
    ]
    return np.divide(1, coefficients, out=coefficients.copy(), where=non_invertible)


class SeriesBatch:
    """A batch of gap-free daily series, each fitted and forecast independently of the others."""

    def __init__(self, series: Sequence[np.ndarray], orders: Orders):
        self.orders = orders
        self._all = np.arange(len(series))
        lengths = np.array([len(values) for values in series])
        width = max(lengths.max(), 3 * orders.memory)
        padded = np.zeros((len(series), width))
        padded[np.arange(width) >= width - lengths[:, None]] = np.concatenate(series)
        # The input to each differencing step, followed by the fully differenced series.
        self._levels = [padded]
        for lag in orders.difference_lags:
            self._levels.append(_apply_lag_polynomial(self._levels[-1], -1.0, lag))
        self._n = np.maximum(lengths - sum(orders.difference_lags), 0)
        self._w = self._levels.pop() * (np.arange(width) >= width - self._n[:, None])

    def _without_moving_average(
        self, x: np.ndarray, coefficients: np.ndarray
    ) -> np.ndarray:
        _, ma, _, sma = _columns(coefficients)
        return _invert_lag_polynomial(
            _invert_lag_polynomial(x, ma, 1), sma, self.orders.period
        )

    def _autoregressed(self, x: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
        ar, _, sar, _ = _columns(coefficients)
        return _apply_lag_polynomial(
            _apply_lag_polynomial(x, -ar, 1), -sar, self.orders.period
        )

    def _errors(self, rows: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
        return self._autoregressed(
            self._without_moving_average(self._w[rows], coefficients), coefficients
        )

    def _gauss_newton_slopes(
        self, rows: np.ndarray, coefficients: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        ar, ma, sar, sma = _columns(coefficients)
        period = self.orders.period
        ma_filtered = self._without_moving_average(self._w[rows], coefficients)
        errors = self._autoregressed(ma_filtered, coefficients)
        negated_partials = [
            _shift(_apply_lag_polynomial(ma_filtered, -sar, period), 1),
            _shift(_invert_lag_polynomial(errors, ma, 1), 1),
            _shift(_apply_lag_polynomial(ma_filtered, -ar, 1), period),
            _shift(_invert_lag_polynomial(errors, sma, period), period),
        ]
        jacobian = -np.stack(negated_partials, axis=1)
        return np.einsum("sct,st->sc", jacobian, errors), jacobian @ jacobian.transpose(
            0, 2, 1
        )

    def with_coefficients(self, coefficients: np.ndarray) -> Fit:
        """Evaluate the model at fixed coefficients, assuming presample errors are 0."""
        errors = self._errors(self._all, coefficients)
        sigma2 = _sum_of_squares(errors) / self._n
        return Fit(coefficients, sigma2, _log_likelihood(sigma2, self._n), errors)

    def fit_least_squares(self) -> Fit:
        """Minimise the conditional sum of squared errors, starting from zero coefficients."""
        bounds = np.where(
            self.orders.terms, [np.inf, INVERTIBLE_LIMIT, np.inf, INVERTIBLE_LIMIT], 0.0
        )
        start = np.zeros((len(self._all), len(COEFFICIENTS)))
        estimates, converged = minimise(
            lambda *args: _sum_of_squares(self._errors(*args)),
            self._gauss_newton_slopes,
            start,
            bounds,
        )
        return self.with_coefficients(estimates)._replace(converged=converged)

    def _exact_fit(
        self, rows: np.ndarray, coefficients: np.ndarray
    ) -> tuple[Fit, np.ndarray]:
        """Return the exact-likelihood fit and a positive loss that decreases as the likelihood increases.

        Initialisation is diffuse: the first observations only determine the initial state, so stationarity
        is not required. After AR filtering, the remaining observations are a pure MA process. Its errors
        are linear in the presample errors, which are integrated out (Hillmer and Tiao, 1979).
        """
        coefficients = _to_invertible_ma(coefficients)
        _, ma, _, sma = _columns(coefficients)
        max_lag = self.orders.memory
        width = self._w.shape[1]
        n_obs = np.maximum(self._n[rows] - max_lag - 1, 0)
        time_index = np.arange(width) - (width - n_obs[:, None])
        ma_process = self._autoregressed(self._w[rows], coefficients) * (
            time_index >= 0
        )
        errors = self._without_moving_average(ma_process, coefficients)

        impulse_response = self._without_moving_average(
            (time_index == 0).astype(float), coefficients
        )
        lagged = sliding_window_view(
            np.pad(impulse_response, ((0, 0), (max_lag - 1, 0))), width, axis=1
        )[:, ::-1]
        weights = np.zeros((len(rows), 2 * max_lag - 1))
        weights[:, [0, max_lag - 2, max_lag - 1]] = np.hstack([ma, sma, ma * sma])
        loadings = sliding_window_view(weights, max_lag, axis=1).copy() @ lagged.copy()
        precision = np.eye(max_lag) + loadings @ loadings.transpose(0, 2, 1)
        presample_errors = np.linalg.solve(precision, loadings @ errors[:, :, None])[
            :, :, 0
        ]
        errors -= np.einsum("sk,skt->st", presample_errors, loadings)

        sigma2 = (_sum_of_squares(errors) + _sum_of_squares(presample_errors)) / n_obs
        loss = sigma2 * np.exp(np.linalg.slogdet(precision).logabsdet / n_obs)
        return Fit(coefficients, sigma2, _log_likelihood(loss, n_obs), errors), loss

    def fit_likelihood(self) -> Fit:
        """Maximise the exact Gaussian likelihood without bounds, starting from the least-squares fit."""

        def loss(rows: np.ndarray, coefficients: np.ndarray) -> np.ndarray:
            return self._exact_fit(rows, coefficients)[1]

        # An MA coefficient of -1 or 1 is always a stationary point, so start inside the invertible region.
        start = self.fit_least_squares().coefficients * [1, 0.97, 1, 0.97]
        estimates, converged = minimise(
            loss,
            make_numeric_derivatives(loss),
            start,
            np.where(self.orders.terms, np.inf, 0.0),
        )
        return self._exact_fit(self._all, estimates)[0]._replace(converged=converged)

    def forecast(self, fit: Fit, horizon: int) -> np.ndarray:
        """Forecast the next ``horizon`` values of each series, assuming future errors are 0."""
        ar, ma, sar, sma = _columns(fit.coefficients)
        period = self.orders.period
        errors = np.pad(fit.errors[:, -self.orders.memory :], ((0, 0), (0, horizon)))
        forecasts = _apply_lag_polynomial(
            _apply_lag_polynomial(errors, ma, 1), sma, period
        )[:, self.orders.memory :]
        forecasts = _extend_series(
            _apply_lag_polynomial(self._w, -ar, 1), forecasts, sar, period
        )
        forecasts = _extend_series(self._w, forecasts, ar, 1)
        for level, lag in zip(
            self._levels[::-1], self.orders.difference_lags[::-1], strict=True
        ):
            forecasts = _extend_series(level, forecasts, 1.0, lag)
        return forecasts
