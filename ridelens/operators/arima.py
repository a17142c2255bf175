"""Numerical routines for fitting a regression with seasonal ARIMA errors to one route's daily series.

Coefficients minimise the conditional sum of squares (Box and Jenkins, 1970). An exact fit starts from that estimate
and maximises the Gaussian likelihood, treating presample values as random effects (Ljung and Box, 1979).
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from typing import NamedTuple

import numpy as np

# The model's four lag polynomials, in the order they appear in the coefficient vector.
_FACTORS = ("ar", "seasonal_ar", "ma", "seasonal_ma")

# Keep autoregressive roots outside the unit circle so that the process is stationary, with finite variance.
_AR_RADIUS = 1.001

_MAX_ITERATIONS = 60
_TOLERANCE = 1e-5
_FINITE_DIFF_STEP = 1e-4


class Order(NamedTuple):
    """A seasonal ARIMA model specification. The constant is the mean of the differenced series.

    With ``events``, a single-day outlier whose residual far exceeds all others gets its own coefficient.
    """

    ar: int = 0
    diff: int = 0
    ma: int = 0
    seasonal_ar: int = 0
    seasonal_diff: int = 0
    seasonal_ma: int = 0
    period: int = 12
    constant: bool = False
    events: bool = False

    def lags(self) -> list[tuple[str, int]]:
        """Return the polynomial name and lag of each autoregressive and moving-average coefficient."""
        steps = zip(_FACTORS, (1, self.period) * 2)
        return [
            (name, step * power)
            for name, step in steps
            for power in range(1, getattr(self, name) + 1)
        ]

    def differencing(self) -> np.ndarray:
        """Return the coefficients of the differencing polynomial, starting at lag 0."""
        seasonal = np.r_[1, np.zeros(self.period - 1), -1]
        return reduce(
            np.convolve,
            [[1, -1]] * self.diff + [seasonal] * self.seasonal_diff,
            np.ones(1),
        )


class Model:
    """A regression with seasonal ARIMA errors. Coefficients are ordered as lags, regressors, constant.

    Set ``differenced`` if the series and regressors have already been differenced according to ``order``.
    """

    def __init__(
        self,
        order: Order,
        values: np.ndarray,
        regressors: np.ndarray,
        differenced: bool = False,
    ):
        self.differencing = order.differencing()
        rows = [
            row if differenced else np.convolve(row, self.differencing, "valid")
            for row in (values, *regressors.T)
        ]
        self.data = np.array(rows + [np.ones_like(rows[0])] * order.constant)
        self.length = (
            len(values) if differenced else len(values) - len(self.differencing) + 1
        )
        self.lags = np.array([lag for _, lag in order.lags()], int)
        self.factor = np.array([_FACTORS.index(name) for name, _ in order.lags()], int)
        self.steps = (1, order.period) * 2
        self.degree = max(
            order.ar + order.seasonal_ar * order.period,
            order.ma + order.seasonal_ma * order.period,
        )
        if self.length <= len(self.data) + len(self.lags) + self.degree:
            raise ValueError("the series is too short for this model")
        # Evaluate FFTs just inside the unit circle, so causal filtering is a product of spectra without wraparound.
        self.size = 1 << (self.length * 5 // 4).bit_length()
        self.damping = 1e-8 ** (np.arange(self.length) / self.size)
        self.spectra = np.fft.rfft(self.data * self.damping, self.size)
        self.shifts = np.fft.rfft(np.diag(self.damping[: self.degree + 1]), self.size)

    def fit(self, exact: bool) -> np.ndarray:
        """Estimate the coefficients, starting from a least-squares fit to the differenced data."""
        scale = np.linalg.norm(self.data[1:], axis=1)
        scale[scale == 0] = 1
        slopes = (
            np.linalg.lstsq(self.data[1:].T / scale, self.data[0], rcond=1e-10)[0]
            / scale
        )
        coefficients = np.r_[np.zeros(len(self.lags)), slopes]
        if len(self.lags):
            coefficients = self._minimise(self._conditional, coefficients, ma_radius=1)
        if len(self.lags) and exact:
            # Overdifferencing puts the optimal moving-average roots on the unit circle, so let them cross it slightly.
            coefficients = self._minimise(
                self.whitened, coefficients, ma_radius=1 - 2 / self.length
            )
        return coefficients

    def errors(
        self, coefficients: np.ndarray, horizon: int, one_step: bool, exact: bool
    ) -> np.ndarray:
        """Return forecast errors (actual minus predicted) for the last ``horizon`` days.

        Forecasts are one step ahead if ``one_step`` is set, otherwise multi-step from the day before that period.
        """
        polynomials = self._polynomials(coefficients)
        residuals = self._conditional(coefficients, False)[0]
        presample = (
            self._past_effects(polynomials) if exact else np.zeros((self.length, 0))
        )

        def compute_innovations(n_obs: int) -> np.ndarray:
            design = presample[:n_obs]
            effects = np.linalg.solve(
                np.eye(presample.shape[1]) + design.T @ design,
                design.T @ residuals[:n_obs],
            )
            return residuals[n_obs:] - presample[n_obs:] @ effects

        if one_step:
            return np.array(
                [
                    compute_innovations(n_obs)[0]
                    for n_obs in range(self.length - horizon, self.length)
                ]
            )
        weights = np.convolve(
            self._series(self._gain(polynomials @ self.shifts)), self.differencing
        )
        return np.linalg.solve(
            _lag_matrix(weights[:horizon], horizon),
            compute_innovations(self.length - horizon),
        )

    def whitened(self, coefficients: np.ndarray, with_derivatives: bool) -> np.ndarray:
        """Return whitened residuals, whose mean square gives the exact likelihood, then optional derivative rows."""
        rows = self._conditional(coefficients, with_derivatives)
        presample = self._past_effects(self._polynomials(coefficients))
        eigenvalues, eigenvectors = np.linalg.eigh(presample.T @ presample)
        std = np.sqrt(1 + eigenvalues)
        basis = presample @ eigenvectors
        rows = (rows - rows @ basis / (std * (1 + std)) @ basis.T) * np.exp(
            np.log(std).sum() / self.length
        )
        for i, delta in enumerate(
            _FINITE_DIFF_STEP
            * np.eye(len(self.lags) * with_derivatives, len(coefficients))
        ):
            rows[1 + i] = (
                self.whitened(coefficients + delta, False)[0] - rows[0]
            ) / _FINITE_DIFF_STEP
        return rows

    def _conditional(
        self, coefficients: np.ndarray, with_derivatives: bool
    ) -> np.ndarray:
        """Return the residuals conditional on zero presample values, then optional derivative rows."""
        factors = self._polynomials(coefficients) @ self.shifts
        gain = self._gain(factors)
        residual_spectra = gain * (
            self.spectra[:1] - coefficients[len(self.lags) :] @ self.spectra[1:]
        )
        if with_derivatives:
            lag_derivatives = (
                -residual_spectra * self.shifts[self.lags] / factors[self.factor]
            )
            residual_spectra = np.vstack(
                [residual_spectra, lag_derivatives, -gain * self.spectra[1:]]
            )
        return self._series(residual_spectra)

    def _minimise(
        self, objective: Callable, coefficients: np.ndarray, ma_radius: float
    ) -> np.ndarray:
        """Minimise the sum of squares of the objective's first row using Levenberg-Marquardt."""
        damping, scale = 1e-2, 1e-12
        for _ in range(_MAX_ITERATIONS):
            rows = objective(coefficients, True)
            gram = rows @ rows.T
            loss = gram[0, 0]
            improvement = 0.0
            scale = np.maximum(scale, gram.diagonal()[1:])
            while improvement <= 0 and damping < 1e6:
                trial = self._step(coefficients, gram, damping, scale, ma_radius)
                improvement = loss - np.square(objective(trial, False)).sum()
                damping = max(damping / 5, 1e-9) if improvement > 0 else damping * 4
            if improvement > 0:
                coefficients = trial
            if improvement <= _TOLERANCE * loss:
                break
        return coefficients

    def _step(
        self,
        coefficients: np.ndarray,
        gram: np.ndarray,
        damping: float,
        scale: np.ndarray,
        ma_radius: float,
    ) -> np.ndarray:
        """Take one damped Gauss-Newton step, increasing the damping of polynomials that violate their root bound."""
        radii = (_AR_RADIUS, _AR_RADIUS, ma_radius, ma_radius)
        dampings = np.full(len(coefficients), damping)
        while dampings.max() < 1e9:
            trial = coefficients - np.linalg.solve(
                gram[1:, 1:] + np.diag(dampings * scale), gram[0, 1:]
            )
            is_feasible = np.array(
                list(
                    map(
                        _has_all_roots_outside,
                        self._polynomials(trial),
                        self.steps,
                        radii,
                    )
                )
            )
            if is_feasible.all():
                return trial
            infeasible_indices = np.flatnonzero(~is_feasible[self.factor])
            dampings[infeasible_indices] = dampings[infeasible_indices] * 4 + 1e-3
        return coefficients

    def _past_effects(self, polynomials: np.ndarray) -> np.ndarray:
        """Return the response of the conditional residuals to independent unit presample shocks, one per column."""
        ar, ma = (
            np.convolve(*pair)[1 : self.degree + 1]
            for pair in (polynomials[:2], polynomials[2:])
        )
        transition = np.eye(self.degree, k=1)
        covariance = np.outer(ma - ar, ma - ar)
        transition[:, :1] = -ar[:, None]
        for _ in range(14):
            covariance = covariance + transition @ covariance @ transition.T
            transition = transition @ transition
        eigenvalues, eigenvectors = np.linalg.eigh(covariance)
        impulse_response = self._series(
            1 / np.prod(polynomials[2:] @ self.shifts, axis=0)
        )
        return _lag_matrix(impulse_response, self.degree) @ (
            eigenvectors * np.sqrt(eigenvalues.clip(0))
        )

    def _polynomials(self, coefficients: np.ndarray) -> np.ndarray:
        polynomials = np.zeros((4, self.degree + 1))
        polynomials[self.factor, self.lags] = coefficients[: len(self.lags)]
        polynomials[:2] *= -1
        polynomials[:, 0] = 1
        return polynomials

    def _series(self, spectra: np.ndarray) -> np.ndarray:
        return np.fft.irfft(spectra, self.size)[..., : self.length] / self.damping

    @staticmethod
    def _gain(factors: np.ndarray) -> np.ndarray:
        return factors[0] * factors[1] / (factors[2] * factors[3])


def _lag_matrix(series: np.ndarray, n_columns: int) -> np.ndarray:
    """Build a zero-padded matrix whose column ``k`` is the series lagged by ``k`` days."""
    return np.lib.stride_tricks.sliding_window_view(
        np.r_[np.zeros(n_columns), series], n_columns
    )[1:, ::-1].copy()


def _has_all_roots_outside(polynomial: np.ndarray, step: int, radius: float) -> bool:
    """Check that all roots lie outside ``radius`` (Schur-Cohen test). All powers must be multiples of ``step``."""
    terms = [
        term * radius ** (step * power)
        for power, term in enumerate(polynomial[::step].tolist())
    ]
    while len(terms) > 1:
        if abs(last := terms.pop()) >= 1:
            return False
        if last:
            terms = [
                (term - last * mirrored) / (1 - last**2)
                for term, mirrored in zip(terms, [last, *terms[:0:-1]])
            ]
    return True
