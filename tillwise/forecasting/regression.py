"""NumPy fitting routines with no Spark built-in equivalent. Each runs on a single series inside a task."""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle

DAYS_PER_YEAR = 365.25
YEARLY_HARMONICS = 10
# Trend changepoints, in years before the last day of the history.
TREND_CHANGEPOINTS = (0.5, 1.0, 1.5, 2.0)
# Beyond the history the trend is damped: growth decays exponentially with this mean lifetime in years.
TREND_LIFETIME = 3.0

# Prior scales of the coefficients on log demand. Coefficients shrink towards zero for short or
# noisy series, and very little for long series with a clear signal.
GROWTH_PRIOR_SCALE = 0.15
CHANGEPOINT_PRIOR_SCALE = 0.03
WEEKDAY_PRIOR_SCALE = 0.3
FIRST_HARMONIC_PRIOR_SCALE = 0.15

# Number of fits. The dispersion, which scales the ridge penalty, is re-estimated for each one.
DISPERSION_ITERATIONS = 4

# A fit that does not converge within these limits raises an error.
_MAX_NEWTON_STEPS = 500
_MAX_RAKING_PASSES = 100_000


def fit_seasonal_curve(
    days: np.ndarray, actual: np.ndarray, prediction_days: np.ndarray
) -> np.ndarray:
    """Predict demand on ``prediction_days`` as the product of trend, weekday and yearly seasonal factors.

    Fits a ridge-penalised quasi-Poisson regression. Days are integer day numbers. Outliers and negative
    values (net returns) are used as is. Returns zeros if total demand is not positive.
    """
    mean_demand = actual.mean()
    if mean_demand <= 0:
        return np.zeros(len(prediction_days))
    demand, (design, penalties) = actual / mean_demand, _build_design_matrix(
        days - days.max()
    )
    coefs = np.zeros(len(penalties))
    for _ in range(DISPERSION_ITERATIONS):
        fitted = np.exp(design @ coefs)
        dispersion = np.mean((demand - fitted) ** 2 / (fitted + 1e-12)) + 1e-6
        coefs = _maximize_quasi_likelihood(
            design, demand, penalties * dispersion, coefs
        )
    return mean_demand * np.exp(
        _build_design_matrix(prediction_days - days.max())[0] @ coefs
    )


def fit_by_raking(
    actual: np.ndarray, groupings: list[np.ndarray], tolerance: float = 1e-11
) -> np.ndarray:
    """Fit a product of one factor per grouping to the group totals of ``actual``, which must be positive.

    Uses iterative proportional fitting: rescales to each grouping's totals in turn until convergence.
    """
    group_indices = [np.unique(labels, return_inverse=True)[1] for labels in groupings]
    fitted = np.ones(len(actual))
    for _ in range(_MAX_RAKING_PASSES):
        max_error = 0.0
        for group_index in group_indices:
            correction = np.bincount(group_index, actual) / np.bincount(
                group_index, fitted
            )
            fitted *= correction[group_index]
            max_error = max(max_error, np.abs(correction - 1).max())
        if max_error < tolerance:
            return fitted
    raise ArithmeticError("The seasonal factors did not converge")


def _maximize_quasi_likelihood(
    design: np.ndarray, demand: np.ndarray, penalties: np.ndarray, coefs: np.ndarray
) -> np.ndarray:
    """Find the coefficients with maximum penalised quasi-likelihood by Newton's method, starting from ``coefs``."""

    def objective(candidate: np.ndarray) -> float:
        with np.errstate(over="ignore"):
            return (
                demand @ design @ candidate
                - np.exp(design @ candidate).sum()
                - penalties @ candidate**2 / 2
            )

    for _ in range(_MAX_NEWTON_STEPS):
        fitted = np.exp(design @ coefs)
        gradient = design.T @ (demand - fitted) - penalties * coefs
        step = np.linalg.solve(
            (design.T * fitted) @ design + np.diag(penalties), gradient
        )
        if gradient @ step < 1e-11 * np.abs(demand).sum():
            return coefs + step
        while objective(coefs + step) < objective(coefs):
            step /= 2
        coefs = coefs + step
    raise ArithmeticError("The demand model did not converge")


def _build_design_matrix(days_from_end: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the design matrix for the given days and the ridge penalty for each column."""
    years = days_from_end / DAYS_PER_YEAR
    trend = np.where(
        years > 0, -TREND_LIFETIME * np.expm1(-np.abs(years) / TREND_LIFETIME), years
    )
    terms = [(np.ones_like(years), np.inf), (trend, GROWTH_PRIOR_SCALE)]
    terms += [
        (np.minimum(years + changepoint, 0), CHANGEPOINT_PRIOR_SCALE)
        for changepoint in TREND_CHANGEPOINTS
    ]
    terms += [
        (days_from_end % 7 == weekday, WEEKDAY_PRIOR_SCALE) for weekday in range(7)
    ]
    terms += [
        (trig_fn(2 * np.pi * harmonic * years), FIRST_HARMONIC_PRIOR_SCALE / harmonic)
        for harmonic in range(1, YEARLY_HARMONICS + 1)
        for trig_fn in (np.sin, np.cos)
    ]
    columns, prior_scales = zip(*terms)
    return np.column_stack(columns), np.array(prior_scales) ** -2


# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
