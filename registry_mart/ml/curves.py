"""Curve fitting for monthly time series. The module is pickled by value so that it can run on executors."""

import sys
from typing import NamedTuple

import numpy as np
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Overdispersion: the typical relative deviation of a monthly count from its mean, beyond Poisson noise.
BASE_DISPERSION = 0.1

# The pseudo-Huber loss transitions from quadratic to linear around this many standard deviations.
HUBER_SCALE = 3.0

# Weight decay per empty month before a series starts. Combined, these months outweigh one active month but not three.
PRE_START_WEIGHT = 0.7

# The 99th percentile of the chi-squared distribution with one degree of freedom.
CHI2_CRITICAL_VALUE = 6.63

# Candidate values for the logit of the fraction of its ceiling that a curve has reached at the end of the series.
LOGIT_GRID = np.sinh(np.linspace(-3.2, 4.5, 309))


def fit_robust_shares(
    counts: np.ndarray, pattern: np.ndarray, recency_weights: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit each row of ``counts`` as a share of ``pattern`` under a pseudo-Huber loss.

    Returns the shares and the weight of each count in the fit. Every count contributes, but influence is
    bounded: an extreme outlier has no more effect than a count a few standard deviations off.
    """
    months_before_start = (counts > 0).argmax(axis=1)[:, None] - np.arange(
        counts.shape[1]
    )
    weights = base_weights = PRE_START_WEIGHT ** np.maximum(months_before_start, 0)
    for _ in range(60):
        shares = (
            (weights * counts)
            @ recency_weights
            / np.maximum(weights @ (pattern * recency_weights), 1e-300)
        )
        expected = np.outer(shares, pattern)
        variance = 1 + expected + (BASE_DISPERSION * expected) ** 2
        weights = base_weights / np.sqrt(
            1 + (counts - expected) ** 2 / (HUBER_SCALE**2 * variance)
        )
    return shares, weights


class LogisticFit(NamedTuple):
    status: str
    least_ceiling: float
    growth_rate: float | None = None
    relative_error: float | None = None
    ceiling: float | None = None
    midpoint: float | None = None


def fit_logistic(counts: np.ndarray) -> LogisticFit:
    """Fit a logistic curve to the cumulative sum of per-period ``counts``.

    ``ceiling`` and ``midpoint`` are set only if the curve fits significantly better than exponential growth or
    decay, which it can approximate with any distant ceiling. Otherwise ``growth_rate`` is the exponential rate.
    ``least_ceiling`` is the lowest ceiling that the Poisson profile likelihood does not reject.
    """
    n_periods = len(counts)
    total = float(counts.sum())
    if n_periods < 2:
        return LogisticFit("one_month", total)
    time_offsets = np.arange(n_periods + 1) - n_periods

    def logistic_increments(
        log_rates: np.ndarray, end_logits: np.ndarray
    ) -> np.ndarray:
        logits = end_logits[..., None] + np.exp(log_rates)[..., None] * time_offsets
        # The difference of two logistic values, in a form that is numerically stable near the ceiling.
        neg_log_cdf = np.logaddexp(0, -logits[..., 1:])
        neg_log_sf = np.logaddexp(0, logits[..., :-1])
        return np.maximum(
            np.exp(-neg_log_cdf - neg_log_sf)
            * -np.expm1(-np.exp(log_rates))[..., None],
            1e-300,
        )

    def exp_increments(rates: np.ndarray) -> np.ndarray:
        exponents = rates[..., None] * time_offsets[1:]
        return np.maximum(
            np.exp(exponents - exponents.max(axis=-1, keepdims=True)), 1e-300
        )

    def log_likelihood(curves: np.ndarray) -> np.ndarray:
        return np.log(curves / curves.sum(axis=-1, keepdims=True)) @ counts

    log_rates = _grid_search_argmax(
        lambda x: log_likelihood(logistic_increments(x, LOGIT_GRID)),
        np.full(len(LOGIT_GRID), np.log(0.005)),
        0.0,
    )
    curves = logistic_increments(log_rates, LOGIT_GRID)
    profile = log_likelihood(curves)
    ceilings = total * (1 + 1 / (1 + np.exp(LOGIT_GRID)) / curves.sum(axis=-1))
    exp_rate = _grid_search_argmax(
        lambda x: log_likelihood(exp_increments(x)), np.array([-1.0]), 1.0
    )

    best_idx = profile.argmax()
    expected = total * curves[best_idx] / curves[best_idx].sum()
    # Seasonality makes the counts overdispersed, which weakens them as evidence.
    dispersion = (
        ((counts - expected) ** 2 / np.maximum(expected, 1)).sum() / (n_periods - 3)
        if n_periods > 3
        else np.inf
    )
    rejection_threshold = (
        profile[best_idx] - CHI2_CRITICAL_VALUE * max(dispersion, 1.0) / 2
    )
    # The true confidence bound lies between two grid points, so include the first rejected point.
    is_plausible = np.convolve(profile >= rejection_threshold, np.ones(3), "same") > 0
    min_ceiling = total if is_plausible[-1] else ceilings[is_plausible].min()

    if log_likelihood(exp_increments(exp_rate))[0] >= rejection_threshold:
        [curve] = exp_increments(exp_rate)
        return LogisticFit(
            "undetermined",
            min_ceiling,
            exp_rate[0],
            np.abs(counts / total - curve / curve.sum()).sum(),
        )
    rate = np.exp(log_rates[best_idx])
    error = np.abs(counts - expected).sum() / total
    return LogisticFit(
        "determined",
        min_ceiling,
        rate,
        error,
        ceilings[best_idx],
        n_periods - LOGIT_GRID[best_idx] / rate,
    )


def _grid_search_argmax(objective, low: np.ndarray, high: float) -> np.ndarray:
    """Find the element-wise argmax of ``objective`` by iteratively refining a grid."""
    for _ in range(7):
        grid = np.linspace(low, high, 7)
        best_idx = objective(grid).argmax(axis=0)
        low, middle, high = (
            np.choose(np.clip(best_idx + step, 0, 6), grid) for step in (-1, 0, 1)
        )
    return middle
