"""Forecast monthly purchases per state.

Most states have too few purchases to estimate their own seasonality, so each is modelled as a share of one
national pattern, whose trend and seasonality are learned by Poisson regression. The shares and pattern are
fitted to all rows under a robust loss. A spike in one state, such as a feed delivered many times, therefore
has little effect on either, while a surge common to all states becomes part of the pattern.
"""

from collections.abc import Iterator
from datetime import date

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_mart.analytics.trends import count_monthly_purchases
from registry_mart.ml.curves import fit_robust_shares
from registry_mart.workspace import checkpoint

# Half-life of the recency weights, which let a state's share track drift.
SHARE_HALF_LIFE_MONTHS = 12

# Standard deviations of the normal priors on log effects. They matter only when purchases are sparse.
GROWTH_PRIOR = 0.5
SEASON_PRIOR = 0.3

# The shares and pattern are fitted alternately until the pattern converges or the iteration limit is reached.
PATTERN_TOLERANCE = 0.01
MAX_ITERATIONS = 12

FIT_SCHEMA = "baseline double, share double, weights array<double>"


def forecast_purchases(
    registrations: DataFrame, first_month: date, training_months: int, horizon: int = 6
) -> DataFrame:
    """Train on ``training_months`` months and forecast the following ``horizon`` months.

    Each forecast row also includes the ``actual`` purchases and the training mean as a ``baseline``.
    """
    month_index = F.months_between("month_start", F.lit(first_month)).cast("int")
    monthly = checkpoint(
        count_monthly_purchases(registrations).withColumn("month_no", month_index)
    )
    training = monthly.where(F.col("month_no").between(0, training_months - 1))
    counts_by_month = F.map_from_entries(
        F.collect_list(F.struct("month_no", "registrations"))
    )
    counts = F.transform(
        F.lit(list(range(training_months))),
        lambda month: F.zeroifnull(counts_by_month[month]),
    )
    series = checkpoint(training.groupBy("state").agg(counts.alias("counts")))

    pattern = _fit_national_pattern(series, training_months)
    state_shares = _fit_state_shares(series, pattern)
    return (
        state_shares.select(
            "*",
            F.posexplode(
                F.lit(forecast_seasonal_trend(pattern, horizon).tolist())
            ).alias("ahead", "national"),
        )
        .withColumn(
            "month_start",
            F.add_months(F.lit(first_month), F.col("ahead") + training_months),
        )
        .join(monthly, ["state", "month_start"], "left")
        .select(
            "state",
            "month_start",
            F.zeroifnull("registrations").alias("actual"),
            "baseline",
            (F.col("share") * F.col("national")).alias("forecast"),
        )
    )


def _fit_state_shares(series: DataFrame, pattern: np.ndarray) -> DataFrame:
    """Add each state's ``baseline``, its ``share`` of the pattern, and the monthly ``weights`` from that fit."""
    recency_weights = 0.5 ** (np.arange(len(pattern))[::-1] / SHARE_HALF_LIFE_MONTHS)

    def fit_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            counts = np.stack(batch["counts"])
            shares, weights = fit_robust_shares(counts, pattern, recency_weights)
            yield batch.assign(
                baseline=counts.mean(axis=1), share=shares, weights=list(weights)
            )

    return series.mapInPandas(
        fit_batches, f"{series.schema.toNullable().toDDL()}, {FIT_SCHEMA}"
    )


def _fit_national_pattern(series: DataFrame, n_months: int) -> np.ndarray:
    """Estimate national purchases per month, adjusted for outliers and for states whose series start late."""
    pattern = np.ones(n_months)
    for _ in range(MAX_ITERATIONS):
        state_months = _fit_state_shares(series, pattern).select(
            "share", F.posexplode(F.arrays_zip("counts", "weights"))
        )
        weighted_sums = (
            F.sum(F.col("col.weights") * F.col(name))
            for name in ("col.counts", "share")
        )
        previous_pattern = pattern
        pattern = np.zeros(n_months)
        for month, purchases, weighted_share, total_share in (
            state_months.groupBy("pos").agg(*weighted_sums, F.sum("share")).collect()
        ):
            pattern[month] = purchases and purchases / weighted_share * total_share
        if np.allclose(pattern, previous_pattern, rtol=PATTERN_TOLERANCE):
            break
    return pattern


def forecast_seasonal_trend(counts: np.ndarray, horizon: int) -> np.ndarray:
    """Fit ``log mean = level + growth * years + season`` to monthly counts and extrapolate ``horizon`` months."""
    if not counts.any():
        return np.zeros(horizon)
    # Leading zeros mean that nothing was recorded yet, so they would bias the growth estimate.
    counts = np.trim_zeros(counts, "f")
    months = np.arange(len(counts) + horizon)
    design = np.column_stack(
        [np.ones(len(months)), (months - len(counts)) / 12, np.eye(12)[months % 12]]
    )
    x_train = design[: len(counts)]
    x_future = design[len(counts) :]
    penalty = np.diag([0.0, GROWTH_PRIOR**-2, *[SEASON_PRIOR**-2] * 12])

    # Iteratively reweighted least squares.
    mean = (counts + counts.mean()) / 2
    for _ in range(50):
        weighted_xt = x_train.T * mean
        coefs = np.linalg.solve(
            weighted_xt @ x_train + penalty,
            weighted_xt @ np.log(mean) + x_train.T @ (counts - mean),
        )
        mean = np.maximum(np.exp(x_train @ coefs), 1e-9)
    return np.exp(x_future @ coefs)
