"""Tests that estimates stay within their error bounds of the exact results."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from registry_mart.analytics import estimates, queries
from tests.support.brute_force import read_valid_registrations
from tests.support.tables import make_dataframe, make_registration, read_table_rows


def test_approx_vehicle_counts_are_within_tolerance_for_every_period(spark, data_dir):
    vehicle_ids = defaultdict(list)
    for row in read_valid_registrations(data_dir):
        if registered_at := row["registered_at"]:
            for period in (f"{registered_at:%Y-%m}", f"{registered_at:%Y}", "all"):
                vehicle_ids[row["state"], period].append(row["vehicle_id"])

    actual = queries.approx_vehicle_counts(spark, data_dir).collect()
    assert sorted(row[:3] for row in actual) == sorted(
        (*key, len(ids)) for key, ids in vehicle_ids.items()
    )
    for row in actual:
        assert row.vehicles_estimate == pytest.approx(
            len(set(vehicle_ids[row[:2]])), rel=0.03, abs=1
        )


def test_sketches_have_bounded_size_and_deduplicate_vehicles_across_months(spark):
    registrations = make_dataframe(spark, [make_registration()]).withColumn(
        "n", F.explode(F.sequence(F.lit(1), F.lit(600_000)))
    )
    registered_at = F.expr("timestamp(make_date(2020, 1 + n div 200001, 9))")
    registrations = registrations.withColumns(
        {"vehicle_id": F.col("n") % 250_000, "registered_at": registered_at}
    )
    sketches = estimates.build_monthly_vehicle_sketches(registrations)
    assert all(len(row.vehicles) < 17_000 for row in sketches.collect())
    overall = (
        estimates.estimate_vehicles_per_period(sketches)
        .filter("period = 'all'")
        .first()
    )
    assert overall.vehicles_estimate == pytest.approx(250_000, rel=0.03)


@pytest.mark.parametrize("tables", ["training_dir", "odd_dir", "empty_dir"])
def test_lag_quantiles_are_within_rank_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    lags = defaultdict(list)
    for row in read_table_rows(data_dir, "registrations"):
        if row["registered_at"]:
            lags[row["state"] or None].append(
                (row["received_at"] - row["registered_at"]).total_seconds() / 3600
            )

    actual = queries.approx_reporting_lag(spark, data_dir).collect()
    assert {row.state: row.registrations for row in actual} == {
        state: len(hours) for state, hours in lags.items()
    }
    for row in actual:
        hours = sorted(lags[row.state])
        for name, p in estimates.LAG_QUANTILES.items():
            allowed = hours[
                max(math.floor((p - 0.002) * len(hours)) - 1, 0) : math.ceil(
                    (p + 0.002) * len(hours)
                )
            ]
            assert allowed[0] - 1e-9 <= row[name] <= allowed[-1] + 1e-9


def test_nowcast_is_more_accurate_than_reported_count(spark, training_dir):
    latest_month_df = queries.late_arrival_nowcast(spark, training_dir).filter(
        "month_start = '2020-12-01'"
    )
    reported, estimated, actual = latest_month_df.agg(
        F.sum("reported"), F.sum("estimated"), F.sum("actual")
    ).first()
    assert abs(estimated - actual) < (actual - reported) / 2
