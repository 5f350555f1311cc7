"""Tests for the ML models on held-out records and on data with known ground truth."""

import math
from collections import Counter, defaultdict
from datetime import date
from statistics import median

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from registry_mart import portable_sql
from registry_mart.functions.calendar import utc_month_start
from registry_mart.ml import electric_range, queries, vehicle_type
from registry_mart.ml.counties import build_county_vectors
from registry_mart.ml.curves import fit_logistic
from registry_mart.ml.forecast import forecast_purchases
from registry_mart.ml.linkage import link_to_catalog
from registry_mart.ml.peers import (
    assign_county_blocks,
    find_candidate_blocks,
    similar_counties,
)
from registry_mart.ml.saturation import fit_saturation
from registry_mart.ml.segments import cluster_market_segments
from registry_mart.schemas import BATTERY, MODEL_KEY, PLUG_IN
from registry_mart.session import create_local_dataframe
from registry_mart.sources.datasets import write_table
from registry_mart.sources.tables import read_registrations, read_table
from tests.support.brute_force import read_valid_registrations
from tests.support.results import assert_tables_equal, row_multiset, rows, run_sql
from tests.support.runs import get_physical_plan
from tests.support.tables import (
    utc_timestamp,
    make_dataframe,
    make_registration,
    read_table_rows,
    write_raw_tables,
)


def test_classifier_error_is_under_half_of_majority_class_baseline(spark, training_dir):
    labels = {
        row["record_id"]: row["electric_vehicle_type"]
        for row in read_table_rows(training_dir, "registrations")
    }
    predictions = queries.vehicle_type_classifier(spark, training_dir).collect()
    [(majority_class, _)] = Counter(
        labels[row.record_id] for row in predictions if row.data_split == "train"
    ).most_common(1)
    held_out = [
        (labels[row.record_id], row.predicted_type)
        for row in predictions
        if row.data_split == "test"
    ]
    assert (
        sum(actual != predicted for actual, predicted in held_out)
        < sum(actual != majority_class for actual, _ in held_out) / 2
    )


def test_range_imputation_mae_is_under_half_of_median_baseline(spark, training_dir):
    predictions = queries.electric_range_imputation(spark, training_dir).collect()
    train_median = median(
        row.known_miles for row in predictions if row.data_split == "train"
    )
    actual, predicted = np.array(
        [row[2:] for row in predictions if row.data_split == "test"]
    ).T
    assert np.abs(actual - predicted).mean() < np.abs(actual - train_median).mean() / 2


@pytest.mark.parametrize(
    "learner, label, other_label, estimate, highest",
    [
        (vehicle_type, "electric_vehicle_type", PLUG_IN, "battery_probability", 1),
        (electric_range, "electric_range", "77", "predicted_miles", 1e9),
    ],
    ids=["type", "range"],
)
def test_all_edge_case_records_are_scored_without_label_leakage(
    spark, odd_dir, learner, label, other_label, estimate, highest
):
    def fit_predict(registrations):
        examples = learner.examples(registrations)
        return rows(
            learner.predict(examples, learner.fit(examples)), "record_id", estimate
        )

    raw_df = read_registrations(spark, odd_dir)
    predictions = fit_predict(raw_df)
    assert [row[:1] for row in predictions] == rows(raw_df.distinct(), "record_id")
    assert all(0 <= value <= highest for _, value in predictions)
    modified_label = F.when(F.col("vehicle_id") % 5 == 0, other_label).otherwise(
        F.col(label)
    )
    assert fit_predict(raw_df.withColumn(label, modified_label)) == predictions


def test_saved_model_scores_new_records_and_ignores_duplicates(spark, tmp_path):
    battery_records = [
        make_registration(vehicle_id=1, electric_range="250") for _ in range(30)
    ]
    mislabelled = make_registration(
        vehicle_id=1, electric_range="250", electric_vehicle_type=PLUG_IN
    )
    model = vehicle_type.fit(
        vehicle_type.examples(
            make_dataframe(spark, battery_records + [mislabelled] * 500)
        )
    )
    unseen_df = make_dataframe(
        spark,
        [
            make_registration(
                make="UNSEEN", electric_range="240", electric_vehicle_type=None
            )
        ],
    )
    predictions_df = vehicle_type.predict(
        vehicle_type.examples(unseen_df), write_table(model, str(tmp_path))
    )
    assert rows(predictions_df, "data_split", "predicted_type") == [
        ("unlabelled", BATTERY)
    ]
    assert "NestedLoop" not in get_physical_plan(predictions_df)


@pytest.mark.parametrize(
    "copies, day", [(0, "2019-10-15"), (10_000, "2019-10-15"), (10_000, "2020-06-15")]
)
def test_forecast_beats_training_mean_despite_duplicate_spike(
    spark, training_dir, copies, day
):
    duplicates_df = make_dataframe(
        spark, [make_registration(registered_at=utc_timestamp(day))] * copies
    )
    registrations = read_registrations(spark, training_dir).unionByName(duplicates_df)
    result = forecast_purchases(
        registrations, date(2018, 1, 1), training_months=30
    ).toPandas()
    assert (result.forecast - result.actual).abs().sum() < 0.8 * (
        result.baseline - result.actual
    ).abs().sum()


def test_forecast_is_stable_when_one_purchase_is_added(spark, training_dir):
    def forecast_half_year_total(purchase_count: int) -> float:
        spike_df = make_dataframe(
            spark,
            [
                make_registration(
                    state="new", registered_at=utc_timestamp("2020-05-15")
                )
                for _ in range(purchase_count)
            ],
        )
        forecast_df = forecast_purchases(
            read_registrations(spark, training_dir).unionByName(spike_df),
            date(2018, 1, 1),
            30,
        )
        return forecast_df.where("state = 'new'").agg(F.sum("forecast")).first()[0]

    base_total = forecast_half_year_total(50)
    assert 10 < base_total < forecast_half_year_total(51) < 1.05 * base_total


def test_forecast_learns_strong_seasonality_shared_by_all_states(spark, training_dir):
    multiplier = F.when(F.month(utc_month_start("registered_at")) == 12, 6).otherwise(1)
    seasonal_df = read_registrations(spark, training_dir).withColumn(
        "copy", F.explode(F.sequence(F.lit(1), multiplier))
    )
    result = forecast_purchases(
        seasonal_df, date(2018, 1, 1), training_months=30
    ).toPandas()
    assert (result.forecast - result.actual).abs().sum() < 0.5 * (
        result.baseline - result.actual
    ).abs().sum()


def test_forecast_covers_every_state_without_future_data_leakage(spark, odd_dir):
    dated_rows = (
        row for row in read_valid_registrations(odd_dir) if row["registered_at"]
    )
    monthly_counts = Counter(
        (row["state"], row["registered_at"].date().replace(day=1)) for row in dated_rows
    )
    training_counts = Counter(
        state
        for state, month in monthly_counts.elements()
        if date(2018, 1, 1) <= month < date(2020, 7, 1)
    )
    expected_keys = [
        (state, date(2020, month, 1))
        for state in sorted(training_counts)
        for month in range(7, 13)
    ]

    forecasts = rows(queries.adoption_forecast(spark, odd_dir))
    assert [row[:4] for row in forecasts] == [
        (*key, monthly_counts[key], training_counts[key[0]] / 30)
        for key in expected_keys
    ]
    assert all(0 <= row[4] < math.inf for row in forecasts)
    history_df = read_registrations(spark, odd_dir).where(
        F.col("registered_at") < utc_timestamp("2020-07-01")
    )
    history_only_forecasts = rows(
        forecast_purchases(history_df, date(2018, 1, 1), training_months=30)
    )
    assert [row[4] for row in history_only_forecasts] == pytest.approx(
        [row[4] for row in forecasts]
    )


def test_saturation_fit_recovers_known_curve(spark):
    def make_purchases(state, fleet_sizes):
        times = (
            utc_timestamp(f"{2017 + month // 12}-{month % 12 + 1:02}-15")
            for month in range(len(fleet_sizes) - 1)
        )
        monthly_counts = np.diff(np.rint(fleet_sizes)).astype(int)
        return [
            make_registration(state=state, registered_at=time)
            for time, n in zip(times, monthly_counts)
            for _ in range(n)
        ]

    months = np.arange(49)
    logistic_curve = 3000 / (1 + np.exp(-0.2 * (months - 26.5)))
    exponential_curve = 100 * np.exp(0.06 * months)
    new_state_record = make_registration(
        state="CC", registered_at=utc_timestamp("2020-11-15")
    )
    registrations = make_dataframe(
        spark,
        [
            *make_purchases("AA", logistic_curve),
            *make_purchases("BB", exponential_curve),
            new_state_record,
        ],
    )
    states = create_local_dataframe(
        spark, [("AA", 60_000, 100.0)], "state string, population bigint, ratio double"
    )

    logistic_fit, exponential_fit, short_fit = sorted(
        fit_saturation(registrations, states).collect()
    )
    assert (
        logistic_fit.saturation_per_head,
        logistic_fit.growth_rate,
    ) == pytest.approx((0.05, 0.2), rel=0.02)
    assert (logistic_fit.peak_month, logistic_fit.status) == (
        date(2019, 3, 1),
        "determined",
    )
    assert (
        logistic_fit.vehicles
        < logistic_fit.least_vehicles
        <= logistic_fit.saturation_vehicles
    )
    for fit in (exponential_fit, short_fit):
        assert (fit.status, fit.saturation_vehicles, fit.peak_month) == (
            "undetermined",
            None,
            None,
        )
    assert (
        exponential_fit.growth_rate == pytest.approx(0.06, rel=0.02)
        and exponential_fit.least_vehicles > 2 * exponential_fit.vehicles
    )
    assert (short_fit.months, short_fit.growth_rate < 0, short_fit.least_vehicles) == (
        2,
        True,
        1,
    )


def test_logistic_fit_handles_short_series():
    steep_series = np.diff(np.rint(90_000 / (1 + np.exp(-0.8 * (np.arange(9) - 4.5)))))
    assert fit_logistic(steep_series).midpoint == pytest.approx(4.5, abs=0.1)
    assert fit_logistic(np.array([7]))[:3] == ("one_month", 7, None)


def test_long_history_determines_saturation_level_for_many_states(spark, training_dir):
    determined_fits = (
        queries.long_run_saturation_fit(spark, training_dir)
        .where("status = 'determined'")
        .collect()
    )
    assert len(determined_fits) >= 20
    assert all(
        row.vehicles <= row.least_vehicles <= row.saturation_vehicles
        for row in determined_fits
    )


@pytest.mark.parametrize(
    "tables, hashed_length", [("training_dir", 4096), ("odd_dir", 2)]
)
def test_each_county_is_assigned_to_nearest_centroid(
    spark, request, monkeypatch, tables, hashed_length
):
    monkeypatch.setattr("registry_mart.ml.segments.HASHED_LENGTH", hashed_length)
    data_dir = request.getfixturevalue(tables)
    make_counts = defaultdict(Counter)
    for row in read_valid_registrations(data_dir):
        make_counts[row["state"], row["county"]][row["make"].lower()] += 1
    counties = sorted(
        key for key, counts in make_counts.items() if key[1] and counts.total() >= 20
    )
    counts = (
        pd.DataFrame([make_counts[county] for county in counties]).fillna(0).to_numpy()
    )
    shares = counts / counts.sum(axis=1, keepdims=True)

    assignments = sorted(queries.county_market_segments(spark, data_dir).collect())
    assert [row[:3] for row in assignments] == [
        (*county, make_counts[county].total()) for county in counties
    ]
    cluster_ids = np.array([row.segment - 1 for row in assignments])
    assert set(cluster_ids) == set(range(5))
    distances = np.linalg.norm(
        shares[:, None]
        - [shares[cluster_ids == cluster_id].mean(axis=0) for cluster_id in range(5)],
        axis=2,
    )
    assert [row.distance for row in assignments] == pytest.approx(
        np.choose(cluster_ids, distances.T), abs=1e-7
    )
    assert all(
        row.distance <= min_distance + 0.001
        for row, min_distance in zip(assignments, distances.min(axis=1))
    )


def test_segment_count_does_not_exceed_distinct_county_vectors(spark):
    makes = {"Elm": "ACME", "Fir": "Acme", "Yew": "ZED"}
    registrations = make_dataframe(
        spark,
        [make_registration(county=county, make=make) for county, make in makes.items()]
        * 20,
    )
    elm, fir, yew = rows(
        cluster_market_segments(registrations), "county", "segment", "distance"
    )
    assert elm[1:] == fir[1:] and {elm[1:], yew[1:]} == {(1, 0.0), (2, 0.0)}


def test_similar_counties_are_independent_of_blocking(spark, training_dir):
    peers = similar_counties(
        read_registrations(spark, training_dir), counties_per_block=30
    )
    assert_tables_equal(
        peers.toArrow(),
        run_sql(portable_sql.load_statement("similar_counties"), training_dir),
    )


def test_similarity_search_prunes_most_blocks_and_stays_exact_on_clustered_data(
    spark, tmp_path
):
    def make_purchases(county_id: int) -> list[dict]:
        cluster_id = county_id % 20
        model_counts = {
            f"favourite {cluster_id}": 14 + county_id % 3,
            f"second {cluster_id}": 5,
            "everywhere": 1 + county_id % 7 // 4,
        }
        return [
            make_registration(county=f"county {county_id}", model=name)
            for name in Counter(model_counts).elements()
        ]

    data_dir = write_raw_tables(
        tmp_path,
        registrations=[
            row for county_id in range(600) for row in make_purchases(county_id)
        ],
    )
    registrations = read_registrations(spark, data_dir)
    peers = similar_counties(registrations, counties_per_block=25)
    assert_tables_equal(
        peers.toArrow(),
        run_sql(portable_sql.load_statement("similar_counties"), data_dir),
    )
    candidates_df = find_candidate_blocks(
        assign_county_blocks(
            build_county_vectors(registrations, MODEL_KEY, 20), counties_per_block=25
        ),
        peers=5,
    )
    assert candidates_df.count() < 0.2 * 600 * 24
    assert len(row_multiset(candidates_df, "block", "host")) < 0.5 * 24 * 24


def test_corrupted_names_are_linked_to_correct_catalog_model(spark, training_dir):
    specs = read_table(spark, training_dir, "vehicle_specs")
    catalog_names = set(
        rows(
            specs.dropna(subset=["model_year"]).select(
                F.lower("manufacturer"), F.lower("model")
            )
        )
    )
    records = {row["record_id"]: row for row in read_valid_registrations(training_dir)}
    names = {
        record_id: (row["make"].lower(), row["model"].lower())
        for record_id, row in records.items()
    }
    expected_links = {
        record_id: name
        for record_id, name in list(names.items())[::40]
        if name in catalog_names
    }

    # The corrupted names and the unknown model are synthetic test data.
    for index, (record_id, (make, model)) in enumerate(expected_links.items()):
        typos = [{"make": make[:2] + make[3:]}, {"model": f"{model[0]}x{model[1:]}"}]
        records[record_id] |= [*typos, {"model": f"{model} with tow bar"}][index % 3]
    unmatched_record = make_registration(make="QUUX", model="FROBNICATOR")

    links = link_to_catalog(
        make_dataframe(spark, [*records.values(), unmatched_record]), specs
    ).collect()
    actual_links = {
        row.record_id: (row.linked_manufacturer, row.linked_model) for row in links
    }
    assert len(actual_links) == len(links)
    assert sum(
        actual_links.get(record_id) == name
        for record_id, name in expected_links.items()
    ) >= 0.95 * len(expected_links)
    assert actual_links[unmatched_record["record_id"]] == (None, None)


@pytest.mark.parametrize(
    "query", [queries.catalog_record_linkage, queries.adoption_saturation_fit]
)
def test_edge_case_rows_produce_finite_values(spark, odd_dir, query):
    fields = [
        item for row in query(spark, odd_dir).collect() for item in row.asDict().items()
    ]
    numbers = [
        abs(value) if name == "growth_rate" else value
        for name, value in fields
        if isinstance(value, float)
    ]
    assert numbers and all(0 <= number < math.inf for number in numbers)


@pytest.mark.parametrize(
    "query",
    [
        queries.vehicle_type_classifier,
        queries.electric_range_imputation,
        queries.adoption_forecast,
        queries.adoption_saturation_fit,
        queries.long_run_saturation_fit,
        queries.county_market_segments,
        queries.catalog_record_linkage,
    ],
)
def test_empty_input_returns_no_rows(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
