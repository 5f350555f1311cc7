"""Tests for which corrections are applied automatically and which are left for manual review."""

from dataclasses import replace

from registry_mart.repair.corrections import correct_registrations
from registry_mart.sources.tables import read_inputs
from tests.support.results import rows
from tests.support.runs import with_read_counter
from tests.support.tables import make_raw_inputs, make_registration

CORRECTABLE_COLUMNS = ("city", "state", "make", "model", "model_year")


def test_corrects_unambiguous_errors_and_preserves_row_count(spark):
    errors = [
        {"state": None},
        {"state": "N/A", "city": " OAKTON"},
        {"model": "BLT"},
        {"make": "", "model_year": None},
    ]
    registrations = [
        make_registration(postal_code="10001", **overrides)
        for overrides in [{}] * 20 + errors
    ]
    corrected_df = correct_registrations(
        make_raw_inputs(spark, [*registrations, registrations[-1]])
    )

    assert (
        rows(corrected_df, *CORRECTABLE_COLUMNS)
        == [("Oakton", "AA", "acme", "bolt", "2020")] * 25
    )
    assert rows(corrected_df.select("corrected_columns").dropna()) == [
        ("city,state",),
        ("make,model_year",),
        ("make,model_year",),
        ("model",),
        ("state",),
    ]


def test_ambiguous_values_are_not_corrected(spark):
    common_but_unlisted = [
        make_registration(model=model) for model in ("BOLT", "COLT") * 10
    ]
    no_majority = make_registration(model=None)
    unknown_state = [
        make_registration(state=state, postal_code="20002", vin_prefix=None)
        for state in ("ZZ", "ZZ", "AA")
    ]
    corrected_df = correct_registrations(
        make_raw_inputs(spark, [*common_but_unlisted, no_majority, *unknown_state])
    )
    assert set(rows(corrected_df, "corrected_columns")) == {(None,)}


def test_registrations_are_scanned_at_most_four_times(spark, sample_dir):
    inputs = read_inputs(spark, sample_dir)
    registrations_df, read_counter = with_read_counter(inputs.registrations)
    corrected_rows = correct_registrations(
        replace(inputs, registrations=registrations_df)
    ).collect()
    assert read_counter.value <= 4 * len(corrected_rows)
