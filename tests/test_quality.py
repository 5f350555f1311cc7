"""Tests for the quality gate, quarantine and audit sampling."""

from collections import Counter

import pytest

from registry_mart.plans.cleaning import registrations_all
from registry_mart.quality import gate, queries
from registry_mart.quality.inspection import draw_audit_sample
from registry_mart.quality.quarantine import quarantine_rejects
from registry_mart.session import create_local_dataframe
from registry_mart.sources.datasets import parquet_sink
from tests.support.brute_force import read_valid_registrations
from tests.support.results import row_multiset, rows
from tests.support.tables import make_dataframe, make_vehicle_spec, make_registration

CORE_SCHEMA = "state string, model_name string, model_year string, manufacturer string, population int, ratio double"
VALID_ROW = ("01", " ", "2020", "acme", None, None)


def test_gate_accepts_blank_strings_and_null_population(spark):
    assert (
        gate.enforce_quality_checks(
            create_local_dataframe(spark, [VALID_ROW, VALID_ROW], CORE_SCHEMA)
        ).row_count
        == 2
    )


def test_row_with_multiple_null_keys_is_counted_once(spark, tmp_path):
    data = [
        VALID_ROW,
        (None, None, "2020", "acme", 1, 1.0),
        ("AA", None, "2020", "acme", 1, 1.0),
    ]
    parquet_sink(create_local_dataframe(spark, data, CORE_SCHEMA), str(tmp_path))
    with pytest.raises(
        gate.QualityError,
        match=r"2 of 3 rows have null keys \(state: 1, model_name: 2\)",
    ):
        gate.check_dataset(spark, str(tmp_path))


def test_missing_columns_are_reported_before_nulls(spark):
    df = create_local_dataframe(spark, [(None, *VALID_ROW[1:])], CORE_SCHEMA).drop(
        "ratio"
    )
    report = gate.run_quality_checks(df.withColumnRenamed("model_year", "Model_Year"))
    assert (report.failure, report.missing_columns) == (
        "missing_columns",
        ("model_year", "ratio"),
    )
    assert dict(gate.check_required_columns(df).collect()) == {
        name: name != "ratio" for name in gate.CORE_COLUMNS
    }


def test_stored_county_table_has_all_core_columns(spark, data_dir):
    assert dict(
        queries.check_required_columns(spark, data_dir).collect()
    ) == dict.fromkeys(gate.CORE_COLUMNS, True)


def test_quarantine_stores_raw_rows_with_rejection_reason(spark, tmp_path):
    rejected = make_registration(state="", model=None, base_price="$41,250")
    raw_df = make_dataframe(spark, [make_registration(), rejected, rejected])
    quarantine_rejects(
        raw_df,
        make_dataframe(spark, [make_vehicle_spec()], "vehicle_specs"),
        str(tmp_path),
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "registrations"))
    assert quarantined_df.columns == [*raw_df.columns, "missing_columns"]
    assert (
        rows(quarantined_df, "state", "base_price", "missing_columns")
        == [("", "$41,250", "state,model")] * 2
    )
    assert registrations_all(raw_df).count() == 1


def test_audit_sample_takes_up_to_100_records_per_state(spark, data_dir):
    records = {row["record_id"]: row for row in read_valid_registrations(data_dir)}
    state_counts = Counter(row["state"] for row in records.values())
    sample = queries.stratified_audit_sample(spark, data_dir).collect()

    assert len({row.record_id for row in sample}) == len(sample)
    assert Counter(row.state for row in sample) == {
        state: min(100, count) for state, count in state_counts.items()
    }
    for row in sample:
        assert (row.state_records, row.weight) == (
            state_counts[row.state],
            max(1, state_counts[row.state] / 100),
        )
        assert (row.make, row.city) == (
            records[row.record_id]["make"],
            records[row.record_id]["city"] or None,
        )


def test_audit_sample_is_uniform_and_ignores_order_and_duplicates(spark):
    records = [make_registration(record_id=record_id) for record_id in range(2000)]
    sampled_ids = row_multiset(
        draw_audit_sample(make_dataframe(spark, records)), "record_id"
    )
    assert (
        row_multiset(
            draw_audit_sample(make_dataframe(spark, records[::-1] + records[:500] * 3)),
            "record_id",
        )
        == sampled_ids
    )
    assert (
        row_multiset(
            draw_audit_sample(make_dataframe(spark, records), seed=1), "record_id"
        )
        != sampled_ids
    )
    assert all(
        abs(rank / 100 - record_id / 2000) < 0.2
        for rank, (record_id,) in enumerate(sorted(sampled_ids))
    )


def test_quality_summary_has_one_row_per_dataset(spark, tmp_path):
    valid_df = create_local_dataframe(spark, [VALID_ROW], CORE_SCHEMA)
    invalid_df = create_local_dataframe(
        spark, [VALID_ROW, (None, None, *VALID_ROW[2:])], CORE_SCHEMA
    ).drop("model_year", "ratio")
    paths = {"sound": str(tmp_path / "sound"), "faulty": str(tmp_path / "faulty")}
    for df, path in zip((valid_df, invalid_df), paths.values()):
        parquet_sink(df, path)
    assert rows(gate.summarize_quality_checks(spark, paths)) == [
        ("faulty", "model_year,ratio", 2, 1, 1, None, 0, 1, False),
        ("sound", None, 1, 0, 0, 0, 0, 0, True),
    ]
