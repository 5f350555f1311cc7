"""Tests for the contents and physical plans of the wide tables."""

import pytest

from registry_mart.plans import queries, reports
from registry_mart.plans.demographics import city_table, county_table
from registry_mart.plans.states import get_most_populous_states, state_dimension
from registry_mart.quality.gate import run_quality_checks
from registry_mart.schemas import (
    CITY_TABLE_SCHEMA,
    COUNTY_TABLE_SCHEMA,
    REGISTRATION_REQUIRED,
    column_names,
)
from tests.support.results import rows
from tests.support.runs import get_physical_plan
from tests.support.tables import (
    DEFAULT_STATE_CODE_ROWS,
    DEFAULT_POPULATION_ROWS,
    make_dataframe,
    make_vehicle_spec,
    make_raw_inputs,
    make_registration,
)


def test_table_columns_match_declared_schemas(spark):
    inputs = make_raw_inputs(spark, [make_registration()])
    assert county_table(inputs).columns == column_names(COUNTY_TABLE_SCHEMA)
    assert city_table(inputs).columns == column_names(CITY_TABLE_SCHEMA)


def test_required_columns_allow_whitespace_but_not_null_or_empty(spark):
    incomplete_rows = [
        make_registration(**{name: missing_value})
        for name in REGISTRATION_REQUIRED
        for missing_value in (None, "")
    ]
    wide_df = county_table(
        make_raw_inputs(
            spark, [*incomplete_rows, make_registration(state=" ", county="")]
        )
    )
    assert rows(wide_df, "state", "county") == [(" ", None)]


def test_join_keys_are_case_insensitive_but_not_trimmed(spark):
    registrations = [
        make_registration(make="aCmE"),
        make_registration(make="ACME "),
        make_registration(model_year="2020.0"),
    ]
    assert rows(
        county_table(make_raw_inputs(spark, registrations)),
        "manufacturer",
        "model_year",
        "catalog_matched",
    ) == [
        ("acme", "2020", True),
        ("acme", "2020.0", False),
        ("acme ", "2020", False),
    ]


def test_identical_vehicles_are_deduplicated_only_in_city_table(spark):
    inputs = make_raw_inputs(
        spark, [make_registration(), make_registration(model="Bolt")]
    )
    assert (county_table(inputs).count(), city_table(inputs).count()) == (2, 1)


def test_registration_fans_out_to_one_row_per_distinct_spec(spark):
    catalog = [
        make_vehicle_spec(),
        make_vehicle_spec(model="BOLT", notes="the same again"),
        make_vehicle_spec(fuel="Hybrid"),
    ]
    wide_df = city_table(
        make_raw_inputs(spark, [make_registration()], vehicle_specs=catalog)
    )
    assert rows(reports.city_distribution(wide_df)) == [("Oakton", 2)]


def test_catalog_entry_with_null_attributes_still_matches(spark):
    wide_df = county_table(
        make_raw_inputs(
            spark, [make_registration()], vehicle_specs=[make_vehicle_spec(fuel=None)]
        )
    )
    assert rows(wide_df, "fuel", "catalog_matched") == [(None, True)]


def test_unmatched_registrations_keep_join_keys_and_pass_quality_checks(spark):
    wide_df = county_table(
        make_raw_inputs(spark, [make_registration(state="ZZ", model="RARE")])
    )
    assert rows(wide_df, "state", "model_name", "population", "ratio", "fuel") == [
        ("ZZ", "rare", None, None, None)
    ]
    assert run_quality_checks(wide_df).passed


def test_duplicate_and_unmapped_states_count_towards_total_population(spark):
    population = [
        *DEFAULT_POPULATION_ROWS,
        DEFAULT_POPULATION_ROWS[1],
        {"state_name": "ALDER", "popestimate2019": "1250"},
    ]
    states = state_dimension(
        make_dataframe(spark, population, "state_population"),
        make_dataframe(spark, DEFAULT_STATE_CODE_ROWS, "state_codes"),
    )
    assert rows(states) == [("AA", 750, 30.0), ("BB", 250, 10.0), (None, 1250, 50.0)]
    assert get_most_populous_states(states, limit=1) == ["AA"]


def test_cities_with_same_name_are_grouped_across_states(spark):
    locations = [("AA", "Oakton"), ("BB", "Oakton"), ("AA", None), ("AA", "Ash")]
    wide_df = city_table(
        make_raw_inputs(
            spark,
            [make_registration(state=state, city=city) for state, city in locations],
        )
    )
    assert reports.city_distribution(wide_df).collect() == [
        ("Oakton", 2),
        ("Ash", 1),
        (None, 1),
    ]
    assert reports.state_distribution(wide_df).collect() == [
        ("AA", 75.0, 3),
        ("BB", 25.0, 1),
    ]


def test_filters_and_projections_are_pushed_down_to_scan(spark, sample_dir):
    plan = get_physical_plan(queries.demographics_all(spark, sample_dir))
    [pushed_filters] = [
        line for line in plan.splitlines() if line.startswith("PushedFilters")
    ]
    assert all(f"IsNotNull({name})" in pushed_filters for name in REGISTRATION_REQUIRED)
    assert (
        "ReadSchema: struct<county:string,state:string,model_year:string,make:string,model:string,"
        in plan
    )
    assert "vehicle_location" not in plan


@pytest.mark.parametrize(
    "query, shuffles",
    [(queries.demographics_all, 0), (queries.demographics_distinct, 1)],
)
def test_registrations_are_shuffled_only_for_deduplication(
    spark, sample_dir, query, shuffles
):
    plan = get_physical_plan(query(spark, sample_dir))
    assert plan.count(") Exchange") == shuffles
    assert plan.count(") BroadcastHashJoin") == 2
    assert "Python" not in plan
