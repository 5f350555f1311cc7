"""Queries for each pipeline step from the raw tables in ``data_dir`` to the reports. No output is written."""

from pyspark.sql import DataFrame, SparkSession

from registry_mart.operators.joins import prepare_lookup
from registry_mart.operators.relational import empty_as_null, group_count
from registry_mart.plans import cleaning, demographics, reports, states
from registry_mart.sources.tables import read_inputs, read_registrations, read_table


def catalog_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct catalog specifications, with lowercase manufacturer and model names."""
    return cleaning.clean_vehicle_catalog(read_table(spark, data_dir, "vehicle_specs"))


def registrations_clean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid registrations at county grain, including duplicates."""
    return cleaning.registrations_all(read_registrations(spark, data_dir))


def registrations_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid registrations, deduplicated at city grain."""
    return cleaning.registrations_distinct(read_registrations(spark, data_dir))


def state_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state code's population and its percentage of the total population."""
    population = read_table(spark, data_dir, "state_population")
    return states.state_dimension(
        population, read_table(spark, data_dir, "state_codes")
    )


def join_state_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each population row with its state code and the number of registrations matching that code."""
    inputs = read_inputs(spark, data_dir)
    population_df = states.join_state_codes(
        empty_as_null(inputs.state_population), inputs.state_codes
    )
    joined_df = population_df.join(
        group_count(inputs.registrations, ["state"], "registrations"), "state", "left"
    )
    return joined_df.select(
        "state_name", "state", "popestimate2019", "registrations"
    ).fillna(0)


def join_state_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join valid registrations to their state's population."""
    dimension = prepare_lookup(state_dimension(spark, data_dir))
    return demographics.join_state_stats(
        registrations_clean(spark, data_dir), dimension
    )


def join_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join valid registrations to each of their catalog specifications."""
    return demographics.join_catalog(
        registrations_clean(spark, data_dir),
        prepare_lookup(catalog_clean(spark, data_dir)),
    )


def demographics_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the county-level wide table."""
    return demographics.county_table(read_inputs(spark, data_dir))


def demographics_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city-level wide table."""
    return demographics.city_table(read_inputs(spark, data_dir))


def state_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count city-level wide table rows per state, with its population share, sorted by count descending."""
    return reports.state_distribution(demographics_distinct(spark, data_dir))


def city_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count city-level wide table rows per city, sorted by count descending."""
    return reports.city_distribution(demographics_distinct(spark, data_dir))
