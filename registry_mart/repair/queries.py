"""Queries that suggest and apply corrections for the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from registry_mart.repair.corrections import correct_registrations
from registry_mart.repair.names import suggest_model_names, build_city_mapping
from registry_mart.repair.specifications import (
    find_nearest_catalog_years,
    resolve_specifications,
)
from registry_mart.repair.states import suggest_states
from registry_mart.repair.vin import impute_from_vin
from registry_mart.sources.tables import read_inputs, read_registrations, read_table


def vin_prefix_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute a missing make, model or year from complete records with the same VIN prefix."""
    return impute_from_vin(read_registrations(spark, data_dir))


def model_name_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest the closest catalog name for each registered model missing from the catalog."""
    return suggest_model_names(
        read_registrations(spark, data_dir),
        read_table(spark, data_dir, "vehicle_specs"),
    )


def city_name_standardize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each variant of a city name to its canonical spelling."""
    return build_city_mapping(read_registrations(spark, data_dir))


def catalog_nearest_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the nearest catalog year as a fallback for each model year missing from the catalog."""
    return find_nearest_catalog_years(
        read_registrations(spark, data_dir),
        read_table(spark, data_dir, "vehicle_specs"),
    )


def registration_specs_resolved(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per record with the specification values shared by all its catalog variants."""
    return resolve_specifications(
        read_registrations(spark, data_dir),
        read_table(spark, data_dir, "vehicle_specs"),
    )


def postal_state_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a state from the postal code where a registration's state is missing or unknown."""
    return suggest_states(
        read_registrations(spark, data_dir), read_table(spark, data_dir, "state_codes")
    )


def registrations_corrected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all registrations with safe corrections applied to state, city, make, model and year."""
    return correct_registrations(read_inputs(spark, data_dir))
