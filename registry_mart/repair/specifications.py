"""Specification lookups for registrations with multiple catalog matches or none."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from registry_mart.functions.numbers import four_digit_year
from registry_mart.operators.joins import prepare_lookup
from registry_mart.operators.relational import distinct_rows, group_count
from registry_mart.plans.cleaning import (
    filter_valid_registrations,
    clean_vehicle_catalog,
)
from registry_mart.plans.demographics import count_variants
from registry_mart.schemas import CATALOG_KEY, MODEL_KEY, SPECIFICATION_COLUMNS


def resolve_specifications(
    registrations: DataFrame, vehicle_specs: DataFrame
) -> DataFrame:
    """Return one row per record with the specification values shared by all variants of its model and year."""
    consensus_aggs = (
        F.when(F.min(name) == F.max(name), F.min(name)).alias(name)
        for name in SPECIFICATION_COLUMNS
    )
    model_specs = (
        clean_vehicle_catalog(vehicle_specs)
        .groupBy(*CATALOG_KEY)
        .agg(F.count("*").alias("variants"), *consensus_aggs)
    )
    records = distinct_rows(
        filter_valid_registrations(registrations),
        ["record_id", "state", "model_year", *MODEL_KEY],
    )
    joined = records.join(prepare_lookup(model_specs), list(CATALOG_KEY), "left")
    return joined.select(
        *records.columns,
        F.zeroifnull("variants").alias("variants"),
        *SPECIFICATION_COLUMNS,
    )


def find_nearest_catalog_years(
    registrations: DataFrame, vehicle_specs: DataFrame
) -> DataFrame:
    """Find the model's nearest catalog year for each registered year missing from the catalog.

    Ties go to the earlier year. Registered and catalog years share one window partition per model,
    which stays small because years are limited to four digits.
    """
    registration_counts = group_count(
        filter_valid_registrations(registrations), CATALOG_KEY, "registrations"
    )
    model_years = (
        registration_counts.join(
            count_variants(clean_vehicle_catalog(vehicle_specs)),
            list(CATALOG_KEY),
            "full",
        )
        .withColumn("model_year", four_digit_year("model_year"))
        .filter(F.isnotnull("model_year"))
    )
    year = F.col("model_year")
    catalog_entry = F.when(F.isnotnull("variants"), F.struct("model_year", "variants"))
    prev_entry, next_entry = (
        F.last(catalog_entry, ignorenulls=True).over(
            Window.partitionBy(*MODEL_KEY).orderBy(sort_order)
        )
        for sort_order in (year.asc(), year.desc())
    )
    next_is_nearer = next_entry["model_year"] - year < year - prev_entry["model_year"]
    return (
        model_years.withColumn(
            "nearest",
            F.when(next_is_nearer, next_entry).otherwise(
                F.coalesce(prev_entry, next_entry)
            ),
        )
        .filter(F.isnull("variants"))
        .select(
            *CATALOG_KEY,
            "registrations",
            F.col("nearest.model_year").alias("catalog_year"),
            F.zeroifnull("nearest.variants").alias("variants"),
        )
    )
