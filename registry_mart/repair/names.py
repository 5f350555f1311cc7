"""Standardization of model and city names."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registry_mart.functions.text import normalize_spaces
from registry_mart.operators.edit_distance import edit_distance_join
from registry_mart.operators.groups import most_frequent, with_group_aggregates
from registry_mart.operators.relational import (
    distinct_rows,
    group_count,
    require_not_null,
)
from registry_mart.plans.cleaning import (
    filter_valid_registrations,
    clean_vehicle_catalog,
)
from registry_mart.schemas import MODEL_KEY
from registry_mart.workspace import checkpoint


def suggest_model_names(
    registrations: DataFrame, vehicle_specs: DataFrame, max_edits: int = 2
) -> DataFrame:
    """For each registered model missing from the catalog, suggest the manufacturer's closest name by edit distance."""
    model_counts = group_count(
        filter_valid_registrations(registrations), MODEL_KEY, "registrations"
    )
    return suggest_model_names_from_counts(model_counts, vehicle_specs, max_edits)


def suggest_model_names_from_counts(
    model_counts: DataFrame, vehicle_specs: DataFrame, max_edits: int = 2
) -> DataFrame:
    """Like :func:`suggest_model_names`, but takes precomputed ``registrations`` counts per model."""
    catalog_models = distinct_rows(clean_vehicle_catalog(vehicle_specs), MODEL_KEY)
    unmatched = checkpoint(
        model_counts.join(catalog_models, list(MODEL_KEY), "left_anti")
    )

    catalog_names = catalog_models.withColumnRenamed("model_name", "spelling")
    candidates = edit_distance_join(
        unmatched, catalog_names, "model_name", "spelling", max_edits, ["manufacturer"]
    )
    best_matches = candidates.groupBy(*MODEL_KEY).agg(
        F.min_by("spelling", F.struct("edits", "spelling")).alias("suggested_model"),
        F.min("edits").alias("edits"),
        F.count("*").alias("candidates"),
    )
    return unmatched.join(best_matches, list(MODEL_KEY), "left").fillna(
        {"candidates": 0}
    )


def plain_city() -> Column:
    """Return ``city`` lowercased and with normalized spacing, for use as a matching key."""
    return normalize_spaces(F.lower("city")).alias("plain_city")


def build_city_mapping(registrations: DataFrame) -> DataFrame:
    """Map each city spelling to the most frequent variant in its state that differs only in case and spacing."""
    return build_city_mapping_from_counts(
        group_count(registrations, ["state", "city"], "registrations")
    )


def build_city_mapping_from_counts(city_counts: DataFrame) -> DataFrame:
    """Like :func:`build_city_mapping`, but takes precomputed ``registrations`` counts per state and city."""
    return with_group_aggregates(
        require_not_null(city_counts, ["state", "city"]).select("*", plain_city()),
        ["state", "plain_city"],
        most_frequent("city", "registrations").alias("standard_city"),
        F.sum("registrations").alias("group_registrations"),
    ).drop("plain_city")
