"""Reconciliation of wide table row counts with vehicle counts.

Registrations are aggregated by key before any join, so the audits never have to build the wide tables.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registry_mart.functions.numbers import whole_number
from registry_mart.operators.groups import with_group_aggregates
from registry_mart.operators.joins import prepare_lookup, join_null_safe
from registry_mart.operators.relational import (
    empty_as_null,
    group_count,
    has_values,
    require_not_null,
)
from registry_mart.plans.cleaning import (
    CITY_GRAIN,
    filter_valid_registrations,
    clean_vehicle_catalog,
)
from registry_mart.plans.demographics import count_variants
from registry_mart.plans.states import state_dimension
from registry_mart.schemas import CATALOG_KEY, REGISTRATION_REQUIRED
from registry_mart.session import run_concurrently
from registry_mart.sources.tables import RawInputs


def reconcile_catalog_keys(
    registrations: DataFrame, vehicle_specs: DataFrame
) -> DataFrame:
    """Return each model and year in either source, its match ``status`` and the rows added by join fan-out."""
    registration_counts = group_count(
        filter_valid_registrations(registrations), CATALOG_KEY, "registrations"
    )
    joined_df = registration_counts.join(
        count_variants(clean_vehicle_catalog(vehicle_specs)), list(CATALOG_KEY), "full"
    )
    row_count = F.col("registrations")
    variants = F.col("variants")
    status = (
        F.when(variants == 0, "unlisted")
        .when(row_count == 0, "unregistered")
        .when(variants == 1, "single")
    ).otherwise("multiple")
    extra_rows = row_count * F.greatest(variants - 1, F.lit(0))
    return joined_df.fillna(0).withColumns({"status": status, "extra_rows": extra_rows})


def reconcile_row_counts(inputs: RawInputs) -> DataFrame:
    """Return per-state counts at each stage, from raw rows through distinct vehicles to both wide tables."""
    raw_df = inputs.registrations
    is_valid = has_values(raw_df, REGISTRATION_REQUIRED)
    valid_ids = (
        F.when(is_valid, F.col(name)).alias(name)
        for name in ("record_id", "vehicle_id")
    )
    source_counts = (
        empty_as_null(raw_df.select("state", *valid_ids))
        .groupBy("state")
        .agg(
            F.count("*").alias("raw_rows"),
            F.count("record_id").alias("valid_rows"),
            F.count_distinct("record_id").alias("records"),
            F.count_distinct("vehicle_id").alias("vehicles"),
        )
    )

    states = state_dimension(inputs.state_population, inputs.state_codes)
    estimate_counts, variant_counts = run_concurrently(
        raw_df.sparkSession,
        lambda: prepare_lookup(group_count(states, ["state"], "estimates")),
        lambda: prepare_lookup(
            count_variants(clean_vehicle_catalog(inputs.vehicle_specs))
        ),
    )
    fan_out = F.coalesce("estimates", F.lit(1)) * F.coalesce("variants", F.lit(1))
    wide_counts = (
        group_count(filter_valid_registrations(raw_df), CITY_GRAIN)
        .join(estimate_counts, "state", "left")
        .join(variant_counts, list(CATALOG_KEY), "left")
        .groupBy("state")
        .agg(
            F.count("*").alias("distinct_rows"),
            F.sum(F.col("count") * fan_out).alias("county_table_rows"),
            F.sum(fan_out).alias("city_table_rows"),
        )
    )
    return join_null_safe(source_counts, wide_counts, ["state"], "left").fillna(0)


def find_state_lookup_issues(
    registrations: DataFrame, population: DataFrame, codes: DataFrame
) -> DataFrame:
    """Return ``(issue, subject, row_count)`` for each unmatched key, duplicate key or invalid population."""
    population = empty_as_null(population)
    codes = empty_as_null(require_not_null(codes, ["code"]))
    row_count = F.count("*").alias("rows")
    is_unmatched = F.isnull("linked")

    def flag_matches(
        df: DataFrame, key: str, lookup_df: DataFrame, lookup_key: str
    ) -> DataFrame:
        keys_df = lookup_df.select(
            F.col(lookup_key).alias(key), F.lit(True).alias("linked")
        ).distinct()
        return df.join(keys_df, key, "left")

    names_df = flag_matches(
        with_group_aggregates(population, ["state_name"], row_count),
        "state_name",
        codes,
        "state_name",
    )
    name_issues = {
        "no_code": is_unmatched,
        "bad_population": whole_number("popestimate2019").isNull(),
        "repeated_name": F.isnotnull("state_name") & (F.col("rows") > 1),
    }
    codes_df = flag_matches(
        with_group_aggregates(codes, ["code"], row_count),
        "state_name",
        population,
        "state_name",
    )
    code_issues = {"no_population": is_unmatched, "repeated_code": F.col("rows") > 1}
    state_counts = flag_matches(
        require_not_null(registrations, ["state"]).groupBy("state").agg(row_count),
        "state",
        codes,
        "code",
    )

    issues_df = (
        _explode_issues(names_df, "state_name", name_issues, F.lit(1))
        .unionByName(_explode_issues(codes_df, "code", code_issues, F.lit(1)))
        .unionByName(
            _explode_issues(
                state_counts, "state", {"unknown_state": is_unmatched}, F.col("rows")
            )
        )
    )
    return issues_df.groupBy("issue", "subject").agg(F.sum("weight").alias("row_count"))


def _explode_issues(
    df: DataFrame, subject: str, conditions: Mapping[str, Column], weight: Column
) -> DataFrame:
    issues = F.array_compact(
        F.array(*(F.when(condition, issue) for issue, condition in conditions.items()))
    )
    return df.select(
        F.explode(issues).alias("issue"),
        F.col(subject).alias("subject"),
        weight.alias("weight"),
    )
