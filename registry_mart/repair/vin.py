"""Imputation of missing values from registrations with the same VIN prefix, which encodes the model and year."""

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_mart.operators.groups import most_frequent
from registry_mart.operators.joins import prepare_lookup, join_null_safe
from registry_mart.operators.relational import (
    any_null_rows,
    distinct_rows,
    group_count,
    require_not_null,
)
from registry_mart.plans.cleaning import standardize_names
from registry_mart.schemas import CATALOG_KEY
from registry_mart.workspace import checkpoint

IMPUTABLE_COLUMNS = ("make", "model", "model_year")
VIN_PATTERN_COLUMNS = ("vin_prefix", *CATALOG_KEY)


def impute_from_vin(
    registrations: DataFrame, donors: DataFrame | None = None
) -> DataFrame:
    """Impute a missing make, model or year with the most frequent values among matching complete records.

    To avoid a record-to-record join, donor counts are aggregated by VIN prefix and every proper subset
    of the three columns. Each incomplete record then joins to the grouping set of its non-null columns.
    Complete records come from ``donors`` if given, otherwise from ``registrations``.
    """
    incomplete = checkpoint(
        _records(
            any_null_rows(
                require_not_null(registrations, ["vin_prefix"]), IMPUTABLE_COLUMNS
            )
        )
    )
    target_prefixes = prepare_lookup(distinct_rows(incomplete, ["vin_prefix"]))
    donor_pool = require_not_null(
        registrations if donors is None else donors, ["vin_prefix", *IMPUTABLE_COLUMNS]
    )
    matching_donors = donor_pool.join(target_prefixes, "vin_prefix", "left_semi")

    grouping_sets = [
        ("vin_prefix", *known_columns)
        for size in range(3)
        for known_columns in combinations(CATALOG_KEY, size)
    ]
    suggestions = (
        group_count(_records(matching_donors), VIN_PATTERN_COLUMNS)
        .withColumn("values", F.struct(*CATALOG_KEY))
        .groupingSets(grouping_sets, *VIN_PATTERN_COLUMNS)
        .agg(
            most_frequent("values", "count").alias("proposal"),
            F.max("count").alias("support"),
            F.sum("count").alias("donors"),
        )
    )
    imputed = join_null_safe(incomplete, suggestions, VIN_PATTERN_COLUMNS)
    return imputed.select("record_id", "vin_prefix", "proposal.*", "support", "donors")


def _records(raw: DataFrame) -> DataFrame:
    return distinct_rows(standardize_names(raw), ["record_id", *VIN_PATTERN_COLUMNS])
