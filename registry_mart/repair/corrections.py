"""Automatic corrections that are safe without manual review and reduce rejected or unmatched rows."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_mart.functions.text import concat_matching_names
from registry_mart.operators.joins import prepare_lookup, join_null_safe
from registry_mart.operators.relational import (
    any_null_rows,
    has_values,
    require_not_null,
)
from registry_mart.plans.cleaning import standardize_names
from registry_mart.repair.names import (
    suggest_model_names_from_counts,
    build_city_mapping_from_counts,
    plain_city,
)
from registry_mart.repair.states import suggest_states_from_counts
from registry_mart.repair.vin import IMPUTABLE_COLUMNS, impute_from_vin
from registry_mart.schemas import CATALOG_KEY, MODEL_KEY
from registry_mart.session import run_concurrently
from registry_mart.sources.tables import RawInputs
from registry_mart.workspace import checkpoint_to_parquet

CORRECTABLE_COLUMNS = ("city", "state", *CATALOG_KEY)
MAJORITY_CONDITION = "2 * support > donors"

# Minimum ratio of correctly spelled rows to typos. More frequent spellings are treated as real, unlisted models.
MIN_ROWS_PER_TYPO = 10


def correct_registrations(inputs: RawInputs) -> DataFrame:
    """Return every registration in its raw schema with corrections applied and listed in ``corrected_columns``.

    Makes and models are lowercased. Only incomplete rows are joined on ``record_id``, so complete rows are
    not shuffled as long as the other corrections fit in a broadcast. The table is scanned four times: to
    compute counts, extract incomplete rows, find their imputation donors, and correct the remaining rows.
    """
    raw = inputs.registrations
    counts, raw_incomplete = run_concurrently(
        raw.sparkSession,
        lambda: checkpoint_to_parquet(_counts(raw)),
        lambda: checkpoint_to_parquet(any_null_rows(raw, IMPUTABLE_COLUMNS)),
    )
    vin_corrections, *value_corrections = run_concurrently(
        raw.sparkSession,
        lambda: _build_vin_corrections(raw_incomplete, raw),
        lambda: _build_typo_corrections(
            _counts_by(counts, "model"), inputs.vehicle_specs
        ),
        lambda: _states(_counts_by(counts, "postal_area"), inputs.state_codes),
        lambda: _build_city_corrections(_counts_by(counts, "place")),
    )
    original_values = F.struct(*CORRECTABLE_COLUMNS).alias("as_filed")
    complete, incomplete = (
        standardize_names(df).select("*", original_values, plain_city())
        for df in (require_not_null(raw, IMPUTABLE_COLUMNS), raw_incomplete)
    )
    rows = reduce(
        _apply_corrections,
        value_corrections,
        complete.unionByName(_apply_corrections(incomplete, vin_corrections)),
    )

    raw_names = dict(zip(CATALOG_KEY, IMPUTABLE_COLUMNS))
    change_flags = {
        raw_names.get(name, name): ~F.equal_null(name, f"as_filed.{name}")
        for name in CORRECTABLE_COLUMNS
    }
    corrected = rows.withColumn(
        "corrected_columns", concat_matching_names(change_flags)
    ).withColumnsRenamed(raw_names)
    return corrected.select(*raw.columns, "corrected_columns")


def _counts(raw: DataFrame) -> DataFrame:
    """Count ``registrations`` by model (valid rows only), by state and postal code, and by state and city in one pass."""
    standardized = standardize_names(raw)
    keys = {
        "model": F.when(
            has_values(standardized, ["state", *CATALOG_KEY]), F.struct(*MODEL_KEY)
        ),
        "postal_area": F.struct("state", "postal_code"),
        "place": F.struct("state", "city"),
    }
    return (
        standardized.withColumns(keys)
        .groupingSets([[key] for key in keys], *keys)
        .agg(F.count("*").alias("registrations"))
    )


def _counts_by(counts: DataFrame, key: str) -> DataFrame:
    return counts.filter(F.isnotnull(key)).select(f"{key}.*", "registrations")


def _build_vin_corrections(incomplete: DataFrame, donors: DataFrame) -> DataFrame:
    accepted = impute_from_vin(incomplete, donors).filter(MAJORITY_CONDITION)
    return prepare_lookup(
        accepted.select("record_id", F.struct(*CATALOG_KEY).alias("new"))
    )


def _build_typo_corrections(
    model_counts: DataFrame, vehicle_specs: DataFrame
) -> DataFrame:
    """Build corrections for unlisted names that fuzzy-match exactly one catalog model and are much rarer than it."""
    suggested_counts = model_counts.withColumnsRenamed(
        {"model_name": "suggested_model", "registrations": "count"}
    )
    suggestions = suggest_model_names_from_counts(model_counts, vehicle_specs).join(
        suggested_counts, ["manufacturer", "suggested_model"]
    )
    typos = suggestions.filter(
        (F.col("candidates") == 1)
        & (F.col("registrations") * MIN_ROWS_PER_TYPO <= F.col("count"))
    )
    return prepare_lookup(
        typos.selectExpr(*MODEL_KEY, "struct(suggested_model AS model_name) AS new")
    )


def _states(postal_counts: DataFrame, state_codes: DataFrame) -> DataFrame:
    accepted = suggest_states_from_counts(postal_counts, state_codes).filter(
        MAJORITY_CONDITION
    )
    return prepare_lookup(
        accepted.selectExpr(
            "state", "postal_code", "struct(suggested_state AS state) AS new"
        )
    )


def _build_city_corrections(city_counts: DataFrame) -> DataFrame:
    canonical_cities = build_city_mapping_from_counts(city_counts).filter(
        F.col("city") == F.col("standard_city")
    )
    return prepare_lookup(
        canonical_cities.select("state", plain_city(), F.struct("city").alias("new"))
    )


def _apply_corrections(rows: DataFrame, amendments: DataFrame) -> DataFrame:
    """Update matching rows from the ``new`` struct in ``amendments``, using its other columns as the join key."""
    corrected_values = {
        name: F.coalesce(f"new.{name}", name)
        for name in amendments.select("new.*").columns
    }
    return (
        join_null_safe(rows, amendments, amendments.drop("new").columns, "left")
        .withColumns(corrected_values)
        .drop("new")
    )
