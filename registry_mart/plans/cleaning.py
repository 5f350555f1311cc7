"""Cleaning transformations for registrations and the vehicle catalog.

The two sources use different casing for make and model names, so both are lowercased. Values are
not trimmed or corrected here; the ``repair`` package handles that.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from registry_mart.operators.relational import (
    distinct_rows,
    empty_as_null,
    fold_case,
    require_not_null,
)
from registry_mart.schemas import (
    CATALOG_REQUIRED,
    MODEL_KEY,
    REGISTRATION_REQUIRED,
    SPECIFICATION_COLUMNS,
)

VEHICLE_COLUMNS = ("state", "model_year", *MODEL_KEY, "electric_vehicle_type")
COUNTY_GRAIN = ("county", *VEHICLE_COLUMNS)
CITY_GRAIN = ("vin_prefix", "city", *VEHICLE_COLUMNS)


def standardize_names(raw_df: DataFrame) -> DataFrame:
    """Standardize either source: empty strings to null, lowercase ``manufacturer`` and ``model_name``."""
    renamed_df = empty_as_null(raw_df).withColumnsRenamed(
        {"make": "manufacturer", "model": "model_name"}
    )
    return fold_case(renamed_df, MODEL_KEY)


def filter_valid_registrations(raw_df: DataFrame) -> DataFrame:
    """Return standardized registrations with a state, year, make and model, keeping all columns and duplicates."""
    return standardize_names(require_not_null(raw_df, REGISTRATION_REQUIRED))


def filter_dated_purchases(raw_df: DataFrame) -> DataFrame:
    """Return valid registrations that have a purchase timestamp (``registered_at``)."""
    return filter_valid_registrations(require_not_null(raw_df, ["registered_at"]))


def registrations_all(raw_df: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Return valid registrations at county grain, including duplicates, with any ``keep`` columns first."""
    return filter_valid_registrations(raw_df).select(*keep, *COUNTY_GRAIN)


def registrations_distinct(raw_df: DataFrame) -> DataFrame:
    """Return valid registrations, deduplicated at city grain.

    A VIN prefix identifies a model rather than a vehicle, so identical vehicles in a city collapse to one row.
    """
    return distinct_rows(filter_valid_registrations(raw_df), CITY_GRAIN)


def clean_vehicle_catalog(raw_df: DataFrame) -> DataFrame:
    """Return the distinct specifications for each model and year. A model and year may have several."""
    valid_df = standardize_names(require_not_null(raw_df, CATALOG_REQUIRED))
    return distinct_rows(
        valid_df, ("model_name", "model_year", "manufacturer", *SPECIFICATION_COLUMNS)
    )
