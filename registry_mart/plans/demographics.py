"""Wide tables: registrations enriched with state population and vehicle specifications.

Both joins are left joins and both can fan out: a model may have several specifications and a state
several population estimates. The row count of a wide table is therefore not a vehicle count.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_mart.operators.joins import prepare_lookup
from registry_mart.operators.relational import drop_columns, group_count
from registry_mart.plans.cleaning import (
    registrations_all,
    registrations_distinct,
    clean_vehicle_catalog,
)
from registry_mart.plans.states import state_dimension
from registry_mart.schemas import CATALOG_KEY, SPECIFICATION_COLUMNS
from registry_mart.session import run_concurrently
from registry_mart.sources.tables import RawInputs


@dataclass(frozen=True)
class Dimensions:
    """The cleaned state dimension and catalog, sized once as lookup tables and reusable across joins."""

    states: DataFrame
    catalog: DataFrame

    @classmethod
    def of(cls, states: DataFrame, catalog: DataFrame) -> "Dimensions":
        return cls(
            *run_concurrently(
                states.sparkSession,
                lambda: prepare_lookup(states),
                lambda: prepare_lookup(catalog),
            )
        )

    @classmethod
    def from_raw(cls, inputs: RawInputs) -> "Dimensions":
        states = state_dimension(inputs.state_population, inputs.state_codes)
        return cls.of(states, clean_vehicle_catalog(inputs.vehicle_specs))


def count_variants(catalog: DataFrame) -> DataFrame:
    """Count the specifications per model and year in the cleaned catalog, as ``variants``."""
    return group_count(catalog, CATALOG_KEY, "variants")


def join_state_stats(registrations: DataFrame, states: DataFrame) -> DataFrame:
    """Add ``population`` and ``ratio``; both are null for unmatched state codes."""
    return registrations.join(states, "state", "left").select(
        *registrations.columns, "population", "ratio"
    )


def join_catalog(registrations: DataFrame, catalog: DataFrame) -> DataFrame:
    """Left join the catalog, giving one row per specification. Unmatched rows have ``catalog_matched`` false."""
    joined_df = registrations.join(
        catalog.withColumn("listed", F.lit(True)), list(CATALOG_KEY), "left"
    )
    is_matched = F.isnotnull("listed").alias("catalog_matched")
    return joined_df.select(*registrations.columns, *SPECIFICATION_COLUMNS, is_matched)


def demographics_all(registrations: DataFrame, dimensions: Dimensions) -> DataFrame:
    """Build the county-level wide table from the output of ``registrations_all``."""
    return join_catalog(
        join_state_stats(registrations, dimensions.states), dimensions.catalog
    )


def demographics_distinct(
    registrations: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Build the city-level wide table from the output of ``registrations_distinct``.

    All three inputs are already deduplicated, so the result is distinct without another shuffle.
    """
    return drop_columns(
        demographics_all(registrations, dimensions), ["catalog_matched"]
    )


def county_table(inputs: RawInputs) -> DataFrame:
    """Build the county-level wide table from the raw inputs."""
    return demographics_all(
        registrations_all(inputs.registrations), Dimensions.from_raw(inputs)
    )


def city_table(inputs: RawInputs) -> DataFrame:
    """Build the city-level wide table from the raw inputs."""
    return demographics_distinct(
        registrations_distinct(inputs.registrations), Dimensions.from_raw(inputs)
    )
