"""Current and historical registry queries over the purchases and updates in ``data_dir``."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from registry_mart.plans.demographics import Dimensions
from registry_mart.registry import history, moves
from registry_mart.registry.current import RegistryTable
from registry_mart.registry.events import build_vehicle_events
from registry_mart.registry.identity import find_identity_conflicts
from registry_mart.registry.incremental import IncrementalDemographics
from registry_mart.registry.ownership import compute_retention_curves
from registry_mart.sources.datasets import write_table
from registry_mart.sources.tables import (
    read_inputs,
    read_registrations,
    read_table,
    received_before,
)
from registry_mart.workspace import create_scratch_dir

JULY_2020 = datetime(2020, 7, 1, tzinfo=UTC)
DECEMBER_2020 = datetime(2020, 12, 1, tzinfo=UTC)
JANUARY_2021 = datetime(2021, 1, 1, tzinfo=UTC)


def _read_events(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_vehicle_events(
        read_registrations(spark, data_dir),
        read_table(spark, data_dir, "registration_updates"),
    )


def _split_update_batches(
    spark: SparkSession, data_dir: str, cutoff: datetime
) -> list[DataFrame]:
    updates = read_table(spark, data_dir, "registration_updates")
    return [
        updates.filter(received_before(cutoff)),
        updates.filter(~received_before(cutoff)),
    ]


def registry_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the current registry after upserting the updates received before July 2020, then the rest."""
    table = RegistryTable(spark, create_scratch_dir(spark, "registry"))
    table.create(read_registrations(spark, data_dir))
    for batch in _split_update_batches(spark, data_dir, JULY_2020):
        table.merge(batch)
    return table.current()


def demographics_incremental_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wide table after applying the updates received before December 2020, then the rest."""
    inputs = read_inputs(spark, data_dir)
    table = IncrementalDemographics(
        spark,
        create_scratch_dir(spark, "live-demographics"),
        Dimensions.from_raw(inputs),
    )
    table.create(inputs.registrations)
    for batch in _split_update_batches(spark, data_dir, DECEMBER_2020):
        table.apply(batch)
    return table.read()


def registry_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the SCD Type 2 history of each vehicle's registered location."""
    versions = history.build_location_history(_read_events(spark, data_dir))
    return write_table(versions, f"{create_scratch_dir(spark, 'history')}/versions")


def snapshot_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicles added, removed or changed by events received in December 2020."""
    return history.diff_snapshots(
        _read_events(spark, data_dir), DECEMBER_2020, JANUARY_2021
    )


def month_end_fleet(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of registered vehicles per state at the end of each month."""
    return history.month_end_fleet(_read_events(spark, data_dir))


def interstate_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicle flows between states."""
    return moves.compute_interstate_flows(_read_events(spark, data_dir))


def county_move_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county's PageRank in the graph of vehicle moves and resales."""
    return moves.compute_county_pagerank(_read_events(spark, data_dir))


def ownership_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return, per manufacturer, the share of buyers who still own their vehicle after each 90-day period."""
    return compute_retention_curves(_read_events(spark, data_dir))


def vehicle_identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the vehicles whose purchases and updates conflict on VIN prefix, year, make or model."""
    return find_identity_conflicts(_read_events(spark, data_dir))
