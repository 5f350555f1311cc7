"""A county-level wide table of current registrations, refreshed incrementally from the update feed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_mart.operators.joins import prepare_lookup
from registry_mart.plans.cleaning import registrations_all
from registry_mart.plans.demographics import Dimensions, demographics_all
from registry_mart.registry.current import RegistryTable, filter_registered
from registry_mart.schemas import COUNTY_TABLE_SCHEMA
from registry_mart.session import overridden, run_concurrently
from registry_mart.sources import filesystem
from registry_mart.sources.datasets import (
    repartition_for_write,
    overwrite_partitions,
    parquet_scan,
    parquet_sink,
    collect_state_partitions,
    use_concurrent_writers,
)
from registry_mart.sources.journal import RewriteJournal

# Fields that affect the wide table. Updates that change only other fields, such as renewals, need no rewrite.
VISIBLE_FIELDS = (
    "removed",
    "county",
    "state",
    "model_year",
    "make",
    "model",
    "electric_vehicle_type",
)

# A low open cost packs files into tasks by their actual size. This balances the tasks and compacts
# the small files written by earlier batches.
SMALL_FILE_PACKING_SETTINGS = {"spark.sql.files.openCostInBytes": "16k"}


class IncrementalDemographics:
    """Maintains the wide table under ``folder``, along with a registry that tracks each vehicle's latest event."""

    def __init__(self, spark: SparkSession, folder: str, dimensions: Dimensions):
        self.path = f"{folder}/wide"
        self.registry = RegistryTable(spark, f"{folder}/registry")
        self._spark = spark
        self._dimensions = dimensions
        self._journal = RewriteJournal(spark, self.path)

    def create(self, registrations: DataFrame) -> None:
        """Run the initial load from each vehicle's latest purchase. Does nothing if it has already completed."""
        if not filesystem.exists(self._spark, f"{self.path}/_created"):
            self.registry.create(registrations)
            with use_concurrent_writers(self._spark):
                parquet_sink(
                    self._wide(_clean_vehicles(self.registry.current())),
                    self.path,
                    cluster=False,
                )
            filesystem.write_marker(self._spark, self.path, "_created")

    def apply(self, updates: DataFrame) -> list[str]:
        """Replace the rows of vehicles changed by a batch and return the rewritten state partitions.

        Other partitions are not read. As long as the changed vehicle IDs fit in a broadcast, unchanged
        rows are copied without a shuffle or sort. Reapplying a batch is a no-op.
        """
        self._recover()
        existing, changes = run_concurrently(
            self._spark, self.read, lambda: self.registry.changes(updates)
        )
        before, after = (
            F.struct(*(f"{side}.{name}" for name in VISIBLE_FIELDS))
            for side in ("before", "after")
        )
        visible_changes = changes.filter(~F.equal_null(before, after))
        old_rows = _clean_vehicles(filter_registered(visible_changes, "before"))
        new_rows = _clean_vehicles(filter_registered(visible_changes, "after"))
        old_states, new_states, changed_ids = run_concurrently(
            self._spark,
            lambda: collect_state_partitions(old_rows),
            lambda: collect_state_partitions(new_rows),
            lambda: prepare_lookup(visible_changes.select("vehicle_id")),
        )

        states = sorted(old_states | new_states)
        with self._journal.rewriting(states):
            if states:
                unchanged = _filter_by_states(existing, states).join(
                    changed_ids, "vehicle_id", "left_anti"
                )
                empty_states = (
                    old_states
                    - new_states
                    - collect_state_partitions(
                        _filter_by_states(unchanged, sorted(old_states - new_states))
                    )
                )
                with overridden(
                    self._spark, SMALL_FILE_PACKING_SETTINGS
                ), use_concurrent_writers(self._spark):
                    overwrite_partitions(
                        unchanged.unionByName(self._wide(new_rows)),
                        self.path,
                        "state",
                        empty_states,
                    )
            self.registry.apply(changes)
        return states

    def read(self) -> DataFrame:
        return parquet_scan(
            self._spark, self.path, f"vehicle_id bigint, {COUNTY_TABLE_SCHEMA}"
        )

    def _recover(self) -> None:
        """Rebuild the state partitions of an interrupted batch from the registry, whose writes are atomic."""
        states = self._journal.interrupted()
        if states is not None:
            vehicles = _filter_by_states(
                _clean_vehicles(self.registry.current()), states
            )
            with use_concurrent_writers(self._spark):
                overwrite_partitions(
                    self._wide(vehicles),
                    self.path,
                    "state",
                    set(states) - collect_state_partitions(vehicles),
                )
            self._journal.close()

    def _wide(self, vehicles: DataFrame) -> DataFrame:
        return demographics_all(repartition_for_write(vehicles), self._dimensions)


def _clean_vehicles(vehicles: DataFrame) -> DataFrame:
    return registrations_all(vehicles, keep=["vehicle_id"])


def _filter_by_states(df: DataFrame, states: Sequence[str]) -> DataFrame:
    return df.filter(F.col("state").isin(states))
