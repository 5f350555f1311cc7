"""Persistent table of current registrations, with upserts from the update feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_mart.operators.joins import prepare_lookup
from registry_mart.operators.partitioning import (
    override_shuffle_partitions,
    num_sort_partitions,
)
from registry_mart.registry.events import (
    EVENT_SCHEMA,
    latest_event_agg,
    get_latest_events,
    build_purchase_events,
    deduplicate_hot_vehicles,
    build_update_events,
)
from registry_mart.schemas import DESCRIPTION_COLUMNS
from registry_mart.sources.versioned import BucketedTable, VersionedTable
from registry_mart.workspace import checkpoint


class RegistryTable:
    """Merge-on-read table of the latest event per vehicle.

    Removals are kept as tombstones so that an older update cannot restore a removed vehicle.

    To avoid a full rewrite per batch, changed vehicles are written to a small ``recent`` table that
    overrides ``base`` and is compacted into it once it exceeds ``compact_at`` times the base size.
    The base is bucketed, so it is never shuffled regardless of batch size. Events are counted and
    repartitioned by vehicle before sorting, so more data produces more tasks rather than larger ones.
    Every write is atomic, so an interruption loses no data.
    """

    def __init__(self, spark: SparkSession, path: str, compact_at: float = 0.25):
        self._spark = spark
        self._base = BucketedTable(
            spark, f"{path}/base", EVENT_SCHEMA, key="vehicle_id"
        )
        self._recent = VersionedTable(spark, f"{path}/recent", EVENT_SCHEMA)
        self._compact_at = compact_at

    def create(self, registrations: DataFrame) -> None:
        """Initialize the table from purchases. Does nothing if it is already initialized."""
        if self._base.version() == 0:
            self._base.size_for(registrations)
            purchases = deduplicate_hot_vehicles(build_purchase_events(registrations))
            self._base.write(get_latest_events(purchases, self._base.buckets()))

    def current(self) -> DataFrame:
        """Return the currently registered vehicles with the attributes from their latest event."""
        events = self._overlaid(self._recent.read())
        return events.filter(~F.col("removed")).select(
            "vehicle_id", *DESCRIPTION_COLUMNS, "effective_at"
        )

    def merge(self, updates: DataFrame) -> None:
        """Upsert a batch of updates. Merging is idempotent and independent of batch order."""
        self.apply(self.changes(updates))

    def changes(self, updates: DataFrame) -> DataFrame:
        """Return ``(vehicle_id, before, after)`` for vehicles whose latest event the batch changes.

        ``before`` is null for a new vehicle. The result is checkpointed, so it stays valid after it is applied.
        """
        base, recent = self._base.read(), self._recent.read()
        # Count updates twice because each can match one event in the base table.
        num_partitions = num_sort_partitions(
            self._spark, 2 * updates.count() + recent.count()
        )
        incoming = deduplicate_hot_vehicles(build_update_events(updates))
        updated_ids = prepare_lookup(
            incoming.select("vehicle_id")
            .repartition(num_partitions, "vehicle_id")
            .distinct()
        )
        base, recent = (
            df.join(updated_ids, "vehicle_id", "left_semi") for df in (base, recent)
        )
        existing = base.unionByName(recent).withColumn("stored", F.lit(True))
        events = existing.unionByName(incoming, allowMissingColumns=True).repartition(
            num_partitions, "vehicle_id"
        )
        before_after = events.groupBy("vehicle_id").agg(
            latest_event_agg(F.col("stored")).alias("before"),
            latest_event_agg().alias("after"),
        )
        with override_shuffle_partitions(self._spark, num_partitions):
            return checkpoint(before_after.filter(~F.equal_null("before", "after")))

    def apply(self, changes: DataFrame) -> None:
        """Write the result of :meth:`changes` to the table, compacting if needed."""
        if changes.isEmpty():
            return
        events = self._recent.read().unionByName(
            changes.select("vehicle_id", "after.*")
        )
        self._recent.write(
            get_latest_events(events, num_sort_partitions(self._spark, events.count()))
        )
        if self._recent.size_in_bytes() > self._compact_at * self._base.size_in_bytes():
            self.compact()

    def compact(self) -> None:
        """Merge recent changes into the base table. An interruption leaves them in both tables, which is safe."""
        recent = self._recent.read()
        self._base.write(
            self._overlaid(recent.repartition(self._base.buckets(), "vehicle_id"))
        )
        self._recent.write(recent.limit(0))

    def _overlaid(self, recent: DataFrame) -> DataFrame:
        base = self._base.read()
        if self._recent.version() == 0:
            return base
        return base.join(
            prepare_lookup(recent.select("vehicle_id")), "vehicle_id", "left_anti"
        ).unionByName(recent)


def filter_registered(changes: DataFrame, side: str) -> DataFrame:
    """Return the changed vehicles that are registered on the given ``side``, ``"before"`` or ``"after"``."""
    return changes.select("vehicle_id", f"{side}.*").filter(~F.col("removed"))
