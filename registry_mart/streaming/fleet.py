"""Live vehicle counts from the update feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from registry_mart.registry.current import RegistryTable, filter_registered
from registry_mart.schemas import BATTERY, table_columns
from registry_mart.sources.versioned import VersionedTable
from registry_mart.streaming.runtime import (
    AVAILABLE_NOW_OPTIONS,
    StreamOptions,
    apply_count_deltas,
)

CITY_KEYS = ("state", "city")
FLEET_SCHEMA = "state string, city string, vehicles bigint, battery_vehicles bigint"


class LiveFleetStream:
    """Incrementally updates the registry table and the vehicle counts per city.

    For each changed vehicle, a batch decrements the count of its old city and increments that of its
    new city, so the full fleet is aggregated only once.
    """

    FEEDS = {"registration_updates": table_columns("registration_updates")}

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.registry = RegistryTable(spark, f"{folder}/registry")
        self._counts = VersionedTable(spark, f"{folder}/counts", FLEET_SCHEMA)

    def create(self, registrations: DataFrame) -> None:
        """Initialize the registry and counts from the registrations, unless already initialized."""
        self.registry.create(registrations)
        if self._counts.version() == 0:
            apply_count_deltas(
                self._counts, 0, _counted(self.registry.current(), 1), CITY_KEYS
            )

    def start(
        self, updates: DataFrame, options: StreamOptions = AVAILABLE_NOW_OPTIONS
    ) -> StreamingQuery:
        if self._counts.version() == 0:
            raise RuntimeError(
                f"{self.folder} has not been created from the registrations yet"
            )
        return options.start(
            self.spark, updates.writeStream.foreachBatch(self._take_in), self.folder
        )

    def _take_in(self, updates: DataFrame, batch_id: int) -> None:
        """Apply one batch. Counts are updated first because updating the registry overwrites the old cities."""
        changes = self.registry.changes(updates)
        before_df = filter_registered(changes, "before")
        after_df = filter_registered(changes, "after")
        apply_count_deltas(
            self._counts,
            batch_id + 1,
            _counted(before_df, -1).unionByName(_counted(after_df, 1)),
            CITY_KEYS,
        )
        self.registry.apply(changes)

    def result(self) -> DataFrame:
        return self._counts.read()


def _counted(vehicles: DataFrame, sign: int) -> DataFrame:
    battery_delta = F.when(F.col("electric_vehicle_type") == BATTERY, sign).otherwise(0)
    return vehicles.select(
        *CITY_KEYS,
        F.lit(sign).alias("vehicles"),
        battery_delta.alias("battery_vehicles"),
    )
