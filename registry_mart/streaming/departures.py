"""Detect vehicles that leave their state's registry shortly after purchase.

A purchase and a change must match however late either arrives, so a stream-stream join could never
evict state and would hold every purchase on the executors. Instead, the required columns are
appended to Parquet, and each batch reads only the period partitions that its rows can match.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from registry_mart.functions.calendar import MICROS_PER_HOUR, micros_between
from registry_mart.operators.joins import prepare_lookup
from registry_mart.operators.relational import empty_as_null, group_count
from registry_mart.plans.cleaning import filter_dated_purchases
from registry_mart.schemas import REGISTRATION_REQUIRED, column_names
from registry_mart.session import run_concurrently
from registry_mart.streaming.periods import (
    PeriodPartitionedDataset,
    get_distinct_periods,
)
from registry_mart.streaming.runtime import (
    AVAILABLE_NOW_OPTIONS,
    BatchPartitionedDataset,
    StreamOptions,
)

JOIN_KEYS = ["vehicle_id", "period"]
PURCHASES_PER_SALT = 64

PURCHASE_SCHEMA = "record_id bigint, vehicle_id bigint, period bigint, state string, registered_at timestamp"
CHANGE_SCHEMA = """
    update_id bigint, vehicle_id bigint, period bigint, new_state string, change_kind string, changed_at timestamp"""
DEPARTURE_SCHEMA = """
    record_id bigint, update_id bigint, vehicle_id bigint, state string, new_state string, change_kind string,
    registered_at timestamp, changed_at timestamp"""


class EarlyDepartureStream:
    """Appends a row for each removal or out-of-state move and each purchase it follows within ``within_hours``."""

    FEEDS = {
        "registrations": (
            "record_id",
            "vehicle_id",
            *REGISTRATION_REQUIRED,
            "registered_at",
        ),
        "registration_updates": (
            "update_id",
            "vehicle_id",
            "change_kind",
            "state",
            "changed_at",
        ),
    }

    def __init__(self, spark: SparkSession, folder: str, within_hours: int = 720):
        self.spark = spark
        self.folder = folder
        self.within_hours = within_hours
        self._purchases = PeriodPartitionedDataset(
            spark, f"{folder}/purchases", PURCHASE_SCHEMA
        )
        self._changes = PeriodPartitionedDataset(
            spark, f"{folder}/changes", CHANGE_SCHEMA
        )
        self._departures = BatchPartitionedDataset(
            spark, f"{folder}/departures", DEPARTURE_SCHEMA
        )

    def start(
        self,
        registrations: DataFrame,
        updates: DataFrame,
        options: StreamOptions = AVAILABLE_NOW_OPTIONS,
    ) -> StreamingQuery:
        purchases = filter_dated_purchases(registrations).withColumn(
            "period", self._period("registered_at")
        )
        is_removal = F.col("change_kind").eqNullSafe("remove")
        changes = (
            empty_as_null(updates)
            .filter(is_removal | F.isnotnull("state"))
            .withColumns(
                {
                    "period": self._period("changed_at"),
                    "new_state": F.when(~is_removal, F.col("state")),
                }
            )
        )
        events = purchases.select(*column_names(PURCHASE_SCHEMA)).unionByName(
            changes.select(*column_names(CHANGE_SCHEMA)), allowMissingColumns=True
        )
        return options.start(
            self.spark, events.writeStream.foreachBatch(self._take_in), self.folder
        )

    def result(self) -> DataFrame:
        return self._departures.read()

    def _period(self, timestamp_col: str) -> Column:
        return F.floor(F.unix_seconds(timestamp_col) / (self.within_hours * 3600))

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        """Deduplicate and store the batch, then join it to the other side's history so each pair is emitted once."""
        periods = get_distinct_periods(batch_df)
        new_purchases, new_changes = run_concurrently(
            self.spark,
            lambda: self._purchases.write_unseen(
                batch_id,
                batch_df.filter(F.isnotnull("record_id")),
                "record_id",
                periods,
            ),
            lambda: self._changes.write_unseen(
                batch_id,
                batch_df.filter(F.isnotnull("update_id")),
                "update_id",
                periods,
            ),
        )
        old_purchases = self._purchases.earlier(
            batch_id, periods | {period - 1 for period in periods}
        )
        old_changes = self._changes.earlier(
            batch_id, periods | {period + 1 for period in periods}
        )
        matches = run_concurrently(
            self.spark,
            lambda: departures(
                new_purchases, new_changes.unionByName(old_changes), self.within_hours
            ),
            lambda: departures(old_purchases, new_changes, self.within_hours),
        )
        self._departures.write(batch_id, matches[0].union(matches[1]))


def departures(
    purchases: DataFrame, changes: DataFrame, within_hours: int
) -> DataFrame:
    """Join each removal or out-of-state move to the vehicle's purchases in the preceding ``within_hours``.

    Matching purchases fall in the change's period or the previous one. A few input rows for one vehicle
    can produce many output rows, a form of skew that adaptive query execution does not detect. Purchases
    with a hot join key are therefore salted, and the corresponding changes are replicated for each salt.
    """
    candidates = changes.withColumn(
        "period", F.explode(F.array(F.col("period") - 1, "period"))
    )
    hot_keys = group_count(purchases, JOIN_KEYS).filter(
        F.col("count") > PURCHASES_PER_SALT
    )
    pairs = (
        purchases.join(candidates, JOIN_KEYS)
        if hot_keys.isEmpty()
        else _salted_join(purchases, candidates, hot_keys)
    )
    is_in_window = micros_between("registered_at", "changed_at").between(
        0, within_hours * MICROS_PER_HOUR
    )
    return pairs.filter(is_in_window & ~F.equal_null("state", "new_state")).select(
        *column_names(DEPARTURE_SCHEMA)
    )


def _salted_join(
    purchases: DataFrame, changes: DataFrame, hot_keys: DataFrame
) -> DataFrame:
    salt_lookup = prepare_lookup(
        hot_keys.select(
            *JOIN_KEYS, F.ceil(F.col("count") / PURCHASES_PER_SALT).alias("salts")
        )
    )
    num_salts = F.coalesce("salts", F.lit(1))
    replicated = changes.join(salt_lookup, JOIN_KEYS, "left").withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    salted = purchases.join(salt_lookup, JOIN_KEYS, "left").withColumn(
        "salt", F.pmod(F.xxhash64("record_id"), num_salts)
    )
    # An explicit partition count stops adaptive query execution from coalescing the small partitions.
    num_partitions = purchases.sparkSession.sparkContext.defaultParallelism
    return salted.repartition(num_partitions, *JOIN_KEYS, "salt").join(
        replicated, [*JOIN_KEYS, "salt"]
    )
