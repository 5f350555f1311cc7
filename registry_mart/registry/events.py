"""A common event schema for purchases and updates.

A vehicle's events are ordered by effective time (nulls first), then purchases before updates, then
by ID. Arrival time is ignored, so late-arriving and duplicate rows are handled safely.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registry_mart.operators.groups import top_per_group
from registry_mart.operators.relational import empty_as_null
from registry_mart.operators.sequences import find_hot_keys
from registry_mart.schemas import DESCRIPTION_COLUMNS, DESCRIPTION_SCHEMA

EVENT_ORDER = ("effective_at", "is_update", "event_id")
EVENT_FIELDS = (*EVENT_ORDER, "removed", *DESCRIPTION_COLUMNS)
EVENT_SCHEMA = f"""
    vehicle_id bigint, effective_at timestamp, is_update boolean, event_id bigint, removed boolean,
    {DESCRIPTION_SCHEMA}"""


def build_purchase_events(registrations: DataFrame) -> DataFrame:
    order_exprs = (
        "registered_at AS effective_at",
        "false AS is_update",
        "record_id AS event_id",
    )
    return _to_events(registrations, *order_exprs, "false AS removed")


def build_update_events(updates: DataFrame) -> DataFrame:
    order_exprs = (
        "changed_at AS effective_at",
        "true AS is_update",
        "update_id AS event_id",
    )
    return _to_events(updates, *order_exprs, "change_kind <=> 'remove' AS removed")


def _to_events(raw: DataFrame, *exprs: str) -> DataFrame:
    return empty_as_null(
        raw.selectExpr("vehicle_id", *exprs, *DESCRIPTION_COLUMNS, "received_at")
    )


def build_vehicle_events(registrations: DataFrame, updates: DataFrame) -> DataFrame:
    return build_purchase_events(registrations).unionByName(
        build_update_events(updates)
    )


def latest_event_agg(condition: Column | None = None) -> Column:
    """Return an aggregate for the latest event matching ``condition``, as a struct of :data:`EVENT_FIELDS`.

    Partial aggregation emits one event per vehicle per task, so hot keys add no shuffle cost.
    """
    event = F.struct(*EVENT_FIELDS)
    return F.max(event if condition is None else F.when(condition, event))


def get_latest_events(events: DataFrame, num_partitions: int) -> DataFrame:
    """Return the latest event for each vehicle, including removals.

    Events are repartitioned by vehicle first; otherwise Spark would sort each whole input partition, which can
    hold millions of rows. If ``vehicle_id`` may be skewed, call :func:`deduplicate_hot_vehicles` beforehand.
    """
    partitioned = events.select("vehicle_id", *EVENT_FIELDS).repartition(
        num_partitions, "vehicle_id"
    )
    latest_first = [F.desc_nulls_last(name) for name in EVENT_ORDER]
    return top_per_group(partitioned, ["vehicle_id"], latest_first, 1).drop("rank_no")


def deduplicate_hot_vehicles(events: DataFrame) -> DataFrame:
    """Keep only the latest event of vehicles with too many events for one task, and all events of the rest."""
    events = events.select("vehicle_id", *EVENT_FIELDS)
    hot_keys = find_hot_keys(events, "vehicle_id")
    if not hot_keys:
        return events
    is_hot = F.col("vehicle_id").isin(hot_keys).eqNullSafe(True)
    deduplicated = (
        events.filter(is_hot)
        .groupBy("vehicle_id")
        .agg(latest_event_agg().alias("last"))
    )
    return events.filter(~is_hot).unionByName(
        deduplicated.select("vehicle_id", "last.*")
    )
