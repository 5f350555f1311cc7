"""Historical and point-in-time views of the registry."""

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from registry_mart.functions.calendar import month_sequence, utc_month_start
from registry_mart.functions.text import concat_matching_names
from registry_mart.operators.joins import prepare_lookup
from registry_mart.operators.sequences import KeyedWindow, apply_ordered_window
from registry_mart.registry.events import EVENT_ORDER, latest_event_agg
from registry_mart.schemas import DESCRIPTION_COLUMNS
from registry_mart.sources.tables import received_before

LOCATION_COLUMNS = ("state", "county", "city")
MIN_DATE_SQL = "DATE '0000-01-01'"


def build_location_history(events: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each vehicle's location, with version numbers and validity intervals."""

    def assign_versions(df: DataFrame, window: KeyedWindow) -> DataFrame:
        changes = window.previous(df, "earlier", F.col("place")).filter(
            ~F.equal_null("place", "earlier")
        )
        changes = window.following(changes, "ending", F.struct("effective_at"))
        return window.running_sum(
            changes, "version_no", F.isnotnull("place").cast("int")
        )

    location = F.when(~F.col("removed"), F.struct(*LOCATION_COLUMNS)).alias("place")
    changes = apply_ordered_window(
        events.select("vehicle_id", *EVENT_ORDER, location),
        "vehicle_id",
        EVENT_ORDER,
        assign_versions,
    )
    return changes.filter(F.isnotnull("place")).select(
        "vehicle_id",
        F.col("version_no").cast("int").alias("version_no"),
        "place.*",
        F.col("effective_at").alias("valid_from"),
        F.col("ending.effective_at").alias("valid_to"),
        F.isnull("ending").alias("is_current"),
    )


def diff_snapshots(
    events: DataFrame, old_cutoff: datetime, new_cutoff: datetime
) -> DataFrame:
    """Return the vehicles added, removed or changed between snapshots at two ``received_at`` cutoffs.

    Only vehicles with an event received between the cutoffs can differ. As long as their IDs fit in a
    broadcast, the other vehicles are not shuffled. One aggregation computes both snapshots, avoiding a join.
    """
    cutoffs = {"old": old_cutoff, "new": new_cutoff}
    received = events.filter(received_before(max(cutoffs.values())))
    updated_ids = prepare_lookup(
        received.filter(~received_before(min(cutoffs.values())))
        .select("vehicle_id")
        .distinct()
    )
    snapshots = (
        received.join(updated_ids, "vehicle_id", "left_semi")
        .groupBy("vehicle_id")
        .agg(
            *(
                latest_event_agg(received_before(cutoff)).alias(side)
                for side, cutoff in cutoffs.items()
            )
        )
        .withColumns(
            {side: F.when(~F.col(f"{side}.removed"), F.col(side)) for side in cutoffs}
        )
    )
    in_old = F.isnotnull("old")
    in_new = F.isnotnull("new")
    changed_columns = concat_matching_names(
        {
            name: ~F.equal_null(f"old.{name}", f"new.{name}")
            for name in DESCRIPTION_COLUMNS
        }
    )
    change_type = (
        F.when(in_new & ~in_old, "added")
        .when(in_old & ~in_new, "removed")
        .when(F.isnotnull("changed_columns"), "changed")
    )
    return (
        snapshots.withColumn(
            "changed_columns", F.when(in_old & in_new, changed_columns)
        )
        .select(
            "vehicle_id",
            change_type.alias("difference"),
            "changed_columns",
            F.col("old.state").alias("old_state"),
            F.col("new.state").alias("new_state"),
        )
        .filter(F.isnotnull("difference"))
    )


def month_end_fleet(events: DataFrame) -> DataFrame:
    """Return the month-end vehicle count and number of arrivals for each state and month.

    Fleet size is a running sum of each state's monthly arrivals minus departures, which avoids
    exploding the data to one row per vehicle per month.
    """

    def find_month_end_changes(df: DataFrame, window: KeyedWindow) -> DataFrame:
        last_in_month = window.following(df, "next_month", F.col("month")).filter(
            ~F.equal_null("month", "next_month")
        )
        return window.previous(last_in_month, "origin", F.col("place")).filter(
            ~F.equal_null("place", "origin")
        )

    # The struct distinguishes a registered vehicle with a null state from an unregistered vehicle.
    location = F.when(~F.col("removed"), F.struct("state")).alias("place")
    month = F.coalesce(utc_month_start("effective_at"), F.expr(MIN_DATE_SQL)).alias(
        "month"
    )
    location_events = events.select("vehicle_id", *EVENT_ORDER, location, month)
    flows = (
        apply_ordered_window(
            location_events, "vehicle_id", EVENT_ORDER, find_month_end_changes
        )
        .selectExpr("month", "stack(2, place, 1, origin, -1) AS (affected, step)")
        .filter(F.isnotnull("affected"))
        .groupBy(F.col("affected.state").alias("state"), "month")
        .agg(F.sum("step").alias("net"), F.count_if(F.col("step") > 0).alias("arrived"))
    )

    state_window = Window.partitionBy("state").orderBy("month")
    time_range = events.agg(
        F.struct(
            F.min("effective_at").alias("first"), F.max("effective_at").alias("last")
        )
    )
    intervals = flows.withColumn("span", time_range.scalar()).withColumns(
        {
            "vehicles": F.sum("net").over(state_window),
            "since": F.greatest("month", utc_month_start("span.first")),
            "until": F.coalesce(
                F.add_months(F.lead("month").over(state_window), -1),
                utc_month_start("span.last"),
            ),
        }
    )
    arrivals = F.when(
        F.col("month_start") == F.col("month"), F.col("arrived")
    ).otherwise(0)
    return (
        intervals.filter(F.col("vehicles") > 0)
        .withColumn("month_start", F.explode(month_sequence("since", "until")))
        .select("month_start", "state", "vehicles", arrivals.alias("arrivals"))
    )
