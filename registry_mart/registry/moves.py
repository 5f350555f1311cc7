"""Vehicle flows between locations, from moves and resales."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from registry_mart.operators.groups import with_group_aggregates
from registry_mart.operators.pagerank import pagerank
from registry_mart.operators.relational import group_count, has_values
from registry_mart.operators.sequences import KeyedWindow, apply_ordered_window
from registry_mart.registry.events import EVENT_ORDER
from registry_mart.workspace import checkpoint


def extract_vehicle_moves(
    events: DataFrame, location_columns: Sequence[str]
) -> DataFrame:
    """Return ``(vehicle_id, origin, destination)`` for consecutive events in different known locations.

    Two events separated by a removal or an unknown location do not count as a move.
    """

    def find_location_changes(df: DataFrame, window: KeyedWindow) -> DataFrame:
        df = window.previous(df, "origin", F.col("destination"))
        return df.filter(F.col("origin") != F.col("destination"))

    destination = F.when(
        ~F.col("removed") & has_values(events, location_columns),
        F.struct(*location_columns),
    )
    location_events = events.select(
        "vehicle_id", *EVENT_ORDER, destination.alias("destination")
    )
    moves = apply_ordered_window(
        location_events, "vehicle_id", EVENT_ORDER, find_location_changes
    )
    return moves.select("vehicle_id", "origin", "destination")


def compute_interstate_flows(events: DataFrame) -> DataFrame:
    """Compute moves, distinct vehicles, net moves and outflow share for each origin-destination state pair."""
    flows = (
        extract_vehicle_moves(events, ["state"])
        .groupBy(
            F.col("origin.state").alias("from_state"),
            F.col("destination.state").alias("to_state"),
        )
        .agg(
            F.count("*").alias("moves"),
            F.count_distinct("vehicle_id").alias("vehicles"),
        )
    )
    pair_window = Window.partitionBy(
        F.least("from_state", "to_state"), F.greatest("from_state", "to_state")
    )
    return with_group_aggregates(
        checkpoint(flows), ["from_state"], F.sum("moves").alias("outflow")
    ).select(
        *flows.columns,
        (2 * F.col("moves") - F.sum("moves").over(pair_window)).alias("net_moves"),
        (F.col("moves") / F.col("outflow")).alias("outflow_share"),
    )


def compute_county_pagerank(events: DataFrame) -> DataFrame:
    """Compute each county's inbound and outbound moves and its PageRank ``score`` in the move graph."""
    route_counts = group_count(
        extract_vehicle_moves(events, ["state", "county"]),
        ["origin", "destination"],
        "weight",
    )
    edges = checkpoint(
        route_counts.selectExpr(
            "to_json(origin) AS src", "to_json(destination) AS dst", "weight"
        )
    )
    degrees = (
        edges.selectExpr(
            "stack(2, dst, weight, 0L, src, 0L, weight) AS (node, arriving, leaving)"
        )
        .groupBy("node")
        .agg(F.sum("arriving").alias("moves_in"), F.sum("leaving").alias("moves_out"))
    )
    return (
        degrees.join(pagerank(edges), "node")
        .withColumn("place", F.from_json("node", "state string, county string"))
        .select("place.*", "moves_in", "moves_out", "score")
    )
