"""Regions derived from the data using connected components, rather than from administrative boundaries."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registry_mart.functions.text import matches_fully
from registry_mart.geo.points import CELL_COLUMNS, assign_grid_cells
from registry_mart.operators.components import (
    connected_components,
    label_components_by_block,
)
from registry_mart.operators.groups import most_frequent, with_group_aggregates
from registry_mart.operators.relational import group_count, require_not_null
from registry_mart.schemas import POSTAL_CODE_PATTERN
from registry_mart.workspace import checkpoint

# Two grid indices are packed into one integer. No index on the 0.01-degree grid exceeds 18,001.
PACKING_OFFSET = 1 << 15
PACKING_SPAN = 1 << 16


def hotspot_regions(registrations: DataFrame, tile_cells: int = 512) -> DataFrame:
    """Label each dense cell of a 0.01-degree grid with its region of adjacent dense cells.

    Two cells are adjacent if and only if they share a corner, so regions are the connected components
    of the graph linking each cell's corners. Each bounded-size square tile is labelled within one task;
    only corners on tile boundaries are then needed to merge regions across tiles.
    """
    cells = group_count(
        assign_grid_cells(registrations, decimals=2), CELL_COLUMNS, "registrations"
    )
    mean_rounded_up = cells.selectExpr(
        "(sum(registrations) + count(*) - 1) div nullif(count(*), 0)"
    ).scalar()
    x, y = F.col("cell_x"), F.col("cell_y")
    dense_cells = checkpoint(
        cells.filter(F.col("registrations") >= mean_rounded_up).withColumns(
            {
                "block": _pack_cell_id(
                    F.floor(x / tile_cells), F.floor(y / tile_cells)
                ),
                "node": _pack_cell_id(x, y),
            }
        )
    )

    corner = F.col("node")
    other_corners = F.explode(
        F.array(corner + 1, corner + PACKING_SPAN, corner + PACKING_SPAN + 1)
    )
    tile_components = label_components_by_block(
        dense_cells.select("block", corner.alias("src"), other_corners.alias("dst"))
    )
    tile_components = checkpoint(
        tile_components.withColumnRenamed("component", "piece")
    )

    corner_x = F.floor(corner / PACKING_SPAN) - PACKING_OFFSET
    corner_y = corner % PACKING_SPAN - PACKING_OFFSET
    boundary_nodes = tile_components.filter(
        (corner_x % tile_cells == 0) | (corner_y % tile_cells == 0)
    )
    merged_components = connected_components(
        boundary_nodes.selectExpr("0 AS block", "node AS src", "piece AS dst")
    )

    labelled_cells = (
        dense_cells.join(tile_components, ["block", "node"])
        .join(
            merged_components.selectExpr("node AS piece", "component"), "piece", "left"
        )
        .select(
            *CELL_COLUMNS,
            "registrations",
            F.coalesce("component", "piece").alias("region")
        )
    )
    min_cell = F.min(F.struct(*CELL_COLUMNS))
    return with_group_aggregates(
        checkpoint(labelled_cells),
        ["region"],
        min_cell["cell_x"].alias("region_x"),
        min_cell["cell_y"].alias("region_y"),
        F.count("*").alias("region_cells"),
        F.sum("registrations").alias("region_registrations"),
    ).drop("region")


def _pack_cell_id(x: Column, y: Column) -> Column:
    return (x.cast("bigint") + PACKING_OFFSET) * PACKING_SPAN + y + PACKING_OFFSET


def find_postal_market_areas(registrations: DataFrame) -> DataFrame:
    """Assign each city to a market area of same-state cities connected by shared postal codes.

    The graph is bipartite, linking cities to postal codes rather than to each other, so a code shared
    by many cities adds one edge per city instead of one per pair.
    """
    valid_postal_code = F.when(
        matches_fully("postal_code", POSTAL_CODE_PATTERN), F.col("postal_code")
    ).alias("postal")
    counts = group_count(
        require_not_null(registrations, ["state", "city"]),
        ["state", "city", valid_postal_code],
    )
    # Prefix city node IDs so they cannot collide with postal codes.
    counts = checkpoint(counts.withColumn("node", F.concat(F.lit("city "), "city")))

    edges = counts.selectExpr(
        "state AS block", "node AS src", "coalesce(postal, node) AS dst"
    )
    areas = connected_components(edges).withColumnRenamed("block", "state")
    cities = counts.groupBy("state", "city", "node").agg(
        F.sum("count").alias("registrations")
    )
    return with_group_aggregates(
        checkpoint(cities.join(areas, ["state", "node"])),
        ["state", "component"],
        most_frequent("city", "registrations").alias("area_city"),
        F.count("*").alias("area_cities"),
        F.sum("registrations").alias("area_registrations"),
    ).drop("node", "component")
