"""Density and coverage analyses on a 0.1-degree grid.

Neighbourhood totals are computed without a self-join: each cell's count is exploded to the 3x3 block
centred on it, then aggregated by target cell. Only occupied target cells are kept.
"""

from collections.abc import Iterator, Sequence
from itertools import islice

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from registry_mart.geo.points import CELL_COLUMNS, assign_grid_cells
from registry_mart.operators.groups import most_frequent
from registry_mart.operators.relational import group_count, count_desc_order
from registry_mart.session import create_local_dataframe

SOURCE_CELL_COLUMNS = ("sender_x", "sender_y")
SITE_SCHEMA = (
    "site_no int, cell_x int, cell_y int, newly_covered bigint, covered_share double"
)

# Two sites overlap only if they are at most two cells apart, that is, within a 5x5 block.
MAX_OVERLAPPING_SITES = 25


def build_density_map(registrations: DataFrame) -> DataFrame:
    """Return the registration count, neighbourhood total and top manufacturer for each occupied cell."""
    make_counts = group_count(
        assign_grid_cells(registrations, decimals=1),
        [*CELL_COLUMNS, F.lower("make").alias("make")],
    )
    cells = make_counts.groupBy(*CELL_COLUMNS).agg(
        F.sum("count").alias("rows"), most_frequent("make", "count").alias("make")
    )
    top_manufacturer = F.max(F.when(F.col("is_own"), F.col("make"))).alias(
        "top_manufacturer"
    )
    return _aggregate_neighbourhoods(cells, top_manufacturer)


def select_coverage_sites(registrations: DataFrame, num_sites: int = 20) -> DataFrame:
    """Greedily select the cells whose neighbourhoods add the most uncovered registrations.

    Each selection lowers the marginal gain of at most 25 candidates, so every selected site is among
    the top ``25 * num_sites`` by initial gain. Spark computes that shortlist; selecting from it on the
    driver gives the exact greedy result with no further scans.
    """
    cells = group_count(
        assign_grid_cells(registrations, decimals=1), CELL_COLUMNS, "rows"
    )
    candidates = (
        _aggregate_neighbourhoods(
            cells,
            F.collect_list(F.struct(*SOURCE_CELL_COLUMNS, "rows")).alias("covers"),
        )
        .withColumn("total", cells.agg(F.sum("rows")).scalar())
        .orderBy(*count_desc_order(CELL_COLUMNS, "neighbourhood"))
        .take(MAX_OVERLAPPING_SITES * num_sites)
    )
    selected_sites, covered_count = [], 0
    for site_no, (site, gain) in enumerate(
        islice(_iter_greedy_sites(candidates), num_sites), start=1
    ):
        covered_count += gain
        selected_sites.append(
            (site_no, site.cell_x, site.cell_y, gain, covered_count / site.total)
        )
    return create_local_dataframe(
        registrations.sparkSession, selected_sites, SITE_SCHEMA
    )


def _iter_greedy_sites(candidates: Sequence[Row]) -> Iterator[tuple[Row, int]]:
    """Yield ``(site, marginal gain)`` in greedy order until no candidate adds coverage."""
    covered_cells: set[Row] = set()

    def marginal_gain(site: Row) -> int:
        return sum(cell.rows for cell in site.covers if cell not in covered_cells)

    while candidates := [site for site in candidates if marginal_gain(site)]:
        best_site = min(
            candidates,
            key=lambda site: (-marginal_gain(site), site.cell_x, site.cell_y),
        )
        yield best_site, marginal_gain(best_site)
        covered_cells.update(best_site.covers)


def _aggregate_neighbourhoods(cells: DataFrame, *aggregates: Column) -> DataFrame:
    """Return each occupied cell's count, plus the total and ``aggregates`` over its 3x3 neighbourhood."""
    exploded = cells.withColumnsRenamed(dict(zip(CELL_COLUMNS, SOURCE_CELL_COLUMNS)))
    for axis, source_index in zip(CELL_COLUMNS, map(F.col, SOURCE_CELL_COLUMNS)):
        exploded = exploded.withColumn(
            axis, F.explode(F.array(source_index - 1, source_index, source_index + 1))
        )
    return (
        exploded.withColumn("is_own", F.expr("cell_x = sender_x AND cell_y = sender_y"))
        .groupBy(*CELL_COLUMNS)
        .agg(
            F.max(F.when(F.col("is_own"), F.col("rows"))).alias("registrations"),
            F.sum("rows").alias("neighbourhood"),
            *aggregates,
        )
        .filter(F.isnotnull("registrations"))
    )
