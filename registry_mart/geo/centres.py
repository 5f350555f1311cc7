"""Demand centres: k-means clustering of vehicle locations, run for all states at once.

Lloyd's algorithm needs dozens of iterations, and a full scan of the locations is expensive. The
iterations therefore run on a bounded-size summary per state, and full scans only verify or refine
the result. One or two scans are usually enough.
"""

from functools import reduce

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registry_mart.functions.coordinates import squared_distance
from registry_mart.geo.points import filter_valid_locations
from registry_mart.operators.groups import with_group_aggregates
from registry_mart.operators.joins import prepare_lookup
from registry_mart.operators.kernels import weighted_kmeans
from registry_mart.operators.relational import require_not_null
from registry_mart.workspace import checkpoint

AXES = ("lon", "lat")

# Coordinates are summed as fixed-point integers at this scale, so the result is independent of row order.
UNITS_PER_DEGREE = 10_000

# The summary keeps fine cells that hold at least 1 / MAX_FINE_CELLS of the state's rows and merges the
# rest into coarse cells, of which there are about 260,000 worldwide.
FINE_CELL_DEGREES = 0.02
COARSE_CELL_DEGREES = 0.5
MAX_FINE_CELLS = 20_000

MAX_ITERATIONS = 200


def find_demand_centres(
    registrations: DataFrame, k: int = 5, tolerance: float = 0.01
) -> DataFrame:
    """Return up to ``k`` centres per state, each within ``tolerance`` degrees of its cluster's mean."""
    points = filter_valid_locations(require_not_null(registrations, ["state"])).select(
        "state", *AXES
    )
    centres = _seed_centres(_summarize_by_cell(points), k)
    converged_dfs = []
    for _ in range(MAX_ITERATIONS):
        assignments = _assign_nearest_centre(points, centres, k)
        clusters = checkpoint(_compute_cluster_stats(assignments, k, tolerance))
        converged_dfs.append(clusters.where("settled"))
        unconverged = clusters.where("NOT settled")
        unconverged_count, needs_centre_count = unconverged.agg(
            F.count("*"), F.count_if("lacking")
        ).first()
        if not unconverged_count:
            columns = (
                "state",
                "centre_no",
                "lon AS centre_lon",
                "lat AS centre_lat",
                "count AS registrations",
            )
            return reduce(DataFrame.unionByName, converged_dfs).selectExpr(*columns)
        centres = unconverged.selectExpr(
            "state", *(f"if(adrift, mean_{axis}, {axis}) AS {axis}" for axis in AXES)
        )
        if needs_centre_count:
            centres = centres.unionByName(
                _find_farthest_points(assignments, unconverged.where("lacking"))
            )
    raise RuntimeError(f"The centres did not settle in {MAX_ITERATIONS} passes")


def _sum_aggregates() -> list[Column]:
    axis_sums = (
        F.sum(F.rint(F.col(axis) * UNITS_PER_DEGREE).cast("bigint")).alias(
            f"sum_{axis}"
        )
        for axis in AXES
    )
    return [F.count("*").alias("count"), *axis_sums]


def _with_means(sums: DataFrame) -> DataFrame:
    means = {
        f"mean_{axis}": F.col(f"sum_{axis}") / F.col("count") / UNITS_PER_DEGREE
        for axis in AXES
    }
    return sums.withColumns(means)


def _summarize_by_cell(points: DataFrame) -> DataFrame:
    """Aggregate all of each state's points into weighted cell means, using finer cells in dense areas."""
    fine_cells = points.groupBy(
        "state",
        *(F.floor(F.col(axis) / FINE_CELL_DEGREES).alias(axis) for axis in AXES),
    ).agg(*_sum_aggregates())
    fine_cells = with_group_aggregates(
        checkpoint(fine_cells), ["state"], F.sum("count").alias("in_state")
    )
    is_dense = F.col("count") * MAX_FINE_CELLS >= F.col("in_state")
    merge_factor = F.when(is_dense, 1).otherwise(
        COARSE_CELL_DEGREES / FINE_CELL_DEGREES
    )
    cells = fine_cells.groupBy(
        "state", is_dense, *(F.floor(F.col(axis) / merge_factor) for axis in AXES)
    )
    sums = cells.agg(
        *(F.sum(name).alias(name) for name in ("count", "sum_lon", "sum_lat"))
    )
    return _with_means(sums).select("state", "mean_lon", "mean_lat", "count")


def _seed_centres(summary: DataFrame, k: int) -> DataFrame:
    def fit_kmeans(cells: pd.DataFrame) -> pd.DataFrame:
        cells = cells.sort_values(["mean_lon", "mean_lat", "count"])
        centres = weighted_kmeans(
            cells[["mean_lon", "mean_lat"]].to_numpy(), cells["count"].to_numpy(), k
        )
        return pd.DataFrame(
            {
                "state": cells["state"].iloc[0],
                "lon": centres[:, 0],
                "lat": centres[:, 1],
            }
        )

    return summary.groupBy("state").applyInPandas(
        fit_kmeans, "state string, lon double, lat double"
    )


def _assign_nearest_centre(points: DataFrame, centres: DataFrame, k: int) -> DataFrame:
    """Add each point's nearest ``centre`` and squared distance (``gap``), dropping states with no centres."""
    centres_by_state = centres.groupBy("state").agg(
        F.sort_array(F.collect_list(F.struct(*AXES))).alias("centres")
    )
    point = [F.col(axis) for axis in AXES]
    candidates = [F.get("centres", index) for index in range(k)]
    squared_distances = F.array(
        *(
            squared_distance(point, [candidate[axis] for axis in AXES])
            for candidate in candidates
        )
    )
    return (
        points.join(prepare_lookup(centres_by_state), "state")
        .withColumn("gaps", squared_distances)
        .withColumn("gap", F.array_min("gaps"))
        .withColumn(
            "centre",
            F.element_at("centres", F.array_position("gaps", F.col("gap")).cast("int")),
        )
    )


def _compute_cluster_stats(
    assignments: DataFrame, k: int, tolerance: float
) -> DataFrame:
    """Return statistics for each non-empty cluster and whether its state has converged (``settled``).

    A state has not converged if any centre is too far from its cluster's mean (``adrift``), or if it
    has fewer than ``k`` centres while a cluster still contains distinct points (``lacking``).
    """
    has_distinct_points = (F.min("lon") < F.max("lon")) | (F.min("lat") < F.max("lat"))
    centre_cols = [F.col(f"centre.{axis}").alias(f"centre_{axis}") for axis in AXES]
    sums = assignments.groupBy("state", *centre_cols).agg(
        *_sum_aggregates(), has_distinct_points.alias("varied")
    )
    clusters = _with_means(sums).withColumnsRenamed(
        {f"centre_{axis}": axis for axis in AXES}
    )

    centre_shift = F.hypot(
        F.col("lon") - F.col("mean_lon"), F.col("lat") - F.col("mean_lat")
    )
    exceeds_tolerance = centre_shift > max(tolerance - 1 / UNITS_PER_DEGREE, 0.0)
    state_window = Window.partitionBy("state")
    needs_centre = (F.count("*").over(state_window) < k) & F.bool_or("varied").over(
        state_window
    )
    return clusters.withColumns(
        {
            "centre_no": F.row_number().over(state_window.orderBy(*AXES)),
            "adrift": exceeds_tolerance,
            "lacking": needs_centre,
            "settled": ~needs_centre & ~F.bool_or(exceeds_tolerance).over(state_window),
        }
    )


def _find_farthest_points(assignments: DataFrame, states: DataFrame) -> DataFrame:
    """Return the point farthest from its centre in each of ``states``, as the best seed for a new centre."""
    farthest = assignments.groupBy("state").agg(
        F.max(F.struct("gap", *AXES)).alias("point")
    )
    return farthest.select("state", "point.lon", "point.lat").join(
        states, "state", "left_semi"
    )
