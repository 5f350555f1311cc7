"""Spatial joins between registrations and nearby reference points.

Both analyses index the reference points by the grid cells they can match and use the cell as the
join key, so each registration is compared with only a few nearby candidates.
"""

import math
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registry_mart.functions.coordinates import (
    LATITUDE_PATTERN,
    LONGITUDE_PATTERN,
    km_to_chord,
    squared_chord_to_km,
    squared_distance,
    unit_vector,
)
from registry_mart.functions.text import matches_fully
from registry_mart.geo.points import CELL_COLUMNS, filter_valid_locations
from registry_mart.operators.joins import prepare_lookup
from registry_mart.operators.quantiles import exact_quantiles
from registry_mart.operators.relational import require_not_null
from registry_mart.workspace import checkpoint, checkpoint_to_parquet

AXES = ("x", "y", "z")
CUBE_COLUMNS = [f"cube_{axis}" for axis in AXES]
MEDIAN_BUCKET_DEGREES = 0.01

# The nearest-state candidate map starts as one global cell and is refined to each of these cell sizes.
MAP_CELL_DEGREES = (12, 2)


def compute_city_centres(points: DataFrame) -> DataFrame:
    """Return each city's count of located registrations and their median longitude and latitude."""
    city_key, axes = ["state", "city"], ["lon", "lat"]
    unpivoted = require_not_null(points, city_key).unpivot(
        city_key, axes, "axis", "degrees"
    )
    medians = exact_quantiles(
        unpivoted,
        [*city_key, "axis"],
        "degrees",
        {"median": Fraction(1, 2)},
        MEDIAN_BUCKET_DEGREES,
    )
    centre_cols = (
        F.max(F.when(F.col("axis") == axis, F.col("median"))).alias(f"centre_{axis}")
        for axis in axes
    )
    return medians.groupBy(*city_key).agg(
        F.max("n").alias("registrations"), *centre_cols
    )


def compute_city_catchments(
    registrations: DataFrame, radius_km: float = 10.0
) -> DataFrame:
    """Count the registrations within ``radius_km`` of each city's centre, in total and from that city."""
    points = checkpoint_to_parquet(
        filter_valid_locations(registrations).select("state", "city", "lon", "lat")
    )
    centres = checkpoint(
        compute_city_centres(points).withColumn(
            "centre_id", F.monotonically_increasing_id()
        )
    )

    # Divide space into cubes one radius wide and replicate each centre to every cube within its radius.
    chord_radius = km_to_chord(radius_km)
    centre_cubes = centres.withColumns(
        _position_columns("centre", "centre_lon", "centre_lat")
    )
    closest_point = []
    for coordinate, cube_col in zip(_axis_columns("centre"), CUBE_COLUMNS):
        centre_index = _cube_index(coordinate, chord_radius)
        centre_cubes = centre_cubes.withColumn(
            cube_col,
            F.explode(F.array(centre_index - 1, centre_index, centre_index + 1)),
        )
        closest_point.append(
            F.least(
                F.greatest(F.col(cube_col) * chord_radius, coordinate),
                (F.col(cube_col) + 1) * chord_radius,
            )
        )
    centre_cubes = centre_cubes.filter(
        squared_distance(_axis_columns("centre"), closest_point) <= chord_radius**2
    )

    is_same_city = (F.col("filed_state") == F.col("state")) & (
        F.col("filed_city") == F.col("city")
    )
    counts = (
        points.withColumnsRenamed({"state": "filed_state", "city": "filed_city"})
        .withColumns(_position_columns("point", "lon", "lat"))
        .withColumns(
            {
                cube_col: _cube_index(coordinate, chord_radius)
                for coordinate, cube_col in zip(_axis_columns("point"), CUBE_COLUMNS)
            }
        )
        .join(
            prepare_lookup(
                centre_cubes.drop("registrations", "centre_lon", "centre_lat")
            ),
            CUBE_COLUMNS,
        )
        .filter(
            squared_distance(_axis_columns("point"), _axis_columns("centre"))
            <= chord_radius**2
        )
        .groupBy("centre_id")
        .agg(F.count("*").alias("nearby"), F.count_if(is_same_city).alias("nearby_own"))
    )
    return (
        centres.join(counts, "centre_id", "left")
        .drop("centre_id")
        .fillna(0, ["nearby", "nearby_own"])
    )


def count_by_nearest_state(
    registrations: DataFrame, population: DataFrame
) -> DataFrame:
    """Count registrations by registered state and the state with the nearest reference point."""

    def build_sort_key(site: Column) -> Column:
        squared_chord = squared_distance(
            _axis_columns("point"), [site[f"site_{axis}"] for axis in AXES]
        )
        return F.struct(squared_chord.alias("gap"), site["name"].alias("name"))

    cell_size = MAP_CELL_DEGREES[-1]
    cell_cols = {
        "cell_x": F.least(
            F.floor((F.col("lon") + 180) / cell_size).cast("int"),
            F.lit(360 // cell_size - 1),
        ),
        "cell_y": F.least(
            F.floor((F.col("lat") + 90) / cell_size).cast("int"),
            F.lit(180 // cell_size - 1),
        ),
    }
    distance_km = squared_chord_to_km(F.col("nearest.gap"))
    return (
        filter_valid_locations(registrations)
        .withColumns({**cell_cols, **_position_columns("point", "lon", "lat")})
        .join(
            prepare_lookup(_build_candidate_map(_extract_state_points(population))),
            CELL_COLUMNS,
        )
        .withColumn("nearest", F.array_min(F.transform("candidates", build_sort_key)))
        .groupBy("state", F.col("nearest.name").alias("nearest_state_name"))
        .agg(
            F.count("*").alias("registrations"),
            F.avg(distance_km).alias("mean_km"),
            F.max(distance_km).alias("max_km"),
        )
    )


def _extract_state_points(population: DataFrame) -> DataFrame:
    """Return one site per distinct valid point, keeping the lexicographically smallest state ``name``."""
    has_valid_coordinates = matches_fully("lon", LONGITUDE_PATTERN) & matches_fully(
        "lat", LATITUDE_PATTERN
    )
    position_cols = _position_columns(
        "site", F.col("lon").try_cast("double"), F.col("lat").try_cast("double")
    )
    sites = (
        require_not_null(population, ["state_name"])
        .filter(has_valid_coordinates)
        .withColumns(position_cols)
    )
    return sites.groupBy(*position_cols).agg(F.min("state_name").alias("name"))


def _build_candidate_map(sites: DataFrame) -> DataFrame:
    """Map every global grid cell to the sites (``candidates``) that could be nearest to a point in it.

    Each refinement subdivides the cells and finds the site nearest to each cell's centre. Any other
    site is pruned if the bisecting plane between the two does not intersect the cell.
    """
    cells = sites.withColumns({axis: F.lit(0) for axis in CELL_COLUMNS})
    parent_sizes = 360, 180
    for cell_size in MAP_CELL_DEGREES:
        for axis, parent_size in zip(CELL_COLUMNS, parent_sizes):
            first_child = F.col(axis) * (parent_size // cell_size)
            cells = cells.withColumn(
                axis,
                F.explode(
                    F.sequence(first_child, first_child + parent_size // cell_size - 1)
                ),
            )
        parent_sizes = cell_size, cell_size
        cell_centre = unit_vector(
            (F.col("cell_x") + 0.5) * cell_size - 180,
            (F.col("cell_y") + 0.5) * cell_size - 90,
        )
        cells = cells.select(
            *sites.columns,
            *CELL_COLUMNS,
            squared_distance(_axis_columns("site"), cell_centre).alias("gap"),
        )
        cells = cells.withColumn(
            "best",
            F.min(F.struct("gap", *sites.columns)).over(
                Window.partitionBy(*CELL_COLUMNS)
            ),
        )
        distance_to_best = F.sqrt(
            squared_distance(_axis_columns("site"), _axis_columns("best.site"))
        )
        diagonal = math.radians(cell_size) * math.sqrt(2)
        cells = cells.filter(
            F.col("gap") - F.col("best.gap") <= diagonal * distance_to_best + 1e-12
        )
    return cells.groupBy(*CELL_COLUMNS).agg(
        F.collect_list(F.struct(*sites.columns)).alias("candidates")
    )


def _position_columns(
    prefix: str, lon: Column | str, lat: Column | str
) -> dict[str, Column]:
    # Keep these non-nullable, or a join would infer a null filter that re-parses every point several times.
    return {
        f"{prefix}_{axis}": F.coalesce(value, F.lit(0.0))
        for axis, value in zip(AXES, unit_vector(lon, lat))
    }


def _cube_index(coordinate: Column, width: float) -> Column:
    return F.floor(coordinate * (1 / width))


def _axis_columns(prefix: str) -> list[Column]:
    return [F.col(f"{prefix}_{axis}") for axis in AXES]
