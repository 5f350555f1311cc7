"""Parsing of registration locations into coordinates and grid cells."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_mart.functions.coordinates import (
    LATITUDE_PATTERN,
    LONGITUDE_PATTERN,
    grid_index,
)
from registry_mart.functions.text import matches_fully
from registry_mart.operators.relational import empty_as_null

POINT = rf"POINT \({LONGITUDE_PATTERN} {LATITUDE_PATTERN}\)"
CELL_COLUMNS = ["cell_x", "cell_y"]


def filter_valid_locations(registrations: DataFrame) -> DataFrame:
    """Keep registrations with a well-formed, in-range WKT point and add ``lon`` and ``lat`` columns."""
    coordinate_text_cols = {
        "lon_text": F.substring_index(
            F.substring_index("vehicle_location", " ", 2), "(", -1
        ),
        "lat_text": F.substring_index(
            F.substring_index("vehicle_location", " ", -1), ")", 1
        ),
    }
    return (
        empty_as_null(registrations.filter(matches_fully("vehicle_location", POINT)))
        .withColumns(coordinate_text_cols)
        .withColumns(
            {axis: F.col(f"{axis}_text").try_cast("double") for axis in ("lon", "lat")}
        )
    )


def assign_grid_cells(registrations: DataFrame, decimals: int) -> DataFrame:
    """Keep registrations with a valid location and add their cell on a grid of ``10 ** -decimals`` degrees."""
    cell_cols = {
        "cell_x": grid_index("lon", "lon_text", decimals),
        "cell_y": grid_index("lat", "lat_text", decimals),
    }
    return filter_valid_locations(registrations).withColumns(cell_cols)
