"""Coordinate parsing, grid indexing and great-circle distance calculations.

Distances are computed between unit vectors. Chord length increases monotonically with great-circle
distance, so nearest-neighbour and radius searches need no per-pair trigonometry and no special
handling of the poles or the antimeridian.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0

# Plain decimals in [-180, 180] and [-90, 90]. Encoding the range in the pattern lets a filter skip
# the numeric cast, which Spark would otherwise evaluate in both the filter and the projection.
LONGITUDE_PATTERN = r"-?0*(?:(?:1[0-7][0-9]|[0-9]{1,2})(?:\.[0-9]+)?|180(?:\.0+)?)"
LATITUDE_PATTERN = r"-?0*(?:[0-8]?[0-9](?:\.[0-9]+)?|90(?:\.0+)?)"


def grid_index(degrees_col: str, text_col: str, decimals: int) -> Column:
    """Return ``floor(degrees_col * 10 ** decimals)``, exact for the source decimal string in ``text_col``.

    Near a cell boundary the index is derived from the string, because in floating point 0.29 * 100
    falls into cell 28.
    """
    fraction = F.split_part(text_col, F.lit("."), F.lit(2))
    truncated = F.concat(
        F.substring_index(text_col, ".", 1), F.rpad(fraction, decimals, "0")
    ).try_cast("int")
    has_remainder = F.length(F.rtrim(fraction, F.lit("0"))) > decimals
    index_from_text = truncated - (
        F.startswith(text_col, F.lit("-")) & has_remainder
    ).cast("int")
    scaled = F.col(degrees_col) * 10**decimals
    return F.when(
        F.abs(scaled - F.rint(scaled)) > 1e-9, F.floor(scaled).cast("int")
    ).otherwise(index_from_text)


def unit_vector(lon: Column | str, lat: Column | str) -> tuple[Column, Column, Column]:
    lon_rad, lat_rad = F.radians(lon), F.radians(lat)
    return (
        F.cos(lat_rad) * F.cos(lon_rad),
        F.cos(lat_rad) * F.sin(lon_rad),
        F.sin(lat_rad),
    )


def squared_distance(point_a: Sequence[Column], point_b: Sequence[Column]) -> Column:
    """Return the squared Euclidean distance between two points of any dimension."""
    deltas = [a - b for a, b in zip(point_a, point_b, strict=True)]
    return sum((delta * delta for delta in deltas[1:]), deltas[0] * deltas[0])


def km_to_chord(km: float) -> float:
    """Convert a great-circle distance in kilometres to a chord length on the unit sphere."""
    return 2 * math.sin(min(km / EARTH_RADIUS_KM, math.pi) / 2)


def squared_chord_to_km(squared_chord: Column) -> Column:
    """Convert a squared chord length on the unit sphere to a great-circle distance in kilometres."""
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(F.sqrt(squared_chord) / 2, F.lit(1.0)))
