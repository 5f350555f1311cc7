"""K-nearest-neighbour search within small tiles. This module runs on executors and is pickled by value."""

import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

PLACE_COLUMNS = ("state", "county", "city")
AXES = ("x", "y", "z")

# Distances in kilometres are tied if they are equal when rounded to this many decimal places.
TIE_DECIMALS = 8

NULL_CODE = -1


def find_nearest_in_tiles(
    recipients: pa.Table,
    donors: pa.Table,
    k: int,
    earth_radius_km: float,
    tolerance: float,
) -> pa.Table:
    """Pair each recipient with the ``k`` nearest matching donors in its ``tile`` and their squared distance (``gap``)."""
    sort_keys = [("tile", "ascending"), ("record_id", "ascending")]
    recipients, donors = (
        table.sort_by(sort_keys, null_placement="at_start")
        for table in (recipients, donors)
    )
    combined = pa.concat_tables([recipients, donors], promote_options="default")
    donor_offset = len(recipients)
    points = np.array([combined[axis].to_numpy() for axis in AXES])
    place_codes = np.array(
        [_dictionary_encode(combined[name]) for name in PLACE_COLUMNS]
    )

    tiles = np.intersect1d(recipients["tile"], donors["tile"])
    tile_bounds = [
        np.searchsorted(table["tile"], tiles, side)
        for table in (recipients, donors)
        for side in ("left", "right")
    ]
    matches = [(np.empty(0, int), np.empty(0, int), np.empty(0))]
    for recipient_start, recipient_stop, donor_start, donor_stop in zip(*tile_bounds):
        recipient_slice, donor_slice = slice(recipient_start, recipient_stop), slice(
            donor_offset + donor_start, donor_offset + donor_stop
        )
        squared_chords = sum(
            (coords[recipient_slice, None] - coords[donor_slice]) ** 2
            for coords in points
        )
        is_match = np.all(
            (place_codes[:, recipient_slice, None] == place_codes[:, None, donor_slice])
            | (place_codes[:, recipient_slice, None] == NULL_CODE),
            axis=0,
        )
        rows, columns = _select_k_nearest(
            np.where(is_match, squared_chords, np.inf), k, earth_radius_km, tolerance
        )
        matches.append(
            (
                recipient_slice.start + rows,
                donor_slice.start + columns,
                squared_chords[rows, columns],
            )
        )

    recipient_indices, donor_indices, pair_squared_chords = map(
        np.concatenate, zip(*matches)
    )
    ids = {
        "record_id": combined["record_id"].take(recipient_indices),
        "donor_id": combined["record_id"].take(donor_indices),
    }
    return pa.table(
        {
            **ids,
            **{name: combined[name].take(donor_indices) for name in PLACE_COLUMNS},
            "gap": pair_squared_chords,
        }
    )


def _dictionary_encode(values: pa.ChunkedArray) -> np.ndarray:
    return (
        pc.index_in(values, values.unique(), skip_nulls=True)
        .fill_null(NULL_CODE)
        .to_numpy()
    )


def _select_k_nearest(
    squared_chords: np.ndarray, k: int, earth_radius_km: float, tolerance: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the row and column indices of each row's ``k`` smallest finite values. Ties go to the lower column index."""
    kth_index = min(k, squared_chords.shape[1]) - 1
    threshold = (
        np.sqrt(np.partition(squared_chords, kth_index, axis=1)[:, [kth_index]])
        + tolerance
    ) ** 2
    rows, columns = np.nonzero(squared_chords < threshold)
    distances_km = (
        2
        * earth_radius_km
        * np.arcsin(np.minimum(np.sqrt(squared_chords[rows, columns]) / 2, 1))
    )
    sorted_columns = columns[
        np.lexsort((np.rint(distances_km * 10**TIE_DECIMALS), rows))
    ]
    is_top_k = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
    return rows[is_top_k], sorted_columns[is_top_k]
