"""Detection of conflicting vehicle attributes caused by typos or reused vehicle IDs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_mart.functions.text import concat_matching_names

# Attributes that a move, renewal or resale cannot change.
IMMUTABLE_COLUMNS = ("vin_prefix", "model_year", "make", "model")


def find_identity_conflicts(events: DataFrame) -> DataFrame:
    """Return vehicles with inconsistent immutable attributes, with ``conflicting_columns`` and ``last_received_at``.

    Nulls, case and leading or trailing spaces are ignored. Comparing each column's minimum and maximum
    hash avoids sorting or collecting a set per vehicle.
    """
    hashes = {
        name: F.when(F.isnotnull(name), F.xxhash64(F.lower(F.trim(name))))
        for name in IMMUTABLE_COLUMNS
    }
    conflicting_columns = concat_matching_names(
        {name: F.min(name) != F.max(name) for name in IMMUTABLE_COLUMNS}
    )
    return (
        events.withColumns(hashes)
        .groupBy("vehicle_id")
        .agg(
            conflicting_columns.alias("conflicting_columns"),
            F.max("received_at").alias("last_received_at"),
        )
        .filter(F.isnotnull("conflicting_columns"))
    )
