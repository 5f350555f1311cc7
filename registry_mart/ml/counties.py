"""County feature vectors built from vehicle registration counts."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_mart.operators.groups import with_group_aggregates
from registry_mart.operators.relational import group_count, require_not_null
from registry_mart.plans.cleaning import filter_valid_registrations
from registry_mart.workspace import checkpoint

COUNTY_KEY = ["state", "county"]


def build_county_vectors(
    registrations: DataFrame, features: Sequence[str], min_registrations: int
) -> DataFrame:
    """Return the ``count`` per county and feature, with the county's total ``registrations`` and L2 norm (``length``).

    Counties with fewer than ``min_registrations`` are excluded, as their distribution would be mostly noise.
    """
    valid_registrations = filter_valid_registrations(
        require_not_null(registrations, ["county"])
    )
    vectors = with_group_aggregates(
        group_count(valid_registrations, [*COUNTY_KEY, *features]),
        COUNTY_KEY,
        F.sum("count").alias("registrations"),
        F.sqrt(F.sum(F.pow("count", 2))).alias("length"),
    )
    return checkpoint(vectors.filter(F.col("registrations") >= min_registrations))
