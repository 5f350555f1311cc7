"""Outlier detection and sampling to select records for manual review."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_mart.functions.numbers import AMOUNT_BUCKET_WIDTH, known_amount
from registry_mart.operators.groups import top_per_group
from registry_mart.operators.joins import prepare_lookup, join_null_safe
from registry_mart.operators.quantiles import exact_quantiles
from registry_mart.operators.relational import (
    distinct_rows,
    empty_as_null,
    group_count,
    require_not_null,
)
from registry_mart.plans.cleaning import filter_valid_registrations
from registry_mart.schemas import CATALOG_KEY, REGISTRATION_REQUIRED
from registry_mart.workspace import checkpoint

PEER_KEYS = (*CATALOG_KEY, "electric_vehicle_type")


def find_range_outliers(
    registrations: DataFrame, factor: float = 2.0, min_peers: int = 5
) -> DataFrame:
    """Return records whose range is over ``factor`` times above or below the median for their model, year and type."""
    records = (
        filter_valid_registrations(registrations)
        .select(
            "record_id", *PEER_KEYS, known_amount("electric_range").alias("range_miles")
        )
        .filter(F.isnotnull("range_miles"))
    )
    histogram = checkpoint(group_count(records.distinct(), [*PEER_KEYS, "range_miles"]))
    medians = exact_quantiles(
        histogram,
        PEER_KEYS,
        "range_miles",
        {"median_miles": Fraction(1, 2)},
        AMOUNT_BUCKET_WIDTH,
        weight="count",
    )
    medians = medians.withColumnRenamed("n", "peers").filter(
        F.col("peers") >= min_peers
    )

    miles = F.col("range_miles")
    median = F.col("median_miles")
    joined_df = join_null_safe(records, prepare_lookup(medians), PEER_KEYS)
    outliers = joined_df.filter(
        (miles > median * float(factor)) | (miles * float(factor) < median)
    )
    return distinct_rows(
        outliers, ["record_id", *CATALOG_KEY, "range_miles", "median_miles", "peers"]
    )


def draw_audit_sample(
    registrations: DataFrame, per_state: int = 100, seed: int = 0
) -> DataFrame:
    """Draw a random sample stratified by state, with each record's sampling ``weight``.

    The records with the smallest hashes are selected, so the sample depends on ``seed`` and not on
    row order. Only IDs are shuffled; the other columns are joined back for the sampled records.
    """
    valid_df = empty_as_null(require_not_null(registrations, REGISTRATION_REQUIRED))
    ids = distinct_rows(valid_df, ["state", "record_id"])
    hash_order = [F.xxhash64("record_id", F.lit(seed)), F.col("record_id")]
    state_counts = group_count(ids, ["state"], "state_records")
    sampled_ids = join_null_safe(
        top_per_group(ids, ["state"], hash_order, per_state), state_counts, ["state"]
    )

    records = valid_df.join(
        prepare_lookup(sampled_ids.select("record_id", "state_records")), "record_id"
    )
    columns = [
        "record_id",
        "state",
        "vehicle_id",
        "city",
        "model_year",
        "make",
        "model",
        "state_records",
    ]
    weight = F.col("state_records") / F.least("state_records", F.lit(per_state))
    return distinct_rows(records, columns).withColumn("weight", weight)
