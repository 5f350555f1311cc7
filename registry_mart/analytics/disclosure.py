"""K-anonymous vehicle counts that can be published without identifying individual owners."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_mart.operators.relational import group_count
from registry_mart.plans.cleaning import filter_valid_registrations
from registry_mart.sources.csv_files import csv_sink, read_report
from registry_mart.workspace import checkpoint

QUASI_IDENTIFIERS = (
    "state",
    "county",
    "city",
    "manufacturer",
    "model_name",
    "model_year",
)

# Order in which quasi-identifiers are suppressed for groups below the minimum size.
SUPPRESSION_ORDER = (
    "model_year",
    "city",
    "model_name",
    "county",
    "manufacturer",
    "state",
)


def compute_k_anonymous_counts(
    registrations: DataFrame, min_group_size: int = 10
) -> DataFrame:
    """Count each vehicle once, by its latest registration, in the most detailed group that meets ``min_group_size``.

    Vehicles in undersized groups roll up to the next ``detail_level``, which nulls out one more column.
    The final level suppresses every column and holds all remaining vehicles. Only the counts of
    undersized groups are re-aggregated, so each level is cheaper than the previous one.
    """
    latest_record = F.max_by(
        F.struct(*QUASI_IDENTIFIERS), F.struct("registered_at", "record_id")
    ).alias("last")
    vehicles = (
        filter_valid_registrations(registrations)
        .groupBy("vehicle_id")
        .agg(latest_record)
        .select("last.*")
    )
    group_counts, level_dfs = group_count(vehicles, QUASI_IDENTIFIERS, "vehicles"), []
    meets_min_size = F.col("vehicles") >= min_group_size
    for column in SUPPRESSION_ORDER:
        group_counts = checkpoint(group_counts)
        level_dfs.append(group_counts.filter(meets_min_size))
        suppressed = group_counts.filter(~meets_min_size).withColumn(
            column, F.lit(None).cast("string")
        )
        group_counts = suppressed.groupBy(*QUASI_IDENTIFIERS).agg(
            F.sum("vehicles").alias("vehicles")
        )
    numbered_dfs = (
        df.select(F.lit(level).alias("detail_level"), "*")
        for level, df in enumerate([*level_dfs, group_counts], 1)
    )
    return reduce(DataFrame.union, numbered_dfs)


def write_release(
    registrations: DataFrame, path: str, min_group_size: int = 10
) -> DataFrame:
    """Overwrite ``path`` with the k-anonymous counts as CSV with a header, and read them back."""
    counts = compute_k_anonymous_counts(registrations, min_group_size)
    csv_sink(counts, path, header=True)
    return read_report(registrations.sparkSession, path, counts.schema, header=True)
