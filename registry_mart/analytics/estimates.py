"""Reports that use fixed-size sketches and summaries to avoid shuffling every row."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_mart.functions.calendar import (
    MICROS_PER_HOUR,
    micros_between,
    utc_month_start,
)
from registry_mart.functions.text import null_if_empty
from registry_mart.operators.joins import prepare_lookup
from registry_mart.operators.relational import group_count, require_not_null
from registry_mart.plans.cleaning import (
    filter_dated_purchases,
    filter_valid_registrations,
)
from registry_mart.schemas import MODEL_KEY

# 2 ** 14 registers: at most 16 KiB per sketch, for a standard error of 0.8%.
SKETCH_PRECISION = 14

# The relative rank error of an approximate quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000
LAG_QUANTILES = {"p50_hours": 0.5, "p90_hours": 0.9, "p99_hours": 0.99}

BUCKETS_PER_FREQUENT_ITEM = 16


def build_monthly_vehicle_sketches(registrations: DataFrame) -> DataFrame:
    """Return the purchase count and a HyperLogLog sketch of vehicle ids for each state and month."""
    return (
        filter_dated_purchases(registrations)
        .groupBy("state", utc_month_start("registered_at").alias("month_start"))
        .agg(
            F.count("*").alias("registrations"),
            F.hll_sketch_agg("vehicle_id", SKETCH_PRECISION).alias("vehicles"),
        )
    )


def estimate_vehicles_per_period(sketches: DataFrame) -> DataFrame:
    """Estimate distinct vehicles per state by month, by year and overall.

    Merges the sketches from :func:`build_monthly_vehicle_sketches`, so the registrations are not needed.
    """
    year = F.format_string("%04d", F.year("month_start"))
    month = F.format_string("%s-%02d", year, F.month("month_start"))
    return (
        sketches.withColumn("period", F.explode(F.array(month, year, F.lit("all"))))
        .groupBy("state", "period")
        .agg(
            F.sum("registrations").alias("registrations"),
            F.hll_sketch_estimate(F.hll_union_agg("vehicles")).alias(
                "vehicles_estimate"
            ),
        )
    )


def estimate_reporting_lag(registrations: DataFrame) -> DataFrame:
    """Estimate per-state quantiles of the lag, in hours, between a purchase and its receipt by the registry."""
    lag_hours = micros_between("registered_at", "received_at") / MICROS_PER_HOUR
    quantiles = F.percentile_approx(
        lag_hours, list(LAG_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return (
        require_not_null(registrations, ["registered_at"])
        .groupBy(null_if_empty("state").alias("state"))
        .agg(
            F.count("*").alias("registrations"),
            *(quantiles[index].alias(name) for index, name in enumerate(LAG_QUANTILES)),
        )
    )


def find_frequent_city_models(
    registrations: DataFrame, inverse_support: int = 1000
) -> DataFrame:
    """Find city and model combinations that account for at least ``1 / inverse_support`` of registrations.

    The first pass counts rows in a fixed number of hash buckets. A frequent combination must hash to
    a frequent bucket, and there are at most ``inverse_support`` of those, so the second pass counts
    only the rows in those buckets. The long tail is never shuffled, and the counts are exact.
    """
    keys = ["state", "city", *MODEL_KEY]
    bucket = F.pmod(
        F.xxhash64(*keys), F.lit(BUCKETS_PER_FREQUENT_ITEM * inverse_support)
    )
    bucketed = filter_valid_registrations(
        require_not_null(registrations, ["city"])
    ).withColumn("bucket", bucket)
    is_frequent = F.col("count") * inverse_support >= F.col("total_rows")

    bucket_counts = group_count(bucketed, ["bucket"])
    bucket_counts = bucket_counts.withColumn(
        "total_rows", bucket_counts.agg(F.sum("count")).scalar()
    ).filter(is_frequent)
    candidates = bucketed.join(prepare_lookup(bucket_counts.drop("count")), "bucket")
    return (
        group_count(candidates, [*keys, "total_rows"])
        .filter(is_frequent)
        .select(*keys, F.col("count").alias("registrations_estimate"), "total_rows")
    )
