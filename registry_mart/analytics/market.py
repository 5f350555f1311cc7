"""Market reports by model, manufacturer, vehicle category, range and price."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_mart.functions.numbers import AMOUNT_BUCKET_WIDTH, known_amount
from registry_mart.functions.text import concat_matching_names
from registry_mart.operators.groups import top_items_with_share, with_group_aggregates
from registry_mart.operators.joins import join_null_safe
from registry_mart.operators.quantiles import exact_quantiles
from registry_mart.operators.relational import fraction_of_total, group_count
from registry_mart.plans.cleaning import (
    filter_valid_registrations,
    clean_vehicle_catalog,
)
from registry_mart.schemas import CATALOG_KEY, MODEL_KEY
from registry_mart.workspace import checkpoint

DECILES = {"p10": Fraction(1, 10), "p50": Fraction(1, 2), "p90": Fraction(9, 10)}


def rank_models_by_county(registrations: DataFrame, limit: int = 3) -> DataFrame:
    """Return the top ``limit`` models in each county, with their share of the county's registrations."""
    counts = group_count(
        filter_valid_registrations(registrations),
        ["state", "county", *MODEL_KEY],
        "registrations",
    )
    return top_items_with_share(
        counts, ["state", "county"], MODEL_KEY, "registrations", limit
    )


def compute_manufacturer_shares(registrations: DataFrame) -> DataFrame:
    """Compare each manufacturer's state and national market shares, and add the state's Herfindahl index."""
    counts = group_count(
        filter_valid_registrations(registrations),
        ["state", "manufacturer"],
        "registrations",
    )
    national = counts.groupBy("manufacturer").agg(F.sum("registrations").alias("sold"))
    national = national.select(
        "manufacturer", fraction_of_total(national, "sold").alias("national_share")
    )
    herfindahl_index = F.sum(F.pow("registrations", 2)) / F.pow(
        F.sum("registrations"), 2
    )
    by_state = with_group_aggregates(
        counts,
        ["state"],
        F.sum("registrations").alias("in_state"),
        herfindahl_index.alias("state_concentration"),
    )
    state_share = F.col("registrations") / F.col("in_state")
    return join_null_safe(by_state, national, ["manufacturer"]).select(
        *counts.columns,
        state_share.alias("state_share"),
        "national_share",
        (state_share / F.col("national_share")).alias("location_quotient"),
        "state_concentration",
    )


def build_category_fuel_cube(
    registrations: DataFrame, vehicle_specs: DataFrame
) -> DataFrame:
    """Build a cube of registration totals over state, category and fuel.

    A registration that matches several specifications is allocated evenly across them, so ``registrations``
    sums to the true total. ``entries`` counts rows after the join fan-out, as the wide table does.
    """
    counts = group_count(
        filter_valid_registrations(registrations), ["state", *CATALOG_KEY]
    )
    catalog = with_group_aggregates(
        clean_vehicle_catalog(vehicle_specs),
        CATALOG_KEY,
        F.count("*").alias("variants"),
    )
    dimensions = ("state", "category", "fuel")
    return (
        counts.join(catalog, list(CATALOG_KEY), "left")
        .cube(*dimensions)
        .agg(
            *((F.grouping(dim) == 0).alias(f"by_{dim}") for dim in dimensions),
            F.sum("count").alias("entries"),
            F.sum(F.col("count") / F.coalesce("variants", F.lit(1))).alias(
                "registrations"
            ),
        )
        .withColumn(
            "grouped_by",
            F.coalesce(
                concat_matching_names({dim: F.col(f"by_{dim}") for dim in dimensions}),
                F.lit("all"),
            ),
        )
        .select("grouped_by", *dimensions, "entries", "registrations")
    )


def compute_range_price_quantiles(registrations: DataFrame) -> DataFrame:
    """Compute the exact p10, p50, p90 and mean of range and price per model year and vehicle type."""
    measures = ["electric_range", "base_price"]
    group_cols = ["model_year", "electric_vehicle_type"]
    keys = ["measure", *group_cols]
    amounts = filter_valid_registrations(registrations).withColumns(
        {name: known_amount(name) for name in measures}
    )
    histogram = checkpoint(
        group_count(
            amounts.unpivot(group_cols, measures, "measure", "value"), [*keys, "value"]
        )
    )

    totals = histogram.groupBy(*keys).agg(
        F.sum("count").alias("all_rows"),
        F.sum(F.col("value").cast("double") * F.col("count")).alias("amount"),
    )
    deciles = exact_quantiles(
        histogram, keys, "value", DECILES, AMOUNT_BUCKET_WIDTH, weight="count"
    )
    return join_null_safe(totals, deciles, keys, "left").select(
        *keys,
        F.zeroifnull("n").alias("known_rows"),
        (F.col("all_rows") - F.zeroifnull("n")).alias("unknown_rows"),
        *DECILES,
        (F.col("amount") / F.col("n")).alias("mean_value"),
    )
