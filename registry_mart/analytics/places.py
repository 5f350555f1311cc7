"""Geographic reports by state, county, city and utility service territory."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from registry_mart.operators.groups import most_frequent
from registry_mart.operators.relational import (
    fraction_of_total,
    group_count,
    require_not_null,
)
from registry_mart.operators.sequences import KeyedWindow, apply_ordered_window
from registry_mart.plans.cleaning import filter_valid_registrations
from registry_mart.plans.states import select_max_population_estimates
from registry_mart.workspace import checkpoint

GEOGRAPHY_LEVELS = ("state", "county", "city")


def compute_adoption_per_capita(
    registrations: DataFrame, states: DataFrame
) -> DataFrame:
    """Compute each state's vehicle count, percentage of all vehicles and of total population, and per-capita rank."""
    vehicle_counts = (
        filter_valid_registrations(registrations)
        .groupBy("state")
        .agg(F.count_distinct("vehicle_id").alias("vehicles"))
    )
    per_100k = F.when(
        F.col("population") > 0, 100_000 * F.col("vehicles") / F.col("population")
    )
    # Only states in the state dimension can be ranked, so only those share a window partition.
    rank_window = Window.partitionBy(
        F.when(F.isnull("per_100k"), F.col("state"))
    ).orderBy(F.desc("per_100k"))
    return (
        vehicle_counts.withColumn(
            "vehicle_pct", 100 * fraction_of_total(vehicle_counts, "vehicles")
        )
        .join(select_max_population_estimates(states), "state", "left")
        .withColumn("per_100k", per_100k)
        .withColumn(
            "rank_no", F.when(F.isnotnull("per_100k"), F.rank().over(rank_window))
        )
    )


def build_geography_rollup(registrations: DataFrame) -> DataFrame:
    """Roll up registrations and exact distinct vehicle counts by city, county, state and grand total.

    Each row includes its share of the parent level's registrations. A distinct count per level would
    shuffle every row four times. Instead, each vehicle's rows are sorted by location once, and a row
    adds to the distinct count only at the levels where it differs from the previous row.
    """

    def with_first_changed_depth(df: DataFrame, window: KeyedWindow) -> DataFrame:
        changed_depth = F.when(F.isnull("before"), 0)
        for level_depth, level in enumerate(GEOGRAPHY_LEVELS, start=1):
            changed_depth = changed_depth.when(
                ~F.equal_null(level, f"before.{level}"), level_depth
            )
        return window.previous(df, "before", F.struct(*GEOGRAPHY_LEVELS)).withColumn(
            "new_from", changed_depth
        )

    locations = filter_valid_registrations(registrations).select(
        "vehicle_id", *GEOGRAPHY_LEVELS
    )
    first_seen_counts = group_count(
        apply_ordered_window(
            locations, "vehicle_id", GEOGRAPHY_LEVELS, with_first_changed_depth
        ),
        [*GEOGRAPHY_LEVELS, "new_from"],
        "firsts",
    )
    vehicles_by_depth = (
        F.sum(F.when(F.col("new_from") <= level_depth, F.col("firsts")))
        for level_depth in range(len(GEOGRAPHY_LEVELS) + 1)
    )
    rollup = checkpoint(
        first_seen_counts.unionByName(
            group_count(locations, GEOGRAPHY_LEVELS), allowMissingColumns=True
        )
        .rollup(*GEOGRAPHY_LEVELS)
        .agg(
            (len(GEOGRAPHY_LEVELS) - F.bit_count(F.grouping_id())).alias("depth"),
            F.sum("count").alias("registrations"),
            F.array(*vehicles_by_depth).alias("vehicles"),
        )
        .withColumn("vehicles", F.get("vehicles", "depth"))
    )
    geo_path = F.array(*GEOGRAPHY_LEVELS)
    depth = F.col("depth")
    parents = rollup.filter(depth < len(GEOGRAPHY_LEVELS)).select(
        F.slice(geo_path, 1, depth).alias("parent"),
        F.col("registrations").alias("in_parent"),
    )
    children = rollup.withColumn(
        "parent", F.when(depth > 0, F.slice(geo_path, 1, depth - 1))
    )
    return children.join(parents, "parent", "left").select(
        F.get(F.lit(["all", *GEOGRAPHY_LEVELS]), depth).alias("geo_level"),
        *GEOGRAPHY_LEVELS,
        "registrations",
        "vehicles",
        (F.col("registrations") / F.col("in_parent")).alias("share_of_parent"),
    )


def count_registrations_by_utility(registrations: DataFrame) -> DataFrame:
    """Count registrations per state and utility: in total, as sole provider, and allocated evenly across providers.

    Rows are pre-aggregated by utility list, so each list is split once rather than once per row.
    """
    utility_list_counts = group_count(
        filter_valid_registrations(registrations), ["state", "electric_utility"]
    )
    utility_names = F.transform(
        F.split("electric_utility", r"\|"), lambda name: F.trim(name)
    )
    row_count = F.col("count")
    num_utilities = F.greatest(F.array_size("utilities"), F.lit(1))
    return (
        utility_list_counts.withColumn(
            "utilities", F.array_distinct(F.array_remove(utility_names, ""))
        )
        .withColumn("utility", F.explode_outer("utilities"))
        .groupBy("state", "utility")
        .agg(
            F.sum(row_count).alias("registrations"),
            F.sum(F.when(num_utilities == 1, row_count).otherwise(0)).alias(
                "sole_registrations"
            ),
            F.sum(row_count / num_utilities).alias("shared_registrations"),
        )
    )


def compute_city_concentration(registrations: DataFrame) -> DataFrame:
    """Compute each state's top city, the fewest cities covering 80% of registrations, and the Gini coefficient.

    Cities with equal registration counts are grouped together. T registrations yield fewer than sqrt(2T)
    distinct counts, which bounds the window partition size. Running sums avoid a pairwise comparison of cities.
    """
    valid_registrations = filter_valid_registrations(
        require_not_null(registrations, ["city"])
    )
    size_histogram = (
        group_count(valid_registrations, ["state", "city"], "size")
        .groupBy("state", "size")
        .agg(F.count("*").alias("peers"), F.min("city").alias("first_city"))
    )
    city_size = F.col("size")
    cities_of_size = F.col("peers")
    state_window = Window.partitionBy("state")
    larger_cities_window = state_window.orderBy(city_size.desc()).rowsBetween(
        Window.unboundedPreceding, -1
    )
    size_histogram = size_histogram.withColumns(
        {
            "cities": F.sum(cities_of_size).over(state_window),
            "registrations": F.sum(city_size * cities_of_size).over(state_window),
            "larger_cities": F.zeroifnull(
                F.sum(cities_of_size).over(larger_cities_window)
            ),
            "larger_rows": F.zeroifnull(
                F.sum(city_size * cities_of_size).over(larger_cities_window)
            ),
        }
    )
    num_cities = F.col("cities")
    state_total = F.col("registrations")
    cities_needed = F.ceil(
        (4 * state_total - 5 * F.col("larger_rows")) / (5 * city_size)
    )
    smaller_minus_larger = num_cities - cities_of_size - 2 * F.col("larger_cities")
    return size_histogram.groupBy("state", "cities", "registrations").agg(
        most_frequent("first_city", "size").alias("top_city"),
        (F.max(city_size) / state_total).alias("top_share"),
        F.sum(F.least(cities_of_size, F.greatest(cities_needed, F.lit(0)))).alias(
            "cities_for_80_pct"
        ),
        (
            F.sum(city_size.cast("double") * cities_of_size * smaller_minus_larger)
            / num_cities
            / state_total
        ).alias("gini"),
    )
