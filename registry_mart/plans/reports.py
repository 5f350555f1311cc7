"""Electric vehicle distribution reports: wide table row counts by state, county and city."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_mart.operators.groups import top_per_group
from registry_mart.operators.relational import (
    group_count,
    count_desc_order,
    order_by_count,
)

STATE_KEYS = ("state", "ratio")
CITY_KEYS = ("city",)


def state_distribution(wide_df: DataFrame) -> DataFrame:
    """Count rows per state, with its percentage of the population, sorted by count descending."""
    return order_by_count(group_count(wide_df, STATE_KEYS), STATE_KEYS)


def city_distribution(wide_df: DataFrame) -> DataFrame:
    """Count rows per city name, sorted by count descending. Same-named cities in different states are combined."""
    return order_by_count(group_count(wide_df, CITY_KEYS), CITY_KEYS)


def county_distribution(wide_df: DataFrame) -> DataFrame:
    """Count total and catalog-matched rows per county."""
    return wide_df.groupBy("state", "county").agg(
        F.count("*").alias("count"),
        F.count_if("catalog_matched").alias("matched_count"),
    )


def top_states_and_cities(
    state_report: DataFrame, city_report: DataFrame, limit: int = 20
) -> DataFrame:
    """Union the top ``limit`` rows of both reports, ranked within each ``report``."""

    def get_top_rows(report: DataFrame, keys: tuple[str, ...]) -> DataFrame:
        top_df = order_by_count(report, keys, limit)
        return top_df.withColumnRenamed(keys[0], "place").withColumn(
            "report", F.lit(keys[0])
        )

    combined_df = get_top_rows(state_report, STATE_KEYS).unionByName(
        get_top_rows(city_report, CITY_KEYS), allowMissingColumns=True
    )
    ranked_df = top_per_group(
        combined_df, ["report"], count_desc_order(["place", "ratio"]), limit
    )
    return ranked_df.select("report", "rank_no", "place", "ratio", "count")
