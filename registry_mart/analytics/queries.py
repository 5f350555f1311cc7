"""Named queries that run the market reports on the tables in ``data_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from registry_mart.analytics import disclosure, estimates, market, places, trends
from registry_mart.plans.queries import state_dimension
from registry_mart.sources.datasets import write_table
from registry_mart.sources.tables import read_registrations, read_table
from registry_mart.workspace import create_scratch_dir


def state_adoption_per_capita(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank states by electric vehicles per 100,000 people."""
    return places.compute_adoption_per_capita(
        read_registrations(spark, data_dir), state_dimension(spark, data_dir)
    )


def geography_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up registration and vehicle counts from city to national level."""
    return places.build_geography_rollup(read_registrations(spark, data_dir))


def utility_service_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registrations in each electric utility's service territory."""
    return places.count_registrations_by_utility(read_registrations(spark, data_dir))


def city_concentration_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each state's registrations are across its cities."""
    return places.compute_city_concentration(read_registrations(spark, data_dir))


def top_models_by_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most registered models in each county."""
    return market.rank_models_by_county(read_registrations(spark, data_dir))


def manufacturer_share_by_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each manufacturer's market share per state with its national share."""
    return market.compute_manufacturer_shares(read_registrations(spark, data_dir))


def category_fuel_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registrations by every combination of state, vehicle category and fuel."""
    specs = read_table(spark, data_dir, "vehicle_specs")
    return market.build_category_fuel_cube(read_registrations(spark, data_dir), specs)


def range_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact range and price quantiles by model year and vehicle type."""
    return market.compute_range_price_quantiles(read_registrations(spark, data_dir))


def vehicle_type_mix_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mix of battery and plug-in vehicles by state and model year."""
    return trends.compute_vehicle_type_mix(read_registrations(spark, data_dir))


def monthly_adoption_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each state's gap-filled monthly purchase series, with running totals and growth."""
    return trends.compute_adoption_curve(read_registrations(spark, data_dir))


def late_arrival_nowcast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nowcast each state's purchases for the last months of 2020 from the records received by year end."""
    return trends.nowcast_purchases(
        read_registrations(spark, data_dir), last_month=date(2020, 12, 1)
    )


def approx_vehicle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct vehicles per state and period from stored monthly sketches."""
    sketches = estimates.build_monthly_vehicle_sketches(
        read_registrations(spark, data_dir)
    )
    return estimates.estimate_vehicles_per_period(
        write_table(sketches, f"{create_scratch_dir(spark, 'sketches')}/monthly")
    )


def approx_reporting_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the lag between a purchase and its receipt by the registry, per state."""
    return estimates.estimate_reporting_lag(read_registrations(spark, data_dir))


def approx_frequent_city_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find city and model combinations that account for at least 0.1% of registrations."""
    return estimates.find_frequent_city_models(read_registrations(spark, data_dir))


def public_counts_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write k-anonymous (k=10) vehicle counts by location and model to CSV, and read them back."""
    return disclosure.write_release(
        read_registrations(spark, data_dir),
        f"{create_scratch_dir(spark, 'release')}/counts",
    )
