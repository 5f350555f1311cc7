"""Geospatial queries over the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from registry_mart.geo import centres, grid, neighbours, proximity, regions
from registry_mart.sources.tables import read_registrations, read_table


def grid_density_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the registration count, neighbourhood total and top manufacturer per 0.1-degree cell."""
    return grid.build_density_map(read_registrations(spark, data_dir))


def coverage_site_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select up to 20 sites, each covering the most registrations not yet covered."""
    return grid.select_coverage_sites(read_registrations(spark, data_dir))


def city_catchment_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the registrations within 10 km of each city's centre."""
    return proximity.compute_city_catchments(read_registrations(spark, data_dir))


def nearest_state_point(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count registrations by registered state and the state with the nearest reference point."""
    population = read_table(spark, data_dir, "state_population")
    return proximity.count_by_nearest_state(
        read_registrations(spark, data_dir), population
    )


def hotspot_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous regions of high registration density on a 0.01-degree grid."""
    return regions.hotspot_regions(read_registrations(spark, data_dir))


def postal_market_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group cities that share postal codes into market areas."""
    return regions.find_postal_market_areas(read_registrations(spark, data_dir))


def demand_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find up to five demand centres per state using k-means."""
    return centres.find_demand_centres(read_registrations(spark, data_dir))


def place_from_location(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each record's missing state, county or city from its five nearest complete records."""
    return neighbours.impute_places_from_location(read_registrations(spark, data_dir))
