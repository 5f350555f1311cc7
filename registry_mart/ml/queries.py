"""Named queries that train and apply ML models on the tables in ``data_dir``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from registry_mart.ml import electric_range, peers, vehicle_type
from registry_mart.ml.forecast import forecast_purchases
from registry_mart.ml.linkage import link_to_catalog
from registry_mart.ml.saturation import fit_saturation
from registry_mart.ml.segments import cluster_market_segments
from registry_mart.plans.cleaning import filter_valid_registrations
from registry_mart.plans.queries import state_dimension
from registry_mart.sources.tables import read_registrations, read_table


def vehicle_type_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each record is a battery vehicle rather than a plug-in hybrid."""
    examples = vehicle_type.examples(read_registrations(spark, data_dir))
    return vehicle_type.predict(examples, vehicle_type.fit(examples))


def electric_range_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each record's electric range from its vehicle attributes."""
    examples = electric_range.examples(read_registrations(spark, data_dir))
    return electric_range.predict(examples, electric_range.fit(examples))


def adoption_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast each state's purchases for the second half of 2020 from the preceding 30 months."""
    return forecast_purchases(
        read_registrations(spark, data_dir), date(2018, 1, 1), training_months=30
    )


def adoption_saturation_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each state's growth rate and minimum final fleet size, plus saturation level and peak if identifiable."""
    return fit_saturation(
        filter_valid_registrations(read_registrations(spark, data_dir)),
        state_dimension(spark, data_dir),
    )


def long_run_saturation_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the saturation model to the 12-year purchase history, in which many states level off."""
    history = read_table(spark, data_dir, "purchase_history")
    return fit_saturation(
        history, state_dimension(spark, data_dir), vehicle="purchase_id"
    )


def similar_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each county's five most similar counties by vehicle model distribution."""
    return peers.similar_counties(read_registrations(spark, data_dir))


def county_market_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster counties into five segments by manufacturer market share."""
    return cluster_market_segments(read_registrations(spark, data_dir))


def catalog_record_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link each record whose make and model are not in the catalog to its most likely catalog match."""
    return link_to_catalog(
        read_registrations(spark, data_dir),
        read_table(spark, data_dir, "vehicle_specs"),
    )
