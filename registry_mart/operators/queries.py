"""Named queries that apply each relational operator to the registrations table in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_mart.operators import relational
from registry_mart.schemas import REGISTRATION_REQUIRED
from registry_mart.sources.tables import read_registrations


def require_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw registrations with a non-null state, year, make and model."""
    return relational.require_not_null(
        read_registrations(spark, data_dir), REGISTRATION_REQUIRED
    )


def any_null_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw registrations with a null state, year, make or model."""
    return relational.any_null_rows(
        read_registrations(spark, data_dir), REGISTRATION_REQUIRED
    )


def select_rename(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the registrations' join keys and rename them to match the wide tables."""
    column_mapping = {
        "record_id": "record_id",
        "manufacturer": "make",
        "model_name": "model",
        "model_year": "model_year",
    }
    return relational.select_rename(read_registrations(spark, data_dir), column_mapping)


def drop_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop the registration columns that could identify an owner."""
    pii_columns = ["vehicle_id", "VIN_prefix", "postal_code", "vehicle_location"]
    return relational.drop_columns(read_registrations(spark, data_dir), pii_columns)


def fold_case(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lowercase each registration's make and model."""
    columns = ["make", "model"]
    return relational.fold_case(
        read_registrations(spark, data_dir).select("record_id", *columns), columns
    )


def parse_integer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each registration's raw base price and its parsed integer value."""
    prices = read_registrations(spark, data_dir).select("record_id", "base_price")
    return relational.parse_integer(prices, "base_price", out="dollars")


def global_sum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum all well-formed base prices."""
    total = relational.global_sum(parse_integer(spark, data_dir), "dollars")
    return total.withColumn("total", F.col("total").try_cast("bigint"))


def distinct_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove exact duplicate rows from the registrations."""
    return relational.distinct_rows(read_registrations(spark, data_dir))


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw registrations."""
    return relational.row_count(read_registrations(spark, data_dir))


def group_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw registrations per state and county."""
    return relational.group_count(
        read_registrations(spark, data_dir), ["state", "county"]
    )


def order_by_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 counties by raw registration count."""
    return relational.order_by_count(
        group_count(spark, data_dir), ["state", "county"], limit=20
    )


def share_of_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each state's percentage of the raw registrations."""
    state_counts = relational.group_count(
        read_registrations(spark, data_dir), ["state"]
    )
    return relational.share_of_total(state_counts, "count", out="percentage")
