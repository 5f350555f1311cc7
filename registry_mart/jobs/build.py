"""Build the wide tables and distribution reports. Each run overwrites its outputs."""

from pyspark.sql import DataFrame, SparkSession

from registry_mart.plans.cleaning import registrations_all, registrations_distinct
from registry_mart.plans.demographics import (
    Dimensions,
    demographics_all,
    demographics_distinct,
)
from registry_mart.plans.reports import (
    city_distribution,
    top_states_and_cities,
    state_distribution,
)
from registry_mart.quality.gate import enforce_quality_checks
from registry_mart.schemas import CITY_TABLE_SCHEMA, COUNTY_TABLE_SCHEMA, column_names
from registry_mart.session import run_concurrently
from registry_mart.sources.csv_files import csv_sink, read_report
from registry_mart.sources.datasets import (
    repartition_for_write,
    parquet_scan,
    parquet_sink,
    use_concurrent_writers,
)
from registry_mart.sources.tables import CsvInputs, RawInputs


def build_county_rows_by_state(
    registrations: DataFrame, dimensions: Dimensions
) -> DataFrame:
    """Build county-level wide rows from raw registrations, repartitioned for writing.

    The single shuffle runs before the joins, which increase both row width and row count.
    """
    return demographics_all(
        repartition_for_write(registrations_all(registrations)), dimensions
    )


def write_county_table(inputs: RawInputs, path: str) -> None:
    """Write the county-level wide table, partitioned by state."""
    county_df = build_county_rows_by_state(
        inputs.registrations, Dimensions.from_raw(inputs)
    )
    with use_concurrent_writers(county_df.sparkSession):
        parquet_sink(county_df, path, cluster=False)


def write_city_table(
    registrations: DataFrame, dimensions: Dimensions, path: str
) -> None:
    """Write the city-level wide table from cleaned, deduplicated registrations, partitioned by state."""
    parquet_sink(
        demographics_distinct(repartition_for_write(registrations), dimensions),
        path,
        cluster=False,
    )


def write_report(report_df: DataFrame, path: str) -> DataFrame:
    """Write a report as headerless CSV, preserving row order, and read it back."""
    csv_sink(report_df, path)
    return read_report(report_df.sparkSession, path, report_df.schema)


def build_county_table(
    spark: SparkSession, csv_inputs: CsvInputs, path: str
) -> DataFrame:
    """Write the county-level wide table from the four CSV inputs and read it back."""
    write_county_table(csv_inputs.read(spark), path)
    return parquet_scan(spark, path, COUNTY_TABLE_SCHEMA)


def build_city_table(
    spark: SparkSession, csv_inputs: CsvInputs, path: str
) -> DataFrame:
    """Write the city-level wide table from the four CSV inputs, then read it back and enforce quality checks."""
    inputs = csv_inputs.read(spark)
    write_city_table(
        registrations_distinct(inputs.registrations), Dimensions.from_raw(inputs), path
    )
    stored_df = parquet_scan(spark, path)
    enforce_quality_checks(stored_df)
    return stored_df.select(*column_names(CITY_TABLE_SCHEMA))


def write_reports(wide_df: DataFrame, output_dir: str, leaders: int = 20) -> DataFrame:
    """Write the state and city reports for a stored city-level table; return the top states and cities."""
    state_report, city_report = run_concurrently(
        wide_df.sparkSession,
        lambda: write_report(state_distribution(wide_df), f"{output_dir}/state_report"),
        lambda: write_report(city_distribution(wide_df), f"{output_dir}/city_report"),
    )
    return top_states_and_cities(state_report, city_report, leaders)


def run_analysis(
    spark: SparkSession, csv_inputs: CsvInputs, output_dir: str, leaders: int = 20
) -> DataFrame:
    """Write the validated city-level table and both reports to ``output_dir``; return the top states and cities.

    The reports read the stored table, so the joins run once and all three outputs are consistent.
    """
    return write_reports(
        build_city_table(spark, csv_inputs, f"{output_dir}/city_table"),
        output_dir,
        leaders,
    )
