"""Queries that round-trip a full table from ``data_dir`` through each reader and writer."""

from pyspark.sql import DataFrame, SparkSession

from registry_mart.operators.relational import empty_as_null
from registry_mart.plans.cleaning import registrations_all
from registry_mart.plans.demographics import county_table
from registry_mart.schemas import CSV_HEADERS, DESCRIPTION_COLUMNS
from registry_mart.sources import csv_files, datasets, warehouse
from registry_mart.sources.deliveries import ingest_deliveries
from registry_mart.sources.tables import (
    export_table,
    read_inputs,
    read_registrations,
    read_table,
)
from registry_mart.workspace import create_scratch_dir


def csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the registrations to CSV and read their description columns back by header name."""
    path = f"{create_scratch_dir(spark, 'csv-scan')}/rows"
    multiline = export_table(read_registrations(spark, data_dir), "registrations", path)
    return csv_files.csv_scan(
        spark, path, CSV_HEADERS["registrations"], multiline=multiline
    )


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned registrations as headerless CSV and read them back."""
    cleaned_df = registrations_all(read_registrations(spark, data_dir))
    path = f"{create_scratch_dir(spark, 'csv-sink')}/rows"
    csv_files.csv_sink(cleaned_df, path)
    return csv_files.read_report(spark, path, cleaned_df.schema)


def parquet_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the cleaned registrations as Parquet partitioned by state and read them back with an explicit schema."""
    cleaned_df = registrations_all(read_registrations(spark, data_dir))
    path = f"{create_scratch_dir(spark, 'parquet-sink')}/rows"
    datasets.parquet_sink(cleaned_df, path)
    return datasets.parquet_scan(spark, path, cleaned_df.schema)


def parquet_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip all registrations' description columns through Parquet with schema inference, including null states."""
    path = f"{create_scratch_dir(spark, 'parquet-scan')}/rows"
    datasets.parquet_sink(
        empty_as_null(read_registrations(spark, data_dir).select(*DESCRIPTION_COLUMNS)),
        path,
    )
    return datasets.parquet_scan(spark, path).select(*DESCRIPTION_COLUMNS)


def warehouse_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the county-level rows into a temporary warehouse table by column name and read it back."""
    target_table = warehouse.create_temp_warehouse_table(spark)
    warehouse.load_to_warehouse(
        county_table(read_inputs(spark, data_dir)), target_table
    )
    return target_table.read(spark)


def csv_delivery_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest all delivered CSV files into one table, parsing each file against its own header."""
    deliveries_df = read_table(spark, data_dir, "registration_files")
    return ingest_deliveries(
        deliveries_df, f"{create_scratch_dir(spark, 'deliveries')}/rows"
    )
