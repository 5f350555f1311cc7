"""Data quality checks and audits for the tables in ``data_dir``."""

from pyspark.sql import DataFrame, SparkSession

from registry_mart.jobs.build import write_county_table
from registry_mart.plans.demographics import county_table
from registry_mart.quality import gate, inspection, profiles, reconciliation
from registry_mart.quality.deliveries import audit_deliveries
from registry_mart.quality.quarantine import quarantine_rejects
from registry_mart.sources.datasets import parquet_scan
from registry_mart.sources.tables import read_inputs, read_registrations, read_table
from registry_mart.workspace import create_scratch_dir


def check_required_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the county-level table and report which core columns are present in the output."""
    path = f"{create_scratch_dir(spark, 'column-check')}/wide"
    write_county_table(read_inputs(spark, data_dir), path)
    return gate.check_required_columns(parquet_scan(spark, path))


def check_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls in each core column of the county-level table."""
    return gate.check_not_null(
        county_table(read_inputs(spark, data_dir)), gate.CORE_COLUMNS
    )


def rejected_rows_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine the rows rejected during cleaning and report their missing columns."""
    inputs = read_inputs(spark, data_dir)
    return quarantine_rejects(
        inputs.registrations,
        inputs.vehicle_specs,
        create_scratch_dir(spark, "quarantine"),
    )


def csv_delivery_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit the delivered CSV files for missing headers, field count mismatches and duplicate files."""
    return audit_deliveries(read_table(spark, data_dir, "registration_files"))


def input_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, blanks and distinct values in every string column of the four inputs."""
    return profiles.profile_columns(vars(read_inputs(spark, data_dir)))


def monthly_intake_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure month-over-month drift in incoming registrations."""
    return profiles.compute_intake_drift(read_registrations(spark, data_dir))


def catalog_key_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which models are missing from the catalog, have no registrations or fan out in the catalog join."""
    specs = read_table(spark, data_dir, "vehicle_specs")
    return reconciliation.reconcile_catalog_keys(
        read_registrations(spark, data_dir), specs
    )


def report_count_bridge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the reported row counts with the number of vehicles in each state."""
    return reconciliation.reconcile_row_counts(read_inputs(spark, data_dir))


def state_lookup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report referential integrity issues between registrations, state codes and populations."""
    inputs = read_inputs(spark, data_dir)
    return reconciliation.find_state_lookup_issues(
        inputs.registrations, inputs.state_population, inputs.state_codes
    )


def range_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose range is more than twice or less than half their peer group's median."""
    return inspection.find_range_outliers(read_registrations(spark, data_dir))


def stratified_audit_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Draw a reproducible random sample of up to 100 records per state, with sampling weights."""
    return inspection.draw_audit_sample(read_registrations(spark, data_dir))
