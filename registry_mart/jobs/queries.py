"""Trial runs of the batch jobs on the tables in ``data_dir``. They write only to scratch directories."""

from dataclasses import replace
from datetime import UTC, datetime
from functools import partial
from itertools import accumulate

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_mart.functions.calendar import utc_month_start
from registry_mart.jobs import build, publish
from registry_mart.jobs.backfill import backfill_catalog
from registry_mart.jobs.branches import BranchedBuild
from registry_mart.jobs.compaction import TARGET_FILE_BYTES, compact_dataset
from registry_mart.jobs.monthly_load import MonthlyLoad
from registry_mart.jobs.refresh import refresh_warehouse
from registry_mart.limits import TASK_SORT_ROWS
from registry_mart.operators.relational import group_count
from registry_mart.plans import reports
from registry_mart.plans.cleaning import registrations_all
from registry_mart.plans.demographics import Dimensions, city_table, demographics_all
from registry_mart.plans.states import get_most_populous_states, state_dimension
from registry_mart.session import estimate_size_bytes, run_concurrently
from registry_mart.sources.datasets import parquet_scan, parquet_sink, scan_states
from registry_mart.sources.tables import (
    CsvInputs,
    RawInputs,
    export_inputs,
    read_inputs,
    received_before,
)
from registry_mart.sources.warehouse import WarehouseTable, create_temp_warehouse_table
from registry_mart.workspace import create_scratch_dir

JULY_2020 = datetime(2020, 7, 1, tzinfo=UTC)
AUGUST_2020 = datetime(2020, 8, 1, tzinfo=UTC)
DECEMBER_2020 = datetime(2020, 12, 1, tzinfo=UTC)


def _export_csv_inputs(spark: SparkSession, inputs: RawInputs) -> CsvInputs:
    return export_inputs(inputs, create_scratch_dir(spark, "csv-inputs"))


def _make_output_path(spark: SparkSession, name: str) -> str:
    return f"{create_scratch_dir(spark, 'trial-run')}/{name}"


def county_demographics_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the county-level wide table from CSV files, partitioned by state."""
    csv_inputs = _export_csv_inputs(spark, read_inputs(spark, data_dir))
    return build.build_county_table(
        spark, csv_inputs, _make_output_path(spark, "county_table")
    )


def city_demographics_build(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build and validate the city-level wide table from CSV files, partitioned by state."""
    csv_inputs = _export_csv_inputs(spark, read_inputs(spark, data_dir))
    return build.build_city_table(
        spark, csv_inputs, _make_output_path(spark, "city_table")
    )


def state_distribution_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report of wide table row counts per state to CSV and read it back."""
    report_df = reports.state_distribution(city_table(read_inputs(spark, data_dir)))
    return build.write_report(report_df, _make_output_path(spark, "state_report"))


def city_distribution_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the report of wide table row counts per city to CSV and read it back."""
    report_df = reports.city_distribution(city_table(read_inputs(spark, data_dir)))
    return build.write_report(report_df, _make_output_path(spark, "city_report"))


def analysis_run_top20(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 states and cities from a full run that writes the table and both reports."""
    return build.run_analysis(
        spark,
        _export_csv_inputs(spark, read_inputs(spark, data_dir)),
        _make_output_path(spark, "analysis"),
    )


def state_county_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the county distribution for the three most populous states, reading only their partitions."""
    inputs = read_inputs(spark, data_dir)
    path = _make_output_path(spark, "county_table")
    _, states = run_concurrently(
        spark,
        lambda: build.write_county_table(inputs, path),
        lambda: get_most_populous_states(
            state_dimension(inputs.state_population, inputs.state_codes), limit=3
        ),
    )
    return reports.county_distribution(scan_states(spark, path, states))


def gated_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage, validate and publish the county-level rows, then return the warehouse table."""
    inputs = read_inputs(spark, data_dir)
    target = create_temp_warehouse_table(spark)
    snapshot = build.build_county_rows_by_state(
        inputs.registrations, Dimensions.from_raw(inputs)
    )
    publish.validate_and_publish(snapshot, _make_output_path(spark, "staged"), target)
    return target.read(spark)


def _append_in_two_loads(
    spark: SparkSession, data_dir: str, target: WarehouseTable
) -> list[str]:
    """Append the rows received before July 2020, then the rest; return the paths of both staged datasets."""
    inputs = read_inputs(spark, data_dir)
    paths = [_make_output_path(spark, "earlier"), _make_output_path(spark, "later")]
    dimensions = Dimensions.from_raw(inputs)
    is_before_july = received_before(JULY_2020)

    def write_batch(predicate: Column, path: str) -> None:
        parquet_sink(
            build.build_county_rows_by_state(
                inputs.registrations.filter(predicate), dimensions
            ),
            path,
            cluster=False,
        )

    run_concurrently(
        spark,
        *(
            partial(write_batch, predicate, path)
            for predicate, path in zip((is_before_july, ~is_before_july), paths)
        ),
    )
    for path in paths:
        publish.load_dataset(spark, path, target)
    return paths


def warehouse_append_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse table after two appends: rows received before July 2020, then the rest."""
    target = create_temp_warehouse_table(spark)
    _append_in_two_loads(spark, data_dir, target)
    return target.read(spark)


def warehouse_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the warehouse table, per state, against the two datasets appended to it."""
    target = create_temp_warehouse_table(spark)
    return publish.reconcile_load(
        spark, _append_in_two_loads(spark, data_dir, target), target
    )


def monthly_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the warehouse table after two refreshes, the second of which is stopped after staging and resumed."""
    inputs = read_inputs(spark, data_dir)
    target = create_temp_warehouse_table(spark)
    november_inputs, latest_inputs = run_concurrently(
        spark,
        lambda: _export_csv_inputs(
            spark, inputs.registrations_where(received_before(DECEMBER_2020))
        ),
        lambda: _export_csv_inputs(spark, inputs),
    )
    refresh_warehouse(
        spark, november_inputs, _make_output_path(spark, "first_run"), target
    )
    second_run_dir = _make_output_path(spark, "second_run")
    refresh_warehouse(spark, latest_inputs, second_run_dir, target, until="transform")
    refresh_warehouse(spark, latest_inputs, second_run_dir, target)
    return target.read(spark)


def split_branch_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return input, rejected and output row counts for each branch of the city-level build and for the merge."""
    return BranchedBuild(
        spark, read_inputs(spark, data_dir), _make_output_path(spark, "branches")
    ).run()


def monthly_append_restart(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the load log after an interrupted run (July 2020 written but not logged) and two reruns."""
    inputs = read_inputs(spark, data_dir)
    loader = MonthlyLoad(
        spark, _make_output_path(spark, "monthly"), Dimensions.from_raw(inputs)
    )
    loader.run(inputs.registrations.filter(received_before(JULY_2020)))
    loader.write_pending(inputs.registrations.filter(received_before(AUGUST_2020)))
    loader.run(inputs.registrations)
    loader.run(inputs.registrations)
    return loader.report()


def late_catalog_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a stored table with late-arriving catalog entries (listed from July 2020) and report the changes."""
    inputs = read_inputs(spark, data_dir)
    path = _make_output_path(spark, "county_table")
    is_late = F.isnotnull("listed_at") & (F.col("listed_at") >= F.lit(JULY_2020))
    build.write_county_table(
        replace(inputs, vehicle_specs=inputs.vehicle_specs.filter(~is_late)), path
    )
    return backfill_catalog(spark, path, inputs.vehicle_specs.filter(is_late))


def _write_monthly_appends(inputs: RawInputs, path: str) -> None:
    """Write the county-level table as monthly appends would, with each file holding rows received in one month.

    Each task sorts the rows it writes, so the states of a large month are hashed into several buckets of tasks.
    """
    registrations = registrations_all(
        inputs.registrations, keep=["record_id", "received_at"]
    )
    wide_df = demographics_all(registrations, Dimensions.from_raw(inputs))
    month = utc_month_start("received_at")
    rows_by_month = dict(sorted(group_count(registrations, [month]).collect()))
    if rows_by_month:
        tasks_per_bucket = 1 + estimate_size_bytes(inputs.registrations) // (
            len(rows_by_month) * TARGET_FILE_BYTES
        )
        rows_per_bucket = tasks_per_bucket * TASK_SORT_ROWS.of(wide_df.sparkSession)
        bucket_counts = [
            1 + row_count // rows_per_bucket for row_count in rows_by_month.values()
        ]
        month_index = F.array_position(F.lit(list(rows_by_month)), month).cast("int")
        bucket_offset = F.element_at(
            F.lit(list(accumulate(bucket_counts, initial=0))), month_index
        )
        bucket_id = bucket_offset + F.pmod(
            F.hash("state"), F.element_at(F.lit(bucket_counts), month_index)
        )
        wide_df = wide_df.repartitionById(
            sum(bucket_counts) * tasks_per_bucket,
            bucket_id * tasks_per_bucket
            + F.pmod(F.hash("record_id"), F.lit(tasks_per_bucket)),
        )
    parquet_sink(wide_df.drop("record_id", "received_at"), path, cluster=False)


def wide_table_compaction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact a table of monthly loads; return each state's file counts before and after, and its final row counts."""
    path = _make_output_path(spark, "county_table")
    _write_monthly_appends(read_inputs(spark, data_dir), path)
    file_stats = compact_dataset(spark, path)
    stored_df = parquet_scan(spark, path)
    by_state = group_count(stored_df, stored_df.columns).groupBy("state")
    return file_stats.join(
        by_state.agg(
            F.sum("count").alias("row_count"), F.count("*").alias("distinct_rows")
        ),
        "state",
    )
