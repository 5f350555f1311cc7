"""Publish wide tables to the warehouse."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from registry_mart.quality.checksums import compare_state_checksums
from registry_mart.quality.gate import (
    QualityReport,
    QualityError,
    enforce_quality_checks,
)
from registry_mart.session import create_local_dataframe
from registry_mart.sources.datasets import one_file_per_task, parquet_scan, parquet_sink
from registry_mart.sources.warehouse import (
    WarehouseTable,
    conform_to_table_schema,
    load_to_warehouse,
)

ATTEMPT_SCHEMA = "attempt int, staged_rows bigint, outcome string, bad_rows bigint, warehouse_rows bigint"


def load_dataset(
    spark: SparkSession, path: str, target: WarehouseTable, mode: str = "append"
) -> None:
    """Load a stored wide table into the warehouse, including its ``state`` partition column."""
    with one_file_per_task(spark):
        load_to_warehouse(parquet_scan(spark, path), target, mode)


def reconcile_load(
    spark: SparkSession, paths: str | Sequence[str], target: WarehouseTable
) -> DataFrame:
    """Return staged and warehouse row counts per state, and whether the rows are ``identical``.

    ``paths`` must list every dataset the warehouse should contain: the last overwrite and all appends
    since. A failed load leaves rows missing, and a repeated load duplicates them.
    """
    dataset_paths = [paths] if isinstance(paths, str) else paths
    staged_df = reduce(
        DataFrame.union,
        (
            conform_to_table_schema(parquet_scan(spark, path), target)
            for path in dataset_paths
        ),
    )
    return compare_state_checksums(staged_df, target.read(spark)).toDF(
        "state", "staged_rows", "loaded_rows", "identical"
    )


def validate_and_publish(
    snapshot: DataFrame, staging_path: str, target: WarehouseTable
) -> QualityReport:
    """Stage a snapshot, validate the staged data, and overwrite the warehouse table with it.

    An invalid snapshot raises :class:`QualityError` before the table is modified, and stays in staging
    for inspection. The snapshot is written without a shuffle, so it should already be clustered by state.
    """
    parquet_sink(snapshot, staging_path, cluster=False)
    staged_df = parquet_scan(snapshot.sparkSession, staging_path)
    report = enforce_quality_checks(staged_df)
    with one_file_per_task(snapshot.sparkSession):
        load_to_warehouse(staged_df, target, "overwrite")
    return report


def try_publish_snapshots(
    spark: SparkSession,
    snapshots: Iterable[DataFrame],
    staging_dir: str,
    target: WarehouseTable,
) -> DataFrame:
    """Try to publish each snapshot in order and return the outcome of every attempt."""
    attempts = []
    for attempt, snapshot in enumerate(snapshots, start=1):
        try:
            report = validate_and_publish(
                snapshot, f"{staging_dir}/attempt-{attempt}", target
            )
        except QualityError as error:
            report = error.report
        outcome = report.failure or "published"
        bad_rows = None if report.missing_columns else report.bad_rows
        attempts.append(
            (attempt, report.row_count, outcome, bad_rows, target.read(spark).count())
        )
    return create_local_dataframe(spark, attempts, ATTEMPT_SCHEMA)
