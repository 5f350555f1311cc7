"""Monthly warehouse refresh: transform, check, load."""

from dataclasses import asdict

from pyspark.sql import SparkSession

from registry_mart.jobs.build import write_county_table
from registry_mart.jobs.publish import load_dataset
from registry_mart.jobs.steps import StepLog
from registry_mart.quality.gate import check_dataset
from registry_mart.sources.tables import CsvInputs
from registry_mart.sources.warehouse import WarehouseTable

STEPS = ("transform", "check", "load")


def refresh_warehouse(
    spark: SparkSession,
    csv_inputs: CsvInputs,
    run_dir: str,
    target: WarehouseTable,
    until: str = "load",
) -> None:
    """Stage the county-level table, validate it, and overwrite ``target`` with it.

    Use a separate ``run_dir`` for each month. Calling again with the same one resumes from the first
    incomplete step, whether the earlier call failed or was stopped early with ``until``. A failed check
    raises :class:`~registry_mart.quality.gate.QualityError` and leaves the warehouse unchanged.
    """
    staging_path = f"{run_dir}/staged"
    actions = {
        "transform": lambda: write_county_table(csv_inputs.read(spark), staging_path),
        "check": lambda: asdict(check_dataset(spark, staging_path)),
        "load": lambda: load_dataset(spark, staging_path, target, "overwrite"),
    }
    step_log = StepLog(spark, f"{run_dir}/steps")
    for step in STEPS[: STEPS.index(until) + 1]:
        step_log.once(step, actions[step])
