"""Build the city-level table from three independent branches.

Only the registrations input grows, so its branch can run on a large cluster and be retried separately
from the two small ones. The branches share data only through the datasets they write.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_mart.jobs.build import write_city_table
from registry_mart.jobs.steps import StepLog
from registry_mart.operators.relational import has_values
from registry_mart.plans.cleaning import registrations_distinct, clean_vehicle_catalog
from registry_mart.plans.demographics import Dimensions
from registry_mart.plans.states import state_dimension
from registry_mart.quality.gate import (
    KEY_COLUMNS,
    check_dataset,
    enforce_quality_checks,
)
from registry_mart.schemas import CATALOG_KEY, CATALOG_REQUIRED, REGISTRATION_REQUIRED
from registry_mart.session import create_local_dataframe, run_concurrently
from registry_mart.sources.datasets import write_table
from registry_mart.sources.tables import RawInputs

BRANCHES = ("registrations", "catalog", "states")
ROW_COUNTS_SCHEMA = (
    "branch string, rows_in bigint, rows_rejected bigint, rows_out bigint"
)


class BranchRowCounts(NamedTuple):
    branch: str
    rows_in: int
    rows_rejected: int
    rows_out: int


@dataclass(frozen=True)
class BranchedBuild:
    """A resumable build that stores its outputs and progress in ``folder``. Completed branches are skipped."""

    spark: SparkSession
    inputs: RawInputs
    folder: str

    def run(self) -> DataFrame:
        """Run pending branches concurrently, merge them, and return row counts for each branch and the merge."""
        branch_counts = run_concurrently(
            self.spark, *(partial(self.run_branch, name) for name in BRANCHES)
        )
        merged_counts = BranchRowCounts(
            "merged",
            branch_counts[0].rows_out,
            0,
            self._log.once("merged", self._merge),
        )
        return create_local_dataframe(
            self.spark, [*branch_counts, merged_counts], ROW_COUNTS_SCHEMA
        )

    def run_branch(self, name: str) -> BranchRowCounts:
        """Write and validate the dataset for one of :data:`BRANCHES`."""
        builders = {
            "registrations": self._registrations,
            "catalog": self._catalog,
            "states": self._states,
        }
        return BranchRowCounts(*self._log.once(name, builders[name]))

    @property
    def _log(self) -> StepLog:
        return StepLog(self.spark, f"{self.folder}/steps")

    def _registrations(self) -> BranchRowCounts:
        raw_df = self.inputs.registrations
        return self._store(
            "registrations",
            raw_df,
            registrations_distinct(raw_df),
            REGISTRATION_REQUIRED,
            KEY_COLUMNS,
        )

    def _catalog(self) -> BranchRowCounts:
        raw_df = self.inputs.vehicle_specs
        return self._store(
            "catalog",
            raw_df,
            clean_vehicle_catalog(raw_df),
            CATALOG_REQUIRED,
            CATALOG_KEY,
        )

    def _states(self) -> BranchRowCounts:
        raw_df = self.inputs.state_population
        return self._store(
            "states",
            raw_df,
            state_dimension(raw_df, self.inputs.state_codes),
            required=(),
            keys=(),
        )

    def _store(
        self,
        name: str,
        raw_df: DataFrame,
        cleaned_df: DataFrame,
        required: Sequence[str],
        keys: Sequence[str],
    ) -> BranchRowCounts:
        stored_df, (rows_in, rows_rejected) = run_concurrently(
            self.spark,
            lambda: write_table(cleaned_df, f"{self.folder}/{name}"),
            raw_df.agg(F.count("*"), F.count_if(~has_values(raw_df, required))).first,
        )
        return BranchRowCounts(
            name,
            rows_in,
            rows_rejected,
            enforce_quality_checks(stored_df, keys, keys).row_count,
        )

    def _merge(self) -> int:
        registrations, catalog, states = (
            self.spark.read.parquet(f"{self.folder}/{name}") for name in BRANCHES
        )
        path = f"{self.folder}/merged"
        write_city_table(registrations, Dimensions.of(states, catalog), path)
        return check_dataset(self.spark, path).row_count
