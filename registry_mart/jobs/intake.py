"""Ingest raw CSV files into the county-level wide table and reconcile the registration line counts.

Registrations are parsed line by line, so a malformed line does not affect any other. Registrations, catalog
and states are independent branches that share data only through the datasets they write.
"""

from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_mart.jobs.branches import BRANCHES
from registry_mart.jobs.steps import StepLog
from registry_mart.operators.relational import group_count, has_values
from registry_mart.plans.cleaning import registrations_all, clean_vehicle_catalog
from registry_mart.plans.demographics import Dimensions, demographics_all
from registry_mart.plans.states import state_dimension
from registry_mart.quality.gate import check_dataset
from registry_mart.schemas import CSV_HEADERS, REGISTRATION_REQUIRED
from registry_mart.session import run_concurrently
from registry_mart.sources.csv_files import read_csv_lines
from registry_mart.sources.datasets import (
    repartition_for_write,
    parquet_scan,
    parquet_sink,
    write_table,
)
from registry_mart.sources.tables import CsvInputs

REGISTRATION_HEADERS = {"record_id": "Record ID", **CSV_HEADERS["registrations"]}


@dataclass(frozen=True)
class CsvIngestion:
    """A resumable ingestion that stores its outputs and progress in ``folder``. Completed steps are skipped."""

    spark: SparkSession
    files: CsvInputs
    folder: str

    def run(self) -> None:
        """Run pending branches concurrently, then publish the ``wide`` table if the line counts reconcile."""
        run_concurrently(
            self.spark, *(partial(self.run_branch, name) for name in BRANCHES)
        )
        self._log.once("wide", self._publish)

    def run_branch(self, name: str) -> int:
        """Write the dataset for one of :data:`BRANCHES` from its CSV files and return its row count."""
        builder = {
            "registrations": self._registrations,
            "catalog": self._catalog,
            "states": self._states,
        }[name]
        return self._log.once(
            name, lambda: write_table(builder(), f"{self.folder}/{name}").count()
        )

    def stored(self, name: str) -> DataFrame:
        """Read a branch's dataset, the ``quarantine`` table or the ``wide`` table."""
        return parquet_scan(self.spark, f"{self.folder}/{name}")

    def record_statuses(self) -> DataFrame:
        """Return each record's line count, status (loaded or rejection reason), parsed model and wide row count."""
        loaded_df = self.stored("registrations").select(
            "record_id", F.lit("loaded").alias("reason"), "model"
        )
        lines_df = loaded_df.unionByName(
            self.stored("quarantine").select(*loaded_df.columns)
        )
        records_df = lines_df.groupBy("record_id").agg(
            F.count("*").alias("line_count"),
            F.min("reason").alias("status"),
            F.min("model").alias("model"),
        )
        wide_counts_df = group_count(self.stored("wide"), ["record_id"], "wide_rows")
        return records_df.join(wide_counts_df, "record_id", "left").fillna(
            {"wide_rows": 0}
        )

    @property
    def _log(self) -> StepLog:
        return StepLog(self.spark, f"{self.folder}/steps")

    def _lines(self) -> DataFrame:
        return read_csv_lines(
            self.spark,
            self.files.registrations,
            REGISTRATION_HEADERS,
            optional=("vin_prefix", "city"),
        )

    def _registrations(self) -> DataFrame:
        """Return the valid rows and quarantine the rest with their source file, raw text and ``reason``."""
        lines_df = self._lines().filter(F.col("kind").isin("data", "broken"))
        is_malformed = F.col("kind") == "broken"
        flagged_df = lines_df.withColumns(
            {
                "record_id": F.col("record_id").try_cast("long"),
                "model": F.when(~is_malformed, F.col("model")),
                "reason": F.when(is_malformed, "broken").when(
                    ~has_values(lines_df, REGISTRATION_REQUIRED), "incomplete"
                ),
            }
        )
        rejected_df = flagged_df.filter(F.isnotnull("reason")).select(
            "record_id", "model", "reason", "file", "line"
        )
        write_table(rejected_df, f"{self.folder}/quarantine")
        return flagged_df.filter(F.isnull("reason")).drop(
            "file", "line", "kind", "reason"
        )

    def _catalog(self) -> DataFrame:
        return clean_vehicle_catalog(self.files.scan(self.spark, "vehicle_specs"))

    def _states(self) -> DataFrame:
        return state_dimension(
            *(
                self.files.scan(self.spark, name)
                for name in ("state_population", "state_codes")
            )
        )

    def _publish(self) -> int:
        loaded_count = self._account_for_lines()
        registrations, catalog, states = map(self.stored, BRANCHES)
        cleaned_df = repartition_for_write(
            registrations_all(registrations, keep=["record_id"]), row_count=loaded_count
        )
        parquet_sink(
            demographics_all(cleaned_df, Dimensions.of(states, catalog)),
            f"{self.folder}/wide",
            cluster=False,
        )
        return check_dataset(self.spark, f"{self.folder}/wide").row_count

    def _account_for_lines(self) -> int:
        """Recount the source lines, reconcile them with the stored rows, and return the loaded row count."""
        kind = F.col("kind")
        file_stats = (
            self._lines()
            .groupBy("file")
            .agg(
                F.count_if(kind.isin("data", "broken")).alias("lines"),
                F.bool_or(kind == "header").alias("has_header"),
            )
        )
        lacks_header = (F.col("lines") > 0) & ~F.col("has_header")
        source_count, invalid_file = file_stats.agg(
            F.zeroifnull(F.sum("lines")), F.min(F.when(lacks_header, F.col("file")))
        ).first()
        if invalid_file:
            raise ValueError(
                f"{invalid_file} does not have the header line of the other files"
            )
        loaded_count, quarantined_count = (
            self.stored(name).count() for name in ("registrations", "quarantine")
        )
        if source_count != loaded_count + quarantined_count:
            raise RuntimeError(
                f"Of {source_count} data lines, {loaded_count} are loaded and {quarantined_count} quarantined"
            )
        return loaded_count
