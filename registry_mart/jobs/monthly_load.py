"""Incrementally load registrations into the county-level table, each month exactly once.

Each month is one partition and counts as loaded only once it is recorded in the load log. If a run is
interrupted between writing the partition and updating the log, the next run overwrites the partition.
"""

import operator
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from registry_mart.functions.calendar import utc_month_start
from registry_mart.operators.relational import group_count, has_values
from registry_mart.plans.cleaning import registrations_all
from registry_mart.plans.demographics import Dimensions, demographics_all
from registry_mart.schemas import REGISTRATION_REQUIRED
from registry_mart.session import create_local_dataframe
from registry_mart.sources.datasets import overwrite_partitions
from registry_mart.sources.versioned import VersionedTable

LOG_SCHEMA = "month_start date, rows_read bigint, rows_rejected bigint"


@dataclass(frozen=True)
class MonthlyLoad:
    spark: SparkSession
    folder: str
    dimensions: Dimensions

    def run(self, registrations: DataFrame) -> list[date]:
        """Load and return the months not yet logged. Pass only months whose data has fully arrived."""
        new_entries = self.write_pending(registrations)
        if new_entries:
            log_df = self._log.read().unionByName(
                create_local_dataframe(self.spark, new_entries, LOG_SCHEMA)
            )
            self._log.write(log_df.hint("rebalance"))
        return [entry.month_start for entry in new_entries]

    def write_pending(self, registrations: DataFrame) -> list[Row]:
        """Write all unlogged months in one pass and return their log entries, which :meth:`run` then commits."""
        logged_months = self._log.read().collect()
        pending_df = registrations.filter(~_is_received_in(logged_months)).withColumn(
            "month_start", utc_month_start("received_at")
        )
        rejected_count = F.count_if(
            ~has_values(pending_df, REGISTRATION_REQUIRED)
        ).alias("rows_rejected")
        entries = sorted(
            pending_df.groupBy("month_start")
            .agg(F.count("*").alias("rows_read"), rejected_count)
            .collect()
        )
        if entries:
            wide_df = demographics_all(
                registrations_all(pending_df, keep=["month_start"]), self.dimensions
            )
            empty_partitions = [
                str(entry.month_start)
                for entry in entries
                if entry.rows_rejected == entry.rows_read
            ]
            overwrite_partitions(
                wide_df, self.table_path, "month_start", emptied=empty_partitions
            )
        return entries

    def report(self) -> DataFrame:
        """Return the load log with each month's row count in the stored table."""
        log_df = self._log.read()
        if self._log.version() == 0:
            return log_df.withColumn("rows_loaded", F.lit(0).cast("bigint"))
        stored_df = self.spark.read.schema("state string, month_start date").parquet(
            self.table_path
        )
        return log_df.join(
            group_count(stored_df, ["month_start"], "rows_loaded"),
            "month_start",
            "left",
        ).fillna(0)

    @property
    def table_path(self) -> str:
        return f"{self.folder}/rows"

    @property
    def _log(self) -> VersionedTable:
        return VersionedTable(self.spark, f"{self.folder}/load_log", LOG_SCHEMA)


def _is_received_in(months: Sequence[Row]) -> Column:
    """Build a filter for rows received in any of ``months``, using timestamp ranges to allow predicate pushdown."""
    month_indices = {
        month.month_start.year * 12 + month.month_start.month - 1 for month in months
    }
    starts = sorted(index for index in month_indices if index - 1 not in month_indices)
    ends = sorted(
        index + 1 for index in month_indices if index + 1 not in month_indices
    )

    def to_timestamp(index: int) -> Column:
        return F.lit(datetime(index // 12, index % 12 + 1, 1, tzinfo=UTC))

    received_at = F.col("received_at")
    predicates = (
        (received_at >= to_timestamp(start)) & (received_at < to_timestamp(end))
        for start, end in zip(starts, ends)
    )
    return reduce(operator.or_, predicates, F.lit(False))
