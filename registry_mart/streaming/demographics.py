"""Streaming jobs that incrementally update the county-level wide table and the state report."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from registry_mart.operators.relational import group_count
from registry_mart.plans.cleaning import (
    CITY_GRAIN,
    registrations_all,
    filter_valid_registrations,
)
from registry_mart.plans.demographics import (
    Dimensions,
    demographics_all,
    demographics_distinct,
)
from registry_mart.plans.reports import STATE_KEYS
from registry_mart.schemas import (
    COUNTY_TABLE_SCHEMA,
    DESCRIPTION_COLUMNS,
    REGISTRATION_REQUIRED,
)
from registry_mart.sources.datasets import repartition_for_write
from registry_mart.sources.versioned import VersionedTable
from registry_mart.streaming.runtime import (
    AVAILABLE_NOW_OPTIONS,
    StreamOptions,
    apply_count_deltas,
    read_appended,
)
from registry_mart.workspace import checkpoint


@dataclass(frozen=True)
class WideTableStream:
    """Appends wide-table rows for incoming registrations to Parquet, partitioned by state."""

    FEEDS = {
        "registrations": (
            "record_id",
            "county",
            *REGISTRATION_REQUIRED,
            "electric_vehicle_type",
        )
    }

    spark: SparkSession
    folder: str
    dimensions: Dimensions

    def start(
        self, registrations: DataFrame, options: StreamOptions = AVAILABLE_NOW_OPTIONS
    ) -> StreamingQuery:
        cleaned_df = repartition_for_write(
            registrations_all(registrations, keep=["record_id"])
        )
        writer = (
            demographics_all(cleaned_df, self.dimensions)
            .writeStream.format("parquet")
            .partitionBy("state")
        )
        return options.start(
            self.spark, writer.option("path", f"{self.folder}/wide"), self.folder
        )

    def result(self) -> DataFrame:
        return read_appended(
            self.spark,
            f"{self.folder}/wide",
            f"record_id bigint, {COUNTY_TABLE_SCHEMA}",
        )


@dataclass(frozen=True)
class StateReportStream:
    """Counts city-level wide-table rows per state, deduplicating registrations across all batches.

    Streaming ``dropDuplicates`` would shuffle every duplicate of a row to one task. An aggregation
    combines them before the shuffle instead. A row is new if its first and latest batch times are equal.
    """

    FEEDS = {"registrations": DESCRIPTION_COLUMNS}

    spark: SparkSession
    folder: str
    dimensions: Dimensions

    def start(
        self, registrations: DataFrame, options: StreamOptions = AVAILABLE_NOW_OPTIONS
    ) -> StreamingQuery:
        # In a stream, current_timestamp() is the logged batch timestamp, so it is stable across retries.
        valid_df = filter_valid_registrations(registrations).withColumn(
            "batch_time", F.current_timestamp()
        )
        deduped_df = valid_df.groupBy(*CITY_GRAIN).agg(
            (F.min("batch_time") == F.max("batch_time")).alias("is_new")
        )
        writer = deduped_df.writeStream.outputMode("update").foreachBatch(self._take_in)
        return options.start(self.spark, writer, self.folder)

    def _take_in(self, batch_df: DataFrame, batch_id: int) -> None:
        wide_df = demographics_distinct(batch_df.filter("is_new"), self.dimensions)
        # State is only committed when the batch is consumed, so materialize it even if its counts are already applied.
        apply_count_deltas(
            self._report,
            batch_id,
            checkpoint(group_count(wide_df, STATE_KEYS)),
            STATE_KEYS,
        )

    def result(self) -> DataFrame:
        return self._report.read()

    @property
    def _report(self) -> VersionedTable:
        return VersionedTable(
            self.spark,
            f"{self.folder}/report",
            "state string, ratio double, count bigint",
        )
