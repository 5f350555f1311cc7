"""Streaming validation of incoming CSV files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from registry_mart.operators.relational import group_count, require_not_null
from registry_mart.quality.quarantine import get_rejected_rows
from registry_mart.schemas import REGISTRATION_REQUIRED, TABLE_SCHEMAS, table_columns
from registry_mart.session import run_concurrently
from registry_mart.sources.deliveries import (
    DELIVERED_ROW_SCHEMA,
    parse_delivered_rows,
    missing_headers,
    split_lines,
)
from registry_mart.streaming.runtime import (
    AVAILABLE_NOW_OPTIONS,
    BatchPartitionedDataset,
    StreamOptions,
    cached,
)

INCOMPLETE_SCHEMA = f"{DELIVERED_ROW_SCHEMA}, missing_columns string"
REJECTED_FILES_SCHEMA = (
    f"{TABLE_SCHEMAS['registration_files']}, status string, missing_headers string"
)
LOG_SCHEMA = (
    "file_id bigint, status string, published_rows bigint, quarantined_rows bigint"
)


class DeliveryGateStream:
    """Rejects files that lack required headers, quarantines incomplete rows and publishes valid rows."""

    FEEDS = {"registration_files": table_columns("registration_files")}

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.published = BatchPartitionedDataset(
            spark, f"{folder}/published", DELIVERED_ROW_SCHEMA
        )
        self.incomplete_rows = BatchPartitionedDataset(
            spark, f"{folder}/quarantine/rows", INCOMPLETE_SCHEMA
        )
        self.refused_files = BatchPartitionedDataset(
            spark, f"{folder}/quarantine/files", REJECTED_FILES_SCHEMA
        )
        self.log = BatchPartitionedDataset(spark, f"{folder}/intake_log", LOG_SCHEMA)

    def start(
        self, deliveries: DataFrame, options: StreamOptions = AVAILABLE_NOW_OPTIONS
    ) -> StreamingQuery:
        return options.start(
            self.spark, deliveries.writeStream.foreachBatch(self._take_in), self.folder
        )

    def _take_in(self, deliveries: DataFrame, batch_id: int) -> None:
        """Route one batch to the outputs. The log is written last and counts the rows actually stored."""
        status = F.when(F.isnull("headers"), "empty").when(
            F.isnotnull("missing_headers"), "bad_header"
        )
        files = (
            split_lines(deliveries)
            .withColumn("missing_headers", missing_headers())
            .withColumn("status", status.otherwise("accepted"))
        )
        is_accepted = F.col("status") == "accepted"
        invalid_files = files.filter(~is_accepted).select(
            *deliveries.columns, "status", "missing_headers"
        )

        with cached(parse_delivered_rows(files.filter(is_accepted))) as parsed_rows:
            published_rows, quarantined_rows, rejected_files = run_concurrently(
                self.spark,
                lambda: self.published.write(
                    batch_id, require_not_null(parsed_rows, REGISTRATION_REQUIRED)
                ),
                lambda: self.incomplete_rows.write(
                    batch_id, get_rejected_rows(parsed_rows, REGISTRATION_REQUIRED)
                ),
                lambda: self.refused_files.write(batch_id, invalid_files),
            )
        log_entries = (
            deliveries.select("file_id")
            .join(rejected_files.select("file_id", "status"), "file_id", "left")
            .join(
                group_count(published_rows, ["file_id"], "published_rows"),
                "file_id",
                "left",
            )
            .join(
                group_count(quarantined_rows, ["file_id"], "quarantined_rows"),
                "file_id",
                "left",
            )
        )
        self.log.write(batch_id, log_entries.fillna("accepted").fillna(0))

    def result(self) -> DataFrame:
        return self.log.read()
