"""Helpers for reading input streams, starting queries and writing batch results exactly once."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from typing import ClassVar, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from registry_mart.schemas import TABLE_SCHEMAS
from registry_mart.session import create_local_dataframe, overridden
from registry_mart.sources import filesystem
from registry_mart.sources.datasets import parquet_scan, write_table
from registry_mart.sources.tables import create_file_stream_reader
from registry_mart.sources.versioned import VersionedTable

STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Cap total state store memory per executor, even when it takes over partitions from lost executors.
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    # Tracking the state row count would add a lookup to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamJob(Protocol):
    """The interface implemented by every streaming job.

    ``FEEDS`` maps each raw input table to the columns the job requires. ``start`` takes one
    stream per feed, plus ``options``.
    """

    FEEDS: ClassVar[Mapping[str, Sequence[str]]]
    spark: SparkSession
    start: Callable[..., StreamingQuery]

    def result(self) -> DataFrame: ...


def read_feed_streams(job: StreamJob, input_dir: str) -> list[DataFrame]:
    """Return one Parquet file stream per feed of the job, reading from ``input_dir/<table>``."""
    return [
        create_file_stream_reader(job.spark)
        .schema(TABLE_SCHEMAS[table])
        .parquet(f"{input_dir}/{table}")
        .select(*columns)
        for table, columns in job.FEEDS.items()
    ]


@dataclass(frozen=True)
class StreamOptions:
    """Trigger and state partitioning options for a streaming job.

    Without a trigger ``interval`` such as ``"5 minutes"``, the job processes all available data and stops.
    ``state_partitions`` defaults to the session's shuffle partitions and cannot change after the first run.
    """

    interval: str | None = None
    state_partitions: int | None = None

    def start(
        self, spark: SparkSession, writer: DataStreamWriter, job_dir: str
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        config = dict(STATE_STORE_CONFIG)
        if self.state_partitions:
            config["spark.sql.shuffle.partitions"] = str(self.state_partitions)
        # A query copies the session config on startup, so the overrides can be reverted afterwards.
        with overridden(spark, config):
            return (
                writer.option("checkpointLocation", f"{job_dir}/checkpoint")
                .trigger(**trigger)
                .start()
            )


AVAILABLE_NOW_OPTIONS = StreamOptions()


@dataclass(frozen=True)
class BatchPartitionedDataset:
    """A dataset partitioned by ``batch_id``. A retried batch overwrites its own partition."""

    spark: SparkSession
    path: str
    schema: str

    def write(self, batch_id: int, rows: DataFrame) -> DataFrame:
        """Write a batch's rows and read them back."""
        return write_table(rows, f"{self.path}/batch_id={batch_id}")

    def read(self) -> DataFrame:
        return read_appended(self.spark, self.path, self.schema)

    def numbered(self) -> DataFrame:
        """Read all rows, including the ``batch_id`` partition column."""
        return read_appended(self.spark, self.path, f"{self.schema}, batch_id bigint")


def read_appended(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a job's output so far, or return an empty DataFrame if no batch has been written."""
    return (
        parquet_scan(spark, path, schema)
        if filesystem.exists(spark, path)
        else create_local_dataframe(spark, [], schema)
    )


@contextmanager
def cached(batch: DataFrame) -> Iterator[DataFrame]:
    """Persist a batch for the duration of a ``with`` block. Lost partitions are recomputed."""
    try:
        yield batch.persist()
    finally:
        batch.unpersist()


def apply_count_deltas(
    totals: VersionedTable, step: int, deltas: DataFrame, keys: Sequence[str]
) -> None:
    """Add signed deltas to the stored totals, dropping keys whose counts are all zero.

    Steps start at 0 and each creates one table version. An already applied step is skipped, so retries
    are idempotent.
    """
    version = totals.version()
    if version > step:
        return
    if version < step:
        raise RuntimeError(
            f"{totals.path} holds {version} steps, but its checkpoint has passed {step}"
        )
    current_df = totals.read()
    measures = [name for name in current_df.columns if name not in keys]
    updated_df = (
        current_df.unionByName(deltas)
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    totals.write(updated_df.filter(" OR ".join(f"{name} != 0" for name in measures)))
