"""Parquet tables that can be overwritten atomically, even with data derived from the same table."""

import math
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from registry_mart.limits import TASK_SORT_ROWS
from registry_mart.operators.partitioning import override_shuffle_partitions
from registry_mart.session import create_local_dataframe
from registry_mart.sources import filesystem


@dataclass(frozen=True)
class VersionedTable:
    """A double-buffered table: each write goes to the inactive of two directories and is committed by a marker file.

    An interrupted write leaves the table unchanged. Only one writer at a time is supported, and a
    DataFrame from :meth:`read` remains valid until the second subsequent write starts.
    """

    spark: SparkSession
    path: str
    schema: str

    def version(self) -> int:
        """Return the number of committed writes."""
        return filesystem.find_last_file_number(self.spark, f"{self.path}/versions")

    def read(self) -> DataFrame:
        """Read the current version, or return an empty DataFrame if nothing has been written yet."""
        version = self.version()
        return (
            self._scan(self._folder(version))
            if version
            else create_local_dataframe(self.spark, [], self.schema)
        )

    def write(self, rows: DataFrame) -> None:
        version = self.version() + 1
        self._store(rows, self._folder(version))
        filesystem.write_marker(self.spark, f"{self.path}/versions", str(version))

    def size_in_bytes(self) -> int:
        version = self.version()
        return (
            filesystem.size_in_bytes(self.spark, self._folder(version))
            if version
            else 0
        )

    def _folder(self, version: int) -> str:
        return f"{self.path}/{'odd' if version % 2 else 'even'}"

    def _scan(self, directory: str) -> DataFrame:
        return self.spark.read.schema(self.schema).parquet(directory)

    def _store(self, rows: DataFrame, directory: str) -> None:
        rows.write.parquet(directory, mode="overwrite")


@dataclass(frozen=True)
class BucketedTable(VersionedTable):
    """A :class:`VersionedTable` bucketed by ``key``, so that it can be joined on that key without a shuffle.

    The first write determines the bucket count, unless :meth:`size_for` has already set it. Input
    should already be hash-partitioned by ``key``; otherwise every task writes a file for every bucket.
    """

    key: str

    def size_for(self, rows: DataFrame) -> None:
        """Set the bucket count based on the row count of ``rows``, unless it is already set.

        One task sorts an entire bucket. Row count is used because compressed size is a poor estimate of sort cost.
        """
        if not filesystem.exists(self.spark, f"{self.path}/buckets"):
            min_buckets = math.ceil(rows.count() / TASK_SORT_ROWS.of(self.spark))
            num_buckets = max(min_buckets, self.spark.sparkContext.defaultParallelism)
            filesystem.write_marker(self.spark, self.path, "buckets", str(num_buckets))

    def buckets(self) -> int:
        return int(filesystem.read_marker(self.spark, self.path, "buckets"))

    def _scan(self, directory: str) -> DataFrame:
        with self._catalog_entry() as table_name:
            table_definition = f"({self.schema}) USING parquet CLUSTERED BY ({self.key}) INTO {self.buckets()} BUCKETS"
            sql_args = {"folder": filesystem.qualify_path(self.spark, directory)}
            self.spark.sql(
                f"CREATE TABLE {table_name} {table_definition} OPTIONS (path :folder)",
                sql_args,
            )
            return self.spark.table(table_name)

    def _store(self, rows: DataFrame, directory: str) -> None:
        self.size_for(rows)
        num_buckets = self.buckets()
        with self._catalog_entry() as table_name, override_shuffle_partitions(
            self.spark, num_buckets
        ):
            writer = rows.write.bucketBy(num_buckets, self.key)
            writer.saveAsTable(
                table_name,
                "parquet",
                "overwrite",
                path=filesystem.qualify_path(self.spark, directory),
            )

    @contextmanager
    def _catalog_entry(self) -> Iterator[str]:
        """Yield a temporary table name and drop the table on exit.

        Spark only tracks bucketing in its catalog. The table is external, so dropping it keeps the data files.
        """
        table_name = f"bucketed_{uuid.uuid4().hex}"
        try:
            yield table_name
        finally:
            self.spark.sql(f"DROP TABLE IF EXISTS {table_name}")
