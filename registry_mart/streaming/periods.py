"""Streaming state partitioned by period, so a batch's cost depends on its periods rather than the full history.

Records arrive months late, so state can never be evicted. However, a batch touches only a few periods,
and it neither lists nor reads the partitions of any others.
"""

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_mart.operators.relational import distinct_rows
from registry_mart.schemas import column_names
from registry_mart.session import create_local_dataframe
from registry_mart.sources import filesystem

PERIOD_DAYS = 28


def date_to_period(date_col: Column | str) -> Column:
    return F.floor(F.unix_date(date_col) / PERIOD_DAYS)


def get_distinct_periods(rows: DataFrame) -> set[int]:
    """Collect the distinct ``period`` values in ``rows``, one per partition directory."""
    return {row.period for row in rows.select("period").distinct().collect()}


@dataclass(frozen=True)
class PeriodPartitionedDataset:
    """A dataset partitioned by ``period`` and ``batch_id``. A retried batch overwrites its own partitions."""

    spark: SparkSession
    path: str
    schema: str

    def write(
        self, batch_id: int, rows: DataFrame, periods: Collection[int]
    ) -> DataFrame:
        """Write a batch's rows, which must fall within ``periods``, and read them back."""
        output_df = rows.select(
            *column_names(self.schema), F.lit(batch_id).alias("batch_id")
        ).hint("rebalance", "period")
        writer = output_df.write.partitionBy("period", "batch_id").option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.parquet(self.path, mode="overwrite")
        return self._scan(
            [
                (period, batch)
                for period, batch in self._folders(periods)
                if batch == batch_id
            ]
        )

    def write_unseen(
        self, batch_id: int, rows: DataFrame, id_col: str, periods: Collection[int]
    ) -> DataFrame:
        """Like :meth:`write`, but deduplicate within the batch and against earlier batches.

        Duplicates are assumed to fall in the same period.
        """
        deduped_df = distinct_rows(rows, column_names(self.schema))
        existing_df = self.earlier(batch_id, periods)
        return self.write(
            batch_id, deduped_df.join(existing_df, id_col, "left_anti"), periods
        )

    def earlier(self, batch_id: int, periods: Collection[int]) -> DataFrame:
        """Read the rows written to ``periods`` by all batches before ``batch_id``."""
        return self._scan(
            [
                (period, batch)
                for period, batch in self._folders(periods)
                if batch < batch_id
            ]
        )

    def latest(
        self,
        before_batch_id: float = float("inf"),
        periods: Collection[int | str] = ("*",),
    ) -> DataFrame:
        """Read each period's latest batch before ``before_batch_id``, for totals that batches rewrite in full."""
        return self._scan(
            {
                period: batch
                for period, batch in self._folders(periods)
                if batch < before_batch_id
            }.items()
        )

    def _folders(self, periods: Collection[int | str]) -> list[tuple[int, int]]:
        """List the existing ``(period, batch_id)`` partitions in ascending order."""
        patterns = (f"{self.path}/period={period}/batch_id=*" for period in periods)
        paths = (
            path
            for pattern in patterns
            for path in filesystem.glob_paths(self.spark, pattern)
        )
        return sorted(
            tuple(int(segment.partition("=")[2]) for segment in path.split("/")[-2:])
            for path in paths
        )

    def _scan(self, partitions: Collection[tuple[int, int]]) -> DataFrame:
        if not partitions:
            return create_local_dataframe(self.spark, [], self.schema)
        paths = (
            f"{self.path}/period={period}/batch_id={batch}"
            for period, batch in partitions
        )
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*paths).select(*column_names(self.schema))
