"""Partitioning helpers for stages whose input size in bytes understates their processing cost."""

import math
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from registry_mart.limits import TASK_SORT_ROWS
from registry_mart.session import estimate_size_bytes, overridden

# Inputs with at least this many bytes per core already get enough partitions from the scan.
BYTES_PER_CORE = 16 * 1024 * 1024

# Sorting fewer rows than this is not worth another core.
ROWS_PER_CORE = 10_000


def repartition_if_small(df: DataFrame, unique_key: str) -> DataFrame:
    """Repartition a small input evenly across cores before a high fan-out step. Large inputs are not shuffled."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(num_cores, unique_key)
        if estimate_size_bytes(df) < num_cores * BYTES_PER_CORE
        else df
    )


def num_sort_partitions(spark: SparkSession, num_rows: int) -> int:
    """Return the partition count for sorting ``num_rows`` rows, scaled to keep partition size bounded."""
    num_cores = min(
        spark.sparkContext.defaultParallelism, 1 + num_rows // ROWS_PER_CORE
    )
    return max(num_cores, math.ceil(num_rows / TASK_SORT_ROWS.of(spark)))


def override_shuffle_partitions(
    spark: SparkSession, num_partitions: int
) -> AbstractContextManager[None]:
    """Temporarily fix the shuffle partition count, without coalescing partitions that compress well."""
    settings = {
        "spark.sql.shuffle.partitions": num_partitions,
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    return overridden(spark, settings)
