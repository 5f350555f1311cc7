"""Read and write Parquet datasets partitioned by a single column (``state`` by default)."""

from collections.abc import Iterable, Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from registry_mart.functions.text import quoted
from registry_mart.limits import SAMPLED_BYTES_PER_CORE, TASK_SORT_ROWS
from registry_mart.session import (
    estimate_size_bytes,
    create_local_dataframe,
    overridden,
)
from registry_mart.sources import filesystem
from registry_mart.workspace import checkpoint

# Rebalancing cannot split one map task's output for a single key, so each key is salted into this many buckets.
NUM_SALT_BUCKETS = 16

# A task may have one open writer per state code. Each reserves a one-page buffer, so keep the page size small.
CONCURRENT_WRITER_SETTINGS = {
    "spark.sql.maxConcurrentOutputFileWriters": 64,
    "parquet.page.size": 256 * 1024,
}


def repartition_for_write(
    df: DataFrame, partition_by: str = "state", row_count: int = 0
) -> DataFrame:
    """Repartition by the partition column so that a write produces a few large files.

    Skewed keys are split across tasks according to their size. Rebalancing does this based on shuffle
    bytes, but these rows compress so well that it only splits large inputs. Smaller inputs are instead
    assigned row IDs, checkpointed and range-partitioned evenly. This way the input is computed only once,
    IDs are stable across task retries, and even duplicate rows from one input partition are distributed.
    There is one range partition per core, or more if the row count requires it. Rows are counted during
    checkpointing, and that count is used unless the caller provides ``row_count``.
    """
    spark = df.sparkSession
    num_cores = spark.sparkContext.defaultParallelism
    row_hash = F.xxhash64(*map(quoted, df.columns))
    if df.isStreaming:
        return df.repartitionByRange(
            num_cores, partition_by, F.spark_partition_id(), row_hash
        )
    if estimate_size_bytes(df) > num_cores * SAMPLED_BYTES_PER_CORE.of(spark):
        repartitioned_df = df.withColumn(
            "_salt", F.pmod(row_hash, F.lit(NUM_SALT_BUCKETS))
        ).hint("rebalance", partition_by, "_salt")
    else:
        observation = Observation()
        observed_df = df.observe(observation, F.count("*").alias("rows"))
        salted_df = checkpoint(
            observed_df.withColumn("_salt", F.monotonically_increasing_id())
        )
        row_count = row_count or observation.get.get("rows", 0)
        num_partitions = max(num_cores, 1 + row_count // TASK_SORT_ROWS.of(spark))
        repartitioned_df = salted_df.repartitionByRange(
            num_partitions, partition_by, "_salt"
        )
    # Sort now so that the writer does not have to sort after joins have widened the rows.
    return repartitioned_df.drop("_salt").sortWithinPartitions(partition_by)


def parquet_sink(
    df: DataFrame, path: str, partition_by: str = "state", cluster: bool = True
) -> None:
    """Overwrite the entire dataset, including partitions that ``df`` has no rows for.

    Pass ``cluster=False`` if :func:`repartition_for_write` was applied upstream, while the rows were narrower.
    """
    writer = (
        repartition_for_write(df, partition_by) if cluster else df
    ).write.partitionBy(partition_by)
    writer.option("partitionOverwriteMode", "static").parquet(path, mode="overwrite")
    _write_empty_schema_file(df, path, partition_by)


def overwrite_partitions(
    df: DataFrame, path: str, partition_by: str, emptied: Iterable[str] = ()
) -> None:
    """Overwrite the partitions present in ``df`` and truncate those in ``emptied``, leaving the rest unchanged."""
    writer = df.write.partitionBy(partition_by).option(
        "partitionOverwriteMode", "dynamic"
    )
    writer.parquet(path, mode="overwrite")
    spark = df.sparkSession
    for partition_value in emptied:
        if filesystem.glob_exists(spark, f"{path}/{partition_by}=*/*.parquet"):
            spark.sql(
                f"INSERT OVERWRITE {{stored}} PARTITION ({partition_by} = :value) SELECT * FROM {{nothing}}",
                args={"value": partition_value},
                stored=spark.read.schema(df.schema).parquet(path),
                nothing=create_local_dataframe(spark, [], df.drop(partition_by).schema),
            )
    _write_empty_schema_file(df, path, partition_by)


def use_concurrent_writers(spark: SparkSession) -> AbstractContextManager:
    """Temporarily enable concurrent output writers, so that wide rows are written to each state's file without a sort.

    By default Spark first sorts all of a task's rows, which are far larger in memory than in Parquet. With
    concurrent writers, it only sorts the rows that remain once a task reaches its open file limit.
    """
    return overridden(spark, CONCURRENT_WRITER_SETTINGS)


def _write_empty_schema_file(df: DataFrame, path: str, partition_by: str) -> None:
    """Write an empty file if the dataset has no partitions, so that readers can still infer its schema."""
    if not filesystem.glob_exists(df.sparkSession, f"{path}/{partition_by}=*"):
        df.limit(0).write.parquet(path, mode="append")


def parquet_scan(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read a dataset partitioned by state, keeping ``state`` a string even for numeric-looking values like ``01``.

    If ``schema`` is omitted, it is inferred from the stored files.
    """
    if schema is None:
        inferred_df = spark.read.parquet(path)
        if dict(inferred_df.dtypes).get("state", "string") == "string":
            return inferred_df
        schema = StructType(
            [field for field in inferred_df.schema if field.name != "state"]
        )
        schema.add("state", StringType())
    elif isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    return spark.read.schema(schema).parquet(path).select(*schema.names)


def one_file_per_task(spark: SparkSession) -> AbstractContextManager:
    """Temporarily read one file per task, so that copying a dataset is as balanced as the original write.

    By default Spark would pack the largest files into one task. They are small in bytes but hold half of the rows.
    """
    return overridden(
        spark,
        {
            "spark.sql.files.openCostInBytes": spark.conf.get(
                "spark.sql.files.maxPartitionBytes"
            )
        },
    )


def scan_states(spark: SparkSession, path: str, states: Sequence[str]) -> DataFrame:
    """Read the given states, using partition pruning to skip all others."""
    return parquet_scan(spark, path).filter(F.col("state").isin(list(states)))


def collect_state_partitions(df: DataFrame) -> set[str]:
    """Collect the distinct states in ``df``. With one value per partition, the result is safe to hold on the driver."""
    return {row.state for row in df.select("state").distinct().collect()}


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Overwrite an unpartitioned Parquet table and read it back."""
    df.write.parquet(path, mode="overwrite")
    return df.sparkSession.read.schema(df.schema).parquet(path)
