"""Compact the small files that repeated loads leave in a dataset partitioned by state."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_mart.operators.joins import join_null_safe
from registry_mart.quality.checksums import compare_state_checksums
from registry_mart.session import create_local_dataframe, clone_session
from registry_mart.sources import filesystem
from registry_mart.sources.datasets import parquet_scan
from registry_mart.sources.deliveries import BINARY_FILE_SCHEMA
from registry_mart.sources.rewrites import recover_pending_overwrite, replace_states
from registry_mart.workspace import checkpoint

TARGET_FILE_BYTES = 128 * 1024 * 1024

# Each output file consists of whole input splits. This many splits per file keeps a state's files similar in size.
SPLITS_PER_FILE = 8

# Each state adds a union branch to the query plan, so states are rewritten in batches of this size.
STATES_PER_REWRITE = 100


def compact_dataset(
    spark: SparkSession, path: str, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Compact state partitions that have more files than their size requires; return file statistics per state.

    Other partitions are left untouched. New files replace old ones only after their checksums match,
    and an interrupted run is completed by the next one.
    """
    recover_pending_overwrite(spark, path)
    before_df = checkpoint(_summarize_files_by_state(spark, path, "before"))
    target_file_count = F.ceil(F.col("bytes_before") / target_bytes)
    fragmented = (
        before_df.withColumn("allowance", target_file_count)
        .filter("files_before > allowance")
        .collect()
    )
    if fragmented:
        compaction_spark = _create_compaction_session(
            spark, target_bytes, max(row.largest_file for row in fragmented)
        )
        stored_df = parquet_scan(compaction_spark, path)
        for start in range(0, len(fragmented), STATES_PER_REWRITE):
            target_file_counts = {
                row.state: row.allowance
                for row in fragmented[start : start + STATES_PER_REWRITE]
            }
            _merge_files(stored_df, target_file_counts, path)
    after_df = _summarize_files_by_state(spark, path, "after").select(
        "state", "files_after"
    )
    return checkpoint(
        join_null_safe(before_df.drop("largest_file"), after_df, ["state"])
    )


def _summarize_files_by_state(spark: SparkSession, path: str, suffix: str) -> DataFrame:
    schema = f"{BINARY_FILE_SCHEMA}, state string"
    has_partitions = filesystem.glob_exists(spark, f"{path}/state=*/*.parquet")
    files_df = (
        spark.read.load(path, "binaryFile", schema)
        if has_partitions
        else create_local_dataframe(spark, [], schema)
    )
    return files_df.groupBy("state").agg(
        F.count("*").alias(f"files_{suffix}"),
        F.sum("length").alias(f"bytes_{suffix}"),
        F.max("length").alias("largest_file"),
    )


def _create_compaction_session(
    spark: SparkSession, target_bytes: int, max_file_bytes: int
) -> SparkSession:
    """Create a session that packs input files into splits by actual size, regardless of core count.

    Files within the target size are never split, because one of the splits would get all of the file's rows.
    """
    spark_conf = {
        "spark.sql.files.maxPartitionBytes": min(
            target_bytes, max(target_bytes // SPLITS_PER_FILE, max_file_bytes)
        ),
        "spark.sql.files.openCostInBytes": "16k",
        "spark.sql.files.minPartitionNum": 1,
        # Otherwise a union of states that have one partition each would run as a single task.
        "spark.sql.unionOutputPartitioning": "false",
    }
    return clone_session(spark, spark_conf)


def _merge_files(
    stored_df: DataFrame, target_file_counts: dict[str | None, int], path: str
) -> None:
    """Coalesce each state to its target file count, using one task per output file and no shuffle."""
    is_fragmented = F.col("state").isin(list(target_file_counts)) | (
        F.isnull("state") & (None in target_file_counts)
    )
    original_df = stored_df.filter(is_fragmented)
    coalesced_dfs = [
        stored_df.filter(F.col("state").eqNullSafe(state)).coalesce(n)
        for state, n in target_file_counts.items()
    ]

    def verify_checksums(staged_df: DataFrame) -> None:
        if (
            mismatch := compare_state_checksums(original_df, staged_df)
            .filter("NOT identical")
            .first()
        ):
            raise RuntimeError(
                f"Compacting {path} would change the rows of state {mismatch.state}"
            )

    replace_states(reduce(DataFrame.union, coalesced_dfs), path, verify_checksums)
