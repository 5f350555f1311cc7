"""Crash-safe overwrites of a dataset's state partitions.

Spark commits partitions one at a time, deleting each old partition first. To avoid data loss, the new rows
are first written in full to a staging directory, from which the commit can be retried until it succeeds.
"""

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from registry_mart.session import overridden, clone_session
from registry_mart.sources import filesystem
from registry_mart.sources.datasets import overwrite_partitions, parquet_scan
from registry_mart.sources.journal import RewriteJournal

# Make each task read exactly one whole file, so that a copy preserves the source's file layout.
ONE_FILE_PER_TASK_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "1t",
    "spark.sql.files.openCostInBytes": "1t",
}

# By default Spark sorts a task's rows by state before writing, and a file's rows are far larger in memory than
# on disk. With this setting, a task writes rows as they arrive and only sorts the rest if it sees a second state.
UNSORTED_WRITE_SETTINGS = {"spark.sql.maxConcurrentOutputFileWriters": "2"}


def replace_states(
    df: DataFrame,
    dataset_path: str,
    validate: Callable[[DataFrame], None] | None = None,
) -> None:
    """Overwrite the state partitions present in ``df``. ``validate`` receives the staged rows and can raise to abort."""
    spark = df.sparkSession
    staging_id = uuid.uuid4().hex
    staging_dir = _staging_path(dataset_path, staging_id)
    try:
        with overridden(spark, UNSORTED_WRITE_SETTINGS):
            df.write.partitionBy("state").parquet(staging_dir)
        if validate:
            validate(parquet_scan(spark, staging_dir, df.schema))
    except Exception:
        _delete_staging(spark, staging_dir)
        raise
    with RewriteJournal(spark, dataset_path).rewriting({"staged": staging_id}):
        _commit_staged_partitions(spark, dataset_path, staging_id)
    _delete_staging(spark, staging_dir)


def recover_pending_overwrite(spark: SparkSession, dataset_path: str) -> None:
    """Complete an interrupted overwrite. Call this before reading a dataset that you intend to modify.

    The interrupted run's directory under ``_staged`` is no longer needed afterwards, but is not deleted.
    """
    journal = RewriteJournal(spark, dataset_path)
    if pending_entry := journal.interrupted():
        if "staged" not in pending_entry:
            raise RuntimeError(
                f"Another job was stopped while it rewrote {dataset_path}; run that one again first"
            )
        _commit_staged_partitions(spark, dataset_path, pending_entry["staged"])
        journal.close()


def _staging_path(dataset_path: str, staging_id: str) -> str:
    # Dataset readers ignore paths that start with an underscore.
    return f"{dataset_path}/_staged/{staging_id}"


def _commit_staged_partitions(
    spark: SparkSession, dataset_path: str, staging_id: str
) -> None:
    copy_session = clone_session(
        spark, ONE_FILE_PER_TASK_SETTINGS | UNSORTED_WRITE_SETTINGS
    )
    overwrite_partitions(
        parquet_scan(copy_session, _staging_path(dataset_path, staging_id)),
        dataset_path,
        "state",
    )


def _delete_staging(spark: SparkSession, staging_dir: str) -> None:
    fs, hadoop_path = filesystem.get_fs_and_path(spark, staging_dir)
    fs.delete(hadoop_path, True)
