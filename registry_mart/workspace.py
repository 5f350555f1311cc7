"""Scratch directories and checkpoints, kept on shared storage so that they survive executor loss."""

import tempfile
import threading
import uuid

from pyspark.sql import DataFrame, SparkSession

from registry_mart.sources import filesystem

_SETUP_LOCK = threading.RLock()


def shared_folder(spark: SparkSession) -> str:
    """The folder named in ``spark.checkpoint.dir``. Only a local session may do without one."""
    sc = spark.sparkContext
    with _SETUP_LOCK:
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
        )
        if checkpoint_dir:
            return checkpoint_dir.rstrip("/")
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="registry-mart-"))
        return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a unique directory on shared storage that is deleted when the application exits."""
    scratch_dir = f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"
    fs, path = filesystem.get_fs_and_path(spark, scratch_dir)
    fs.mkdirs(path)
    fs.deleteOnExit(path)
    return scratch_dir


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage and return it with its lineage truncated."""
    sc = df.sparkSession.sparkContext
    with _SETUP_LOCK:
        checkpoint_dir = shared_folder(df.sparkSession)
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(checkpoint_dir)
    return df.checkpoint()


def checkpoint_to_parquet(
    df: DataFrame, target_session: SparkSession | None = None
) -> DataFrame:
    """Like :func:`checkpoint`, but write Parquet, which is smaller and supports column pruning.

    The result is bound to ``target_session``, which defaults to the session of ``df``.
    """
    path = f"{create_scratch_dir(df.sparkSession, 'table')}/rows"
    renamed_df = df.toDF(*(f"c{i}" for i in range(len(df.columns))))
    renamed_df.write.parquet(path)
    return (
        (target_session or df.sparkSession)
        .read.schema(renamed_df.schema)
        .parquet(path)
        .toDF(*df.columns)
    )
