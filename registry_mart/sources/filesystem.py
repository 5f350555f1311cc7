"""Path operations and marker files for any Hadoop-compatible file system."""

import uuid
from bisect import bisect_left

from pyspark.sql import SparkSession


def get_fs_and_path(spark: SparkSession, path: str):
    """Return the Hadoop ``FileSystem`` and ``Path`` for a URI. PySpark has no public API for these."""
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob_exists(spark: SparkSession, pattern: str) -> bool:
    """Return whether any path matches a glob pattern."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return bool(fs.globStatus(hadoop_path))


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a glob pattern."""
    fs, hadoop_path = get_fs_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def find_last_file_number(spark: SparkSession, directory: str) -> int:
    """Return the highest number among files named 1, 2, 3, ..., or 0. Uses exponential search to avoid a listing."""
    upper_bound = 1
    while exists(spark, f"{directory}/{upper_bound}"):
        upper_bound *= 2
    return bisect_left(
        range(1, upper_bound),
        True,
        key=lambda number: not exists(spark, f"{directory}/{number}"),
    )


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI of a path."""
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def size_in_bytes(spark: SparkSession, path: str) -> int:
    fs, hadoop_path = get_fs_and_path(spark, path)
    return fs.getContentSummary(hadoop_path).getLength()


def make_folder(spark: SparkSession, directory: str) -> None:
    fs, hadoop_path = get_fs_and_path(spark, directory)
    fs.mkdirs(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not already exist."""
    fs, target_path = get_fs_and_path(spark, target)
    if fs.exists(target_path):
        raise FileExistsError(target)
    fs.mkdirs(target_path.getParent())
    if not fs.rename(get_fs_and_path(spark, source)[1], target_path):
        raise OSError(f"Could not move {source} to {target}")


def write_marker(
    spark: SparkSession, directory: str, name: str, text: str = ""
) -> None:
    """Create a marker file by writing a temporary file and renaming it, so a crash cannot leave a partial marker."""
    temp_path = f"{directory}/.draft-{uuid.uuid4().hex}"
    fs, hadoop_path = get_fs_and_path(spark, temp_path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(text.encode())
    finally:
        stream.close()
    move(spark, temp_path, f"{directory}/{name}")


def read_marker(spark: SparkSession, directory: str, name: str) -> str:
    fs, hadoop_path = get_fs_and_path(spark, f"{directory}/{name}")
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes()).decode()
    finally:
        stream.close()
