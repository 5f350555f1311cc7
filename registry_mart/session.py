"""SparkSession creation and session-level utilities."""

from collections.abc import Callable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

RECOMMENDED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Optimize skewed joins even when that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Unlike the default INT96, this type has min/max statistics, so timestamp filters can be pushed down.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column costs a dozen JVM calls per expression.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Iterative and streaming jobs run the same plans repeatedly, so let them reuse the generated code.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.ui.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Leave ``master`` unset under ``spark-submit``."""
    builder = SparkSession.builder.appName("registry-mart")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


def clone_session(spark: SparkSession, settings: Mapping[str, Any]) -> SparkSession:
    """Create a session with the config of ``spark`` plus ``settings``, without affecting other queries."""
    new_session = spark.newSession()
    inherited_settings = dict(
        spark.conf.getAll.items() - new_session.conf.getAll.items()
    )
    for key, value in (inherited_settings | dict(settings)).items():
        new_session.conf.set(key, value)
    return new_session


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, Any]) -> Iterator[None]:
    """Temporarily override session settings. They also apply to queries in other threads, so must be safe for those."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    Every action runs to completion even if another fails; the first failure is then raised.
    """
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``, as shown by ``explain("cost")``, without running a job."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def create_local_dataframe(
    spark: SparkSession, rows: Sequence[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, such as a job report, via Arrow so that reading it needs no Python worker."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
