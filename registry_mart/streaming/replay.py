"""Replay stored tables through a streaming job, to test the job or compare it with a batch run."""

import math
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_mart.session import overridden, run_concurrently
from registry_mart.sources import filesystem
from registry_mart.sources.tables import read_table
from registry_mart.streaming.runtime import StreamJob, StreamOptions, read_feed_streams
from registry_mart.workspace import create_scratch_dir

INPUT_BYTES_PER_STATE_PARTITION = 1024**3


def replay(job: StreamJob, data_dir: str, num_deliveries: int = 3) -> DataFrame:
    """Replay every row of the job's raw tables, unchanged and in arrival order, and return the job's result.

    The job stops after each delivery and restarts from its checkpoint for the next one, as a
    scheduled job would.
    """
    spark = job.spark
    replay_dir = create_scratch_dir(spark, "replay")

    def stage_table(table: str) -> None:
        deliveries_df = _assign_deliveries(
            read_table(spark, data_dir, table), num_deliveries
        )
        deliveries_df.select("delivery", *job.FEEDS[table]).write.partitionBy(
            "delivery"
        ).parquet(f"{replay_dir}/held/{table}")
        filesystem.make_folder(spark, f"{replay_dir}/inbox/{table}")

    # Allow one open writer per delivery so that tasks do not have to sort their input before writing.
    with overridden(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": num_deliveries + 1}
    ):
        run_concurrently(spark, *(partial(stage_table, table) for table in job.FEEDS))
    min_partitions = math.ceil(
        filesystem.size_in_bytes(spark, replay_dir) / INPUT_BYTES_PER_STATE_PARTITION
    )
    options = StreamOptions(
        state_partitions=max(min_partitions, spark.sparkContext.defaultParallelism)
    )

    streams = read_feed_streams(job, f"{replay_dir}/inbox")
    for delivery in range(num_deliveries):
        for table in job.FEEDS:
            staged_path = f"{replay_dir}/held/{table}/delivery={delivery}"
            if filesystem.exists(spark, staged_path):
                filesystem.move(
                    spark,
                    staged_path,
                    f"{replay_dir}/inbox/{table}/delivery-{delivery}",
                )
        job.start(*streams, options=options).awaitTermination()
    return job.result()


def _assign_deliveries(df: DataFrame, num_deliveries: int) -> DataFrame:
    """Add a ``delivery`` column that buckets rows into equal-width ``received_at`` intervals."""
    received_ts = F.unix_seconds("received_at")
    min_ts, max_ts = df.agg(
        F.zeroifnull(F.min(received_ts)), F.zeroifnull(F.max(received_ts))
    ).first()
    return df.withColumn(
        "delivery",
        F.floor((received_ts - min_ts) * num_deliveries / (max_ts - min_ts + 1)),
    )
