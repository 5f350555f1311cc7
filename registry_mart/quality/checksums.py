"""Checksum-based comparison of large tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def compare_state_checksums(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return ``left_rows``, ``right_rows`` and an ``identical`` flag per state, taking duplicates into account.

    Row hashes are summed map-side, so only partial aggregates are shuffled.
    """
    # Hash the column names too: nulls are skipped, so values in different columns could otherwise collide.
    row_hash = F.xxhash64(
        *(part for name in left.columns for part in (F.lit(name), name))
    ).cast("decimal(20, 0)")
    is_left = F.col("_is_left")
    return (
        left.withColumn("_is_left", F.lit(True))
        .unionByName(right.withColumn("_is_left", F.lit(False)))
        .groupBy("state")
        .agg(
            F.count_if(is_left).alias("left_rows"),
            F.count_if(~is_left).alias("right_rows"),
            (F.sum(F.when(is_left, row_hash).otherwise(-row_hash)) == 0).alias(
                "identical"
            ),
        )
    )
