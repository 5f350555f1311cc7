"""Skew-resistant group aggregates and top-N operators that avoid processing a whole group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registry_mart.operators.joins import join_null_safe
from registry_mart.operators.relational import count_desc_order


def with_group_aggregates(
    df: DataFrame, keys: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Add group-level aggregates to each row.

    A window function would process each group in a single task. Here the groups are partially aggregated before
    the shuffle and joined back, so adaptive execution can broadcast the aggregates or split skewed partitions.
    """
    return join_null_safe(df, df.groupBy(*keys).agg(*aggregates), keys)


def top_per_group(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their row number in ``rank_no``.

    For limits up to 1,000, Spark pushes the limit below the shuffle, so a skewed group
    contributes at most ``limit`` rows per task.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("rank_no", row_number).filter(F.col("rank_no") <= limit)


def top_items_with_share(
    counts: DataFrame,
    keys: Sequence[str],
    item_cols: Sequence[str],
    count_col: str,
    limit: int,
) -> DataFrame:
    """Return the top ``limit`` items per group by ``count_col``, with their ``share`` of the group total."""
    top_items = top_per_group(
        counts, keys, count_desc_order(item_cols, count_col), limit
    )
    totals = counts.groupBy(*keys).agg(F.sum(count_col).alias("_total"))
    share = (F.col(count_col) / F.col("_total")).alias("share")
    return join_null_safe(top_items, totals, keys).select(
        *keys, "rank_no", *item_cols, count_col, share
    )


def most_frequent(value: Column | str, count_col: str) -> Column:
    """Aggregate to the non-null value with the largest ``count_col``, breaking ties by smallest value."""
    return F.min_by(
        value, F.when(F.isnotnull(value), F.struct(F.negative(count_col), value))
    )
