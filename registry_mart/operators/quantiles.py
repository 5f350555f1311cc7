"""Exact quantiles for groups of any size."""

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registry_mart.operators.joins import prepare_lookup, join_null_safe
from registry_mart.operators.sequences import KeyedWindow, apply_ordered_window
from registry_mart.workspace import checkpoint


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
    bucket_width: float,
    weight: str | None = None,
) -> DataFrame:
    """Return each group's non-null count ``n`` and, for each quantile ``q``, the value at rank ``ceil(q * n)``.

    No group is fully sorted. The first pass builds a histogram to find the bucket that contains each
    target rank. The second pass counts rows per distinct value in those buckets only. A single task
    sorts each group's buckets, so choose a ``bucket_width`` that keeps the bucket count low.

    ``weight`` names a frequency column, for input that is pre-aggregated by value.
    """
    bucketed = df.select(
        *keys,
        F.col(value_col).alias("_value"),
        F.floor(F.col(value_col) / bucket_width).alias("_bucket"),
        F.when(F.isnull(value_col), 0)
        .otherwise(F.col(weight) if weight else 1)
        .alias("_rows"),
    )
    row_count = F.sum("_rows")
    group_window = Window.partitionBy(*keys)
    contains_any_quantile = F.array_contains(
        F.array(*map(_contains_quantile, quantiles.values())), True
    )

    target_buckets = (
        bucketed.groupBy(*keys, "_bucket")
        .agg(row_count.alias("_rows"))
        .withColumns(
            {
                "n": row_count.over(group_window),
                "_last": row_count.over(group_window.orderBy("_bucket")),
            }
        )
        .filter(contains_any_quantile)
        .select(
            *keys, "_bucket", "n", (F.col("_last") - F.col("_rows")).alias("_before")
        )
        .withColumn("_bucket_id", F.monotonically_increasing_id())
    )
    candidates = join_null_safe(
        bucketed, prepare_lookup(target_buckets), [*keys, "_bucket"]
    )
    value_counts = checkpoint(
        candidates.groupBy("_bucket_id", *keys, "n", "_before", "_value").agg(
            row_count.alias("_rows")
        )
    )
    return (
        apply_ordered_window(
            value_counts, "_bucket_id", ["_value"], _with_last_position
        )
        .filter(contains_any_quantile)
        .groupBy(*keys, "n")
        .agg(
            *(
                F.min(F.when(_contains_quantile(q), F.col("_value"))).alias(name)
                for name, q in quantiles.items()
            )
        )
    )


def _with_last_position(values: DataFrame, walk: KeyedWindow) -> DataFrame:
    cumulative_counts = walk.running_sum(values, "_last", F.col("_rows"))
    return cumulative_counts.withColumn("_last", F.col("_before") + F.col("_last"))


def _contains_quantile(quantile: Fraction) -> Column:
    """Check whether the ``_rows`` ranks ending at ``_last`` include ``ceil(quantile * n)``, using integer arithmetic."""
    if not 0 < quantile <= 1:
        raise ValueError(f"A quantile lies above 0 and at most at 1, not at {quantile}")
    scaled_rank = F.col("n") * quantile.numerator
    last_rank = F.col("_last")
    return ((last_rank - F.col("_rows")) * quantile.denominator < scaled_rank) & (
        scaled_rank <= last_rank * quantile.denominator
    )
