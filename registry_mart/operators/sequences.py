"""Ordered window functions that tolerate key skew.

A window processes all rows of a key in one task. That is the cheapest plan for non-skewed keys, so
they use it as is. Hot keys are range-partitioned into ordered slices instead; each slice gets its own
window, and one aggregate row per slice carries values across slice boundaries.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registry_mart.limits import HOT_KEY_ROWS
from registry_mart.operators.joins import prepare_lookup
from registry_mart.workspace import checkpoint

# Any key beyond this cap holds under 1/4096 of the rows, so a regular window is sufficient for it.
MAX_HOT_KEYS = 4096
SAMPLED_ROWS_PER_HOT_KEY = 100


@dataclass(frozen=True)
class KeyedWindow:
    """Lag, lead and running sum over a window partitioned by ``key`` and sorted by ``order``."""

    key: str
    order: Sequence[str]

    def previous(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the previous row's ``value`` (lag); null for the first row of each key."""
        return df.withColumn(name, F.lag(value).over(self._window()))

    def following(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the next row's ``value`` (lead); null for the last row of each key."""
        return df.withColumn(name, F.lead(value).over(self._window()))

    def running_sum(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        """Add the cumulative sum of ``value``, including the current row. ``value`` must be non-null."""
        running_window = self._window().rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return df.withColumn(name, F.sum(value).over(running_window))

    def _window(self, *extra_keys: str):
        return Window.partitionBy(self.key, *extra_keys).orderBy(*self.order)


class SlicedKeyedWindow(KeyedWindow):
    """A :class:`KeyedWindow` for range-partitioned rows whose ``_slice`` ID increases with the sort order."""

    def previous(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        last_value = F.max_by(value, F.struct(*self.order))
        df = self._with_carry(df, F.lag(last_value).over(self._slices()))
        return self._neighbour(df, name, F.lag(F.struct(value.alias("value"))))

    def following(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        first_value = F.min_by(value, F.struct(*self.order))
        df = self._with_carry(df, F.lead(first_value).over(self._slices()))
        return self._neighbour(df, name, F.lead(F.struct(value.alias("value"))))

    def running_sum(self, df: DataFrame, name: str, value: Column) -> DataFrame:
        preceding_slices = self._slices().rowsBetween(Window.unboundedPreceding, -1)
        df = self._with_carry(
            df, F.zeroifnull(F.sum(F.sum(value)).over(preceding_slices))
        )
        running_window = self._window("_slice").rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return df.withColumn(
            name, F.col("_carry") + F.sum(value).over(running_window)
        ).drop("_carry")

    def _slices(self):
        return Window.partitionBy(self.key).orderBy("_slice")

    def _with_carry(self, df: DataFrame, carry: Column) -> DataFrame:
        carry_df = df.groupBy(self.key, "_slice").agg(carry.alias("_carry"))
        return df.join(prepare_lookup(carry_df), [self.key, "_slice"])

    def _neighbour(self, df: DataFrame, name: str, offset_expr: Column) -> DataFrame:
        # Wrapping the value in a struct distinguishes a null value from a slice boundary.
        adjacent = F.col(name)
        return (
            df.withColumn(name, offset_expr.over(self._window("_slice")))
            .withColumn(
                name,
                F.when(adjacent.isNull(), F.col("_carry")).otherwise(adjacent["value"]),
            )
            .drop("_carry")
        )


def apply_ordered_window(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    transform: Callable[[DataFrame, KeyedWindow], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to the rows of each non-null ``key``, in ascending ``order`` with nulls first.

    ``transform`` may filter rows and add columns, but must not drop columns. Rows that tie on ``order``
    must be exact duplicates, and ``transform`` must give the same result with or without them: duplicates
    cannot be split across slices, so hot keys are deduplicated.
    """
    hot_keys = find_hot_keys(df, key)
    if not hot_keys:
        return transform(df, KeyedWindow(key, order))
    is_hot = F.col(key).isin(hot_keys)
    # Spark samples the range boundaries randomly. Checkpoint so that all later stages see the same slices.
    sliced_df = checkpoint(
        df.filter(is_hot)
        .distinct()
        .repartitionByRange(key, *order)
        .withColumn("_slice", F.spark_partition_id())
    )
    non_skewed_df = transform(df.filter(~is_hot), KeyedWindow(key, order))
    return non_skewed_df.unionByName(
        transform(sliced_df, SlicedKeyedWindow(key, order)).drop("_slice")
    )


def find_hot_keys(df: DataFrame, key: str) -> list:
    """Return the keys whose estimated row count exceeds the hot-key threshold.

    The estimate comes from a sample. It only affects how rows are routed, not the result.
    """
    threshold = HOT_KEY_ROWS.of(df.sparkSession)
    fraction = min(1.0, SAMPLED_ROWS_PER_HOT_KEY / threshold)
    counts = df.select(key).sample(fraction, seed=0).dropna().groupBy(key).count()
    hot_keys_df = (
        counts.filter(F.col("count") > threshold * fraction)
        .orderBy(F.desc("count"))
        .limit(MAX_HOT_KEYS)
    )
    return [row[key] for row in hot_keys_df.collect()]
