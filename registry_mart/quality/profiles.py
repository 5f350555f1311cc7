"""Profiling and month-over-month drift metrics for the string columns of the raw inputs."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registry_mart.functions.calendar import utc_month_start
from registry_mart.operators.groups import most_frequent
from registry_mart.operators.joins import join_null_safe
from registry_mart.operators.relational import empty_as_null, group_count, text_columns
from registry_mart.session import create_local_dataframe
from registry_mart.workspace import checkpoint

DRIFT_COLUMNS = ("state", "make", "model_year", "electric_vehicle_type")


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute exact row, null, blank and distinct counts for every string column, in one scan per table.

    Values are pre-aggregated, so a heavily skewed value is shuffled only once per task.
    """

    def count_values(name: str, df: DataFrame) -> DataFrame:
        unpivoted_df = df.unpivot([], text_columns(df), "column_name", "value")
        return group_count(unpivoted_df, ["column_name", "value"]).withColumn(
            "table_name", F.lit(name)
        )

    def count_or_zero(condition: Column) -> Column:
        return F.when(condition, F.col("count")).otherwise(0)

    table_counts = [count_values(name, df) for name, df in tables.items()]
    # Add a zero-count row per column so that the columns of empty tables still appear in the profile.
    zero_rows = [
        (column, None, 0, name)
        for name, df in tables.items()
        for column in text_columns(df)
    ]
    schema = "column_name string, value string, count bigint, table_name string"
    value_counts = reduce(
        DataFrame.unionByName,
        table_counts,
        create_local_dataframe(table_counts[0].sparkSession, zero_rows, schema),
    )

    return value_counts.groupBy("table_name", "column_name").agg(
        F.sum("count").alias("row_count"),
        F.sum(count_or_zero(F.isnull("value"))).alias("null_count"),
        F.sum(count_or_zero(F.trim("value") == "")).alias("blank_count"),
        F.count("value").alias("distinct_count"),
        F.max(F.length("value")).alias("max_length"),
        most_frequent("value", "count").alias("top_value"),
        F.max(count_or_zero(F.isnotnull("value"))).alias("top_count"),
    )


def compute_intake_drift(
    registrations: DataFrame, columns: Sequence[str] = DRIFT_COLUMNS
) -> DataFrame:
    """Compute the null rate, new-value count and drift ``distance`` per month received and column.

    ``distance`` is the total variation distance from the previous month's value distribution. It equals
    the sum of the increases in share, so values that disappeared need no rows.
    """
    monthly_df = empty_as_null(
        registrations.select(
            utc_month_start("received_at").alias("month_start"), *columns
        )
    )
    keys = ["month_start", "column_name"]
    unpivoted_df = monthly_df.unpivot(
        "month_start", list(columns), "column_name", "value"
    )
    counts = checkpoint(group_count(unpivoted_df, [*keys, "value"]))

    def lag_one_month(name: str, *partition_keys: str) -> Column:
        window = Window.partitionBy(*partition_keys).orderBy("month_start")
        is_consecutive = F.lag("month_start").over(window) == F.add_months(
            "month_start", -1
        )
        return F.when(is_consecutive, F.lag(name).over(window))

    totals = counts.groupBy(*keys).agg(F.sum("count").alias("row_count"))
    totals = totals.withColumn("rows_before", lag_one_month("row_count", "column_name"))
    value_window = Window.partitionBy("column_name", "value").orderBy("month_start")
    value_stats = counts.withColumns(
        {
            "count_before": F.zeroifnull(
                lag_one_month("count", "column_name", "value")
            ),
            "is_new": F.isnotnull("value") & (F.row_number().over(value_window) == 1),
        }
    )
    share_delta = F.col("count") / F.col("row_count") - F.col("count_before") / F.col(
        "rows_before"
    )
    distance = F.least(F.sum(F.greatest(share_delta, F.lit(0.0))), F.lit(1.0))
    null_count = F.zeroifnull(F.sum(F.when(F.isnull("value"), F.col("count"))))
    return (
        join_null_safe(value_stats, totals, keys)
        .groupBy(*keys, "row_count")
        .agg(
            (null_count / F.col("row_count")).alias("null_share"),
            F.count_if("is_new").alias("new_values"),
            F.when(F.count("rows_before") > 0, distance).alias("distance"),
        )
    )
