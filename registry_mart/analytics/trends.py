"""Adoption trends over time. Every window is partitioned by state and ordered by month or year."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from registry_mart.functions.calendar import month_sequence, utc_month_start
from registry_mart.functions.numbers import four_digit_year
from registry_mart.operators.relational import group_count
from registry_mart.plans.cleaning import (
    filter_dated_purchases,
    filter_valid_registrations,
)
from registry_mart.schemas import BATTERY, PLUG_IN
from registry_mart.workspace import checkpoint


def count_monthly_purchases(registrations: DataFrame) -> DataFrame:
    """Return ``(state, month_start, registrations)`` for each month in which a state has purchases."""
    month = utc_month_start("registered_at").alias("month_start")
    return group_count(
        filter_dated_purchases(registrations), ["state", month], "registrations"
    )


def fill_missing_months(monthly_counts: DataFrame, count_col: str) -> DataFrame:
    """Zero-fill gaps in each state's series, from its own first month to the latest month across all states."""
    monthly_counts = checkpoint(monthly_counts)
    next_observed_month = F.lead("month_start").over(
        Window.partitionBy("state").orderBy("month_start")
    )
    filled_count = F.when(
        F.col("month") == F.col("month_start"), F.col(count_col)
    ).otherwise(0)
    return (
        monthly_counts.withColumn(
            "last", monthly_counts.agg(F.max("month_start")).scalar()
        )
        .withColumn("until", F.coalesce(F.add_months(next_observed_month, -1), "last"))
        .withColumn("month", F.explode(month_sequence("month_start", "until")))
        .select(
            "state", F.col("month").alias("month_start"), filled_count.alias(count_col)
        )
    )


def compute_adoption_curve(registrations: DataFrame) -> DataFrame:
    """Compute monthly purchases per state with a running total, 3-month moving average and year-over-year growth."""
    month_window = Window.partitionBy("state").orderBy("month_start")
    return fill_missing_months(
        count_monthly_purchases(registrations), "registrations"
    ).withColumns(
        {
            "cumulative": F.sum("registrations").over(month_window),
            "mean_3_months": F.avg("registrations").over(
                month_window.rowsBetween(-2, 0)
            ),
            "year_growth": F.try_divide(
                "registrations", F.lag("registrations", 12).over(month_window)
            )
            - 1,
        }
    )


def compute_vehicle_type_mix(registrations: DataFrame) -> DataFrame:
    """Count battery and plug-in vehicles per state and model year, with the current and prior year's battery share."""
    vehicle_type = F.col("electric_vehicle_type")
    battery_count = F.count_if(vehicle_type == BATTERY)
    plug_in_count = F.count_if(vehicle_type == PLUG_IN)
    prior_year_window = (
        Window.partitionBy("state").orderBy("model_year").rangeBetween(-1, -1)
    )
    return (
        filter_valid_registrations(registrations)
        .groupBy("state", four_digit_year("model_year").alias("model_year"))
        .agg(
            battery_count.alias("battery"),
            plug_in_count.alias("plug_in"),
            (F.count("*") - battery_count - plug_in_count).alias("other_type"),
            F.try_divide(battery_count, battery_count + plug_in_count).alias(
                "battery_share"
            ),
        )
        .filter(F.isnotnull("model_year"))
        .withColumn(
            "prior_battery_share", F.max("battery_share").over(prior_year_window)
        )
    )


def nowcast_purchases(
    registrations: DataFrame, last_month: date, open_months: int = 4
) -> DataFrame:
    """Estimate each state's purchases in the ``open_months`` ending at ``last_month``, adjusting for late records.

    Late-arriving records leave recent months undercounted. The count ``reported`` by the end of
    ``last_month`` is divided by the ``completeness`` that older months had at the same age. ``actual``
    also includes records received later, so that estimates for past dates can be backtested.
    """
    month_cols = [
        utc_month_start("registered_at").alias("month_start"),
        utc_month_start("received_at").alias("received_in"),
    ]
    counts = checkpoint(
        group_count(filter_dated_purchases(registrations), ["state", *month_cols])
    )
    age, delay = (
        F.months_between(end, "month_start").cast("int")
        for end in (F.lit(last_month), "received_in")
    )
    reported = F.zeroifnull(F.sum(F.when(delay <= age, F.col("count"))))

    reported_shares = (
        F.sum(F.col("count") * (delay <= max_delay).cast("int")) / F.sum("count")
        for max_delay in range(open_months)
    )
    completeness_by_age = (
        counts.filter((age >= open_months) & (delay <= age))
        .agg(F.array(*reported_shares))
        .scalar()
    )
    return (
        counts.filter(age.between(0, open_months - 1))
        .groupBy("state", "month_start")
        .agg(reported.alias("reported"), F.sum("count").alias("actual"))
        .withColumn("completeness", F.get(completeness_by_age, age))
        .withColumn("estimated", F.try_divide("reported", "completeness"))
        .select(
            "state", "month_start", "reported", "completeness", "estimated", "actual"
        )
    )
