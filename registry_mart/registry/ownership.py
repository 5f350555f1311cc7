"""Survival analysis of vehicle ownership."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from registry_mart.functions.calendar import MICROS_PER_HOUR, micros_between
from registry_mart.operators.sequences import KeyedWindow, apply_ordered_window
from registry_mart.registry.events import EVENT_ORDER


def compute_retention_curves(events: DataFrame, period_days: int = 90) -> DataFrame:
    """Compute, per manufacturer, the share of buyers who still own the vehicle at the end of each period.

    Periods are counted from the purchase, and ownership ends at the vehicle's next purchase or removal.
    Ownerships still open at the dataset's latest event are right-censored (Kaplan-Meier estimate): they
    count only in the periods they have reached, so recent purchases do not inflate retention.
    """

    def add_end_event(df: DataFrame, window: KeyedWindow) -> DataFrame:
        event = F.struct(*EVENT_ORDER)
        return window.following(df, "ending", event).filter(
            ~F.equal_null("ending", event)
        )

    dated_events = events.filter(F.isnotnull("effective_at"))
    ownership_events = dated_events.filter(~F.col("is_update") | F.col("removed"))
    ownership_events = ownership_events.select(
        "vehicle_id", *EVENT_ORDER, F.lower("make").alias("manufacturer")
    )
    end_time = F.coalesce(
        "ending.effective_at", dated_events.agg(F.max("effective_at")).scalar()
    )
    period_no = (
        F.floor(
            micros_between("effective_at", end_time)
            / (period_days * 24 * MICROS_PER_HOUR)
        ).cast("int")
        + 1
    )

    period_window = Window.partitionBy("manufacturer").orderBy("period_no")
    return (
        apply_ordered_window(ownership_events, "vehicle_id", EVENT_ORDER, add_end_event)
        .filter(~F.col("is_update") & F.isnotnull("manufacturer"))
        .withColumn("period_no", period_no)
        .groupBy("manufacturer", "period_no")
        .agg(F.count("*").alias("last_seen"), F.count("ending").alias("ended"))
        .withColumn(
            "owners",
            F.sum("last_seen").over(period_window.orderBy(F.desc("period_no"))),
        )
        .withColumn(
            "retained_share",
            F.product(1 - F.col("ended") / F.col("owners")).over(period_window),
        )
        .select("manufacturer", "period_no", "owners", "ended", "retained_share")
    )
