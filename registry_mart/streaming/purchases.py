"""Aggregate purchases by event time, including late-arriving records."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from registry_mart.functions.calendar import (
    MICROS_PER_HOUR,
    micros_between,
    utc_date,
    utc_week_start,
)
from registry_mart.operators.groups import top_items_with_share
from registry_mart.operators.relational import group_count, require_not_null
from registry_mart.plans.cleaning import filter_dated_purchases
from registry_mart.schemas import (
    MODEL_KEY,
    REGISTRATION_REQUIRED,
    TABLE_SCHEMAS,
    table_columns,
)
from registry_mart.session import run_concurrently
from registry_mart.streaming.periods import (
    PERIOD_DAYS,
    PeriodPartitionedDataset,
    date_to_period,
    get_distinct_periods,
)
from registry_mart.streaming.runtime import (
    AVAILABLE_NOW_OPTIONS,
    BatchPartitionedDataset,
    StreamOptions,
    cached,
)

DAILY_KEYS = ("period", "state", "registered_on")
COUNT_COLUMNS = ("on_time_records", "late_records")
COUNTED_RECORDS_SCHEMA = (
    "record_id bigint, period bigint, state string, registered_on date, is_late boolean"
)
DAILY_SCHEMA = "period bigint, state string, registered_on date, on_time_records bigint, late_records bigint"
WEEKLY_SCHEMA = (
    "period bigint, week date, manufacturer string, model_name string, count bigint"
)
TRENDING_SCHEMA = """
    period_start date, rank_no int, manufacturer string, model_name string, registrations bigint, share double"""
TRENDING_WEEKS = 4


class DailyCountStream:
    """Counts deduplicated records by state and purchase date. Late records are counted and stored separately."""

    FEEDS = {"registrations": table_columns("registrations")}

    def __init__(self, spark: SparkSession, folder: str, late_after_hours: int = 168):
        self.spark = spark
        self.folder = folder
        self.late_after_hours = late_after_hours
        self.late_records = BatchPartitionedDataset(
            spark, f"{folder}/late", TABLE_SCHEMAS["registrations"]
        )
        self._counted = PeriodPartitionedDataset(
            spark, f"{folder}/counted", COUNTED_RECORDS_SCHEMA
        )
        self._counts = PeriodPartitionedDataset(spark, f"{folder}/counts", DAILY_SCHEMA)

    def start(
        self, registrations: DataFrame, options: StreamOptions = AVAILABLE_NOW_OPTIONS
    ) -> StreamingQuery:
        is_late = (
            micros_between("registered_at", "received_at")
            > self.late_after_hours * MICROS_PER_HOUR
        )
        purchase_date = utc_date("registered_at")
        records = require_not_null(
            registrations, [*REGISTRATION_REQUIRED, "registered_at"]
        ).select(
            "record_id",
            date_to_period(purchase_date).alias("period"),
            "state",
            purchase_date.alias("registered_on"),
            is_late.alias("is_late"),
            F.when(is_late, F.struct(*registrations.columns)).alias("late_record"),
        )
        return options.start(
            self.spark, records.writeStream.foreachBatch(self._take_in), self.folder
        )

    def result(self) -> DataFrame:
        return self._counts.latest().drop("period")

    def _take_in(self, records: DataFrame, batch_id: int) -> None:
        with cached(records):
            periods = get_distinct_periods(records)
            new_df = self._counted.write_unseen(batch_id, records, "record_id", periods)
            late_df = records.filter("is_late").select("late_record.*").distinct()
            deltas = new_df.selectExpr(
                *DAILY_KEYS,
                "bigint(NOT is_late) AS on_time_records",
                "bigint(is_late) AS late_records",
            )
            by_day = (
                self._counts.latest(batch_id, periods)
                .unionByName(deltas)
                .groupBy(*DAILY_KEYS)
            )
            counts = by_day.agg(*(F.sum(name).alias(name) for name in COUNT_COLUMNS))
            run_concurrently(
                self.spark,
                lambda: self._counts.write(batch_id, counts, periods),
                lambda: self.late_records.write(
                    batch_id,
                    late_df.join(new_df.filter("is_late"), "record_id", "left_semi"),
                ),
            )


def aggregate_weekly_sales(registrations: DataFrame) -> DataFrame:
    """Count purchases per model and week. Weeks start on Monday."""
    return group_count(
        filter_dated_purchases(registrations),
        [utc_week_start("registered_at").alias("week"), *MODEL_KEY],
    )


def trending_models(
    weekly_sales: DataFrame, window_filter: Column | None = None, limit: int = 5
) -> DataFrame:
    """Return the best-selling models in the sliding four-week window beginning at each ``period_start``.

    ``weekly_sales`` is the output of :func:`aggregate_weekly_sales`. If given, ``window_filter`` selects
    the windows to rank.
    """
    window_starts = F.array(
        *(F.date_sub("week", 7 * weeks_back) for weeks_back in range(TRENDING_WEEKS))
    )
    windowed_df = weekly_sales.withColumn(
        "period_start", F.explode(window_starts)
    ).filter(F.lit(True) if window_filter is None else window_filter)
    counts = windowed_df.groupBy("period_start", *MODEL_KEY).agg(
        F.sum("count").alias("registrations")
    )
    return top_items_with_share(
        counts, ["period_start"], MODEL_KEY, "registrations", limit
    )


class TrendingModelStream:
    """Maintains :func:`trending_models`. Each batch updates weekly sales and re-ranks only the affected windows."""

    FEEDS = {"registrations": (*REGISTRATION_REQUIRED, "registered_at")}

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder
        self.rankings = BatchPartitionedDataset(
            spark, f"{folder}/rankings", TRENDING_SCHEMA
        )
        self._sales = PeriodPartitionedDataset(spark, f"{folder}/sales", WEEKLY_SCHEMA)

    def start(
        self, registrations: DataFrame, options: StreamOptions = AVAILABLE_NOW_OPTIONS
    ) -> StreamingQuery:
        return options.start(
            self.spark,
            registrations.writeStream.foreachBatch(self._take_in),
            self.folder,
        )

    def result(self) -> DataFrame:
        recency_rank = F.rank().over(
            Window.partitionBy("period_start").orderBy(F.desc("batch_id"))
        )
        return (
            self.rankings.numbered()
            .withColumn("age", recency_rank)
            .filter("age = 1")
            .drop("age", "batch_id")
        )

    def _take_in(self, registrations: DataFrame, batch_id: int) -> None:
        with cached(
            aggregate_weekly_sales(registrations).withColumn(
                "period", date_to_period("week")
            )
        ) as deltas:
            week_starts = {
                row[0]
                for row in deltas.select(F.unix_date("week")).distinct().collect()
            }
            periods = {week_start // PERIOD_DAYS for week_start in week_starts}
            by_week = (
                self._sales.latest(batch_id, periods)
                .unionByName(deltas)
                .groupBy("period", "week", *MODEL_KEY)
            )
            self._sales.write(
                batch_id, by_week.agg(F.sum("count").alias("count")), periods
            )

        offsets = range(0, 7 * TRENDING_WEEKS, 7)
        window_starts = {
            week_start - offset for week_start in week_starts for offset in offsets
        }
        window_periods = {
            (start + offset) // PERIOD_DAYS
            for start in window_starts
            for offset in offsets
        }
        has_changed = F.unix_date("period_start").isin(window_starts)
        self.rankings.write(
            batch_id,
            trending_models(
                self._sales.latest(batch_id + 1, window_periods), has_changed
            ),
        )
