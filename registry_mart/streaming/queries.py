"""Queries that replay the tables in ``data_dir`` through a streaming job and return its result."""

from pyspark.sql import DataFrame, SparkSession

from registry_mart.plans.demographics import Dimensions
from registry_mart.sources.tables import read_inputs, read_registrations
from registry_mart.streaming.demographics import StateReportStream, WideTableStream
from registry_mart.streaming.departures import EarlyDepartureStream
from registry_mart.streaming.fleet import LiveFleetStream
from registry_mart.streaming.intake import DeliveryGateStream
from registry_mart.streaming.purchases import DailyCountStream, TrendingModelStream
from registry_mart.streaming.replay import replay
from registry_mart.workspace import create_scratch_dir


def stream_demographics_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the county-level wide-table rows, appended exactly once as registrations arrive."""
    dimensions = Dimensions.from_raw(read_inputs(spark, data_dir))
    job = WideTableStream(
        spark, create_scratch_dir(spark, "wide-table-stream"), dimensions
    )
    return replay(job, data_dir)


def stream_state_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the state report, updated incrementally and deduplicated across batches."""
    dimensions = Dimensions.from_raw(read_inputs(spark, data_dir))
    job = StateReportStream(
        spark, create_scratch_dir(spark, "state-report-stream"), dimensions
    )
    return replay(job, data_dir)


def stream_csv_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV ingestion log, with each file's status and its published and quarantined row counts."""
    job = DeliveryGateStream(spark, create_scratch_dir(spark, "delivery-gate-stream"))
    return replay(job, data_dir)


def stream_live_fleet_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicle counts per city, maintained incrementally from the update feed."""
    job = LiveFleetStream(spark, create_scratch_dir(spark, "live-fleet-stream"))
    job.create(read_registrations(spark, data_dir))
    return replay(job, data_dir)


def stream_daily_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return purchase counts per state and day, counting records over a week late separately."""
    job = DailyCountStream(spark, create_scratch_dir(spark, "daily-count-stream"))
    return replay(job, data_dir)


def stream_trending_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five best-selling models in each sliding four-week window."""
    job = TrendingModelStream(spark, create_scratch_dir(spark, "trending-model-stream"))
    return replay(job, data_dir)


def stream_early_departures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return vehicles removed or moved out of state within 30 days of purchase."""
    job = EarlyDepartureStream(
        spark, create_scratch_dir(spark, "early-departure-stream")
    )
    return replay(job, data_dir)
