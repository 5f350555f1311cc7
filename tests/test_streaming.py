"""Tests that streaming jobs neither lose nor duplicate rows when they crash mid-batch."""

from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from registry_mart import limits
from registry_mart.plans.demographics import Dimensions
from registry_mart.session import overridden
from registry_mart.sources.tables import read_inputs, read_registrations
from registry_mart.sources.versioned import VersionedTable
from registry_mart.streaming.demographics import StateReportStream, WideTableStream
from registry_mart.streaming.departures import EarlyDepartureStream, departures
from registry_mart.streaming.fleet import LiveFleetStream
from registry_mart.streaming.intake import DeliveryGateStream
from registry_mart.streaming.purchases import DailyCountStream, TrendingModelStream
from registry_mart.streaming.replay import replay
from registry_mart.streaming.runtime import (
    StreamOptions,
    apply_count_deltas,
    read_feed_streams,
)
from registry_mart.workspace import checkpoint
from tests.support.results import rows
from tests.support.runs import get_data_file_mtimes
from tests.support.tables import (
    make_arrow_table,
    utc_timestamp,
    delivery,
    make_raw_inputs,
    make_registration,
    read_table_rows,
    update,
    write_raw_tables,
)


def job_factory_with_dimensions(job):
    return lambda spark, folder, data_dir: job(
        spark, folder, Dimensions.from_raw(read_inputs(spark, data_dir))
    )


def job_factory(job):
    return lambda spark, folder, data_dir: job(spark, folder)


def live_fleet(spark, folder, data_dir):
    job = LiveFleetStream(spark, folder)
    job.create(read_registrations(spark, data_dir))
    return job


JOB_FACTORIES = {
    "stream_demographics_append": job_factory_with_dimensions(WideTableStream),
    "stream_state_distribution": job_factory_with_dimensions(StateReportStream),
    "stream_csv_gate": job_factory(DeliveryGateStream),
    "stream_live_fleet_counts": live_fleet,
    "stream_daily_counts": job_factory(DailyCountStream),
    "stream_trending_models": job_factory(TrendingModelStream),
    "stream_early_departures": job_factory(EarlyDepartureStream),
}


def write_feed_files(job, **tables) -> str:
    """Write the given rows as one Parquet file per feed of the job, and return the input directory."""
    input_dir = Path(job.folder, "inbox")
    for name in job.FEEDS:
        feed_dir = input_dir / name
        feed_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), feed_dir / "_incomplete"
        )
        (feed_dir / "_incomplete").rename(
            feed_dir / f"{len(list(feed_dir.iterdir()))}.parquet"
        )
    return str(input_dir)


def ingest_tables(job, **tables) -> None:
    job.start(
        *read_feed_streams(job, write_feed_files(job, **tables))
    ).awaitTermination()


def replay_batch(job, batch_id: int) -> None:
    """Restart the job as if it had crashed after writing a batch's output but before Spark committed the batch."""
    for name in (f"{batch_id}", f".{batch_id}.crc"):
        Path(job.folder, "checkpoint", "commits", name).unlink()
    job.start(*read_feed_streams(job, f"{job.folder}/inbox")).awaitTermination()


@pytest.fixture(scope="module")
def interrupted(spark, odd_dir, tmp_path_factory):
    """Return a future for each job's result after two batches of out-of-order rows, each processed twice."""

    def run_job(name: str, folder: str):
        job = JOB_FACTORIES[name](spark.newSession(), folder, odd_dir)
        for batch_id in range(2):
            ingest_tables(
                job,
                **{
                    table: read_table_rows(odd_dir, table)[batch_id::2]
                    for table in job.FEEDS
                },
            )
            replay_batch(job, batch_id)
        return job.result().toArrow()

    with ThreadPoolExecutor(len(JOB_FACTORIES)) as pool:
        return {
            name: pool.submit(run_job, name, str(tmp_path_factory.mktemp(name)))
            for name in JOB_FACTORIES
        }


def test_state_report_is_updated_after_each_batch(spark, tmp_path):
    job = StateReportStream(
        spark, str(tmp_path), Dimensions.from_raw(make_raw_inputs(spark, []))
    )
    input_dir = write_feed_files(job, registrations=[make_registration()] * 50)
    query = job.start(
        *read_feed_streams(job, input_dir),
        options=StreamOptions("100 milliseconds", state_partitions=2),
    )
    try:
        query.processAllAvailable()
        assert rows(job.result()) == [("AA", 75.0, 1)]
        write_feed_files(
            job,
            registrations=[
                make_registration(make="Acme"),
                make_registration(city="Ash"),
                make_registration(state="ZZ"),
            ],
        )
        query.processAllAvailable()
        assert rows(job.result()) == [("AA", 75.0, 2), ("ZZ", None, 1)]
    finally:
        query.stop()


def test_record_is_routed_to_late_records_only_if_over_a_week_late(spark, tmp_path):
    registered_at = utc_timestamp("2020-03-05")
    on_time = make_registration(
        registered_at=registered_at, received_at=utc_timestamp("2020-03-12")
    )
    late = make_registration(
        registered_at=registered_at,
        received_at=utc_timestamp("2020-03-12 00:00:00.000001"),
        base_price="41000",
    )
    job = DailyCountStream(spark, str(tmp_path))
    ingest_tables(job, registrations=[on_time, late, late])
    ingest_tables(job, registrations=[late])
    assert rows(job.result()) == [("AA", registered_at.date(), 1, 1)]
    assert rows(job.late_records.read(), "record_id", "base_price") == [
        (late["record_id"], "41000")
    ]


def test_deliveries_are_published_quarantined_or_rejected(spark, tmp_path):
    contents = [
        "model,MAKE,State,Model Year\nBolt,Acme,01,2020\nBolt,,AA\n",
        "State,Make\nAA,Acme\n",
        "\r\n",
    ]
    job = DeliveryGateStream(spark, str(tmp_path))
    ingest_tables(
        job,
        registration_files=[
            delivery(file_id, content) for file_id, content in enumerate(contents)
        ],
    )
    assert rows(job.result()) == [
        (0, "accepted", 1, 1),
        (1, "bad_header", 0, 0),
        (2, "empty", 0, 0),
    ]
    assert rows(job.published.read(), "file_id", "state", "make") == [(0, "01", "Acme")]
    assert rows(job.incomplete_rows.read(), "state", "missing_columns") == [
        ("AA", "model_year,make")
    ]
    assert rows(job.refused_files.read(), "file_id", "content") == [
        (1, contents[1]),
        (2, contents[2]),
    ]


def test_departure_is_detected_when_purchase_arrives_after_update(spark, tmp_path):
    timestamps = [
        "2020-01-09 23:59:59",
        "2020-01-10",
        "2020-02-09",
        "2020-02-09 00:00:00.000001",
    ]
    moves = [
        update(1, changed_at, update_id=update_id, state="BB")
        for update_id, changed_at in enumerate(timestamps)
    ]
    job = EarlyDepartureStream(spark, str(tmp_path))
    ingest_tables(
        job,
        registration_updates=[
            *moves,
            update(1, "2020-01-20"),
            update(1, "2020-01-20", state=None),
        ],
    )
    ingest_tables(
        job,
        registrations=[
            make_registration(vehicle_id=1, received_at=utc_timestamp("2023-01-01"))
        ],
    )
    assert rows(job.result(), "update_id", "state", "new_state") == [
        (1, "AA", "BB"),
        (2, "AA", "BB"),
    ]


def test_departures_join_splits_skewed_key_across_tasks(spark):
    join_key_exprs = "1L AS vehicle_id", "0L AS period"
    purchases_df = spark.range(600).selectExpr(
        "id AS record_id",
        *join_key_exprs,
        "'AA' AS state",
        "timestamp(id) AS registered_at",
    )
    changes_df = spark.range(300).selectExpr(
        "id AS update_id",
        *join_key_exprs,
        "'BB' AS new_state",
        "'change' AS change_kind",
        "timestamp(1000) AS changed_at",
    )
    with overridden(
        spark,
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            limits.BROADCAST_BYTES.setting: "0",
        },
    ):
        pairs_df = departures(
            checkpoint(purchases_df), checkpoint(changes_df), within_hours=720
        )
        actual = pairs_df.select(
            "record_id", "update_id", F.spark_partition_id().alias("task")
        ).toPandas()
    assert (
        len(actual)
        == len(actual.drop_duplicates(["record_id", "update_id"]))
        == 600 * 300
    )
    assert actual.task.nunique() >= min(spark.sparkContext.defaultParallelism, 3)


@pytest.mark.parametrize(
    "job_type, output, later_rows",
    [
        (DailyCountStream, "counts/period=653", 1),
        (TrendingModelStream, "rankings", 4),
        (EarlyDepartureStream, "departures", 1),
    ],
)
def test_batch_does_not_read_or_rank_unrelated_periods(
    spark, tmp_path, job_type, output, later_rows
):
    def make_events(day: str) -> dict:
        purchase = make_registration(registered_at=utc_timestamp(day))
        return {
            "registrations": [purchase],
            "registration_updates": [update(purchase["vehicle_id"], day, state="BB")],
        }

    job = job_type(spark, str(tmp_path))
    ingest_tables(job, **make_events("2018-01-10"))
    for path in get_data_file_mtimes(tmp_path):
        path.write_text("corrupted on purpose for this test")
    ingest_tables(job, **make_events("2020-02-10"))
    assert (
        spark.read.parquet(str(tmp_path / output / "batch_id=1")).count() == later_rows
    )


def test_apply_count_deltas_raises_when_totals_lag_checkpoint(spark, tmp_path):
    totals = VersionedTable(spark, str(tmp_path), "id bigint, count bigint")
    with pytest.raises(RuntimeError, match="holds 0 steps"):
        apply_count_deltas(
            totals, 1, spark.range(1).withColumn("count", F.lit(1)), ["id"]
        )


def test_large_fleet_has_bounded_bucket_size_and_correct_counts(spark, tmp_path):
    job = LiveFleetStream(spark, str(tmp_path))
    with overridden(
        spark,
        {limits.TASK_SORT_ROWS.setting: "100", limits.BROADCAST_BYTES.setting: "0"},
    ):
        job.create(
            make_raw_inputs(
                spark,
                [
                    make_registration(vehicle_id=vehicle_id)
                    for vehicle_id in range(3000)
                ],
            ).registrations
        )
        moves = [
            update(vehicle_id, "2020-05-01", city="Ash")
            for vehicle_id in range(0, 3000, 2)
        ]
        input_dir = write_feed_files(
            job,
            registration_updates=[
                *moves,
                update(1, "2020-05-01", change_kind="remove"),
            ],
        )
        job.start(*read_feed_streams(job, input_dir)).awaitTermination()
    assert (
        max(
            pq.read_metadata(path).num_rows
            for path in get_data_file_mtimes(tmp_path / "registry/base/odd")
        )
        < 150
    )
    assert rows(job.result(), "city", "vehicles") == [("Ash", 1500), ("Oakton", 1499)]


def test_replay_splits_rows_into_deliveries_without_sorting(
    spark, tmp_path, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def write_and_capture_plan(writer, path, **options):
        original_write(writer, path, **options)
        if "/held/" in path:
            stored_df = spark.read.parquet(path)
            dataframes = {
                "stored": stored_df,
                "new_rows": writer._df.select(*stored_df.columns),
            }
            plans.append(
                spark.sql(
                    "EXPLAIN INSERT INTO {stored} SELECT * FROM {new_rows}",
                    **dataframes,
                ).first()[0]
            )

    moves = [update(1, "2020-03-01", city="Elm"), update(1, "2020-09-01", city="Ash")]
    data_dir = write_raw_tables(tmp_path / "tables", registration_updates=moves)
    job = live_fleet(spark, str(tmp_path / "job"), data_dir)
    monkeypatch.setattr(DataFrameWriter, "parquet", write_and_capture_plan)
    assert rows(replay(job, data_dir), "city", "vehicles") == [("Ash", 1)]
    assert [("WriteFiles" in plan, "Sort [" in plan) for plan in plans] == [
        (True, False)
    ]
