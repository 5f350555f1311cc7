"""Tests for the registry with late-arriving, duplicate and interrupted updates."""

from collections import Counter, defaultdict
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from registry_mart.limits import BROADCAST_BYTES, HOT_KEY_ROWS, TASK_SORT_ROWS
from registry_mart.plans.demographics import Dimensions
from registry_mart.registry import queries
from registry_mart.registry.current import RegistryTable
from registry_mart.registry.events import (
    deduplicate_hot_vehicles,
    build_update_events,
    build_vehicle_events,
)
from registry_mart.registry.history import build_location_history
from registry_mart.registry.incremental import IncrementalDemographics
from registry_mart.session import overridden
from registry_mart.sources.datasets import CONCURRENT_WRITER_SETTINGS
from registry_mart.sources.versioned import VersionedTable
from registry_mart.workspace import checkpoint
from tests.support import brute_force
from tests.support.results import row_multiset, rows
from tests.support.runs import (
    get_data_file_mtimes,
    get_physical_plan,
    planned_writes,
    stopped_at,
)
from tests.support.tables import (
    utc_timestamp,
    make_dataframe,
    make_raw_inputs,
    make_registration,
    read_table_rows,
    update,
)


def updates(spark, *changes):
    return make_dataframe(spark, changes, "registration_updates")


@pytest.mark.parametrize("compact_at, order", [(0, "ABA"), (100, "BAB")])
def test_merge_is_order_independent_and_idempotent(spark, tmp_path, compact_at, order):
    batches = {
        "A": [
            update(1, "2020-06-01", city="Newest"),
            update(2, "2020-06-01", change_kind="remove"),
        ],
        "B": [
            update(1, "2020-03-01", city="Older"),
            update(2, "2020-03-01", change_kind="add"),
            update(3, "2019-01-01", city="Before the purchase"),
            update(4, "2020-03-01", city="Never bought"),
        ],
    }
    table = RegistryTable(spark, str(tmp_path), compact_at)
    table.create(
        make_dataframe(
            spark,
            [make_registration(vehicle_id=vehicle_id) for vehicle_id in (1, 2, 3)],
        )
    )
    for name in order:
        table.merge(updates(spark, *batches[name]))
    assert rows(table.current(), "vehicle_id", "city") == [
        (1, "Newest"),
        (3, "Oakton"),
        (4, "Never bought"),
    ]


@pytest.mark.parametrize("vehicles", [2000, 4000])
def test_bucket_count_scales_with_registry_size(spark, tmp_path, vehicles):
    table = RegistryTable(spark, str(tmp_path))
    with overridden(spark, {TASK_SORT_ROWS.setting: "100"}):
        table.create(
            make_dataframe(
                spark,
                [
                    make_registration(vehicle_id=vehicle_id)
                    for vehicle_id in range(vehicles)
                ],
            )
        )
    assert (
        max(pq.read_metadata(path).num_rows for path in get_data_file_mtimes(tmp_path))
        < 150
    )
    table.merge(updates(spark, update(1, "2020-06-01", change_kind="remove")))
    assert table.current().count() == vehicles - 1


def test_registry_shuffles_events_before_sorting(spark, tmp_path, monkeypatch):
    plans, original_write = [], VersionedTable.write

    def capture_plan(df):
        plans.append(get_physical_plan(df).split("\n\n")[0])
        return df

    monkeypatch.setattr(
        VersionedTable,
        "write",
        lambda table, df: original_write(table, capture_plan(df)),
    )
    monkeypatch.setattr(
        "registry_mart.registry.current.checkpoint",
        lambda df: checkpoint(capture_plan(df)),
    )
    table = RegistryTable(spark, str(tmp_path), compact_at=100)
    table.create(
        make_dataframe(
            spark, [make_registration(vehicle_id=vehicle_id) for vehicle_id in (1, 2)]
        )
    )
    table.merge(updates(spark, update(1, "2020-06-01", city="Ash")))

    assert len(plans) == 3
    assert [plan for plan in plans if "Sort" in plan.split("Exchange", 1)[1]] == []


@pytest.mark.parametrize("vehicles, broadcast_bytes", [(1000, 10**6), (2000, 0)])
def test_merge_task_count_scales_with_batch_size(
    spark, tmp_path, vehicles, broadcast_bytes
):
    table = RegistryTable(spark, str(tmp_path), compact_at=100)
    table.create(
        make_dataframe(
            spark,
            [
                make_registration(vehicle_id=vehicle_id)
                for vehicle_id in range(vehicles)
            ],
        )
    )
    moves_df = updates(
        spark,
        *(
            update(vehicle_id, "2020-06-01", city="Ash")
            for vehicle_id in range(vehicles)
        ),
    )
    with overridden(
        spark, {TASK_SORT_ROWS.setting: "100", BROADCAST_BYTES.setting: broadcast_bytes}
    ):
        changes_df = table.changes(moves_df)
        table.apply(changes_df)
    assert (
        max(
            row["count"]
            for row in changes_df.groupBy(F.spark_partition_id()).count().collect()
        )
        < 150
    )
    assert (
        max(
            pq.read_metadata(path).num_rows
            for path in get_data_file_mtimes(tmp_path / "recent")
        )
        < 150
    )
    assert rows(table.current(), "vehicle_id", "city") == [
        (vehicle_id, "Ash") for vehicle_id in range(vehicles)
    ]


def test_hot_vehicle_is_deduplicated_to_latest_event(spark, tmp_path):
    resales = [make_registration(vehicle_id=1, registered_at=None) for _ in range(60)]
    purchases = [
        make_registration(vehicle_id=1, city="Elm"),
        *resales,
        make_registration(vehicle_id=2),
    ]
    renewals = [update(2, "2020-03-01") for _ in range(60)]
    batch_df = updates(
        spark, update(2, "2020-06-01", city="Ash"), *renewals, update(3, "2020-06-01")
    )
    table = RegistryTable(spark, str(tmp_path))
    with overridden(spark, {HOT_KEY_ROWS.setting: "50"}):
        assert rows(
            deduplicate_hot_vehicles(build_update_events(batch_df)),
            "vehicle_id",
            "city",
        ) == [(2, "Ash"), (3, "Oakton")]
        table.create(make_dataframe(spark, purchases))
        table.merge(batch_df)
    assert rows(table.current(), "vehicle_id", "city") == [
        (1, "Elm"),
        (2, "Ash"),
        (3, "Oakton"),
    ]


def test_history_skips_renewals_and_keeps_zero_duration_versions(spark):
    updates_df = updates(
        spark,
        update(1, "2020-02-01"),
        update(1, "2020-03-01", city="Ash"),
        update(1, "2020-03-01", change_kind="remove"),
        update(1, "2020-04-01", change_kind="remove"),
        update(1, "2020-05-01", city="Ash"),
    )
    history_df = build_location_history(
        build_vehicle_events(
            make_dataframe(
                spark, [make_registration(vehicle_id=1, registered_at=None)]
            ),
            updates_df,
        )
    )
    assert rows(
        history_df, "version_no", "city", "valid_from", "valid_to", "is_current"
    ) == [
        (1, "Oakton", None, utc_timestamp("2020-03-01"), False),
        (2, "Ash", utc_timestamp("2020-03-01"), utc_timestamp("2020-03-01"), False),
        (3, "Ash", utc_timestamp("2020-05-01"), None, True),
    ]


@pytest.fixture
def live(spark, tmp_path):
    """Create a stored wide table with vehicles 0, 1 and 2, each in a different state partition."""
    inputs = make_raw_inputs(
        spark,
        [
            make_registration(vehicle_id=n, state=state)
            for n, state in enumerate(["AA", "BB", "01"])
        ],
    )
    table = IncrementalDemographics(spark, str(tmp_path), Dimensions.from_raw(inputs))
    table.create(inputs.registrations)
    return table


def test_move_rewrites_only_origin_and_destination_partitions(spark, live):
    batch_df = updates(
        spark,
        update(2, "2020-05-01", state="BB"),
        update(0, "2020-05-01", city="Same county"),
    )
    unaffected_mtimes = get_data_file_mtimes(f"{live.path}/state=AA")
    assert live.apply(batch_df) == ["01", "BB"]
    assert rows(live.read(), "vehicle_id", "state", "population") == [
        (0, "AA", 750),
        (1, "BB", 250),
        (2, "BB", 250),
    ]
    assert get_data_file_mtimes(f"{live.path}/state=AA") == unaffected_mtimes

    mtimes_after_apply = get_data_file_mtimes(live.path)
    assert live.apply(batch_df) == []
    assert get_data_file_mtimes(live.path) == mtimes_after_apply


@pytest.mark.parametrize(
    "point",
    [
        "registry.incremental.overwrite_partitions",
        "registry.current.RegistryTable.apply",
        "sources.journal.RewriteJournal.close",
    ],
)
def test_batch_can_be_retried_after_crash(spark, live, point):
    batch_df = updates(
        spark,
        update(2, "2020-05-01", state="BB"),
        update(0, "2020-05-01", change_kind="remove"),
    )
    with stopped_at(f"registry_mart.{point}"):
        live.apply(batch_df)
    live.apply(batch_df)
    assert rows(live.read(), "vehicle_id", "state") == [(1, "BB"), (2, "BB")]


def test_wide_table_writes_avoid_sort_on_create_update_and_recovery(
    spark, tmp_path, live
):
    inputs = make_raw_inputs(
        spark, [make_registration(vehicle_id=vehicle_id) for vehicle_id in (1, 2)]
    )
    table = IncrementalDemographics(
        spark, str(tmp_path / "other"), Dimensions.from_raw(inputs)
    )
    batch_df = updates(spark, update(2, "2020-05-01", state="BB"))
    with planned_writes(like=live.path) as plans:
        table.create(inputs.registrations)
        with stopped_at("registry_mart.sources.journal.RewriteJournal.close"):
            table.apply(batch_df)
        table.apply(batch_df)
    assert [("WriteFiles" in plan, "Sort [" in plan) for plan in plans] == [
        (True, False)
    ] * 3
    assert rows(table.read(), "vehicle_id", "state") == [(1, "AA"), (2, "BB")]


def test_edge_case_rows_are_preserved_when_partitions_exceed_concurrent_writer_limit(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setitem(
        CONCURRENT_WRITER_SETTINGS, "spark.sql.maxConcurrentOutputFileWriters", 2
    )
    states = [" ", "01", "N/A", *(f"S{i}" for i in range(37))] * 2
    valid_rows = [
        make_registration(vehicle_id=n, state=state, county="" if n % 2 else None)
        for n, state in enumerate(states)
    ]
    inputs = make_raw_inputs(
        spark,
        [
            *valid_rows,
            *valid_rows,
            make_registration(state=None),
            make_registration(state=""),
        ],
    )
    table = IncrementalDemographics(spark, str(tmp_path), Dimensions.from_raw(inputs))
    table.create(inputs.registrations)
    moves = [
        update(n, "2020-05-01", state=state) for n, state in enumerate(states[:40])
    ]
    table.apply(updates(spark, *moves, *moves))
    expected = Counter(
        (n, state, "Elm" if n < 40 else None) for n, state in enumerate(states)
    )
    assert row_multiset(table.read(), "vehicle_id", "state", "county") == expected


def test_wide_table_can_be_emptied_and_repopulated(spark, live):
    live.apply(
        updates(
            spark,
            *(
                update(vehicle_id, "2020-05-01", change_kind="remove")
                for vehicle_id in range(3)
            ),
        )
    )
    assert live.read().isEmpty()
    live.apply(updates(spark, update(1, "2020-06-01", state="01")))
    assert rows(live.read(), "vehicle_id", "state") == [(1, "01")]


def test_county_move_scores_match_reference_pagerank(spark, data_dir):
    timelines = defaultdict(dict)
    feeds = [
        ("registrations", "registered_at", "record_id"),
        ("registration_updates", "changed_at", "update_id"),
    ]
    for feed_index, (table, time_col, id_col) in enumerate(feeds):
        for row in read_table_rows(data_dir, table):
            has_location = (
                row["state"] and row["county"] and row.get("change_kind") != "remove"
            )
            sort_key = (
                row[time_col] or utc_timestamp("0001-01-01"),
                feed_index,
                row[id_col],
            )
            timelines[row["vehicle_id"]][sort_key] = (
                (row["state"], row["county"]) if has_location else None
            )
    transitions = (
        pair
        for events in timelines.values()
        for pair in pairwise(events[key] for key in sorted(events))
    )
    moves = Counter(
        pair for pair in transitions if None not in pair and pair[0] != pair[1]
    )
    moves_out, moves_in = (
        Counter(move[endpoint] for move in moves.elements()) for endpoint in (0, 1)
    )

    actual = {
        (row.state, row.county): row
        for row in queries.county_move_rank(spark, data_dir).collect()
    }
    assert {location: row.score for location, row in actual.items()} == pytest.approx(
        brute_force.pagerank(moves), rel=1e-8
    )
    assert all(
        (row.moves_in, row.moves_out) == (moves_in[location], moves_out[location])
        for location, row in actual.items()
    )
