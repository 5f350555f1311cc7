"""Tests for batch job outputs, including idempotent reruns and recovery from interruptions."""

from collections import Counter
from dataclasses import replace
from datetime import date

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from registry_mart.jobs import build, queries, refresh
from registry_mart.jobs.backfill import backfill_catalog
from registry_mart.jobs.branches import BranchedBuild
from registry_mart.jobs.compaction import compact_dataset
from registry_mart.jobs.intake import CsvIngestion
from registry_mart.jobs.monthly_load import MonthlyLoad
from registry_mart.jobs.publish import (
    load_dataset,
    try_publish_snapshots,
    reconcile_load,
)
from registry_mart.limits import SAMPLED_BYTES_PER_CORE, TASK_SORT_ROWS
from registry_mart.plans.demographics import Dimensions, county_table
from registry_mart.portable_sql import with_dependencies
from registry_mart.quality.gate import QualityError
from registry_mart.schemas import COUNTY_TABLE_SCHEMA, CSV_HEADERS
from registry_mart.session import create_local_dataframe, overridden
from registry_mart.sources.datasets import (
    overwrite_partitions,
    parquet_scan,
    parquet_sink,
)
from registry_mart.sources.rewrites import replace_states
from registry_mart.sources.tables import export_inputs, received_before
from registry_mart.sources.warehouse import (
    create_temp_warehouse_table,
    load_to_warehouse,
)
from tests.support.results import assert_tables_equal, row_multiset, rows, run_sql
from tests.support.runs import (
    get_data_file_mtimes,
    get_physical_plan,
    planned_writes,
    stopped_at,
    list_state_partitions,
)
from tests.support.tables import (
    utc_timestamp,
    make_dataframe,
    make_vehicle_spec,
    make_raw_inputs,
    make_registration,
)


def write_csv_inputs(spark, directory, *registrations):
    return export_inputs(make_raw_inputs(spark, registrations), str(directory))


def read_report_text(directory) -> str:
    return "".join(path.read_text() for path in get_data_file_mtimes(directory))


def test_analysis_rerun_overwrites_table_and_reports(spark, tmp_path):
    locations = [
        ("AA", "Zinc, East"),
        ("BB", "Zinc, East"),
        ("BB", " Ash"),
        ("01", None),
    ]
    first_inputs = write_csv_inputs(
        spark,
        tmp_path / "first",
        *(make_registration(state=state, city=city) for state, city in locations),
    )
    output = tmp_path / "analysis"

    top_ranked_df = build.run_analysis(spark, first_inputs, str(output), leaders=1)
    assert rows(top_ranked_df) == [
        ("city", 1, "Zinc, East", None, 2),
        ("state", 1, "BB", 25.0, 2),
    ]
    assert read_report_text(output / "state_report") == "BB,25.0,2\n01,,1\nAA,75.0,1\n"
    assert read_report_text(output / "city_report") == '"Zinc, East",2\n Ash,1\n,1\n'

    build.run_analysis(
        spark,
        write_csv_inputs(spark, tmp_path / "second", make_registration()),
        str(output),
    )
    assert list_state_partitions(output / "city_table") == {"AA"}
    assert (
        read_report_text(output / "state_report")
        + read_report_text(output / "city_report")
        == "AA,75.0,1\nOakton,1\n"
    )


@pytest.mark.parametrize("step", ["check_dataset", "load_dataset"])
def test_interrupted_refresh_resumes_without_restaging(spark, tmp_path, step):
    target = create_temp_warehouse_table(spark)
    run_dir = str(tmp_path / "run")
    files = write_csv_inputs(
        spark, tmp_path / "in", make_registration(), make_registration()
    )
    with stopped_at(f"registry_mart.jobs.refresh.{step}"):
        refresh.refresh_warehouse(spark, files, run_dir, target)
    staged_mtimes = get_data_file_mtimes(run_dir)
    assert staged_mtimes and target.read(spark).isEmpty()

    for _ in range(2):
        refresh.refresh_warehouse(spark, files, run_dir, target)
        assert rows(target.read(spark), "state") == [("AA",)] * 2
    assert get_data_file_mtimes(run_dir) == staged_mtimes


def test_refresh_scales_staging_task_count_with_input_size(spark, tmp_path):
    row_count = 400 * spark.sparkContext.defaultParallelism
    target = create_temp_warehouse_table(spark)
    files = write_csv_inputs(spark, tmp_path / "in", *[make_registration()] * row_count)
    with overridden(spark, {TASK_SORT_ROWS.setting: "100"}):
        refresh.refresh_warehouse(spark, files, str(tmp_path / "run"), target)
    assert (
        max(
            pq.read_metadata(path).num_rows
            for path in get_data_file_mtimes(tmp_path / "run")
        )
        < 200
    )
    assert target.read(spark).count() == row_count


@pytest.mark.parametrize(
    "sampled_bytes", [SAMPLED_BYTES_PER_CORE.default, 0], ids=["ranges", "rebalanced"]
)
def test_refresh_stages_edge_case_and_duplicate_rows_without_sorting(
    spark, tmp_path, sampled_bytes
):
    registrations = [
        make_registration(state=state, electric_vehicle_type="")
        for state in ("01", " ", "N/A", "", None)
    ] * 2
    target = create_temp_warehouse_table(spark)
    files = write_csv_inputs(spark, tmp_path / "in", *registrations)
    parquet_sink(
        county_table(make_raw_inputs(spark, [make_registration()])),
        str(tmp_path / "earlier"),
        cluster=False,
    )
    settings = {SAMPLED_BYTES_PER_CORE.setting: sampled_bytes}
    with overridden(spark, settings), planned_writes(
        like=tmp_path / "earlier"
    ) as plans:
        refresh.refresh_warehouse(spark, files, str(tmp_path / "run"), target)
    assert row_multiset(target.read(spark), "state", "electric_vehicle_type") == {
        (s, None): 2 for s in ("01", " ", "N/A")
    }
    assert [("WriteFiles" in plan, "Sort [" in plan) for plan in plans] == [
        (True, False)
    ]


def test_refresh_does_not_load_when_quality_check_fails(spark, tmp_path):
    target = create_temp_warehouse_table(spark)
    files = write_csv_inputs(spark, tmp_path / "in", make_registration())
    refresh.refresh_warehouse(spark, files, str(tmp_path / "may"), target)
    refresh.refresh_warehouse(
        spark, files, str(tmp_path / "june"), target, until="transform"
    )
    invalid_df = county_table(
        make_raw_inputs(spark, [make_registration(state="BB")])
    ).drop("ratio")
    parquet_sink(invalid_df, str(tmp_path / "june/staged"))
    for _ in range(2):
        with pytest.raises(QualityError, match="ratio"):
            refresh.refresh_warehouse(spark, files, str(tmp_path / "june"), target)
    assert rows(target.read(spark), "state") == [("AA",)]


def test_only_valid_snapshots_overwrite_warehouse_table(spark, tmp_path):
    small_df, large_df = (
        county_table(make_raw_inputs(spark, [make_registration()] * size))
        for size in (1, 3)
    )
    null_manufacturer_df = large_df.withColumn(
        "manufacturer", F.lit(None).cast("string")
    )
    snapshots = [
        small_df,
        large_df.drop("model_year"),
        null_manufacturer_df,
        large_df,
        large_df,
    ]
    assert rows(
        try_publish_snapshots(
            spark, snapshots, str(tmp_path), create_temp_warehouse_table(spark)
        )
    ) == [
        (1, 1, "published", 0, 1),
        (2, 3, "missing_columns", None, 1),
        (3, 3, "null_values", 3, 1),
        (4, 3, "published", 0, 3),
        (5, 3, "published", 0, 3),
    ]


def test_reconciliation_detects_missing_duplicated_and_modified_rows(spark, tmp_path):
    def make_county_table(states: str):
        return county_table(
            make_raw_inputs(
                spark, [make_registration(state=state) for state in states.split()]
            )
        )

    target = create_temp_warehouse_table(spark)
    parquet_sink(make_county_table("doubled intact intact"), str(tmp_path))
    load_dataset(spark, str(tmp_path), target)
    swapped_df = make_county_table("altered").withColumns(
        {"category": F.col("fuel"), "fuel": F.col("category")}
    )
    load_to_warehouse(make_county_table("doubled").unionByName(swapped_df), target)
    parquet_sink(make_county_table("altered doubled intact intact lost"), str(tmp_path))
    assert rows(reconcile_load(spark, str(tmp_path), target)) == [
        ("altered", 1, 1, False),
        ("doubled", 1, 2, False),
        ("intact", 2, 2, True),
        ("lost", 1, 0, False),
    ]


def test_reconciliation_accepts_multiple_appends_but_flags_duplicate_load(
    spark, tmp_path
):
    target = create_temp_warehouse_table(spark)
    paths = [str(tmp_path / "may"), str(tmp_path / "june")]
    for path, states in zip(paths, (["AA", "BB"], ["BB"])):
        parquet_sink(
            county_table(
                make_raw_inputs(
                    spark, [make_registration(state=state) for state in states]
                )
            ),
            path,
        )
        load_dataset(spark, path, target)
    assert rows(reconcile_load(spark, paths, target)) == [
        ("AA", 1, 1, True),
        ("BB", 2, 2, True),
    ]
    load_dataset(spark, paths[1], target)
    assert rows(reconcile_load(spark, paths, target)) == [
        ("AA", 1, 1, True),
        ("BB", 2, 3, False),
    ]


def test_completed_branch_is_not_rerun(spark, tmp_path):
    registrations = [
        make_registration(),
        make_registration(),
        make_registration(make=None),
    ]
    inputs = make_raw_inputs(
        spark,
        registrations,
        vehicle_specs=[make_vehicle_spec(), make_vehicle_spec(fuel="Hybrid")],
    )
    assert BranchedBuild(spark, inputs, str(tmp_path)).run_branch("registrations") == (
        "registrations",
        3,
        1,
        1,
    )
    completed_mtimes = get_data_file_mtimes(tmp_path)

    branch_counts = rows(BranchedBuild(spark, inputs, str(tmp_path)).run())
    assert branch_counts == [
        ("catalog", 2, 0, 2),
        ("merged", 1, 0, 2),
        ("registrations", 3, 1, 1),
        ("states", 2, 0, 2),
    ]
    assert get_data_file_mtimes(tmp_path / "registrations") == completed_mtimes
    assert list_state_partitions(tmp_path / "merged") == {"AA"}


def test_each_month_is_loaded_exactly_once_despite_interruption(spark, tmp_path):
    times = ["2019-12-31 23:59:59.999999", "2020-01-01", "2020-01-31"]
    registrations = [
        make_registration(received_at=utc_timestamp(time)) for time in times
    ]
    inputs = make_raw_inputs(
        spark,
        [
            *registrations,
            make_registration(received_at=utc_timestamp("2020-03-01"), state=None),
        ],
    )
    load = MonthlyLoad(spark, str(tmp_path), Dimensions.from_raw(inputs))

    load.run(inputs.registrations.filter(received_before(utc_timestamp("2020-01-01"))))
    december_mtimes = get_data_file_mtimes(load.table_path)
    with stopped_at("registry_mart.sources.versioned.VersionedTable.write"):
        load.run(inputs.registrations)
    assert load.run(inputs.registrations) == [date(2020, 1, 1), date(2020, 3, 1)]
    assert load.run(inputs.registrations) == []

    assert rows(load.report()) == [
        (date(2019, 12, 1), 1, 0, 1),
        (date(2020, 1, 1), 2, 0, 2),
        (date(2020, 3, 1), 1, 1, 0),
    ]
    assert december_mtimes.items() <= get_data_file_mtimes(load.table_path).items()


@pytest.fixture
def outdated(spark, tmp_path):
    """Write a county table built from a partial catalog to ``tmp_path`` and return the inputs with the full catalog."""
    initial_specs = [make_vehicle_spec(), make_vehicle_spec(fuel=None)]
    late_specs = [
        make_vehicle_spec(),
        make_vehicle_spec(fuel="Hybrid"),
        make_vehicle_spec(model="Arc", fuel=None),
        make_vehicle_spec(model="Arc"),
    ]
    registrations = [
        *[make_registration(), make_registration(model="ARC")] * 2,
        make_registration(state="BB", model="RARE"),
    ]
    inputs = make_raw_inputs(
        spark, registrations, vehicle_specs=initial_specs + late_specs
    )
    build.write_county_table(
        replace(
            inputs, vehicle_specs=make_dataframe(spark, initial_specs, "vehicle_specs")
        ),
        str(tmp_path),
    )
    return inputs


def test_backfill_matches_full_rebuild_and_skips_unaffected_partitions(
    spark, tmp_path, outdated
):
    unaffected_mtimes = get_data_file_mtimes(tmp_path / "state=BB")
    report = backfill_catalog(spark, str(tmp_path), outdated.vehicle_specs)
    assert rows(report) == [
        ("acme", "arc", "2020", 0, 2, 2, 4),
        ("acme", "bolt", "2020", 2, 3, 4, 6),
    ]
    assert row_multiset(
        parquet_scan(spark, str(tmp_path), COUNTY_TABLE_SCHEMA)
    ) == row_multiset(county_table(outdated))
    assert get_data_file_mtimes(tmp_path / "state=BB") == unaffected_mtimes

    backfilled_mtimes = get_data_file_mtimes(tmp_path)
    assert backfill_catalog(spark, str(tmp_path), outdated.vehicle_specs).isEmpty()
    assert get_data_file_mtimes(tmp_path) == backfilled_mtimes


CRASH_POINTS = [
    "sources.rewrites.overwrite_partitions",
    "sources.journal.RewriteJournal.close",
]


@pytest.mark.parametrize("point", CRASH_POINTS)
def test_interrupted_backfill_completes_on_rerun(spark, tmp_path, outdated, point):
    with stopped_at(f"registry_mart.{point}"):
        backfill_catalog(spark, str(tmp_path), outdated.vehicle_specs)
    backfill_catalog(spark, str(tmp_path), outdated.vehicle_specs)
    assert row_multiset(
        parquet_scan(spark, str(tmp_path), COUNTY_TABLE_SCHEMA)
    ) == row_multiset(county_table(outdated))


def test_backfill_restores_rows_lost_during_partition_overwrite(
    spark, tmp_path, outdated
):
    with stopped_at("registry_mart.sources.rewrites.overwrite_partitions"):
        backfill_catalog(spark, str(tmp_path), outdated.vehicle_specs)
    overwrite_partitions(
        county_table(outdated).limit(0), str(tmp_path), "state", emptied=["AA"]
    )
    backfill_catalog(spark, str(tmp_path), outdated.vehicle_specs)
    assert row_multiset(
        parquet_scan(spark, str(tmp_path), COUNTY_TABLE_SCHEMA)
    ) == row_multiset(county_table(outdated))


@pytest.fixture
def fragmented(spark, tmp_path):
    """Write a dataset to ``tmp_path`` with one file for state BB and six for each other state, and return its rows."""
    fragmented_df = spark.range(0, 3000, 1, 6).selectExpr(
        "id % 7 AS n", "array('01', 'N/A', NULL)[int(id % 3)] AS state"
    )
    fragmented_df.union(spark.sql("SELECT 1L, 'BB'")).write.partitionBy(
        "state"
    ).parquet(str(tmp_path), mode="append")
    return row_multiset(parquet_scan(spark, str(tmp_path)))


def test_compaction_rewrites_only_partitions_with_too_many_files(
    spark, tmp_path, fragmented
):
    unaffected_mtimes = get_data_file_mtimes(tmp_path / "state=BB")
    partition_bytes = sum(
        path.stat().st_size for path in get_data_file_mtimes(tmp_path / "state=01")
    )
    report = compact_dataset(
        spark, str(tmp_path), target_bytes=int(partition_bytes * 0.6)
    )
    file_counts = rows(report, "state", "files_before", "files_after")
    assert file_counts == [("01", 6, 2), ("BB", 1, 1), ("N/A", 6, 2), (None, 6, 2)]
    assert rows(report.filter("state = '01'"), "bytes_before") == [(partition_bytes,)]
    assert row_multiset(parquet_scan(spark, str(tmp_path))) == fragmented
    assert get_data_file_mtimes(tmp_path / "state=BB") == unaffected_mtimes
    assert len(get_data_file_mtimes(tmp_path)) == 7


@pytest.mark.parametrize("point", CRASH_POINTS)
def test_interrupted_compaction_recovers_without_data_loss_or_duplicates(
    spark, tmp_path, fragmented, point
):
    with stopped_at(f"registry_mart.{point}"):
        compact_dataset(spark, str(tmp_path))
    overwrite_partitions(
        create_local_dataframe(spark, [], "n bigint, state string"),
        str(tmp_path),
        "state",
        emptied=["01"],
    )
    assert set(row_multiset(compact_dataset(spark, str(tmp_path)), "files_after")) == {
        (1,)
    }
    assert row_multiset(parquet_scan(spark, str(tmp_path))) == fragmented


def test_compaction_keeps_original_files_when_rewritten_rows_differ(
    spark, tmp_path, fragmented, monkeypatch
):
    def lossy_replace_states(new_rows, path, check):
        replace_states(new_rows.filter("n > 0"), path, check)

    monkeypatch.setattr(
        "registry_mart.jobs.compaction.replace_states", lossy_replace_states
    )
    original_mtimes = get_data_file_mtimes(tmp_path)
    with pytest.raises(RuntimeError, match="would change the rows"):
        compact_dataset(spark, str(tmp_path))
    assert get_data_file_mtimes(tmp_path) == original_mtimes


def test_compaction_writes_partitions_without_sorting(
    spark, tmp_path, fragmented, monkeypatch
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        session = writer._df.sparkSession
        frames = {"stored": session.read.parquet(str(tmp_path)), "new_rows": writer._df}
        plans.append(
            session.sql(
                "EXPLAIN INSERT INTO {stored} SELECT * FROM {new_rows}", **frames
            ).first()[0]
        )
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    compact_dataset(spark, str(tmp_path))
    assert [("WriteFiles" in plan, "Sort [" in plan) for plan in plans] == [
        (True, False)
    ] * 2
    assert row_multiset(parquet_scan(spark, str(tmp_path))) == fragmented


@pytest.fixture
def rewrites(monkeypatch):
    """Record the task count of each compaction rewrite and whether it shuffles."""
    calls = []

    def spy_replace_states(new_rows, path, check):
        calls.append(
            (new_rows.rdd.getNumPartitions(), "Exchange" in get_physical_plan(new_rows))
        )
        replace_states(new_rows, path, check)

    monkeypatch.setattr(
        "registry_mart.jobs.compaction.replace_states", spy_replace_states
    )
    return calls


def test_compaction_uses_one_task_per_state_without_shuffle(
    spark, tmp_path, fragmented, rewrites
):
    compact_dataset(spark, str(tmp_path))
    assert rewrites == [(3, False)]
    assert row_multiset(parquet_scan(spark, str(tmp_path))) == fragmented


def test_compaction_processes_states_in_batches(
    spark, tmp_path, fragmented, rewrites, monkeypatch
):
    monkeypatch.setattr("registry_mart.jobs.compaction.STATES_PER_REWRITE", 2)
    assert row_multiset(compact_dataset(spark, str(tmp_path)), "files_after") == {
        (1,): 4
    }
    assert rewrites == [(2, False), (1, False)]
    assert row_multiset(parquet_scan(spark, str(tmp_path))) == fragmented


def test_compaction_balances_file_sizes_in_hot_partition(spark, tmp_path):
    for num_files in (8, 40):
        batch_df = spark.range(0, 400_000, 1, num_files).selectExpr(
            f"xxhash64(id, {num_files}) AS n", "'AA' AS state"
        )
        batch_df.write.partitionBy("state").parquet(str(tmp_path), mode="append")
    target_bytes = (
        sum(path.stat().st_size for path in get_data_file_mtimes(tmp_path)) // 4 + 1
    )
    compact_dataset(spark, str(tmp_path), target_bytes=target_bytes)
    assert [
        path.stat().st_size for path in get_data_file_mtimes(tmp_path)
    ] == pytest.approx([target_bytes] * 4, rel=0.5)


def test_compaction_preserves_nulls_empty_strings_and_duplicates_per_partition(
    spark, tmp_path
):
    states = ("AA", "AA ", " ", "01", "1", "a=b%20", None)
    input_rows = [(county, state) for county in (None, "", " Elm") for state in states]
    batch_df = create_local_dataframe(spark, input_rows, "county string, state string")
    for _ in range(2):
        batch_df.write.partitionBy("state").parquet(str(tmp_path), mode="append")
    assert row_multiset(
        compact_dataset(spark, str(tmp_path)), "state", "files_after"
    ) == {(state, 1): 1 for state in states}
    assert row_multiset(parquet_scan(spark, str(tmp_path))) == Counter(input_rows * 2)


def test_large_month_is_written_by_multiple_tasks_with_one_file_per_state(
    spark, tmp_path
):
    months = [utc_timestamp("2020-01-11")] * 400 + [utc_timestamp("2020-02-11")] * 2
    registrations = [
        make_registration(state=f"S{n % 40}", received_at=month)
        for n, month in enumerate(months)
    ]
    with overridden(spark, {TASK_SORT_ROWS.setting: "50"}):
        queries._write_monthly_appends(
            make_raw_inputs(spark, registrations), str(tmp_path)
        )
    files_per_task = Counter(
        path.name.split("-")[1] for path in get_data_file_mtimes(tmp_path)
    )
    assert files_per_task.total() == 42
    assert max(files_per_task.values()) <= 10
    assert parquet_scan(spark, str(tmp_path)).count() == 402


def test_monthly_loads_are_compacted_to_one_file_per_state(spark, data_dir):
    expected_sql = """-- uses: county_rows, demographics_all
        SELECT state, count(DISTINCT date_trunc('month', received_at)) AS files_before, 1::BIGINT AS files_after,
               count(*) AS row_count, distinct_rows
        FROM county_rows
        JOIN (SELECT state, count(*) AS distinct_rows FROM (SELECT DISTINCT * FROM demographics_all) GROUP BY state)
        USING (state) GROUP BY state, distinct_rows"""
    actual_df = queries.wide_table_compaction(spark, data_dir).drop("bytes_before")
    assert_tables_equal(
        actual_df.toArrow(), run_sql(with_dependencies(expected_sql), data_dir)
    )


# Three of these lines are intentionally malformed.
MALFORMED_REGISTRATIONS_CSV = """Record ID,County,State,Model Year,Make,Electric Vehicle Type,Model
1,Elm,AA,2020,Acme,,Bolt
2,Elm,AA,2020,Acme,,"Bolt
3,Elm,AA,2020,Acme,,19" rims
\x20\x20
4,Elm,,2020,Acme,,Bolt
1,Elm,AA,2020,Acme,,Bolt
"""


@pytest.fixture
def damaged(spark, tmp_path):
    inputs = make_raw_inputs(
        spark,
        [],
        vehicle_specs=[make_vehicle_spec(), make_vehicle_spec(fuel="two\nlines")],
    )
    (tmp_path / "damaged").mkdir()
    (tmp_path / "damaged/a.csv").write_text(MALFORMED_REGISTRATIONS_CSV)
    return replace(
        export_inputs(inputs, str(tmp_path / "in")),
        registrations=str(tmp_path / "damaged"),
    )


def test_refresh_does_not_publish_truncated_file(spark, tmp_path, damaged):
    target = create_temp_warehouse_table(spark)
    refresh.refresh_warehouse(spark, damaged, str(tmp_path / "by_line"), target)
    published_rows = row_multiset(target.read(spark))
    assert row_multiset(target.read(spark), "model_name") == {
        ("bolt",): 6,
        ('19" rims',): 1,
    }
    with pytest.raises(Exception, match="quote"):
        refresh.refresh_warehouse(
            spark,
            replace(damaged, multiline=CSV_HEADERS),
            str(tmp_path / "multiline"),
            target,
        )
    assert row_multiset(target.read(spark)) == published_rows


def test_ingestion_quarantines_invalid_lines_with_raw_text(spark, tmp_path, damaged):
    ingestion = CsvIngestion(spark, damaged, str(tmp_path / "run"))
    assert ingestion.run_branch("catalog") == 2
    ingestion.run()
    assert rows(ingestion.stored("quarantine"), "reason", "line") == [
        ("broken", '2,Elm,AA,2020,Acme,,"Bolt'),
        ("incomplete", "4,Elm,,2020,Acme,,Bolt"),
    ]
    assert row_multiset(ingestion.stored("wide"), "record_id", "fuel") == {
        (1, "Electric"): 2,
        (1, "two\nlines"): 2,
        (3, None): 1,
    }


@pytest.mark.parametrize(
    "late_file, error",
    [(MALFORMED_REGISTRATIONS_CSV, "Of 10 data lines"), ("Model\nBolt", "header")],
)
def test_ingestion_does_not_publish_unless_line_counts_reconcile(
    spark, tmp_path, damaged, late_file, error
):
    ingestion = CsvIngestion(spark, damaged, str(tmp_path / "run"))
    ingestion.run_branch("registrations")
    (tmp_path / "damaged/b.csv").write_text(late_file)
    with pytest.raises(Exception, match=error):
        ingestion.run()
    assert not (tmp_path / "run/wide").exists()
