"""End-to-end tests for each CLI command, from argument parsing to written output."""

import os
import shlex

import pytest

from registry_mart.cli import main
from registry_mart.registry.current import RegistryTable
from registry_mart.sources.datasets import parquet_scan, parquet_sink
from registry_mart.sources.tables import table_path
from registry_mart.streaming.fleet import LiveFleetStream
from registry_mart.streaming.intake import DeliveryGateStream
from tests.support.results import rows
from tests.support.runs import get_data_file_mtimes, list_state_partitions
from tests.support.tables import (
    DEFAULT_STATE_CODE_ROWS,
    DEFAULT_POPULATION_ROWS,
    make_vehicle_spec,
    make_registration,
    update,
    write_raw_tables,
)

# Synthetic CSV files in the same formats as the source data.
CSV_FILES = {
    "registrations": (
        "VIN (1-10),County,City,State,Postal Code,Model Year,Make,Model,Electric Vehicle Type\n"
        "VIN1,Elm,Oakton,AA,10001,2020,ACME,BOLT,Battery Electric\n"
        "VIN2,Fir,Ash,01,10002,2020,ACME,ARC,Plug-in Hybrid\n"
        "VIN3,Fir,Ash,,10002,2020,ACME,ARC,Plug-in Hybrid\n"
    ),
    "vehicle-specs": (
        "Notes,Model,Model Year,Manufacturer,Transmission Type,Engine Type,Engine Size,Category,Fuel\n"
        '"two\nlines",Bolt,2020,Acme,Auto,e-motor,150 kW,Sedan,Electric\n'
    ),
    "state-population": "STATE,POPESTIMATE2019,lat,long\r\nAlder,750,40,-100\r\nBirch,250,30,-90\r\n",
    "state-codes": '"state","abbrev","code"\n"Alder","Ald.","AA"\n"Birch","Bir.","BB"\n',
}


def run(command: str) -> int:
    return main(shlex.split(command))


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr("registry_mart.cli.build_session", lambda master: spark)


@pytest.fixture
def csv_options(tmp_path) -> str:
    for option, content in CSV_FILES.items():
        (tmp_path / f"{option}.csv").write_bytes(content.encode())
    return " ".join(f"--{option} {tmp_path}/{option}.csv" for option in CSV_FILES)


@pytest.fixture
def tables(tmp_path) -> str:
    return write_raw_tables(
        tmp_path / "tables",
        registrations=[
            make_registration(vehicle_id=1),
            make_registration(vehicle_id=2, make=None),
        ],
        registration_updates=[update(1, "2020-05-01", state="BB")],
        vehicle_specs=[make_vehicle_spec(model="Arc", fuel="Hybrid")],
        state_population=DEFAULT_POPULATION_ROWS,
        state_codes=DEFAULT_STATE_CODE_ROWS,
    )


def test_build_check_load_and_reconcile_as_separate_commands(
    spark, tmp_path, csv_options
):
    warehouse_options = f"--table cli_loaded --table-location {tmp_path}/warehouse"
    assert run(f"build-county {csv_options} --output {tmp_path}/wide") == 0
    assert run(f"check --dataset {tmp_path}/wide") == 0
    assert run(f"load --dataset {tmp_path}/wide {warehouse_options}") == 0
    assert rows(spark.table("cli_loaded"), "state", "ratio", "fuel") == [
        ("01", None, None),
        ("AA", 75.0, "Electric"),
    ]
    assert run(f"reconcile --dataset {tmp_path}/wide {warehouse_options}") == 0

    run(f"load --dataset {tmp_path}/wide {warehouse_options}")
    with pytest.raises(SystemExit, match="in 2 states"):
        run(f"reconcile --dataset {tmp_path}/wide {warehouse_options}")


def test_intake_then_compact(spark, tmp_path, csv_options):
    lines = CSV_FILES["registrations"].splitlines()
    (tmp_path / "registrations.csv").write_text(
        "".join(f"{n or 'Record ID'},{line}\n" for n, line in enumerate(lines))
    )
    assert run(f"intake {csv_options} --output {tmp_path}/run --only states") == 0
    assert run(f"intake {csv_options} --output {tmp_path}/run") == 0
    assert run(f"compact --dataset {tmp_path}/run/wide") == 0
    assert rows(parquet_scan(spark, f"{tmp_path}/run/wide"), "record_id", "state") == [
        (1, "AA"),
        (2, "01"),
    ]


def test_release_overwrites_previous_output(tmp_path, tables):
    for min_vehicles in (1, 2):
        assert (
            run(
                f"release --tables {tables} --output {tmp_path}/out --least-vehicles {min_vehicles}"
            )
            == 0
        )
    lines = [
        line
        for path in get_data_file_mtimes(tmp_path / "out")
        for line in path.read_text().splitlines()[1:]
    ]
    assert lines == ["7,,,,,,,1"]


def test_failed_check_returns_nonzero_exit_code(spark, tmp_path, caplog):
    parquet_sink(spark.sql("SELECT 'AA' AS state, 'bolt' AS model_name"), str(tmp_path))
    assert run(f"check --dataset {tmp_path}") == 1
    assert "model_year, manufacturer, population, ratio" in caplog.text


def test_refresh_resumes_from_output_directory(spark, tmp_path, csv_options):
    refresh_command = (
        f"refresh {csv_options} --output {tmp_path}/run --table cli_refreshed"
    )
    run(f"{refresh_command} --until check")
    assert spark.table("cli_refreshed").isEmpty()
    run(refresh_command)
    assert spark.table("cli_refreshed").count() == 2


def test_analyse_matches_build_city_then_report(tmp_path, csv_options, capsys):
    run(f"analyse {csv_options} --output {tmp_path}/analysis")
    analyse_stdout = capsys.readouterr().out
    run(f"build-city {csv_options} --output {tmp_path}/alone")
    run(f"report --dataset {tmp_path}/alone --output {tmp_path}/reports")
    assert (
        list_state_partitions(tmp_path / "alone")
        == list_state_partitions(tmp_path / "analysis/city_table")
        == {"AA", "01"}
    )
    assert "Oakton" in analyse_stdout and capsys.readouterr().out == analyse_stdout


def test_backfill_then_extract(spark, tmp_path, csv_options, tables):
    run(f"build-county {csv_options} --output {tmp_path}/wide")
    run(f"backfill --tables {tables} --dataset {tmp_path}/wide")
    run(f"extract --dataset {tmp_path}/wide --states 01 ZZ --output {tmp_path}/extract")
    assert rows(spark.read.parquet(f"{tmp_path}/extract")) == [("01", "Fir", 1, 1)]


def test_ingest_audits_every_file(spark, tmp_path, tmp_path_factory, csv_options):
    output_dir = tmp_path_factory.mktemp("ingested")
    run(f"ingest --deliveries {tmp_path} --output {output_dir}")
    audit_df = spark.read.parquet(f"{output_dir}/audit")
    assert (
        audit_df.count(),
        rows(audit_df.filter("missing_headers IS NULL"), "data_lines"),
    ) == (4, [(3,)])


def test_each_file_is_validated_once_regardless_of_mtime(
    spark, tmp_path, tmp_path_factory, csv_options
):
    output_dir = tmp_path_factory.mktemp("gated")
    run(f"gate-deliveries --deliveries {tmp_path} --output {output_dir}")
    (tmp_path / "later.csv").write_text(CSV_FILES["registrations"])
    os.utime(tmp_path / "later.csv", (1e9, 1e9))
    run(f"gate-deliveries --deliveries {tmp_path} --output {output_dir}")
    validation_log = DeliveryGateStream(spark, str(output_dir)).result()
    assert (
        rows(validation_log.drop("file_id"))
        == [("accepted", 2, 1)] * 2 + [("bad_header", 0, 0)] * 3
    )


@pytest.mark.parametrize(
    "command, stored, count",
    [
        ("branches --only states", "states", 2),
        ("branches", "merged", 1),
        ("load-months --before 2020-02", "rows", 1),
        ("quarantine", "registrations", 1),
        ("query state_dimension", "", 2),
    ],
)
def test_jobs_on_parquet_tables(spark, tmp_path, tables, command, stored, count):
    assert run(f"{command} --tables {tables} --output {tmp_path}/out") == 0
    assert spark.read.parquet(f"{tmp_path}/out/{stored}").count() == count


def test_updates_are_applied_to_registry_and_wide_table(spark, tmp_path, tables):
    options = (
        f"--tables {tables} --updates {table_path(tables, 'registration_updates')}"
    )
    run(f"merge-updates {options} --output {tmp_path}/register")
    run(f"apply-updates {options} --output {tmp_path}/live")
    assert rows(
        RegistryTable(spark, f"{tmp_path}/register").current(), "vehicle_id", "state"
    ) == [(1, "BB"), (2, "AA")]
    assert rows(
        parquet_scan(spark, f"{tmp_path}/live/wide"), "vehicle_id", "state"
    ) == [(1, "BB")]


def test_stream_processes_available_data_and_stops(spark, tmp_path, tables):
    updates = spark.read.parquet(table_path(tables, "registration_updates"))
    updates.write.parquet(f"{tmp_path}/inbox/registration_updates")
    assert (
        run(
            f"stream live-fleet --tables {tables} --inbox {tmp_path}/inbox --output {tmp_path}/fleet"
        )
        == 0
    )
    assert rows(
        LiveFleetStream(spark, f"{tmp_path}/fleet").result(), "state", "vehicles"
    ) == [("AA", 1), ("BB", 1)]
