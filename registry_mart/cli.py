"""Clean, enrich, check, publish and analyse electric-vehicle registrations."""

import inspect
import logging
import os
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from registry_mart.analytics.disclosure import write_release
from registry_mart.jobs import build
from registry_mart.jobs.backfill import backfill_catalog
from registry_mart.jobs.branches import BRANCHES, BranchedBuild
from registry_mart.jobs.compaction import TARGET_FILE_BYTES, compact_dataset
from registry_mart.jobs.intake import CsvIngestion
from registry_mart.jobs.monthly_load import MonthlyLoad
from registry_mart.jobs.publish import load_dataset, reconcile_load
from registry_mart.jobs.refresh import STEPS, refresh_warehouse
from registry_mart.named_queries import discover_queries
from registry_mart.plans.demographics import Dimensions
from registry_mart.plans.reports import county_distribution
from registry_mart.quality.deliveries import audit_deliveries
from registry_mart.quality.gate import QualityError, check_dataset
from registry_mart.quality.quarantine import quarantine_rejects
from registry_mart.registry.current import RegistryTable
from registry_mart.registry.incremental import IncrementalDemographics
from registry_mart.schemas import CSV_HEADERS, TABLE_SCHEMAS
from registry_mart.session import build_session
from registry_mart.sources.datasets import parquet_scan, scan_states, write_table
from registry_mart.sources.deliveries import (
    ingest_deliveries,
    read_delivery_folder,
    stream_delivery_folder,
)
from registry_mart.sources.tables import (
    CsvInputs,
    read_inputs,
    read_registrations,
    read_table,
    received_before,
)
from registry_mart.sources.warehouse import (
    LOAD_MODES,
    CatalogTable,
    JdbcTable,
    WarehouseTable,
)
from registry_mart.streaming.demographics import StateReportStream, WideTableStream
from registry_mart.streaming.departures import EarlyDepartureStream
from registry_mart.streaming.fleet import LiveFleetStream
from registry_mart.streaming.intake import DeliveryGateStream
from registry_mart.streaming.purchases import DailyCountStream, TrendingModelStream
from registry_mart.streaming.runtime import StreamOptions, read_feed_streams
from registry_mart.workspace import checkpoint

logger = logging.getLogger("registry_mart")

# The JDBC properties that are read from the environment, so that they show in no process list.
JDBC_ENV_VARS = {"user": "WAREHOUSE_USER", "password": "WAREHOUSE_PASSWORD"}


def build_county(spark: SparkSession, args: Namespace) -> None:
    """Build the county-level wide table from CSV files."""
    build.build_county_table(spark, _build_csv_inputs(args), args.output)


def build_city(spark: SparkSession, args: Namespace) -> None:
    """Build and check the city-level wide table from CSV files."""
    build.build_city_table(spark, _build_csv_inputs(args), args.output)


def analyse(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the checked city-level table and both reports, and show the leading places."""
    return build.run_analysis(spark, _build_csv_inputs(args), args.output)


def report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write both reports of a stored city-level table, and show the leading places."""
    return build.write_reports(parquet_scan(spark, args.dataset), args.output)


def check(spark: SparkSession, args: Namespace) -> None:
    """Check a stored wide table, and end with an error if it fails."""
    logger.info("%s: %s", args.dataset, check_dataset(spark, args.dataset))


def load(spark: SparkSession, args: Namespace) -> None:
    """Copy a stored wide table into the warehouse."""
    load_dataset(spark, args.dataset, _create_warehouse(spark, args), args.mode)


def reconcile(spark: SparkSession, args: Namespace) -> None:
    """Compare the warehouse with all the wide tables loaded into it, and end with an error if a state differs."""
    differing = checkpoint(
        reconcile_load(spark, args.dataset, _create_warehouse(spark, args)).filter(
            "NOT identical"
        )
    )
    if not differing.isEmpty():
        differing.show()
        sys.exit(
            f"{args.table} differs from {', '.join(args.dataset)} in {differing.count()} states"
        )


def refresh(spark: SparkSession, args: Namespace) -> None:
    """Transform, check and load. Give the same output folder again to resume."""
    refresh_warehouse(
        spark,
        _build_csv_inputs(args),
        args.output,
        _create_warehouse(spark, args),
        args.until,
    )


def branches(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Build the city-level table from independent branches, or run one branch."""
    job = BranchedBuild(spark, read_inputs(spark, args.tables), args.output)
    if args.only:
        logger.info("%s", job.run_branch(args.only))
        return None
    return job.run()


def intake(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Build the county-level table from CSV files that may be damaged, quarantining bad lines; or run one branch."""
    job = CsvIngestion(spark, _build_csv_inputs(args), args.output)
    if args.only:
        logger.info("The %s branch has %d rows", args.only, job.run_branch(args.only))
        return None
    job.run()
    return job.stored("quarantine").groupBy("reason").count()


def compact(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge the small files of a stored wide table."""
    return compact_dataset(spark, args.dataset, args.target_bytes)


def release(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write vehicle counts for publication as CSV, coarsened so that they single out no owner."""
    counts = write_release(
        read_registrations(spark, args.tables), args.output, args.least_vehicles
    )
    return counts.groupBy("detail_level").sum("vehicles").orderBy("detail_level")


def load_months(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add the finished months of receipt that are not yet in the load log."""
    job = MonthlyLoad(spark, args.output, _dimensions(spark, args))
    job.run(read_registrations(spark, args.tables).filter(received_before(args.before)))
    return job.report().orderBy("month_start")


def backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add late catalog entries to a stored county-level table."""
    return backfill_catalog(
        spark, args.dataset, read_table(spark, args.tables, "vehicle_specs")
    )


def extract(spark: SparkSession, args: Namespace) -> DataFrame:
    """Write the county distribution of some states of a stored county-level table."""
    return write_table(
        county_distribution(scan_states(spark, args.dataset, args.states)), args.output
    )


def ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Read a folder of registration CSV files of any layout into one table, and audit them."""
    deliveries = read_delivery_folder(spark, args.deliveries)
    ingest_deliveries(deliveries, f"{args.output}/rows")
    names = deliveries.select("file_id", "file_name")
    return write_table(
        names.join(audit_deliveries(deliveries), "file_id"), f"{args.output}/audit"
    )


def gate_deliveries(spark: SparkSession, args: Namespace) -> None:
    """Publish, quarantine or refuse the registration CSV files that are new in a folder."""
    deliveries = stream_delivery_folder(spark, args.deliveries)
    DeliveryGateStream(spark, args.output).start(
        deliveries, StreamOptions(args.interval)
    ).awaitTermination()


def quarantine(spark: SparkSession, args: Namespace) -> DataFrame:
    """Store the rows that cleaning drops, and count them by reason."""
    inputs = read_inputs(spark, args.tables)
    rejects = quarantine_rejects(
        inputs.registrations, inputs.vehicle_specs, args.output
    )
    return rejects.groupBy("source_table", "missing_columns").count()


def merge_updates(spark: SparkSession, args: Namespace) -> None:
    """Merge a batch of updates into the register, which the first call starts from the purchases."""
    table = RegistryTable(spark, args.output)
    table.create(read_registrations(spark, args.tables))
    table.merge(_read_update_batch(spark, args))


def apply_updates(spark: SparkSession, args: Namespace) -> None:
    """Apply a batch of updates to the register's wide table, which the first call starts."""
    table = IncrementalDemographics(spark, args.output, _dimensions(spark, args))
    table.create(read_registrations(spark, args.tables))
    logger.info("Rewrote the states %s", table.apply(_read_update_batch(spark, args)))


def stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the Parquet files that arrive in INBOX/<table name>."""
    job = args.job(spark, args)
    options = StreamOptions(args.interval, args.state_partitions)
    job.start(*read_feed_streams(job, args.inbox), options=options).awaitTermination()


def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query and show the result, storing it too if an output is given."""
    result = discover_queries()[args.name](spark, args.tables)
    return write_table(result, args.output) if args.output else result


def _build_csv_inputs(args: Namespace) -> CsvInputs:
    return CsvInputs(
        **{name: getattr(args, name) for name in CSV_HEADERS}, multiline=args.multiline
    )


def _dimensions(spark: SparkSession, args: Namespace) -> Dimensions:
    return Dimensions.from_raw(read_inputs(spark, args.tables))


def _read_update_batch(spark: SparkSession, args: Namespace) -> DataFrame:
    return spark.read.schema(TABLE_SCHEMAS["registration_updates"]).parquet(
        args.updates
    )


def _create_warehouse(spark: SparkSession, args: Namespace) -> WarehouseTable:
    if not args.jdbc_url:
        return CatalogTable(args.table).create(spark, args.table_location)
    login = {
        key: os.environ[variable]
        for key, variable in JDBC_ENV_VARS.items()
        if variable in os.environ
    }
    return JdbcTable(args.jdbc_url, args.table, login)


def _live_fleet(spark: SparkSession, args: Namespace) -> LiveFleetStream:
    job = LiveFleetStream(spark, args.output)
    job.create(read_registrations(spark, args.tables))
    return job


STREAM_JOBS = {
    "delivery-gate": lambda spark, args: DeliveryGateStream(spark, args.output),
    "daily-counts": lambda spark, args: DailyCountStream(spark, args.output),
    "trending-models": lambda spark, args: TrendingModelStream(spark, args.output),
    "early-departures": lambda spark, args: EarlyDepartureStream(spark, args.output),
}
STREAM_JOBS_WITH_TABLES = {
    "wide-table": lambda spark, args: WideTableStream(
        spark, args.output, _dimensions(spark, args)
    ),
    "state-report": lambda spark, args: StateReportStream(
        spark, args.output, _dimensions(spark, args)
    ),
    "live-fleet": _live_fleet,
}


def _month(text: str) -> datetime:
    return datetime.strptime(text, "%Y-%m").replace(tzinfo=UTC)


def _make_option(flag: str, **details) -> ArgumentParser:
    """An option that commands can share. It is required unless it has a default."""
    holder = ArgumentParser(add_help=False)
    holder.add_argument(flag, required="default" not in details, **details)
    return holder


CSV_OPTIONS = [
    *(
        _make_option(f"--{name.replace('_', '-')}", help="CSV file, folder or pattern")
        for name in CSV_HEADERS
    ),
    _make_option(
        "--multiline",
        nargs="*",
        choices=CSV_HEADERS,
        default=CsvInputs.multiline,
        help="inputs with line breaks",
    ),
]
TABLES_OPTION = _make_option(
    "--tables", help="folder of raw tables named <table>.parquet"
)
OUTPUT_OPTION = _make_option("--output", help="folder that the job writes to")
DATASET_OPTION = _make_option("--dataset", help="stored wide table")
UPDATES_OPTION = _make_option(
    "--updates", help="Parquet files with a batch of registration updates"
)
DELIVERIES_OPTION = _make_option("--deliveries", help="folder of CSV files")
INTERVAL_OPTION = _make_option(
    "--interval",
    default=None,
    help='keep running and look for files this often, such as "5 minutes"',
)
WAREHOUSE_OPTIONS = [
    _make_option("--table", help="name of the warehouse table"),
    _make_option(
        "--table-location",
        default=None,
        help="folder for the catalog table if it has to be created",
    ),
    _make_option(
        "--jdbc-url",
        default=None,
        help="the table is in this database rather than in Spark's catalog",
    ),
]
STREAMING_OPTIONS = [
    _make_option(
        "--inbox", help="folder with one folder of arriving Parquet files per raw table"
    ),
    _make_option(
        "--state-partitions",
        type=int,
        default=None,
        help="partitions of the state, fixed at the first start",
    ),
    INTERVAL_OPTION,
    OUTPUT_OPTION,
]


def build_argument_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="registry-mart", description=__doc__)
    parser.add_argument(
        "--master",
        help="Spark master, such as local[8]; leave it out under spark-submit",
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(run: Callable, *options: ArgumentParser) -> ArgumentParser:
        summary = inspect.getdoc(run)
        added = commands.add_parser(
            run.__name__.replace("_", "-"),
            parents=options,
            help=summary,
            description=summary,
        )
        added.set_defaults(run=run)
        return added

    until = _make_option(
        "--until", choices=STEPS, default="load", help="last step to run"
    )
    only = _make_option(
        "--only", choices=BRANCHES, default=None, help="run this branch alone"
    )
    this_month = f"{datetime.now(UTC):%Y-%m}"
    before = _make_option(
        "--before",
        type=_month,
        default=this_month,
        help="first month to leave out, as YYYY-MM",
    )

    command(refresh, *CSV_OPTIONS, OUTPUT_OPTION, *WAREHOUSE_OPTIONS, until)
    command(build_county, *CSV_OPTIONS, OUTPUT_OPTION)
    command(build_city, *CSV_OPTIONS, OUTPUT_OPTION)
    command(check, DATASET_OPTION)
    command(
        load,
        DATASET_OPTION,
        *WAREHOUSE_OPTIONS,
        _make_option("--mode", choices=LOAD_MODES, default="append"),
    )
    command(
        reconcile,
        _make_option(
            "--dataset", nargs="+", help="every stored wide table that was loaded"
        ),
        *WAREHOUSE_OPTIONS,
    )
    command(report, DATASET_OPTION, OUTPUT_OPTION)
    command(analyse, *CSV_OPTIONS, OUTPUT_OPTION)
    command(
        extract,
        DATASET_OPTION,
        OUTPUT_OPTION,
        _make_option("--states", nargs="+", help="state codes"),
    )
    command(branches, TABLES_OPTION, OUTPUT_OPTION, only)
    command(intake, *CSV_OPTIONS, OUTPUT_OPTION, only)
    command(
        compact,
        DATASET_OPTION,
        _make_option(
            "--target-bytes", type=int, default=TARGET_FILE_BYTES, help="size of a file"
        ),
    )
    command(
        release,
        TABLES_OPTION,
        OUTPUT_OPTION,
        _make_option(
            "--least-vehicles", type=int, default=10, help="smallest group shown"
        ),
    )
    command(load_months, TABLES_OPTION, OUTPUT_OPTION, before)
    command(backfill, TABLES_OPTION, DATASET_OPTION)
    command(ingest, DELIVERIES_OPTION, OUTPUT_OPTION)
    command(gate_deliveries, DELIVERIES_OPTION, OUTPUT_OPTION, INTERVAL_OPTION)
    command(quarantine, TABLES_OPTION, OUTPUT_OPTION)
    command(merge_updates, TABLES_OPTION, UPDATES_OPTION, OUTPUT_OPTION)
    command(apply_updates, TABLES_OPTION, UPDATES_OPTION, OUTPUT_OPTION)

    jobs = command(stream).add_subparsers(required=True)
    for group, options in (
        (STREAM_JOBS, STREAMING_OPTIONS),
        (STREAM_JOBS_WITH_TABLES, [TABLES_OPTION, *STREAMING_OPTIONS]),
    ):
        for name, job in group.items():
            jobs.add_parser(name, parents=options).set_defaults(job=job)

    named = command(
        query,
        TABLES_OPTION,
        _make_option(
            "--output", default=None, help="folder for the whole result as Parquet"
        ),
    )
    named.add_argument(
        "name",
        choices=sorted(discover_queries()),
        metavar="NAME",
        help="one of %(choices)s",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if data fails a check."""
    args = build_argument_parser().parse_args(arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logger.setLevel(logging.INFO)
    try:
        result = args.run(build_session(args.master), args)
    except QualityError as error:
        logger.error("The data failed the quality gate: %s", error)
        return 1
    if result is not None:
        result.show(40, truncate=60)
    return 0
