"""Read and export the raw inputs, stored as Parquet tables in one directory or in their source CSV format."""

from collections.abc import Collection
from dataclasses import dataclass, replace
from datetime import datetime
from functools import partial
from itertools import compress

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from registry_mart.operators.relational import select_rename
from registry_mart.schemas import CSV_HEADERS, TABLE_SCHEMAS
from registry_mart.session import run_concurrently
from registry_mart.sources.csv_files import csv_scan, csv_sink

# These columns are optional in a registrations file, since each wide table uses only some of them.
LOCATION_DETAIL_COLUMNS = ("vin_prefix", "county", "city")


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a raw table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "registrations")


def create_file_stream_reader(
    spark: SparkSession, max_batch_bytes: int = 64 * 1024**3
) -> DataStreamReader:
    """Create a stream reader that discovers new files recursively and limits the size of each micro-batch.

    Moved or copied files may keep an old modification time, and by default Spark skips files over a week old.
    """
    return spark.readStream.options(
        recursiveFileLookup=True,
        maxBytesPerTrigger=max_batch_bytes,
        maxFileAge="36500d",
    )


def received_before(cutoff: datetime) -> Column:
    """Return a predicate for rows received before the timezone-aware ``cutoff``."""
    return F.col("received_at") < F.lit(cutoff)


@dataclass(frozen=True)
class RawInputs:
    """The four input tables used to build a wide table."""

    registrations: DataFrame
    vehicle_specs: DataFrame
    state_population: DataFrame
    state_codes: DataFrame

    def registrations_where(self, condition: Column) -> "RawInputs":
        return replace(self, registrations=self.registrations.filter(condition))


def read_inputs(spark: SparkSession, data_dir: str) -> RawInputs:
    return RawInputs(
        **{name: read_table(spark, data_dir, name) for name in CSV_HEADERS}
    )


@dataclass(frozen=True)
class CsvInputs:
    """Paths to the four inputs as CSV with header rows. Each may be a file, a directory or a glob pattern.

    ``multiline`` lists the inputs whose quoted fields may contain line breaks, such as the catalog's notes.
    """

    registrations: str
    vehicle_specs: str
    state_population: str
    state_codes: str
    multiline: Collection[str] = ("vehicle_specs",)

    @classmethod
    def in_folder(cls, directory: str) -> "CsvInputs":
        return cls(**{name: f"{directory}/{name}.csv" for name in CSV_HEADERS})

    def scan(self, spark: SparkSession, name: str) -> DataFrame:
        return csv_scan(
            spark,
            getattr(self, name),
            CSV_HEADERS[name],
            LOCATION_DETAIL_COLUMNS,
            name in self.multiline,
        )

    def read(self, spark: SparkSession) -> RawInputs:
        input_dfs = run_concurrently(
            spark, *(partial(self.scan, spark, name) for name in CSV_HEADERS)
        )
        return RawInputs(**dict(zip(CSV_HEADERS, input_dfs)))


def export_table(table: DataFrame, name: str, path: str) -> bool:
    """Write a raw table as CSV with its source headers. Return whether any value contains a line break."""
    row_text = F.concat_ws("", *CSV_HEADERS[name])
    observation = Observation()
    observed_df = table.observe(
        observation,
        F.count_if(row_text.contains("\n") | row_text.contains("\r")).alias(
            "line_breaks"
        ),
    )
    renamed_df = select_rename(
        observed_df, {header: column for column, header in CSV_HEADERS[name].items()}
    )
    csv_sink(renamed_df, path, header=True)
    return bool(observation.get.get("line_breaks"))


def export_inputs(inputs: RawInputs, output_dir: str) -> CsvInputs:
    """Export the four inputs in the CSV format that the batch jobs expect."""
    csv_inputs = CsvInputs.in_folder(output_dir)
    export_actions = (
        partial(export_table, getattr(inputs, name), name, getattr(csv_inputs, name))
        for name in CSV_HEADERS
    )
    has_line_breaks = run_concurrently(
        inputs.registrations.sparkSession, *export_actions
    )
    return replace(csv_inputs, multiline=tuple(compress(CSV_HEADERS, has_line_breaks)))
