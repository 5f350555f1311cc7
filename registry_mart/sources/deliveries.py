"""Ingest registration CSV files delivered by the offices, where each file may have a different header.

Spark's CSV reader applies one header to all files. Instead, each delivery is loaded as a single row
``(file_id, file_name, received_at, content)`` and parsed against its own header within
one task.
"""

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from registry_mart.functions.text import concat_matching_names, null_if_empty
from registry_mart.operators.partitioning import repartition_if_small
from registry_mart.schemas import CSV_HEADERS, DESCRIPTION_SCHEMA, REGISTRATION_REQUIRED
from registry_mart.sources.csv_files import split_fields, unquoted
from registry_mart.sources.tables import create_file_stream_reader

REGISTRATION_HEADERS = CSV_HEADERS["registrations"]
BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
DELIVERED_ROW_SCHEMA = f"file_id bigint, {DESCRIPTION_SCHEMA}"
FIRST_LINE_PATTERN = r"\A(?:\r?\n)*+([^\n]+?)(?:\r?\n|\z)"

# A task holds an entire delivery and its lines in memory. Larger files need a job that reads splittable CSV.
LARGEST_DELIVERY_BYTES = 256 * 1024 * 1024


def read_delivery_folder(spark: SparkSession, directory: str) -> DataFrame:
    """Read the CSV files under ``directory`` as deliveries, keyed by a hash of path and modification time."""
    files_df = _load_csv_files(spark.read, directory)
    if (
        oversized_file := files_df.filter(F.col("length") > LARGEST_DELIVERY_BYTES)
        .select("path")
        .first()
    ):
        raise ValueError(
            f"{oversized_file.path} is too large to be read as one delivery; split it, or use the intake job"
        )
    return _to_deliveries(files_df)


def stream_delivery_folder(spark: SparkSession, directory: str) -> DataFrame:
    """Like :func:`read_delivery_folder`, but stream files as they arrive."""
    return _to_deliveries(_load_csv_files(create_file_stream_reader(spark), directory))


def _load_csv_files(
    reader: DataFrameReader | DataStreamReader, directory: str
) -> DataFrame:
    return reader.load(
        directory,
        "binaryFile",
        BINARY_FILE_SCHEMA,
        recursiveFileLookup=True,
        pathGlobFilter="*.csv",
    )


def _to_deliveries(files_df: DataFrame) -> DataFrame:
    content_without_bom = F.regexp_replace(
        F.col("content").cast("string"), "\\A\ufeff", ""
    )
    return files_df.select(
        F.xxhash64("path", "modificationTime").alias("file_id"),
        F.col("path").alias("file_name"),
        F.col("modificationTime").alias("received_at"),
        content_without_bom.alias("content"),
    )


def split_lines(deliveries_df: DataFrame) -> DataFrame:
    """Add the columns ``headers`` (lowercase names, null if there is no header line) and ``lines`` (data lines)."""
    all_lines = F.array_remove(F.split(F.coalesce("content", F.lit("")), "\r?\n"), "")
    # Extract the header separately so that validating it does not require splitting the entire file.
    header_line = F.get(F.regexp_extract_all("content", F.lit(FIRST_LINE_PATTERN)), 0)
    return (
        repartition_if_small(deliveries_df, "file_id")
        .withColumn("lines", all_lines)
        .withColumns(
            {
                "headers": F.transform(
                    split_fields(header_line), lambda name: F.lower(unquoted(name))
                ),
                "lines": F.slice("lines", 2, F.size("lines")),
            }
        )
    )


def missing_headers() -> Column:
    """Return the required headers missing from a :func:`split_lines` row, or null if all are present."""
    headers = F.coalesce("headers", F.array())
    required_headers = [REGISTRATION_HEADERS[name] for name in REGISTRATION_REQUIRED]
    return concat_matching_names(
        {
            header: ~F.array_contains(headers, header.lower())
            for header in required_headers
        }
    )


def parse_delivered_rows(split_df: DataFrame) -> DataFrame:
    """Parse the output of :func:`split_lines` into one registration per data line.

    Missing headers, empty fields and missing trailing fields all produce null.
    """
    # Resolve column indices once per file. A missing header maps to -1, for which ``get`` returns null.
    column_indices = [
        (F.array_position("headers", header.lower()) - 1).cast("int").alias(name)
        for name, header in REGISTRATION_HEADERS.items()
    ]
    # Exploding a single-element array blocks predicate pushdown, which would otherwise
    # split the line again for every field that a downstream filter references.
    lines_df = (
        split_df.select("file_id", "lines", *column_indices)
        .select(
            "file_id", *REGISTRATION_HEADERS, F.explode_outer("lines").alias("line")
        )
        .filter(F.isnotnull("line"))
        .withColumn("fields", F.explode(F.array(split_fields(F.col("line")))))
    )
    columns = (
        null_if_empty(unquoted(F.get("fields", name))).alias(name)
        for name in REGISTRATION_HEADERS
    )
    return lines_df.select("file_id", *columns)


def ingest_deliveries(deliveries_df: DataFrame, path: str) -> DataFrame:
    """Parse the deliveries, write them to a single Parquet table and read it back."""
    parse_delivered_rows(split_lines(deliveries_df)).write.parquet(
        path, mode="overwrite"
    )
    return deliveries_df.sparkSession.read.schema(DELIVERED_ROW_SCHEMA).parquet(path)
