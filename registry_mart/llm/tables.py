"""Schemas and readers for the corpus tables, stored in one directory as ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_mart.operators.partitioning import repartition_if_small
from registry_mart.sources.tables import table_path

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
}


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def read_repartitioned(
    spark: SparkSession, data_dir: str, table_name: str
) -> DataFrame:
    """Read a table for expensive per-row work. A single small file is repartitioned to avoid running in one task."""
    df = read_table(spark, data_dir, table_name)
    return repartition_if_small(df, df.columns[0]) if len(df.inputFiles()) == 1 else df


def read_benchmark(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read ``(item_id, question, answer)`` items. The table has no answer column, so the full text is the question."""
    items_df = read_table(spark, data_dir, "benchmark")
    return items_df.select(
        "item_id",
        F.col("text").alias("question"),
        F.lit(None).cast("string").alias("answer"),
    )
