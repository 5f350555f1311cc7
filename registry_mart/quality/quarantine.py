"""Quarantine for rows rejected during cleaning, so that data providers can correct them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_mart.functions.text import concat_matching_names
from registry_mart.operators.relational import any_null_rows, has_values
from registry_mart.schemas import CATALOG_REQUIRED, REGISTRATION_REQUIRED
from registry_mart.session import run_concurrently
from registry_mart.sources.datasets import write_table


def get_rejected_rows(raw_df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Return the raw rows with null or empty required columns, listing those in ``missing_columns``."""
    reason = concat_matching_names(
        {name: ~has_values(raw_df, [name]) for name in required}
    )
    return any_null_rows(raw_df, required).withColumn("missing_columns", reason)


def quarantine_rejects(
    registrations: DataFrame, vehicle_specs: DataFrame, output_dir: str
) -> DataFrame:
    """Write each source's rejected rows under ``output_dir`` and return an index of the quarantined rows."""

    def write_rejects(
        source: str, raw_df: DataFrame, required: Sequence[str], id_column: str
    ) -> DataFrame:
        written_df = write_table(
            get_rejected_rows(raw_df, required).hint("rebalance"),
            f"{output_dir}/{source}",
        )
        return written_df.select(
            F.lit(source).alias("source_table"),
            F.col(id_column).alias("row_id"),
            "missing_columns",
        )

    registration_rejects, catalog_rejects = run_concurrently(
        registrations.sparkSession,
        lambda: write_rejects(
            "registrations", registrations, REGISTRATION_REQUIRED, "record_id"
        ),
        lambda: write_rejects(
            "vehicle_specs", vehicle_specs, CATALOG_REQUIRED, "spec_id"
        ),
    )
    return registration_rejects.unionByName(catalog_rejects)
