"""Backfill of a stored county-level table with late-arriving catalog entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_mart.operators.joins import prepare_lookup
from registry_mart.operators.relational import group_count
from registry_mart.plans.cleaning import clean_vehicle_catalog
from registry_mart.schemas import CATALOG_KEY, SPECIFICATION_COLUMNS
from registry_mart.sources.datasets import (
    parquet_scan,
    scan_states,
    collect_state_partitions,
)
from registry_mart.sources.rewrites import recover_pending_overwrite, replace_states
from registry_mart.workspace import checkpoint

MODEL_KEY = list(CATALOG_KEY)
STATE_MODEL_KEY = ["state", *MODEL_KEY]


def backfill_catalog(
    spark: SparkSession, path: str, vehicle_specs: DataFrame
) -> DataFrame:
    """Add missing specifications to the stored table and return before/after counts per affected model.

    ``vehicle_specs`` may be the late-arriving rows or the full catalog. New specifications are detected per
    state against the stored rows, so the job is idempotent and reads no raw registrations. Only state
    partitions with an affected model are rewritten, and their rows are not shuffled. An interrupted run,
    even one that stopped during the file swap, is completed by the next run.
    """
    recover_pending_overwrite(spark, path)
    stored = parquet_scan(spark, path)
    spec = F.struct(*SPECIFICATION_COLUMNS)
    spec_counts = group_count(
        stored, [*STATE_MODEL_KEY, *SPECIFICATION_COLUMNS, "catalog_matched"]
    )
    spec_counts = checkpoint(
        spec_counts.withColumn("spec", spec).drop(*SPECIFICATION_COLUMNS)
    )

    templates = spec_counts.groupBy(*STATE_MODEL_KEY).agg(
        F.min("spec").alias("template"), F.max("catalog_matched").alias("stays")
    )
    candidate_specs = templates.join(
        clean_vehicle_catalog(vehicle_specs).select(*MODEL_KEY, spec.alias("spec")),
        MODEL_KEY,
    )
    new_specs = checkpoint(
        candidate_specs.join(
            spec_counts.filter("catalog_matched"),
            [*STATE_MODEL_KEY, "spec"],
            "left_anti",
        )
    )
    affected_states = sorted(collect_state_partitions(new_specs))
    if affected_states:
        replace_states(
            _add_new_spec_rows(
                stored.filter(F.col("state").isin(affected_states)), new_specs
            ),
            path,
        )

    stats_before = _aggregate_by_model(
        spec_counts.filter(F.col("state").isin(affected_states)), "before"
    )
    rewritten_counts = group_count(
        scan_states(spark, path, affected_states),
        [*MODEL_KEY, *SPECIFICATION_COLUMNS, "catalog_matched"],
    )
    stats_after = _aggregate_by_model(
        rewritten_counts.withColumn("spec", spec), "after"
    )
    report = stats_before.join(stats_after, MODEL_KEY).join(
        new_specs, MODEL_KEY, "left_semi"
    )
    return checkpoint(
        report.select(
            *MODEL_KEY, "variants_before", "variants_after", "rows_before", "rows_after"
        )
    )


def _aggregate_by_model(spec_counts: DataFrame, suffix: str) -> DataFrame:
    return spec_counts.groupBy(*MODEL_KEY).agg(
        F.count_distinct(F.when(F.col("catalog_matched"), F.col("spec"))).alias(
            f"variants_{suffix}"
        ),
        F.sum("count").alias(f"rows_{suffix}"),
    )


def _add_new_spec_rows(stored: DataFrame, new_specs: DataFrame) -> DataFrame:
    """Return the stored rows plus one row per registration for each new specification of its model.

    A model's rows for any single ``template`` specification contain each registration exactly once, so
    those rows are copied. The template row is retained unless it had no catalog match.
    """
    retained_templates = new_specs.filter("stays").withColumn("spec", F.col("template"))
    spec_lookup = prepare_lookup(
        new_specs.unionByName(retained_templates)
        .select(*STATE_MODEL_KEY, "template", "spec")
        .distinct()
    )
    joined = stored.withColumn("template", F.struct(*SPECIFICATION_COLUMNS)).join(
        spec_lookup, [*STATE_MODEL_KEY, "template"], "left"
    )
    spec_cols = {
        name: F.coalesce("spec", "template")[name] for name in SPECIFICATION_COLUMNS
    }
    is_matched = F.col("catalog_matched") | F.isnotnull("spec")
    return joined.withColumns({**spec_cols, "catalog_matched": is_matched}).select(
        *stored.columns
    )
