"""Validation of delivered CSV files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_mart.functions.text import null_if_empty
from registry_mart.operators.joins import prepare_lookup
from registry_mart.sources.deliveries import missing_headers, split_fields, split_lines
from registry_mart.workspace import checkpoint


def audit_deliveries(deliveries: DataFrame) -> DataFrame:
    """Report each file's missing headers, lines with the wrong field count, and any earlier file it duplicates.

    File content is read once. Duplicates are detected by SHA-256 digest, so their content is never
    shuffled into a single task.
    """
    field_count_diffs = F.transform(
        "lines", lambda line: F.size(split_fields(line)) - F.size("headers")
    )
    audit_columns = {
        "missing_headers": missing_headers(),
        "data_lines": F.size("surplus").cast("bigint"),
        "short_lines": F.size(F.filter("surplus", lambda diff: diff < 0)).cast(
            "bigint"
        ),
        "long_lines": F.size(F.filter("surplus", lambda diff: diff > 0)).cast("bigint"),
    }
    files_df = checkpoint(
        split_lines(deliveries)
        .withColumns(
            {
                "surplus": field_count_diffs,
                "digest": F.sha2(null_if_empty("content"), 256),
            }
        )
        .withColumns(audit_columns)
        .select("file_id", "received_at", "digest", *audit_columns)
    )
    originals_df = (
        files_df.filter(F.isnotnull("digest"))
        .groupBy("digest")
        .agg(
            F.min_by("file_id", F.struct("received_at", "file_id")).alias("first"),
            F.count("*").alias("sent"),
        )
        .filter(F.col("sent") > 1)
    )
    copy_of = F.nullif("first", "file_id").alias("copy_of")
    return files_df.join(prepare_lookup(originals_df), "digest", "left").select(
        "file_id", *audit_columns, copy_of
    )
