"""Build a training mix from raw documents: filter toxicity, deduplicate, decontaminate, redact secrets and resample.

    spark-submit corpus_pipeline.py TABLES OUTPUT

``TABLES`` is the directory containing ``documents``, ``labels`` and ``benchmark``. Each stage's output is
checkpointed as Parquet in the shared checkpoint directory, so losing an executor never recomputes an earlier stage.

Every stage processes texts of any length without truncation, preserves extra columns regardless of their names,
and returns empty output for empty input. Rows with a null id, language or source get no special handling.
Duplicate rows are kept or dropped together until the near-duplicate stage reduces them to one.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from registry_mart.llm.decontamination import drop_contaminated
from registry_mart.llm.frames import unique_column_name
from registry_mart.llm.mixing import assign_cyclic_weights, mix_sources
from registry_mart.llm.near_duplicates import drop_near_duplicates
from registry_mart.llm.secret_scan import (
    generate_labelled_samples,
    redact_secrets,
    train_secret_model,
)
from registry_mart.llm.tables import read_benchmark, read_repartitioned, read_table
from registry_mart.llm.toxicity import drop_toxic, train_toxicity
from registry_mart.session import build_session
from registry_mart.workspace import checkpoint_to_parquet


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a toxicity classifier on the labelled documents and drop the documents it flags.

    Null text is scored as an empty string. If there are no labels, all documents are kept.
    """
    model = train_toxicity(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return drop_toxic(docs, model)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Null and empty texts form one cluster."""
    return drop_near_duplicates(docs)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_benchmark(spark, sf_dir))


def remove_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with a placeholder and update ``n_chars``. Rows with no secrets or no text are unchanged."""
    text_length = F.length("text")
    original_length_col = unique_column_name(docs, "_length")
    redacted = redact_secrets(
        docs.withColumn(original_length_col, text_length),
        train_secret_model(generate_labelled_samples(docs)),
    )
    return redacted.withColumn(
        "n_chars", F.coalesce(F.nullif(text_length, original_length_col), "n_chars")
    ).drop(original_length_col)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample each source to its target weight.

    The ``copy`` column numbers each document's repetitions. Duplicate input rows are treated as one document.
    """
    return mix_sources(docs, assign_cyclic_weights(docs))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("secrets", remove_secrets),
    ("mixing", mix),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the training mix."""
    docs = read_repartitioned(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = checkpoint_to_parquet(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into a training mix."
    )
    parser.add_argument(
        "tables", help="folder with the documents, labels and benchmark tables"
    )
    parser.add_argument("output", help="new folder for the mix")
    args = parser.parse_args()
    run(build_session(), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
