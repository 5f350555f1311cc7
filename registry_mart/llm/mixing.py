"""Mix sources to target weights by systematic sampling, using only built-in Spark functions.

Within a source, documents get consecutive intervals whose length is their expected number of copies. The
intervals are shifted by one random offset, and a document is emitted once for each integer in its interval.
Documents are sorted by size, so a source deviates from its target by less than its longest document.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registry_mart.llm.frames import (
    WORD_PATTERN,
    digest,
    unique_column_name,
    sanitize_text,
)
from registry_mart.operators.joins import prepare_lookup, join_null_safe
from registry_mart.workspace import checkpoint_to_parquet

# Interval bounds use exact decimals: with doubles, rounding error in a long prefix sum could add an extra copy.
DECIMAL_TYPE = "decimal(17, 12)"


@dataclass(frozen=True)
class MixBudget:
    """Word budget for a mix: ``share`` times the corpus size, with each source capped at ``most_copies`` times its size."""

    share: float = 1.5
    most_copies: int = 2
    seed: int = 0


def assign_cyclic_weights(
    docs: DataFrame, cycle: Sequence[float] = (3, 1, 2)
) -> DataFrame:
    """Return ``(source, weight)``, assigning ``cycle`` round-robin to sources in code point order, nulls last."""
    cycle_index = (
        F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    ) % len(cycle)
    return (
        docs.select("source")
        .distinct()
        .withColumn("weight", F.lit([float(weight) for weight in cycle])[cycle_index])
    )


def plan_mix(
    docs: DataFrame, weights: DataFrame, budget: MixBudget = MixBudget()
) -> DataFrame:
    """Compute how many times to sample each document so that source word counts follow ``weights (source, weight)``.

    Returns one row per document with ``doc_id``, ``source``, ``size`` in words, the source's ``source_size`` and
    ``target``, the number of ``copies``, and a unique ``key``. A source that would exceed ``most_copies`` is
    capped, and the excess is redistributed to the other sources by weight.

    Rows are deduplicated on ``doc_id``, ``source`` and ``text``, treating nulls as equal. Null text has zero words,
    and a null source is a valid source. Duplicate weights are summed; sources without a positive weight are not
    sampled. Size ties are broken by key, so the plan does not depend on partitioning or row order.
    Other columns are ignored. Empty input returns an empty DataFrame.
    """
    word_count = F.regexp_count(sanitize_text(), F.lit(WORD_PATTERN)).cast("long")
    doc_sizes = checkpoint_to_parquet(
        docs.select(
            _document_key().alias("key"), "doc_id", "source", word_count.alias("size")
        ).distinct()
    )

    # A source may be far too large for one task, so range-partition it and number each partition independently.
    sort_cols = "source", "size", "key"
    position_cols = {
        "slice": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    sorted_docs = checkpoint_to_parquet(
        doc_sizes.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .withColumns(position_cols)
    )
    partition_stats = sorted_docs.groupBy("source", "slice").agg(
        F.count("*").alias("documents"), F.min("place").alias("first_place")
    )

    source_targets = _allocate_source_targets(
        doc_sizes.groupBy("source").agg(F.sum("size").alias("source_size")),
        weights,
        budget,
    )
    expected_copies = F.zeroifnull(F.try_divide("target", "source_size")).cast(
        DECIMAL_TYPE
    )
    offset = (
        F.pmod(F.xxhash64(F.lit(budget.seed), "source"), F.lit(10**9)) / 10**9
    ).cast(DECIMAL_TYPE)
    preceding_window = (
        Window.partitionBy("source")
        .orderBy("slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    partition_stats = partition_stats.withColumn(
        "before", F.zeroifnull(F.sum("documents").over(preceding_window))
    )
    source_targets = source_targets.withColumns(
        {"expected": expected_copies, "offset": offset}
    )
    lookup = prepare_lookup(join_null_safe(partition_stats, source_targets, ["source"]))

    interval_start = F.col("offset") + (
        F.col("before") + F.col("place") - F.col("first_place")
    ) * F.col("expected")
    copies = (
        F.floor(interval_start + F.col("expected")) - F.floor(interval_start)
    ).cast("int")
    return join_null_safe(sorted_docs, lookup, ["source", "slice"]).select(
        "key",
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
    )


def mix_sources(
    docs: DataFrame, weights: DataFrame, budget: MixBudget = MixBudget()
) -> DataFrame:
    """Replicate each document according to :func:`plan_mix`, keeping all columns and adding a 1-based ``copy`` number.

    An existing ``copy`` column is overwritten. If a document has duplicate rows, an arbitrary one is kept.
    """
    key_col = unique_column_name(docs, "_key")
    copies_col = unique_column_name(docs, "_copies")
    copy_counts = (
        plan_mix(docs, weights, budget)
        .filter(F.col("copies") > 0)
        .select("key", "copies")
        .toDF(key_col, copies_col)
    )
    sampled_docs = (
        docs.withColumn(key_col, _document_key())
        .dropDuplicates([key_col])
        .join(copy_counts, key_col)
    )
    return sampled_docs.withColumn(
        "copy", F.explode(F.sequence(F.lit(1), copies_col))
    ).drop(key_col, copies_col)


def _document_key() -> Column:
    return digest("doc_id", "source", "text")


def _allocate_source_targets(
    source_sizes: DataFrame, weights: DataFrame, budget: MixBudget
) -> DataFrame:
    """Allocate the budget by weight, subject to caps (water-filling), using windows over one row per source.

    Sources reach their caps in order of cap / weight. For each source, assuming that all preceding sources are capped
    gives a words-per-weight level for the rest. None of these exceeds the true level, and their maximum equals it.
    """
    source_weights = weights.groupBy("source").agg(
        F.sum(F.col("weight").cast("double")).alias("weight")
    )
    sources = join_null_safe(
        source_sizes, source_weights.filter(F.col("weight") > 0), ["source"], "left"
    )
    weight = F.col("weight")
    cap = F.when(
        weight.isNotNull(), budget.most_copies * F.col("source_size")
    ).otherwise(0)

    asc_window = Window.orderBy(cap / weight, "source")
    full_window = asc_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    capped_words = F.zeroifnull(
        F.sum(cap).over(asc_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    desc_window = Window.orderBy(F.desc(cap / weight), F.desc("source"))
    remaining_weight = F.sum(weight).over(
        desc_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    level = (
        budget.share * F.sum("source_size").over(full_window) - capped_words
    ) / remaining_weight
    target = F.least(cap.cast("double"), weight * F.max("level").over(full_window))
    return sources.withColumn("level", level).select(
        "source", "source_size", target.alias("target")
    )
