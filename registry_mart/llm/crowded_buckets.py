"""Prune candidate pairs in skewed LSH buckets without losing any match.

A bucket is skewed by a cluster of near-duplicates, or by texts that only share a template. Texts already
in the same group need no further comparison. Any other pair either shares a rare shingle, and is compared
in that shingle's own small tile, or overlaps only in common shingles, which bounds its similarity.
The bucket is partitioned by that upper bound, and a text is replicated only to the cells of partitions
that could contain a match.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registry_mart.llm.frames import map_texts
from registry_mart.llm.prob_minhash import Shingles
from registry_mart.llm.tiles import (
    FLOAT_TOLERANCE,
    SimilarityConfig,
    hash_to_cell,
    company,
)
from registry_mart.llm.words import build_struct_array
from registry_mart.operators.joins import prepare_lookup
from registry_mart.workspace import checkpoint_to_parquet

NUM_TIERS = 8


def build_skewed_bucket_tiles(
    skewed_df: DataFrame, texts_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Build tiles that co-locate every cross-group pair in a skewed bucket that could be a match."""
    max_excess = 1 / (config.threshold - 2 * FLOAT_TOLERANCE) - 1
    eligible_df = _compute_shingle_overlap_stats(skewed_df, texts_df, config).filter(
        F.col("shared_weight") >= config.threshold - FLOAT_TOLERANCE
    )
    candidates_df = checkpoint_to_parquet(skewed_df.join(eligible_df, "node"))

    # Map rare-shingle buckets into the first band's key range, so that no pair is deferred to an earlier band.
    rare_df = candidates_df.withColumn("bucket", F.explode("rare")).withColumns(
        {
            "bucket": F.pmod("bucket", F.lit(256**config.band_registers)),
            "cell": F.lit(-1),
            "other": F.lit(-1),
        }
    )
    members_df = candidates_df.filter(F.col("excess") <= max_excess).withColumn(
        "bucket", F.explode("crowded.bucket")
    )
    tiles_df = rare_df.unionByName(
        _assign_cell_pairs(members_df, max_excess, config).select(*rare_df.columns)
    )
    return tiles_df.withColumns(
        {"low_cell": F.least("cell", "other"), "high_cell": F.greatest("cell", "other")}
    )


def _assign_cell_pairs(
    members_df: DataFrame, max_excess: float, config: SimilarityConfig
) -> DataFrame:
    """Assign each bucket member a ``cell`` and emit one row per ``other`` cell it must be compared with."""
    group_sizes_df = members_df.groupBy("bucket", "group").count()
    largest_group_df = group_sizes_df.groupBy("bucket").agg(
        F.max(F.struct("count", "group"))["group"].alias("largest")
    )
    in_largest_group = F.col("group") == F.col("largest")
    part_id = 2 * F.floor(
        F.col("excess") / max_excess * NUM_TIERS
    ) + in_largest_group.cast("int")
    members_df = members_df.join(
        prepare_lookup(largest_group_df), "bucket"
    ).withColumns({"settled": in_largest_group, "part": part_id})

    bound_aggs = {"excess": F.min, "common": F.max, "distinct": F.min, "repeats": F.max}
    parts_df = members_df.groupBy("bucket", "part", "settled").agg(
        config.cells_needed(),
        *(agg_fn(name).alias(name) for name, agg_fn in bound_aggs.items())
    )
    layouts_df = parts_df.groupBy("bucket").agg(
        F.collect_list(F.struct(*parts_df.columns[1:])).alias("parts")
    )

    def needs_comparison(part: Column) -> Column:
        overlap = F.least("common", part["common"])
        row_excess, part_excess = (
            _min_excess(stats, overlap) for stats in (F.struct(*bound_aggs), part)
        )
        return (row_excess + part_excess <= max_excess) & ~(
            F.col("settled") & part["settled"]
        )

    own_part = F.filter("parts", lambda part: part["part"] == F.col("part"))[0]
    first_other_cell = F.shiftleft("met.part", 32)
    return (
        members_df.join(prepare_lookup(layouts_df), "bucket")
        .withColumn("cell", F.shiftleft("part", 32) + hash_to_cell(own_part["cells"]))
        .withColumn("met", F.explode(F.filter("parts", needs_comparison)))
        .withColumn(
            "other",
            F.explode(
                F.sequence(first_other_cell, first_other_cell + F.col("met.cells") - 1)
            ),
        )
    )


def _compute_shingle_overlap_stats(
    skewed_df: DataFrame, texts_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Count each text's ``distinct`` shingles and their ``repeats``, and summarize those shared with other groups.

    ``common`` counts shared shingles whose texts span more than one cell. ``rare`` lists the other shared shingles,
    one per distinct set of texts. ``excess`` is the ratio of a text's weight outside common shingles to that inside.
    Unless a pair shares a rare shingle, its similarity is at most ``1 / (1 + excess_a + excess_b)``.
    """

    def extract_shingles(texts: pa.Array) -> pa.Array:
        shingles = Shingles.of(texts, config.shingle_words)
        entries = build_struct_array(
            shingle=shingles.hashes.view(np.int64), uses=shingles.uses
        )
        return pa.ListArray.from_arrays(shingles.bounds.astype(np.int32), entries)

    exploded_shingles = F.inline(
        map_texts(extract_shingles, "array<struct<shingle: bigint, uses: bigint>>")
    )
    shingles_df = (
        skewed_df.select("node", "group", "slots")
        .join(texts_df, "node")
        .select("node", "group", "slots", exploded_shingles)
    )
    shingle_stats_df = shingles_df.groupBy("shingle").agg(
        (F.min("group") < F.max("group")).alias("is_shared"),
        config.cells_needed(),
        company(),
    )
    shared_df = checkpoint_to_parquet(shingle_stats_df.filter("is_shared"))
    is_common = F.col("cells") > 1
    representatives_df = (
        shared_df.filter(~is_common)
        .groupBy("company")
        .agg(F.min("shingle").alias("shingle"))
    )
    shingle_lookup_df = prepare_lookup(
        shared_df.select("shingle", "cells").join(representatives_df, "shingle", "left")
    )

    term_freq = F.col("uses")
    return (
        shingles_df.join(shingle_lookup_df, "shingle", "left")
        .groupBy("node")
        .agg(
            F.count("*").alias("distinct"),
            (F.sum(term_freq) - F.count("*")).alias("repeats"),
            (F.sum(F.when(F.isnotnull("cells"), term_freq)) / F.sum(term_freq)).alias(
                "shared_weight"
            ),
            F.count_if(is_common).alias("common"),
            F.collect_list(F.when(F.isnotnull("company"), F.col("shingle"))).alias(
                "rare"
            ),
            (F.sum(term_freq) / F.sum(F.when(is_common, term_freq)) - 1).alias(
                "excess"
            ),
        )
    )


def _min_excess(stats: Column, overlap: Column) -> Column:
    """Return a lower bound on excess: each distinct shingle beyond ``overlap`` adds at least 1 of unshared weight."""
    return F.greatest(
        stats["excess"], (stats["distinct"] - overlap) / (stats["repeats"] + overlap)
    )
