"""Cluster exact and near duplicates using ProbMinHash sketches, LSH banding and exact verification.

Exact duplicates are merged first. The remaining texts are hashed into one bucket per sketch band and compared
in :mod:`~registry_mart.llm.tiles` of bounded size. A regular bucket is a single tile. A skewed bucket is split
into cells, and comparisons within each cell connect most of a large cluster; the remaining edges are found
by :mod:`~registry_mart.llm.crowded_buckets`. Neither bucket size nor the number of candidates per text is capped.
"""

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registry_mart.llm.crowded_buckets import build_skewed_bucket_tiles
from registry_mart.llm.frames import (
    digest,
    unique_column_name,
    map_texts,
    sanitize_text,
)
from registry_mart.llm.prob_minhash import Shingles
from registry_mart.llm.tiles import (
    SLOT_BYTES,
    SimilarityConfig,
    hash_to_cell,
    company,
    narrow,
    verify_candidate_pairs,
)
from registry_mart.operators.components import star_components
from registry_mart.operators.joins import prepare_lookup
from registry_mart.workspace import checkpoint, checkpoint_to_parquet

# Number of skewed buckets per text to search in the initial clustering pass.
NUM_INITIAL_BUCKETS = 3
SKETCH_BATCH_SIZE = 64


def cluster_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``(doc_id, class_id, kept)`` for each row of ``docs (doc_id, text)``.

    Two texts share an edge if the probability Jaccard similarity of their count-weighted shingles meets the
    threshold. Each connected component is a cluster. Its ``class_id`` is its smallest ``doc_id``, and that
    document is marked as ``kept``.

    Case and whitespace differences are ignored. A text shorter than one shingle only matches the same words,
    and null and empty texts form one cluster. Duplicate rows get the same result. Null IDs sort last, so ``class_id``
    is null only if the cluster has no other ID. Texts are compared without truncation, and other columns are ignored.
    Empty input returns an empty DataFrame.
    """
    doc_keys = docs.select(
        "doc_id", _text_key().alias("text_key"), _row_key().alias("own_row")
    )
    clustered_docs = doc_keys.join(_build_duplicate_clusters(docs, config), "text_key")
    return clustered_docs.select(
        "doc_id", "class_id", (F.col("own_row") == F.col("kept_row")).alias("kept")
    )


def drop_near_duplicates(
    docs: DataFrame, config: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep one row, with all its columns, per cluster found by :func:`cluster_near_duplicates`."""
    key_col = unique_column_name(docs, "_key")
    canonical_keys = (
        _build_duplicate_clusters(docs, config)
        .filter(F.col("row_key") == F.col("kept_row"))
        .select("row_key")
        .toDF(key_col)
    )
    return (
        docs.withColumn(key_col, _row_key())
        .dropDuplicates([key_col])
        .join(canonical_keys, key_col, "left_semi")
        .drop(key_col)
    )


def _text_key() -> Column:
    return digest("text")


def _row_key() -> Column:
    return digest("doc_id", "text")


def _build_duplicate_clusters(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Return each distinct text's ``text_key``, its first row's ``row_key``, and its cluster's ``class_id`` and ``kept_row``."""
    distinct_texts = checkpoint_to_parquet(_deduplicate_texts(docs, config))
    components = _group_similar_texts(docs, distinct_texts, config)
    canonical_rows = checkpoint(
        components.join(distinct_texts, "node")
        .groupBy("group")
        .agg(F.min("first").alias("leader"))
    )
    canonical_row = F.coalesce("leader", "first")
    return distinct_texts.join(
        components.join(canonical_rows, "group"), "node", "left"
    ).select(
        "text_key",
        "first.row_key",
        canonical_row["doc_id"].alias("class_id"),
        canonical_row["row_key"].alias("kept_row"),
    )


def _deduplicate_texts(docs: DataFrame, config: SimilarityConfig) -> DataFrame:
    def compute_sketches(texts: pa.Array) -> pa.Array:
        return pa.array(
            map(
                bytes,
                Shingles.of(texts, config.shingle_words).sketches(config.registers),
            )
        )

    sort_key = F.struct(
        F.isnull("doc_id").alias("unnamed"), "doc_id", _row_key().alias("row_key")
    )
    sketches = docs.select(
        _text_key().alias("text_key"),
        sort_key.alias("first"),
        (F.zeroifnull(F.octet_length("text")) / SLOT_BYTES + 1)
        .cast("int")
        .alias("slots"),
        map_texts(compute_sketches, "binary", chunk_rows=SKETCH_BATCH_SIZE).alias(
            "sketch"
        ),
    )
    distinct_texts = sketches.groupBy("text_key").agg(
        *(F.min(name).alias(name) for name in ("first", "slots", "sketch"))
    )
    return distinct_texts.withColumn("node", F.monotonically_increasing_id())


def _group_similar_texts(
    docs: DataFrame, distinct_texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return ``(node, group)`` for each distinct text that has at least one near duplicate."""
    candidates = checkpoint_to_parquet(
        distinct_texts.join(_find_shared_buckets(distinct_texts, config), "node")
    )
    initial_tiles = checkpoint_to_parquet(
        narrow(_build_single_cell_tiles(candidates), config)
    )
    skewed_candidates = candidates.filter(F.size("crowded") > 0)

    nodes_to_verify = candidates.join(
        initial_tiles.select("node").union(skewed_candidates.select("node")),
        "node",
        "left_semi",
    )
    node_lookup = prepare_lookup(nodes_to_verify.select("node", "first.row_key"))
    matched_docs = docs.select(
        _row_key().alias("row_key"), sanitize_text().alias("text")
    ).join(node_lookup, "row_key")
    node_texts = checkpoint_to_parquet(
        matched_docs.select("node", "text").dropDuplicates(["node"])
    )

    components = _label_connected_components(
        verify_candidate_pairs(initial_tiles, node_texts, config)
    )
    if skewed_candidates.isEmpty():
        return components
    skewed_candidates = skewed_candidates.join(components, "node", "left").withColumn(
        "group", F.coalesce("group", "node")
    )
    skewed_tiles = checkpoint_to_parquet(
        narrow(build_skewed_bucket_tiles(skewed_candidates, node_texts, config), config)
    )
    if skewed_tiles.isEmpty():
        return components
    merged_components = _label_connected_components(
        verify_candidate_pairs(skewed_tiles, node_texts, config)
    )
    relabeled = components.join(
        merged_components.toDF("group", "merged"), "group", "left"
    )
    return checkpoint(
        merged_components.union(
            relabeled.select("node", F.coalesce("merged", "group"))
        ).distinct()
    )


def _find_shared_buckets(
    distinct_texts: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Return each text's shared ``ordinary`` and ``crowded`` (skewed) buckets, keyed by band index and band bytes."""
    band_width = config.band_registers

    def bucket_key(band: Column) -> Column:
        return band * 256**band_width + F.conv(
            F.hex(F.substring("sketch", band * band_width + 1, band_width)), 16, 10
        ).cast("long")

    bands = distinct_texts.select(
        "node",
        "slots",
        "sketch",
        F.explode(F.lit(list(range(config.bands)))).alias("band"),
    )
    members = bands.select(
        bucket_key(F.col("band").cast("long")).alias("bucket"), "node", "slots"
    )
    bucket_stats = members.groupBy("bucket").agg(
        F.count("*").alias("texts"), company(), config.cells_needed()
    )
    # Buckets with identical members yield the same candidate pairs, so keep only the one from the lowest band.
    shared_buckets = (
        bucket_stats.filter(F.col("texts") > 1)
        .groupBy("company", "cells")
        .agg(F.min("bucket").alias("bucket"))
    )

    def collect_buckets(condition: Column) -> Column:
        return F.sort_array(
            F.collect_list(F.when(condition, F.struct("bucket", "cells")))
        )

    by_node = members.join(
        prepare_lookup(shared_buckets.select("bucket", "cells")), "bucket"
    ).groupBy("node")
    return by_node.agg(
        collect_buckets(F.col("cells") == 1).alias("ordinary"),
        collect_buckets(F.col("cells") > 1).alias("crowded"),
    )


def _build_single_cell_tiles(candidates: DataFrame) -> DataFrame:
    buckets = F.concat("ordinary", F.slice("crowded", 1, NUM_INITIAL_BUCKETS))
    cell = hash_to_cell("cells")
    members = candidates.select("node", "sketch", F.inline(buckets))
    return members.withColumns(
        {"cell": cell, "low_cell": cell, "high_cell": cell, "group": F.col("node")}
    )


def _label_connected_components(edges: DataFrame) -> DataFrame:
    labels = star_components(edges.withColumn("block", F.lit(0)))
    return checkpoint(labels.select("node", F.col("component").alias("group")))
