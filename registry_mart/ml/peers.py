"""Find each county's nearest neighbours by cosine similarity of vehicle model counts.

Nearly every county has the popular models, so a self-join on model would emit every pair many times.
Instead, counties with the same top models are partitioned into blocks of bounded size. A county's own
block gives a lower bound on the similarity of its k-th peer. A block's *envelope*, the element-wise
maximum of its unit vectors, gives an upper bound on the similarity to any member. Blocks that cannot
reach the lower bound are pruned, and each task emits only the top k peers per county. The result is exact.
"""

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registry_mart.ml.counties import COUNTY_KEY, build_county_vectors
from registry_mart.operators.groups import top_per_group
from registry_mart.operators.joins import prepare_lookup
from registry_mart.operators.kernels import sparse_dot_products
from registry_mart.operators.relational import group_count, count_desc_order
from registry_mart.schemas import MODEL_KEY
from registry_mart.workspace import checkpoint

PEER_KEY = ["peer_state", "peer_county"]
PAIR_SCHEMA = "state string, county string, peer_state string, peer_county string, similarity double"

MIN_BLOCKS = 4
ENTRIES_PER_BLOCK = 2_000_000
NUM_TOP_MODELS = 3

# Rank on similarities rounded to nine decimals so that floating-point noise cannot break ties.
TIE_SCALE = 1e9


def similar_counties(
    registrations: DataFrame,
    peers: int = 5,
    min_registrations: int = 20,
    counties_per_block: int = 2048,
) -> DataFrame:
    """Return up to ``peers`` counties that share a model with each county, ranked by descending similarity."""

    def find_top_peers(
        query_pdf: pd.DataFrame, candidate_pdf: pd.DataFrame
    ) -> pd.DataFrame:
        candidate_pdf = candidate_pdf.sort_values(COUNTY_KEY)
        similarity = sparse_dot_products(
            *(
                (list(pdf["models"]), list(pdf["weights"]))
                for pdf in (query_pdf, candidate_pdf)
            )
        )
        similarity[
            np.equal.outer(
                query_pdf["number"].to_numpy(), candidate_pdf["number"].to_numpy()
            )
        ] = 0
        top_indices = np.argsort(
            -np.rint(similarity * TIE_SCALE) + (similarity == 0), kind="stable"
        )[:, :peers]
        rows = np.repeat(np.arange(len(query_pdf)), top_indices.shape[1])
        columns = top_indices.ravel()
        pair_keys = np.hstack(
            [
                query_pdf[COUNTY_KEY].to_numpy()[rows],
                candidate_pdf[COUNTY_KEY].to_numpy()[columns],
            ]
        )
        return pd.DataFrame(pair_keys, columns=COUNTY_KEY + PEER_KEY).assign(
            similarity=similarity[rows, columns]
        )

    blocks = assign_county_blocks(
        build_county_vectors(registrations, MODEL_KEY, min_registrations),
        counties_per_block,
    )
    candidate_blocks = checkpoint(find_candidate_blocks(blocks, peers))
    query_df = blocks.drop("block").join(candidate_blocks, "number")
    candidate_df = blocks.withColumnRenamed("block", "host").join(
        candidate_blocks.select("block", "host").distinct(), "host"
    )
    scored_pairs = (
        query_df.groupBy("block", "host")
        .cogroup(candidate_df.toDF(*candidate_df.columns).groupBy("block", "host"))
        .applyInPandas(find_top_peers, PAIR_SCHEMA)
        .where(F.col("similarity") > 0)
        .withColumn("grade", F.rint(F.col("similarity") * TIE_SCALE))
    )
    ranked = top_per_group(
        scored_pairs, COUNTY_KEY, count_desc_order(PEER_KEY, "grade"), peers
    )
    return ranked.select(*COUNTY_KEY, "rank_no", *PEER_KEY, "similarity")


def assign_county_blocks(vectors: DataFrame, counties_per_block: int) -> DataFrame:
    """Return one row per county with its ID (``number``), ``block`` and unit vector (``models``, ``weights``).

    A model that occurs in only one county, such as a pasted remark, contributes to that county's norm
    but not to any dot product, so it is omitted from the arrays.
    """
    shared_models = checkpoint(
        group_count(vectors, MODEL_KEY, "counties").where(F.col("counties") > 1)
    )
    model_ids = prepare_lookup(
        shared_models.select(
            *MODEL_KEY, F.monotonically_increasing_id().alias("models")
        )
    )
    entries = vectors.join(model_ids, list(MODEL_KEY)).withColumn(
        "weights", F.col("count") / F.col("length")
    )
    sparse_vectors = entries.groupBy(*COUNTY_KEY).agg(*_sparse_vector_aggregates())
    sparse_vectors = checkpoint(
        sparse_vectors.withColumn("number", F.monotonically_increasing_id())
    )

    num_counties, num_entries = sparse_vectors.agg(
        F.count("*"), F.zeroifnull(F.sum(F.size("models")))
    ).first()
    num_blocks = math.ceil(
        max(
            MIN_BLOCKS,
            num_counties / counties_per_block,
            num_entries / ENTRIES_PER_BLOCK,
        )
    )
    partitioned = sparse_vectors.repartitionByRange(
        num_blocks, F.slice("models", 1, NUM_TOP_MODELS), "number"
    )
    return checkpoint(partitioned.withColumn("block", F.spark_partition_id()))


def find_candidate_blocks(blocks: DataFrame, peers: int) -> DataFrame:
    """Return ``(number, block, host)`` for each county and each ``host`` block that may contain a peer, including ties."""

    def prune_blocks(block_pdf: pd.DataFrame, envelopes: pd.DataFrame) -> pd.DataFrame:
        vectors = list(block_pdf["models"]), list(block_pdf["weights"])
        local_similarity = sparse_dot_products(vectors, vectors)
        np.fill_diagonal(local_similarity, 0)
        lower_bounds = (
            np.sort(local_similarity)[:, -peers]
            if len(block_pdf) > peers
            else np.zeros(len(block_pdf))
        )
        upper_bounds = sparse_dot_products(
            vectors, (list(envelopes["models"]), list(envelopes["weights"]))
        )
        rows, columns = np.nonzero(
            (upper_bounds > 0) & (upper_bounds >= lower_bounds[:, None] - 2 / TIE_SCALE)
        )
        return (
            block_pdf[["number", "block"]]
            .iloc[rows]
            .assign(host=envelopes["host"].to_numpy()[columns])
        )

    entries = blocks.select(
        F.col("block").alias("host"), F.inline(F.arrays_zip("models", "weights"))
    )
    max_weights = entries.groupBy("host", "models").agg(
        F.max("weights").alias("weights")
    )
    all_block_ids = F.explode(blocks.agg(F.collect_set("block")).scalar())
    envelopes = (
        max_weights.groupBy("host")
        .agg(*_sparse_vector_aggregates())
        .withColumn("block", all_block_ids)
    )
    cogrouped = blocks.groupBy("block").cogroup(envelopes.groupBy("block"))
    return cogrouped.applyInPandas(prune_blocks, "number bigint, block int, host int")


def _sparse_vector_aggregates() -> list[Column]:
    """Return aggregate expressions that collect ``models`` and ``weights`` in descending order of weight."""
    entries = F.sort_array(F.collect_list(F.struct("weights", "models")), asc=False)
    return [entries[name].alias(name) for name in ("models", "weights")]
