"""Cluster counties into market segments with k-means on manufacturer shares.

Misspellings make manufacturer cardinality unbounded, so Spark's k-means runs on fixed-length hashed
features. Join-based iterations on the exact shares then refine the assignments until they converge.
"""

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_mart.ml.counties import COUNTY_KEY, build_county_vectors
from registry_mart.operators.groups import with_group_aggregates
from registry_mart.operators.joins import prepare_lookup
from registry_mart.workspace import checkpoint

HASHED_LENGTH = 4096

# Squared distances below this are floating-point noise and are treated as zero.
EPSILON = 1e-15
MAX_ITERATIONS = 500


def cluster_market_segments(
    registrations: DataFrame,
    k: int = 5,
    min_registrations: int = 20,
    tolerance: float = 0.001,
) -> DataFrame:
    """Return each county's ``segment`` and its ``distance`` from the segment centroid.

    No other centroid is closer by more than ``tolerance``. Fewer than ``k`` segments are returned only
    if there are fewer than ``k`` distinct county vectors.
    """
    vectors = build_county_vectors(registrations, ["manufacturer"], min_registrations)
    vectors = vectors.withColumn("share", F.col("count") / F.col("registrations"))
    assignments = _initialize_segments(vectors, k)
    is_misassigned = F.col("distance") - F.col("least_distance") >= tolerance

    for _ in range(MAX_ITERATIONS):
        scored = checkpoint(
            _compute_centroid_distances(vectors, checkpoint(assignments), k)
        )
        num_misassigned, used_segments, farthest = scored.agg(
            F.count_if(is_misassigned),
            F.collect_set("segment"),
            F.max(F.struct("distance", *COUNTY_KEY)),
        ).first()
        empty_segments = set(range(1, k + 1)) - set(used_segments)
        if num_misassigned:
            new_segment = F.when(is_misassigned, F.col("nearest"))
        elif empty_segments and farthest and farthest.distance > 0:
            is_farthest = (F.col("state") == farthest.state) & (
                F.col("county") == farthest.county
            )
            new_segment = F.when(is_farthest, min(empty_segments))
        else:
            dense_id = F.array_position(
                F.lit(sorted(used_segments)).cast("array<int>"), F.col("segment")
            ).cast("int")
            return scored.select(
                *COUNTY_KEY, "registrations", dense_id.alias("segment"), "distance"
            )
        assignments = scored.select(
            *COUNTY_KEY, new_segment.otherwise(F.col("segment")).alias("segment")
        )
    raise RuntimeError(f"The segments did not settle in {MAX_ITERATIONS} passes")


def _initialize_segments(vectors: DataFrame, k: int) -> DataFrame:
    hashed = FeatureHasher(
        numFeatures=HASHED_LENGTH, inputCols=["manufacturer"], outputCol="slot"
    ).transform(vectors)
    shares = Summarizer.mean(F.col("slot"), weightCol=F.col("count"))
    counties = checkpoint(hashed.groupBy(*COUNTY_KEY).agg(shares.alias("features")))
    if k == 1 or counties.isEmpty():
        return counties.select(*COUNTY_KEY, F.lit(1).alias("segment"))
    # The default solver fails if there are fewer than k distinct vectors.
    model = KMeans(k=k, seed=0, maxIter=MAX_ITERATIONS, solver="row").fit(counties)
    return model.transform(counties).select(
        *COUNTY_KEY, (F.col("prediction") + 1).alias("segment")
    )


def _compute_centroid_distances(
    vectors: DataFrame, assignments: DataFrame, k: int
) -> DataFrame:
    """Compute each county's distance to its assigned centroid and to the nearest centroid."""
    segment_ids = range(1, k + 1)
    entries = vectors.join(
        with_group_aggregates(assignments, ["segment"], F.count("*").alias("size")),
        COUNTY_KEY,
    )
    contribution = F.col("share") / F.col("size")
    centroids = prepare_lookup(
        entries.groupBy("manufacturer").agg(
            *(
                F.sum(F.when(F.col("segment") == segment_id, contribution)).alias(
                    f"mean_{segment_id}"
                )
                for segment_id in segment_ids
            )
        )
    )
    # Manufacturers absent from a county still contribute through the centroid's squared norm.
    # An empty segment has a null norm, so its distance is also null.
    squared_norms = centroids.agg(
        *(F.sum(F.pow(f"mean_{segment_id}", 2)) for segment_id in segment_ids)
    ).first()
    squared_distances = [
        F.sum(
            F.col("share") * (F.col("share") - 2 * F.zeroifnull(f"mean_{segment_id}"))
        )
        + F.lit(squared_norm)
        for segment_id, squared_norm in zip(segment_ids, squared_norms)
    ]
    distances = F.transform(
        F.array(*squared_distances),
        lambda x: F.when(x < EPSILON, 0.0).otherwise(F.sqrt(x)),
    )
    return (
        entries.join(centroids, "manufacturer")
        .groupBy(*COUNTY_KEY, "registrations", "segment")
        .agg(distances.alias("distances"))
        .withColumns(
            {
                "distance": F.element_at("distances", F.col("segment")),
                "least_distance": F.array_min("distances"),
                "nearest": F.array_position("distances", F.array_min("distances")).cast(
                    "int"
                ),
            }
        )
    )
