"""K-nearest-neighbour imputation of a registration's missing place (state, county or city).

Incomplete records (recipients) are imputed from nearby complete records (donors). In a city, the number of
points within a fixed radius grows with the data, so a radius join would be quadratic. Instead, dense cubes
are recursively subdivided, and each recipient keeps only the cubes that could contain one of its nearest
donors. This pruning needs only per-cube summaries. Each donor is then assigned to one cube and compared
with that cube's recipients inside a task, so the full set of pairs is never shuffled.
"""

from functools import reduce
from itertools import combinations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from registry_mart.functions.coordinates import (
    EARTH_RADIUS_KM,
    km_to_chord,
    squared_chord_to_km,
    unit_vector,
)
from registry_mart.geo.points import filter_valid_locations
from registry_mart.geo.tile_search import (
    AXES,
    PLACE_COLUMNS,
    TIE_DECIMALS,
    find_nearest_in_tiles,
)
from registry_mart.limits import CUBE_POINTS
from registry_mart.operators.groups import most_frequent, top_per_group
from registry_mart.operators.joins import prepare_lookup
from registry_mart.operators.relational import (
    any_null_rows,
    distinct_rows,
    require_not_null,
)
from registry_mart.workspace import checkpoint_to_parquet

# Level 0 cubes are four times as wide as the search radius, and each level divides the edge by four.
# The last level is finer than a millimetre.
GRID_LEVELS = 13

# Exceeds the largest difference between two tied distances, measured on the unit sphere.
DISTANCE_TOLERANCE = 1e-11

# Tiles are searched in batches of about this many rows.
ROWS_PER_BATCH = 20_000


def impute_places_from_location(
    registrations: DataFrame, k: int = 5, radius_km: float = 10.0
) -> DataFrame:
    """Impute a missing state, county or city from the most frequent place among the ``k`` nearest donors.

    A donor has all three fields, matches the recipient's non-null fields, and lies within ``radius_km``. Distance
    ties are broken by ``record_id`` and vote ties by place name. Records without a valid location are skipped,
    and (0, 0) is treated as unknown.
    """
    located = filter_valid_locations(registrations).filter(
        (F.col("lon") != 0) | (F.col("lat") != 0)
    )
    points = located.select("record_id", *PLACE_COLUMNS, "lon", "lat")
    position_cols = dict(zip(AXES, unit_vector("lon", "lat")))
    recipients = checkpoint_to_parquet(
        distinct_rows(any_null_rows(points, PLACE_COLUMNS))
    ).withColumns(position_cols)
    donors = checkpoint_to_parquet(
        _deduplicate_donors(require_not_null(points, PLACE_COLUMNS), k)
    ).withColumns(position_cols)

    pairs = _find_candidate_pairs(recipients, donors, k, km_to_chord(radius_km)).filter(
        F.col("km") <= radius_km
    )
    nearest = top_per_group(
        pairs, ["record_id"], [F.rint(F.col("km") * 10**TIE_DECIMALS), "donor_id"], k
    )
    votes = nearest.groupBy("record_id", "place").agg(
        F.count("*").alias("votes"), F.min("km").alias("km")
    )
    imputed = votes.groupBy("record_id").agg(
        most_frequent("place", "votes").alias("place"),
        F.max("votes").cast("int").alias("support"),
        F.sum("votes").cast("int").alias("neighbours"),
        F.min("km").alias("nearest_km"),
    )
    return imputed.select("record_id", "place.*", "support", "neighbours", "nearest_km")


def _deduplicate_donors(donors: DataFrame, k: int) -> DataFrame:
    """Deduplicate donors and keep the ``k`` lowest IDs per point and place, as the rest lose every tie-break."""
    window = Window.partitionBy("lon", "lat", *PLACE_COLUMNS).orderBy("record_id")
    top_k = donors.withColumn("turn", F.dense_rank().over(window)).filter(
        F.col("turn") <= k
    )
    is_first_occurrence = F.col("turn") > F.lag("turn", default=0).over(window)
    return (
        top_k.withColumn("is_new", is_first_occurrence)
        .filter("is_new")
        .select(*donors.columns)
    )


def _find_candidate_pairs(
    recipients: DataFrame, donors: DataFrame, k: int, chord_radius: float
) -> DataFrame:
    """Return recipient-donor pairs with their distance in ``km``, including the ``k`` nearest within ``chord_radius``."""
    max_cube_points = CUBE_POINTS.of(recipients.sparkSession)
    recipient_cubes, donor_cubes = _assign_cubes(
        recipients, donors, k, chord_radius, max_cube_points
    )
    cube_counts = prepare_lookup(
        recipient_cubes.groupBy("cube").agg(
            F.count("*").alias("seekers"), F.max("total").alias("donors")
        )
    )
    recipient_buckets, donor_buckets = (
        F.ceil(F.col(side) / max_cube_points) for side in ("seekers", "donors")
    )
    rows_per_cube = (
        F.col("seekers") * donor_buckets + F.col("donors") * recipient_buckets
    )
    num_batches = (
        1
        + cube_counts.agg(F.zeroifnull(F.sum(rows_per_cube))).first()[0]
        // ROWS_PER_BATCH
    )

    def assign_tiles(
        points: DataFrame,
        salt_col: str,
        num_buckets: Column,
        other_salt_col: str,
        num_other_buckets: Column,
    ) -> DataFrame:
        """Salt each cube into tiles of one recipient bucket and one donor bucket, so tiles stay small under skew."""
        salted = (
            points.join(cube_counts, "cube")
            .withColumn(salt_col, F.pmod(F.xxhash64("record_id"), num_buckets))
            .withColumn(
                other_salt_col, F.explode(F.sequence(F.lit(0), num_other_buckets - 1))
            )
        )
        tile_id = F.xxhash64("cube", "seeker_share", "donor_share")
        batch_id = F.pmod(tile_id, F.lit(num_batches))
        return salted.select(
            batch_id.alias("bundle"),
            tile_id.alias("tile"),
            "record_id",
            *PLACE_COLUMNS,
            *AXES,
        )

    def search_batch(recipient_batch: pa.Table, donor_batch: pa.Table) -> pa.Table:
        return find_nearest_in_tiles(
            recipient_batch, donor_batch, k, EARTH_RADIUS_KM, DISTANCE_TOLERANCE
        )

    left = assign_tiles(
        recipient_cubes.select("*", "known.*"),
        "seeker_share",
        recipient_buckets,
        "donor_share",
        donor_buckets,
    )
    right = assign_tiles(
        donor_cubes, "donor_share", donor_buckets, "seeker_share", recipient_buckets
    )
    schema = right.select(
        "record_id",
        F.col("record_id").alias("donor_id"),
        *PLACE_COLUMNS,
        F.lit(0.0).alias("gap"),
    ).schema
    pairs = (
        left.groupBy("bundle")
        .cogroup(right.groupBy("bundle"))
        .applyInArrow(search_batch, schema.toNullable())
    )
    return pairs.select(
        "record_id",
        "donor_id",
        _mask_place_except(PLACE_COLUMNS).alias("place"),
        squared_chord_to_km(F.col("gap")).alias("km"),
    )


def _assign_cubes(
    recipients: DataFrame,
    donors: DataFrame,
    k: int,
    chord_radius: float,
    max_cube_points: int,
) -> tuple[DataFrame, DataFrame]:
    """Return recipients with each ``cube`` to search and its donor count (``total``), and donors with their cube."""
    frontier = recipients.select(
        "record_id",
        _mask_place_except(PLACE_COLUMNS).alias("known"),
        *AXES,
        F.lit(chord_radius).alias("bound"),
    )
    recipient_keys = prepare_lookup(frontier.select("known").distinct())
    for axis in AXES:
        index_bounds = (
            _axis_index(
                F.col(axis) + sign * (chord_radius + DISTANCE_TOLERANCE),
                chord_radius,
                0,
            )
            for sign in (-1, 1)
        )
        frontier = frontier.withColumn(
            f"cube_{axis}", F.explode(F.sequence(*index_bounds))
        )
    frontier = frontier.withColumn(
        "cube", F.xxhash64(F.lit(0), *(f"cube_{axis}" for axis in AXES))
    )
    donor_cubes = donors.withColumns(
        {"cube": _cube_id(chord_radius, 0), "crowded": F.lit(True)}
    )

    leaf_dfs = []
    is_dense = F.col("total") > max_cube_points
    for level in range(1, GRID_LEVELS + 1):
        refined_cube_id = F.when(
            F.col("crowded"), _cube_id(chord_radius, level)
        ).otherwise(F.col("cube"))
        donor_cubes = donor_cubes.withColumn("parent", F.col("cube")).withColumn(
            "cube", refined_cube_id
        )
        child_cubes = _summarize_donor_cubes(
            donor_cubes.filter("crowded"), recipient_keys
        )
        candidates = checkpoint_to_parquet(_expand_frontier(frontier, child_cubes, k))
        frontier = candidates.filter(is_dense)
        if level == GRID_LEVELS or frontier.isEmpty():
            break
        leaf_dfs.append(candidates.filter(~is_dense))
        dense_cubes = prepare_lookup(
            frontier.select("cube", F.lit(True).alias("crowded")).distinct()
        )
        donor_cubes = donor_cubes.drop("crowded").join(dense_cubes, "cube", "left")
    return (
        checkpoint_to_parquet(
            _prune_by_distance_bound(
                reduce(DataFrame.unionByName, leaf_dfs, candidates)
            )
        )
        if leaf_dfs
        else candidates
    ), donor_cubes


def _summarize_donor_cubes(donors: DataFrame, recipient_keys: DataFrame) -> DataFrame:
    """Return the donor count (``points``) and bounding box per cube and partial place (``known``) in ``recipient_keys``."""
    bbox_aggs = {
        f"{prefix}_{axis}": (agg_fn, axis)
        for axis in AXES
        for prefix, agg_fn in (("low", F.min), ("high", F.max))
    }
    place_stats = checkpoint_to_parquet(
        donors.groupBy("parent", "cube", *PLACE_COLUMNS).agg(
            F.count("*").alias("points"),
            *(agg_fn(axis).alias(name) for name, (agg_fn, axis) in bbox_aggs.items()),
        )
    )
    partial_places = F.array(
        *(
            _mask_place_except(names)
            for size in range(len(PLACE_COLUMNS))
            for names in combinations(PLACE_COLUMNS, size)
        )
    )
    return checkpoint_to_parquet(
        place_stats.join(
            prepare_lookup(
                place_stats.groupBy("cube").agg(F.sum("points").alias("total"))
            ),
            "cube",
        )
        .withColumn("known", F.explode(partial_places))
        .join(recipient_keys, "known", "left_semi")
        .groupBy("known", "parent", "cube", "total")
        .agg(
            F.sum("points").alias("points"),
            *(agg_fn(name).alias(name) for name, (agg_fn, _) in bbox_aggs.items()),
        )
    )


def _expand_frontier(frontier: DataFrame, child_cubes: DataFrame, k: int) -> DataFrame:
    """Replace each cube with its children, pruning those beyond the upper bound on the k-th nearest distance."""
    bbox_offsets = [
        (F.col(f"low_{axis}") - F.col(axis), F.col(axis) - F.col(f"high_{axis}"))
        for axis in AXES
    ]
    min_distance = F.sqrt(
        sum(F.greatest(below, above, F.lit(0.0)) ** 2 for below, above in bbox_offsets)
    )
    max_distance = F.sqrt(
        sum(F.least(below, above) ** 2 for below, above in bbox_offsets)
    )
    max_distance_window = Window.partitionBy("record_id").orderBy("far")
    kth_distance_bound = F.when(
        F.sum("points").over(max_distance_window) >= k, F.col("far")
    )
    candidates = (
        frontier.select(
            "record_id", "known", *AXES, "bound", F.col("cube").alias("parent")
        )
        .join(child_cubes, ["parent", "known"])
        .select(
            "record_id",
            "known",
            *AXES,
            "bound",
            "cube",
            "total",
            "points",
            min_distance.alias("near"),
            max_distance.alias("far"),
        )
        .filter(F.col("near") <= F.col("bound") + DISTANCE_TOLERANCE)
    )
    return _prune_by_distance_bound(
        candidates.withColumn("bound", F.least("bound", kth_distance_bound))
    ).drop("points", "far")


def _prune_by_distance_bound(candidates: DataFrame) -> DataFrame:
    min_bound = F.min("bound").over(Window.partitionBy("record_id"))
    return candidates.withColumn("bound", min_bound).filter(
        F.col("near") <= F.col("bound") + DISTANCE_TOLERANCE
    )


def _cube_id(chord_radius: float, level: int) -> Column:
    return F.xxhash64(
        F.lit(level), *(_axis_index(F.col(axis), chord_radius, level) for axis in AXES)
    )


def _axis_index(coordinate: Column, chord_radius: float, level: int) -> Column:
    return F.shiftright(
        F.floor(coordinate * (4 ** (GRID_LEVELS - 1) / chord_radius)),
        2 * (GRID_LEVELS - level),
    )


def _mask_place_except(keep_columns: tuple[str, ...]) -> Column:
    """Return the place struct with every field outside ``keep_columns`` set to null."""
    return F.struct(
        *(
            (F.col(name) if name in keep_columns else F.lit(None).cast("string")).alias(
                name
            )
            for name in PLACE_COLUMNS
        )
    )
