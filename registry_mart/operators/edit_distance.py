"""Fuzzy join on Levenshtein distance without a cross join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_mart.operators.joins import prepare_lookup

SEGMENT_JOIN_KEY = ["_length", "_piece_no", "_piece"]


def edit_distance_join(
    probes: DataFrame,
    targets: DataFrame,
    probe_col: str,
    target_col: str,
    max_edits: int,
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return the distinct pairs with equal ``keys`` and an edit distance (``edits``) of at most ``max_edits``.

    If a target is split into ``max_edits + 1`` segments, any matching string contains one of them
    unchanged at a nearby offset. Joining on segments therefore misses no pair, and each probe yields
    a fixed number of join keys regardless of its length (Li, Deng, Wang and Feng, "Pass-Join").
    """
    num_segments = max_edits + 1
    target_specs = [(0, segment_idx, 0) for segment_idx in range(num_segments)]
    # Segment i only needs probing at offsets with at most i edits before it and the remaining edits after it.
    probe_specs = [
        (length_diff, segment_idx, shift)
        for length_diff in range(-max_edits, num_segments)
        for segment_idx in range(num_segments)
        for shift in range(-segment_idx, segment_idx + 1)
        if abs(length_diff - shift) <= max_edits - segment_idx
    ]
    segment_index = prepare_lookup(
        _explode_segments(targets, target_col, target_specs, num_segments)
    )
    candidates = (
        _explode_segments(probes, probe_col, probe_specs, num_segments)
        .join(segment_index, [*keys, *SEGMENT_JOIN_KEY])
        .drop(*SEGMENT_JOIN_KEY)
    )
    scored = candidates.withColumn(
        "edits", F.levenshtein(probe_col, target_col, max_edits)
    )
    return scored.filter(F.col("edits") >= 0).distinct()


def _explode_segments(
    df: DataFrame,
    text_col: str,
    specs: Sequence[tuple[int, int, int]],
    num_segments: int,
) -> DataFrame:
    """Emit one row per spec with the substring of ``text_col`` at the target segment's shifted offset."""
    specs_array = F.expr("array(" + ", ".join(f"struct{spec}" for spec in specs) + ")")
    length = F.col("_length")
    segment_idx = F.col("_piece_no")
    start, end = (
        F.floor(length * bound / num_segments).cast("int")
        for bound in (segment_idx, segment_idx + 1)
    )
    return (
        df.select("*", F.inline(specs_array).alias("_longer_by", "_piece_no", "_shift"))
        .withColumn("_length", F.length(text_col) - F.col("_longer_by"))
        .withColumn(
            "_piece", F.substring(text_col, start + F.col("_shift") + 1, end - start)
        )
        .drop("_longer_by", "_shift")
    )
