"""Compare near-duplicate candidates in *tiles*: one cell of an LSH bucket against itself, or against another cell.

Tiles are bounded in size. Members are first compared by their full sketches, and only the remaining candidate
pairs are verified by shingles. Pairs are never materialized as rows: a tile emits one edge per text it connects.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registry_mart.llm.prob_minhash import Shingles

TILE_KEY = "bucket", "low_cell", "high_cell"

# A text occupies one cell slot per this many bytes, which bounds a tile's memory use as well as its pair count.
SLOT_BYTES = 16 * 1024

# Prune a pair if its sketch agreement is over this many standard deviations below that expected at the threshold.
NUM_STD_DEVIATIONS = 4
FLOAT_TOLERANCE = 1e-9


@dataclass(frozen=True)
class SimilarityConfig:
    """LSH settings. The default false negative rate is 1 in 10,000 at the threshold and 1 in 3 million at 0.85."""

    shingle_words: int = 5
    threshold: float = 0.8
    registers: int = 512
    bands: int = 32
    band_registers: int = 6
    cell_slots: int = 128

    def __post_init__(self) -> None:
        if (
            self.bands * self.band_registers > self.registers
            or self.bands * 256**self.band_registers > 2**63
        ):
            raise ValueError(
                "The bands must fit into the sketch, and a band with its number into 63 bits"
            )

    @property
    def least_agreement(self) -> float:
        std_dev = math.sqrt(self.registers * self.threshold * (1 - self.threshold))
        return self.registers * self.threshold - NUM_STD_DEVIATIONS * std_dev

    def cells_needed(self) -> Column:
        """Return an aggregate expression for the number of ``cells`` needed to hold a group's texts."""
        return F.ceil(F.sum("slots") / self.cell_slots).alias("cells")


def company() -> Column:
    """Return an aggregate checksum of a group's texts, used to identify buckets with identical members."""
    return F.bit_xor(F.xxhash64("node")).alias("company")


def hash_to_cell(num_cells: Column | str) -> Column:
    return F.pmod(F.xxhash64("bucket", "node"), num_cells)


def narrow(tiles_df: DataFrame, config: SimilarityConfig) -> DataFrame:
    """Filter each tile to the members that are still in a candidate pair after comparing sketches."""

    def filter_candidates(tile: pa.Table) -> pa.Table:
        is_candidate = np.zeros(len(tile), bool)
        for member, candidates in _iter_candidate_pairs(
            tile, tile["group"].to_numpy(), config
        ):
            is_candidate[member] = is_candidate[candidates] = True
        return tile.filter(is_candidate)

    members_df = tiles_df.select(*TILE_KEY, "cell", "node", "group", "sketch")
    return members_df.groupBy(*TILE_KEY).applyInArrow(
        filter_candidates, members_df.schema.toNullable()
    )


def verify_candidate_pairs(
    tiles_df: DataFrame, texts_df: DataFrame, config: SimilarityConfig
) -> DataFrame:
    """Compare full texts and return ``(src, dst)`` edges from each group to the lowest connected group id in its tile."""

    def build_edges(tile: pa.Table) -> pa.Table:
        shingles = Shingles.of(tile["text"].combine_chunks(), config.shingle_words)
        groups = tile["group"].to_numpy()
        min_similarity = config.threshold - FLOAT_TOLERANCE
        roots = groups.copy()
        for member, candidates in _iter_candidate_pairs(tile, roots, config):
            for candidate in candidates[
                shingles.upper_bounds(member, candidates) >= min_similarity
            ]:
                low_root, high_root = sorted(roots[[member, candidate]])
                if (
                    low_root != high_root
                    and shingles.similarity(member, candidate) >= min_similarity
                ):
                    roots[roots == high_root] = low_root
        return pa.table({"src": groups, "dst": roots}).filter(groups != roots)

    return (
        tiles_df.join(texts_df, "node")
        .groupBy(*TILE_KEY)
        .applyInArrow(build_edges, "src bigint, dst bigint")
    )


def _iter_candidate_pairs(
    tile: pa.Table, groups: np.ndarray, config: SimilarityConfig
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each member's index with those of its later candidates. The caller may merge ``groups`` while iterating.

    A pair is assigned to the bucket of its first matching band, so no other bucket fetches its texts.
    """
    sketches = np.frombuffer(b"".join(tile["sketch"].to_pylist()), np.uint8).reshape(
        len(tile), -1
    )
    bucket, low_cell, high_cell = (tile[name][0].as_py() for name in TILE_KEY)
    band_width = config.band_registers
    earlier_bands = (
        sketches[:, : config.bands * band_width]
        .copy()
        .view(f"S{band_width}")[:, : bucket // 256**band_width]
    )
    sides = np.arange(len(tile)) if low_cell == high_cell else tile["cell"].to_numpy()
    for member in range(len(tile) - 1):
        candidates = member + np.flatnonzero(
            (groups[member:] != groups[member]) & (sides[member:] != sides[member])
        )
        candidates = candidates[
            (sketches[candidates] == sketches[member]).sum(axis=1, dtype=np.int32)
            >= config.least_agreement
        ]
        candidates = candidates[
            ~(earlier_bands[candidates] == earlier_bands[member]).any(axis=1)
        ]
        if len(candidates):
            yield member, candidates
