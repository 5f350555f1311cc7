"""Weighted word shingles, ProbMinHash sketches and exact probability Jaccard similarity.

See Ertl, "ProbMinHash: a class of locality-sensitive hash algorithms for the (probability) Jaccard
similarity" (2020). When no shingle repeats, the similarity reduces to the standard Jaccard index.
"""

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from registry_mart.llm.words import (
    GOLDEN_RATIO_64,
    Words,
    hash_ngrams,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
    mix_hash64,
)


@dataclass(frozen=True)
class Shingles:
    """Shingles for a batch of texts. The sorted, distinct hashes of text ``t`` are ``hashes[bounds[t]:bounds[t + 1]]``.

    A shingle's weight is its count (``uses``) divided by the text's total count, so each text's weights sum to 1.
    """

    hashes: np.ndarray
    uses: np.ndarray
    weights: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, length: int) -> "Shingles":
        """Build shingles of ``length`` lowercased words. A shorter or empty text yields a single shingle."""
        words = Words.split(pc.utf8_lower(texts))
        ngram_counts = np.maximum(words.counts - length + 1, 1)
        ngram_lengths = np.minimum(words.counts, length).repeat(ngram_counts)
        hashes = hash_ngrams(
            words.hashes(), ranges(words.bounds[:-1], ngram_counts), ngram_lengths
        )
        offsets = lengths_to_offsets(ngram_counts)
        for start, end in pairwise(offsets.tolist()):
            hashes[start:end].sort()
        is_first = np.append(True, hashes[1:] != hashes[:-1])
        is_first[offsets[:-1]] = True
        first_idx = np.flatnonzero(is_first)
        frequencies = np.diff(first_idx, append=len(hashes))
        return cls(
            hashes[first_idx],
            frequencies,
            frequencies / ngram_counts.repeat(ngram_counts)[first_idx],
            np.searchsorted(first_idx, offsets),
        )

    def sketches(self, num_registers: int) -> np.ndarray:
        """Return a sketch of ``num_registers`` bytes per text.

        Each shingle is a Poisson process with its weight as the rate, and each arrival goes to a random register.
        A register keeps its earliest arrival, which two texts share with probability equal to their similarity.
        Sampling stops for a shingle once its arrival time exceeds that of every register of its text.
        """
        row_indices = lengths_to_parent_indices(np.diff(self.bounds))
        seeds = self.hashes
        rates = self.weights
        min_times = np.full((len(self.bounds) - 1, num_registers), np.inf)
        last_times, num_draws = np.zeros(len(seeds)), 0
        while len(seeds):
            num_steps = 1 + 2 * num_registers * (
                1 + np.count_nonzero(np.diff(row_indices))
            ) // len(seeds)
            counters = np.arange(num_draws, num_draws + num_steps, dtype=np.uint64)[
                :, None
            ]
            random_bits = mix_hash64(
                seeds + counters * np.uint64(GOLDEN_RATIO_64)
            ).view(np.int64)
            uniform = ((random_bits >> 24) + (2**39 + 0.5)) / 2**40
            times = last_times - np.cumsum(np.log(uniform), axis=0) / rates
            # Positive doubles sort like their bit patterns, so the arrival's label can be packed into the time's low byte.
            packed_times = times.view(np.int64) & ~0xFF | random_bits & 0xFF
            register_indices = row_indices * num_registers + (
                (random_bits >> 8 & 0xFFFF) * num_registers >> 16
            )
            np.minimum.at(
                min_times.view(np.int64).ravel(),
                register_indices.ravel(),
                packed_times.ravel(),
            )
            active = np.flatnonzero(times[-1] < min_times.max(axis=1)[row_indices])
            row_indices = row_indices[active]
            seeds = seeds[active]
            rates = rates[active]
            last_times = times[-1][active]
            num_draws = num_draws + num_steps
        return min_times.view(np.int64).astype(np.uint8)

    def similarity(self, left: int, right: int) -> float:
        """Return the sum over shared shingles ``i`` of ``1 / sum over j of max(x[j] / x[i], y[j] / y[i])``."""
        left_slice, right_slice = (
            slice(*self.bounds[text_idx : text_idx + 2]) for text_idx in (left, right)
        )
        _, left_indices, right_indices = np.intersect1d(
            self.hashes[left_slice], self.hashes[right_slice], True, return_indices=True
        )
        x = self.weights[left_slice][left_indices]
        y = self.weights[right_slice][right_indices]
        # After sorting by x / y, the max is the y term for shingles up to i and the x term for those after it.
        order = np.argsort(x / y)
        x, y = x[order], y[order]
        return float(
            np.sum(1 / ((1 - x.cumsum()) / x + (1 - y.sum() + y.cumsum()) / y))
        )

    def upper_bounds(self, query: int, candidates: np.ndarray) -> np.ndarray:
        """Return an upper bound on the similarity of text ``query`` to each of ``candidates``, based on their shared weight."""
        query_slice = slice(*self.bounds[query : query + 2])
        lengths = np.diff(self.bounds)[candidates]
        candidate_indices = ranges(self.bounds[candidates], lengths)
        query_indices = (
            np.searchsorted(
                self.hashes[query_slice][:-1], self.hashes[candidate_indices]
            )
            + query_slice.start
        )
        is_shared = self.hashes[query_indices] == self.hashes[candidate_indices]
        parent_indices = lengths_to_parent_indices(lengths)
        x, y = (
            np.bincount(parent_indices, is_shared * self.weights[indices])
            for indices in (query_indices, candidate_indices)
        )
        return x * y / np.maximum(x + y - x * y, 1e-300)
