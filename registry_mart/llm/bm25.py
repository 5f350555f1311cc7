"""An inverted index with BM25 weights, searched by block-max WAND for all items above a threshold.

See Ding and Suel, "Faster top-k document retrieval using block-max indexes" (SIGIR 2011). The cursors of
all queries in a chunk advance in lockstep, so each step is a single vectorized operation.
"""

from dataclasses import dataclass

import numpy as np

from registry_mart.llm.words import lengths_to_parent_indices

K1, B = 1.2, 0.75

# An item's score against itself. Scores are fixed-point integers, so bounds are exact and need no tolerance.
FULL_SCORE = 1 << 30

SLOT_BITS = 22


@dataclass(frozen=True)
class Bm25Index:
    """Postings sorted by ``keys``, each of which packs a term id and an item index.

    Each posting list ends with a zero-impact sentinel for item ``n_items``. A block is identified by the
    key of its last posting. ``slots`` is a prefilter bitmap over the leading bits of the indexed term hashes.
    """

    n_items: int
    slots: np.ndarray
    terms: np.ndarray
    term_maxima: np.ndarray
    keys: np.ndarray
    impacts: np.ndarray
    block_keys: np.ndarray
    block_maxima: np.ndarray

    @classmethod
    def build(
        cls, items: np.ndarray, hashes: np.ndarray, n_items: int, block_size: int = 16
    ) -> "Bm25Index":
        """Build the index from term occurrences, each given as an item index and a 64-bit term hash."""
        terms, term_ids = np.unique(hashes, return_inverse=True)
        sentinel_keys = _key(np.arange(len(terms)), n_items)
        keys, term_freq = np.unique(
            np.append(_key(term_ids, items), sentinel_keys), return_counts=True
        )
        term, item = keys >> 32, _extract_item_index(keys)

        doc_freq = np.bincount(term)[term] - 1
        idf = np.log(1 + (n_items - doc_freq + 0.5) / (doc_freq + 0.5))
        relative_length = (
            np.bincount(items, minlength=n_items + 1)[item]
            * n_items
            / max(len(items), 1)
        )
        weights = (
            idf
            * term_freq
            * (K1 + 1)
            / (term_freq + K1 * (1 - B + B * relative_length))
        )
        impacts = np.ceil(
            FULL_SCORE * weights / np.bincount(item, weights)[item]
        ).astype(np.int64) * (item < n_items)

        list_starts = np.searchsorted(keys, _key(np.arange(len(terms)), 0))
        block_starts = np.flatnonzero(
            (np.arange(len(keys)) - list_starts[term]) % block_size == 0
        )
        slots = np.zeros(1 << SLOT_BITS, bool)
        slots[_hash_to_slot(terms)] = True
        term_maxima, block_maxima = (
            np.maximum.reduceat(impacts, starts)
            for starts in (list_starts, block_starts)
        )
        return cls(
            n_items,
            slots,
            terms,
            term_maxima,
            keys,
            impacts,
            np.maximum.reduceat(keys, block_starts),
            block_maxima,
        )

    def look_up(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions of the hashes that are in the index, and their term ids."""
        positions = np.flatnonzero(self.slots[_hash_to_slot(hashes)])
        term_ids = np.searchsorted(self.terms[:-1], hashes[positions])
        is_indexed = self.terms[term_ids] == hashes[positions]
        return positions[is_indexed], term_ids[is_indexed]

    def search(
        self, queries: np.ndarray, terms: np.ndarray, min_score_ratio: float
    ) -> np.ndarray:
        """Return ``(query, item, score)`` rows for items scoring at least ``min_score_ratio`` of :data:`FULL_SCORE`."""
        threshold = max(round(min_score_ratio * FULL_SCORE), 1)
        pairs = np.unique(_key(queries, terms))
        query = pairs >> 32
        cursor = np.searchsorted(self.keys, _key(_extract_item_index(pairs), 0))
        hits = [np.empty((0, 3), np.int64)]
        while len(query):
            order = np.argsort(
                _key(query, _extract_item_index(self.keys[cursor])), kind="stable"
            )
            query, cursor = query[order], cursor[order]
            term = self.keys[cursor] >> 32
            item = _extract_item_index(self.keys[cursor])
            query_starts = np.flatnonzero(np.diff(query, prepend=-1))
            query_idx = lengths_to_parent_indices(
                np.diff(query_starts, append=len(query))
            )

            # The pivot is the first item at which the cumulative upper bound of the lists reaches the threshold.
            max_impact = self.term_maxima[term]
            upper_bound = np.cumsum(max_impact)
            upper_bound -= (upper_bound - max_impact)[query_starts][query_idx]
            pivot = np.minimum.reduceat(
                np.where(upper_bound >= threshold, item, self.n_items), query_starts
            )
            has_pivot = pivot < self.n_items
            leading = np.flatnonzero((item <= pivot[query_idx]) & has_pivot[query_idx])
            leading_query_idx = query_idx[leading]
            pivot_keys = _key(term[leading], pivot[query_idx[leading]])

            # Score the pivot only if the maxima of the blocks covering it also reach the threshold.
            block = np.searchsorted(self.block_keys, pivot_keys)
            is_candidate = (
                np.bincount(
                    leading_query_idx, self.block_maxima[block], len(query_starts)
                )
                >= threshold
            )
            should_score = is_candidate[leading_query_idx]
            posting = np.searchsorted(self.keys, pivot_keys[should_score])
            term_scores = self.impacts[posting] * (
                self.keys[posting] == pivot_keys[should_score]
            )
            score = np.bincount(
                leading_query_idx[should_score], term_scores, len(query_starts)
            ).astype(np.int64)
            hits.append(
                np.column_stack([query[query_starts], pivot, score])[score >= threshold]
            )

            # Otherwise skip ahead: no item can qualify until one of those blocks ends or another list contributes.
            item[leading] = _extract_item_index(self.block_keys[block]) + 1
            next_item = np.where(
                is_candidate, pivot + 1, np.minimum.reduceat(item, query_starts)
            ).clip(max=self.n_items)
            cursor[leading] = np.searchsorted(
                self.keys, _key(term[leading], next_item[leading_query_idx])
            )
            is_active = has_pivot[query_idx] & (
                _extract_item_index(self.keys[cursor]) < self.n_items
            )
            query = query[is_active]
            cursor = cursor[is_active]
        return np.concatenate(hits)


def _key(high: np.ndarray, low: np.ndarray | int) -> np.ndarray:
    return (high << 32) + low


def _extract_item_index(keys: np.ndarray) -> np.ndarray:
    return keys & 0xFFFFFFFF


def _hash_to_slot(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> 64 - SLOT_BITS).view(np.int64)
