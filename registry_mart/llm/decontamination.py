"""Detect training documents that contain benchmark items.

The items are indexed with BM25 weights. Every passage of every document queries the index, and each
retrieved item is verified by the verbatim overlap of its question and answer with the document.
The index is broadcast to avoid shuffling the corpus.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from registry_mart.llm.bm25 import FULL_SCORE, Bm25Index
from registry_mart.llm.frames import unique_column_name, map_texts, sanitize_text, share
from registry_mart.llm.words import (
    Words,
    byte_class,
    hash_ngrams,
    build_list_array,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
)
from registry_mart.workspace import checkpoint, checkpoint_to_parquet

WORD_BYTES = byte_class(rb"[0-9a-z\x80-\xff]")
UNICODE_PUNCTUATION_PATTERN = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3003}]"
ITEM_OVERHEAD_BYTES = 16


@dataclass(frozen=True)
class DecontaminationConfig:
    # N-gram size of the index terms. Unigrams would retrieve every item in the passage's language.
    term_words: int = 3
    # Minimum passage score to retrieve an item, as a fraction of the item's score against itself.
    least_score: float = 0.2
    # An item's word counts as overlap if it is in an n-gram of this size that also occurs in the document.
    run_words: int = 5
    least_question_overlap: float = 0.5
    least_answer_overlap: float = 0.5
    # A benchmark with more text than this is sharded, and the corpus is scanned once per shard.
    index_bytes: int = 16 * 1024 * 1024


@dataclass(frozen=True)
class Benchmark:
    """Indexed items. In ``words``, question ``i`` starts at ``bounds[2i]`` and its answer at ``bounds[2i + 1]``."""

    rules: DecontaminationConfig
    item_ids: pa.Array
    words: np.ndarray
    bounds: np.ndarray
    index: Bm25Index

    @classmethod
    def of(cls, items: pa.Table, config: DecontaminationConfig) -> "Benchmark":
        texts = [
            item[field]
            for item in items.to_pylist()
            for field in ("question", "answer")
        ]
        tokenized = _tokenize(pa.array(texts, pa.string()))
        word_hashes = tokenized.hashes()
        item_indices, _, term_hashes = _hash_ngrams(
            word_hashes, tokenized.bounds[::2], config.term_words
        )
        index = Bm25Index.build(item_indices, term_hashes, len(items))
        return cls(
            config,
            items["item_id"].combine_chunks(),
            word_hashes,
            tokenized.bounds,
            index,
        )

    def leaks(self, texts: pa.Array) -> pa.Array:
        tokenized = _tokenize(texts)
        word_hashes = tokenized.hashes()
        rows, items, scores = self._retrieve(word_hashes, tokenized.bounds)
        overlaps = np.zeros((len(rows), 2))
        for row in np.unique(rows):
            doc_hashes, ngram_cache = (
                word_hashes[tokenized.bounds[row] : tokenized.bounds[row + 1]],
                {},
            )
            for hit in np.flatnonzero(rows == row):
                overlaps[hit] = [
                    self._overlap(2 * items[hit] + field, doc_hashes, ngram_cache)
                    for field in (0, 1)
                ]
        is_leak = ~(
            overlaps
            < [self.rules.least_question_overlap, self.rules.least_answer_overlap]
        ).any(axis=1)
        question_overlap, answer_overlap = (
            pa.array(ratios, from_pandas=True) for ratios in overlaps[is_leak].T
        )
        return build_list_array(
            rows[is_leak],
            len(texts),
            item_id=self.item_ids.take(items[is_leak]),
            score=np.minimum(scores[is_leak] / FULL_SCORE, 1),
            question_overlap=question_overlap,
            answer_overlap=answer_overlap,
        )

    def _retrieve(
        self, word_hashes: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the row, item and best score of each hit. Passages overlap by the longest item, so none is split."""
        stride = max(np.diff(self.bounds[::2]).max(initial=0), 1)
        rows, starts, term_hashes = _hash_ngrams(
            word_hashes, offsets, self.rules.term_words
        )
        matched, term_ids = self.index.look_up(term_hashes)
        rows = rows[matched]
        passage_offsets = lengths_to_offsets(np.diff(offsets) // stride + 1)
        stride_idx = (starts[matched] - offsets[rows]) // stride
        passages = passage_offsets[rows] + [stride_idx, np.maximum(stride_idx - 1, 0)]

        hits = self.index.search(
            passages.ravel(), np.tile(term_ids, 2), self.rules.least_score
        )
        passages, items, scores = hits[np.argsort(-hits[:, 2])].T
        rows = np.searchsorted(passage_offsets, passages, "right") - 1
        _, best_hits = np.unique((rows << 32) + items, return_index=True)
        return rows[best_hits], items[best_hits], scores[best_hits]

    def _overlap(
        self, text_idx: int, doc_hashes: np.ndarray, ngram_cache: dict[int, np.ndarray]
    ) -> float:
        """Return the fraction of a question's or answer's words covered by the document's n-grams (cached by size)."""
        word_hashes = self.words[self.bounds[text_idx] : self.bounds[text_idx + 1]]
        if not (n := min(len(word_hashes), self.rules.run_words)):
            return math.nan
        if n not in ngram_cache:
            ngram_cache[n] = np.sort(
                hash_ngrams(doc_hashes, np.arange(len(doc_hashes) - n + 1), n)
            )
        item_ngrams = hash_ngrams(word_hashes, np.arange(len(word_hashes) - n + 1), n)
        is_shared = np.searchsorted(
            ngram_cache[n], item_ngrams, "right"
        ) > np.searchsorted(ngram_cache[n], item_ngrams)
        return float(np.mean(np.convolve(is_shared, np.ones(n)) > 0))


def find_leaks(
    docs_df: DataFrame,
    items_df: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
    output_col: str = "leaks",
) -> DataFrame:
    """Add ``output_col``, listing the benchmark items ``(item_id, question, answer)`` found anywhere in ``text``.

    The list is sorted, and each leak has the ``item_id``, its BM25 ``score`` from 0 to 1, its ``question_overlap``
    and its ``answer_overlap``. Matching ignores case, punctuation and whitespace. An item missing its question or
    answer is matched on the other field and has a null overlap for the missing one. An item shorter than an index
    term never matches. Items are deduplicated. A null or empty text has no leaks. Each row is searched independently
    of other rows and columns, so duplicate rows get the same leaks. An existing ``output_col`` is overwritten.
    Empty input gives an empty result, and an empty benchmark gives no leaks.
    """
    text_cols = [sanitize_text(name).alias(name) for name in ("question", "answer")]
    items_df = checkpoint(items_df.select("item_id", *text_cols).distinct())
    total_bytes = items_df.agg(
        F.sum(F.octet_length(F.concat("question", "answer")) + ITEM_OVERHEAD_BYTES)
    ).first()[0]
    n_shards = math.ceil((total_bytes or 1) / config.index_bytes)
    shard = F.pmod(F.xxhash64(*items_df.columns), F.lit(n_shards))

    docs_df = docs_df.withColumn(
        output_col, _build_leaks_column(items_df.where(shard == 0), config)
    )
    for shard_id in range(1, n_shards):
        shard_leaks = _build_leaks_column(items_df.where(shard == shard_id), config)
        docs_df = checkpoint_to_parquet(docs_df).withColumn(
            output_col, F.concat(output_col, shard_leaks)
        )
    return docs_df.withColumn(output_col, F.sort_array(output_col))


def drop_contaminated(
    docs_df: DataFrame,
    items_df: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Return the rows in which :func:`find_leaks` finds no leaks, unchanged."""
    leaks_col = unique_column_name(docs_df, "_leaks")
    return (
        find_leaks(docs_df, items_df, config, leaks_col)
        .where(F.size(leaks_col) == 0)
        .drop(leaks_col)
    )


def _build_leaks_column(items_df: DataFrame, config: DecontaminationConfig) -> Column:
    benchmark_bc = share(
        items_df.sparkSession, Benchmark.of(items_df.toArrow(), config)
    )
    id_type = dict(items_df.dtypes)["item_id"]
    fields = f"item_id: {id_type}, score: double, question_overlap: double, answer_overlap: double"
    return map_texts(
        lambda texts: benchmark_bc.value.leaks(texts), f"array<struct<{fields}>>"
    )


def _tokenize(texts: pa.Array) -> Words:
    return Words.split(
        pc.replace_substring_regex(
            pc.utf8_lower(texts), UNICODE_PUNCTUATION_PATTERN, " "
        ),
        WORD_BYTES,
    )


def _hash_ngrams(
    word_hashes: np.ndarray, offsets: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, start position and hash of every n-gram that does not cross a text boundary."""
    counts = np.maximum(np.diff(offsets) - n + 1, 0)
    starts = ranges(offsets[:-1], counts)
    return (
        lengths_to_parent_indices(counts),
        starts,
        hash_ngrams(word_hashes, starts, n),
    )
