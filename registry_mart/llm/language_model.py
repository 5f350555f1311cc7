"""Score texts with a causal self-attention model over subwords, trained on the whole corpus.

A softmax over 50,000 subwords would cost far more than the rest of the network, so the subwords are split,
in alphabetical order, into classes of roughly equal frequency. The network predicts the next class, and that
probability is distributed over the class's subwords in proportion to their corpus counts.

Training is data-parallel. Documents are hashed into phases of increasing size. In each phase, every task starts
from the same weights and trains on its own partition, and the tasks' weights are then averaged.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace
from itertools import pairwise

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_mart.llm.attention import Adam, AttentionNetwork, ModelShape
from registry_mart.llm.subwords import Subwords, unpack_token_ids
from registry_mart.llm.words import (
    chunk_texts,
    lengths_to_offsets,
    lengths_to_parent_indices,
    ranges,
)

WINDOWS_PER_BATCH = 64
SHUFFLE_BUFFER_BYTES = 4 << 20
VECTOR_SCHEMA = "place bigint, value double"


@dataclass(frozen=True)
class TrainingConfig:
    shape: ModelShape = ModelShape()
    epochs: int = 1
    # Cumulative fraction of the documents trained on by the end of each phase.
    phase_ends: tuple[float, ...] = (0.03, 0.2, 1.0)
    # Coalesce small partitions up to this many tokens, since averaging many short runs makes little progress.
    least_task_tokens: int = 1_000_000
    first_rate: float = 0.02
    steady_steps: int = 300

    def rate(self, step: float) -> float:
        return self.first_rate / math.sqrt(1 + step / self.steady_steps)


@dataclass(frozen=True)
class LanguageModel:
    """Weights plus each token id's embedding row, class and in-class log2 probability. The last id is the end token."""

    shape: ModelShape
    input_of: np.ndarray
    class_of: np.ndarray
    log2_share: np.ndarray
    weights: np.ndarray

    def windows(
        self, packed_ids: pa.Array, overlap: int
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return each sliding window's text index, token ids (including the preceding one) and target mask.

        Each token is a target in exactly one window, with at least ``overlap`` tokens of context where available.
        """
        end_id = len(self.class_of) - 1
        window_size = self.shape.window
        ids, lengths = unpack_token_ids(packed_ids, end_id)
        window_counts = np.maximum(-((overlap - lengths) // (window_size - overlap)), 1)
        rows = lengths_to_parent_indices(window_counts)
        starts = ranges(0, window_counts) * (window_size - overlap)
        # The end token of one text doubles as the start token of the next.
        padded = np.pad(ids, (1, window_size), constant_values=end_id)
        positions = np.arange(window_size)
        target_mask = (positions < (lengths[rows] - starts)[:, None]) & (
            (positions >= overlap) | (starts == 0)[:, None]
        )
        return (
            rows,
            sliding_window_view(padded, window_size + 1)[
                lengths_to_offsets(lengths)[rows] + starts
            ],
            target_mask,
        )

    def log10_probabilities(self, packed_ids: pa.Array, overlap: int) -> np.ndarray:
        rows, windows, target_mask = self.windows(packed_ids, overlap)
        network = AttentionNetwork(self.shape, self.weights)
        window_log2_probs = np.zeros(len(rows))
        is_first_window = np.diff(rows, prepend=-1) > 0
        for window_mask, first_target in (
            (is_first_window, 0),
            (~is_first_window, overlap),
        ):
            for batch in _iter_batches(np.flatnonzero(window_mask)):
                inputs = self.input_of.take(windows[batch, :-1])
                targets = windows[batch, first_target + 1 :]
                log2_probs = network.log2_chances(
                    inputs, self.class_of.take(targets)
                ) + self.log2_share.take(targets)
                window_log2_probs[batch] = np.einsum(
                    "wp->w", log2_probs * target_mask[batch, first_target:]
                )
        return np.bincount(rows, window_log2_probs) * math.log10(2)


def train_language_model(
    encoded_df: DataFrame, subwords: Subwords, config: TrainingConfig = TrainingConfig()
) -> LanguageModel:
    """Train on every token of the documents ``(doc_id, ids)`` from :func:`~.encoding.encode_texts`.

    Rows are not deduplicated. Empty input gives a uniform distribution over subwords. The weights depend on how
    the documents are partitioned, but are otherwise deterministic.
    """
    counts = _count_token_ids(encoded_df, subwords.end)
    model = _init_model(counts, subwords.alphabetical, config.shape)
    steps = 0.0
    for epoch in range(config.epochs):
        uniform_hash = F.pmod(F.xxhash64(F.lit(epoch), "doc_id"), F.lit(2**20)) / 2**20
        for low, high in pairwise((0, *config.phase_ends)):
            n_tasks = max(
                int(counts.sum() * (high - low) / config.least_task_tokens), 1
            )
            phase_df = (
                encoded_df.filter((uniform_hash >= low) & (uniform_hash < high))
                .select("ids")
                .coalesce(n_tasks)
            )
            model, steps = _train_phase(phase_df, model, steps, config)
    return model


def score_encoded(
    encoded_df: DataFrame, model: LanguageModel, overlap: int = 8
) -> DataFrame:
    """Replace the ``ids`` from :func:`~.encoding.encode_texts` with ``score``, the log10 probability of the full text.

    Consecutive windows share ``overlap`` subwords, which serve only as context in the later one. Each row is scored
    independently of other rows and columns, so duplicate rows get the same score. An existing ``score`` column is
    overwritten. A null or empty text is scored on its end token alone. Empty input gives an empty result.
    """
    if not 0 <= overlap < model.shape.window:
        raise ValueError(
            f"Windows of {model.shape.window} subwords cannot overlap by {overlap}"
        )

    @F.arrow_udf("double")
    def score_udf(ids: pa.Array) -> pa.Array:
        return pa.array(
            np.concatenate(
                [
                    [],
                    *(
                        model.log10_probabilities(chunk, overlap)
                        for chunk in chunk_texts(ids)
                    ),
                ]
            )
        )

    return encoded_df.withColumn("score", score_udf("ids")).drop("ids")


def _count_token_ids(encoded_df: DataFrame, end_id: int) -> np.ndarray:
    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(end_id + 1)
        for chunk in _iter_chunks(batches):
            totals += np.bincount(
                unpack_token_ids(chunk, end_id)[0], minlength=end_id + 1
            )
        yield _vector_to_record_batch(totals)

    return _sum_vectors(
        encoded_df.select("ids").mapInArrow(count_partition, VECTOR_SCHEMA), end_id + 1
    )


def _init_model(
    counts: np.ndarray, order: np.ndarray, shape: ModelShape
) -> LanguageModel:
    smoothed = counts + 0.1
    token_to_class = np.zeros(len(counts), np.int64)
    cumulative_counts = np.append(0, smoothed[order].cumsum())
    start = 0
    for class_id in range(1, shape.classes):
        remaining = shape.classes - class_id
        balanced_end = np.searchsorted(
            cumulative_counts,
            cumulative_counts[start]
            + (cumulative_counts[-1] - cumulative_counts[start]) / (remaining + 1),
        )
        start = np.clip(balanced_end, start + 1, len(order) - remaining)
        token_to_class[order[start:]] = class_id
    class_counts = np.bincount(token_to_class, smoothed)

    # The most frequent subwords get their own embedding; the rest share their class's embedding.
    frequent_ids = np.argsort(-counts, kind="stable")[: shape.inputs - shape.classes]
    token_to_input = token_to_class.copy()
    token_to_input[frequent_ids] = shape.classes + np.arange(len(frequent_ids))
    weights = shape.initial_weights(class_counts / class_counts.sum())
    in_class_log2_probs = np.log2(smoothed / class_counts[token_to_class]).astype(
        weights.dtype
    )
    return LanguageModel(
        shape, token_to_input, token_to_class, in_class_log2_probs, weights
    )


def _train_phase(
    phase_df: DataFrame, model: LanguageModel, start_step: float, config: TrainingConfig
) -> tuple[LanguageModel, float]:
    """Train for one pass over the phase's documents and return the updated model and cumulative step count."""

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        optimizer = Adam(model.weights.copy())
        rng = np.random.default_rng(0)
        network = AttentionNetwork(model.shape, optimizer.weights)
        for chunk in _iter_chunks(batches):
            _, windows, target_mask = model.windows(chunk, overlap=0)
            for batch in _iter_batches(rng.permutation(len(windows))):
                inputs = model.input_of.take(windows[batch, :-1])
                classes = model.class_of.take(windows[batch, 1:])
                gradient = network.gradient(inputs, classes, target_mask[batch])
                optimizer.step(gradient, config.rate(start_step + optimizer.steps))
        yield _vector_to_record_batch(
            optimizer.steps * np.append(optimizer.weights, [optimizer.steps, 1.0])
        )

    sums = _sum_vectors(
        phase_df.mapInArrow(train_partition, VECTOR_SCHEMA), len(model.weights) + 2
    )
    if not sums[-1]:
        return model, start_step
    means = sums / sums[-1]
    return replace(model, weights=means[:-2].astype(np.float32)), start_step + means[-2]


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    return (
        chunk
        for batch in batches
        for chunk in chunk_texts(batch["ids"], SHUFFLE_BUFFER_BYTES)
    )


def _iter_batches(indices: np.ndarray) -> Iterator[np.ndarray]:
    return (
        indices[start : start + WINDOWS_PER_BATCH]
        for start in range(0, len(indices), WINDOWS_PER_BATCH)
    )


def _vector_to_record_batch(vector: np.ndarray) -> pa.RecordBatch:
    indices = np.flatnonzero(vector)
    return pa.record_batch({"place": indices, "value": vector[indices]})


def _sum_vectors(vectors_df: DataFrame, size: int) -> np.ndarray:
    """Sum the per-task vectors. They are aggregated in a shuffle, so the driver collects only one vector."""
    table = vectors_df.groupBy("place").agg(F.sum("value").alias("value")).toArrow()
    return np.bincount(table["place"].to_numpy(), table["value"].to_numpy(), size)
