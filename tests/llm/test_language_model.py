"""Tests for the attention network, sliding-window scoring and unigram baseline against reference implementations."""

import math
from collections import Counter
from dataclasses import replace
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest

from registry_mart.llm import queries
from registry_mart.llm.attention import AttentionNetwork, ModelShape
from registry_mart.llm.encoding import encode_texts
from registry_mart.llm.language_model import (
    TrainingConfig,
    score_encoded,
    train_language_model,
)
from registry_mart.llm.subwords import Subwords, unpack_token_ids
from registry_mart.llm.unigram import fit_unigram, score_unigram
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_edge_case_documents, prose
from tests.support.results import rows
from tests.support.tables import read_table_rows

SMALL_SHAPE = ModelShape(inputs=7, classes=5, window=6, width=4, hidden=3)


def make_random_weights(shape: ModelShape) -> np.ndarray:
    return np.random.default_rng(0).normal(
        0, 0.5, len(shape.initial_weights(np.ones(shape.classes)))
    )


def compute_next_class_probabilities(
    shape: ModelShape, flat_weights: np.ndarray, context: np.ndarray
) -> np.ndarray:
    weights = shape.split(flat_weights)
    embedded = weights["embedding"][context]
    scores = (
        (embedded @ weights["key"]) @ (embedded[-1] @ weights["query"]) / shape.width
    )
    scores += weights["distance_bias"][: len(context)][::-1]
    attention = np.exp(scores) / np.exp(scores).sum()
    hidden = np.tanh(
        attention @ (embedded @ weights["value"]) + embedded[-1] @ weights["current"]
    )
    unnormalized = 2 ** (hidden @ weights["output"] + weights["output_bias"])
    return unnormalized / unnormalized.sum()


def reference_tokenize(text: str | None) -> list[bytes]:
    return [*(text or "").encode().lower().split(), b""]


def compute_expected_unigram_scores(text: str | None, counts: Counter) -> tuple:
    tokens = reference_tokenize(text)
    total = counts.total()
    score = sum(
        math.log10((counts[token] + 0.1) / (total + 0.1 * (len(counts) + 1)))
        for token in tokens
    )
    return (
        len(tokens),
        sum(token in counts for token in tokens),
        total,
        pytest.approx(score, rel=1e-9),
    )


@pytest.fixture(scope="module")
def subwords():
    return Subwords.load()


@pytest.fixture(scope="module")
def encode(spark, subwords):
    """Return a document encoder whose frequent-word vocabulary covers only some of the input words."""
    unigram = fit_unigram(documents(spark, [prose(1)]))
    return lambda docs: encode_texts(docs, subwords, unigram)


def ids_of(row, subwords: Subwords) -> np.ndarray:
    return unpack_token_ids(pa.array([bytes(row.ids)]), subwords.end)[0]


def get_scores_ordered_by_id(encoded_df, model, **options) -> list[float]:
    return [
        score
        for _, score in rows(
            score_encoded(encoded_df, model, **options), "doc_id", "score"
        )
    ]


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(1)
    flat_weights = make_random_weights(SMALL_SHAPE)
    inputs = rng.integers(0, 7, (4, 6))
    classes = rng.integers(0, 5, (4, 6))
    loss_mask = rng.random((4, 6)) < 0.8

    def compute_loss(weights: np.ndarray) -> float:
        return (
            -AttentionNetwork(SMALL_SHAPE, weights)
            .log2_chances(inputs, classes)[loss_mask]
            .mean()
        )

    expected = [
        (compute_loss(flat_weights + step) - compute_loss(flat_weights - step)) / 2e-6
        for step in 1e-6 * np.eye(len(flat_weights))
    ]
    assert AttentionNetwork(SMALL_SHAPE, flat_weights).gradient(
        inputs, classes, loss_mask
    ) == pytest.approx(expected, abs=1e-6)


def test_subword_ids_decode_to_lowercased_words(spark, subwords, encode):
    texts = [*EDGE_CASE_TEXTS, "Two\tWORDS <|endoftext|>"]
    for row in encode(documents(spark, texts)).collect():
        *ids, last_id = ids_of(row, subwords).tolist()
        assert last_id == subwords.end
        assert (
            subwords.encoding.decode_bytes(ids).split(b" ")[1:]
            == reference_tokenize(texts[row.doc_id])[:-1]
        )


@pytest.mark.parametrize("overlap", [0, 2, 5])
def test_sliding_windows_score_each_token_once_from_left_context_only(
    spark, subwords, encode, overlap
):
    texts = [prose(i, i) for i in range(9)]
    encoded_df = encode(documents(spark, texts))
    untrained_model = train_language_model(
        encoded_df, subwords, TrainingConfig(SMALL_SHAPE, epochs=0)
    )
    model = replace(untrained_model, weights=make_random_weights(SMALL_SHAPE))
    assert np.bincount(model.class_of, 2**model.log2_share) == pytest.approx(
        np.ones(SMALL_SHAPE.classes)
    )

    def score_token_by_token(row) -> float:
        ids = ids_of(row, subwords)
        stride = SMALL_SHAPE.window - overlap
        total = 0.0
        inputs = model.input_of[[subwords.end, *ids]]
        for position, token in enumerate(ids):
            start = max(position - overlap, 0) // stride * stride
            probabilities = compute_next_class_probabilities(
                SMALL_SHAPE, model.weights, inputs[start : position + 1]
            )
            total += math.log10(
                probabilities[model.class_of[token]] * 2 ** model.log2_share[token]
            )
        return total

    expected = [
        score_token_by_token(row) for row in encoded_df.orderBy("doc_id").collect()
    ]
    assert get_scores_ordered_by_id(
        encoded_df, model, overlap=overlap
    ) == pytest.approx(expected)


def test_attention_learns_dependencies_beyond_previous_word(spark, subwords, encode):
    habitats = {"cat": "house", "dog": "yard", "fish": "sea", "bird": "tree"}

    def make_text(seed: int, correlated: bool = True) -> str:
        animals, others = (
            Random(f"{seed} {salt}").choices(list(habitats), k=100) for salt in "ab"
        )
        return " ".join(
            f"{animal} in the {habitats[animal if correlated else other]}"
            for animal, other in zip(animals, others)
        )

    encoded_df = encode(documents(spark, [make_text(seed) for seed in range(2500)]))
    model = train_language_model(
        encoded_df, subwords, TrainingConfig(least_task_tokens=250_000)
    )
    correlated_score, uncorrelated_score = get_scores_ordered_by_id(
        encode(documents(spark, [make_text(-1), make_text(-1, correlated=False)])),
        model,
    )
    assert (
        uncorrelated_score
        < 200 * math.log10(1 / 4)
        < 130 * math.log10(1 / 4)
        < correlated_score
    )


@pytest.mark.parametrize("head_bytes", [0, 300, 1 << 20])
def test_unigram_scores_are_independent_of_broadcast_size(spark, subwords, head_bytes):
    training_texts = ["İ one ONE again", None, prose(1), prose(3, 3000)]
    counts = Counter(
        token for text in training_texts for token in reference_tokenize(text)
    )
    docs = make_edge_case_documents(spark).selectExpr("*", "text AS original")
    model = fit_unigram(documents(spark, training_texts), head_bytes=head_bytes)
    scored_rows = score_unigram(encode_texts(docs, subwords, model), model).collect()
    assert len(scored_rows) == docs.count()
    for row in scored_rows:
        assert (
            row.n_tokens,
            row.n_known,
            row.train_tokens,
            row.base_score,
        ) == compute_expected_unigram_scores(row.original, counts)
        assert row["_tail"] == "mine"


@pytest.mark.parametrize("keep", ["true", "false"], ids=["odd", "empty"])
def test_scores_are_finite_for_edge_case_and_empty_corpora(spark, subwords, keep):
    docs = make_edge_case_documents(spark)
    unigram = fit_unigram(docs.filter(keep))
    encoded_df = encode_texts(docs, subwords, unigram)
    model = train_language_model(encoded_df.filter(keep), subwords)
    scores = get_scores_ordered_by_id(encoded_df, model)
    assert len(scores) == docs.count() and all(
        -math.inf < score < 0 for score in scores
    )
    assert scores[:3] == pytest.approx([scores[0]] * 3)
    assert all(
        -math.inf < row.base_score <= 0
        for row in score_unigram(encoded_df, unigram).collect()
    )
    assert (
        score_unigram(
            score_encoded(encode_texts(docs.limit(0), subwords, unigram), model),
            unigram,
        ).collect()
        == []
    )


def test_language_model_scores_query_covers_every_document(spark, sample_dir):
    texts = {
        row["doc_id"]: row["text"] for row in read_table_rows(sample_dir, "documents")
    }
    held_out_ids = {doc_id for doc_id in texts if crc32(str(doc_id).encode()) % 10 == 0}
    counts = Counter(
        token
        for doc_id in texts.keys() - held_out_ids
        for token in reference_tokenize(texts[doc_id])
    )
    report = sorted(queries.language_model_scores(spark, sample_dir).collect())
    assert [row[:6] for row in report] == [
        (n, n in held_out_ids, *compute_expected_unigram_scores(texts[n], counts))
        for n in sorted(texts)
    ]
    held_out_rows = [row for row in report if row.held_out]
    assert (
        0
        > sum(row.score for row in held_out_rows)
        > 1.5 * sum(row.base_score for row in held_out_rows)
    )
