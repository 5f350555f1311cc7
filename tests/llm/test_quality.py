"""Tests for quality metrics against a pure-Python reference, and for filter decisions against labeled data."""

import re
from collections import Counter
from random import Random

import pytest
from pyspark.sql import functions as F

from registry_mart.llm import queries
from registry_mart.llm.quality import (
    METRIC_COLUMNS,
    jensen_shannon_distance,
    evaluate_quality,
)
from registry_mart.llm.tables import read_table
from tests.llm.corpus import documents, make_edge_case_documents, prose
from tests.support.results import row_multiset, rows

WORD_PATTERN = r"[^ \t-\r]+"


def compute_expected_metrics(text: str | None) -> tuple:
    text = text or ""
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + offset
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for offset in range(3)
    }
    symbol_count = sum(character in "#*$%&|<>" for character in text)
    failed = len(words) < 50 or 2 * len(repeated_positions) > len(words)
    return (
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        len(repeated_positions),
        failed,
    )


def test_metrics_match_reference_on_edge_case_input(spark):
    rng = Random(0)
    fragments = [
        "a",
        "B",
        "😀",
        "#",
        "<|",
        " ",
        " ",
        " ",
        "\n",
        "\n",
        "\r",
        "\x0b",
        "\u00a0",
        ",",
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(400))) for _ in range(300)]
    docs = make_edge_case_documents(spark).unionByName(
        documents(spark, texts), allowMissingColumns=True
    )
    expected = Counter(
        (row.doc_id, *compute_expected_metrics(row.text)) for row in docs.collect()
    )
    assert (
        row_multiset(evaluate_quality(docs), "doc_id", *METRIC_COLUMNS, "base_failed")
        == expected
    )


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [
        ([0.5, 0.5], [0.5, 0.5]),
        ([1.0, 0.0], [0.0, 1.0]),
        ([1.0, 0.0], [0.5, 0.5]),
    ]
    distances = (
        spark.range(1)
        .select(
            *(
                jensen_shannon_distance(F.lit(left), F.lit(right))
                for left, right in pairs
            )
        )
        .first()
    )
    assert list(distances) == pytest.approx([0, 1, 0.557923], abs=1e-6)


def test_rejects_spam_even_when_its_duplicates_are_a_third_of_corpus(spark):
    keywords = " ".join(word for word in prose(1, 400).split() if len(word) > 4)
    spam_texts = [keywords, prose(2).replace(" ", "$$$ "), *[prose(3).upper()] * 25]
    actual = rows(
        evaluate_quality(documents(spark, [*map(prose, range(50)), *spam_texts])),
        "doc_id",
        "base_failed",
        "kept",
    )
    assert actual == [(doc_id, False, doc_id < 50) for doc_id in range(77)]


def test_skips_comparison_for_languages_with_too_few_trusted_documents(spark):
    trusted_df = documents(
        spark, list(map(prose, range(22))), lang=[None] * 20 + ["rare"] * 2
    )
    uppercase_df = documents(
        spark, [prose(50).upper()] * 3, lang=[None, "rare", "unknown"]
    )
    evaluated_df = evaluate_quality(uppercase_df, trusted=trusted_df).withColumn(
        "compared", F.isnotnull("word_distance")
    )
    assert rows(evaluated_df, "doc_id", "compared", "kept") == [
        (0, True, False),
        (1, False, True),
        (2, False, True),
    ]


def test_empty_input_returns_no_rows(spark):
    assert evaluate_quality(documents(spark, [])).collect() == []


def test_quality_verdicts_query_agrees_with_labels(spark, training_dir):
    labeled_df = queries.quality_verdicts(spark, training_dir).join(
        read_table(spark, training_dir, "labels"), "doc_id"
    )
    confusion_matrix = row_multiset(
        labeled_df.filter("NOT base_failed"), "quality", "kept"
    )
    assert confusion_matrix[1, True] > 50 * confusion_matrix[1, False]
    assert confusion_matrix[0, False] > 5 * confusion_matrix[0, True]
