"""Tests for per-source targets against iterative redistribution, and for the guarantees of systematic sampling."""

import math
from collections import Counter, defaultdict
from itertools import cycle
from random import Random

import pytest

from registry_mart.llm import queries
from registry_mart.llm.mixing import (
    MixBudget,
    assign_cyclic_weights,
    mix_sources,
    plan_mix,
)
from registry_mart.session import create_local_dataframe, overridden
from tests.llm.corpus import documents, make_edge_case_documents
from tests.support.results import row_multiset, rows
from tests.support.tables import read_table_rows


def compute_expected_targets(sizes: dict) -> dict:
    weights = dict(
        zip(
            sorted(sizes, key=lambda source: (source is None, source)), cycle([3, 1, 2])
        )
    )
    capped = {}
    while True:
        uncapped = sizes.keys() - capped.keys()
        budget_per_weight = (1.5 * sum(sizes.values()) - sum(capped.values())) / sum(
            weights[source] for source in uncapped
        )
        newly_capped = {
            source: 2 * sizes[source]
            for source in uncapped
            if budget_per_weight * weights[source] > 2 * sizes[source]
        }
        if not newly_capped:
            return capped | {
                source: budget_per_weight * weights[source] for source in uncapped
            }
        capped |= newly_capped


def assert_plan_matches_targets(plan: list) -> None:
    rows_by_source = defaultdict(list)
    for row in plan:
        rows_by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in rows_by_source.items()
    }
    for source, target in compute_expected_targets(sizes).items():
        source_rows, expected_copies = rows_by_source[source], target / max(
            sizes[source], 1
        )
        assert all(
            (row.source_size, row.target) == (sizes[source], pytest.approx(target))
            for row in source_rows
        )
        assert {row.copies for row in source_rows} <= {
            math.floor(expected_copies),
            math.ceil(expected_copies),
        }
        assert (
            abs(
                sum(row.copies for row in source_rows)
                - expected_copies * len(source_rows)
            )
            < 1 + 1e-6
        )
        assert abs(sum(row.copies * row.size for row in source_rows) - target) <= max(
            row.size for row in source_rows
        )


@pytest.fixture(scope="module")
def corpus(spark):
    rng = Random(0)
    sources = rng.choices(
        ["hot", "Z", "a", "é", "😀", "\uffff", "", None],
        [40, 1, 9, 20, 3, 12, 6, 9],
        k=3000,
    )
    return documents(
        spark,
        ["word " * int(rng.lognormvariate(3, 1)) for _ in sources],
        source=sources,
    )


def test_each_source_is_within_one_document_of_target(corpus):
    assert_plan_matches_targets(
        plan_mix(corpus, assign_cyclic_weights(corpus)).collect()
    )


def test_sample_depends_on_seed_but_not_partitioning(spark, corpus):
    def draw_sample(docs, seed: int = 0):
        return rows(
            plan_mix(docs, assign_cyclic_weights(docs), MixBudget(seed=seed)),
            "doc_id",
            "copies",
        )

    many_partitions_conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.shuffle.partitions": "23",
    }
    with overridden(spark, many_partitions_conf):
        repartitioned_sample = draw_sample(corpus.repartition(5))
    assert repartitioned_sample == draw_sample(corpus) != draw_sample(corpus, seed=1)


def test_excludes_sources_with_zero_or_missing_weight(spark):
    docs = documents(spark, ["one two"] * 3, source=["a", "b", "c"])
    weights = create_local_dataframe(
        spark, [("a", 1), ("a", 2), ("b", 0), ("z", 5)], "source string, weight int"
    )
    mixed_df = mix_sources(docs, weights, MixBudget(share=1, most_copies=5))
    assert rows(mixed_df, "doc_id", "copy") == [(0, 1), (0, 2), (0, 3)]


def test_edge_case_rows_are_emitted_as_planned(spark):
    docs = make_edge_case_documents(spark)
    plan = plan_mix(docs, assign_cyclic_weights(docs)).collect()
    assert len(plan) == docs.count() - 1
    assert_plan_matches_targets(plan)
    mixed_df = mix_sources(docs, assign_cyclic_weights(docs))
    assert mixed_df.columns == docs.columns
    assert row_multiset(mixed_df, "doc_id", "_key") == Counter(
        (row.doc_id, "mine") for row in plan for _ in range(row.copies)
    )


@pytest.mark.parametrize("texts", [[], [None, ""]], ids=["no rows", "no words"])
def test_empty_corpus_returns_no_rows(spark, texts):
    docs = documents(spark, texts)
    assert mix_sources(docs, assign_cyclic_weights(docs)).collect() == []


def test_source_mix_query_covers_every_document(spark, training_dir):
    report = queries.source_mix(spark, training_dir).collect()
    sizes = [
        (row["doc_id"], len(row["text"].encode().split()))
        for row in read_table_rows(training_dir, "documents")
    ]
    assert sorted(row[:2] for row in report) == sorted(sizes)
    assert all(row.taken == row.size * row.copies for row in report)
    assert_plan_matches_targets(report)
