"""Tests for Block-Max WAND against exhaustive scoring and for detection of injected leaks. Benchmark items are synthetic."""

import numpy as np
import pytest

from registry_mart.llm import queries
from registry_mart.llm.bm25 import FULL_SCORE, Bm25Index
from registry_mart.llm.decontamination import (
    DecontaminationConfig,
    drop_contaminated,
    find_leaks,
)
from registry_mart.session import create_local_dataframe
from tests.llm.corpus import (
    documents,
    make_edge_case_documents,
    prose,
    with_conflicting_columns,
)
from tests.support.results import row_multiset, rows
from tests.support.runs import get_physical_plan
from tests.support.tables import read_table_rows


def benchmark(spark, *items):
    return create_local_dataframe(
        spark, items, "item_id bigint, question string, answer string"
    )


def get_leaked_item_ids(docs, items, config=DecontaminationConfig()) -> list[list[int]]:
    return [
        [leak.item_id for leak in row.leaks]
        for row in sorted(find_leaks(docs, items, config).collect())
    ]


@pytest.mark.parametrize("block_postings", [1, 4, 1000])
@pytest.mark.parametrize("least_share", [0.05, 0.3, 0.7])
def test_search_returns_exactly_the_items_above_threshold(block_postings, least_share):
    rng = np.random.default_rng(0)
    items = np.append(np.arange(150), rng.integers(0, 150, 1500))
    terms = rng.zipf(1.3, 1650) % 80
    term_freqs = np.zeros((150, 80))
    np.add.at(term_freqs, (items, terms), 1)
    doc_freqs = (term_freqs > 0).sum(axis=0)
    lengths = term_freqs.sum(axis=1, keepdims=True)
    weights = (
        np.log(1 + (150 - doc_freqs + 0.5) / (doc_freqs + 0.5))
        * term_freqs
        / (term_freqs + 0.3 + 0.9 * lengths / lengths.mean())
    )
    query_term_mask = rng.random((200, 80)) < rng.random((200, 1)) / 2
    scores = query_term_mask @ (weights / weights.sum(axis=1, keepdims=True)).T

    index = Bm25Index.build(items, terms.astype(np.uint64), 150, block_postings)
    query_ids, hashes = np.nonzero(query_term_mask)
    in_vocabulary, term_ids = index.look_up(hashes.astype(np.uint64))
    hits = index.search(query_ids[in_vocabulary], term_ids, least_share)
    assert sorted(hits[:, :2].tolist()) == np.argwhere(scores >= least_share).tolist()
    assert hits[:, 2] / FULL_SCORE == pytest.approx(scores[hits[:, 0], hits[:, 1]])


@pytest.mark.parametrize("index_bytes", [1 << 20, 4000], ids=["one index", "several"])
def test_finds_item_at_any_offset_in_document(spark, index_bytes):
    questions = [prose(1000 + i, 12 + i) for i in range(40)]
    texts = [
        f"{prose(i, i)} {questions[i % 40]} {prose(500 + i, 90)}" for i in range(160)
    ]
    items = benchmark(
        spark, *((i, question, None) for i, question in enumerate(questions))
    )
    actual = get_leaked_item_ids(
        documents(spark, [*texts, " ".join(questions)]),
        items,
        DecontaminationConfig(index_bytes=index_bytes),
    )
    assert actual == [*([i % 40] for i in range(160)), list(range(40))]


def test_verifies_both_question_and_answer(spark):
    question = prose(1, 40).split()
    reordered = [
        word for start in range(36, -1, -4) for word in question[start : start + 4]
    ]
    cases = {
        f"“{' '.join(question).upper()}”—Forty-two!": [7],
        " ".join(
            [*question[:20], "changed", *question[21:], prose(2, 500), "forty two"]
        ): [7],
        " ".join([*question, "forty three"]): [],
        " ".join([*question[:12], "forty two"]): [],
        " ".join([*reordered, "forty two"]): [],
    }
    items = benchmark(spark, (7, " ".join(question), "forty two"))
    assert get_leaked_item_ids(documents(spark, list(cases)), items) == list(
        cases.values()
    )


def test_handles_edge_case_documents_and_items(spark):
    docs = make_edge_case_documents(spark)
    edge_case_items = [
        (1, prose(1), None),
        (1, prose(1), ""),
        (None, None, prose(2)),
        (2, None, None),
        (3, "one", None),
    ]
    items = with_conflicting_columns(benchmark(spark, *edge_case_items))
    leaks_df = (
        find_leaks(docs, items).selectExpr("doc_id", "inline(leaks)").drop("score")
    )
    assert rows(leaks_df) == [
        (100, 1, 1.0, None),
        (100, 1, 1.0, None),
        (None, None, None, 1.0),
    ]
    assert row_multiset(drop_contaminated(docs, items)) == row_multiset(
        docs.filter("doc_id < 100 OR text IS NULL")
    )
    assert row_multiset(drop_contaminated(docs, benchmark(spark))) == row_multiset(docs)
    assert find_leaks(docs.limit(0), items).collect() == []


def test_plan_has_single_udf_pass_and_no_shuffle(spark):
    plan = get_physical_plan(
        drop_contaminated(documents(spark, ["a b"]), benchmark(spark, (1, "a b", None)))
    )
    assert plan.count(") ArrowEvalPython") == 1 and "Exchange" not in plan


def test_benchmark_leaks_query_flags_exactly_the_contaminated_documents(
    spark, training_dir
):
    items = [
        item["text"].casefold() for item in read_table_rows(training_dir, "benchmark")
    ]
    texts = {
        row["doc_id"]: row["text"].casefold()
        for row in read_table_rows(training_dir, "documents")
    }
    expected = sorted(
        (doc_id, any(item in text for item in items)) for doc_id, text in texts.items()
    )
    assert (
        rows(queries.benchmark_leaks(spark, training_dir), "doc_id", "contaminated")
        == expected
    )
