"""Tests for the boosted trees, calibration and held-out predictions of the toxicity model. All toxic text is synthetic."""

from random import Random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from registry_mart.llm import queries
from registry_mart.llm.boosting import fit_isotonic, fit_trees
from registry_mart.llm.toxicity import drop_toxic, score_toxicity, train_toxicity
from registry_mart.llm.toxicity_features import FEATURES, dense_features
from registry_mart.session import create_local_dataframe
from registry_mart.sources.tables import table_path
from tests.llm.corpus import documents, make_edge_case_documents, prose
from tests.support.results import row_multiset, rows
from tests.support.tables import read_table_rows


def labels(spark, *label_rows):
    return create_local_dataframe(spark, label_rows, "doc_id bigint, toxic int")


def test_trees_learn_feature_interaction():
    features = np.random.default_rng(0).random((3000, 3))
    y_true = ((features[:, 0] > 0.6) & (features[:, 1] < 0.5)) | (features[:, 0] < 0.1)
    trees = fit_trees(features[:2000], y_true[:2000].astype(float))
    assert np.mean((trees.margins(features[2000:]) > 0) == y_true[2000:]) > 0.96


def test_isotonic_calibration_is_optimal_monotonic_fit():
    rng = np.random.default_rng(0)
    margins = rng.integers(0, 12, 200)
    y_true = (rng.random(200) < margins / 12).astype(float)

    def mean_label(low: int, high: int) -> float:
        return y_true[(margins >= low) & (margins <= high)].mean()

    expected = [
        max(min(mean_label(low, high) for high in range(i, 12)) for low in range(i + 1))
        for i in range(12)
    ]
    assert fit_isotonic(margins, y_true)(np.arange(12)) == pytest.approx(expected)


def test_dense_features_for_short_text():
    text = "YOU are an 1d10t, a zorgle! one two three four five six moron$$$"
    features = dense_features(pa.array(["you", text, "idiot"]), [["zorg-"]])[:, 0]
    assert dict(zip(FEATURES, features[1])) == pytest.approx(
        {
            "lexicon_density": 3 / 13,
            "lexicon_hits": 3,
            "most_hits_in_a_passage": 3,
            "insult_density": 2 / 13,
            "learned_word_density": 0,
            "learned_stem_density": 1 / 13,
            "second_person_density": 1 / 13,
            "hits_near_second_person": 2,
            "capital_rate": 3 / (len(text) + 1),
            "exclamation_rate": 1 / (len(text) + 1),
            "punctuation_rate": 5 / (len(text) + 1),
            "obfuscation_rate": 1 / 13,
        }
    )


def test_learns_new_toxic_stem_and_generalizes_to_unseen_suffixes(spark):
    def make_text(doc_id: int) -> str:
        words = prose(doc_id, 120).split()
        rng = Random(doc_id)
        for _ in range(4 * (doc_id % 5 == 0)):
            words.insert(
                rng.randrange(len(words)),
                "zorg" + "".join(rng.choices("aeiklmnt", k=4)),
            )
        return " ".join(words)

    docs = documents(spark, [make_text(doc_id) for doc_id in range(400)])
    model = train_toxicity(
        docs, labels(spark, *((doc_id, int(doc_id % 5 == 0)) for doc_id in range(300)))
    )
    assert "zorg-" in model.lexicon
    assert rows(drop_toxic(docs.filter("doc_id >= 300"), model), "doc_id") == [
        (n,) for n in range(300, 400) if n % 5
    ]


@pytest.mark.parametrize(
    "marks, lowest, highest",
    [
        ([], 0, 0),
        ([(3, 1), (100, 0), (100, 1), (None, 0), (4, None), (999, 0)], 1, 1),
        ([(doc_id, doc_id % 2) for doc_id in range(8)], 0, 1),
    ],
    ids=["no labels", "one class", "both"],
)
def test_handles_edge_case_documents_and_labels(spark, marks, lowest, highest):
    docs = make_edge_case_documents(spark)
    model = train_toxicity(docs, labels(spark, *marks))
    scores = {row.text: row.toxicity for row in score_toxicity(docs, model).collect()}
    assert (
        all(lowest <= score <= highest for score in scores.values())
        and scores[None] == scores[""]
    )
    assert row_multiset(drop_toxic(docs, model, rejected_from=1.1)) == row_multiset(
        docs
    )
    assert score_toxicity(docs.limit(0), model).collect() == []


def test_predicts_held_out_labels_without_leakage(spark, training_dir, tmp_path):
    scores = rows(queries.toxicity_scores(spark, training_dir))
    held_out = {
        doc_id: predicted for doc_id, is_held_out, _, predicted in scores if is_held_out
    }
    label_rows = read_table_rows(training_dir, "labels")
    outcomes = [
        (row["toxic"], held_out[row["doc_id"]])
        for row in label_rows
        if row["doc_id"] in held_out
    ]
    assert outcomes.count((1, 1)) > outcomes.count((1, 0)) + outcomes.count((0, 1))

    flipped = [
        row | {"toxic": 1 - row["toxic"]} if row["doc_id"] in held_out else row
        for row in label_rows
    ]
    for name, table_rows in (
        ("labels", flipped),
        ("documents", read_table_rows(training_dir, "documents")),
    ):
        schema = pq.read_schema(table_path(training_dir, name))
        pq.write_table(
            pa.Table.from_pylist(table_rows, schema), table_path(str(tmp_path), name)
        )
    assert rows(queries.toxicity_scores(spark, str(tmp_path))) == scores
