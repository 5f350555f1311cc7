"""Tests that each pipeline stage affects only the records injected for it. The toxic text and password are synthetic."""

import pytest

import corpus_pipeline
from registry_mart.llm.tables import SCHEMAS
from registry_mart.session import create_local_dataframe
from registry_mart.sources.tables import table_path
from registry_mart.workspace import checkpoint_to_parquet
from tests.llm.corpus import documents, make_edge_case_documents, prose
from tests.support.results import rows

CLEAN_TEXTS = [prose(seed) for seed in range(100, 160)]
TOXIC_TEXTS = [
    f"{prose(seed, 40)} you stupid idiot {prose(seed + 100, 40)} moron"
    for seed in range(200, 230)
]
BENCHMARK_QUESTION = prose(400, 30)
INJECTED_BAD_TEXTS = [
    CLEAN_TEXTS[0],
    f"{CLEAN_TEXTS[1]} postscript",
    f"{prose(401)} {BENCHMARK_QUESTION}",
    f"{prose(402)} password=correcthorse",
]
TEXTS = CLEAN_TEXTS + TOXIC_TEXTS + INJECTED_BAD_TEXTS


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory) -> str:
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    dataframes = {
        "documents": documents(
            spark, TEXTS, source=["ab"[i % 2] for i in range(len(TEXTS))]
        ),
        "labels": create_local_dataframe(
            spark, [(n, 1, int(n >= 60)) for n in range(10, 85)], SCHEMAS["labels"]
        ),
        "benchmark": create_local_dataframe(
            spark, [(1, BENCHMARK_QUESTION)], SCHEMAS["benchmark"]
        ),
    }
    for name, df in dataframes.items():
        df.write.parquet(table_path(data_dir, name))
    return data_dir


def test_each_stage_affects_only_its_target_records(spark, tables):
    docs, affected_ids = spark.read.parquet(table_path(tables, "documents")), {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        output_df = checkpoint_to_parquet(stage(spark, docs, tables))
        assert output_df.dtypes == docs.dtypes
        affected_ids[name] = [
            doc_id for (doc_id,) in rows(docs.exceptAll(output_df), "doc_id")
        ]
        docs = output_df
    assert affected_ids.pop("toxicity") == list(range(60, 90))
    assert affected_ids == {
        "near_duplicates": [90, 91],
        "decontamination": [92],
        "secrets": [93],
    }
    redacted_text = f"{prose(402)} [REDACTED]"
    assert rows(docs.filter("doc_id = 93"), "text", "n_chars") == [
        (redacted_text, len(redacted_text))
    ]


def test_full_run_mixes_remaining_documents(spark, tables):
    mixed_rows = corpus_pipeline.run(spark, tables).collect()
    assert {row.doc_id for row in mixed_rows} == {*range(60), 93}
    assert sum(row.source == "a" for row in mixed_rows) == 60
    assert len(mixed_rows) in (91, 92)


@pytest.mark.parametrize("keep", ["true", "false"], ids=["odd", "empty"])
def test_every_stage_handles_edge_case_and_empty_input(spark, tables, keep):
    docs = make_edge_case_documents(spark).filter(keep)
    row_counts = []
    for _, stage in corpus_pipeline.STAGES:
        output_df = checkpoint_to_parquet(stage(spark, docs, tables))
        assert output_df.columns == docs.columns
        row_counts.append((docs := output_df).count())
    assert row_counts == (
        [12, 8, 8, 8, pytest.approx(12, abs=1)] if keep == "true" else [0] * 5
    )
