"""End-to-end CLI tests, from argument parsing to written output."""

import pytest

from registry_mart.llm.__main__ import main
from tests.support.results import rows


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(
        "registry_mart.llm.__main__.build_session", lambda master: spark
    )


def test_writes_report_to_output_path(spark, tmp_path, sample_dir):
    main(["page_texts", "--tables", sample_dir, "--output", f"{tmp_path}/out"])
    assert (
        spark.read.parquet(f"{tmp_path}/out").count()
        == spark.read.parquet(f"{sample_dir}/pages.parquet").count()
    )


def test_counts_tokens_in_binary_files(spark, tmp_path):
    (tmp_path / "tokens.bin").write_bytes(bytes([5, 6, 0, 7, 0]))
    main(
        f"token_counts --files {tmp_path} --separator 0 --dtype u1 --output {tmp_path}/out".split()
    )
    assert rows(spark.read.parquet(f"{tmp_path}/out"), "number", "n_tokens") == [
        (0, 2),
        (1, 1),
    ]
