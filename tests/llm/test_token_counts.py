"""Tests that scanning token files for separators recovers document lengths regardless of block boundaries."""

from itertools import accumulate
from random import Random

import numpy as np
import pytest

from registry_mart.llm.token_counts import count_tokens, list_token_files
from registry_mart.session import create_local_dataframe
from tests.llm.corpus import with_conflicting_columns
from tests.support.results import rows

SEPARATOR_TOKEN_ID = 0x0101


def write_token_file(
    path, lengths: list[int], dtype: str = "<u2", rest: bytes = b""
) -> None:
    """Write a token file in which the separator's bytes also span adjacent tokens, to catch unaligned searches."""
    tokens = [
        token
        for length in lengths
        for token in [*([0x0100, 0x0001] * length)[:length], SEPARATOR_TOKEN_ID]
    ]
    path.write_bytes(np.array(tokens, dtype).tobytes() + rest)


@pytest.mark.parametrize(
    "dtype, block_tokens", [("<u2", 1), ("<u2", 7), (">u4", 64), ("<u2", 1 << 20)]
)
def test_counts_documents_spanning_block_boundaries(
    spark, tmp_path, dtype, block_tokens
):
    lengths = [0, 6, 0, 0, 1000, *Random(0).choices(range(30), k=100)]
    write_token_file(tmp_path / "an odd näme #1 100%.bin", lengths, dtype)
    counts_df = count_tokens(
        list_token_files(spark, str(tmp_path)), SEPARATOR_TOKEN_ID, dtype, block_tokens
    )
    start_offsets = accumulate((length + 1 for length in lengths), initial=0)
    assert rows(counts_df.drop("path")) == [
        (n, *extent, True) for n, extent in enumerate(zip(start_offsets, lengths))
    ]


def test_handles_truncated_empty_and_duplicate_files(spark, tmp_path):
    write_token_file(tmp_path / "a.bin", [2], rest=b"\x07\x00" * 9)
    write_token_file(tmp_path / "b.bin", [3], rest=b"\x01")
    write_token_file(tmp_path / "c.bin", [], rest=b"\x07\x00" * 8)
    write_token_file(tmp_path / "d.bin", [])
    file_rows = [(str(path), path.stat().st_size) for path in tmp_path.iterdir()]
    files_df = create_local_dataframe(
        spark,
        [*file_rows, *file_rows, (None, 4), ("gone", None)],
        "path string, length bigint",
    )
    actual = rows(
        count_tokens(
            with_conflicting_columns(files_df), SEPARATOR_TOKEN_ID, block_tokens=4
        )
    )
    assert [(row[0][-5], *row[1:]) for row in actual] == [
        ("a", 0, 0, 2, True),
        ("a", 1, 3, 9, False),
        ("b", 0, 0, 3, True),
        ("b", 1, 4, 1, False),
        ("c", 0, 0, 8, False),
    ]


def test_empty_directory_returns_no_rows(spark, tmp_path):
    assert (
        count_tokens(
            list_token_files(spark, str(tmp_path)), SEPARATOR_TOKEN_ID
        ).collect()
        == []
    )


def test_rejects_separator_outside_dtype_range(spark, tmp_path):
    with pytest.raises(ValueError, match="70000"):
        count_tokens(list_token_files(spark, str(tmp_path)), 70_000)
