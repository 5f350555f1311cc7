"""Tests that the vectorized tokenization routines match plain Python implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from registry_mart.llm.frames import bounded_sample, digest, map_texts
from registry_mart.llm.words import Words, chunk_texts
from tests.support.results import rows

TEXTS_STRATEGY = st.lists(
    st.text("ab \n\t\x00é😀\u00a0", max_size=30), min_size=2, max_size=6
)


@given(TEXTS_STRATEGY)
@settings(deadline=None, database=None)
def test_tokens_offsets_and_hashes_match_regex_tokenizer(texts):
    words = Words.split(pa.array(texts).slice(1))
    matches_per_text = [list(re.finditer(r"[^ \t-\r]+", text)) for text in texts[1:]]
    expected = [match[0] for matches in matches_per_text for match in matches]
    assert words.strings().to_pylist() == expected
    assert words.counts.tolist() == [len(matches) for matches in matches_per_text]
    assert words.code_points(words.ends).tolist() == [
        match.end() for matches in matches_per_text for match in matches
    ]
    hashes = words.hashes()
    assert np.equal.outer(hashes, hashes).tolist() == [
        [left == right for right in expected] for left in expected
    ]


@given(TEXTS_STRATEGY)
@settings(deadline=None, database=None)
def test_chunks_preserve_texts_and_respect_size_limits(texts):
    chunks = [
        chunk.to_pylist()
        for chunk in chunk_texts(pa.array(texts), most_bytes=20, most_rows=3)
    ]
    assert [text for chunk in chunks for text in chunk] == texts
    assert all(
        len(chunk) == 1 or (len(chunk) <= 3 and len("".join(chunk).encode()) <= 20)
        for chunk in chunks
    )


def test_invalid_utf8_bytes_are_replaced(spark):
    invalid_df = spark.sql("SELECT string(X'61FF62') AS text")
    assert rows(
        invalid_df.select(map_texts(lambda texts: texts, "string").alias("text"))
    ) == [("a\ufffdb",)]


def test_digest_distinguishes_nulls_and_column_boundaries(spark):
    pairs = spark.sql(
        "VALUES ('ab', ''), ('a', 'b'), ('ab', NULL), (NULL, 'ab'), ('ab', 'null')"
    )
    assert pairs.select(digest("col1", "col2")).distinct().count() == 5


def test_bounded_sample_is_independent_of_partitioning(spark):
    samples = [
        rows(bounded_sample(spark.range(0, 5000, 1, num_partitions), 40, "id"))
        for num_partitions in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 40
