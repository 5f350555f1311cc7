"""Tests for MinHash sketches, similarity scores and near-duplicate clusters against brute-force references."""

from collections import Counter
from itertools import combinations, combinations_with_replacement
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from registry_mart import limits
from registry_mart.llm import queries
from registry_mart.llm.near_duplicates import (
    drop_near_duplicates,
    cluster_near_duplicates,
)
from registry_mart.llm.prob_minhash import Shingles
from registry_mart.llm.tiles import SimilarityConfig, narrow
from registry_mart.session import overridden
from tests.llm.corpus import documents, make_edge_case_documents, prose
from tests.support.brute_force import components
from tests.support.results import row_multiset, rows
from tests.support.tables import read_table_rows


def shingle_counts(text: str, length: int = 5) -> Counter:
    words = text.lower().encode().split()
    return Counter(
        tuple(words[start : start + length])
        for start in range(max(len(words) - length + 1, 1))
    )


def probability_jaccard(left: Counter, right: Counter) -> float:
    if left.keys().isdisjoint(right):
        return 0.0
    x, y = np.array([(left[shingle], right[shingle]) for shingle in left | right]).T
    count_pairs = Counter((left[shingle], right[shingle]) for shingle in left & right)
    return sum(
        frequency / np.maximum(x / left_count, y / right_count).sum()
        for (left_count, right_count), frequency in count_pairs.items()
    )


def brute_force_clusters(texts: list[str]) -> list[tuple[int, int]]:
    counts = list(map(shingle_counts, texts))
    pairs = combinations(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if probability_jaccard(counts[a], counts[b]) >= 0.8 - 1e-9
    ]
    clusters = components([*edges, *((doc_id, doc_id) for doc_id in range(len(texts)))])
    return sorted((doc_id, min(cluster)) for cluster in clusters for doc_id in cluster)


def apply_random_edits(text: str, num_edits: int, rng: Random) -> str:
    words = text.split()
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def test_sketch_estimates_and_upper_bounds_agree_with_exact_similarity():
    rng = Random(0)
    texts = [
        " ".join(rng.choices("abcdefg", [rng.random() ** 3 for _ in range(7)], k=60))
        for _ in range(12)
    ]
    shingles = Shingles.of(pa.array(texts), length=1)
    sketches = shingles.sketches(4096)
    for left, right in combinations(range(len(texts)), 2):
        exact = probability_jaccard(
            shingle_counts(texts[left], 1), shingle_counts(texts[right], 1)
        )
        assert shingles.similarity(left, right) == pytest.approx(exact)
        assert shingles.upper_bounds(left, np.array([right]))[0] >= exact - 1e-12
        assert np.mean(sketches[left] == sketches[right]) == pytest.approx(
            exact, abs=0.035
        )


def test_sketch_is_independent_of_other_texts_in_batch():
    texts = ["", "one word", prose(1, 30), prose(2, 5000)]
    unbatched_sketches = [
        Shingles.of(pa.array([text]), 5).sketches(512)[0] for text in texts
    ]
    assert np.array_equal(
        Shingles.of(pa.array(texts), 5).sketches(512), unbatched_sketches
    )


@pytest.mark.parametrize(
    "cell_slots", [256, 3], ids=["whole buckets", "crowded buckets"]
)
def test_clusters_match_brute_force(spark, cell_slots):
    rng = Random(0)
    edited_copies = [
        apply_random_edits(prose(1, 150), rng.randrange(6), rng) for _ in range(70)
    ]
    edit_chain = [prose(2, 100)]
    for _ in range(15):
        edit_chain.append(apply_random_edits(edit_chain[-1], 2, rng))
    near_misses = [f"{prose(3, 130)} {prose(100 + i, 15 + i % 4)}" for i in range(25)]
    near_misses += [
        f"{prose(30, 104)} {prose(200 + i, i and 20 + i % 8)}" for i in range(40)
    ]
    at_threshold = [" ".join(prose(4, 104).split()[:length]) for length in (104, 84)]
    repetitive = [
        "la " * 300 + prose(5, 20),
        "la " * 200 + prose(6, 20),
        prose(7).upper(),
        prose(7).replace(" ", "\n"),
    ]
    texts = edited_copies + edit_chain + near_misses + at_threshold + repetitive
    texts += [prose(8)] * 20 + list(map(prose, range(9, 30)))
    rng.shuffle(texts)

    no_broadcast_conf = {
        limits.BROADCAST_BYTES.setting: "0",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    with overridden(spark, no_broadcast_conf if cell_slots == 3 else {}):
        actual = rows(
            cluster_near_duplicates(
                documents(spark, texts), SimilarityConfig(cell_slots=cell_slots)
            )
        )
    assert actual == [
        (doc_id, cluster_id, doc_id == cluster_id)
        for doc_id, cluster_id in brute_force_clusters(texts)
    ]


def variant(number: int) -> str:
    """Return the base text with six words, twelve apart from a random offset, replaced from a pool shared by all variants."""
    words, rng = prose(0).split(), Random(number)
    for position in range(rng.randrange(10, 100), 200, 12)[:6]:
        words[position] = rng.choice("wxyz")
    return " ".join(words)


SKEWED_TEXT_GENERATORS = {
    "linked": lambda number: f"{prose(0, 195)} {prose(number + 1, 5)}",
    "near misses": lambda number: f"{prose(0, 174)} {prose(number + 1, 26)}",
    "template": lambda number: f"{prose(0, 150)} {prose(number + 1, 50)}",
    "recurring edits": variant,
}


@pytest.mark.parametrize("crowd", SKEWED_TEXT_GENERATORS)
def test_work_on_skewed_buckets_is_linear_with_or_without_duplicates(
    spark, monkeypatch, crowd
):
    row_counts = []

    def narrow_spy(tiles, config):
        row_counts.append(tiles.count())
        return narrow(tiles, config)

    monkeypatch.setattr("registry_mart.llm.near_duplicates.narrow", narrow_spy)
    texts = [SKEWED_TEXT_GENERATORS[crowd](i) for i in range(600)]
    clusters_df = cluster_near_duplicates(
        documents(spark, texts), SimilarityConfig(cell_slots=24)
    )

    shingle_sets = [set(map(hash, shingle_counts(text))) for text in texts]
    pairs = combinations_with_replacement(range(len(texts)), 2)
    edges = [
        (a, b)
        for a, b in pairs
        if 9 * len(shingle_sets[a] & shingle_sets[b])
        >= 4 * (len(shingle_sets[a]) + len(shingle_sets[b]))
    ]
    assert clusters_df.filter("kept").count() == len(components(edges))
    single_cell_count, remaining_tile_count = row_counts
    assert single_cell_count <= SimilarityConfig.bands * len(
        texts
    ) and remaining_tile_count < 4 * len(texts)


def test_edge_case_rows_deduplicate_to_one_per_cluster(spark):
    docs = make_edge_case_documents(spark)
    expected_clusters = [
        *enumerate([0, 0, 0, 3, 4, 5, 6, 7]),
        (100, 100),
        (100, 100),
        (None, None),
        (None, 0),
    ]
    assert row_multiset(cluster_near_duplicates(docs), "doc_id", "class_id") == Counter(
        expected_clusters
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert rows(deduplicated_df, "doc_id", "_key") == [
        (doc_id, "mine") for doc_id in (0, 3, 4, 5, 6, 7, 100, None)
    ]


def test_empty_input_returns_no_clusters(spark):
    assert cluster_near_duplicates(documents(spark, [])).collect() == []


def test_rejects_bands_exceeding_sketch_size():
    with pytest.raises(ValueError, match="bands"):
        SimilarityConfig(registers=64)


def test_duplicate_classes_query_matches_brute_force(spark, sample_dir):
    doc_rows = sorted(
        read_table_rows(sample_dir, "documents"), key=lambda row: row["doc_id"]
    )
    expected = [
        tuple(doc_rows[n]["doc_id"] for n in pair)
        for pair in brute_force_clusters([row["text"] for row in doc_rows])
    ]
    assert (
        rows(queries.duplicate_classes(spark, sample_dir), "doc_id", "class_id")
        == expected
    )
