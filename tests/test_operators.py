"""Tests for the generic operators on edge cases and against brute-force reference implementations."""

import math
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import accumulate, product
from random import Random

import pytest
from pyspark.sql import functions as F

from registry_mart import limits
from registry_mart.operators import relational
from registry_mart.operators.components import connected_components, star_components
from registry_mart.operators.edit_distance import edit_distance_join
from registry_mart.operators.groups import (
    top_items_with_share,
    most_frequent,
    with_group_aggregates,
)
from registry_mart.operators.joins import prepare_lookup
from registry_mart.operators.pagerank import pagerank
from registry_mart.operators.quantiles import exact_quantiles
from registry_mart.operators.sequences import find_hot_keys, apply_ordered_window
from registry_mart.session import create_local_dataframe, overridden
from tests.support import brute_force
from tests.support.results import row_multiset, rows
from tests.support.runs import get_physical_plan


def test_not_null_and_any_null_filters_are_complementary(spark):
    df = create_local_dataframe(
        spark,
        [("a", 1), (" ", 0), ("", 1), (None, 1), ("a", None)],
        "name string, size int",
    )
    assert rows(relational.require_not_null(df, df.columns)) == [(" ", 0), ("a", 1)]
    assert rows(relational.any_null_rows(df, df.columns)) == [
        ("", 1),
        ("a", None),
        (None, 1),
    ]
    assert relational.any_null_rows(df, []).isEmpty()


def test_select_rename_handles_special_characters_in_column_names(spark):
    df = create_local_dataframe(
        spark, [("v", "d", "t")], "a string, b string, c string"
    ).toDF("VIN (1-10)", "a.b", "x`y")
    renamed_df = relational.select_rename(
        df, {"vin": "VIN (1-10)", "dotted": "a.b", "ticked": "x`y", "one": F.lit(1)}
    )
    assert renamed_df.first().asDict() == {
        "vin": "v",
        "dotted": "d",
        "ticked": "t",
        "one": 1,
    }


def test_drop_columns_is_case_insensitive(spark):
    with overridden(spark, {"spark.sql.caseSensitive": "true"}):
        df = create_local_dataframe(spark, [], "state string, code string")
        assert relational.drop_columns(df, ["STATE", "STATE", "absent"]).columns == [
            "code"
        ]


def test_global_sum_does_not_overflow_bigint(spark):
    df = create_local_dataframe(
        spark, [(2**63 - 1,), (2**63 - 1,), (None,)], "n bigint"
    )
    assert relational.global_sum(df, "n").first().total == 2**64 - 2


@pytest.mark.parametrize(
    "shares",
    [
        {30: 0.1, 50: 0.2, 19_920: 99.6, None: None},
        {5: None, -5: None},
        {101: 10100.0, -100: -10000.0},
    ],
)
def test_share_of_total(spark, shares):
    df = create_local_dataframe(spark, [(value,) for value in shares], "n bigint")
    assert dict(relational.share_of_total(df, "n", out="share").collect()) == shares


def test_ties_are_ordered_by_key_with_nulls_last(spark):
    cities = create_local_dataframe(
        spark, [(city,) for city in ["b", None, "z", "a", "z"]], "city string"
    )
    counts = relational.group_count(cities, ["city"])
    assert [
        row.city for row in relational.order_by_count(counts, ["city"]).collect()
    ] == ["z", "a", "b", None]
    top_cities = relational.order_by_count(counts, ["city"], limit=2)
    assert [row.city for row in top_cities.collect()] == ["z", "a"]
    assert "TakeOrderedAndProject" in get_physical_plan(top_cities)


def test_null_key_forms_its_own_group(spark):
    data = [(None, "a", 1), (None, "b", 3), ("g", None, 9), ("g", "c", 1)]
    df = create_local_dataframe(spark, data, "g string, v string, n int")
    totals = with_group_aggregates(
        df, ["g"], F.sum("n").alias("total"), most_frequent("v", "n").alias("top")
    )
    assert set(rows(totals, "g", "total", "top")) == {(None, 4, "b"), ("g", 10, "c")}
    assert rows(top_items_with_share(df, ["g"], ["v"], "n", 1)) == [
        ("g", 1, None, 9, 0.9),
        (None, 1, "b", 3, 0.75),
    ]


@pytest.mark.parametrize(
    "count, text, join",
    [
        (10, "x", "BroadcastHashJoin"),
        (10, "x" * 1000, "SortMergeJoin"),
        (1000, "", "SortMergeJoin"),
    ],
)
def test_lookup_is_broadcast_only_when_measured_size_is_within_threshold(
    spark, count, text, join
):
    with overridden(spark, {limits.BROADCAST_BYTES.setting: "5000"}):
        lookup_df = prepare_lookup(spark.range(count).withColumn("text", F.lit(text)))
    joined_df = spark.range(2000).join(lookup_df, "id")
    assert join in get_physical_plan(joined_df)
    assert joined_df.count() == count


@pytest.mark.parametrize(
    "bucket_width, hot_key_rows",
    [(1, "1000"), (7, "1000"), (10_000, "1000"), (10_000, "10")],
)
def test_quantiles_are_exact_for_any_bucket_width(spark, bucket_width, hot_key_rows):
    rng = Random(0)
    groups = {
        "hot": [5] * 300 + [-40, 90],
        "single": [3],
        None: [rng.randint(-99, 99) for _ in range(70)],
    }
    quantiles = {"p10": Fraction(1, 10), "p50": Fraction(1, 2), "top": Fraction(1)}
    data = [(key, value) for key, values in groups.items() for value in [*values, None]]
    with overridden(spark, {limits.HOT_KEY_ROWS.setting: hot_key_rows}):
        actual_df = exact_quantiles(
            create_local_dataframe(spark, data, "key string, v int"),
            ["key"],
            "v",
            quantiles,
            bucket_width,
        )
    assert row_multiset(actual_df) == Counter(
        (
            key,
            len(values),
            *(
                sorted(values)[math.ceil(q * len(values)) - 1]
                for q in quantiles.values()
            ),
        )
        for key, values in groups.items()
    )


@pytest.mark.parametrize("hot_key_rows, hot", [(10_000, []), (50, [0])])
def test_ordered_window_results_match_with_and_without_hot_key_splitting(
    spark, hot_key_rows, hot
):
    rng = Random(0)
    series = {
        key: [rng.choice([None, 1, 2]) for _ in range(size)]
        for key, size in enumerate([400, 1, 20])
    }
    data = [
        (key, step, value)
        for key, values in series.items()
        for step, value in enumerate(values)
    ]
    df = create_local_dataframe(
        spark, rng.sample(data, len(data)), "key int, step int, v int"
    )

    def add_window_columns(part_df, window):
        part_df = window.following(
            window.previous(part_df, "before", F.col("v")), "after", F.col("v")
        )
        return window.running_sum(part_df, "so_far", F.zeroifnull("v"))

    with overridden(spark, {limits.HOT_KEY_ROWS.setting: str(hot_key_rows)}):
        assert find_hot_keys(df, "key") == hot
        actual = rows(
            apply_ordered_window(df, "key", ["step"], add_window_columns),
            "key",
            "step",
            "before",
            "after",
            "so_far",
        )
    assert actual == [
        (key, step, *window_values)
        for key, values in series.items()
        for step, window_values in enumerate(
            zip(
                [None, *values], [*values[1:], None], accumulate(v or 0 for v in values)
            )
        )
    ]


@pytest.mark.parametrize("task_edges", [1_000_000, 8])
@pytest.mark.parametrize("components", [connected_components, star_components])
def test_connected_components_match_brute_force_on_chain_star_and_random_graphs(
    spark, task_edges, components
):
    rng = Random(0)
    graphs = {
        "chain": [(node, node + 1) for node in range(120)],
        "star": [(0, node) for node in range(60)],
        "random": [(rng.randrange(150), rng.randrange(150)) for _ in range(90)],
    }
    data = [(block, *edge) for block, edges in graphs.items() for edge in edges]
    with overridden(spark, {limits.TASK_GRAPH_EDGES.setting: str(task_edges)}):
        labels = components(
            create_local_dataframe(spark, data, "block string, src int, dst int")
        ).collect()
    nodes_by_component = defaultdict(list)
    for label in labels:
        nodes_by_component[label.block, label.component].append(label.node)
    assert sorted(
        (block, sorted(nodes)) for (block, _), nodes in nodes_by_component.items()
    ) == sorted(
        (block, sorted(nodes))
        for block, edges in graphs.items()
        for nodes in brute_force.components(edges)
    )


@pytest.mark.parametrize("max_edits", [0, 1, 2, 3])
def test_edit_distance_join_finds_all_pairs_within_max_edits(spark, max_edits):
    texts = [
        "".join(letters)
        for length in range(7)
        for letters in product("a😀", repeat=length)
    ]
    probes_df = create_local_dataframe(
        spark, [(text,) for text in texts], "probe string"
    )
    matches_df = edit_distance_join(
        probes_df, probes_df.toDF("target"), "probe", "target", max_edits
    )
    pairs = (
        (probe, target, brute_force.edit_distance(probe, target))
        for probe, target in product(texts, repeat=2)
    )
    assert row_multiset(matches_df, "probe", "target", "edits") == Counter(
        pair for pair in pairs if pair[2] <= max_edits
    )


@pytest.mark.parametrize(
    "weights",
    [
        {(0, 1): 1},
        {(0, 1): 1, (1, 0): 5, (1, 1): 2},
        {(0, 15): 3, **{(node, (node + 1) % 30): 1 for node in range(30)}},
    ],
    ids=["dead_end", "loop", "slow_ring"],
)
def test_pagerank_matches_reference_solution(spark, weights):
    edges = create_local_dataframe(
        spark,
        [(*edge, weight) for edge, weight in weights.items()],
        "src int, dst int, weight int",
    )
    ranks = dict(pagerank(edges, damping=0.6).collect())
    assert ranks == pytest.approx(brute_force.pagerank(weights, damping=0.6), abs=1e-11)
