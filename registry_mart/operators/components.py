"""Connected components.

A graph is a DataFrame of undirected edges ``(block, src, dst)``. Each block is an independent graph.
The result has one ``(block, node, component)`` row per node, where ``component`` is a representative
node of the component.
"""

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from registry_mart.limits import TASK_GRAPH_EDGES
from registry_mart.operators.kernels import component_roots
from registry_mart.workspace import checkpoint


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the connected components in blocks of any size.

    While any block has too many edges for one task, the graph is contracted by mapping each node to the
    neighbour with the smallest hash. Each round removes a constant fraction of the nodes, regardless of
    graph topology (Bögeholz, Brand and Todor, "In-database connected component analysis").
    """
    max_edges = TASK_GRAPH_EDGES.of(edges.sparkSession)
    edges = checkpoint(edges)
    contractions = []
    while _max_block_size(edges) > max_edges:
        leaders = checkpoint(_select_leaders(edges, seed=len(contractions)))
        edges = checkpoint(_contract_edges(edges, leaders))
        contractions.append(leaders)

    labels = label_components_by_block(edges)
    for leaders in reversed(contractions):
        labels = _propagate_labels(labels, leaders)
    return labels


def star_components(edges: DataFrame) -> DataFrame:
    """Label the components of a graph in which most nodes are adjacent to their component's smallest node.

    A single contraction resolves those nodes. Only the remaining edges go through :func:`connected_components`.
    """
    edges = checkpoint(edges)
    leaders = checkpoint(_select_leaders(edges, seed=None))
    return _propagate_labels(
        connected_components(_contract_edges(edges, leaders)), leaders
    )


def label_components_by_block(edges: DataFrame) -> DataFrame:
    """Label the connected components in blocks that are known to fit in a single task."""

    def label_block(pdf: pd.DataFrame) -> pd.DataFrame:
        node_indices, nodes = pd.factorize(
            pd.concat([pdf["src"], pdf["dst"]]), sort=True
        )
        roots = component_roots(
            node_indices[: len(pdf)], node_indices[len(pdf) :], len(nodes)
        )
        return pd.DataFrame(
            {"block": pdf["block"].iloc[0], "node": nodes, "component": nodes[roots]}
        )

    dtypes = dict(edges.dtypes)
    schema = f"block {dtypes['block']}, node {dtypes['src']}, component {dtypes['src']}"
    return (
        edges.select("block", "src", "dst")
        .groupBy("block")
        .applyInPandas(label_block, schema)
    )


def _max_block_size(edges: DataFrame) -> int:
    return edges.groupBy("block").count().agg(F.max("count")).first()[0] or 0


def _select_leaders(edges: DataFrame, seed: int | None) -> DataFrame:
    """Map each node to the minimum of itself and its neighbours, by seeded hash or by value if ``seed`` is None."""
    ranks = {
        endpoint: F.col(endpoint) if seed is None else F.xxhash64(endpoint, F.lit(seed))
        for endpoint in ("src", "dst")
    }
    endpoints = [
        F.struct(rank.alias("rank"), F.col(endpoint).alias("node"))
        for endpoint, rank in ranks.items()
    ]
    candidates = edges.select(
        "block",
        F.explode(F.array("src", "dst")).alias("node"),
        F.least(*endpoints).alias("to"),
    )
    return candidates.groupBy("block", "node").agg(F.min("to")["node"].alias("leader"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("src", "dst"):
        edges = edges.join(
            leaders.withColumnRenamed("node", endpoint), ["block", endpoint]
        )
        edges = edges.drop(endpoint).withColumnRenamed("leader", endpoint)
    non_loop_edges = edges.where(F.col("src") != F.col("dst"))
    sorted_endpoints = F.least("src", "dst").alias("src"), F.greatest(
        "src", "dst"
    ).alias("dst")
    return non_loop_edges.select("block", *sorted_endpoints).distinct()


def _propagate_labels(labels: DataFrame, leaders: DataFrame) -> DataFrame:
    labels = leaders.join(
        labels.withColumnRenamed("node", "leader"), ["block", "leader"], "left"
    )
    return labels.select(
        "block", "node", F.coalesce("component", "leader").alias("component")
    )
