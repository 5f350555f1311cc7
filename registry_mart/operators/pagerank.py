"""Weighted PageRank, using one join and one aggregation per step.

Each step sets a node's score to 1 plus the contributions of its incoming edges. Normalized to sum to 1,
the fixed point equals the PageRank in which dangling nodes distribute their score uniformly over all
nodes (Del Corso, Gullí and Romani, "Fast PageRank computation via a sparse linear system").
"""

from itertools import combinations_with_replacement, pairwise

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from registry_mart.operators.groups import with_group_aggregates
from registry_mart.session import clone_session
from registry_mart.workspace import checkpoint, checkpoint_to_parquet

EDGES_PER_TASK = 1_000_000
STEPS_PER_PASS = 8
MAX_PASSES = 200

# Columns holding a node's score at the start of a pass and after each step in it.
STEP_SCORE_COLUMNS = [f"score_{step}" for step in range(STEPS_PER_PASS + 1)]


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-12
) -> DataFrame:
    """Compute ``(node, score)`` from materialized, deduplicated edges ``(src, dst, weight)``.

    Iteration stops when the L1 change in scores over one step is below ``tolerance``.
    """
    if not 0 <= damping < 1:
        raise ValueError(f"The damping is at least 0 and below 1, not {damping}")
    # Adaptive execution loses a checkpoint's partitioning. With it disabled, the edges are shuffled once,
    # and each step shuffles only one partial sum per task and node.
    conf_overrides = {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": str(2 + edges.count() // EDGES_PER_TASK),
    }
    transitions = checkpoint_to_parquet(
        _build_transitions(edges, damping),
        clone_session(edges.sparkSession, conf_overrides),
    )
    transitions = checkpoint(transitions.repartition("src").sortWithinPartitions("src"))
    return checkpoint_to_parquet(
        _iterate_until_converged(transitions.hint("merge"), damping, tolerance),
        edges.sparkSession,
    )


def _iterate_until_converged(
    transitions: DataFrame, damping: float, tolerance: float
) -> DataFrame:
    """Run multi-step passes, extrapolating after each while that beats the convergence bound of plain iteration."""
    scores = transitions.select(
        F.col("src").alias("node"), F.lit(1.0).alias(STEP_SCORE_COLUMNS[0])
    ).distinct()
    residual_bound = np.inf
    for _ in range(MAX_PASSES):
        for step in range(1, len(STEP_SCORE_COLUMNS)):
            scores = _power_iteration_step(scores, transitions, step)
        scores = checkpoint(scores)
        total, residual, *dot_products = _compute_convergence_stats(scores)
        if total is None or residual <= tolerance * total:
            return scores.select(
                "node", (F.col(STEP_SCORE_COLUMNS[-1]) / F.lit(total)).alias("score")
            )

        weights = (
            _compute_extrapolation_weights(dot_products)
            if residual <= residual_bound
            else {STEP_SCORE_COLUMNS[-1]: 1.0}
        )
        scores = scores.select(
            "node",
            sum(F.col(name) * weight for name, weight in weights.items()).alias(
                STEP_SCORE_COLUMNS[0]
            ),
        )
        residual_bound = min(residual_bound, residual) * damping**STEPS_PER_PASS
    raise RuntimeError(
        f"PageRank has not come within {tolerance} after {MAX_PASSES * STEPS_PER_PASS} steps"
    )


def _build_transitions(edges: DataFrame, damping: float) -> DataFrame:
    """Compute each edge's damped transition probability. Zero-weight self-loops retain every node across steps."""
    flow = (damping * F.col("weight") / F.col("outgoing")).alias("flow")
    transitions = with_group_aggregates(
        edges, ["src"], F.sum("weight").alias("outgoing")
    ).select("src", "dst", flow)
    nodes = edges.select(F.explode(F.array("src", "dst")).alias("src")).distinct()
    return transitions.unionByName(
        nodes.withColumns({"dst": F.col("src"), "flow": F.lit(0.0)})
    )


def _power_iteration_step(
    scores: DataFrame, transitions: DataFrame, step: int
) -> DataFrame:
    previous_scores = (
        F.expr(f"max({name}) FILTER (WHERE src = dst) AS {name}")
        for name in STEP_SCORE_COLUMNS[:step]
    )
    next_score = F.expr(
        f"1 + sum({STEP_SCORE_COLUMNS[step - 1]} * flow) AS {STEP_SCORE_COLUMNS[step]}"
    )
    return (
        scores.join(transitions, F.expr("node = src"))
        .groupBy(F.expr("dst AS node"))
        .agg(*previous_scores, next_score)
    )


def _compute_convergence_stats(scores: DataFrame) -> Row:
    """Return the total score, the L1 norm of the last step's delta, and the pairwise dot products of all deltas."""
    deltas = {
        f"change_{after}": F.col(after) - F.col(before)
        for before, after in pairwise(STEP_SCORE_COLUMNS)
    }
    dot_products = (
        f"sum({first} * {second})"
        for first, second in combinations_with_replacement(deltas, 2)
    )
    totals = (
        f"sum({STEP_SCORE_COLUMNS[-1]})",
        f"sum(abs(change_{STEP_SCORE_COLUMNS[-1]}))",
    )
    return scores.withColumns(deltas).selectExpr(*totals, *dot_products).first()


def _compute_extrapolation_weights(dot_products: list[float]) -> dict[str, float]:
    """Return the weights on a pass's scores that minimize the combined delta (reduced rank extrapolation)."""
    gram = np.zeros((STEPS_PER_PASS, STEPS_PER_PASS))
    upper_indices = np.triu_indices(STEPS_PER_PASS)
    gram[upper_indices] = gram.T[upper_indices] = dot_products
    weights = np.linalg.solve(
        gram / gram.trace() + 1e-15 * np.eye(STEPS_PER_PASS), np.ones(STEPS_PER_PASS)
    )
    return dict(zip(STEP_SCORE_COLUMNS[1:], (weights / weights.sum()).tolist()))
