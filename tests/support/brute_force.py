"""Brute-force reference implementations for logic that cannot be expressed in SQL."""

import re
from collections.abc import Iterable, Mapping
from decimal import Decimal
from functools import cache

import numpy as np

from registry_mart.schemas import REGISTRATION_REQUIRED
from tests.support.tables import read_table_rows

POINT = re.compile(r"POINT \((-?[0-9]+(?:\.[0-9]+)?) (-?[0-9]+(?:\.[0-9]+)?)\)")


def read_valid_registrations(data_dir: str) -> list[dict]:
    return [
        row
        for row in read_table_rows(data_dir, "registrations")
        if all(row[name] for name in REGISTRATION_REQUIRED)
    ]


def read_geolocated_registrations(data_dir: str) -> list[dict]:
    """Return registrations with valid coordinates, adding ``lon`` and ``lat`` as exact decimals."""
    matches = (
        (row, POINT.fullmatch(row["vehicle_location"] or ""))
        for row in read_table_rows(data_dir, "registrations")
    )
    points = (
        {**row, "lon": Decimal(match[1]), "lat": Decimal(match[2])}
        for row, match in matches
        if match
    )
    return [
        point
        for point in points
        if abs(point["lon"]) <= 180 and abs(point["lat"]) <= 90
    ]


@cache
def edit_distance(first: str, second: str) -> int:
    if not first or not second:
        return len(first) + len(second)
    substitution_cost = edit_distance(first[1:], second[1:]) + (first[0] != second[0])
    return min(
        substitution_cost,
        edit_distance(first[1:], second) + 1,
        edit_distance(first, second[1:]) + 1,
    )


def components(edges: Iterable[tuple]) -> list[set]:
    groups: list[set] = []
    for edge in map(set, edges):
        merged = edge.union(*(group for group in groups if group & edge))
        groups = [group for group in groups if not group & edge] + [merged]
    return groups


def pagerank(weights: Mapping[tuple, int], damping: float = 0.85) -> dict:
    """Compute PageRank by solving the linear system directly."""
    node_index = {
        node: i for i, node in enumerate({node for edge in weights for node in edge})
    }
    transitions = np.zeros((len(node_index), len(node_index)))
    for (source, target), weight in weights.items():
        transitions[node_index[target], node_index[source]] = weight
    transitions[:, ~transitions.any(axis=0)] = 1
    coefficients = np.eye(len(node_index)) - damping * transitions / transitions.sum(
        axis=0
    )
    return dict(
        zip(
            node_index,
            np.linalg.solve(
                coefficients, np.full(len(node_index), 1 - damping) / len(node_index)
            ),
        )
    )
