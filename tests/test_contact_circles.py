"""Tests for per-task pruning of contact candidates, with features checked against brute force."""

import math
from collections import Counter
from functools import partial

import pytest

from linkloom.operators.learning import circles, contacts
from tests.support import make_clustered_edges, make_edges_df


def test_tasks_emit_only_top_candidates_with_complete_features(
    spark, in_blocks, monkeypatch
):
    monkeypatch.setattr(circles, "_PART_ROWS", 500)
    edges = {
        (min(a, b), max(a, b)): weight
        for a, b, weight in make_clustered_edges()
        if a != b
    }
    edges_df = make_edges_df(spark, [(*pair, weight) for pair, weight in edges.items()])
    graph = contacts._ContactGraph.build(edges_df, hub_neighbours=9)
    positions = {row.vertex_id: row.position for row in graph.ranking.collect()}
    adjacency = {position: Counter() for position in positions.values()}
    for (a, b), weight in edges.items():
        adjacency[positions[a]][positions[b]] = adjacency[positions[b]][
            positions[a]
        ] = weight

    def compute_closeness(a, b):
        return sum(
            adjacency[a][via] * adjacency[b][via] / adjacency[via].total()
            for via in adjacency[a]
        )

    rows = contacts._generate_candidates(
        graph, partial(contacts._filter_top_candidates, (0, 0, 1, 0))
    ).collect()
    for a, b, *features, _, _ in rows:
        common_neighbours = adjacency[a].keys() & adjacency[b].keys()
        allocation = sum(1 / len(adjacency[via]) for via in common_neighbours)
        assert b not in {a, *adjacency[a]}
        assert features == pytest.approx(
            [
                len(common_neighbours),
                allocation,
                compute_closeness(a, b),
                len(adjacency[b]),
            ]
        )
    for a, neighbours in adjacency.items():
        candidates = {
            b for via in neighbours if len(adjacency[via]) <= 9 for b in adjacency[via]
        } - {a, *neighbours}
        max_closeness = max((compute_closeness(a, b) for b in candidates), default=0)
        assert (
            max(row.closeness for row in rows if row.src == a) >= max_closeness - 1e-12
        )
    assert sum(min(row[:2]) >= graph.ranks.busy for row in rows) < 2 * len(adjacency)
