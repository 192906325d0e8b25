"""Tests for block-based label propagation."""

from collections import Counter

from linkloom.operators.graph.label_propagation import propagate_labels
from tests import brute_force
from tests.support import as_dict, make_clustered_edges, make_edges_df


def test_labels_follow_weighted_vote_without_row_based_passes(spark, in_blocks, passes):
    adjacency = brute_force.build_adjacency(make_clustered_edges(), [7000])
    labels = {vertex: vertex for vertex in adjacency}

    def select_label(vertex):
        votes = Counter()
        for neighbour in adjacency[vertex].keys() - {vertex}:
            votes[labels[neighbour]] += adjacency[vertex][neighbour]
        return max(
            votes, key=lambda label: (votes[label], label), default=labels[vertex]
        )

    for _ in range(6):
        labels = {vertex: select_label(vertex) for vertex in adjacency}

    isolated_df = spark.range(7000, 7001).toDF("vertex_id")
    assert (
        as_dict(
            propagate_labels(
                make_edges_df(spark, make_clustered_edges()), isolated_df, 6
            )
        )
        == labels
    )
    assert not passes
