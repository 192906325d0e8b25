"""Tests that Louvain on large graphs avoids shuffling or storing data its blocks already hold."""

from dataclasses import replace

import pytest

from linkloom.operators.graph import block_moves, weighted_graph
from linkloom.operators.graph.blocks import Blocks
from linkloom.operators.graph.cycles import build_initial_state
from linkloom.operators.graph.weighted_graph import WeightedGraph
from linkloom.sources.scratch import snapshot
from tests import brute_force
from tests.support import make_clustered_edges, make_edges_df, collect_rows

EDGES = [*make_clustered_edges(), (8000, 8000, 5), (8001, 8001, 1), (8001, 8002, 9)]
ADJACENCY = brute_force.build_adjacency(EDGES, [7000])
LABELS_SCHEMA = "vertex_id BIGINT, community BIGINT"


@pytest.fixture
def graph(spark, in_blocks):
    """Build a multi-block graph with hubs, self-loops and an isolated vertex."""
    return WeightedGraph.build(
        make_edges_df(spark, EDGES), spark.sql("SELECT 7000L AS vertex_id")
    )


@pytest.fixture
def dealt(monkeypatch):
    """Capture the input rows and output messages of the latest ``Blocks.deal`` call per topic."""
    calls_by_topic, original_deal = {}, Blocks.deal

    def spy_deal(blocks, rows, topic, *args, **kwargs):
        calls_by_topic[topic] = rows, original_deal(
            blocks, rows, topic, *args, **kwargs
        )
        return calls_by_topic[topic][1]

    monkeypatch.setattr(Blocks, "deal", spy_deal)
    return calls_by_topic


@pytest.fixture
def stored(graph, monkeypatch):
    """Capture the DataFrames snapshotted by Louvain moves and graph compression, in call order."""
    captured_dfs = []

    def spy_snapshot(df, **metrics):
        captured_dfs.append(df)
        return snapshot(df, **metrics)

    for module in (block_moves, weighted_graph):
        monkeypatch.setattr(module, "snapshot", spy_snapshot)
    return captured_dfs


def collect_graph(graph):
    return sorted(collect_rows(graph.edges.frame)), sorted(
        collect_rows(graph.vertices.frame)
    )


def test_random_ids_are_shuffled_to_blocks_in_under_one_byte_each(
    spark, in_blocks, dealt
):
    endpoint_exprs = (
        "pmod(xxhash64(id), 50000) AS src",
        "pmod(xxhash64(id, 1), 50000) AS dst",
    )
    graph = WeightedGraph.build(
        spark.range(50000).selectExpr(*endpoint_exprs, "1L AS weight")
    )
    with block_moves.block_moves(graph, build_initial_state(graph, None)):
        for topic, column_index, row_count in [
            ("arcs", 1, 100000),
            ("vertices", 0, graph.vertices.rows),
        ]:
            payloads = [topics[topic] for _, (_, topics) in dealt[topic][1].collect()]
            assert (
                sum(len(payload[column_index][-1]) for payload in payloads) < row_count
            )
