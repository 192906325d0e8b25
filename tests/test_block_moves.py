"""Tests that block-based Louvain moves match brute force without row-based passes over arcs."""

import numpy as np
import pytest

from linkloom.functions.arrays import pack, unpack
from linkloom.operators.graph import block_moves
from linkloom.operators.graph.blocks import graph_blocks
from linkloom.operators.graph.cycles import build_initial_state
from linkloom.operators.graph.evolution import detect_weekly_communities
from linkloom.operators.graph.weighted_graph import WeightedGraph
from linkloom.sources.tables import SCHEMAS, create_literal_table
from tests import brute_force
from tests.support import as_dict, make_clustered_edges, make_edges_df


@pytest.mark.parametrize(
    "values", [[], [-(2**63), 0, 2**63 - 1], [3, 1], [0.1, -0.0], [True]]
)
def test_pack_unpack_round_trip_is_lossless(values):
    column = np.array(values)
    restored = unpack(pack(column))
    assert (restored.dtype, restored.tobytes()) == (column.dtype, column.tobytes())


def test_incoming_hub_arcs_are_balanced_across_blocks(spark, in_blocks):
    star_df = spark.range(1, 600).selectExpr("id AS src", "0L AS dst", "1L AS weight")
    with graph_blocks(star_df, 600, spark.range(600), 600) as blocks:
        arc_counts = blocks.layout.map(
            lambda item: len(item[1].kept["graph"].hub_arcs[0])
        ).collect()

    assert sum(arc_counts) == 599 and max(arc_counts) < 1.5 * 599 / len(arc_counts)
    assert not blocks.layout.is_cached


def test_large_weekly_graph_communities_match_reference(spark, in_blocks, passes):
    edges = make_clustered_edges()
    rows = [(*edge, "2024-03-05 00:00:00") for edge in edges]
    actual_df = detect_weekly_communities(
        create_literal_table(spark, rows, SCHEMAS["graph_edges"]), "seen_at"
    )

    expected = brute_force.find_best_level(
        brute_force.build_adjacency(edges)
    ).of_original
    assert as_dict(actual_df.drop("week")) == expected
    assert all(arc_count < 150 for arc_count in passes)


def test_moves_recover_from_lost_cache_and_shuffle_outputs(spark, in_blocks):
    adjacency = brute_force.build_adjacency(make_clustered_edges())
    graph = WeightedGraph.build(make_edges_df(spark, make_clustered_edges()))
    jsc = spark.sparkContext._jsc
    spark_env = jsc.sc().env()
    with block_moves.block_moves(graph, build_initial_state(graph, None)) as cycles:
        cycles.make(["<"])
        spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
        for rdd_id in jsc.getPersistentRDDs():
            spark_env.blockManager().master().removeRdd(rdd_id, True)
        cycles.make([">"])
        state = cycles.store()

    first_cycle_labels = brute_force.run_move_cycle(
        adjacency, {vertex: vertex for vertex in adjacency}, min
    )
    assert as_dict(state.frame) == brute_force.run_move_cycle(
        adjacency, first_cycle_labels, max
    )


def test_block_stores_compact_arcs_and_one_total_per_community(spark, in_blocks):
    graph = WeightedGraph.build(make_edges_df(spark, make_clustered_edges()))
    initial_labels_df = graph.vertices.frame.selectExpr(
        "vertex_id", "pmod(vertex_id, 3) AS community"
    )
    with block_moves.block_moves(
        graph, build_initial_state(graph, initial_labels_df)
    ) as cycles:
        cycles.make(["<"])
        layouts = cycles._blocks.layout.map(
            lambda item: item[1].kept["graph"]
        ).collect()
        states = cycles._states.map(lambda item: item[1].kept["state"]).collect()

    for layout, state in zip(layouts, states, strict=True):
        assert sum(column.nbytes for column in layout.arcs) < 10 * len(layout.arcs[0])
        assert len(state.totals) <= 3 < layout.slots
