"""Weighted label propagation: cheaper than Louvain, with no guarantee about modularity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from linkloom.operators.graph.block_moves import block_moves, should_move_in_blocks
from linkloom.operators.graph.cycles import build_initial_state
from linkloom.operators.graph.edges import to_bidirectional_arcs
from linkloom.operators.graph.iteration import run_steps, cached_arcs
from linkloom.operators.graph.weighted_graph import WeightedGraph


def _propagate_in_blocks(
    graph: WeightedGraph, initial_state: DataFrame, iterations: int
) -> DataFrame:
    """Run each iteration as a cycle of moves in any direction, with no community size penalty."""
    with block_moves(graph, initial_state, resolution=0) as cycles:
        for _ in range(iterations):
            cycles.make(["!="])
        labels = cycles.store()
    graph.discard()
    return labels.frame.selectExpr("src AS vertex_id", "community")


def propagate_labels(
    edges: DataFrame, vertices: DataFrame | None = None, iterations: int = 10
) -> DataFrame:
    """Synchronously update each vertex to the neighbouring label with the highest total weight.

    Ties go to the larger label, and input self-loops are ignored. A zero-weight self-loop is added
    to each vertex so that isolated vertices keep their label.
    """
    graph = WeightedGraph.build(edges, vertices)
    if should_move_in_blocks(graph, initial_state := build_initial_state(graph, None)):
        return _propagate_in_blocks(graph, initial_state, iterations)
    self_loops = graph.vertices.frame.selectExpr(
        "vertex_id AS src", "vertex_id AS dst", "0L AS weight"
    )
    arcs = to_bidirectional_arcs(graph.edges.frame.filter("src != dst")).unionByName(
        self_loops
    )
    total_weight = expr("sum(weight) AS weight")
    best_label = expr("max(struct(weight, community)).community AS community")

    with cached_arcs(arcs, graph.arc_count, graph.vertices) as cached:

        def update_labels(labels: DataFrame) -> DataFrame:
            label_weights = (
                cached.with_source(labels).groupBy("dst", "community").agg(total_weight)
            )
            return label_weights.groupBy("dst").agg(best_label).toDF("src", "community")

        initial_labels = self_loops.selectExpr("src", "src AS community")
        labels = run_steps(initial_labels, [update_labels] * iterations)
    graph.discard()
    return labels.frame.toDF("vertex_id", "community")
