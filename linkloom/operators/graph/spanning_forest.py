"""Maximum spanning forest using Boruvka's algorithm.

In each round, every component selects its heaviest edge to another component, and the selected
edges are contracted. The component count at least halves, and the next round runs on the
contracted graph.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from linkloom.operators.graph.edges import to_bidirectional_arcs, to_undirected
from linkloom.operators.graph.groupings import map_edges_to_communities
from linkloom.operators.graph.traversal import find_roots
from linkloom.sources.scratch import snapshot

# The original edge, as a struct that sorts by descending weight.
_EDGE_STRUCT_EXPR = "struct(-weight AS weakness, src, dst) AS edge"


def _select_strongest_edges(edges: DataFrame) -> DataFrame:
    """Return the heaviest ``edge`` of each ``node``, with the other endpoint as its ``parent``.

    If two nodes select the same edge, the smaller gets a null parent, so the result is a forest.
    """
    is_root = "count(1) OVER (PARTITION BY best.edge) = 2 AND src < best.dst"
    return (
        to_bidirectional_arcs(edges)
        .groupBy("src")
        .agg(expr("min(struct(edge, dst)) AS best"))
        .selectExpr(
            "src AS node", f"IF({is_root}, NULL, best.dst) AS parent", "best.edge"
        )
    )


def maximum_spanning_forest(edges: DataFrame) -> DataFrame:
    """Return the maximum spanning forest of the merged edges, with ``src < dst``.

    Ties in weight go to the smaller ``src``, then the smaller ``dst``. Edge direction and
    self-loops are ignored.
    """
    merged = to_undirected(edges.filter("src != dst"))
    remaining = snapshot(merged.selectExpr("src", "dst", _EDGE_STRUCT_EXPR))
    forest = merged.limit(0)
    while remaining.rows:
        best_edges = snapshot(_select_strongest_edges(remaining.frame)).frame
        tree_edges = best_edges.filter("parent IS NOT NULL")
        forest = forest.union(
            tree_edges.selectExpr("edge.src", "edge.dst", "-edge.weakness")
        )
        components = find_roots(best_edges).selectExpr(
            "node AS vertex_id", "root AS community"
        )
        contracted = snapshot(
            map_edges_to_communities(remaining.frame, components)
            .filter("src != dst")
            .groupBy(expr("least(src, dst) AS src"), expr("greatest(src, dst) AS dst"))
            .agg(expr("min(edge) AS edge"))
        )
        remaining.discard()
        remaining = contracted
    remaining.discard()
    return forest
