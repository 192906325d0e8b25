"""One cycle of Louvain local moves, implemented as transformations of a vertex state table.

The state holds the vertex id as ``src``, its ``community``, its ``own_degree`` and its count of
``moves``. A cycle adds the ``previous`` community, ``restless`` (whether the vertex preferred
another community, even if the move was not allowed) and ``lead`` (the margin by which its edge
weight to its own community exceeds its edge weight to any other).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, struct

from linkloom.functions.communities import modularity_gain
from linkloom.operators.graph.edges import to_bidirectional_arcs
from linkloom.operators.graph.iteration import CachedArcs
from linkloom.operators.graph.weighted_graph import WeightedGraph
from linkloom.operators.joins import find_hot_keys, get_hot_key_threshold, lookup_join

# Allowed move direction for each of the two cycles in a pass, as a label comparison operator.
DIRECTIONS = ("<", ">")


def build_cycle_arcs(graph: WeightedGraph) -> DataFrame:
    """Build arcs with the destination's ``degree``, plus a zero-weight self-loop per vertex.

    The self-loop delivers a vertex's own state with its neighbours', so a cycle needs one join.
    """
    vertices = graph.vertices.frame
    movable_vertices = (
        vertices.filter("movable") if graph.has_fixed_vertices else vertices
    )
    arcs = lookup_join(
        to_bidirectional_arcs(graph.edges.frame.filter("src != dst")),
        movable_vertices.selectExpr("vertex_id AS dst", "degree"),
        "dst",
    )
    self_loops = vertices.selectExpr(
        "vertex_id AS src", "vertex_id AS dst", "0L AS weight", "degree"
    )
    return arcs.unionByName(self_loops)


def build_initial_state(
    graph: WeightedGraph, initial_labels: DataFrame | None
) -> DataFrame:
    """Build the initial state from ``initial_labels``, defaulting to singleton communities."""
    vertices = graph.vertices.frame
    community_expr = "vertex_id"
    if initial_labels is not None:
        vertices = vertices.join(
            initial_labels.select("vertex_id", "community"), "vertex_id", "left"
        )
        community_expr = "nvl(community, vertex_id)"
    return vertices.selectExpr(
        "vertex_id AS src",
        f"{community_expr} AS community",
        "degree AS own_degree",
        "0 AS moves",
    )


class MoveCycles:
    """Full and incremental implementations of a move cycle, which produce the same result.

    :meth:`move_all` scores every vertex. Late in a level, when few vertices still move,
    :meth:`screen` followed by :meth:`move_unsettled` shuffles arcs for only a few percent of them.
    """

    def __init__(self, arcs: CachedArcs, total_weight: int, resolution: int):
        self._arcs = arcs
        self._tie = [
            expr("sum(weight) AS weight"),
            expr("max(degree) AS degree"),
            expr("max(sigma_tot) AS sigma_tot"),
            expr("max(src = dst) AS is_current"),
            expr("max(IF(src = dst, moves, 0)) AS moves"),
        ]
        gain = modularity_gain(total_weight, resolution).alias("gain")
        self._choice = [
            F.max(struct(gain, "community")).alias("best"),
            expr("max(IF(is_current, community, NULL)) AS previous"),
            expr(
                "max(IF(is_current, weight, 0)) - max(IF(is_current, 0, weight)) AS lead"
            ),
            expr("max(degree) AS own_degree"),
            expr("max(moves) AS moves"),
        ]
        self._gain_from_lead = modularity_gain(
            total_weight,
            resolution,
            weight="lead",
            degree="own_degree",
            is_current="true",
        )

    def move_all(self, state: DataFrame, direction: str) -> DataFrame:
        """Move each vertex to its highest-gain community if ``direction`` allows it."""
        return self._decide(self._arcs.with_source(self._with_totals(state)), direction)

    def screen(self, state: DataFrame) -> DataFrame:
        """Flag as ``settled`` the vertices that are guaranteed to stay in their current community.

        A neighbour's move reduces ``lead`` by at most twice the weight of its edge. If the
        remainder exceeds the current community's size penalty, no other community can score higher,
        however small it is.
        """
        moved_vertices = state.filter("community != previous").select("src")
        moved_weights = (
            self._arcs.with_source(moved_vertices)
            .groupBy("dst")
            .agg(expr("sum(weight) AS shift"))
        )
        return (
            self._with_totals(state)
            .join(moved_weights.withColumnRenamed("dst", "src"), "src", "left")
            .withColumn("lead", expr("greatest(lead - 2 * nvl(shift, 0), 0)"))
            .withColumn("settled", self._gain_from_lead > 0)
            .drop("shift", "previous", "restless")
        )

    def move_unsettled(self, screened: DataFrame, direction: str) -> DataFrame:
        """Complete the cycle by scoring only the vertices that :meth:`screen` left unsettled."""
        unsettled = screened.filter("NOT settled").selectExpr(
            "src AS dst", "own_degree AS degree"
        )
        updated = self._decide(
            self._arcs.into(unsettled).with_source(screened), direction
        )
        settled = screened.filter("settled").selectExpr(
            "*", "community AS previous", "false AS restless"
        )
        return updated.union(settled.select(updated.columns))

    def _with_totals(self, state: DataFrame) -> DataFrame:
        """Add each community's total degree as ``sigma_tot``, using a window except for hot keys.

        One aggregation both finds the communities too large for a single task and computes their
        totals. Their members are spread across window partitions by vertex id to avoid skew.
        """
        if self._arcs.few_vertices or self._arcs.vertex_count <= get_hot_key_threshold(
            state.sparkSession
        ):
            return state.selectExpr(
                "*", "sum(own_degree) OVER (PARTITION BY community) sigma_tot"
            )
        hot_communities = find_hot_keys(
            state, "community", expr("sum(own_degree) AS crowd_total")
        )
        window_sum = "sum(own_degree) OVER (PARTITION BY community, nvl2(crowd_total, src, NULL))"
        return state.join(broadcast(hot_communities), "community", "left").selectExpr(
            *state.columns, f"nvl(crowd_total, {window_sum}) AS sigma_tot"
        )

    def _decide(self, messages: DataFrame, direction: str) -> DataFrame:
        should_move = f"best.gain > 0 AND best.community {direction} previous"
        return (
            messages.groupBy("dst", "community")
            .agg(*self._tie)
            .groupBy("dst")
            .agg(*self._choice)
            .selectExpr(
                "dst AS src",
                f"IF({should_move}, best.community, previous) AS community",
                "own_degree",
                f"IF({should_move}, moves + 1, moves) AS moves",
                "previous",
                "best.gain > 0 AND best.community != previous AS restless",
                f"IF({should_move}, 0, lead) AS lead",
            )
        )
