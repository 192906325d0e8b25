"""An undirected, weighted graph that is materialised once and reused across iterations."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from linkloom.functions.communities import exact_square
from linkloom.operators.graph.edges import to_undirected, compute_vertex_weights
from linkloom.operators.graph.groupings import map_edges_to_communities
from linkloom.sources.scratch import Snapshot, snapshot


@dataclass(frozen=True)
class WeightedGraph:
    """A materialised undirected graph with parallel edges merged.

    If the vertices have a boolean ``movable`` column, those set to false never change community.
    """

    edges: Snapshot
    vertices: Snapshot

    @classmethod
    def build(
        cls, edges: DataFrame, vertices: DataFrame | None = None
    ) -> WeightedGraph:
        """Build a graph by merging duplicate and reversed edges and computing vertex weights."""
        return cls.of_merged(to_undirected(edges), vertices)

    @classmethod
    def of_merged(
        cls, edges: DataFrame, vertices: DataFrame | None = None
    ) -> WeightedGraph:
        """Like :meth:`build`, for edges that already have one row per pair, with ``src <= dst``."""
        merged_edges = snapshot(edges)
        weighted_vertices = snapshot(
            compute_vertex_weights(merged_edges.frame, vertices),
            total=expr("nvl(sum(degree), 0)"),
            internal=expr("sum(internal_weight)"),
            squares=F.sum(exact_square("degree")),
        )
        return cls(merged_edges, weighted_vertices)

    @property
    def total_weight(self) -> int:
        """The sum of all degrees, which is twice the total edge weight."""
        return self.vertices.metrics["total"]

    @property
    def arc_count(self) -> int:
        """An upper bound on the arc count, including both directions and a self-loop per vertex."""
        return 2 * self.edges.rows + self.vertices.rows

    @property
    def has_fixed_vertices(self) -> bool:
        """Whether some vertices may be pinned to their community."""
        return "movable" in self.vertices.frame.columns

    def modularity(self, resolution: int = 1) -> Fraction:
        """Return the exact modularity of the singleton partition, or 0 if there are no edges."""
        total_weight = self.total_weight
        metrics = self.vertices.metrics
        if not total_weight:
            return Fraction(0)
        return Fraction(
            metrics["internal"] * total_weight - resolution * int(metrics["squares"]),
            total_weight**2,
        )

    def compress(self, labels: DataFrame) -> WeightedGraph:
        """Contract each community to one vertex, preserving the modularity of ``labels``."""
        if self.has_fixed_vertices:
            members = labels.join(self.vertices.frame, "vertex_id")
            communities = members.selectExpr("community AS vertex_id", "movable")
        else:
            communities = labels.selectExpr("community AS vertex_id")
        return WeightedGraph.build(
            map_edges_to_communities(self.edges.frame, labels), communities
        )

    def discard(self) -> None:
        """Delete the snapshots. Call this only once nothing will read them again."""
        self.edges.discard()
        self.vertices.discard()
