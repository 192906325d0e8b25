"""Per-vertex neighbourhood metrics: triangle counts and two-hop reach.

Direction, weights, duplicate edges and self-loops are ignored. Only vertices with at least one
neighbour appear in the output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, hll_sketch_agg

from linkloom.operators.graph.edges import (
    to_bidirectional_arcs,
    count_neighbours,
    get_neighbour_pairs,
    build_triplets,
)
from linkloom.operators.joins import lookup_join
from linkloom.operators.records import sum_columns
from linkloom.sources.scratch import snapshot


def count_triangles(edges: DataFrame) -> DataFrame:
    """Compute each vertex's exact ``neighbours``, ``triangles`` and ``clustering`` coefficient.

    Each edge is oriented towards its higher-degree endpoint, so hubs have few outgoing edges and
    no out-degree exceeds the square root of twice the edge count. Each triangle is found once by
    intersecting these short adjacency lists along an edge, without enumerating neighbour pairs.
    An edge carries only the list entries ranked above its destination, since no others can match.
    """
    pairs = snapshot(get_neighbour_pairs(edges)).frame
    degrees = snapshot(count_neighbours(pairs)).frame
    endpoints = (
        "struct(src_neighbours AS n, src AS id), struct(dst_neighbours AS n, dst AS id)"
    )
    adjacency_lists = snapshot(
        build_triplets(pairs, degrees)
        .groupBy(expr(f"least({endpoints}).id AS low"))
        .agg(expr(f"sort_array(collect_list(greatest({endpoints}))).id AS above_low"))
    ).frame
    edge_adjacency = lookup_join(
        adjacency_lists.selectExpr("*", "posexplode(above_low) AS (place, middle)")
        .filter("place + 1 < size(above_low)")
        .selectExpr(
            "low", "middle", "slice(above_low, place + 2, size(above_low)) AS above_low"
        ),
        adjacency_lists.toDF("middle", "above_middle"),
        "middle",
    )
    partial_counts = (
        edge_adjacency.selectExpr(
            "low", "middle", "array_intersect(above_low, above_middle) AS tops"
        )
        .selectExpr(
            "size(tops) AS found",
            "posexplode(concat(array(low, middle), tops)) AS (corner, vertex_id)",
        )
        .selectExpr(
            "vertex_id", "0L AS neighbours", "IF(corner < 2, found, 1) AS triangles"
        )
    )
    totals = sum_columns(
        partial_counts.unionByName(degrees.selectExpr("*", "0 AS triangles")),
        "vertex_id",
    )
    return totals.selectExpr(
        "*",
        "IF(neighbours > 1, triangles / (neighbours * (neighbours - 1D) / 2), 0) AS clustering",
    )


def estimate_two_hop_reach(edges: DataFrame, precision: int = 11) -> DataFrame:
    """Compute each vertex's exact ``neighbours`` and estimated two-hop ``reach``, including itself.

    Neighbourhoods are shuffled as HyperLogLog sketches, so a path through a hub costs a kilobyte
    instead of the hub's full adjacency list. The standard error is about ``2 ** (-precision / 2)``.
    """
    arcs = to_bidirectional_arcs(snapshot(get_neighbour_pairs(edges)).frame)
    one_hop_sketches = snapshot(
        arcs.selectExpr("src", "explode(array(src, dst)) AS member")
        .groupBy("src")
        .agg(hll_sketch_agg("member", precision).alias("sketch"))
    ).frame
    return (
        lookup_join(arcs, one_hop_sketches, "src")
        .groupBy(expr("dst AS vertex_id"))
        .agg(
            expr("count(1) AS neighbours"),
            expr(
                "greatest(count(1) + 1, hll_sketch_estimate(hll_union_agg(sketch))) AS reach"
            ),
        )
    )
