"""Connected components by iterative graph contraction.

Propagating the minimum id takes as many iterations as the graph's diameter. Contracting
neighbourhoods in pseudo-random order instead shrinks even a long chain by a constant factor per
iteration, so each one processes a smaller graph
(Bögeholz, Brand and Todor, "In-database connected component analysis").
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, expr, lit

from linkloom.operators.graph.edges import (
    to_bidirectional_arcs,
    get_neighbour_pairs,
    get_vertex_ids,
)
from linkloom.operators.graph.groupings import (
    map_edges_to_communities,
    compose_labels,
    label_vertices,
    with_communities,
)
from linkloom.operators.joins import lookup_join, with_group_totals
from linkloom.operators.ranking import with_position
from linkloom.sources.scratch import snapshot


def _compute_contraction_labels(pairs: DataFrame, seed: int) -> DataFrame:
    """Label each vertex with its min-hash neighbour or that neighbour's, whichever hashes lower.

    Looking two hops ahead merges a hub with all its leaves in a single iteration.
    """
    min_neighbours = snapshot(
        to_bidirectional_arcs(pairs)
        .groupBy("src")
        .agg(expr(f"min_by(dst, xxhash64({seed}, dst)) AS near"))
    )
    two_hops = lookup_join(
        min_neighbours.frame, min_neighbours.frame.toDF("near", "far"), "near"
    )
    labels = snapshot(
        two_hops.selectExpr(
            "src AS vertex_id",
            f"IF(xxhash64({seed}, near) < xxhash64({seed}, far), near, far) AS community",
        )
    )
    min_neighbours.discard()
    return labels.frame


def _compute_contraction_steps(edges: DataFrame) -> list[DataFrame]:
    """Contract the graph until no edges remain and return the labels from each step."""
    pairs = snapshot(get_neighbour_pairs(edges))
    steps = []
    while pairs.rows:
        steps.append(_compute_contraction_labels(pairs.frame, seed=len(steps)))
        contracted = snapshot(
            get_neighbour_pairs(map_edges_to_communities(pairs.frame, steps[-1]))
        )
        pairs.discard()
        pairs = contracted
    pairs.discard()
    return steps


def partition_vertices(edges: DataFrame, size: int) -> DataFrame:
    """Assign edge endpoints to partitions (``patch``) of ``size`` vertices, favouring locality.

    Vertices are sorted by their contraction labels, coarsest first, so most neighbours end up in
    the same partition.
    """
    paths = (
        get_vertex_ids(edges)
        .selectExpr("vertex_id", "array(vertex_id) AS path")
        .limit(0)
    )
    for labels in reversed(_compute_contraction_steps(edges)):
        parent_paths = lookup_join(
            labels, paths.toDF("community", "path"), "community", "left"
        )
        path_expr = "array_append(nvl(path, array()), community) AS path"
        paths = snapshot(parent_paths.selectExpr("vertex_id", path_expr)).frame
    ranked = with_position(paths, [], ["path", "vertex_id"])
    return snapshot(
        ranked.selectExpr("vertex_id", f"position div {size} AS patch")
    ).frame


def with_component_totals(
    edges: DataFrame, vertices: DataFrame, *aggregates: Column
) -> DataFrame:
    """Add per-component aggregates to ``vertices``, which must contain every vertex once."""
    steps = _compute_contraction_steps(edges)
    component_id = col("vertex_id")
    if steps:
        labels = compose_labels(steps).toDF("vertex_id", "_mark")
        vertices = vertices.join(labels, "vertex_id", "left")
        component_id = coalesce("_mark", component_id)
    labelled = snapshot(vertices.withColumn("_mark", component_id)).frame
    return with_group_totals(labelled, "_mark", *aggregates).drop("_mark")


def connected_components(
    edges: DataFrame, vertices: DataFrame | None = None
) -> DataFrame:
    """Return each vertex's ``component`` (its minimum vertex id) and its size as ``members``."""
    aggregates = expr("min(vertex_id) AS component"), expr("count(1) AS members")
    return with_component_totals(edges, get_vertex_ids(edges, vertices), *aggregates)


def split_communities(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Split each community into connected components.

    Returns each vertex's component as ``piece`` and its community's component count as ``pieces``.
    """
    # Deduplicate repeated and reversed edges first, as the joins would shuffle each of them twice.
    endpoints = "IF(src > dst, dst, src) AS src", "IF(src > dst, src, dst) AS dst"
    edges = snapshot(edges.selectExpr(*endpoints).distinct()).frame.withColumn(
        "weight", lit(1)
    )
    internal_edges = with_communities(edges, labels).filter(
        "src_community = dst_community"
    )
    vertices = label_vertices(edges, labels).select("vertex_id", "community")
    components = snapshot(
        with_component_totals(internal_edges, vertices, expr("min(vertex_id) AS piece"))
    ).frame
    component_count = expr("count_if(piece = vertex_id) AS pieces")
    return with_group_totals(components, "community", component_count)
