"""Measure, profile and compress a graph under a given assignment of vertices to communities."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr

from linkloom.functions.communities import exact_square, modularity_gain
from linkloom.operators.graph.edges import (
    to_bidirectional_arcs,
    build_triplets,
    to_undirected,
    compute_vertex_weights,
)
from linkloom.operators.joins import fits_broadcast, lookup_join, with_group_totals
from linkloom.operators.records import sum_columns
from linkloom.sources.scratch import snapshot


def groups_to_labels(vertices: DataFrame, group_col: str) -> DataFrame:
    """Convert a nullable group column to labels, falling back to the vertex id for nulls."""
    return vertices.select(
        "vertex_id", coalesce(group_col, "vertex_id").alias("community")
    )


def with_communities(
    edges: DataFrame, labels: DataFrame, *attributes: DataFrame
) -> DataFrame:
    """Add ``src_community``, ``dst_community`` and any extra attributes of both endpoints."""
    return build_triplets(
        edges, labels.select("vertex_id", "community"), *attributes
    ).withColumns(
        {
            f"{end}_community": expr(f"nvl({end}_community, {end})")
            for end in ("src", "dst")
        }
    )


def map_edges_to_communities(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Replace each edge's endpoints with their communities, without merging parallel edges."""
    other_cols = [name for name in edges.columns if name not in ("src", "dst")]
    return with_communities(edges, labels).selectExpr(
        "src_community AS src", "dst_community AS dst", *other_cols
    )


def map_to_coarser_labels(labels: DataFrame, coarser_labels: DataFrame) -> DataFrame:
    """Replace each ``community`` with its parent, looked up as a vertex of ``coarser_labels``."""
    parents = coarser_labels.selectExpr(
        "vertex_id AS community", "community AS _parent"
    )
    with_parents = lookup_join(labels, parents, "community", "left")
    return with_parents.withColumn("community", expr("nvl(_parent, community)")).select(
        labels.columns
    )


def compose_labels(levels: Sequence[DataFrame]) -> DataFrame:
    """Compose materialized label mappings from the finest level to the coarsest.

    Levels too large to broadcast are composed from the coarse end, so each is shuffled only once.
    """
    finest, *coarser = levels
    if not coarser:
        return finest
    if len(coarser) == 1 or fits_broadcast(coarser[0]):
        return compose_labels([map_to_coarser_labels(finest, coarser[0]), *coarser[1:]])
    return map_to_coarser_labels(finest, snapshot(compose_labels(coarser)).frame)


def label_vertices(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Return every vertex in either input with its ``community`` and weighted ``degree``."""
    return compute_vertex_weights(edges, labels).selectExpr(
        "vertex_id", "nvl(community, vertex_id) AS community", "degree"
    )


def build_singleton_states(
    edges: DataFrame, vertices: DataFrame | None = None
) -> DataFrame:
    """Build the initial vertex states, with each vertex in its own singleton community."""
    return compute_vertex_weights(edges, vertices).selectExpr(
        "vertex_id",
        "vertex_id AS community",
        "degree AS sigma_tot",
        "internal_weight",
        "node_weight",
    )


def compute_community_totals(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Return each vertex with its community's size, ``members``, and degree sum, ``sigma_tot``."""
    vertices = snapshot(label_vertices(edges, labels)).frame
    aggregates = expr("count(1) AS members"), expr("sum(degree) AS sigma_tot")
    return with_group_totals(vertices, "community", *aggregates)


def compute_vertex_community_weights(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Sum the ``weight`` from each vertex to each adjacent community, ignoring self-loops."""
    arcs = to_bidirectional_arcs(edges.filter("src != dst"))
    labelled_arcs = lookup_join(
        arcs, labels.selectExpr("vertex_id AS src", "community"), "src", "left"
    )
    weights = labelled_arcs.selectExpr(
        "dst AS vertex_id", "nvl(community, src) AS community", "weight"
    )
    return sum_columns(weights, "vertex_id", "community")


def compute_participation(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute each vertex's participation coefficient and number of adjacent ``communities``.

    ``participation`` is the probability that two random units of its edge weight lead to different
    communities: 0 if all its neighbours are in one community, and near 1 if it bridges many.
    """
    return (
        compute_vertex_community_weights(edges, labels)
        .groupBy("vertex_id")
        .agg(
            expr("count(1) AS communities"),
            expr("1 - sum(pow(weight, 2)) / pow(sum(weight), 2) AS participation"),
        )
    )


def compute_modularity_gains(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute the exact ``gain`` per vertex and adjacent community, with an ``is_current`` flag."""
    vertices = snapshot(
        label_vertices(edges, labels), total=expr("nvl(sum(degree), 0)")
    )
    totals = vertices.frame.groupBy("community").agg(expr("sum(degree) AS sigma_tot"))
    current_labels = vertices.frame.selectExpr(
        "vertex_id", "community AS own", "degree"
    )
    weights = compute_vertex_community_weights(edges, labels)
    if not fits_broadcast(vertices.frame):
        weights = snapshot(weights).frame
    with_totals = lookup_join(weights, totals, "community")
    gain = modularity_gain(vertices.metrics["total"]).cast("decimal(38,0)")
    return (
        lookup_join(with_totals, current_labels, "vertex_id", keys_from=weights)
        .withColumn("is_current", expr("community = own"))
        .select("vertex_id", "community", gain.alias("gain"), "is_current")
    )


def edge_ends_by_community(
    edges: DataFrame, labels: DataFrame, *group_cols: str
) -> DataFrame:
    """Emit two rows per edge that sum to each ``community``'s ``volume`` and ``inner_weight``."""
    return with_communities(edges, labels).selectExpr(
        *group_cols,
        "stack(2, src_community, weight, IF(src_community = dst_community, weight, 0L),"
        " dst_community, weight, 0L) AS (community, volume, inner_weight)",
    )


def compute_modularity(weights: DataFrame, *group_cols: str) -> DataFrame:
    """Compute modularity from one row per community with its ``volume`` and ``inner_weight``.

    The sums are exact, so the score does not depend on aggregation order.
    """
    sums = weights.groupBy(*group_cols).agg(
        expr("count(1) AS communities"),
        expr("nvl(sum(volume), 0) AS total_weight"),
        expr("nvl(sum(inner_weight), 0) AS inner_weight"),
        F.sum(exact_square("volume")).alias("squares"),
    )
    numerator = "CAST(2 * inner_weight AS DECIMAL(19,0)) * total_weight - squares"
    modularity_expr = (
        f"IF(total_weight = 0, 0D, CAST({numerator} AS DOUBLE) / pow(total_weight, 2))"
    )
    return sums.withColumn("modularity", expr(modularity_expr)).drop("squares")


def modularity(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Return one row with the number of ``communities``, ``total_weight`` and ``modularity``."""
    endpoints = edge_ends_by_community(edges, labels).unionByName(
        labels.select("community"), allowMissingColumns=True
    )
    return compute_modularity(sum_columns(endpoints, "community")).drop("inner_weight")


def compress(edges: DataFrame, labels: DataFrame) -> DataFrame:
    """Contract each community into a single vertex and return the resulting edges.

    Intra-community edges become a self-loop, of weight 0 if there are none, so
    :func:`build_singleton_states` on the result has a row for every community.
    """
    # A vertex with a null label is a community found only in the edges; it also needs a self-loop.
    relabelled = build_triplets(edges, labels).selectExpr(
        "stack(3, nvl(src_community, src), nvl(dst_community, dst), bigint(weight),"
        " nvl2(src_community, NULL, src), src, 0L,"
        " nvl2(dst_community, NULL, dst), dst, 0L) AS (src, dst, weight)"
    )
    self_loops = labels.selectExpr(
        "community AS src", "community AS dst", "0L AS weight"
    )
    return to_undirected(relabelled.filter("src IS NOT NULL").unionByName(self_loops))


def profile_communities(
    edges: DataFrame, labels: DataFrame, vertex_values: DataFrame
) -> DataFrame:
    """Compute ``members``, ``inner_weight``, ``cut_weight`` and ``conductance`` per community.

    Args:
        vertex_values: ``vertex_id`` and an integer ``value``, whose truncated mean is added as
            ``mean``.
    """
    endpoints = with_communities(edges, labels).selectExpr(
        "stack(2, src, weight, IF(src_community = dst_community, weight, 0L), dst, weight, 0L)"
        " AS (vertex_id, volume, inner_weight)"
    )
    per_vertex = (
        endpoints.unionByName(labels, allowMissingColumns=True)
        .unionByName(vertex_values, allowMissingColumns=True)
        .groupBy("vertex_id")
        .agg(
            *(F.sum(name).alias(name) for name in ("volume", "inner_weight")),
            *(F.max(name).alias(name) for name in ("community", "value")),
        )
        .filter("volume IS NOT NULL OR community IS NOT NULL")
    )
    per_community = snapshot(
        per_vertex.groupBy(expr("nvl(community, vertex_id) AS community")).agg(
            expr("count(1) AS members"),
            expr("nvl(sum(volume), 0) AS volume"),
            expr("nvl(sum(inner_weight), 0) AS inner_weight"),
            expr("sum(value) div nullif(count(value), 0) AS mean"),
        ),
        total=expr("nvl(sum(volume), 0)"),
    )
    min_volume = f"least(volume, {per_community.metrics['total']} - volume)"
    return per_community.frame.selectExpr(
        "community",
        "members",
        "inner_weight",
        "volume - 2 * inner_weight AS cut_weight",
        f"try_divide(volume - 2 * inner_weight, {min_volume}) AS conductance",
        "mean",
    )


def compare_labelings(df: DataFrame, first_col: str, second_col: str) -> DataFrame:
    """Compare two label columns, returning the ``vertices`` and ``moved`` counts and ``nmi``.

    ``nmi`` is the normalized mutual information: twice the mutual information divided by the sum
    of the entropies, or 1 if that sum is 0.
    """
    contingency = df.groupBy(first_col, second_col).count()
    counts = contingency.groupingSets(
        [[first_col, second_col], [first_col], [second_col]], first_col, second_col
    ).agg(expr("sum(count) AS n"), expr("grouping_id() = 0 AS is_cell"))
    sums = counts.selectExpr(
        "nvl(sum(n) FILTER (WHERE is_cell), 0) AS vertices",
        f"nvl(sum(n) FILTER (WHERE is_cell AND {first_col} != {second_col}), 0) AS moved",
        "count_if(is_cell) AS cells",
        "sum(n * ln(n)) FILTER (WHERE is_cell) AS joint",
        "sum(n * ln(n)) FILTER (WHERE NOT is_cell) AS margins",
    )
    entropy_sum = "(2 * ln(vertices) - margins / vertices)"
    mutual_info = "(ln(vertices) + (joint - margins) / vertices)"
    nmi = f"IF(cells <= 1, 1D, least(1D, greatest(0D, 2 * {mutual_info} / {entropy_sum})))"
    return sums.selectExpr("vertices", "moved", f"{nmi} AS nmi")
