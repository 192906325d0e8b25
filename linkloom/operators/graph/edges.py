"""Common operations on edge tables: merging, degrees, triplets and neighbour aggregates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from linkloom.operators.joins import fits_broadcast, lookup_join


def filter_valid_edges(raw_edges: DataFrame, *extra_columns: str) -> DataFrame:
    """Keep rows with a positive weight, selecting the edge columns and any ``extra_columns``."""
    return raw_edges.filter("weight > 0").select("src", "dst", "weight", *extra_columns)


def merge_parallel_edges(edges: DataFrame) -> DataFrame:
    """Return one edge per unordered pair, ``src <= dst``, with total weight and ``merged_rows``."""
    return edges.groupBy(
        expr("least(src, dst) AS src"), expr("greatest(src, dst) AS dst")
    ).agg(expr("sum(weight) AS weight"), expr("count(1) AS merged_rows"))


def to_undirected(edges: DataFrame) -> DataFrame:
    """Merge parallel and reversed edges, omitting the ``merged_rows`` count."""
    return merge_parallel_edges(edges).drop("merged_rows")


def get_neighbour_pairs(edges: DataFrame) -> DataFrame:
    """Return the distinct pairs of adjacent vertices with ``src < dst``, excluding self-loops."""
    return (
        edges.filter("src != dst")
        .selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
        .distinct()
    )


def count_neighbours(pairs: DataFrame) -> DataFrame:
    """Count each vertex's ``neighbours`` from the output of :func:`get_neighbour_pairs`."""
    endpoints = pairs.selectExpr("explode(array(src, dst)) AS vertex_id")
    return endpoints.groupBy("vertex_id").agg(expr("count(1) AS neighbours"))


def to_bidirectional_arcs(edges: DataFrame) -> DataFrame:
    """Expand each edge, including self-loops, into two opposite arcs in a single scan."""
    extra_columns = [name for name in edges.columns if name not in ("src", "dst")]
    return edges.selectExpr(
        "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))",
        *extra_columns,
    )


def get_vertex_ids(edges: DataFrame, vertices: DataFrame | None = None) -> DataFrame:
    """Return the distinct ``vertex_id`` values of all edge endpoints and optional ``vertices``."""
    ids = edges.selectExpr("explode(array(src, dst)) AS vertex_id")
    return (
        ids if vertices is None else ids.unionByName(vertices.select("vertex_id"))
    ).distinct()


def _sum_per_vertex(endpoints: DataFrame, vertices: DataFrame | None) -> DataFrame:
    """Sum the ``endpoints`` columns per vertex, adding ``vertices`` by union to avoid a join."""
    aggregates = [
        expr(f"nvl(sum({name}), 0) AS {name}") for name in endpoints.columns[1:]
    ]
    if vertices is not None:
        aggregates += [
            F.max(name).alias(name) for name in vertices.columns if name != "vertex_id"
        ]
        endpoints = endpoints.unionByName(vertices, allowMissingColumns=True)
    return endpoints.groupBy("vertex_id").agg(*aggregates)


def compute_weighted_degrees(
    edges: DataFrame, vertices: DataFrame | None = None
) -> DataFrame:
    """Compute each vertex's ``in_weight`` and ``out_weight``, keeping any ``vertices`` columns."""
    endpoints = edges.selectExpr(
        "stack(2, dst, bigint(weight), 0L, src, 0L, bigint(weight))"
        " AS (vertex_id, in_weight, out_weight)"
    )
    return _sum_per_vertex(endpoints, vertices)


def compute_vertex_weights(
    edges: DataFrame, vertices: DataFrame | None = None
) -> DataFrame:
    """Compute each vertex's undirected weights, keeping any ``vertices`` columns.

    ``internal_weight`` is twice the weight of its self-loops, ``node_weight`` is the weight of its
    other edges, and ``degree`` is their sum.
    """
    endpoints = edges.selectExpr(
        "explode(array(src, dst)) AS vertex_id",
        "IF(src = dst, weight, 0) AS internal_weight",
        "IF(src = dst, 0, weight) AS node_weight",
    )
    return _sum_per_vertex(endpoints, vertices).selectExpr(
        "*", "internal_weight + node_weight AS degree"
    )


def compute_graph_totals(raw_edges: DataFrame, vertices: DataFrame) -> DataFrame:
    """Return one row of graph statistics, counting rows without a positive weight as rejected."""
    vertex_stats = (
        to_bidirectional_arcs(merge_parallel_edges(filter_valid_edges(raw_edges)))
        .unionByName(vertices.selectExpr("vertex_id AS src"), allowMissingColumns=True)
        .groupBy("src")
        .agg(
            expr("count(dst) = 0 AS isolated"),
            expr("count_if(src < dst) AS pairs"),
            expr("bool_or(src = dst) AS looped"),
            expr("sum(weight) AS degree"),
        )
    )
    rejected = raw_edges.selectExpr("count_if(nvl(weight, 0) <= 0) AS rejected_rows")
    return vertex_stats.unionByName(rejected, allowMissingColumns=True).selectExpr(
        "count(src) AS vertices",
        "count_if(isolated) AS isolated",
        "nvl(sum(pairs), 0) AS pairs",
        "count_if(looped) AS looped",
        "nvl(sum(degree), 0) AS total_weight",
        "sum(rejected_rows) AS rejected_rows",
    )


def build_triplets(edges: DataFrame, *attributes: DataFrame) -> DataFrame:
    """Join tables keyed by ``vertex_id`` to both edge endpoints, as ``src_*`` and ``dst_*``.

    Unmatched endpoints get nulls, so no edge is dropped or duplicated. Large tables are joined to
    each other first, so the edges are shuffled only once per endpoint.
    """
    if len(attributes) > 1 and not all(map(fits_broadcast, attributes)):
        attributes = (reduce(lambda a, b: a.join(b, "vertex_id", "full"), attributes),)
    joined = edges
    for endpoint in ("src", "dst"):
        for table in attributes:
            aliases = [
                endpoint if name == "vertex_id" else f"{endpoint}_{name}"
                for name in table.columns
            ]
            joined = lookup_join(
                joined, table.toDF(*aliases), endpoint, "left", keys_from=edges
            )
    added_columns = [name for name in joined.columns if name not in edges.columns]
    return joined.select(*edges.columns, *added_columns)


def join_neighbour_attributes(edges: DataFrame, attributes: DataFrame) -> DataFrame:
    """Return a row per ``vertex_id`` and edge to a neighbour, with that neighbour's attributes."""
    arcs = to_bidirectional_arcs(edges.filter("src != dst"))
    joined = lookup_join(arcs, attributes.withColumnRenamed("vertex_id", "src"), "src")
    return joined.withColumnsRenamed({"dst": "vertex_id", "src": "neighbour"})


def aggregate_neighbours(
    edges: DataFrame, attributes: DataFrame, *aggregates: Column
) -> DataFrame:
    """Aggregate the ``weight`` and attributes of each vertex's neighbours, ignoring self-loops."""
    return (
        join_neighbour_attributes(edges, attributes)
        .groupBy("vertex_id")
        .agg(*aggregates)
    )
