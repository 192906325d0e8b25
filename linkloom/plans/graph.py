"""Graph structure queries over ``graph_edges`` and the edge list in ``edge_lines``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from linkloom.functions.people import is_plausible_age
from linkloom.jobs.graph_files import load_edge_list
from linkloom.operators.graph import cohesion, components, cores, edges
from linkloom.operators.graph.groupings import with_communities
from linkloom.operators.graph.spanning_forest import maximum_spanning_forest
from linkloom.operators.sketches import estimate_quantiles
from linkloom.plans.inputs import (
    load_ages,
    load_group_labels,
    load_interactions,
    load_vertex_ids,
)
from linkloom.sources.replay import as_row_stream, as_text_files
from linkloom.sources.scratch import new_scratch_path
from linkloom.sources.tables import load_table
from linkloom.streaming.graph import EdgeMerge

DEGREE_PERMILLES = (100, 500, 900, 990, 999)


def edge_list_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the edge-list text files into a table, quarantining malformed lines."""
    scratch_dir = new_scratch_path(spark, "edges")
    source = as_text_files(load_table(spark, data_dir, "edge_lines"))
    return load_edge_list(
        spark, source, f"{scratch_dir}/table", f"{scratch_dir}/quarantine"
    )


def weighted_degrees(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the weighted in-degree and out-degree of each vertex."""
    return edges.compute_weighted_degrees(
        load_interactions(spark, data_dir), load_vertex_ids(spark, data_dir)
    )


def merge_parallel_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge parallel and reversed edges into one undirected edge per vertex pair."""
    return edges.merge_parallel_edges(load_interactions(spark, data_dir))


def graph_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute graph size statistics and count invalid rows, as a check before a long run."""
    raw_edges = load_table(spark, data_dir, "graph_edges")
    return edges.compute_graph_totals(raw_edges, load_vertex_ids(spark, data_dir))


def edge_triplets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each edge with the declared community and age of both endpoints."""
    triplets = with_communities(
        load_interactions(spark, data_dir),
        load_group_labels(spark, data_dir),
        load_ages(spark, data_dir),
    )
    return triplets.select(
        "src", "dst", "weight", "src_community", "dst_community", "src_age", "dst_age"
    )


def neighbour_age_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each person's weighted mean and maximum neighbour age, ignoring implausible ages."""
    return edges.aggregate_neighbours(
        load_interactions(spark, data_dir),
        load_ages(spark, data_dir).filter(is_plausible_age()),
        expr("sum(weight) AS weight"),
        expr("max(age) AS oldest"),
        expr("sum(age * double(weight)) / sum(weight) AS mean_age"),
    )


def connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of the graph."""
    return components.connected_components(
        load_interactions(spark, data_dir), load_vertex_ids(spark, data_dir)
    )


def graph_backbone(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the maximum spanning forest of the graph."""
    return maximum_spanning_forest(load_interactions(spark, data_dir))


def triangle_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the triangle count and local clustering coefficient of each vertex."""
    return cohesion.count_triangles(load_interactions(spark, data_dir))


def core_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the core number of each vertex (k-core decomposition)."""
    return cores.compute_core_numbers(load_interactions(spark, data_dir))


def approx_degree_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate weighted degree quantiles to measure skew in the graph."""
    degrees = edges.compute_vertex_weights(load_interactions(spark, data_dir))
    return estimate_quantiles(degrees, "degree", DEGREE_PERMILLES)


def approx_two_step_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of vertices within two hops of each vertex."""
    return cohesion.estimate_two_hop_reach(load_interactions(spark, data_dir))


def stream_edge_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge streamed interactions into a directed edge table and return its final state."""
    job = EdgeMerge(spark, new_scratch_path(spark, "edges"))
    return job.backfill(as_row_stream(load_table(spark, data_dir, "graph_edges")))
