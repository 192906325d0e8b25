"""Shared loaders for graph inputs derived from the standard tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators.graph.edges import filter_valid_edges
from linkloom.operators.graph.groupings import groups_to_labels
from linkloom.sources.adjacency_lists import (
    adjacency_lists_to_edges,
    parse_adjacency_lists,
)
from linkloom.sources.tables import load_table


def load_interactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the rows of ``graph_edges`` that have a positive weight."""
    return filter_valid_edges(load_table(spark, data_dir, "graph_edges"))


def load_vertex_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ids in ``graph_vertices``, including isolated vertices."""
    return load_table(spark, data_dir, "graph_vertices").select("vertex_id")


def load_group_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the groups in ``graph_vertices`` as community labels."""
    return groups_to_labels(load_table(spark, data_dir, "graph_vertices"), "group_id")


def load_ages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the ``age`` of each ``vertex_id`` from ``people``, including implausible ages."""
    return load_table(spark, data_dir, "people").selectExpr(
        "person_id AS vertex_id", "age"
    )


def load_page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all links in ``link_lines`` without deduplicating across recrawls of a page."""
    return adjacency_lists_to_edges(
        parse_adjacency_lists(load_table(spark, data_dir, "link_lines"))
    )
