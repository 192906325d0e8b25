"""Queries over the groups declared in ``graph_vertices`` and updated by ``vertex_updates``.

A vertex without a group uses its own id as its community label.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from linkloom.functions.people import is_plausible_age
from linkloom.jobs.memberships import MembershipTable
from linkloom.operators.graph import groupings
from linkloom.operators.graph.components import split_communities
from linkloom.operators.graph.pagerank import page_rank
from linkloom.operators.memberships import get_old_and_new_labels
from linkloom.plans.inputs import load_ages, load_group_labels, load_interactions
from linkloom.sources.files import write_table
from linkloom.sources.replay import as_row_stream
from linkloom.sources.scratch import new_scratch_path
from linkloom.sources.tables import load_table
from linkloom.streaming.graph import DailyModularity, GroupSizes


def _load_grouped_graph(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    return load_interactions(spark, data_dir), load_group_labels(spark, data_dir)


def _load_vertices(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "graph_vertices")


def _load_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "vertex_updates")


def neighbour_community_weights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum the edge weights between each vertex and each neighbouring community."""
    return groupings.compute_vertex_community_weights(
        *_load_grouped_graph(spark, data_dir)
    )


def community_bridges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute participation coefficients to identify vertices that connect many communities."""
    return groupings.compute_participation(*_load_grouped_graph(spark, data_dir))


def modularity_gain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute modularity gain per vertex and neighbouring community, scaled to an exact integer."""
    return groupings.compute_modularity_gains(*_load_grouped_graph(spark, data_dir))


def community_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vertex with its community's size and total degree."""
    return groupings.compute_community_totals(*_load_grouped_graph(spark, data_dir))


def partition_modularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the modularity of the declared groups."""
    return groupings.modularity(*_load_grouped_graph(spark, data_dir))


def compress_graph(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contract each community to a vertex, write the new edges and states, and return the edges."""
    scratch_dir = new_scratch_path(spark, "compressed")
    edges = write_table(
        groupings.compress(*_load_grouped_graph(spark, data_dir)),
        f"{scratch_dir}/edges",
    )
    write_table(groupings.build_singleton_states(edges), f"{scratch_dir}/vertices")
    return edges


def community_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each community's size, internal weight, cut weight, conductance and mean age."""
    valid_ages = (
        load_ages(spark, data_dir)
        .filter(is_plausible_age())
        .withColumnRenamed("age", "value")
    )
    profile = groupings.profile_communities(
        *_load_grouped_graph(spark, data_dir), valid_ages
    )
    return profile.withColumnRenamed("mean", "mean_age")


def community_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the member with the highest weighted PageRank in each declared group."""
    ranks = page_rank(
        load_interactions(spark, data_dir),
        _load_vertices(spark, data_dir),
        keep_all=True,
    )
    return (
        ranks.filter("group_id IS NOT NULL")
        .groupBy("group_id")
        .agg(
            expr("sum(rank) AS total_rank"),
            expr("max(rank) AS leader_rank"),
            expr("min_by(vertex_id, struct(-rank, vertex_id)) AS leader_id"),
        )
    )


def community_split_disconnected(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each community into connected components using only its internal edges."""
    return split_communities(*_load_grouped_graph(spark, data_dir))


def partition_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure agreement (NMI) between the group labels before and after the pending updates."""
    labels = get_old_and_new_labels(
        _load_vertices(spark, data_dir), _load_updates(spark, data_dir)
    )
    return groupings.compare_labelings(labels, "old", "new")


def vertex_group_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert pending updates into a stored copy of the vertices and report per-vertex outcomes."""
    memberships = MembershipTable(spark, new_scratch_path(spark, "memberships"))
    memberships.start_from(_load_vertices(spark, data_dir))
    return memberships.apply(_load_updates(spark, data_dir))


def stream_group_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain group sizes from a stream of updates and return the final sizes."""
    job = GroupSizes(
        spark, new_scratch_path(spark, "group-sizes"), _load_vertices(spark, data_dir)
    )
    return job.backfill(as_row_stream(_load_updates(spark, data_dir)))


def stream_daily_modularity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the declared groups' daily modularity from streamed edges and return the history."""
    job = DailyModularity(
        spark, new_scratch_path(spark, "daily"), _load_vertices(spark, data_dir)
    )
    return job.backfill(as_row_stream(load_table(spark, data_dir, "graph_edges")))
