"""Predict the group of a vertex from the known groups of its neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from linkloom.operators.graph.edges import join_neighbour_attributes
from linkloom.operators.graph.weighted_graph import WeightedGraph
from linkloom.operators.joins import lookup_join
from linkloom.operators.learning.ranker import best_candidate, fit_ranker
from linkloom.sources.scratch import snapshot

# Per vertex and group: total edge weight, number of adjacent members, and the summed fraction of
# their degrees that those edges make up. The group's degree controls for chance connections.
_FEATURES = ("ln(weight)", "ln(neighbours)", "ln(devotion)", "ln(group_degree)")


def _aggregate_group_features(edges: DataFrame, members: DataFrame) -> DataFrame:
    return (
        join_neighbour_attributes(edges, members)
        .groupBy("vertex_id", "candidate")
        .agg(
            expr("sum(weight) AS weight"),
            expr("count(1) AS neighbours"),
            expr("sum(weight / degree) AS devotion"),
            expr("max(group_degree) AS group_degree"),
        )
    )


def predict_groups(
    edges: DataFrame, known_groups: DataFrame, targets: DataFrame
) -> DataFrame:
    """Add a ``predicted_group`` to each target vertex, or null if none can be inferred.

    A labelled vertex's own group is excluded from its features, which avoids label leakage in
    training. A target with no labelled neighbour falls back to its neighbours' predictions.

    Args:
        known_groups: ``vertex_id`` and a non-null ``group_id``.
    """
    graph = WeightedGraph.build(edges, known_groups.select("vertex_id", "group_id"))
    members = graph.vertices.frame.filter("group_id IS NOT NULL").selectExpr(
        "vertex_id", "group_id AS candidate", "degree"
    )
    group_degrees = members.groupBy("candidate").agg(
        expr("sum(degree) AS group_degree")
    )
    enriched_members = snapshot(lookup_join(members, group_degrees, "candidate")).frame
    features = snapshot(
        _aggregate_group_features(graph.edges.frame, enriched_members)
    ).frame

    labels = members.selectExpr("vertex_id", "candidate AS group_id")
    examples = lookup_join(features, labels, "vertex_id").selectExpr(
        "*", "candidate = group_id is_hit"
    )
    score = fit_ranker(examples, _FEATURES, plain_rule=col("weight"))

    direct_predictions = snapshot(
        features.groupBy("vertex_id").agg(best_candidate(score).alias("candidate"))
    ).frame
    propagated_predictions = (
        join_neighbour_attributes(graph.edges.frame, direct_predictions)
        .groupBy("vertex_id", "candidate")
        .agg(expr("sum(weight) AS weight"))
        .groupBy("vertex_id")
        .agg(best_candidate(col("weight")).alias("second_hand"))
    )
    return (
        targets.join(direct_predictions, "vertex_id", "left")
        .join(propagated_predictions, "vertex_id", "left")
        .select(
            *targets.columns, expr("nvl(candidate, second_hand) AS predicted_group")
        )
    )
