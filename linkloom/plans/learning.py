"""Graph machine learning queries. Each holds out part of the ground truth for evaluation."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from linkloom.functions.people import is_plausible_age
from linkloom.operators.graph.edges import filter_valid_edges
from linkloom.operators.learning.ages import estimate_ages
from linkloom.operators.learning.contacts import (
    HUB_DEGREE_THRESHOLD,
    build_cutoff_time_sql,
    suggest_contacts,
)
from linkloom.operators.learning.groups import predict_groups
from linkloom.plans.inputs import load_ages, load_interactions
from linkloom.sources.tables import load_table

HOLDOUT_MODULUS = 5
HOLDOUT_PERIOD = timedelta(days=7)


def _split_training_and_targets(
    vertices: DataFrame, has_label: Column
) -> tuple[DataFrame, DataFrame]:
    """Split vertices into training and target sets, flagging labelled targets as ``held_out``."""
    is_training = has_label & (col("vertex_id") % HOLDOUT_MODULUS != 0)
    targets = vertices.filter(~is_training).select(
        "vertex_id", has_label.alias("held_out")
    )
    return vertices.filter(is_training), targets


def group_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict groups for unlabelled vertices and for a holdout set of every fifth id."""
    vertices = load_table(spark, data_dir, "graph_vertices")
    training, targets = _split_training_and_targets(vertices, isnotnull("group_id"))
    predictions = predict_groups(load_interactions(spark, data_dir), training, targets)
    return predictions.select("vertex_id", "predicted_group", "held_out")


def age_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate ages for people with a placeholder age and for a holdout set of every fifth id."""
    training, targets = _split_training_and_targets(
        load_ages(spark, data_dir), is_plausible_age()
    )
    estimates = estimate_ages(load_interactions(spark, data_dir), training, targets)
    return estimates.selectExpr("vertex_id AS person_id", "estimated_age", "held_out")


def link_prediction(
    spark: SparkSession,
    data_dir: str,
    hub_neighbours: int | None = HUB_DEGREE_THRESHOLD,
) -> DataFrame:
    """Suggest a new contact for each person, holding out the last week of interactions."""
    edges = filter_valid_edges(
        load_table(spark, data_dir, "graph_edges"), "seen_at"
    ).filter("src != dst")
    cutoff = build_cutoff_time_sql(edges, "seen_at", HOLDOUT_PERIOD)
    training_edges = edges.filter(f"seen_at < {cutoff}")
    return suggest_contacts(training_edges, "seen_at", HOLDOUT_PERIOD, hub_neighbours)
