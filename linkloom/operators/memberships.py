"""Resolve group memberships from late, duplicate or out-of-order updates."""

from __future__ import annotations

from pyspark.sql import DataFrame

from linkloom.operators.ranking import latest_per_key

MEMBERSHIP_SCHEMA = (
    "vertex_id BIGINT, group_id BIGINT, changed_at TIMESTAMP_NTZ, update_id BIGINT"
)


def to_memberships(df: DataFrame) -> DataFrame:
    """Project vertices or updates to the membership schema.

    A row without a timestamp is treated as older than any update.
    """
    if "changed_at" in df.columns:
        return df.select("vertex_id", "group_id", "changed_at", "update_id")
    return df.selectExpr(
        "vertex_id",
        "group_id",
        "CAST(NULL AS TIMESTAMP_NTZ) AS changed_at",
        "CAST(NULL AS BIGINT) AS update_id",
    )


def latest_memberships(memberships: DataFrame) -> DataFrame:
    """Return the latest row for each vertex, by ``changed_at`` and then ``update_id``."""
    return latest_per_key(memberships, "vertex_id", "changed_at", "update_id")


def compare_groups(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each vertex of ``after`` with its ``old_group_id`` and an ``outcome``.

    The outcome is ``inserted``, ``changed`` or ``kept``.
    """
    old_groups = before.selectExpr(
        "vertex_id", "group_id AS old_group_id", "true AS known"
    )
    return after.join(old_groups, "vertex_id", "left").selectExpr(
        "vertex_id",
        "old_group_id",
        "group_id",
        "CASE WHEN known IS NULL THEN 'inserted' WHEN group_id <=> old_group_id THEN 'kept'"
        " ELSE 'changed' END AS outcome",
    )


def get_old_and_new_labels(vertices: DataFrame, updates: DataFrame) -> DataFrame:
    """Return each existing vertex's ``old`` and ``new`` label, using its id if it has no group."""
    latest = latest_memberships(updates).selectExpr(
        "vertex_id", "nvl(group_id, vertex_id) AS new"
    )
    return vertices.join(latest, "vertex_id", "left").selectExpr(
        "nvl(group_id, vertex_id) AS old", "coalesce(new, group_id, vertex_id) AS new"
    )
