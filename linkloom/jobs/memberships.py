"""Maintain a persistent table of vertex-to-group memberships."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from linkloom.operators.memberships import (
    MEMBERSHIP_SCHEMA,
    to_memberships,
    compare_groups,
    latest_memberships,
)
from linkloom.sources.merged_table import MergedTable


class MembershipTable:
    """One row per vertex, tracking its latest update so that stale updates never overwrite it."""

    def __init__(self, spark: SparkSession, path: str):
        self.table = MergedTable(spark, path, MEMBERSHIP_SCHEMA, latest_memberships)

    def start_from(self, vertices: DataFrame) -> None:
        """Initialize the table with ``vertex_id`` and ``group_id``. No-op if it already exists."""
        self.table.start_from(to_memberships(vertices))

    def apply(self, updates: DataFrame) -> DataFrame:
        """Upsert updates and return every vertex with its ``group_id`` and ``outcome``."""
        previous_df = self.table.read()
        self.table.merge(to_memberships(updates))
        return compare_groups(previous_df, self.table.read()).drop("old_group_id")
