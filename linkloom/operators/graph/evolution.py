"""Detect weekly communities and track them across consecutive weeks."""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from contextvars import copy_context
from datetime import date
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from linkloom.operators.graph.local_moving import LouvainSettings
from linkloom.operators.graph.louvain import detect_communities
from linkloom.operators.joins import lookup_join
from linkloom.operators.records import sum_columns
from linkloom.sources.scratch import snapshot
from linkloom.sources.tables import create_literal_table

_MAX_CONCURRENT_WEEKS = 4


def detect_weekly_communities(
    edges: DataFrame, time_col: str, settings: LouvainSettings = LouvainSettings()
) -> DataFrame:
    """Return the ``community`` of each ``vertex_id`` for every ``week`` in which it is active.

    Weeks start on Monday. Louvain runs independently per week, so adding a week does not affect
    the others. The edges are read once and materialized sorted by week, and a few runs execute
    concurrently. Edges with a null timestamp are ignored.
    """
    date_expr = f"CAST({time_col} AS DATE)"
    weekly_edges = edges.filter(f"{time_col} IS NOT NULL").selectExpr(
        f"date_sub({date_expr}, weekday({date_expr})) AS week", "src", "dst", "weight"
    )
    edges_snapshot = snapshot(
        sum_columns(weekly_edges, "week", "src", "dst").sortWithinPartitions("week"),
        weeks=expr("array_join(collect_set(string(week)), ' ')"),
    )

    def detect_for_week(week: date) -> DataFrame:
        labels = detect_communities(
            edges_snapshot.frame.filter(col("week") == week), settings=settings
        )
        return snapshot(
            labels.select(lit(week).alias("week"), "vertex_id", "community")
        ).frame

    weeks = map(date.fromisoformat, edges_snapshot.metrics["weeks"].split())
    with ThreadPoolExecutor(_MAX_CONCURRENT_WEEKS) as pool:
        futures = [
            pool.submit(copy_context().run, detect_for_week, week) for week in weeks
        ]
    edges_snapshot.discard()
    id_type = edges.schema["src"].dataType.simpleString()
    schema = f"week DATE, vertex_id {id_type}, community {id_type}"
    empty_df = create_literal_table(edges.sparkSession, [], schema)
    return reduce(DataFrame.union, (future.result() for future in futures), empty_df)


def _find_strongest_match(
    matches: DataFrame, side_col: str, other_col: str
) -> DataFrame:
    """Return each community's match count, its strongest match, and that match's own count."""
    best_matches = matches.groupBy(side_col).agg(
        expr("count(1) AS matches"),
        expr(f"max_by({other_col}, struct(shared, {other_col})) AS {other_col}"),
    )
    reverse_counts = matches.groupBy(other_col).agg(expr("count(1) AS their_matches"))
    return lookup_join(best_matches, reverse_counts, other_col)


def track_communities(memberships: DataFrame, min_overlap: float = 0.5) -> DataFrame:
    """Return one row per ``week`` and ``community``, with its lineage across adjacent weeks.

    Communities of consecutive weeks match if they share at least ``min_overlap`` of the smaller
    one. ``origin`` is born, continued, merged or split, and ``fate`` is ends, continues, merges or
    splits, or null in the last week. ``predecessor`` and ``successor`` are the strongest matches.
    """
    members_snapshot = snapshot(
        memberships.selectExpr("week", "vertex_id", "struct(week, community) AS id"),
        last_week=expr("nvl(unix_date(max(week)), 0)"),
    )
    members = members_snapshot.frame
    sizes = members.groupBy("id").agg(expr("count(1) AS members"))
    overlaps = snapshot(
        members.selectExpr("date_add(week, 7) AS week", "vertex_id", "id AS earlier")
        .join(members.withColumnRenamed("id", "later"), ["week", "vertex_id"])
        .groupBy("earlier", "later")
        .agg(expr("count(1) AS shared"))
    ).frame
    with_sizes = overlaps
    for side in ("earlier", "later"):
        with_sizes = lookup_join(
            with_sizes, sizes.toDF(side, f"{side}_size"), side, keys_from=overlaps
        )
    matches = snapshot(
        with_sizes.filter(f"shared >= {min_overlap} * least(earlier_size, later_size)")
    ).frame

    origins = _find_strongest_match(matches, "later", "earlier").selectExpr(
        "later AS id",
        "CASE WHEN matches > 1 THEN 'merged' WHEN their_matches > 1 THEN 'split'"
        " ELSE 'continued' END AS origin",
        "earlier.community AS predecessor",
    )
    fates = _find_strongest_match(matches, "earlier", "later").selectExpr(
        "earlier AS id",
        "CASE WHEN matches > 1 THEN 'splits' WHEN their_matches > 1 THEN 'merges'"
        " ELSE 'continues' END AS fate",
        "later.community AS successor",
    )
    is_last_week = f"unix_date(id.week) = {members_snapshot.metrics['last_week']}"
    return (
        sizes.join(origins, "id", "left")
        .join(fates, "id", "left")
        .selectExpr(
            "id.*",
            "members",
            "nvl(origin, 'born') AS origin",
            "predecessor",
            f"IF({is_last_week}, NULL, nvl(fate, 'ends')) AS fate",
            "successor",
        )
    )
