"""Graph traversals of unbounded depth."""

from __future__ import annotations

from functools import reduce
from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count_if, expr, lit

from linkloom.operators.graph.edges import (
    to_bidirectional_arcs,
    build_triplets,
    get_vertex_ids,
)
from linkloom.operators.graph.iteration import (
    SNAPSHOTS_BEFORE_SHORTCUTS,
    STEPS_PER_SNAPSHOT,
    run_steps,
    cached_arcs,
)
from linkloom.operators.joins import lookup_join
from linkloom.sources.scratch import Snapshot, snapshot

# Only vertices with at most this many arcs are bypassed, which bounds the shortcuts added for each.
_LOW_DEGREE_THRESHOLD = 16

# Contraction continues while a step bypasses at least this number and this fraction of vertices.
_MIN_BYPASSED_VERTICES = 8
_MIN_BYPASSED_FRACTION = 0.03


def _search_shortest_paths(
    state: Snapshot, arcs: Snapshot, vertices: Snapshot, max_snapshots: int
) -> Snapshot:
    """Relax arcs by ``length`` until no ``best`` path is ``fresh``, or ``max_snapshots`` is hit.

    Only improved paths are propagated. A zero-length self-loop carries each vertex's new path from
    step to step, so the full set of paths is merged and materialised only every few steps.
    """
    self_loops = vertices.frame.selectExpr(
        "vertex_id AS src", "vertex_id AS dst", "0 AS length"
    )
    extended_path = "struct(best.depth + length AS depth, best.origin)"
    best_candidate = expr(
        f"min(struct({extended_path} AS best, length > 0 AS fresh)) AS offer"
    )
    shortest_path = expr("min(struct(best, fresh)) AS route")

    with cached_arcs(
        arcs.frame.unionByName(self_loops), arcs.rows + vertices.rows, vertices
    ) as cached:

        def relax_arcs(paths: DataFrame) -> DataFrame:
            improved = paths.filter("fresh")
            current_best = paths.selectExpr("src", "best AS to_beat")
            for _ in range(STEPS_PER_SNAPSHOT):
                improved = (
                    cached.with_source(improved)
                    .groupBy("dst")
                    .agg(best_candidate)
                    .selectExpr("dst AS src", "offer.*")
                    .join(current_best, "src", "left")
                    .filter("to_beat IS NULL OR best < to_beat")
                    .drop("to_beat")
                )
            all_paths = paths.withColumn("fresh", lit(False)).unionByName(improved)
            return all_paths.groupBy("src").agg(shortest_path).select("src", "route.*")

        frontier_depth = expr("min(IF(fresh, best.depth, NULL))")
        for _ in range(max_snapshots):
            state = run_steps(
                state, [relax_arcs], fresh=count_if("fresh"), frontier=frontier_depth
            )
            if not state.metrics["fresh"]:
                break
    return state


def _deduplicate_arcs(arcs: DataFrame) -> Snapshot:
    return snapshot(arcs.groupBy("src", "dst").agg(expr("min(length) AS length")))


def _with_shortcuts(arcs: DataFrame) -> Snapshot:
    """Add shortcut arcs so that a search crosses chain-like subgraphs in O(log n) steps.

    Each step contracts an independent set of low-degree vertices, joining their incoming arcs to
    their outgoing arcs. Distances between the remaining vertices are preserved, and the next step
    runs on the contracted graph.
    """
    levels = [_deduplicate_arcs(arcs.filter("src != dst"))]
    for seed in count():
        is_local_min = f"xxhash64({seed}, src) < min(xxhash64({seed}, dst))"
        bypass_flags = snapshot(
            to_bidirectional_arcs(levels[-1].frame)
            .groupBy("src")
            .agg(expr(f"count(1) <= {_LOW_DEGREE_THRESHOLD} AND {is_local_min}"))
            .toDF("vertex_id", "bypassed"),
            bypassed=count_if("bypassed"),
        )
        min_bypassed = max(
            _MIN_BYPASSED_VERTICES, _MIN_BYPASSED_FRACTION * bypass_flags.rows
        )
        if should_contract := bypass_flags.metrics["bypassed"] >= min_bypassed:
            triplets = build_triplets(levels[-1].frame, bypass_flags.frame)
            incoming = triplets.filter("dst_bypassed").selectExpr(
                "src", "dst via", "length first"
            )
            outgoing = triplets.filter("src_bypassed").selectExpr(
                "src AS via", "dst", "length"
            )
            shortcuts = incoming.join(outgoing, "via").selectExpr(
                "src", "dst", "first + length length"
            )
            unaffected_arcs = triplets.filter(
                "NOT (src_bypassed OR dst_bypassed)"
            ).select(shortcuts.columns)
            levels.append(
                _deduplicate_arcs(unaffected_arcs.union(shortcuts.filter("src != dst")))
            )
        bypass_flags.discard()
        if not should_contract:
            break
    all_arcs = _deduplicate_arcs(
        reduce(DataFrame.union, (level.frame for level in levels))
    )
    for level in levels:
        level.discard()
    return all_arcs


def find_nearest_origins(edges: DataFrame, is_origin: Column) -> DataFrame:
    """Return each vertex's nearest ``origin`` and its ``depth`` from it along directed edges.

    Ties go to the smallest origin id. Both columns are null for unreachable vertices. A
    long-running search drops the arcs into settled vertices and adds shortcuts to the rest.

    Args:
        is_origin: A predicate on ``vertex_id``.
    """
    distinct_edges = snapshot(edges.selectExpr("src", "dst", "1 AS length").distinct())
    vertices = snapshot(get_vertex_ids(distinct_edges.frame))
    origins = vertices.frame.filter(is_origin).selectExpr(
        "vertex_id AS src",
        "struct(0 AS depth, vertex_id AS origin) AS best",
        "true AS fresh",
    )
    max_snapshots = SNAPSHOTS_BEFORE_SHORTCUTS
    state = _search_shortest_paths(
        snapshot(origins), distinct_edges, vertices, max_snapshots
    )
    while state.metrics["fresh"]:
        settled = state.frame.filter(f"best.depth <= {state.metrics['frontier']}")
        arcs = _with_shortcuts(
            lookup_join(
                distinct_edges.frame,
                settled.selectExpr("src AS dst"),
                "dst",
                "left_anti",
            )
        )
        endpoints = snapshot(get_vertex_ids(arcs.frame))
        max_snapshots = 4 * max_snapshots
        state = _search_shortest_paths(state, arcs, endpoints, max_snapshots)
        arcs.discard()
        endpoints.discard()
    distinct_edges.discard()
    depths = state.frame.selectExpr("src AS vertex_id", "best.*")
    return vertices.frame.join(depths, "vertex_id", "left")


def find_roots(nodes: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``node`` by following ``parent`` pointers.

    A node is a root if its parent is null or does not exist. Pointer jumping resolves a chain of
    length n in log n steps. If a step resolves no nodes, the rest must be in or below a cycle, and
    they get nulls.
    """
    nodes = snapshot(nodes.select("node", "parent")).frame
    parents = nodes.selectExpr("node AS parent", "true AS has_parent")
    resolved_count = count_if("arrived")
    state = snapshot(
        lookup_join(nodes, parents, "parent", "left").selectExpr(
            "node",
            "IF(has_parent, parent, node) AS ancestor",
            "IF(has_parent, 1L, 0L) AS depth",
            "has_parent IS NULL AS arrived",
        ),
        arrivals=resolved_count,
    )
    resolved_batches = []
    while 0 < state.metrics["arrivals"] < state.rows:
        all_nodes = reduce(DataFrame.unionByName, resolved_batches, state.frame)
        next_pointers = all_nodes.toDF(
            "ancestor", "next_ancestor", "next_depth", "arrived"
        )
        resolved_batches.append(state.frame.filter("arrived"))
        unresolved = state.frame.filter("NOT arrived").drop("arrived")
        state = snapshot(
            lookup_join(unresolved, next_pointers, "ancestor").selectExpr(
                "node",
                "next_ancestor AS ancestor",
                "depth + next_depth AS depth",
                "arrived",
            ),
            arrivals=resolved_count,
        )
    return reduce(DataFrame.unionByName, resolved_batches, state.frame).selectExpr(
        "node",
        "IF(arrived, ancestor, NULL) AS root",
        "int(IF(arrived, depth, NULL)) AS depth",
    )
