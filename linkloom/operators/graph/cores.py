"""K-core decomposition.

A vertex's core number is the largest k for which it belongs to a subgraph of minimum degree k.
Estimates start at the degree and are replaced by the h-index of the neighbours' estimates until
none decreases, which finds all cores at once (Montresor, De Pellegrini and Miorandi, "Distributed
k-core decomposition"). The estimates table holds the vertex ``src``, its current ``core`` estimate
and the ``previous`` one.
"""

from __future__ import annotations

from collections import defaultdict
from contextlib import ExitStack
from functools import cache, partial
from itertools import count

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from linkloom.functions.arrays import Columns, reduce_by_key, find_run_starts
from linkloom.operators.graph.blocks import Blocks, graph_blocks, should_use_blocks
from linkloom.operators.graph.components import (
    partition_vertices,
    with_component_totals,
)
from linkloom.operators.graph.edges import (
    to_bidirectional_arcs,
    count_neighbours,
    get_neighbour_pairs,
    build_triplets,
)
from linkloom.operators.graph.iteration import (
    SNAPSHOTS_BEFORE_SHORTCUTS,
    STEPS_PER_SNAPSHOT,
    CachedArcs,
    run_steps,
    cached_arcs,
)
from linkloom.operators.graph.spreading import PropagationRule, spread
from linkloom.sources.scratch import snapshot

# Limits for local convergence within one task: maximum vertex count and maximum vertex degree.
_VERTICES_PER_PARTITION = 50_000
_LOW_DEGREE_THRESHOLD = 16


def _update_estimates(arcs: CachedArcs, estimates: DataFrame) -> DataFrame:
    """Compute h-indexes. Equal estimates are pre-aggregated so hubs sort only distinct values."""
    cumulative_count = (
        "sum(n) OVER (PARTITION BY dst ORDER BY core DESC ROWS UNBOUNDED PRECEDING)"
    )
    return (
        arcs.with_source(estimates)
        .groupBy("dst", "core")
        .agg(
            expr("count_if(src != dst) AS n"),
            expr("max(IF(src = dst, core, NULL)) AS own"),
        )
        .selectExpr(
            "dst AS src", "own", f"least(core, {cumulative_count}) AS supported"
        )
        .groupBy("src")
        .agg(expr("max(supported) AS core"), expr("max(own) AS previous"))
    )


def _update_estimates_in_blocks(
    blocks: Blocks, estimates: DataFrame, times: int = 1
) -> DataFrame:
    """Run ``times`` rounds of :func:`_update_estimates`, sending only estimates between blocks."""

    def compute_h_indexes(
        state: Columns, receivers: np.ndarray, cores: np.ndarray, n: np.ndarray
    ) -> Columns:
        starts = find_run_starts(receivers)
        running_total = n.cumsum()
        updated = state[0].copy()
        lengths = np.diff(starts, append=len(n))
        count_at_least = (
            np.repeat(running_total[starts + lengths - 1], lengths) - running_total + n
        )
        updated[receivers[starts]] = np.maximum.reduceat(
            np.minimum(cores, count_at_least), starts
        )
        return updated, state[0]

    rule = PropagationRule(
        lambda n, core: [core, n],
        lambda dst, core, n: reduce_by_key([dst, core], n),
        compute_h_indexes,
    )
    schema = "src BIGINT, core BIGINT, previous BIGINT"
    return spread(blocks, rule, estimates.select("src", "core"), times, schema)


def _mark_active_vertices(arcs: CachedArcs, estimates: DataFrame) -> DataFrame:
    """Flag a vertex as active (``shaken``) if a neighbour may just have dropped below its core."""
    neighbour_decreases = (
        arcs.with_source(estimates.where("core < previous"))
        .groupBy(expr("dst AS src"))
        .agg(expr("min(core) AS lowest"), expr("max(previous) AS highest"))
    )
    return estimates.join(neighbour_decreases, "src", "left").selectExpr(
        "src", "core", "nvl(lowest < core AND core <= highest, false) AS shaken"
    )


def _update_active_estimates(arcs: CachedArcs, flagged: DataFrame) -> DataFrame:
    updated = _update_estimates(
        arcs.into(flagged.where("shaken").selectExpr("src AS dst")), flagged
    )
    return updated.union(
        flagged.where("NOT shaken").selectExpr("src", "core", "core AS previous")
    )


def _cascade_along_chains(pairs: DataFrame, estimates: DataFrame) -> DataFrame:
    """Apply in one step the decreases that would otherwise cascade one by one, e.g. along a chain.

    A vertex with just enough neighbours to support its estimate decreases as soon as a neighbour
    with the same estimate does. A connected set of such vertices therefore decreases as a whole if
    any of them already has too few supporting neighbours.
    """
    triplets = build_triplets(pairs, estimates.selectExpr("src AS vertex_id", "core"))
    slack = snapshot(
        triplets.selectExpr(
            "stack(2, src, src_core, dst_core, dst, dst_core, src_core) AS (vertex_id, core, other)"
        )
        .groupBy("vertex_id", "core")
        .agg(expr("count_if(other >= core) - core AS spare"))
    ).frame
    critical_vertices = slack.where("spare <= 0")
    critical_pairs = build_triplets(pairs, critical_vertices.drop("spare")).where(
        "src_core = dst_core"
    )
    flagged = with_component_totals(
        critical_pairs, slack, expr("min(spare) < 0 AS falls")
    )
    return flagged.selectExpr(
        "vertex_id AS src", "core - int(falls) AS core", "core AS previous"
    )


def _partition_low_degree_vertices(pairs: DataFrame, counts: DataFrame) -> DataFrame:
    low_degree = counts.where(f"neighbours <= {_LOW_DEGREE_THRESHOLD}")
    return partition_vertices(
        build_triplets(pairs, low_degree).dropna(), _VERTICES_PER_PARTITION
    )


def _converge_within_partitions(
    arcs: CachedArcs, partitions: DataFrame, estimates: DataFrame
) -> DataFrame:
    """Iterate to convergence locally in each partition that has a decreased estimate.

    This speeds up graphs such as strips and meshes. Estimates outside the partition are held fixed.
    They are upper bounds, so the partition's estimates never drop below the true core numbers.
    """

    def converge_partition(pdf: pd.DataFrame) -> pd.DataFrame:
        cores = dict(zip(pdf.src, pdf.core))
        neighbours = defaultdict(list)
        for src, dst in zip(pdf.src, pdf.dst):
            neighbours[dst] += [src] if src != dst else []
        pending = set(neighbours)
        while pending:
            vertex = pending.pop()
            neighbour_cores = sorted(
                (cores[other] for other in neighbours[vertex]), reverse=True
            )
            h_index = sum(core >= rank for rank, core in enumerate(neighbour_cores, 1))
            if h_index < cores[vertex]:
                cores[vertex] = h_index
                pending.update(
                    other for other in neighbours[vertex] if other in neighbours
                )
        return pd.DataFrame(
            {"src": list(neighbours), "core": [cores[v] for v in neighbours]}
        )

    decreased = partitions.join(
        estimates.where("core < previous"), expr("vertex_id = src")
    )
    members = partitions.join(decreased.select("patch").distinct(), "patch").toDF(
        "patch", "dst"
    )
    current = estimates.select("src", "core")
    grouped_arcs = arcs.into(members).with_source(current).groupBy("patch")
    candidates = grouped_arcs.applyInPandas(converge_partition, current.schema).union(
        current
    )
    return candidates.groupBy("src").agg(expr("min(core) AS core"))


def compute_core_numbers(edges: DataFrame) -> DataFrame:
    """Compute ``core`` for vertices with a neighbour, ignoring direction, weight and self-loops."""
    pairs = snapshot(get_neighbour_pairs(edges))
    counts = snapshot(count_neighbours(pairs.frame))
    self_loops = counts.frame.selectExpr("vertex_id AS src", "vertex_id AS dst")
    all_arcs = to_bidirectional_arcs(pairs.frame).unionByName(self_loops)
    state = counts.frame.toDF("src", "core")
    changed_count = counts.rows
    get_partitions = cache(
        partial(_partition_low_degree_vertices, pairs.frame, counts.frame)
    )
    arc_count = 2 * pairs.rows + counts.rows
    blocks = None

    with ExitStack() as stack:
        # Cache arc rows lazily: with blocks, only the local convergence step needs them.
        get_arcs = cache(
            lambda: stack.enter_context(cached_arcs(all_arcs, arc_count, counts))
        )
        if should_use_blocks(pairs.frame, arc_count):
            unit_arcs = to_bidirectional_arcs(pairs.frame).selectExpr("*", "1L AS n")
            ids = self_loops.select("src")
            blocks = stack.enter_context(
                graph_blocks(unit_arcs, arc_count, ids, counts.rows)
            )
        update = (
            partial(_update_estimates_in_blocks, blocks)
            if blocks
            else partial(_update_estimates, get_arcs())
        )
        for round_number in count(1):
            if blocks:
                steps, snapshot_interval = [
                    partial(update, times=STEPS_PER_SNAPSHOT)
                ], 1
            elif get_arcs().pays_to_narrow(changed_count):
                incremental_steps = [
                    partial(_mark_active_vertices, get_arcs()),
                    partial(_update_active_estimates, get_arcs()),
                ]
                steps, snapshot_interval = incremental_steps * STEPS_PER_SNAPSHOT, 1
            else:
                steps, snapshot_interval = [
                    update
                ] * STEPS_PER_SNAPSHOT, STEPS_PER_SNAPSHOT
            state = run_steps(
                state,
                steps,
                snapshot_interval,
                fallen=expr("count_if(core < previous)"),
            )
            changed_count = state.metrics["fallen"]
            if not changed_count:
                break
            if round_number % SNAPSHOTS_BEFORE_SHORTCUTS == 0:
                state = run_steps(
                    state, [partial(_cascade_along_chains, pairs.frame), update], 1
                )
            elif round_number > SNAPSHOTS_BEFORE_SHORTCUTS:
                converge_locally = partial(
                    _converge_within_partitions, get_arcs(), get_partitions()
                )
                state = run_steps(state, [converge_locally, update], 1)
    return state.frame.selectExpr("src AS vertex_id", "int(core) AS core")
