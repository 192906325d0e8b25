"""HITS hub and authority scores (Kleinberg, "Authoritative sources in a hyperlinked environment")."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial
from itertools import cycle

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from linkloom.functions.arrays import reduce_by_key
from linkloom.operators.graph.blocks import should_use_blocks
from linkloom.operators.graph.iteration import (
    CachedArcs,
    run_steps,
    cached_arcs,
    repeated,
    split_into_snapshot_intervals,
)
from linkloom.operators.graph.pagerank import LinkGraph
from linkloom.operators.graph.spreading import PropagationRule, spread
from linkloom.sources.scratch import Snapshot

# Hub scores propagate forward along edges to become authority scores, which propagate backward.
_HITS_RULE = PropagationRule(
    message=lambda is_forward, score, is_hub: [score * (is_forward == is_hub)],
    combine=lambda receivers, scores: reduce_by_key([receivers], scores),
    update=lambda values, receivers, sums: [
        np.bincount(receivers, sums, len(values[0])) * 1.0,
        ~values[1],
    ],
    shared=2,
)


def _propagate_scores(arcs: CachedArcs, scores: DataFrame) -> DataFrame:
    return (
        arcs.with_source(scores)
        .groupBy(expr("dst AS src"))
        .agg(expr("sum(score) AS score"))
    )


@contextmanager
def _hits_propagator(graph: LinkGraph) -> Iterator[Callable[..., DataFrame]]:
    """Yield a function that runs ``times`` propagation steps, alternating forward and backward."""
    arcs = graph.shares().select("src", "dst")
    if should_use_blocks(arcs, graph.edges.rows):
        directions = arcs.selectExpr(
            "stack(2, src, dst, true, dst, src, false) AS (src, dst, is_along)"
        )
        with graph.blocks(directions) as blocks:
            yield partial(
                spread,
                blocks,
                _HITS_RULE,
                schema="src BIGINT, score DOUBLE, is_hub BOOLEAN",
            )
        return
    with (
        cached_arcs(arcs, graph.edges.rows, graph.vertices) as forward,
        cached_arcs(
            arcs.toDF("dst", "src"), graph.edges.rows, graph.vertices
        ) as backward,
    ):
        directions = cycle([forward, backward])
        yield partial(
            repeated, lambda scores: _propagate_scores(next(directions), scores)
        )


def _normalize_scores(scores: Snapshot) -> DataFrame:
    return scores.frame.withColumn("score", col("score") / scores.metrics["total"])


def _propagate_and_normalize(
    scores: DataFrame, propagate: Callable[..., DataFrame], num_steps: int
) -> DataFrame:
    """Propagate scores, normalizing only at snapshots, which suffices as the steps are linear."""
    current = None
    total = expr("nvl(sum(score), 1)")
    for interval in split_into_snapshot_intervals(num_steps):
        previous = current
        current = run_steps(scores, [partial(propagate, times=interval)], total=total)
        scores = _normalize_scores(current)
        if previous:
            previous.discard()
    return scores


def compute_hits(edges: DataFrame, rounds: int = 10) -> DataFrame:
    """Compute the ``hub`` and ``authority`` score of each ``vertex_id``; each column sums to one.

    Hub scores start uniform. Each round sets a vertex's authority score to the sum of its
    in-neighbours' hub scores, then its hub score to the sum of its out-neighbours' authority
    scores. Duplicate edges count once, and self-loops are ignored.
    """
    if rounds < 1:
        raise ValueError("need at least one round")
    graph = LinkGraph.build(
        edges.filter("src != dst").selectExpr("src", "dst", "1L AS weight")
    )
    vertices = graph.vertices.frame
    with _hits_propagator(graph) as propagate:
        initial_scores = vertices.selectExpr(
            "number AS src", "1D AS score", "true AS is_hub"
        )
        authorities = _propagate_and_normalize(
            initial_scores, propagate, 2 * rounds - 1
        )
        hubs = _propagate_and_normalize(authorities, propagate, 1).drop("is_hub")
    graph.edges.discard()
    return (
        vertices.join(hubs.toDF("number", "hub"), "number", "left")
        .join(authorities.drop("is_hub").toDF("number", "authority"), "number", "left")
        .selectExpr("vertex_id", "nvl(hub, 0) AS hub", "nvl(authority, 0) AS authority")
    )
