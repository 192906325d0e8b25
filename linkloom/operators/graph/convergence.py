"""PageRank iterated until every rank is provably within a tolerance of its converged value."""

from __future__ import annotations

import logging
import math
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit

from linkloom.operators.graph.iteration import STEPS_PER_SNAPSHOT, Step, run_steps
from linkloom.operators.graph.pagerank import LinkGraph, RankSettings, rank_step
from linkloom.sources.scratch import Snapshot

_log = logging.getLogger(__name__)

_MIN_TOLERANCE = 1e-10

# Ranks from the current and previous iterations, newest first.
_RECENT_RANK_COLUMNS = ("rank", "rank_1", "rank_2", "rank_3")


def _error_bound(vertex_count: int, settings: RankSettings) -> Column:
    """Return an aggregate that bounds every rank's relative error, using the latest deltas.

    The error solves the PageRank equation with those deltas in place of the reset term. Deltas
    within a fraction of the reset term therefore leave errors within that fraction of each rank.
    Deltas within a fraction of the ranks themselves are amplified by at most the mean length of the
    random walks that contribute to a rank, which is logarithmic in the size of the graph.
    """
    teleport_prob = 1 - settings.damping
    walk_length = (
        math.log(max(vertex_count, 1) / teleport_prob) / -math.log(settings.damping)
        + 1 / teleport_prob
        + 1
    )
    return expr(
        f"nvl(least(max(abs(rank - rank_1)) / {settings.reset}D,"
        f" max(abs(rank - rank_1) / rank) * {walk_length}D), 0)"
    )


def _delta_gram_matrix() -> Column:
    """Return an aggregate that computes the Gram matrix of the recent relative rank deltas."""
    deltas = [
        f"({new} - {old}) / rank"
        for new, old in zip(_RECENT_RANK_COLUMNS, _RECENT_RANK_COLUMNS[1:])
    ]
    rows = (", ".join(f"sum({a} * {b})" for b in deltas) for a in deltas)
    return array(*(expr(f"array({row})") for row in rows))


def _build_extrapolated_step(
    step: Step, gram_matrix: list[list[float]], reset: float
) -> Step:
    """Wrap ``step`` to start from the combination of recent ranks that minimizes the residual.

    This is reduced rank extrapolation. It removes the slowest-decaying error components, which
    saves about a third of the passes over the edges.
    """
    # A small ridge term keeps the system solvable when the deltas are nearly collinear.
    regularized = np.array(gram_matrix) / np.trace(gram_matrix) + 1e-12 * np.eye(
        len(gram_matrix)
    )
    weights = np.linalg.solve(regularized, np.ones(len(gram_matrix)))
    weighted_sum = " + ".join(
        f"{w}D * {name}"
        for w, name in zip(weights / weights.sum(), _RECENT_RANK_COLUMNS)
    )
    return lambda ranks: step(
        ranks.selectExpr("src", f"greatest({weighted_sum}, {reset}D) AS rank")
    )


def _initialize_ranks(
    graph: LinkGraph, initial_ranks: DataFrame | None, reset: float
) -> DataFrame:
    if initial_ranks is None:
        return graph.vertices.frame.selectExpr("number AS src", "1D AS rank")
    joined = graph.vertices.frame.join(
        initial_ranks.select("vertex_id", "rank"), "vertex_id", "left"
    )
    return joined.selectExpr("number AS src", f"greatest(rank, {reset}D) AS rank")


def _iterate_until_converged(
    graph: LinkGraph,
    initial_ranks: DataFrame | None,
    tolerance: float,
    settings: RankSettings,
) -> Snapshot:
    if tolerance < _MIN_TOLERANCE:
        raise ValueError(
            f"double precision cannot prove a tolerance below {_MIN_TOLERANCE}"
        )
    metrics = {
        "error": _error_bound(graph.vertices.rows, settings),
        "products": _delta_gram_matrix(),
        "total": F.sum("rank"),
    }
    state = _initialize_ranks(graph, initial_ranks, settings.reset)
    with rank_step(graph, settings, lit(True), _RECENT_RANK_COLUMNS[1:]) as step:
        base_step = partial(step, times=STEPS_PER_SNAPSHOT)
        next_step, residual_threshold = base_step, math.inf
        while True:
            state = run_steps(state, [next_step], **metrics)
            _log.info("ranks are within %.2g of their limit", state.metrics["error"])
            if state.metrics["error"] <= tolerance / (1 + tolerance):
                return state
            # Base steps always converge, so extrapolate again only once the residual has shrunk.
            next_step, gram_matrix = base_step, state.metrics["products"]
            if gram_matrix[0][0] < residual_threshold:
                next_step = _build_extrapolated_step(
                    base_step, gram_matrix, settings.reset
                )
                residual_threshold = gram_matrix[0][0] / 2


def converged_page_rank(
    edges: DataFrame,
    initial_ranks: DataFrame | None = None,
    tolerance: float = 0.001,
    settings: RankSettings = RankSettings(),
) -> DataFrame:
    """Solve ``rank = reset + damping * received`` to within a relative tolerance for every vertex.

    Args:
        initial_ranks: ``vertex_id`` and ``rank`` from a similar graph, used as a warm start to
            save iterations.
    """
    graph = LinkGraph.build(edges)
    ranks = _iterate_until_converged(graph, initial_ranks, tolerance, settings)
    return graph.finish(ranks.frame).select("vertex_id", "rank")


def compute_visit_probabilities(
    edges: DataFrame, tolerance: float = 0.001, damping: float = 0.85
) -> DataFrame:
    """Compute PageRank as probabilities, redistributing the rank of dangling vertices uniformly.

    Redistribution only scales the solution of :func:`converged_page_rank`, so one final
    normalization replaces a global sum in every iteration. Normalizing can double the error.
    """
    graph = LinkGraph.build(edges)
    settings = RankSettings(damping=damping, reset=1 - damping)
    ranks = _iterate_until_converged(graph, None, tolerance / (2 + tolerance), settings)
    probability = col("rank") / ranks.metrics["total"]
    return graph.finish(ranks.frame).select("vertex_id", probability.alias("rank"))
