"""PageRank over weighted, directed edges, for a fixed number of iterations."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    monotonically_increasing_id,
    when,
)
from pyspark.sql.types import LongType

from linkloom.functions.arrays import Columns, reduce_by_key
from linkloom.operators.graph.blocks import Blocks, graph_blocks, should_use_blocks
from linkloom.operators.graph.edges import build_triplets, compute_weighted_degrees
from linkloom.operators.graph.iteration import (
    run_steps,
    cached_arcs,
    repeated,
    split_into_snapshot_intervals,
)
from linkloom.operators.graph.spreading import PropagationRule, divide_by_source, spread
from linkloom.operators.joins import lookup_join
from linkloom.operators.records import sum_columns
from linkloom.sources.scratch import Snapshot, snapshot


@dataclass(frozen=True)
class RankSettings:
    """PageRank parameters. Each iteration sets ``rank = reset + damping * received``.

    ``reset`` is separate from ``damping`` because ``1 - 0.85 != 0.15`` in floating point.
    """

    iterations: int = 10
    damping: float = 0.85
    reset: float = 0.15

    def __post_init__(self) -> None:
        if self.iterations < 1 or not 0 < self.damping < 1 or self.reset <= 0:
            raise ValueError("need iterations >= 1, 0 < damping < 1 and reset > 0")


@dataclass(frozen=True)
class LinkGraph:
    """A directed graph with numeric vertex keys, so iterations never shuffle long string ids.

    Numbers are assigned in id order, which co-locates a site's pages and links in one block.

    Attributes:
        vertices: ``vertex_id``, its ``number``, ``in_weight``, ``out_weight`` and input attributes.
        edges: The merged edges, keyed by the original vertex ids.
    """

    vertices: Snapshot
    edges: Snapshot

    @classmethod
    def build(cls, edges: DataFrame, vertices: DataFrame | None = None) -> LinkGraph:
        """Merge parallel edges and snapshot the graph. A null ``dst`` only declares its ``src``."""
        weighted_edges = edges.selectExpr(
            "src", "dst", "IF(dst IS NULL, 0, weight) AS weight"
        )
        # Sorting by source improves id compression, both here and in downstream shuffles.
        merged = snapshot(
            sum_columns(weighted_edges, "src", "dst").sortWithinPartitions("src")
        )
        degrees = compute_weighted_degrees(merged.frame, vertices).filter(
            "vertex_id IS NOT NULL"
        )
        if _has_long_ids(edges):
            return cls(snapshot(degrees.withColumn("number", col("vertex_id"))), merged)
        sorted_degrees = degrees.repartitionByRange("vertex_id").sortWithinPartitions(
            "vertex_id"
        )
        return cls(
            snapshot(
                sorted_degrees.withColumn("number", monotonically_increasing_id())
            ),
            merged,
        )

    def shares(self) -> DataFrame:
        """Return arcs between vertex numbers, each with its ``share`` of the source's rank."""
        edges = self.edges.frame.filter("dst IS NOT NULL")
        vertices = self.vertices.frame
        if _has_long_ids(edges):
            sources = vertices.selectExpr("vertex_id AS src", "out_weight")
            return lookup_join(edges, sources, "src").selectExpr(
                "src", "dst", "weight / out_weight AS share"
            )
        return build_triplets(
            edges, vertices.select("vertex_id", "number", "out_weight")
        ).selectExpr(
            "src_number AS src", "dst_number AS dst", "weight / src_out_weight AS share"
        )

    @contextmanager
    def blocks(self, arcs: DataFrame) -> Iterator[Blocks]:
        """Partition arcs between vertex numbers into blocks for the duration of a loop."""
        arcs_snapshot = snapshot(arcs)
        vertex_numbers = self.vertices.frame.select("number")
        try:
            with graph_blocks(
                arcs_snapshot.frame,
                arcs_snapshot.rows,
                vertex_numbers,
                self.vertices.rows,
            ) as blocks:
                yield blocks
        finally:
            arcs_snapshot.discard()

    @contextmanager
    def share_blocks(self) -> Iterator[Blocks]:
        """Partition the arcs of :meth:`shares` into blocks.

        Raw weights compress better than shares, so they are shuffled first and normalized after.
        """
        edges = self.edges.frame.filter("dst IS NOT NULL")
        vertices = self.vertices.frame
        weight_expr = "nvl(double(weight), 0) AS weight"
        vertex_numbers = vertices.select("number")
        if _has_long_ids(edges):
            arcs = edges.selectExpr("src", "dst", weight_expr)
            blocks_context = graph_blocks(
                arcs, self.edges.rows, vertex_numbers, self.vertices.rows
            )
        else:
            arcs = build_triplets(edges, vertices.select("vertex_id", "number"))
            blocks_context = self.blocks(
                arcs.selectExpr("src_number src", "dst_number dst", weight_expr)
            )
        with blocks_context as blocks:
            divide_by_source(
                blocks, vertices.selectExpr("number", "double(out_weight)")
            )
            yield blocks

    def finish(self, ranks: DataFrame) -> DataFrame:
        """Discard the edges and join the final ranks, keyed by number in ``src``, to the vertices."""
        self.edges.discard()
        ranks_by_number = ranks.selectExpr("src AS number", "rank")
        return self.vertices.frame.join(ranks_by_number, "number").drop("number")


def _has_long_ids(edges: DataFrame) -> bool:
    return isinstance(edges.schema["src"].dataType, LongType)


def _build_block_rank_step(
    blocks: Blocks,
    graph: LinkGraph,
    settings: RankSettings,
    trusted: Column | None,
    history_cols: Sequence[str],
) -> Callable[..., DataFrame]:
    """Build the block-based :func:`rank_step`. Within a block, dropped vertices have rank 0."""
    reset = settings.reset
    damping = settings.damping
    drop_unreached = trusted is None
    gets_reset = lit(False) if drop_unreached else coalesce(trusted, lit(False))
    reset_flags = blocks.deal(
        graph.vertices.frame.select("number", gets_reset.alias("earns")), "fixed"
    )

    def update(values: Columns, receivers: np.ndarray, sums: np.ndarray) -> Columns:
        *ranks, is_trusted = values
        rank = is_trusted * float(reset)
        rank[receivers] += damping * sums + reset * (drop_unreached & (sums > 0))
        return rank, *ranks[: len(history_cols)], is_trusted

    rule = PropagationRule(
        lambda share, rank: [share * rank],
        lambda dst, contribs: reduce_by_key([dst], contribs),
        update,
    )

    def run_iterations(ranks: DataFrame, times: int = 1) -> DataFrame:
        # Skip sending earlier ranks that these iterations would evict from the history.
        input_cols = [
            "rank",
            *(name for name in history_cols[:-times] if name in ranks.columns),
        ]
        output_cols = ["rank", *history_cols][: len(input_cols) + times]
        schema = f"src BIGINT, {', '.join(f'{name} DOUBLE' for name in output_cols)}, earns BOOLEAN"
        new_ranks = spread(
            blocks, rule, ranks.select("src", *input_cols), times, schema, reset_flags
        )
        return (new_ranks.filter("rank > 0") if drop_unreached else new_ranks).drop(
            "earns"
        )

    return run_iterations


@contextmanager
def rank_step(
    graph: LinkGraph,
    settings: RankSettings,
    trusted: Column | None,
    history_cols: Sequence[str] = (),
) -> Iterator[Callable[..., DataFrame]]:
    """Yield a function that runs ``times`` iterations on vertex numbers ``src`` and ``rank``.

    If ``trusted`` is given, every vertex gets a self-loop that carries no rank. This retains the
    vertex without an outer join, and tells the aggregation whether it receives the reset term.
    The self-loop also carries forward the ranks of earlier iterations, in ``history_cols``.
    """
    if should_use_blocks(
        graph.vertices.frame.selectExpr("number AS src"), graph.edges.rows
    ):
        with graph.share_blocks() as blocks:
            yield _build_block_rank_step(blocks, graph, settings, trusted, history_cols)
        return
    arcs = graph.shares().withColumn("trusted", lit(trusted is None))
    if trusted is not None:
        flagged_vertices = graph.vertices.frame.withColumn("trusted", trusted)
        arcs = arcs.unionByName(
            flagged_vertices.selectExpr(
                "number AS src", "number AS dst", "0D AS share", "trusted"
            )
        )
    receiver = expr("dst AS src")
    rank = expr(
        f"IF(max(trusted), {settings.reset}D, 0) + {settings.damping}D * sum(rank * share) AS rank"
    )
    lag_exprs = {
        newer: expr(f"max(IF(src = dst, {newer}, NULL)) AS {older}")
        for newer, older in zip(["rank", *history_cols], history_cols)
    }
    with cached_arcs(
        arcs, graph.edges.rows + graph.vertices.rows, graph.vertices
    ) as cached:

        def step(ranks: DataFrame) -> DataFrame:
            lagged_ranks = [
                lag_exprs[name] for name in lag_exprs if name in ranks.columns
            ]
            return cached.with_source(ranks).groupBy(receiver).agg(rank, *lagged_ranks)

        yield partial(repeated, step)


def initialize_source_ranks(graph: LinkGraph) -> DataFrame:
    """Assign rank 1 to vertices with outgoing edges, for runs that drop unreached vertices."""
    return graph.vertices.frame.filter("out_weight > 0").selectExpr(
        "number AS src", "1D AS rank"
    )


def page_rank(
    edges: DataFrame,
    vertices: DataFrame | None = None,
    settings: RankSettings = RankSettings(),
    keep_all: bool = False,
    trusted: Column | None = None,
) -> DataFrame:
    """Run a fixed number of PageRank iterations, starting from rank 1. Ranks are not normalized.

    The rank of dangling vertices (those with no outgoing edges) is not redistributed. By default,
    a vertex that receives no contributions is dropped and contributes nothing to the next iteration.

    Args:
        keep_all: Keep every vertex instead, with a rank of at least ``reset``.
        trusted: A predicate on ``vertex_id`` or a column of ``vertices``, for personalized
            PageRank. Only matching vertices start at 1 and receive the reset term, so ranks measure
            proximity to them. Implies ``keep_all``.

    Returns:
        ``vertex_id``, ``in_weight``, ``out_weight``, the columns of ``vertices`` and ``rank``.
    """
    graph = LinkGraph.build(edges, vertices)
    if trusted is None and keep_all:
        trusted = lit(True)
    if trusted is None:
        initial_ranks = initialize_source_ranks(graph)
    else:
        initial_ranks = graph.vertices.frame.select(
            expr("number AS src"), when(trusted, 1.0).otherwise(0.0).alias("rank")
        )
    with rank_step(graph, settings, trusted) as step:
        steps = [
            partial(step, times=times)
            for times in split_into_snapshot_intervals(settings.iterations)
        ]
        ranks = run_steps(initial_ranks, steps, every=1)
    return graph.finish(ranks.frame)
