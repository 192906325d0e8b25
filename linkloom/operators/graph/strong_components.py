"""Strongly connected components, using trimming and forward-backward colouring.

Vertices are numbered by descending connectivity, and otherwise at random. Each is coloured with the
minimum id among its ancestors and among its descendants. If the two are equal, it belongs to that
vertex's component. No component spans two colours, so arcs between colours are dropped, which
partitions the graph recursively, as in quicksort. Subgraphs that are still large are coloured
again, and the many small ones are solved in parallel by depth-first search.
"""

from __future__ import annotations

import math
import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial, reduce

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import count_if, expr, lit, pmod

from linkloom.functions.arrays import Columns, reduce_by_key
from linkloom.functions.numbers import LONG_MAX
from linkloom.operators.graph.blocks import graph_blocks, should_use_blocks
from linkloom.operators.graph.edges import build_triplets, compute_weighted_degrees
from linkloom.operators.graph.groupings import map_edges_to_communities
from linkloom.operators.graph.iteration import (
    STEPS_PER_SNAPSHOT,
    run_steps,
    cached_arcs,
    repeated,
)
from linkloom.operators.graph.numbering import VertexNumbers
from linkloom.operators.graph.spreading import PropagationRule, spread
from linkloom.operators.joins import (
    get_hot_key_threshold,
    lookup_join,
    get_shuffle_partitions,
    with_group_totals,
)
from linkloom.operators.ranking import with_position
from linkloom.sources.scratch import Snapshot, snapshot
from linkloom.sources.tables import create_literal_table

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_LABEL_SCHEMA = "vertex_id BIGINT, community BIGINT"
_COLOUR_SCHEMA = "src BIGINT, ancestor BIGINT, descendant BIGINT, before BIGINT"

# Sentinel id, never given to a real vertex, for any destination outside an arc's source component.
_OUTSIDE_ID = -1


def _number_by_connectivity(arcs: DataFrame) -> tuple[VertexNumbers, Snapshot]:
    """Number the vertices so that the first falls in the giant component, if there is one.

    Also returns the inner vertices, which have both in- and out-weight and get the lowest ids.
    """
    ranked = compute_weighted_degrees(arcs).selectExpr(
        "vertex_id",
        "-floor(log2(1 + double(in_weight) * out_weight)) AS tier",
        "xxhash64(vertex_id) AS draw",
    )
    numbered = with_position(ranked, [], ["tier", "draw", "vertex_id"])
    id_mapping = snapshot(numbered.drop("draw")).frame
    inner_vertices = snapshot(
        id_mapping.filter("tier < 0").selectExpr("position AS vertex_id")
    )
    return VertexNumbers(id_mapping.drop("tier")), inner_vertices


def _jump_pointers(colours: DataFrame) -> DataFrame:
    """Apply pointer jumping to the minimum ancestor and descendant, to shorten long paths fast."""
    jumped = colours
    for pointer_col in ("ancestor", "descendant"):
        next_pointers = colours.selectExpr(
            f"src AS {pointer_col}", f"{pointer_col} AS further"
        )
        jumped = lookup_join(jumped, next_pointers, pointer_col, keys_from=colours)
        jumped = jumped.drop(pointer_col).withColumnRenamed("further", pointer_col)
    return jumped.select("src", "ancestor", "descendant")


def _build_colour_messages(
    is_forward: np.ndarray, ancestors: np.ndarray, descendants: np.ndarray
) -> Columns:
    return np.where(is_forward, ancestors, LONG_MAX), np.where(
        is_forward, LONG_MAX, descendants
    )


def _update_colours(
    known: Columns, receivers: np.ndarray, *messages: np.ndarray
) -> Columns:
    colours = known[0].copy(), known[1].copy()
    for colour, min_received in zip(colours, messages):
        colour[receivers] = np.minimum(colour[receivers], min_received)
    return *colours, known[0] + known[1]


@contextmanager
def _colour_propagator(
    trimmed_arcs: DataFrame, arc_count: int, inner_vertices: Snapshot
) -> Iterator[Callable[..., DataFrame]]:
    """Yield a function that propagates colours for ``times`` steps.

    In its result, ``before`` holds the sum of a vertex's two colours before the last step.
    """
    if should_use_blocks(trimmed_arcs, arc_count):
        bidirectional_arcs = trimmed_arcs.selectExpr(
            "stack(2, src, dst, true, dst, src, false) AS (src, dst, is_along)"
        )
        rule = PropagationRule(
            _build_colour_messages,
            lambda dst, *messages: reduce_by_key([dst], *messages, how=np.minimum),
            _update_colours,
            2,
        )
        with graph_blocks(
            bidirectional_arcs, arc_count, inner_vertices.frame, inner_vertices.rows
        ) as blocks:
            yield partial(spread, blocks, rule, schema=_COLOUR_SCHEMA)
        return
    # Include forward arcs, reverse arcs and a self-loop for each vertex.
    bidirectional_arcs = trimmed_arcs.selectExpr(
        "stack(2, src, dst, 1, dst, src, -1) AS (src, dst, way)"
    ).union(inner_vertices.frame.selectExpr("vertex_id", "vertex_id", "0"))
    agg_exprs = [
        expr("min(IF(way >= 0, ancestor, NULL)) AS ancestor"),
        expr("min(IF(way <= 0, descendant, NULL)) AS descendant"),
        expr("min(IF(way = 0, ancestor + descendant, NULL)) AS before"),
    ]
    with cached_arcs(bidirectional_arcs, arc_count, inner_vertices) as cached:

        def propagate_once(colours: DataFrame) -> DataFrame:
            return (
                cached.with_source(colours).groupBy(expr("dst AS src")).agg(*agg_exprs)
            )

        yield partial(repeated, propagate_once)


def _compute_colours(
    trimmed_arcs: DataFrame, arc_count: int, inner_vertices: Snapshot
) -> DataFrame:
    """Compute the ``colour`` of each inner vertex from the materialised arcs between them.

    A resolved component is coloured with its minimum id. A negative colour identifies a subgraph
    that still needs splitting; a hash collision only means that two subgraphs are split together.
    """
    changed_count = expr("count_if(ancestor + descendant < before)")
    initial_colours = inner_vertices.frame.select(["vertex_id"] * 3).toDF(
        "src", "ancestor", "descendant"
    )

    with _colour_propagator(
        trimmed_arcs, 2 * arc_count + inner_vertices.rows, inner_vertices
    ) as colour:
        propagate = partial(colour, times=STEPS_PER_SNAPSHOT)
        state = run_steps(initial_colours, [propagate], changed=changed_count)
        while state.metrics["changed"]:
            state = run_steps(state, [_jump_pointers, propagate], changed=changed_count)
    inner_vertices.discard()
    subgraph_id = "-1 - shiftrightunsigned(xxhash64(ancestor, descendant), 1)"
    colour = f"IF(ancestor = descendant, ancestor, {subgraph_id}) AS colour"
    return state.frame.selectExpr("src AS vertex_id", colour)


def _trim_and_recolour(arcs: DataFrame) -> DataFrame:
    """Trim the remaining graph to vertices with both incoming and outgoing arcs, and colour it."""
    degrees = compute_weighted_degrees(arcs.withColumn("weight", lit(1)))
    inner_vertices = snapshot(
        degrees.filter("in_weight > 0 AND out_weight > 0").select("vertex_id")
    )
    triplets = build_triplets(arcs, inner_vertices.frame.withColumn("inner", lit(True)))
    trimmed_arcs = snapshot(triplets.dropna().select("src", "dst"))
    colours = _compute_colours(trimmed_arcs.frame, trimmed_arcs.rows, inner_vertices)
    trimmed_arcs.discard()
    return colours


def _get_resolved_labels(colours: DataFrame) -> DataFrame:
    return colours.filter("colour >= 0").selectExpr("vertex_id", "colour AS community")


def _condense_graph(arcs: DataFrame, colours: DataFrame) -> Snapshot:
    """Reduce the arcs to those needed to split unresolved subgraphs and detect sink components.

    Each resolved component is contracted to one vertex, and a vertex's arcs to other colours are
    merged into one. Arcs within an unresolved colour are kept, and only they have a ``piece``.
    """
    dst_expr = "IF(dst_colour >= 0, dst_colour, dst)"
    return snapshot(
        build_triplets(arcs, colours)
        .selectExpr(
            "IF(src_colour >= 0, src_colour, src) AS src",
            f"IF(src = dst OR src_colour = dst_colour, {dst_expr}, {_OUTSIDE_ID}) AS dst",
            "IF(src != dst AND src_colour = dst_colour AND src_colour < 0, src_colour, NULL) piece",
        )
        .distinct()
    )


def _dfs_postorder(
    adjacency: dict[int, list[int]], roots: Iterable[int]
) -> Iterator[tuple[int, int]]:
    """Yield each vertex in depth-first postorder, with the root it was reached from."""
    visited = set()
    for root in roots:
        stack = [] if root in visited else [root]
        visited.add(root)
        while stack:
            if not adjacency[stack[-1]]:
                yield stack.pop(), root
            elif (vertex := adjacency[stack[-1]].pop()) not in visited:
                visited.add(vertex)
                stack.append(vertex)


def _run_kosaraju(arcs: pa.Table) -> pa.Table:
    """Run Kosaraju's algorithm: search the graph, then its transpose in reverse postorder."""
    successors = defaultdict(list)
    predecessors = defaultdict(list)
    for src, dst in sorted(zip(arcs["src"].to_pylist(), arcs["dst"].to_pylist())):
        successors[src].append(dst)
        predecessors[dst].append(src)
    postorder = [vertex for vertex, _ in _dfs_postorder(successors, list(successors))]
    vertices, roots = zip(*_dfs_postorder(predecessors, reversed(postorder)))
    return pa.table({"vertex_id": vertices, "community": roots})


def _find_representatives(condensed: Snapshot) -> Iterator[DataFrame]:
    """Yield materialised labels mapping unresolved vertices to their component's representative.

    Vertices left without a label are singleton components.
    """
    spark = condensed.frame.sparkSession
    remaining = condensed
    while remaining.rows:
        is_large = expr(f"count(1) > {get_hot_key_threshold(spark)} AS is_large")
        flagged_arcs = with_group_totals(
            remaining.frame.filter("piece IS NOT NULL"), "piece", is_large
        )
        num_buckets = max(
            get_shuffle_partitions(spark),
            math.ceil(remaining.rows / get_hot_key_threshold(spark)),
        )
        yield snapshot(
            flagged_arcs.filter("NOT is_large")
            .withColumn("bundle", pmod("piece", num_buckets))
            .groupBy("bundle")
            .applyInArrow(_run_kosaraju, _LABEL_SCHEMA)
        ).frame
        arcs = snapshot(flagged_arcs.filter("is_large").select("src", "dst"))
        if remaining is not condensed:
            remaining.discard()
        if not arcs.rows:
            return

        colours = _trim_and_recolour(arcs.frame)
        yield _get_resolved_labels(colours)
        remaining = snapshot(
            build_triplets(arcs.frame, colours.filter("colour < 0"))
            .filter("src_colour = dst_colour")
            .selectExpr("src", "dst", "src_colour AS piece")
        )
        arcs.discard()


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Partition a directed graph into sets of mutually reachable vertices.

    Returns:
        One row per ``vertex_id``, with its ``component`` (the smallest id in it), the component's
        size as ``members``, and whether it is a ``trap``: a sink component that has at least one
        edge, counting self-loops, and no outgoing edges.
    """
    distinct_edges = snapshot(edges.select("src", "dst").distinct())
    weighted_edges = distinct_edges.frame.withColumn("weight", expr("int(src != dst)"))
    numbering, inner_vertices = _number_by_connectivity(weighted_edges)
    is_inner = expr(
        f"src != dst AND src < {inner_vertices.rows} AND dst < {inner_vertices.rows}"
    )
    arcs = snapshot(
        numbering.encode(weighted_edges).drop("weight"), inner=count_if(is_inner)
    )
    distinct_edges.discard()

    colours = _compute_colours(
        arcs.frame.filter(is_inner), arcs.metrics["inner"], inner_vertices
    )
    condensed = _condense_graph(arcs.frame.dropna(), colours)
    arcs.discard()
    label_batches = _find_representatives(condensed)
    subgraph_labels = reduce(
        DataFrame.union,
        label_batches,
        create_literal_table(edges.sparkSession, [], _LABEL_SCHEMA),
    )
    labels = _get_resolved_labels(colours).union(subgraph_labels)

    members = snapshot(
        numbering.table.join(
            labels.toDF("position", "community"), "position", "left"
        ).selectExpr("vertex_id", "nvl(community, position) AS community")
    ).frame
    trap_flags = (
        map_edges_to_communities(condensed.frame, subgraph_labels)
        .groupBy(expr("src AS community"))
        .agg(expr("bool_and(src = dst) AS trap"))
    )
    component_stats = snapshot(
        members.groupBy("community")
        .agg(expr("min(vertex_id) AS component"), expr("count(1) AS members"))
        .join(trap_flags, "community", "left")
        .fillna({"trap": False})
    ).frame
    condensed.discard()
    return lookup_join(members, component_stats, "community").drop("community")
