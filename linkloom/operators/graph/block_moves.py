"""Block-partitioned version of :mod:`cycles` that shuffles only the updates caused by moves.

Each block stores the labels (``names``) and ``totals`` of the communities it references, and
``rows`` maps its slots to entries in that table. The block that owns a label maintains that
community's total and sends changes to all subscribed blocks. It also sums the edge weights between
hubs and the community, and sends each hub the best candidate among the communities it owns.

Every cycle reads a block's entire cached state, however few vertices still move, so that state is
kept compact.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from types import SimpleNamespace

import numpy as np
from pyspark import RDD, cloudpickle
from pyspark.sql import Column, DataFrame

from linkloom.functions.arrays import (
    Columns,
    distinct,
    argsort_by_keys,
    take_rows,
    find_first_indices,
    reduce_by_key,
    find_run_starts,
    spans,
    concat_tables,
)
from linkloom.functions.numbers import LONG_MAX
from linkloom.operators.graph.blocks import (
    Block,
    Blocks,
    graph_blocks,
    should_use_blocks,
)
from linkloom.operators.graph.edges import to_bidirectional_arcs
from linkloom.operators.graph.weighted_graph import WeightedGraph
from linkloom.operators.records import sum_columns
from linkloom.sources.scratch import Snapshot, snapshot

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Restarting from a label snapshot truncates the lineage and limits recomputation on executor loss.
_CYCLES_PER_SNAPSHOT = 24

# Compact a block's community table once it exceeds this multiple of the entries in use.
_LABEL_GROWTH_FACTOR = 1.1

_DIRECTION_COMPARATORS = {"<": np.less, ">": np.greater, "!=": np.not_equal}
_STATE_SCHEMA = (
    "src BIGINT, community BIGINT, previous BIGINT, internal_weight BIGINT, node_weight BIGINT, "
    "changed BOOLEAN, repeated BOOLEAN"
)


@dataclass(frozen=True)
class _ModularityGain:
    """Compute ``modularity_gain`` exactly, using 64-bit integers unless they could overflow."""

    total_weight: int
    resolution: int

    def __call__(
        self,
        weights: np.ndarray,
        degrees: np.ndarray,
        totals: np.ndarray,
        is_current: np.ndarray,
    ) -> np.ndarray:
        if (
            int(degrees.max(initial=1)) * self.total_weight * max(self.resolution, 1)
            > LONG_MAX
        ):
            weights, degrees, totals = (
                array.astype(object) for array in (weights, degrees, totals)
            )
        totals_without_vertex = totals - degrees * is_current
        return (
            weights * self.total_weight
            - degrees * totals_without_vertex * self.resolution
        )


def _select_best_moves(
    vertices: np.ndarray, labels: np.ndarray, gains: np.ndarray
) -> np.ndarray:
    """Return the row index of each vertex's highest positive gain, breaking ties by highest label.

    Rows must be grouped by vertex.
    """
    rows = np.flatnonzero(gains > 0)
    for column in (gains, labels):
        starts = find_run_starts(vertices[rows])
        values = column[rows]
        lengths = np.diff(starts, append=len(rows))
        rows = rows[values == np.repeat(np.maximum.reduceat(values, starts), lengths)]
    return rows


def _compact_graph(graph: SimpleNamespace) -> None:
    """Replace arc targets with CSR-style offsets and downcast weights to the smallest dtype."""
    sources, targets, weights = graph.arcs
    offsets = np.searchsorted(targets, np.arange(len(graph.ids) + 1))
    dtype = np.min_scalar_type(-int(abs(weights).max(initial=0)) - 1)
    graph.arcs = sources, offsets, weights.astype(dtype)


def _publish_moves(
    gain: _ModularityGain, block: Block, state: SimpleNamespace, is_start: bool
) -> dict:
    """Send updates for moved vertices to the affected blocks, or for all vertices at the start."""
    graph, labels = block.kept["graph"], state.labels
    has_moved = (labels != state.previous) | is_start

    def compute_weight_deltas(
        slots: np.ndarray, weights: np.ndarray, *keys: np.ndarray
    ) -> Columns:
        slots, weights, *keys = take_rows([slots, weights, *keys], has_moved[slots])
        added = [labels[slots], *keys, weights]
        removed = [state.previous[slots], *keys, -weights]
        *keys, weights = added if is_start else concat_tables(added, removed)
        return reduce_by_key(keys, weights)

    local_indices, replica_blocks, slots = take_rows(
        graph.copies, has_moved[graph.copies[0]]
    )
    block.send("labels", replica_blocks, slots, labels[local_indices])
    if gain.resolution:
        total_deltas = compute_weight_deltas(np.arange(len(has_moved)), state.degrees)
        block.send("shifts", block.owners(total_deltas[0]), *total_deltas)
        local_subscriptions = [
            labels[np.flatnonzero(has_moved)],
            np.full(has_moved.sum(), block.number),
        ]
        subscriptions = reduce_by_key(
            concat_tables([labels[local_indices], replica_blocks], local_subscriptions)
        )
        block.send("watches", block.owners(subscriptions[0]), *subscriptions)

    sources, hubs, weights = graph.hub_arcs
    hub_deltas = compute_weight_deltas(sources, weights, hubs)
    block.send("ties", block.owners(hub_deltas[0]), *hub_deltas)
    hub_rows = take_rows(
        [graph.ids, labels, state.degrees], np.tile(graph.hubs, block.owners.count)
    )
    block.send("hubs", np.repeat(block.owners.numbers, len(graph.hubs)), *hub_rows)
    block.send("moves", np.array([block.number]), np.array([state.moves]))
    return {"state": state}


def _get_initial_labels(block: Block) -> Columns:
    """Return each local vertex's initial label (its id by default) and whether it had several."""
    ids = block.kept["graph"].ids
    labeled_ids, labels = block.received("start") or [ids[:0], ids[:0]]
    unique_ids, counts = reduce_by_key([labeled_ids], np.ones_like(labeled_ids))
    labeled_ids, labels = concat_tables([labeled_ids, labels], [ids, ids])
    return (
        labels[find_first_indices(ids, labeled_ids)],
        find_first_indices(ids, unique_ids[counts > 1]) >= 0,
    )


def _initialize_state(gain: _ModularityGain, block: Block) -> dict:
    (labels, _), (degrees, _) = _get_initial_labels(block), block.own_rows("weights")
    state = SimpleNamespace(
        labels=labels, previous=labels, degrees=degrees, leads=np.zeros_like(labels)
    )
    state.moves, state.rows = 0, np.zeros(block.kept["graph"].slots, np.int32)
    state.names, state.rows[: len(labels)] = distinct(labels)
    state.totals = np.zeros_like(state.names)
    return _publish_moves(gain, block, state, is_start=True)


def _update_community_totals(gain: _ModularityGain, block: Block) -> dict:
    """Update the communities whose labels this block owns, dropping any that have become empty."""

    def merge_with_cached(topic: str) -> Columns:
        received = block.received(topic)
        return (
            concat_tables(block.kept[topic], received)
            if topic in block.kept
            else received
        )

    labels, hubs, weights = merge_with_cached("ties")
    hub_weights = reduce_by_key([hubs, labels], weights)
    hubs, labels, weights = take_rows(hub_weights, hub_weights[2] != 0)
    new_state = {"ties": [labels, hubs, weights]}
    totals = np.zeros_like(weights)
    if gain.resolution:
        communities, deltas = merge_with_cached("shifts")
        communities, community_totals = reduce_by_key([communities], deltas)
        subscriptions = merge_with_cached("watches")
        needs_update = (
            find_first_indices(subscriptions[0], block.received("shifts")[0]) >= 0
        )
        pending_subscriptions = reduce_by_key(take_rows(subscriptions, needs_update))
        updated_totals = community_totals[
            np.searchsorted(communities, pending_subscriptions[0])
        ]
        subscribed_labels, subscribers, updated_totals = take_rows(
            [*pending_subscriptions, updated_totals], updated_totals != 0
        )
        block.send("totals", subscribers, subscribed_labels, updated_totals)
        new_state["watches"] = concat_tables(
            take_rows(subscriptions, ~needs_update), [subscribed_labels, subscribers]
        )
        new_state["shifts"] = take_rows(
            [communities, community_totals], community_totals != 0
        )
        totals = community_totals[np.searchsorted(communities, labels)]

    hub_ids, *hub_attributes = block.received("hubs")
    current_labels, degrees = take_rows(
        hub_attributes, find_first_indices(hubs, hub_ids)
    )
    best = _select_best_moves(
        hubs, labels, gain(weights, degrees, totals, labels == current_labels)
    )
    block.send(
        "offers",
        block.owners(hubs[best]),
        *take_rows([hubs, labels, weights, totals], best),
    )
    return new_state


def _apply_label_updates(state: SimpleNamespace, block: Block) -> np.ndarray:
    """Remap the slots of moved vertices to their new communities and return those slots."""
    local_slots = np.flatnonzero(state.labels != state.previous)
    slots, labels = concat_tables(
        [local_slots, state.labels[local_slots]], block.received("labels")
    )
    unique_labels, codes = distinct(labels)
    match_indices = find_first_indices(state.names, unique_labels)
    rows = np.full(len(unique_labels), -1)
    rows[match_indices[match_indices >= 0]] = np.flatnonzero(match_indices >= 0)
    new_indices = np.flatnonzero(rows < 0)
    rows[new_indices] = len(state.names) + np.arange(len(new_indices))
    state.rows[slots] = rows[codes]
    community_table = concat_tables(
        [state.names, state.totals],
        [unique_labels[new_indices], np.zeros_like(new_indices)],
    )

    is_referenced = np.zeros(len(community_table[0]), bool)
    is_referenced[state.rows] = True
    if len(is_referenced) > _LABEL_GROWTH_FACTOR * is_referenced.sum():
        community_table = take_rows(community_table, is_referenced)
        state.rows = (is_referenced.cumsum(dtype=np.int32) - 1)[state.rows]
    state.names, state.totals = community_table
    return slots


def _aggregate_active_vertex_weights(
    gain: _ModularityGain, block: Block, state: SimpleNamespace
) -> Columns:
    """Apply incoming updates, then sum arc weights per active vertex and neighboring community.

    Active vertices are those that ``Cycles.screen`` would keep.
    """
    (sources, offsets, weights), has_moved = block.kept["graph"].arcs, np.zeros(
        len(state.rows), bool
    )
    has_moved[_apply_label_updates(state, block)] = True
    if gain.resolution:
        communities, totals = block.received("totals")
        rows = find_first_indices(state.names, communities)
        state.totals[rows >= 0] = totals[rows[rows >= 0]]

    affected_arcs = np.flatnonzero(has_moved.take(sources))
    targets = np.searchsorted(offsets, affected_arcs, "right") - 1
    affected_vertices, moved_weights = reduce_by_key(
        [targets], weights[affected_arcs].astype(np.int64)
    )
    state.leads[affected_vertices] = np.maximum(
        state.leads[affected_vertices] - 2 * moved_weights, 0
    )
    totals = state.totals[state.rows[: len(state.labels)]]
    active_vertices = np.flatnonzero(
        gain(state.leads, state.degrees, totals, True) <= 0
    )

    arc_counts = np.diff(offsets)[active_vertices]
    arc_indices = spans(offsets[active_vertices], arc_counts)
    keys = [np.repeat(active_vertices, arc_counts), state.rows[sources[arc_indices]]]
    vertices, rows, weight_sums = reduce_by_key(
        keys, weights[arc_indices].astype(np.int64)
    )
    return vertices, state.names[rows], weight_sums, state.totals[rows]


def _decide(gain: _ModularityGain, direction: str, block: Block) -> dict:
    state = block.kept["state"]
    ids = block.kept["graph"].ids
    hubs, *candidate_columns = block.received("offers")
    hub_candidates = take_rows(
        [np.searchsorted(ids, hubs), *candidate_columns], argsort_by_keys(hubs)
    )
    vertices, labels, weights, totals = concat_tables(
        _aggregate_active_vertex_weights(gain, block, state), hub_candidates
    )

    is_current = labels == state.labels[vertices]
    starts = find_run_starts(vertices)
    current_weight = np.maximum.reduceat(weights * is_current, starts)
    max_other_weight = np.maximum.reduceat(weights * ~is_current, starts)
    state.leads[vertices[starts]] = np.maximum(current_weight - max_other_weight, 0)
    best = _select_best_moves(
        vertices, labels, gain(weights, state.degrees[vertices], totals, is_current)
    )
    best = best[
        _DIRECTION_COMPARATORS[direction](labels[best], state.labels[vertices[best]])
    ]

    state.previous, moved_vertices = state.labels.copy(), vertices[best]
    state.labels[moved_vertices], state.leads[moved_vertices] = labels[best], 0
    state.moves += len(moved_vertices)
    return _publish_moves(gain, block, state, is_start=False)


def _states(block: Block) -> Columns:
    state = block.kept["state"]
    ids = block.kept["graph"].ids
    (initial_labels, has_duplicates), (degrees, internal_weights) = _get_initial_labels(
        block
    ), block.own_rows("weights")
    has_changed = state.labels != initial_labels
    return (
        ids,
        state.labels,
        state.previous,
        internal_weights,
        degrees - internal_weights,
        has_changed,
        has_duplicates,
    )


def _aggregate_community_arcs(block: Block) -> Columns:
    state = block.kept["state"]
    graph = block.kept["graph"]
    _apply_label_updates(state, block)
    sources, offsets, weights = graph.arcs
    non_hub_arcs = [
        state.names[state.rows[sources]],
        np.repeat(state.labels, np.diff(offsets)),
        weights,
    ]
    (sources, hubs, weights), (hub_ids, hub_labels, _) = graph.hub_arcs, block.received(
        "hubs"
    )
    _, internal_weights = block.own_rows("weights")
    self_loops = take_rows(
        [state.labels, state.labels, internal_weights], internal_weights != 0
    )
    arcs = concat_tables(
        non_hub_arcs,
        [state.labels[sources], hub_labels[find_first_indices(hubs, hub_ids)], weights],
        self_loops,
    )
    *endpoints, weights = take_rows(arcs, arcs[0] <= arcs[1])
    return reduce_by_key(endpoints, weights)


class BlockMoves:
    """Run move cycles while keeping vertex state local to its block between cycles."""

    def __init__(
        self,
        blocks: Blocks,
        gain: _ModularityGain,
        vertices: DataFrame,
        start: DataFrame | None,
    ):
        self._blocks = blocks
        self._gain = gain
        self._stored = None
        weights = vertices.select("vertex_id", "degree", "internal_weight").dropna()
        self._weights = blocks.deal(weights, "weights", rising=0)
        self._first_labels = self._deal_labels(start)
        self._moves = 0
        self._start_from(self._first_labels)

    def make(self, directions: Sequence[str]) -> int:
        """Run one cycle per direction and return the cumulative move count."""
        blocks = self._blocks
        self._advance(directions)
        self._moves = self._earlier_moves + blocks.total("moves", self._news)
        blocks.release(blocks.layout, self._states, *self._accounts)
        return self._moves

    def finish(self, directions: Sequence[str]) -> DataFrame:
        """Run the last cycles and snapshot each vertex's ``previous`` and final ``community``.

        The final moves are not propagated to other blocks, and a label they leave unchanged is
        stored only once.
        """
        self._advance(directions)
        final_labels = self.store("nullif(previous, community) AS previous").frame
        return final_labels.selectExpr(
            "src", "nvl(previous, community) AS previous", "community"
        )

    def store(self, *columns: str, **metrics: Column) -> Snapshot:
        """Snapshot the labels and any extra state ``columns``, replacing the previous snapshot."""
        inputs = self._blocks.layout, self._states, self._weights, *self._first_labels
        states = self._blocks.table(_states, _STATE_SCHEMA, *inputs)
        rows = states.selectExpr("src", "community", *columns)
        previous_snapshot, self._stored = self._stored, snapshot(rows, **metrics)
        if previous_snapshot:
            previous_snapshot.discard()
        return self._stored

    def compress(self, labels: DataFrame) -> WeightedGraph:
        """Compress the graph by the current labels, which the blocks already hold for all arcs."""
        inputs = self._blocks.layout, self._states, self._news, self._weights
        arcs = self._blocks.table(
            _aggregate_community_arcs, "src BIGINT, dst BIGINT, weight BIGINT", *inputs
        )
        # Intra-community edges appear as two arcs and self-loops with double weight, so halve both.
        edges = sum_columns(arcs, "src", "dst").selectExpr(
            "src", "dst", "IF(src = dst, weight div 2, weight) AS weight"
        )
        return WeightedGraph.of_merged(
            edges, labels.selectExpr("community AS vertex_id")
        )

    def _advance(self, directions: Sequence[str]) -> None:
        blocks = self._blocks
        update_totals = partial(_update_community_totals, self._gain)
        if self._cycles >= _CYCLES_PER_SNAPSHOT:
            self._start_from(self._deal_labels(self.store().frame))
        for direction in directions:
            community_states, replies = blocks.run(
                update_totals, self._news, *self._accounts
            )
            inputs = blocks.layout, self._states, self._news.union(replies)
            self._states, self._news = blocks.run(
                partial(_decide, self._gain, direction), *inputs
            )
            self._accounts, self._cycles = [community_states], self._cycles + 1

    def _deal_labels(self, labels: DataFrame | None) -> list[RDD]:
        if labels is None:
            return []
        rows = labels.selectExpr(
            "bigint(src) AS src", "bigint(nvl(community, src)) AS community"
        )
        return [self._blocks.deal(rows.dropna(), "start", rising=0)]

    def _start_from(self, labels: list[RDD]) -> None:
        inputs = self._blocks.layout, self._weights, *labels
        self._states, self._news = self._blocks.run(
            partial(_initialize_state, self._gain), *inputs
        )
        self._accounts, self._cycles, self._earlier_moves = [], 0, self._moves


def should_move_in_blocks(graph: WeightedGraph, state: DataFrame) -> bool:
    """Check for a large graph with 64-bit ids, labels and weights, and no fixed vertices."""
    is_all_bigint = {dtype for _, dtype in state.drop("moves").dtypes} == {"bigint"}
    is_large = should_use_blocks(graph.edges.frame, graph.arc_count)
    return is_all_bigint and is_large and not graph.has_fixed_vertices


@contextmanager
def block_moves(
    graph: WeightedGraph, start: DataFrame | None, resolution: int = 1
) -> Iterator[BlockMoves]:
    """Partition a graph and its initial labels into blocks.

    At resolution 0, a vertex picks the neighboring community with the highest total edge weight.

    Args:
        start: Initial ``community`` of some vertices, keyed by ``src``. All other vertices start in
            singleton communities.
    """
    arcs = to_bidirectional_arcs(graph.edges.frame.filter("src != dst"))
    vertices = graph.vertices.frame.select("vertex_id")
    with graph_blocks(
        arcs, graph.arc_count, vertices, graph.vertices.rows, _compact_graph
    ) as blocks:
        yield BlockMoves(
            blocks,
            _ModularityGain(graph.total_weight, resolution),
            graph.vertices.frame,
            start,
        )
