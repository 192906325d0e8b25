"""Compute common-neighbour features for vertex pairs in the task that owns each pair's source.

Each vertex sends its packed adjacency list (``circles``) to its neighbours, along with their arcs
to high-degree hubs (``seats``). The receiver then has all the data on its candidates and can score
them locally. This avoids shuffling or storing a row per pair, except for pairs that include a hub.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from linkloom.functions.arrays import (
    Columns,
    distinct,
    argsort_by_keys,
    take_rows,
    find_first_indices,
    spans,
    concat_tables,
)
from linkloom.operators.graph.blocks import Block, Blocks

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Approximate number of candidates and hub arcs that a block unpacks per batch.
_PART_ROWS = 1_500_000

_PAIR_SCHEMA = (
    "src BIGINT, dst BIGINT, shared BIGINT, allocation DOUBLE, closeness DOUBLE,"
    " popularity BIGINT, is_hit BOOLEAN, stands_for DOUBLE"
)


@dataclass(frozen=True)
class DegreeRanking:
    """Vertex ids from 0 to ``count``, by descending neighbour count. The first ``busy`` are hubs.

    Attributes:
        firsts: The first non-hub vertex id for each neighbour count in ``neighbours``.
    """

    count: int
    busy: int
    firsts: np.ndarray
    neighbours: np.ndarray

    def popularity(self, vertices: np.ndarray) -> np.ndarray:
        """Return the neighbour counts of the given non-hub vertices."""
        return self.neighbours[np.searchsorted(self.firsts, vertices, "right") - 1]


def _find_row_ranges(values: np.ndarray, ascending: np.ndarray) -> Columns:
    """Return the start index and row count of each value in a sorted column."""
    starts = np.searchsorted(ascending, values)
    return starts, np.searchsorted(ascending, values, "right") - starts


def _group_indices_by_key(
    keys: np.ndarray, count: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each key in ``range(count)`` with the indices of its rows."""
    order = argsort_by_keys(keys)
    return enumerate(np.split(order, np.searchsorted(keys[order], np.arange(1, count))))


def _send_circle_memberships(ranks: DegreeRanking, block: Block) -> None:
    """Send each vertex's hub arcs to its non-hub neighbours. Hubs are listed without hub arcs."""
    src, dst, weights = take_rows(
        arcs := block.received("arcs"), argsort_by_keys(arcs[0])
    )
    is_hub_arc = dst < ranks.busy
    hub_arc_src, *hub_arcs = take_rows([src, dst, weights], is_hub_arc)
    starts, counts = _find_row_ranges(src, hub_arc_src)
    entries = (
        np.where(is_hub_arc, src, dst),
        np.where(is_hub_arc, dst, src),
        weights,
        counts * ~is_hub_arc,
    )
    for receiver, indices in _group_indices_by_key(
        block.owners(entries[0]), block.owners.count
    ):
        block.post("circles", receiver, *take_rows(entries, indices))
        block.post(
            "seats",
            receiver,
            *take_rows(hub_arcs, spans(starts[indices], entries[3][indices])),
        )


def _send_candidates(ranks: DegreeRanking, parts: int, block: Block) -> None:
    """Send each member of an adjacency list its candidates. Hubs get only higher-ranked hubs.

    A proposed pair is encoded as an adjacency list with one candidate, centred on its source.
    """
    centres, members, weights, counts = block.received("circles")
    adjacency = [centres, members, weights, counts, counts.cumsum() - counts]
    centres, members, weights, counts, starts = take_rows(
        adjacency, argsort_by_keys(centres, members)
    )
    list_starts, list_sizes = _find_row_ranges(centres, centres)
    is_hub = members < ranks.busy
    degrees = np.bincount(list_starts, weights)[list_starts]
    list_sizes = np.where(is_hub, np.arange(len(list_sizes)) - list_starts, list_sizes)

    dst, src, *proposal_stats = block.received("proposals")
    zero_stats = np.zeros((len(proposal_stats), len(list_sizes)))
    ones = np.ones_like(src)
    routing_ids, *sources = concat_tables(
        [
            np.where(is_hub, centres, members),
            list_sizes,
            members,
            centres,
            weights,
            degrees,
        ],
        [src, ones, src, src, 0 * ones, ones],
    )
    sources += concat_tables(zero_stats, proposal_stats)
    # A proposed candidate's hub arcs come from the hubs in its own adjacency list.
    hub_arcs = block.received("seats")
    proposal_starts, proposal_counts = _find_row_ranges(dst, centres[is_hub])
    list_starts = np.append(list_starts, len(members) + np.arange(len(dst)))
    starts, *candidates = concat_tables(
        [starts, counts, members, weights],
        [proposal_starts + len(hub_arcs[0]), proposal_counts, dst, ones],
    )
    hub_arcs, counts = (
        concat_tables(hub_arcs, take_rows([members, weights], is_hub)),
        candidates[0],
    )
    sources, candidates, hub_arcs = (
        list(map(_downcast_column, table)) for table in (sources, candidates, hub_arcs)
    )

    partition_keys = (
        block.owners(routing_ids).astype(np.int64) * parts + routing_ids % parts
    )
    for key, indices in _group_indices_by_key(
        partition_keys, block.owners.count * parts
    ):
        candidate_indices = spans(
            list_starts[indices], sources[0][indices].astype(np.int64)
        )
        hub_arc_indices = spans(starts[candidate_indices], counts[candidate_indices])
        payload = (
            take_rows(sources, indices)
            + take_rows(candidates, candidate_indices)
            + take_rows(hub_arcs, hub_arc_indices)
        )
        block.post(f"part {key % parts}", key // parts, *payload)


def _downcast_column(column: np.ndarray) -> np.ndarray:
    """Downcast a column to a narrower integer type if the conversion is lossless."""
    if (max_abs := abs(column).max(initial=0)) < 1 << 31:
        downcast = column.astype(np.min_scalar_type(-int(max_abs) - 1))
        return downcast if (downcast == column).all() else column
    return column


def _compute_pair_features(
    ranks: DegreeRanking, local_hub_arcs: Columns, payload: Columns
) -> Columns:
    """Return a feature row for each non-adjacent pair of source and candidate.

    If the candidate is a hub, its own arcs to hubs are not yet counted.
    """
    list_sizes, sources, centres = (column.astype(np.int64) for column in payload[:3])
    weights, degrees, *proposal_stats = (
        column.astype(float) for column in payload[3:-5]
    )
    counts, candidates, candidate_weights, hubs, hub_weights = payload[-5:]
    src, dst, pair_ids = distinct(np.repeat(sources, list_sizes), candidates)

    def sum_by_pair(
        source_values: np.ndarray, factor: np.ndarray | int = 1
    ) -> np.ndarray:
        if not source_values.any():
            return np.zeros(len(src))
        return np.bincount(
            pair_ids, np.repeat(source_values, list_sizes) * factor, len(src)
        )

    is_via_neighbour = (sources != centres).astype(float)
    sqrt_degrees = np.sqrt(degrees)
    common_neighbours = sum_by_pair(is_via_neighbour)
    allocation = sum_by_pair(is_via_neighbour / ranks.popularity(centres))
    closeness = sum_by_pair(
        weights / sqrt_degrees, candidate_weights / np.repeat(sqrt_degrees, list_sizes)
    )
    offers, hits, share = map(sum_by_pair, proposal_stats)
    is_always_included = common_neighbours + offers + hits > 0

    counts = counts.astype(np.int64)
    candidate_indices = np.empty(len(src), np.int64)
    candidate_indices[pair_ids] = np.arange(len(pair_ids))
    dst_arc_indices = spans(
        (counts.cumsum() - counts)[candidate_indices], counts[candidate_indices]
    )
    hub_pair_ids = np.repeat(np.arange(len(src)), counts[candidate_indices])
    local_src, local_hubs, local_weights, hub_neighbours, hub_degrees = local_hub_arcs
    hub_arc_keys = local_src * ranks.count + local_hubs
    src_arc_indices = find_first_indices(
        src[hub_pair_ids] * ranks.count + hubs[dst_arc_indices], hub_arc_keys
    )
    hub_pair_ids, dst_arc_indices, src_arc_indices = take_rows(
        [hub_pair_ids, dst_arc_indices, src_arc_indices], src_arc_indices >= 0
    )
    common_hubs = np.bincount(hub_pair_ids, minlength=len(src))
    sqrt_degrees = np.sqrt(hub_degrees[src_arc_indices])
    common_neighbours += common_hubs
    np.add.at(allocation, hub_pair_ids, 1 / hub_neighbours[src_arc_indices])
    np.add.at(
        closeness,
        hub_pair_ids,
        local_weights[src_arc_indices]
        / sqrt_degrees
        * (hub_weights[dst_arc_indices] / sqrt_degrees),
    )

    existing_arc_keys = np.append(sources * ranks.count + centres, hub_arc_keys)
    is_non_adjacent = (src != dst) & (
        find_first_indices(src * ranks.count + dst, existing_arc_keys) < 0
    )
    sample_weights = np.where(is_always_included, 1, share / np.maximum(common_hubs, 1))
    features = (
        common_neighbours.astype(np.int64),
        allocation,
        closeness,
        ranks.popularity(dst),
    )
    indices = np.flatnonzero(is_non_adjacent & (common_neighbours + offers > 0))
    return take_rows(
        [src, dst.astype(np.int64), *features, hits > 0, sample_weights], indices
    )


def _evaluate_candidates(
    ranks: DegreeRanking, parts: int, reduce_pairs: Callable, block: Block
) -> Iterator[Columns]:
    hub_arcs = block.received("own seats")
    for part in range(parts):
        local_hub_arcs = take_rows(hub_arcs, hub_arcs[0] % parts == part)
        pairs = _compute_pair_features(
            ranks, local_hub_arcs, block.received(f"part {part}")
        )
        yield take_rows(pairs, np.flatnonzero(pairs[1] < ranks.busy))
        yield reduce_pairs(take_rows(pairs, np.flatnonzero(pairs[1] >= ranks.busy)))


def compute_common_neighbour_features(
    blocks: Blocks,
    ranks: DegreeRanking,
    arcs: DataFrame,
    hub_arcs: DataFrame,
    proposals: DataFrame,
    estimated_rows: float,
    reduce_pairs: Callable[[Columns], Columns],
) -> DataFrame:
    """Compute features for pairs that share a non-hub neighbour or appear in ``proposals``.

    Args:
        arcs: ``src``, ``dst`` and ``weight`` of all arcs from non-hub vertices.
        hub_arcs: The subset of ``arcs`` that end at a hub, with its neighbour count and degree.
        proposals: ``dst``, ``src``, ``offers``, ``hits`` and ``share``, between non-hub vertices.
        estimated_rows: The approximate number of candidates and hub arcs that will be sent.
        reduce_pairs: Reduces all the non-hub pairs for a batch of source vertices.

    Returns:
        The output of ``reduce_pairs``, plus the pairs that include a hub. Those appear in one
        direction, with the higher-degree vertex as ``dst``. They count only non-hub neighbours, and
        may span several rows that must be summed.
    """
    parts = max(1, math.ceil(estimated_rows / blocks.count / _PART_ROWS))
    adjacency_messages = blocks.relay(
        partial(_send_circle_memberships, ranks), blocks.deal(arcs, "arcs")
    )
    proposal_messages = blocks.deal(proposals, "proposals")
    hub_arc_messages = blocks.deal(hub_arcs, "own seats")
    candidate_messages = blocks.relay(
        partial(_send_candidates, ranks, parts), adjacency_messages, proposal_messages
    )
    return blocks.tables(
        partial(_evaluate_candidates, ranks, parts, reduce_pairs),
        _PAIR_SCHEMA,
        candidate_messages,
        hub_arc_messages,
    )
