"""Compress a large materialized graph by its materialized labels, avoiding an edge-label join.

Each edge is packed and shuffled to one block. Labels are then sent once per block that needs them.
"""

from __future__ import annotations

import sys

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from linkloom.functions.arrays import (
    Columns,
    take_rows,
    find_first_indices,
    reduce_by_key,
    concat_tables,
)
from linkloom.operators.graph.blocks import Block, graph_blocks
from linkloom.operators.graph.weighted_graph import WeightedGraph

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

_EDGE_SCHEMA = "src BIGINT, dst BIGINT, weight BIGINT"


def _send_labels(block: Block) -> None:
    graph, (labels,) = block.kept["graph"], block.own_rows("labels")
    local_indices, replica_blocks, replica_slots = graph.copies
    block.send("copies", replica_blocks, replica_slots, labels[local_indices])
    hub_rows = take_rows([graph.ids, labels], np.tile(graph.hubs, block.owners.count))
    block.send("hubs", np.repeat(block.owners.numbers, len(graph.hubs)), *hub_rows)


def _aggregate_community_edges(block: Block) -> Columns:
    graph, (local_labels,) = block.kept["graph"], block.own_rows("labels")
    labels, (replica_slots, replica_labels) = np.zeros(
        graph.slots, np.int64
    ), block.received("copies")
    labels[: len(local_labels)], labels[replica_slots] = local_labels, replica_labels

    sources, targets, weights = graph.arcs
    non_hub_arcs = [labels[sources], labels[targets], weights]
    (sources, hubs, weights), (hub_ids, hub_labels) = graph.hub_arcs, block.received(
        "hubs"
    )
    *endpoints, weights = concat_tables(
        non_hub_arcs,
        [local_labels[sources], hub_labels[find_first_indices(hubs, hub_ids)], weights],
    )
    return reduce_by_key([np.minimum(*endpoints), np.maximum(*endpoints)], weights)


def compress_in_blocks(
    edges: DataFrame, edge_count: int, labels: DataFrame, vertex_count: int
) -> WeightedGraph:
    """Aggregate a graph into its community graph.

    All columns must be 64-bit, and every edge endpoint must have exactly one label.
    """
    labels = labels.select("vertex_id", "community")
    arcs = edges.select("src", "dst", "weight")
    vertices = labels.select("vertex_id")
    with graph_blocks(arcs, edge_count, vertices, vertex_count) as blocks:
        inputs = blocks.layout, blocks.deal(labels.dropna(), "labels", rising=0)
        label_messages = blocks.relay(_send_labels, *inputs)
        community_edges = blocks.table(
            _aggregate_community_edges, _EDGE_SCHEMA, *inputs, label_messages
        )
        return WeightedGraph.build(
            community_edges, labels.selectExpr("community AS vertex_id")
        )
