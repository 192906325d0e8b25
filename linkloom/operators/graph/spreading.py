"""Message passing over blocks: each step updates every vertex from its in-neighbours' values."""

from __future__ import annotations

import sys
from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark import RDD, cloudpickle
from pyspark.sql import DataFrame

from linkloom.functions.arrays import Columns, take_rows, concat_tables
from linkloom.operators.graph.blocks import Block, Blocks

# Pickle this module by value, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


@dataclass(frozen=True)
class PropagationRule:
    """One message-passing step, defined as functions on columns.

    Attributes:
        message: Computes each arc's message from the arc's value and the first ``shared`` columns
            of its source vertex.
        combine: Reduces receivers and their messages to fewer rows with the same schema. For hubs,
            it is applied again to its own partial aggregates.
        update: Computes the new columns from a block's vertex columns, the receivers' row indices
            in them, and their combined messages.
    """

    message: Callable[..., Columns]
    combine: Callable[..., Columns]
    update: Callable[..., Columns]
    shared: int = 1


def _send_values(rule: PropagationRule, block: Block, values: Columns) -> dict:
    graph = block.kept["graph"]
    shared_values = values[: rule.shared]
    local_rows, replica_blocks, _ = graph.copies
    block.send("values", replica_blocks, *take_rows(shared_values, local_rows))
    sources, hubs, weights = graph.hub_arcs
    combined = rule.combine(
        hubs, *rule.message(weights, *take_rows(shared_values, sources))
    )
    block.send("for hubs", block.owners(combined[0]), *combined)
    return {"values": values}


def _initialize_values(rule: PropagationRule, topics: list[str], block: Block) -> dict:
    return _send_values(
        rule, block, [column for topic in topics for column in block.own_rows(topic)]
    )


def _compute_updated_values(rule: PropagationRule, block: Block) -> Columns:
    graph = block.kept["graph"]
    values = block.kept["values"]
    sources, receivers, weights = graph.arcs
    shared_values = concat_tables(values[: rule.shared], block.received("values"))
    combined = rule.combine(
        receivers, *rule.message(weights, *take_rows(shared_values, sources))
    )
    hubs, *hub_messages = rule.combine(*block.received("for hubs"))
    return rule.update(
        values,
        *concat_tables(combined, [np.searchsorted(graph.ids, hubs), *hub_messages]),
    )


def _send_divisors(block: Block) -> dict:
    (local_rows, replica_blocks, _), (divisors,) = block.kept[
        "graph"
    ].copies, block.own_rows("divisors")
    block.send("divisors", replica_blocks, divisors[local_rows])
    return {"divisors": divisors}


def _divide_arc_values(block: Block) -> dict:
    graph = block.kept["graph"]
    divisors = np.append(block.kept["divisors"], *block.received("divisors"))
    divisors[divisors == 0] = np.inf
    for arcs in (graph.arcs, graph.hub_arcs):
        arcs[2] = arcs[2] / divisors[arcs[0]]
    return {"graph": graph}


def divide_by_source(blocks: Blocks, divisors: DataFrame) -> None:
    """Divide each arc's value by its source's divisor, without shuffling the arcs.

    Divisors must be doubles. Division by 0 yields 0.
    """
    divisor_rdds = blocks.run(
        _send_divisors, blocks.layout, blocks.deal(divisors, "divisors")
    )
    blocks.layout, _ = blocks.run(_divide_arc_values, blocks.layout, *divisor_rdds)
    blocks.layout.count()
    blocks.release(blocks.layout)


def spread(
    blocks: Blocks,
    rule: PropagationRule,
    state: DataFrame,
    times: int,
    schema: str,
    fixed: RDD | None = None,
) -> DataFrame:
    """Run one or more propagation steps.

    Materialize the result before the next call, which releases the caches it depends on.

    Args:
        state: Vertex ids and their columns. Missing vertices are initialized to zeros.
        schema: The output schema: the vertex id and the columns produced by the last step.
        fixed: Extra columns that are constant across calls, distributed under the topic ``fixed``.
    """
    send_values = partial(_send_values, rule)
    update_values = partial(_compute_updated_values, rule)
    blocks.release(blocks.layout)
    inputs = {"state": blocks.deal(state, "state")} | (
        {"fixed": fixed} if fixed else {}
    )
    step_rdds = blocks.run(
        partial(_initialize_values, rule, list(inputs)), blocks.layout, *inputs.values()
    )
    for _ in range(times - 1):
        step_rdds = blocks.run(
            lambda block: send_values(block, update_values(block)),
            blocks.layout,
            *step_rdds,
        )
    return blocks.table(
        lambda block: [block.kept["graph"].ids, *update_values(block)],
        schema,
        blocks.layout,
        *step_rdds,
    )
