"""Helpers for iterative graph algorithms: pre-partitioned arcs and periodic state snapshots."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col

from linkloom.operators.joins import (
    SHARD_COLUMN,
    HotKeys,
    fits_broadcast,
    get_hot_key_threshold,
    get_shuffle_partitions,
)
from linkloom.sources.scratch import Snapshot, snapshot

STEPS_PER_SNAPSHOT = 5

# A loop that needs more snapshots than this is probably traversing long chains, one hop per step.
SNAPSHOTS_BEFORE_SHORTCUTS = 6

# Row limit for broadcasting vertex state, regardless of how well its table compresses.
_MAX_BROADCAST_VERTICES = 1_000_000

# Arcs per task: the minimum that justifies the task overhead, and the maximum it should process.
_MIN_TASK_ARCS = 50_000
_MAX_TASK_ARCS = 4_000_000

# Incremental steps over a subgraph add extra stages. They pay off once the fraction of changed
# vertices is below the first value and the arc count exceeds this multiple of the hot-key threshold.
_NARROW_SHARE_THRESHOLD = 0.15
_NARROW_HOT_KEY_THRESHOLD = 20

Step = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class CachedArcs:
    """Arcs that are partitioned once and cached, so iterations never reshuffle them.

    Attributes:
        hubs: Hot keys used to salt the arcs of high-degree sources. ``None`` if the vertex set is
            small enough to broadcast; the arcs are then partitioned by ``dst``, so aggregating by
            ``dst`` needs no shuffle either.
    """

    arcs: DataFrame
    hubs: HotKeys | None
    arc_count: int
    vertex_count: int

    @property
    def few_vertices(self) -> bool:
        """Whether the full vertex set is known to be small enough to broadcast."""
        return self.hubs is None

    def with_source(self, state: DataFrame) -> DataFrame:
        """Inner-join the arcs with the vertex ``state`` on ``src``."""
        if self.hubs is None:
            return self.arcs.join(broadcast(state), "src")
        replicated_state = self.hubs.replicate(state, "src").hint("merge")
        return self.arcs.join(replicated_state, self.hubs.join_columns("src")).drop(
            SHARD_COLUMN
        )

    def pays_to_narrow(self, changed: int) -> bool:
        """Return whether few enough vertices ``changed`` for the next step to use :meth:`into`."""
        is_costly = self.arc_count > _NARROW_HOT_KEY_THRESHOLD * get_hot_key_threshold(
            self.arcs.sparkSession
        )
        return is_costly and changed < _NARROW_SHARE_THRESHOLD * self.vertex_count

    def into(self, receivers: DataFrame) -> CachedArcs:
        """Filter to the arcs whose ``dst`` is in ``receivers``. The arcs must be bidirectional.

        Other columns of ``receivers`` are added to the arcs, replacing any with the same name.
        """
        pruned = replace(self, arcs=self.arcs.drop(*set(receivers.columns) - {"dst"}))
        if self.hubs is None:
            return replace(self, arcs=pruned.arcs.join(broadcast(receivers), "dst"))
        outgoing = pruned.with_source(receivers.withColumnRenamed("dst", "src"))
        incoming = outgoing.withColumns({"src": col("dst"), "dst": col("src")})
        return replace(self, arcs=self.hubs.scatter(incoming, "src"))


@contextmanager
def cached_arcs(
    arcs: DataFrame, arc_count: int, vertices: Snapshot
) -> Iterator[CachedArcs]:
    """Cache merged arcs for the duration of a loop; partitions are reloaded on executor loss.

    With a small vertex set, every vertex's arcs fit in a single task, so no salting is needed.
    """
    spark = arcs.sparkSession
    min_partitions = math.ceil(arc_count / _MAX_TASK_ARCS)
    with ExitStack() as cleanup:
        if vertices.rows <= _MAX_BROADCAST_VERTICES and fits_broadcast(vertices.frame):
            parallelism = min(
                spark.sparkContext.defaultParallelism, arc_count // _MIN_TASK_ARCS
            )
            hot_keys, partitioned = None, arcs.repartition(
                max(1, parallelism, min_partitions), "dst"
            )
        else:
            arcs_snapshot = snapshot(arcs)
            cleanup.callback(arcs_snapshot.discard)
            hot_keys = HotKeys.find(arcs_snapshot.frame, "src")
            join_keys = hot_keys.join_columns("src")
            partitioned = (
                hot_keys.scatter(arcs_snapshot.frame, "src")
                .repartition(
                    max(get_shuffle_partitions(spark), min_partitions), *join_keys
                )
                .sortWithinPartitions(*join_keys)
            )
        cleanup.callback(partitioned.unpersist)
        # The planner only sees a cached table's partitioning once the cache is materialized.
        partitioned.persist().write.format("noop").mode("append").save()
        yield CachedArcs(partitioned, hot_keys, arc_count, vertices.rows)


def repeated(step: Step, state: DataFrame, times: int = 1) -> DataFrame:
    """Apply a step ``times`` times without materializing the state."""
    for _ in range(times):
        state = step(state)
    return state


def split_into_snapshot_intervals(num_steps: int) -> list[int]:
    """Split ``num_steps`` into the number of steps to run before each snapshot."""
    return [
        min(STEPS_PER_SNAPSHOT, remaining)
        for remaining in range(num_steps, 0, -STEPS_PER_SNAPSHOT)
    ]


def run_steps(
    state: DataFrame | Snapshot,
    steps: Sequence[Step],
    every: int = STEPS_PER_SNAPSHOT,
    **metrics: Column,
) -> Snapshot:
    """Apply steps in order, snapshotting the state at intervals of ``every`` and at the end.

    Each snapshot, including one passed in as ``state``, is discarded once the next is written.
    """
    for start in range(0, max(len(steps), 1), every):
        df = state.frame if isinstance(state, Snapshot) else state
        for step in steps[start : start + every]:
            df = step(df)
        is_last = start + every >= len(steps)
        previous = state
        state = snapshot(df, **(metrics if is_last else {}))
        if isinstance(previous, Snapshot):
            previous.discard()
    return state
