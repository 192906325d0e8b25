"""Store large graphs as cached array blocks, so iterations avoid shuffling one row per arc.

A block is one partition. It owns a set of vertices and stores their incoming arcs. It requests the
remote source vertices of those arcs once; after that, their owners send only values, as packed
columns. Arcs into a hub are stored with their source vertices instead and pre-aggregated there.

Blocks are pair RDDs because those preserve partitioning when Python transforms their values.
"""

from __future__ import annotations

import math
import sys
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial, reduce
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import LongType, StructType

from linkloom.functions.arrays import (
    Columns,
    distinct,
    argsort_by_keys,
    pack,
    take_rows,
    find_first_indices,
    concat_tables,
    unpack,
)
from linkloom.operators.joins import estimate_hot_keys

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BLOCK_MIN_ARCS_KEY = "spark.linkloom.blocksFromArcs"

_DEFAULT_BLOCK_MIN_ARCS = 500_000
_MAX_BLOCK_ARCS = 2_000_000
_ROWS_PER_PACK = 500_000

# Vertices are partitioned in ranges of consecutive ids, averaging at least this many per block.
_ID_RANGES_PER_BLOCK = 256


def _get_min_arcs(spark: SparkSession) -> int:
    return max(1, int(spark.conf.get(BLOCK_MIN_ARCS_KEY, str(_DEFAULT_BLOCK_MIN_ARCS))))


def should_use_blocks(arcs: DataFrame, arc_count: int) -> bool:
    """Return whether the graph has 64-bit ids and enough arcs to justify building blocks."""
    is_large = arc_count >= _get_min_arcs(arcs.sparkSession)
    return is_large and isinstance(arcs.schema["src"].dataType, LongType)


def _choose_block_count(spark: SparkSession, arc_count: int) -> int:
    """Size blocks to fit a task, rounding up to full task waves unless they would be too small."""
    cores = spark.sparkContext.defaultParallelism
    min_blocks = math.ceil(arc_count / _MAX_BLOCK_ARCS)
    max_blocks = math.ceil(arc_count / _get_min_arcs(spark))
    return max(1, min_blocks, min(max_blocks, cores * math.ceil(min_blocks / cores)))


@dataclass(frozen=True)
class _BlockPartitioner:
    """Assign ids to ``count`` blocks by hashing each range of ``run`` consecutive ids."""

    count: int
    run: int

    def __call__(self, ids: np.ndarray) -> np.ndarray:
        hashes = (ids // self.run).view(np.uint64)
        for multiplier in (0xBF58476D1CE4E5B9, 0x94D049BB133111EB):
            hashes = (hashes ^ hashes >> np.uint64(31)) * np.uint64(multiplier)
        block_ids = (hashes >> np.uint64(32)) * np.uint64(self.count) >> np.uint64(32)
        return block_ids.astype(np.min_scalar_type(self.count))

    @property
    def numbers(self) -> np.ndarray:
        return np.arange(self.count, dtype=np.min_scalar_type(self.count))


class Block:
    """A task's view of one block: its retained state (``kept``) and its incoming messages."""

    def __init__(
        self, partitioner: _BlockPartitioner, number: int, records: Iterable[tuple] = ()
    ):
        self.owners = partitioner
        self.number = partitioner.numbers[number]
        self.kept = {}
        self.sent = defaultdict(dict)
        self._parcels = []
        for _, payload in records:
            if isinstance(payload, SimpleNamespace):
                self.kept |= payload.kept
            else:
                self._parcels.append(payload)
        self._parcels.sort(key=lambda message: message[0])

    def send(self, topic: str, receivers: np.ndarray, *columns: np.ndarray) -> None:
        """Route each row to a block. Always message this block too, so it knows the schema."""
        order = np.argsort(receivers, kind="stable")
        boundaries = np.searchsorted(receivers[order], self.owners.numbers[1:])
        for receiver, indices in enumerate(np.split(order, boundaries)):
            if len(indices) or receiver == self.number:
                self.post(topic, receiver, *take_rows(columns, indices))

    def post(self, topic: str, receiver: int, *columns: np.ndarray) -> None:
        """Send columns, which may differ in length, to one block."""
        self.sent[receiver][topic] = list(map(pack, columns))

    def received(self, topic: str) -> Columns:
        """Return the rows received for a topic, ordered by sender and then by send order."""
        messages = (topics[topic] for _, topics in self._parcels if topic in topics)
        return concat_tables(*(map(unpack, message) for message in messages))

    def own_rows(self, topic: str) -> Columns:
        """Look up each local vertex in a received table keyed by id, defaulting to zeros."""
        ids, *values = self.received(topic)
        padded = [np.append(column, column.dtype.type(0)) for column in values]
        return take_rows(padded, find_first_indices(self.kept["graph"].ids, ids))

    def parcels(self) -> list[tuple]:
        """Return the outgoing messages, keyed by receiver."""
        return [
            (receiver, (int(self.number), topics))
            for receiver, topics in self.sent.items()
        ]


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Concatenate small batches into tables large enough to pack efficiently."""
    tables, row_count = [], 0
    for batch in batches:
        tables.append(
            [column.to_numpy(zero_copy_only=False) for column in batch.columns]
        )
        if (row_count := row_count + batch.num_rows) >= _ROWS_PER_PACK:
            yield concat_tables(*tables)
            tables, row_count = [], 0
    if tables:
        yield concat_tables(*tables)


def _build_layout(hubs: np.ndarray, block: Block) -> dict:
    """Assign a slot to every source vertex, local vertices first, and request the remote ones."""
    ids = np.sort(*block.received("vertices"))
    src, dst, value = block.received("arcs")
    is_hub_arc = find_first_indices(dst, hubs) >= 0
    hub_arcs = take_rows([find_first_indices(src, ids), dst, value], is_hub_arc)
    src, dst, value = take_rows([src, dst, value], ~is_hub_arc)

    slots = find_first_indices(src, ids).copy()
    dst = find_first_indices(dst, ids)
    remote_ids, inverse = distinct(src[slots < 0])
    remote_slots = np.empty(len(remote_ids), np.int32)
    remote_slots[np.argsort(block.owners(remote_ids), kind="stable")] = len(
        ids
    ) + np.arange(len(remote_ids))
    slots[slots < 0] = remote_slots[inverse]
    block.send(
        "wanted",
        block.owners(remote_ids),
        remote_ids,
        np.full(len(remote_slots), block.number),
        remote_slots,
    )
    return {
        "graph": SimpleNamespace(
            ids=ids,
            slots=len(ids) + len(remote_ids),
            hubs=np.flatnonzero(find_first_indices(ids, hubs) >= 0),
            arcs=take_rows([slots, dst, value], argsort_by_keys(dst, slots)),
            hub_arcs=take_rows(hub_arcs, argsort_by_keys(hub_arcs[1], hub_arcs[0])),
        )
    }


def _register_replicas(
    prepare_graph: Callable[[SimpleNamespace], None] | None, block: Block
) -> dict:
    graph, (ids, replica_blocks, slots) = block.kept["graph"], block.received("wanted")
    graph.copies = find_first_indices(ids, graph.ids), replica_blocks, slots
    if prepare_graph:
        prepare_graph(graph)
    return {"graph": graph}


class Blocks:
    """A graph partitioned into blocks. Each stores a ``graph`` in :attr:`layout`, containing:

    - ``ids``: local vertex ids in ascending order. They occupy the first of the block's ``slots``.
    - ``arcs``: source slot, destination slot and value, sorted by destination.
    - ``hub_arcs``: local source slot, hub id and value. ``hubs`` holds the slots of local hubs.
    - ``copies``: local slot, a block that needs a replica of it, and the slot in that block.
    """

    layout: RDD

    def __init__(self, spark: SparkSession, partitioner: _BlockPartitioner):
        self._spark = spark
        self._owners = partitioner
        self._cached = []

    @property
    def count(self) -> int:
        """The number of blocks."""
        return self._owners.count

    def deal(
        self,
        df: DataFrame,
        topic: str,
        key: Callable | None = None,
        rising: int | None = None,
    ) -> RDD:
        """Partition rows into blocks by ``key`` or the first column. Rows must not contain nulls.

        Args:
            rising: Index of an integer column to sort each message by, so it can be delta-encoded.
        """
        partitioner = self._owners
        numpy_types = {"bigint": np.int64, "double": np.float64, "boolean": bool}
        empty_message = {
            topic: [pack(np.empty(0, numpy_types[dtype])) for _, dtype in df.dtypes]
        }

        def build_messages(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for columns in _coalesce_batches(batches):
                if rising is not None:
                    columns = take_rows(columns, argsort_by_keys(columns[rising]))
                block = Block(partitioner, 0)
                block.send(
                    topic, partitioner(key(*columns) if key else columns[0]), *columns
                )
                yield pa.record_batch(
                    [[cloudpickle.dumps(block.parcels())]], ["parcels"]
                )

        packed = df.mapInArrow(build_messages, "parcels BINARY").rdd
        shuffled = self._delivered(
            packed.flatMap(lambda row: cloudpickle.loads(row[0]))
        )
        return shuffled.mapPartitionsWithIndex(
            lambda i, records: [*records, (i, (0, empty_message))], True
        )

    def run(self, func: Callable[[Block], dict], *inputs: RDD) -> tuple[RDD, RDD]:
        """Apply ``func`` to each block's state and messages; return the new state and messages."""
        partitioner = self._owners

        def process_partition(number: int, records: Iterable[tuple]) -> Iterator[tuple]:
            state = func(block := Block(partitioner, number, records))
            yield number, SimpleNamespace(kept=state, parcels=block.parcels())

        result = reduce(RDD.union, inputs).mapPartitionsWithIndex(
            process_partition, preservesPartitioning=True
        )
        self._cached.append(result.persist(StorageLevel.MEMORY_AND_DISK))
        return result, self._delivered(result.flatMap(lambda record: record[1].parcels))

    def relay(self, func: Callable[[Block], None], *inputs: RDD) -> RDD:
        """Like :meth:`run`, but return only the messages, without retaining or caching state."""
        partitioner = self._owners

        def process_partition(number: int, records: Iterable[tuple]) -> list[tuple]:
            func(block := Block(partitioner, number, records))
            return block.parcels()

        return self._delivered(
            reduce(RDD.union, inputs).mapPartitionsWithIndex(process_partition)
        )

    def table(
        self, func: Callable[[Block], Columns], schema: str, *inputs: RDD
    ) -> DataFrame:
        """Build a DataFrame by applying ``func`` to each block's state and messages."""
        return self.tables(lambda block: [func(block)], schema, *inputs)

    def tables(
        self, func: Callable[[Block], Iterable[Columns]], schema: str, *inputs: RDD
    ) -> DataFrame:
        """Like :meth:`table`, but each block produces its rows in multiple batches."""
        partitioner = self._owners
        column_names = StructType.fromDDL(schema).names

        def process_partition(number: int, records: Iterable[tuple]) -> Iterator[tuple]:
            for columns in func(Block(partitioner, number, records)):
                yield (cloudpickle.dumps(list(map(pack, columns))),)

        def unpack_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for packed in (
                value for batch in batches for value in batch[0].to_pylist()
            ):
                yield pa.record_batch(
                    list(map(unpack, cloudpickle.loads(packed))), column_names
                )

        packed_rdd = reduce(RDD.union, inputs).mapPartitionsWithIndex(process_partition)
        return self._spark.createDataFrame(packed_rdd, "packed BINARY").mapInArrow(
            unpack_batches, schema
        )

    def total(self, topic: str, messages: RDD) -> int:
        """Sum the integers that a run sent under a topic."""
        partitioner = self._owners

        def sum_partition(number: int, records: Iterable[tuple]) -> list[int]:
            return [
                int(column.sum())
                for column in Block(partitioner, number, records).received(topic)
            ]

        return messages.mapPartitionsWithIndex(sum_partition).sum()

    def release(self, *retained: RDD) -> None:
        """Unpersist all cached results except ``retained``, which must already be materialized."""
        for rdd in set(self._cached) - set(retained):
            self._cached.remove(rdd.unpersist())

    def _delivered(self, messages: RDD) -> RDD:
        return messages.partitionBy(self._owners.count, int)


def create_empty_blocks(
    spark: SparkSession, arc_count: int, vertex_count: int = 0
) -> Blocks:
    """Create blocks sized for ``arc_count``. Pass ``vertex_count`` to co-locate consecutive ids."""
    block_count = _choose_block_count(spark, arc_count)
    return Blocks(
        spark,
        _BlockPartitioner(
            block_count, max(1, vertex_count // (block_count * _ID_RANGES_PER_BLOCK))
        ),
    )


@contextmanager
def graph_blocks(
    arcs: DataFrame,
    arc_count: int,
    vertices: DataFrame,
    vertex_count: int,
    prepare_graph: Callable[[SimpleNamespace], None] | None = None,
) -> Iterator[Blocks]:
    """Cache a graph as blocks within the context. Blocks are recomputed if an executor is lost.

    Args:
        arcs: ``src``, ``dst`` and one value column. Scanned twice, so it should be materialized.
        vertices: A single column of distinct vertex ids, including every arc endpoint.
        prepare_graph: Hook that modifies each block's ``graph`` in place before it is cached.
    """
    blocks, arcs = (
        create_empty_blocks(arcs.sparkSession, arc_count, vertex_count),
        arcs.dropna(),
    )
    hubs = np.array(
        [row.dst for row in estimate_hot_keys(arcs, "dst").collect()], np.int64
    )

    def get_partition_key(
        src: np.ndarray, dst: np.ndarray, _: np.ndarray
    ) -> np.ndarray:
        return np.where(find_first_indices(dst, hubs) >= 0, src, dst)

    try:
        partitioned_inputs = (
            blocks.deal(arcs, "arcs", get_partition_key, rising=1),
            blocks.deal(vertices.dropna(), "vertices", rising=0),
        )
        layout_outputs = blocks.run(partial(_build_layout, hubs), *partitioned_inputs)
        blocks.layout, _ = blocks.run(
            partial(_register_replicas, prepare_graph), *layout_outputs
        )
        blocks.layout.count()
        blocks.release(blocks.layout)
        yield blocks
    finally:
        blocks.release()
