"""Intermediate tables in the cluster's shared checkpoint directory.

Iterative jobs truncate their lineage with :func:`snapshot`. A materialized table survives executor
loss and, unlike an RDD checkpoint, gives the planner accurate size statistics, supports column
pruning, and can be deleted as soon as the next iteration has replaced it.
"""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from dataclasses import dataclass
from functools import cache
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from linkloom.functions.sizes import total_row_bytes
from linkloom.sources import files

_scratch_scope = ContextVar("scratch_folder", default=f"linkloom-{uuid.uuid4().hex}")

_SMALL_SCAN_BYTES = 1 << 20

# Decoded size in bytes of each live snapshot, keyed by name.
_decoded_sizes: dict[str, int] = {}


@cache
def _get_local_scratch_dir() -> str:
    temp_dir = tempfile.mkdtemp(prefix="linkloom-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    return f"file:{temp_dir}"


def _get_shared_scratch_dir(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors share"
        )
    return _get_local_scratch_dir()


def _generate_scratch_name(prefix: str) -> str:
    return f"{_scratch_scope.get()}/{prefix}-{uuid.uuid4().hex[:12]}"


def _delete_scratch_dir(spark: SparkSession, name: str) -> None:
    file_system, hadoop_path = files.resolve_hadoop_path(
        spark, f"{_get_shared_scratch_dir(spark)}/{name}"
    )
    file_system.delete(hadoop_path, True)
    for snapshot_name in [key for key in list(_decoded_sizes) if key.startswith(name)]:
        _decoded_sizes.pop(snapshot_name, None)


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path inside a folder of this process's own under ``spark.checkpoint.dir``."""
    return f"{_get_shared_scratch_dir(spark)}/{_generate_scratch_name(prefix)}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Use a new scratch directory within the block and delete it on exit.

    Write results inside the block: DataFrames created in it may read from that directory.
    """
    name = f"linkloom-{uuid.uuid4().hex}"
    token = _scratch_scope.set(name)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        _delete_scratch_dir(spark, name)


def observe_metrics(df: DataFrame, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach aggregate metrics and a row count named ``rows``, computed during the next action.

    Call this immediately before the action: metrics in a job's final stage count each partition
    once, even when tasks are retried.
    """
    observation = Observation()
    metric_columns = [metric.alias(name) for name, metric in metrics.items()]
    return (
        df.observe(observation, expr("count(1) AS rows"), *metric_columns),
        observation,
    )


@dataclass(frozen=True)
class Snapshot:
    """A materialized intermediate table and the metrics collected while writing it."""

    frame: DataFrame
    metrics: Mapping[str, Any]
    _name: str

    @property
    def rows(self) -> int:
        """The number of stored rows."""
        return self.metrics["rows"]

    def frame_in(self, spark: SparkSession) -> DataFrame:
        """Read the table in another session, so downstream operations use its configuration."""
        path = f"{_get_shared_scratch_dir(self.frame.sparkSession)}/{self._name}"
        return spark.read.schema(self.frame.schema).parquet(path)

    def discard(self) -> None:
        """Delete the table. Call this only when nothing will read it again."""
        _delete_scratch_dir(self.frame.sparkSession, self._name)


def snapshot(df: DataFrame, **metrics: Column) -> Snapshot:
    """Materialize a DataFrame in scratch space, computing the given metrics in the same pass."""
    spark = df.sparkSession
    name = _generate_scratch_name("table")
    path = f"{_get_shared_scratch_dir(spark)}/{name}"
    observed_df, observation = observe_metrics(
        df, bytes=total_row_bytes(df.schema), **metrics
    )
    observed_df.write.option(files.SUCCESS_MARKER_KEY, "false").parquet(path)
    stored_df = spark.read.schema(df.schema).parquet(path)
    result = Snapshot(stored_df, observation.get, name)
    _decoded_sizes[name] = result.metrics["bytes"]
    return result


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the planner's size estimate: the file size for a scan, an overestimate for a join."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def coalesce_if_small(df: DataFrame) -> DataFrame:
    """Coalesce a small file scan to one partition, so aggregations and joins avoid a shuffle."""
    return df.coalesce(1) if estimate_size_bytes(df) <= _SMALL_SCAN_BYTES else df


def get_snapshot_bytes(paths: Sequence[str]) -> int | None:
    """Return the total decoded size of the snapshots that contain the given files.

    Return None if there are no files or any file is not part of a known snapshot.
    """
    sizes = [
        _decoded_sizes.get(name)
        for name in {"/".join(p.split("/")[-3:-1]) for p in paths}
    ]
    return sum(sizes) if sizes and None not in sizes else None
