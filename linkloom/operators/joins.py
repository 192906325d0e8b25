"""Skew-resistant joins for data in which one key holds a large share of the rows.

Adaptive query execution splits a skewed join only when both sides come directly from a shuffle,
which is not the case when one side is an aggregate or a cached table. These joins therefore salt
hot keys explicitly, and broadcast a side only if it is within the session's broadcast threshold.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    col,
    desc,
    expr,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import AtomicType

from linkloom.functions.sizes import total_row_bytes
from linkloom.sources.scratch import estimate_size_bytes, snapshot, get_snapshot_bytes

HOT_KEY_ROWS_KEY = "spark.linkloom.hotKeyRows"
SHARD_COLUMN = "_shard"

_DEFAULT_HOT_KEY_ROWS = 100_000

# Caps the broadcast list of hot keys. A key left off the list is still joined in full, and holds
# less than 1 / _MAX_HOT_KEYS of the rows.
_MAX_HOT_KEYS = 50_000

# Expected sample size for a key at the hot-key threshold; enough to tell it from ordinary keys.
_SAMPLES_PER_HOT_KEY = 200

# The broadcast threshold applies to compressed files. Allow this multiple of it in memory.
_DECODED_SIZE_FACTOR = 8


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task should process."""
    return int(spark.conf.get(HOT_KEY_ROWS_KEY, str(_DEFAULT_HOT_KEY_ROWS)))


def _get_broadcast_threshold(spark: SparkSession) -> int:
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


@dataclass(frozen=True)
class _ScanCacheKey:
    """A cache key under which tables with the same plan and input files compare equal."""

    table: DataFrame = field(compare=False)
    identity: tuple


@lru_cache(maxsize=64)
def _measure_bytes(scan: _ScanCacheKey) -> int:
    return (
        scan.table.coalesce(1).agg(total_row_bytes(scan.table.schema)).collect()[0][0]
    )


def fits_broadcast(table: DataFrame) -> bool:
    """Whether a table suits ``spark.sql.autoBroadcastJoinThreshold``, both stored and decoded.

    A table that reads only snapshots is taken to be no larger than they were when written, and any
    other small one is measured. Snapshot a table that was made by exploding arrays before asking.
    """
    threshold = _get_broadcast_threshold(table.sparkSession)
    estimated_bytes = estimate_size_bytes(table)
    if estimated_bytes > threshold:
        return False
    paths = table.inputFiles()
    decoded_bytes = get_snapshot_bytes(paths)
    if decoded_bytes is None:
        decoded_bytes = _measure_bytes(
            _ScanCacheKey(table, (table.semanticHash(), estimated_bytes, *paths))
        )
    return decoded_bytes <= _DECODED_SIZE_FACTOR * threshold


def find_hot_keys(df: DataFrame, key: Column | str, *agg_exprs: Column) -> DataFrame:
    """Return up to ``_MAX_HOT_KEYS`` hot keys, with their ``_rows`` count and extra aggregates."""
    return (
        df.groupBy(key)
        .agg(expr("count(1) AS _rows"), *agg_exprs)
        .filter(f"_rows > {get_hot_key_threshold(df.sparkSession)}")
        .orderBy(desc("_rows"))
        .limit(_MAX_HOT_KEYS)
    )


def estimate_hot_keys(df: DataFrame, key: Column | str) -> DataFrame:
    """Approximate :func:`find_hot_keys` from a sample, which is sufficient for partitioning."""
    keys = df.select(key)
    threshold = get_hot_key_threshold(df.sparkSession)
    sample_fraction = _SAMPLES_PER_HOT_KEY / max(threshold, _SAMPLES_PER_HOT_KEY)
    return (
        keys.sample(sample_fraction, seed=0)
        .groupBy(keys.columns)
        .agg(expr(f"count(1) / {sample_fraction}D AS _rows"))
        .filter(f"_rows > {threshold}")
        .orderBy(desc("_rows"))
        .limit(_MAX_HOT_KEYS)
    )


@dataclass(frozen=True)
class HotKeys:
    """The keys that are too frequent for one task, with the number of shards for each."""

    shards: DataFrame | None

    @classmethod
    def find(cls, df: DataFrame, key: str) -> HotKeys:
        """Detect hot keys from counts estimated in a single pass over the key column."""
        spark = df.sparkSession
        num_shards = f"least(ceil(_rows / {get_hot_key_threshold(spark)}), {4 * get_shuffle_partitions(spark)})"
        key_counts = estimate_hot_keys(df, xxhash64(key).alias("_key_hash"))
        hot_keys = snapshot(
            key_counts.selectExpr("_key_hash", f"int({num_shards}) AS _shards")
        )
        if hot_keys.rows:
            return cls(hot_keys.frame)
        hot_keys.discard()
        return cls(None)

    def join_columns(self, key: str) -> list[str]:
        """Return the join keys between a salted table and a replicated one."""
        return [key] if self.shards is None else [key, SHARD_COLUMN]

    def scatter(self, df: DataFrame, key: str) -> DataFrame:
        """Salt the rows of each hot key to distribute them across its shards.

        The salt is a hash of a row's values and partition id, independent of randomness and row
        order. It is therefore stable across task retries, and still distributes duplicate rows.
        """
        atomic_cols = [
            schema_field.name
            for schema_field in df.schema
            if isinstance(schema_field.dataType, AtomicType)
        ]
        salt = xxhash64(spark_partition_id(), *atomic_cols)
        return self._with_shard(
            df, key, pmod(salt, expr("nvl(_shards, 1)")).cast("int")
        )

    def replicate(self, df: DataFrame, key: str) -> DataFrame:
        """Replicate the row of each hot key to all of its shards."""
        return self._with_shard(
            df, key, expr("explode(sequence(0, nvl(_shards, 1) - 1))")
        )

    def _with_shard(self, df: DataFrame, key: str, shard: Column) -> DataFrame:
        if self.shards is None:
            return df
        joined = df.join(
            broadcast(self.shards), xxhash64(key) == col("_key_hash"), "left"
        )
        return joined.select(*df.columns, shard.alias(SHARD_COLUMN))


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    key: str,
    how: str = "inner",
    keys_from: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a lookup table with at most one row per key. The key types must match.

    Args:
        how: ``inner``, ``left``, ``left_semi`` or ``left_anti``.
        keys_from: A table with the same ``key`` distribution as ``df`` that is cheaper to scan.
    """
    if fits_broadcast(lookup):
        return df.join(broadcast(lookup), key, how)
    hot_keys = HotKeys.find(df if keys_from is None else keys_from, key)
    replicated = hot_keys.replicate(lookup, key)
    if estimate_size_bytes(lookup) <= _get_broadcast_threshold(lookup.sparkSession):
        # Force a sort-merge join; the planner would otherwise broadcast based on the file size.
        replicated = replicated.hint("merge")
    return (
        hot_keys.scatter(df, key)
        .join(replicated, hot_keys.join_columns(key), how)
        .drop(SHARD_COLUMN)
    )


@contextmanager
def kept_by_key(table: DataFrame, key: str) -> Iterator[DataFrame]:
    """Prepare a materialised table for repeated joins on its unique key without reshuffling."""
    if fits_broadcast(table):
        yield table
        return
    partitioned = table.repartition(
        get_shuffle_partitions(table.sparkSession), key
    ).sortWithinPartitions(key)
    try:
        # The planner sees a cached table's partitioning only once the cache is materialised.
        partitioned.persist().write.format("noop").mode("append").save()
        yield partitioned
    finally:
        partitioned.unpersist()


def with_group_totals(df: DataFrame, key: str, *agg_exprs: Column) -> DataFrame:
    """Add group aggregates to each row, like a window, without sending a whole group to one task.

    Rows with a null key get nulls. ``df`` is read more than once, so it should be materialised.
    """
    group_totals = df.groupBy(key).agg(*agg_exprs)
    return lookup_join(df, group_totals, key, "left").select(
        *df.columns, *group_totals.columns[1:]
    )
