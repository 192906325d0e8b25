"""Rank rows within groups of any size, without sorting a whole group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, spark_partition_id

from linkloom.sources.scratch import snapshot


def top_per_group(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    limit: int,
) -> DataFrame:
    """Return the first ``limit`` rows of each group, numbered from 1 in a ``place`` column.

    Spark plans this filter as a partial ``WindowGroupLimit``: each task keeps only its local top
    rows per group before the shuffle. When ``limit`` exceeds Spark's threshold for that
    optimisation, the per-partition limit is applied explicitly.
    """

    def take_top_rows(candidates: DataFrame, keys: Sequence[str]) -> DataFrame:
        row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols))
        return candidates.withColumn("place", row_number).filter(col("place") <= limit)

    if limit > int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        df = take_top_rows(
            df.withColumn("_slice", spark_partition_id()), [*group_cols, "_slice"]
        )
    return take_top_rows(df, group_cols).drop("_slice")


def _deduplicate_by_key(
    df: DataFrame, key: str, agg_func: str, order_cols: Sequence[str]
) -> DataFrame:
    value_cols = ", ".join(f"`{name}`" for name in df.columns if name != key)
    selected_row = expr(
        f"{agg_func}(struct({value_cols}), struct({', '.join(order_cols)}))"
    )
    return (
        df.groupBy(key)
        .agg(selected_row.alias("_row"))
        .select(key, "_row.*")
        .select(df.columns)
    )


def latest_per_key(df: DataFrame, key: str, *order_cols: str) -> DataFrame:
    """Return the last row per key by ``order_cols`` (nulls first), using partial aggregation."""
    return _deduplicate_by_key(df, key, "max_by", order_cols)


def earliest_per_key(df: DataFrame, key: str, *order_cols: str) -> DataFrame:
    """Return the first row per key by ``order_cols`` (nulls first), using partial aggregation."""
    return _deduplicate_by_key(df, key, "min_by", order_cols)


def with_position(
    df: DataFrame, group_cols: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Add a zero-based row number ``position`` within each group. Group keys must not be null.

    The rows are range-partitioned, so a large group spans many partitions. Each partition numbers
    its own rows and offsets them by the group's row count in preceding partitions.
    """
    partitioned = snapshot(
        df.repartitionByRange(*group_cols, *order_cols).withColumn(
            "_range", spark_partition_id()
        )
    ).frame
    keys = [*group_cols, "_range"]
    preceding_partitions = (
        Window.partitionBy(*group_cols)
        .orderBy("_range")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Only a partition's first group can start in an earlier one: at most one offset per partition.
    offsets = (
        partitioned.groupBy(*keys)
        .count()
        .select(*keys, F.sum("count").over(preceding_partitions).alias("_offset"))
        .filter("_offset > 0")
    )
    local_position = (
        F.row_number().over(Window.partitionBy(*keys).orderBy(*order_cols)) - 1
    )
    return partitioned.join(broadcast(offsets), keys, "left").select(
        *df.columns, (expr("nvl(_offset, 0)") + local_position).alias("position")
    )
