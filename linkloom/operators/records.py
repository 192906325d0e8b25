"""Aggregates and transforms over plain records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode_outer,
    isnotnull,
    map_from_entries,
    sort_array,
    struct,
)

from linkloom.functions.numbers import truncated_quotient


def summarise_integers(
    df: DataFrame, value_col: str, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the count ``n``, 64-bit ``total`` and truncated ``mean`` of the non-null values."""
    totals = df.groupBy(*group_cols).agg(
        count(value_col).alias("n"), F.sum(value_col).alias("total")
    )
    return totals.withColumn("mean", truncated_quotient("total", "n"))


def increment_columns(df: DataFrame) -> DataFrame:
    """Add one to every column of a table of integers, casting to BIGINT to avoid overflow."""
    return df.select(
        [(col(name).cast("bigint") + 1).alias(name) for name in df.columns]
    )


def sum_columns(df: DataFrame, *keys: str) -> DataFrame:
    """Group by ``keys`` and sum all other columns."""
    sums = [F.sum(name).alias(name) for name in df.columns if name not in keys]
    return df.groupBy(*keys).agg(*sums)


def merge_count_maps(
    df: DataFrame, group_col: str, map_col: str, key_col: str = "key"
) -> DataFrame:
    """Sum each group's map values by key, returning one row per group and key with total ``n``.

    Entries are exploded and summed as rows, so no single task collects a large group's maps.
    """
    # For a plain explode Spark adds a filter on size, which would compute every map twice.
    entries = df.select(group_col, explode_outer(map_col).alias(key_col, "n")).filter(
        isnotnull(key_col)
    )
    return sum_columns(entries, group_col, key_col)


def to_count_maps(
    entries: DataFrame, group_col: str, key_col: str = "key"
) -> DataFrame:
    """Collect merged entries into one ``counts`` map per group."""
    sorted_entries = sort_array(collect_list(struct(key_col, "n")))
    return entries.groupBy(group_col).agg(
        map_from_entries(sorted_entries).alias("counts")
    )
