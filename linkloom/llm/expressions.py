"""Array and regex expressions that run in near-linear time in the length of the text."""

from __future__ import annotations

import json
import operator
import zlib
from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    crc32,
    from_json,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``.

    Spark would otherwise re-evaluate it at every reference inside a lambda.
    """
    return transform(array(value), lambda bound: body(bound))[0]


def nested_literal(value: Any, sql_type: str) -> Column:
    """Build a large nested literal from one JSON string, which the optimiser constant-folds."""
    return from_json(lit(json.dumps(value, separators=(",", ":"))), sql_type)


def literal_map(entries: Mapping[str, Any], value_type: str) -> Column:
    """Build a large constant map for use with :func:`look_up`.

    Map lookups in Spark are linear scans, so the entries are hash-bucketed into many small maps.
    """
    buckets = [{} for _ in range(len(entries) // 3 + 1)]
    for key, value in entries.items():
        buckets[zlib.crc32(key.encode()) % len(buckets)][key] = value
    return nested_literal(buckets, f"ARRAY<MAP<STRING, {value_type}>>")


def with_constant(df: DataFrame, name: str, constant: Column) -> DataFrame:
    """Add a large literal as a column. Reference it once in the next ``select`` so it is inlined.

    Spark prints a plain literal in every query plan description and keeps those in memory. Wrapped
    in a scalar subquery, the literal still reaches the tasks but is never printed.
    """
    single_row_df = df.sparkSession.sql("VALUES (0)").select(constant.alias(name))
    return df.withColumn(name, single_row_df.scalar())


def look_up(buckets: Column, key: Column) -> Column:
    """Return the value for ``key`` in a :func:`literal_map`, or null if it is missing."""
    return buckets[(crc32(key.cast("binary")) % size(buckets)).cast("int")][key]


def array_sum(numbers: Column) -> Column:
    """Return the sum of an array as a double."""
    return aggregate(numbers, lit(0.0), lambda acc, x: acc + x)


def prefix_scan(numbers: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan, such as a running sum or max, with shifts of 1, 2, 4, ..."""

    def combine_shifted(acc: Column, step: Column) -> Column:
        shift = F.pow(2, step).cast("int")
        return transform(
            acc, lambda x, i: when(i < shift, x).otherwise(combine(acc[i - shift], x))
        )

    def scan(values: Column) -> Column:
        steps = sequence(lit(0), log2(size(values) + 1).cast("int"))
        return aggregate(steps, values, combine_shifted)

    return bind(numbers, scan)


def ngram_hashes(words: Column, width: int) -> Column:
    """Return a 64-bit hash of each n-gram of ``width`` words, or an empty array if too short."""

    def hash_windows(word_hashes: Column) -> Column:
        starts = sequence(lit(0), size(word_hashes) - width)
        window_hashes = transform(
            starts, lambda i: xxhash64(*(word_hashes[i + k] for k in range(width)))
        )
        return when(size(word_hashes) >= width, window_hashes).otherwise(array())

    return bind(transform(words, lambda word: xxhash64(word)), hash_windows)


def regex_matches(text: Column, pattern: str, context: int = 0) -> Column:
    """Return the leftmost non-overlapping matches of a pattern that cannot match the empty string.

    Each match has a ``start`` and an exclusive ``end`` in code points, its ``value``, and up to
    ``context`` characters ``before`` and ``after`` it, stopping at adjacent matches. Spark has no
    function that returns the offsets, so they are computed as a prefix sum of match and gap lengths.
    """

    def locate_matches(values: Column, gaps: Column) -> Column:
        def build_match(ends: Column, value: Column, i: Column) -> Column:
            return struct(
                (ends[i] - length(value)).alias("start"),
                ends[i].alias("end"),
                value.alias("value"),
                right(gaps[i], lit(context)).alias("before"),
                left(gaps[i + 1], lit(context)).alias("after"),
            )

        span_lengths = transform(
            values, lambda value, i: length(gaps[i]) + length(value)
        )
        return bind(
            prefix_scan(span_lengths, operator.add),
            lambda ends: transform(
                values, lambda value, i: build_match(ends, value, i)
            ),
        )

    def get_matches_or_empty(values: Column) -> Column:
        matches = bind(split(text, pattern), lambda gaps: locate_matches(values, gaps))
        return when(size(values) > 0, matches).otherwise(array())

    return bind(regexp_extract_all(text, lit(pattern), 0), get_matches_or_empty)


def sort_array_by(items: Column, key: Callable[[Column], Column]) -> Column:
    """Sort an array by ``key`` in ascending order, breaking ties by element value."""
    keyed_items = transform(
        items, lambda item: struct(key(item).alias("key"), item.alias("item"))
    )
    return sort_array(keyed_items)["item"]
