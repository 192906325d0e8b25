"""Approximate statistics whose memory use and shuffle size do not grow with data cardinality."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrays_zip,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
)

from linkloom.operators.text import explode_words

# Partial sketches are merged in this many groups first, so that no task reads them all.
_MERGE_GROUPS = 256

# The error of a frequent-items sketch is at most 3.5 N divided by its number of slots.
_SLOTS_PER_UNIT_ERROR = 4


def estimate_vocabulary_size(
    lines: DataFrame, group_col: str, precision: int = 14
) -> DataFrame:
    """Return each group's exact ``words`` count and HyperLogLog estimate of ``distinct_words``.

    The standard error is about ``2 ** (-precision / 2)``, which is 0.8% by default.
    """
    approx_distinct = hll_sketch_estimate(hll_sketch_agg("word", precision))
    return (
        explode_words(lines, [group_col])
        .groupBy(group_col)
        .agg(count("*").alias("words"), approx_distinct.alias("distinct_words"))
    )


def find_frequent_words(lines: DataFrame, share: float = 0.001) -> DataFrame:
    """Return each ``word`` making up at least ``share`` of ``total_words``, with an ``estimate``.

    The estimated count is off by at most a quarter of that share, so no word below half of it is
    returned.
    """
    max_error = share / 4
    num_slots = math.ceil(_SLOTS_PER_UNIT_ERROR / max_error)
    threshold = share - max_error
    # The final merge is grouped by a constant because Spark fails when combining zero sketches.
    return (
        explode_words(lines)
        .withColumn("merge_group", pmod(spark_partition_id(), lit(_MERGE_GROUPS)))
        .groupBy("merge_group")
        .agg(
            expr(f"approx_top_k_accumulate(word, {num_slots}) AS sketch"),
            count("*").alias("n"),
        )
        .groupBy(lit(True))
        .agg(
            expr(f"approx_top_k_combine(sketch, {num_slots}) sketch"),
            expr("sum(n) total_words"),
        )
        .selectExpr(
            f"inline(approx_top_k_estimate(sketch, {num_slots}))", "total_words"
        )
        .filter(col("count") >= col("total_words") * threshold)
        .selectExpr("item AS word", "count AS estimate", "total_words")
    )


def estimate_quantiles(
    df: DataFrame, value_col: str, permilles: Sequence[int], rank_error: float = 0.0001
) -> DataFrame:
    """For each ``permille``, return a value whose rank is within ``rank_error`` of it, if any."""
    fractions = [permille / 1000 for permille in permilles]
    estimates = percentile_approx(value_col, fractions, math.ceil(1 / rank_error))
    return df.agg(estimates.alias(value_col)).select(
        inline(arrays_zip(lit(list(permilles)).alias("permille"), value_col))
    )
