"""Build a generalised suffix array and its LCP intervals using only sorts, windows and joins.

Suffixes are sorted by prefix doubling: the ranks of consecutive blocks of ``h`` symbols identify a
longer block (Manber and Myers). Because shuffles are expensive, one pass may double several times
(Dementiev, Kärkkäinen, Mehnert and Sanders). Equal blocks are pre-aggregated and ranked over
range partitions, so no single task receives all the suffixes that share a prefix.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    coalesce,
    col,
    count_if,
    expr,
    lead,
    lit,
    monotonically_increasing_id,
    nvl,
    posexplode,
    size,
    struct,
    zip_with,
)

from linkloom.operators.ranking import with_position
from linkloom.sources.scratch import Snapshot, snapshot

# Rank for positions past the end of a sequence. It sorts before every symbol.
_END_SENTINEL = -1

_SCAN_BLOCK = 1 << 16


def numbered(df: DataFrame, id_col: str, *order_cols: str) -> DataFrame:
    """Add ascending, non-consecutive ids to rows that are distinct on ``order_cols``.

    Callers must materialise the result, as the ids can change on recomputation.
    """
    sorted_df = df.repartitionByRange(*order_cols).sortWithinPartitions(*order_cols)
    return sorted_df.withColumn(id_col, monotonically_increasing_id())


def _rank_by_prefix_doubling(
    ranked: DataFrame, keys: Sequence[str]
) -> dict[int, Snapshot]:
    """Return the ranks of each suffix's leading blocks, keyed by block length.

    The ranks for the largest block length determine the suffix order.
    """
    window = Window.partitionBy("sequence").orderBy("offset")
    levels, temp_snapshots, span = {}, [], 1
    while True:
        ranks = (
            lead("rank", k * span, _END_SENTINEL).over(window) for k in range(len(keys))
        )
        blocks = [rank.alias(key) for rank, key in zip(ranks, keys)]
        level = levels[span] = snapshot(
            ranked.select("sequence", "offset", "remaining", *blocks)
        )
        span *= len(keys)
        is_tied = expr(f"count(1) > 1 AND max(remaining) > {span} AS tied")
        prefixes = level.frame.groupBy(*keys).agg(is_tied)
        prefix_ranks = snapshot(
            numbered(prefixes, "rank", *keys), ties=count_if("tied")
        )
        temp_snapshots.append(prefix_ranks)
        if not prefix_ranks.metrics["ties"]:
            break
        ranked = level.frame.join(prefix_ranks.frame, list(keys))
    for prefix_ranks in temp_snapshots:
        prefix_ranks.discard()
    return levels


def _count_common_blocks(left: Column, right: Column) -> Column:
    """Count the leading block ranks that two suffixes share, or 0 if either has ended."""
    mismatches = array_append(zip_with(left, right, lambda a, b: a != b), True)
    return nvl(array_position(mismatches, True) - 1, lit(0))


def build_suffix_array(sequences: DataFrame, doublings: int = 2) -> Snapshot:
    """Sort all suffixes of the non-negative ``symbols`` arrays, each identified by ``sequence``.

    Returns:
        The ``sequence`` and ``offset`` at each ``position``, and ``lcp``, the length of the longest
        common prefix with the previous suffix. Equal suffixes are ordered by ``sequence``.
    """
    keys = [f"block_{k}" for k in range(2**doublings)]
    symbols = sequences.select(
        "sequence",
        size("symbols").alias("size"),
        posexplode("symbols").alias("offset", "rank"),
    )
    levels = _rank_by_prefix_doubling(
        symbols.withColumn("remaining", expr("size - offset")), keys
    )
    max_span, *shorter_spans = sorted(levels, reverse=True)

    ordered = with_position(levels[max_span].frame, [], [*keys, "sequence", "offset"])
    suffix = struct("sequence", "offset", "remaining", array(*keys).alias("ranks"))
    previous = ordered.select(expr("position + 1 AS position"), suffix.alias("other"))
    pairs = ordered.select("position", suffix.alias("own")).join(
        previous, "position", "left"
    )
    pairs = pairs.withColumn(
        "lcp", max_span * _count_common_blocks(pairs.own.ranks, pairs.other.ranks)
    )

    # Refine the LCP: each shorter block length determines one more digit in base len(keys).
    for span in shorter_spans:
        for side in ("own", "other"):
            blocks = array(*keys).alias(f"{side}_ranks")
            ranks = levels[span].frame.select(
                "sequence", expr("bigint(offset) offset"), blocks
            )
            join_keys = {
                "sequence": col(f"{side}.sequence"),
                "offset": expr(f"{side}.offset + lcp"),
            }
            pairs = pairs.withColumns(join_keys).join(ranks, list(join_keys), "left")
        increment = span * _count_common_blocks(col("own_ranks"), col("other_ranks"))
        pairs = pairs.select(
            "position", "own", "other", (col("lcp") + increment).alias("lcp")
        )

    lcp = "least(lcp, own.remaining) AS lcp"
    suffixes = snapshot(pairs.selectExpr("position", "own.sequence", "own.offset", lcp))
    for level in levels.values():
        level.discard()
    return suffixes


def find_later_occurrences(suffixes: DataFrame, min_length: int) -> DataFrame:
    """Return the ``sequence``, ``offset`` and ``length`` of each repeat after its first occurrence.

    An outermost LCP interval is a maximal range of suffixes that share at least ``min_length``
    symbols. Their common prefix is a right-maximal repeat, and every suffix in the interval except
    the earliest is a later occurrence of it.
    """
    interval_start = expr(f"IF(lcp < {min_length}, position, NULL)")
    blocked = suffixes.withColumn("block", expr(f"position div {_SCAN_BLOCK}"))
    preceding_blocks = Window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    carried_starts = (
        blocked.groupBy("block")
        .agg(F.max(interval_start).alias("opening"))
        .select("block", F.max("opening").over(preceding_blocks).alias("carried"))
    )
    local_start = F.max(interval_start).over(
        Window.partitionBy("block").orderBy("position")
    )
    members = snapshot(
        blocked.join(carried_starts, "block").select(
            struct("sequence", "offset").alias("place"),
            "lcp",
            coalesce(local_start, "carried").alias("interval"),
        )
    ).frame
    repeat_length = expr(f"min(lcp) FILTER (WHERE lcp >= {min_length}) AS length")
    intervals = snapshot(
        members.groupBy("interval")
        .agg(F.min("place").alias("earliest"), repeat_length)
        .dropna()
    ).frame
    return (
        members.join(intervals, "interval")
        .filter("place > earliest")
        .select("place.*", "length")
    )


def count_maximal_repeats(suffixes: DataFrame) -> DataFrame:
    """Count non-nested ``repeats`` per ``sequence`` and report the length of the ``longest``.

    A suffix's longest match is with one of its two neighbours in the suffix array, and repeats that
    end at the same offset are nested.
    """
    current_and_previous = (
        "stack(2, position, sequence, offset, position - 1, NULL, NULL)"
    )
    return (
        suffixes.selectExpr(
            f"{current_and_previous} AS (position, sequence, offset)", "lcp"
        )
        .groupBy("position")
        .agg(*(F.max(name).alias(name) for name in ("sequence", "offset", "lcp")))
        .filter("lcp > 0")
        .groupBy("sequence")
        .agg(
            expr("count(DISTINCT offset + lcp) AS repeats"), expr("max(lcp) AS longest")
        )
    )
