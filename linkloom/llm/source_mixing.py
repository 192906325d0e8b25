"""Mix sources to target weights using Sainte-Laguë apportionment of fixed-size blocks.

Each source's documents are concatenated in a seeded order and split into blocks. A source that has
``k`` blocks gets priority ``weight / (2k + 1)`` for the next one, and the highest quotients across
all sources are selected. Every prefix of that ranking is itself a fair apportionment, so splitting
it into shards gives each shard integer quotas close to the weights. A seeded permutation then
assigns a block to each seat (a slot in a shard); a source repeats no block until it has used all.

Planning scans the texts once, to compute their sizes. Sources stay in a DataFrame, so their number
is not limited by the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    ceil,
    col,
    count_if,
    expr,
    floor,
    greatest,
    inline,
    isnull,
    least,
    lit,
    monotonically_increasing_id,
    nvl,
    pmod,
    regexp_count,
    regexp_extract_all,
    sqrt,
    struct,
    transform,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from linkloom.llm.corpus import text_or_empty
from linkloom.llm.expressions import bind
from linkloom.operators.joins import get_hot_key_threshold, lookup_join
from linkloom.operators.ranking import with_position
from linkloom.sources.scratch import snapshot

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# A prime larger than any block count, so this stride visits each block of a source once per epoch.
_PRIME_STEP = 5_700_357_409_661_599_291


@dataclass(frozen=True)
class MixSettings:
    """Settings for the total size, block size and sharding of a mix.

    Attributes:
        volume: Size of the mix, as a multiple of the total size of all documents.
        max_epochs: Maximum number of passes over a source. Any shortfall is redistributed among the
            other sources in proportion to their weights.
        block_size: Number of tokens per block. The last block of a source may be shorter.
        min_blocks: The block size is reduced if a non-exhausted source would get fewer blocks.
        shard_blocks: Number of blocks per shard.
    """

    volume: float = 1.0
    max_epochs: int = 3
    block_size: int = 2048
    min_blocks: int = 500
    shard_blocks: int = 1024
    seed: int = 1

    def __post_init__(self) -> None:
        counts = self.max_epochs, self.block_size, self.min_blocks, self.shard_blocks
        if self.volume < 0 or min(counts) < 1:
            raise ValueError(
                "volume may not be negative, and all counts must be positive"
            )


@dataclass(frozen=True)
class MixPlan:
    """The result of :func:`mix_sources`.

    Attributes:
        sources: One row per ``source``, with its ``weight``, ``source_size`` and ``target``.
        seats: The ``shard`` and ``slot`` assigned to each selected source ``block`` and ``epoch``.
        layout: Each document's ``size`` and its ``start`` token offset within its source.
    """

    sources: DataFrame
    seats: DataFrame
    layout: DataFrame
    block_size: int

    def quotas(self) -> DataFrame:
        """Return the number of ``blocks`` per ``shard`` and ``source``."""
        counts = self.seats.groupBy("shard", "source_key").agg(
            expr("count(1) AS blocks")
        )
        return self._with_sources(counts).select("shard", "source", "blocks")

    def pieces(self) -> DataFrame:
        """Return the document slices (``offset``, ``tokens``) for each ``shard`` and ``slot``.

        Within a slot, the slices are to be written in ``start`` order.
        """
        return self._pieces().select(
            "shard", "slot", "start", "doc_id", "offset", "tokens"
        )

    def blocks(self, docs: DataFrame, column: str = "text") -> DataFrame:
        """Build the mix: one row per slot, with its ``pieces`` as (``doc_id``, ``content``) structs.

        ``column`` is either text, which is split at word starts and loses only leading whitespace,
        or a token array whose length was passed as the size. Rows with null or duplicate ids each
        contribute their own content. Other columns are ignored.

        Raises:
            ValueError: If the sources, ids or sizes in ``docs`` do not match the plan.
        """
        is_array = isinstance(docs.schema[column].dataType, ArrayType)
        size = nvl(array_size(column), lit(0)) if is_array else word_count(column)
        doc_key = struct(_source_key(), "doc_id", size.cast("bigint").alias("size"))
        version = struct(doc_key.alias("identity"), xxhash64(column).alias("digest"))
        contents = docs.select(version.alias("version"), col(column).alias("content"))

        def extract_piece(tokens: Column, span: Column) -> Column:
            sliced = F.slice(
                tokens, span["offset"].cast("int") + 1, span["tokens"].cast("int")
            )
            return span.withField(
                "content", sliced if is_array else array_join(sliced, "")
            )

        words = regexp_extract_all("content", lit(rf"{_WORD_PATTERN}\s*"), 0)
        pieces = bind(
            col("content") if is_array else words,
            lambda tokens: transform("cuts", lambda span: extract_piece(tokens, span)),
        )
        return (
            lookup_join(
                self._cuts(contents), contents.dropDuplicates(["version"]), "version"
            )
            .select(inline(pieces))
            .groupBy("shard", "slot")
            .agg(
                expr(
                    "sort_array(collect_list(struct(start, (doc_id, content) piece))) AS laid"
                )
            )
            .selectExpr("shard", "slot", "laid.piece AS pieces")
        )

    def documents(self) -> DataFrame:
        """Return each document's ``size``, source statistics and sampled token count, ``taken``."""
        columns = ["number", "source_key", "doc_id", "size"]
        sampled_counts = (
            self._pieces()
            .select(*columns, "tokens")
            .unionByName(self.layout.selectExpr(*columns, "0L AS tokens"))
            .groupBy(columns)
            .agg(F.sum("tokens").alias("taken"))
        )
        return self._with_sources(sampled_counts, self.layout).select(
            "doc_id", "size", "source_size", "target", "taken", "source"
        )

    def _with_sources(
        self, df: DataFrame, keys_from: DataFrame | None = None
    ) -> DataFrame:
        return lookup_join(df, self.sources, "source_key", keys_from=keys_from)

    def _cuts(self, contents: DataFrame) -> DataFrame:
        """Return the slices (``cuts``) and the ``version`` join key of each sampled document.

        Ids may not be unique, so rows are joined to the layout by position in a common sort order.
        """
        expected = self.layout.selectExpr("*", "(source_key, doc_id, size) AS identity")
        actual = with_position(
            contents.select("version", "version.identity"), [], ["version"]
        )
        paired = snapshot(
            with_position(expected, [], ["identity", "start"])
            .join(actual, ["position", "identity"], "full")
            .select("number", "version"),
            unpaired=expr("count_if(number IS NULL OR version IS NULL)"),
        )
        if paired.metrics["unpaired"]:
            raise ValueError(
                "these are not the documents, or not the sizes, that were mixed"
            )
        spans = expr(
            "collect_list(struct(shard, slot, start, doc_id, offset, tokens)) AS cuts"
        )
        sampled = snapshot(
            self._pieces().groupBy("number").agg(spans).join(paired.frame, "number")
        )
        paired.discard()
        return sampled.frame

    def _pieces(self) -> DataFrame:
        length = self.block_size
        block_expr = f"explode(sequence(start div {length}, (start + size - 1) div {length})) AS block"
        return (
            self.layout.filter("size > 0")
            .selectExpr("*", block_expr)
            .join(self.seats.hint("merge"), ["source_key", "block"])
            .withColumn("offset", expr(f"greatest(block * {length} - start, 0)"))
            .withColumn(
                "tokens", expr(f"least((block + 1) * {length} - start, size) - offset")
            )
        )


def word_count(column: str = "text") -> Column:
    """Count the words in a text column, delimited by ASCII whitespace."""
    return regexp_count(text_or_empty(column), lit(_WORD_PATTERN))


def assign_cyclic_weights(docs: DataFrame, weights: list[float]) -> DataFrame:
    """Assign each ``source`` a ``weight`` round-robin, in code point order with null last."""
    sources = docs.select("source").distinct().withColumn("is_null", isnull("source"))
    weight_idx = (col("position") % len(weights)).cast("int")
    ordered = with_position(sources, [], ["is_null", "source"])
    return ordered.select("source", lit(weights)[weight_idx].alias("weight"))


def _source_key() -> Column:
    """Build a non-null join key that is unique to each ``source`` value, including null."""
    return expr("nvl('=' || source, '')").alias("source_key")


@dataclass(frozen=True)
class _Allocation:
    """The token budget shared by the non-exhausted sources, and their total weight."""

    tokens: float
    weight: float

    @property
    def share(self) -> Column:
        return (
            col("weight") * self.tokens / self.weight
            if self.weight
            else col("capacity")
        )

    @property
    def is_used_up(self) -> Column:
        return col("capacity") <= self.share


def _solve_water_filling(
    sources: DataFrame, budget: float, weight: float
) -> tuple[_Allocation, float]:
    """Redistribute the shortfall of exhausted sources until no more become exhausted.

    Returns:
        The final allocation and the smallest non-exhausted share, or infinity if there is none.
    """
    allocation = _Allocation(budget, weight)
    prev_exhausted = 0
    while True:
        n_exhausted, supplied, weight, min_share = sources.agg(
            count_if(allocation.is_used_up),
            F.sum(when(allocation.is_used_up, col("capacity"))),
            F.sum(when(~allocation.is_used_up, col("weight"))),
            F.min(when(~allocation.is_used_up, allocation.share)),
        ).first()
        if n_exhausted <= prev_exhausted:
            return allocation, math.inf if min_share is None else min_share
        allocation = _Allocation(budget - supplied if weight else 0.0, weight or 0.0)
        prev_exhausted = n_exhausted


def _compute_source_offsets(doc_sizes: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute each document's ``start`` offset within its source using a two-level prefix sum.

    A source with ``n`` documents is hashed into about ``sqrt(n)`` buckets of about as many rows.
    """
    n_buckets = ceil(sqrt("documents"))
    bucketed = (
        lookup_join(doc_sizes, sources.select("source_key", "documents"), "source_key")
        .withColumn("lane", pmod("draw", n_buckets))
        .drop("documents")
    )

    def sum_preceding(size: str, partition_cols: list[str], *order_cols: str) -> Column:
        window = Window.partitionBy(*partition_cols).orderBy(*order_cols)
        return F.sum(size).over(window.rowsBetween(Window.unboundedPreceding, 0)) - col(
            size
        )

    bucket_keys = ["source_key", "lane"]
    totals = bucketed.groupBy(bucket_keys).agg(F.sum("size").alias("total"))
    starts = totals.select(
        *bucket_keys, sum_preceding("total", ["source_key"], "lane").alias("lane_start")
    )
    start = col("lane_start") + sum_preceding(
        "size", bucket_keys, "draw", "doc_id", "size", "number"
    )
    return bucketed.join(starts.hint("merge"), bucket_keys).select(
        "number", "source_key", "doc_id", "size", start.alias("start")
    )


def _count_required_quotients(
    sources: DataFrame, share: Column, max_blocks: Column, n_seats: int
) -> Column:
    """Bound the quotients needed per source by lowering a threshold until ``n_seats`` exceed it."""
    scale = 1.01
    while True:
        n_above_threshold = least(floor(share * scale + 0.5), max_blocks)
        if sources.agg(F.sum(n_above_threshold)).first()[0] >= n_seats:
            return least(n_above_threshold + 1, max_blocks)
        scale **= 4


def _top_quotients(sources: DataFrame, limit: Column) -> DataFrame:
    """Generate each source's top ``limit`` quotients, negated so that the highest sort first."""
    chunk_size = get_hot_key_threshold(sources.sparkSession)
    return (
        sources.withColumn("most", limit)
        .filter("most > 0")
        .selectExpr("*", f"explode(sequence(0L, most - 1, {chunk_size}L)) AS first")
        .repartition("source_key", "first")
        .selectExpr(
            "*",
            f"explode(sequence(first, least(first + {chunk_size}, most) - 1)) AS held",
        )
        .selectExpr("-weight / (2 * held + 1) AS claim", "source_key", "held", "blocks")
    )


def _apportion_blocks(
    sources: DataFrame, allocation: _Allocation, block_size: int, settings: MixSettings
) -> DataFrame:
    """Apportion the seats of the mix among the sources and assign a block to each seat."""
    sources = sources.withColumn(
        "blocks", expr(f"(source_size + {block_size - 1}) div {block_size}")
    )
    max_blocks = when(
        col("capacity") > 0, col("blocks") * settings.max_epochs
    ).otherwise(0)
    (exhausted_blocks,) = (
        sources.filter(allocation.is_used_up)
        .agg(nvl(F.sum(max_blocks), lit(0)))
        .first()
    )
    n_seats = exhausted_blocks + round(allocation.tokens / block_size)
    limit = (
        _count_required_quotients(
            sources, allocation.share / block_size, max_blocks, n_seats
        )
        if allocation.weight
        else max_blocks
    )

    ranked = with_position(
        _top_quotients(sources, limit), [], ["claim", "source_key", "held"]
    )
    strided_index = f"CAST(held AS DECIMAL(18)) * ({_PRIME_STEP} % blocks)"
    epoch_shift = f"xxhash64({settings.seed}L, source_key, held div blocks)"
    return ranked.filter(col("position") < n_seats).selectExpr(
        f"position div {settings.shard_blocks} AS shard",
        f"position % {settings.shard_blocks} AS slot",
        "source_key",
        "held div blocks AS epoch",
        f"bigint(pmod({strided_index} + {epoch_shift}, blocks)) AS block",
    )


def mix_sources(
    docs: DataFrame,
    weights: DataFrame,
    settings: MixSettings = MixSettings(),
    size: Column | None = None,
) -> MixPlan:
    """Build a deterministic mix plan for documents with ``doc_id`` and ``source`` columns.

    A null source is treated as a regular source. Sources without a positive weight contribute
    nothing, and duplicate weight rows for a source are summed. Null, empty and blank texts have
    size 0 and are never sampled; long texts span multiple blocks. Duplicate rows and null ids are
    treated as regular documents. Ties between quotients are broken by source in code point order,
    null first. Other columns are ignored, and empty input produces an empty mix.

    Args:
        weights: The ``weight`` of each ``source``.
        size: Token count of each document. Defaults to :func:`word_count`.
    """
    n_tokens = greatest((word_count() if size is None else size).cast("bigint"), lit(0))
    doc_sizes = snapshot(
        docs.select(_source_key(), "doc_id", n_tokens.alias("size")).select(
            "*",
            monotonically_increasing_id().alias("number"),
            xxhash64(lit(settings.seed), "doc_id", "size").alias("draw"),
        )
    )
    positive_weights = weights.select(
        _source_key(), col("weight").cast("double")
    ).filter("weight > 0")
    sources = snapshot(
        doc_sizes.frame.unionByName(positive_weights, allowMissingColumns=True)
        .groupBy("source_key")
        .agg(
            expr("count(size) AS documents"),
            expr("sum(size) AS source_size"),
            expr("nvl(sum(weight), 0) AS weight"),
        )
        .filter("documents > 0")
        .selectExpr(
            "*", f"IF(weight > 0, source_size * {settings.max_epochs}, 0) AS capacity"
        ),
        size=expr("nvl(sum(source_size), 0)"),
        weight=expr("nvl(sum(weight), 0)"),
    )
    budget = float(settings.volume * sources.metrics["size"])
    allocation, min_share = _solve_water_filling(
        sources.frame, budget, sources.metrics["weight"]
    )
    block_size = max(int(min(settings.block_size, min_share / settings.min_blocks)), 1)

    seats = snapshot(
        _apportion_blocks(sources.frame, allocation, block_size, settings)
    ).frame
    layout = snapshot(_compute_source_offsets(doc_sizes.frame, sources.frame)).frame
    doc_sizes.discard()
    source_stats = sources.frame.select(
        "source_key",
        expr("substring(nullif(source_key, ''), 2) AS source"),
        "weight",
        "source_size",
        least("capacity", allocation.share).cast("double").alias("target"),
    )
    return MixPlan(source_stats, seats, layout, block_size)
