"""Mine training triplets: an anchor, a positive, and hard negatives that score nearly as high.

Both positives and negatives come from an exact search (``segment_search``). Anchors are partitioned
into groups of bounded size and candidate rows into stripes, by hash rather than by label, so a very
common label or vector does not cause skew. Each task keeps one anchor group in memory and streams
one stripe of candidates, and only the top-k rows per anchor are shuffled downstream.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    expr,
    floor,
    isnull,
    lit,
    pmod,
    sequence,
    struct,
    transform,
    xxhash64,
)

from linkloom.llm.segment_search import (
    NO_SCORE,
    LabeledVectors,
    SegmentLayout,
    WindowSearch,
)
from linkloom.llm.vectors import (
    as_matrix,
    quantize_embeddings,
    pack_matrix,
    unpack_matrix,
)
from linkloom.llm.words import Batches
from linkloom.operators.ranking import top_per_group
from linkloom.sources.scratch import Snapshot, snapshot

# Anchors and candidates are compared in tiles of this size, so the score bounds fit in CPU cache.
_TILE_ANCHORS = 64
_TILE_ROWS = 2048

_UNBOUNDED_WINDOW_SQL = (
    f"array(struct({NO_SCORE + 1}L AS low, {-(NO_SCORE + 1)}L AS high)) AS windows"
)


@dataclass(frozen=True)
class MiningSettings:
    """Configuration for hard negative mining.

    Attributes:
        scale: Quantization scale. A component ``x`` becomes the integer ``floor(scale * x)``.
        positives: Number of top-scoring other rows with the same label to pair with each anchor.
        negatives: Number of rows with a different label to select per anchor-positive pair.
        least_percent: Minimum score of a negative, as a percentage of the positive's score. This
            excludes easy negatives.
        most_percent: Maximum score of a negative, as a percentage of the positive's score. A row
            that scores higher is probably mislabelled.
        group_components: Approximate number of anchor vector components held in memory per task.
        stripe_rows: Approximate maximum number of rows scanned per task. Like ``group_components``,
            it affects only memory usage and speed.
    """

    scale: int = 256
    positives: int = 5
    negatives: int = 10
    least_percent: int = 30
    most_percent: int = 90
    group_components: int = 8_000_000
    stripe_rows: int = 250_000

    def __post_init__(self) -> None:
        if min(self.scale, self.positives, self.negatives) < 1:
            raise ValueError("scale, positives and negatives must be positive")
        if not 0 <= self.least_percent <= self.most_percent <= 100:
            raise ValueError("need 0 <= least_percent <= most_percent <= 100")


def _add_segment_summaries(layout: SegmentLayout, batches: Batches) -> Batches:
    shape = layout.shape
    for batch in batches:
        vectors = as_matrix(batch["vector"], shape.dimensions, shape.storage_type)
        yield (
            batch.drop_columns("vector")
            .append_column("vector", pack_matrix(vectors))
            .append_column("summary", pack_matrix(layout.summarise(vectors)))
        )


def _batch_to_points(batch: pa.RecordBatch, layout: SegmentLayout) -> LabeledVectors:
    return LabeledVectors(
        batch["vec_id"].to_numpy(),
        batch["label"].to_numpy(),
        unpack_matrix(
            batch["vector"], layout.shape.dimensions, layout.shape.storage_type
        ),
        unpack_matrix(batch["summary"], layout.width, np.float32),
    )


def _slice_batch(batch: pa.RecordBatch, size: int) -> Batches:
    return (batch.slice(start, size) for start in range(0, len(batch), size))


class _AnchorBatch:
    """A small batch of anchors with their score ``windows`` and current top-k results."""

    def __init__(self, batch: pa.RecordBatch, layout: SegmentLayout, count: int):
        self.anchors = _batch_to_points(batch, layout)
        self._numbers = batch["number"].to_numpy()
        window_counts = batch["windows"].value_lengths().to_numpy()
        windows = batch["windows"].flatten()
        has_window = np.arange(window_counts.max()) < window_counts[:, None]
        lows = np.full(has_window.shape, ~NO_SCORE)
        highs = np.full(has_window.shape, NO_SCORE)
        lows[has_window], highs[has_window] = windows.field("low"), windows.field(
            "high"
        )
        self.search = WindowSearch(self.anchors, lows, highs, count, layout)

    def offer(self, candidates: LabeledVectors, same_label: bool) -> None:
        labels_match = self.anchors.labels[:, None] == candidates.labels
        is_eligible = (
            labels_match & (self.anchors.ids[:, None] != candidates.ids)
            if same_label
            else ~labels_match
        )
        self.search.offer(candidates, is_eligible)

    def found(self) -> pa.RecordBatch:
        indices = anchor_idx, window_idx, _ = np.nonzero(self.search.scores != NO_SCORE)
        ids = self.search.ids[indices]
        scores = self.search.scores[indices]
        return pa.record_batch(
            {
                "number": self._numbers[anchor_idx],
                "window": window_idx,
                "vec_id": ids,
                "score": scores,
            }
        )


def _search_partition(
    layout: SegmentLayout, count: int, same_label: bool, batches: Batches
) -> Batches:
    """Load the partition's anchors, which must come first, then search its candidate rows."""
    anchor_batches = []
    for batch in batches:
        n_anchors = len(batch) - batch["windows"].null_count
        anchors, candidates = batch.slice(0, n_anchors), batch.slice(n_anchors)
        anchor_batches += [
            _AnchorBatch(chunk, layout, count)
            for chunk in _slice_batch(anchors, _TILE_ANCHORS)
        ]
        for chunk in _slice_batch(candidates, _TILE_ROWS):
            points = _batch_to_points(chunk, layout)
            for anchor_batch in anchor_batches:
                anchor_batch.offer(points, same_label)
    return (anchor_batch.found() for anchor_batch in anchor_batches)


@dataclass(frozen=True)
class _VectorIndex:
    """A snapshot of all vectors and their segment summaries."""

    stored: Snapshot
    segments: SegmentLayout
    settings: MiningSettings

    @property
    def anchors(self) -> DataFrame:
        return self.stored.frame.filter("is_anchor")

    def best(self, anchors: DataFrame, count: int, same_label: bool) -> DataFrame:
        """Return the top ``count`` rows for each anchor ``number`` and ``window``.

        Each row has a ``vec_id``, a ``score`` and its rank in ``place``.
        """
        vectors = self.stored.frame
        settings = self.settings
        n_components = self.stored.metrics["anchors"] * self.segments.shape.dimensions
        n_groups = max(math.ceil(n_components / settings.group_components), 1)
        n_stripes = max(
            math.ceil(self.stored.rows / settings.stripe_rows),
            math.ceil(vectors.sparkSession.sparkContext.defaultParallelism / n_groups),
        )

        def hash_to_bucket(n_buckets: int) -> Column:
            return pmod(xxhash64("number"), lit(n_buckets))

        def explode_buckets(n_buckets: int) -> Column:
            return explode(sequence(lit(0), lit(n_buckets - 1)))

        queries = anchors.withColumn("group", hash_to_bucket(n_groups)).withColumn(
            "stripe", explode_buckets(n_stripes)
        )
        candidates = vectors.withColumn("stripe", hash_to_bucket(n_stripes)).withColumn(
            "group", explode_buckets(n_groups)
        )
        partition_results = (
            queries.unionByName(candidates, allowMissingColumns=True)
            .repartitionById(
                n_groups * n_stripes, expr(f"int(group * {n_stripes} + stripe)")
            )
            .sortWithinPartitions(isnull("windows"))
            .mapInArrow(
                partial(_search_partition, self.segments, count, same_label),
                "number BIGINT, window BIGINT, vec_id BIGINT, score BIGINT",
            )
        )
        return top_per_group(
            partition_results, ["number", "window"], [desc("score"), "vec_id"], count
        )


def _build_index(
    embeddings: DataFrame, is_anchor: Column, settings: MiningSettings
) -> _VectorIndex:
    vectors, shape = quantize_embeddings(
        embeddings.filter("vec_id IS NOT NULL AND label IS NOT NULL"),
        settings.scale,
        col("vec_id").cast("bigint"),
        col("label").cast("bigint"),
        coalesce(is_anchor, lit(False)).alias("is_anchor"),
    )
    layout = SegmentLayout(shape)
    schema = (
        f"{vectors.frame.drop('vector').schema.toDDL()}, vector BINARY, summary BINARY"
    )
    with_summaries = vectors.frame.mapInArrow(
        partial(_add_segment_summaries, layout), schema
    )
    index_snapshot = snapshot(with_summaries, anchors=count_if("is_anchor"))
    vectors.discard()
    return _VectorIndex(index_snapshot, layout, settings)


def _score_window(positive: Column, settings: MiningSettings) -> Column:
    """Return the range of integer scores within the configured percentages of a positive's score."""
    one_percent = positive["score"].cast("decimal(20, 0)") / 100
    return struct(
        ceil(one_percent * settings.least_percent).cast("bigint").alias("low"),
        floor(one_percent * settings.most_percent).cast("bigint").alias("high"),
    )


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    settings: MiningSettings = MiningSettings(),
) -> DataFrame:
    """Mine triplets from rows with an integer ``vec_id``, an integer ``label`` and an ``embedding``.

    A row's score is its quantized inner product with the anchor. Rows are ranked by descending
    score, with ties broken by the smaller id. Rows with a null id, label or embedding, or with a
    null or non-finite component, are excluded. Shorter vectors are zero-padded. Duplicate rows are
    counted separately, but a row with the anchor's id is never its positive. Anchors and positives
    with no qualifying match produce no rows, so empty input gives an empty result. Other columns
    are used only by ``is_anchor``, the predicate that selects the anchors.

    Returns:
        A DataFrame with ``anchor_id``, ``positive_id``, the negative's 1-based ``rank``,
        ``negative_id``, ``positive_score`` and ``negative_score``.
    """
    index = _build_index(embeddings, is_anchor, settings)
    top_positives = index.best(
        index.anchors.selectExpr("*", _UNBOUNDED_WINDOW_SQL), settings.positives, True
    )
    positives = top_positives.groupBy("number").agg(
        expr("sort_array(collect_list(struct(place, vec_id, score))) AS positives")
    )
    anchors_with_positives = snapshot(index.anchors.join(positives, "number")).frame

    windows = transform("positives", lambda positive: _score_window(positive, settings))
    queries = anchors_with_positives.withColumn("windows", windows).drop("positives")
    positive_pairs = anchors_with_positives.selectExpr(
        "number", "vec_id AS anchor_id", "posexplode(positives) AS (window, positive)"
    )
    return (
        index.best(queries, settings.negatives, False)
        .join(positive_pairs, ["number", "window"])
        .selectExpr(
            "anchor_id",
            "positive.vec_id AS positive_id",
            "place AS rank",
            "vec_id AS negative_id",
            "positive.score AS positive_score",
            "score AS negative_score",
        )
    )
