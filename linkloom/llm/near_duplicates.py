"""Cluster near-duplicate documents by weighted MinHash, verified by weighted Jaccard similarity.

Texts that match in an LSH band share a bucket. Each text is first compared with its bucket's leader
(the most representative member), which resolves a duplicate group of any size in linear time. The
remaining outliers, those outside the bucket's largest group, are then compared with the whole
bucket in tiles of bounded size. Any two similar texts that share a bucket therefore end up in the
same group, with no cap on bucket size. Pairs are never materialized: a tile returns only the edges
that merge two groups.

Texts generated from one template can form a large bucket without being similar. In such "crowded"
buckets, prefix filtering compares an outlier only with the texts that share one of its rarest
shingles, when that is cheaper. This introduces no false negatives either.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    expr,
    greatest,
    lit,
    octet_length,
    pmod,
    posexplode,
    struct,
    to_json,
    xxhash64,
)

from linkloom.llm.corpus import pack_row, releasing_shuffles, text_key, text_or_empty
from linkloom.llm.weighted_minhash import SimilaritySettings, build_minhash_vectors
from linkloom.llm.words import lengths_to_offsets
from linkloom.operators.graph.components import with_component_totals
from linkloom.operators.joins import (
    lookup_join,
    get_shuffle_partitions,
    with_group_totals,
)
from linkloom.operators.ranking import earliest_per_key
from linkloom.sources.scratch import Snapshot, snapshot

# Approximate shingle count and maximum text count for each side of a tile.
TILE_SHINGLES = 500_000
_TILE_TEXTS = 200

# Leader tiles can be much smaller, because each costs only one extra copy of the leader's vector.
_TILE_FOLLOWERS = 20

# Up to this many outliers, comparing each one with its whole bucket is cheap enough.
_FEW_OUTSIDERS = 50

# Approximate cost of shuffling one vector to a tile, measured in comparisons.
_SEAT_COST = 20


def _find_similar_pairs_in_tile(tile: pa.Table, overlap_share: float) -> pa.Table:
    """Compare each probe with the targets outside its group, and return edges to similar ones."""
    columns = {name: tile[name].combine_chunks() for name in tile.column_names}
    total_weight, max_match_weight, sizes = (
        columns[name].to_numpy() for name in ("weight", "reach", "size")
    )
    shingles = columns["shingles"].flatten().dictionary_encode()
    shingle_ids = shingles.indices.to_numpy()
    weights = columns["weights"].flatten().to_numpy()
    bands = columns["bands"].flatten().to_numpy().reshape(len(tile), -1)
    earlier_bands = bands[:, : columns["band"][0].as_py()]
    group_ids = columns["label"].dictionary_encode().indices.to_numpy().copy()
    is_target = tile["is_target"].to_numpy()
    offsets = lengths_to_offsets(sizes)

    probe_weights = np.zeros(len(shingles.dictionary))
    sources = []
    targets = []
    for probe in np.flatnonzero(tile["is_probe"].to_numpy()):
        in_weight_range = (total_weight <= max_match_weight[probe]) & (
            total_weight[probe] <= max_match_weight
        )
        candidates = np.flatnonzero(
            is_target & in_weight_range & (group_ids != group_ids[probe])
        )
        # Compare each pair only in the first bucket that it shares.
        candidates = candidates[
            (earlier_bands[candidates] != earlier_bands[probe]).all(axis=1)
        ]
        if not len(candidates):
            continue
        probe_slice = slice(offsets[probe], offsets[probe + 1])
        bounds = lengths_to_offsets(sizes[candidates])
        flat_idx = np.arange(bounds[-1]) + np.repeat(
            offsets[candidates] - bounds[:-1], sizes[candidates]
        )
        probe_weights[shingle_ids[probe_slice]] = weights[probe_slice]
        min_weights = np.minimum(
            probe_weights[shingle_ids[flat_idx]], weights[flat_idx]
        )
        probe_weights[shingle_ids[probe_slice]] = 0
        overlap = np.add.reduceat(min_weights, bounds[:-1])
        matches = candidates[
            overlap >= overlap_share * (total_weight[probe] + total_weight[candidates])
        ]
        matched_groups, first_idx = np.unique(group_ids[matches], return_index=True)
        group_ids[np.isin(group_ids, matched_groups)] = group_ids[probe]
        sources += [probe] * len(first_idx)
        targets += matches[first_idx].tolist()

    sources = np.array(sources, np.int64)
    targets = np.array(targets, np.int64)
    keys = columns["text_key"]
    rarity = columns["rarity"].take(sources)
    return pa.table(
        {"src": keys.take(sources), "dst": keys.take(targets), "rarity": rarity}
    )


def _verified_links(
    seats: DataFrame, vectors: DataFrame, similarity: SimilaritySettings
) -> DataFrame:
    """Join the tile assignments in ``seats`` with their vectors, and snapshot the verified edges."""
    overlap_share = similarity.overlap_share
    return snapshot(
        seats.join(vectors.hint("merge"), "text_key")
        .repartition(get_shuffle_partitions(seats.sparkSession), "bucket", "cell")
        .groupBy("bucket", "cell")
        .applyInArrow(
            lambda tile: _find_similar_pairs_in_tile(tile, overlap_share),
            "src STRING, dst STRING, rarity DOUBLE",
        )
    ).frame


def _hash_partition_id(parts: str) -> Column:
    return pmod(xxhash64("text_key"), col(parts))


def _get_bucket_followers(vectors: DataFrame, tile_shingles: int) -> DataFrame:
    """Return each bucket's members, other than its ``leader``, that pass the weight filter.

    A member passes if its ``reach``, the maximum weight of a text it can match, is at least the
    minimum weight in the bucket.
    """
    sized_vectors = vectors.withColumn(
        "size", greatest("size", lit(tile_shingles // _TILE_TEXTS))
    )
    members = sized_vectors.select("*", posexplode("bands").alias("band", "bucket"))
    n_tiles_sql = f"greatest(sum(size) / {tile_shingles}, count(1) / {_TILE_FOLLOWERS})"
    buckets = snapshot(
        members.groupBy("bucket")
        .agg(
            expr("count(1) AS members"),
            expr("min(struct(rarity, text_key)).text_key AS leader"),
            expr("min(weight) AS lightest"),
            expr(f"ceil({n_tiles_sql}) AS parts"),
        )
        .filter("members > 1")
    )
    followers = snapshot(
        members.join(buckets.frame.hint("merge"), "bucket")
        .filter("text_key != leader AND reach >= lightest")
        .select("bucket", "band", "text_key", "size", "leader", "parts")
    )
    buckets.discard()
    return followers.frame


def _assign_leader_tiles(followers: DataFrame) -> DataFrame:
    """Assign tiles in which one leader probes a hash partition of its followers from all bands."""
    pairs = followers.groupBy("leader", "text_key").agg(F.max("parts").alias("parts"))
    return (
        pairs.withColumn("cell", xxhash64("parts", _hash_partition_id("parts")))
        .selectExpr(
            "leader AS bucket", "cell", "explode(array(leader, text_key)) AS text_key"
        )
        .distinct()
        .selectExpr(
            "*",
            "0 AS band",
            "text_key AS label",
            "text_key = bucket AS is_probe",
            "text_key != bucket AS is_target",
        )
    )


def _find_unresolved_members(followers: DataFrame, edges: DataFrame) -> Snapshot:
    """Return members of multi-group buckets, marking those outside the largest group as probes."""
    labels = edges.groupBy(col("dst").alias("text_key")).agg(
        expr("min(struct(rarity, src)).src AS label")
    )
    labelled = snapshot(
        followers.join(labels, "text_key", "left").selectExpr(
            "bucket", "band", "text_key", "size", "nvl(label, text_key) AS label"
        )
    )
    buckets = snapshot(
        labelled.frame.groupBy("bucket", "label")
        .count()
        .groupBy("bucket")
        .agg(expr("max(struct(count, label)) AS main"), expr("sum(count) AS members"))
        .filter("members > main.count")
    )
    members = snapshot(
        labelled.frame.join(buckets.frame, "bucket").selectExpr(
            *labelled.frame.columns,
            "label != main.label AS is_probe",
            "true AS is_target",
            f"members - main.count > {_FEW_OUTSIDERS} AS is_crowded",
        ),
        crowded=count_if("is_crowded"),
    )
    labelled.discard()
    buckets.discard()
    return members


def _build_prefix_buckets(crowded: DataFrame, vectors: DataFrame) -> DataFrame:
    """Build prefix-filter buckets, keyed by rare shingles, that cover all of each probe's matches.

    Each shingle has one bucket for probes with a lower weight than their targets, and one for those
    with a higher weight. Buckets with identical members, such as those of the shingles overlapping
    one word, are deduplicated.
    """
    texts = crowded.groupBy("text_key", "size", "label").agg(
        expr("max(is_probe) AS probes")
    )
    roles_sql = (
        "stack(2, 0, probes AND is_short, true, 1, probes AND NOT is_short, is_short)"
    )
    members = snapshot(
        vectors.selectExpr(
            "text_key", "short_prefix", "slice(shingles, 1, long_prefix) AS prefix"
        )
        .join(texts, "text_key")
        .selectExpr("*", "posexplode(prefix) AS (place, shingle)")
        .withColumn("is_short", expr("place < short_prefix"))
        .selectExpr("*", f"{roles_sql} AS (side, is_probe, is_target)")
        .filter("is_probe OR is_target")
        .withColumns({"bucket": xxhash64("shingle", "side"), "band": lit(0)})
        .select(crowded.columns)
    ).frame
    candidate_buckets = (
        members.groupBy("bucket")
        .agg(
            expr("max(is_probe) AND max(is_target) AND count(1) > 1 AS is_useful"),
            expr("bit_xor(xxhash64(text_key, is_probe, is_target)) AS company"),
        )
        .filter("is_useful")
        .groupBy("company")
        .agg(expr("min(bucket) AS bucket"))
    )
    return lookup_join(
        members, snapshot(candidate_buckets).frame, "bucket", "left_semi"
    )


def _select_cheapest_buckets(unresolved: Snapshot, vectors: DataFrame) -> DataFrame:
    """Route each probe in a crowded bucket to its LSH or prefix buckets, whichever is cheaper."""
    uncrowded, crowded = (
        unresolved.frame.filter(condition).drop("is_crowded")
        for condition in ("NOT is_crowded", "is_crowded")
    )
    if not unresolved.metrics["crowded"]:
        return uncrowded
    prefix_members = _build_prefix_buckets(crowded, vectors).withColumn(
        "by_prefix", lit(True)
    )
    candidates = snapshot(
        crowded.withColumn("by_prefix", lit(False)).unionByName(prefix_members)
    ).frame
    probe_cost = expr(
        f"count_if(is_target) * (1 + {_SEAT_COST} div count_if(is_probe)) AS fare"
    )
    probe_strategies = (
        with_group_totals(candidates, "bucket", probe_cost)
        .filter("is_probe")
        .groupBy("text_key")
        .agg(
            expr(
                f"sum(IF(by_prefix, 1, -1) * (fare + {_SEAT_COST})) < 0 AS prefers_prefix"
            )
        )
    )
    members = candidates.join(probe_strategies, "text_key", "left")
    members = members.withColumn(
        "is_probe", expr("is_probe AND by_prefix = prefers_prefix")
    )
    return snapshot(members.select(uncrowded.columns).union(uncrowded)).frame


def _assign_grid_tiles(members: DataFrame, tile_shingles: int) -> DataFrame:
    """Split each bucket into a grid of tiles, one per probe partition and target partition."""
    grid_sizes = snapshot(
        members.groupBy("bucket")
        .agg(
            expr(f"ceil(sum(IF(is_probe, size, 0)) / {tile_shingles}) AS height"),
            expr(f"ceil(sum(IF(is_target, size, 0)) / {tile_shingles}) AS width"),
        )
        .filter("height > 0")
    ).frame
    target_cells_sql = "IF(is_target, sequence(x, height * width - 1, width), array())"
    probe_cells_sql = "IF(is_probe, sequence(y * width, (y + 1) * width - 1), array())"
    return (
        members.join(grid_sizes, "bucket")
        .withColumns(
            {"x": _hash_partition_id("width"), "y": _hash_partition_id("height")}
        )
        .withColumn(
            "cell", expr(f"explode(array_union({target_cells_sql}, {probe_cells_sql}))")
        )
        .selectExpr(
            "bucket",
            "cell",
            "text_key",
            "band",
            "label",
            "is_probe AND cell div width = y AS is_probe",
            "is_target AND cell % width = x AS is_target",
        )
    )


def _cluster_texts(
    docs: DataFrame, similarity: SimilaritySettings, tile_shingles: int
) -> tuple[DataFrame, DataFrame]:
    """Return each row's ``text_key``, and each text's canonical ``keeper`` and ``group_size``."""
    with releasing_shuffles(docs.sparkSession):
        n_bytes = octet_length(text_or_empty()).alias("n_bytes")
        doc_keys = snapshot(docs.select("doc_id", text_key(), n_bytes)).frame
        texts = snapshot(
            doc_keys.groupBy(col("text_key").alias("vertex_id")).agg(
                expr("min(doc_id) AS doc_id"),
                expr("count(1) AS copies"),
                expr("max(n_bytes) AS n_bytes"),
            ),
            n_bytes=expr("nvl(sum(n_bytes), 0)"),
        )
        vectors = snapshot(
            build_minhash_vectors(
                docs, texts.rows, texts.metrics["n_bytes"], similarity
            )
        )
        followers = _get_bucket_followers(vectors.frame, tile_shingles)
        edges = _verified_links(
            _assign_leader_tiles(followers), vectors.frame, similarity
        )
        members = _select_cheapest_buckets(
            _find_unresolved_members(followers, edges), vectors.frame
        )
        grid_tiles = _assign_grid_tiles(members, tile_shingles)
        edges = edges.union(_verified_links(grid_tiles, vectors.frame, similarity))
        vectors.discard()
        groups = with_component_totals(
            edges.select("src", "dst"),
            texts.frame.drop("n_bytes"),
            expr("min(struct(doc_id IS NULL, doc_id, vertex_id)) AS first"),
            expr("sum(copies) AS group_size"),
        )
        canonical_key_sql = (
            "struct(first.doc_id AS doc_id, first.vertex_id AS text_key) AS keeper"
        )
        groups = groups.selectExpr(
            "vertex_id AS text_key", canonical_key_sql, "group_size"
        )
        return doc_keys, snapshot(groups).frame


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``group_id``, ``group_size`` and ``kept`` for every row.

    A group is a connected component of rows with identical or similar texts. Its ``group_id`` is
    its smallest ``doc_id``, or null if all its ids are null. Exactly one row per group is kept, and
    that row has this id. Null, empty and blank texts form one group, and long texts are not
    truncated. Other columns are ignored, and empty input gives an empty result. ``tile_shingles``
    affects only memory usage and speed.
    """
    doc_keys, groups = _cluster_texts(docs, similarity, tile_shingles)
    # Number the rows before the join, so Spark can split partitions skewed by a very common text.
    row_number = F.row_number().over(
        Window.partitionBy("doc_id", "text_key").orderBy("doc_id")
    )
    joined = doc_keys.withColumn("repeat", row_number).join(groups, "text_key")
    return joined.select(
        "doc_id",
        col("keeper.doc_id").alias("group_id"),
        "group_size",
        expr("repeat = 1 AND struct(doc_id, text_key) = keeper AS kept"),
    )


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Keep one row per group, as selected by :func:`find_near_duplicates`, with all its columns.

    Ties between rows with the same id and text are broken by a hash of the other columns.
    """
    _, groups = _cluster_texts(docs, similarity, tile_shingles)
    canonical_keys = groups.filter("text_key = keeper.text_key").select("keeper")
    packed_docs = docs.select(pack_row(), struct("doc_id", text_key()).alias("keeper"))
    packed_docs = packed_docs.withColumn(
        "tie", xxhash64(to_json(col("row").dropFields("text")))
    )
    distinct_docs = earliest_per_key(packed_docs, "keeper", "tie")
    return distinct_docs.join(canonical_keys, "keeper", "left_semi").select("row.*")


def drop_original_near_duplicates(
    docs: DataFrame,
    originals: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
) -> DataFrame:
    """Drop near duplicates from ``docs`` based on their unmodified texts in ``originals``.

    Line deduplication removes exactly the content that identifies a document as a duplicate, so
    similarity has to be computed on the original texts. For each group in ``originals``, the
    document with the smallest id still present in ``docs`` is kept. Rows whose id is null, or does
    not appear exactly once in ``originals``, are also kept. The texts in ``docs`` are not compared,
    all columns are preserved, and empty input gives an empty result.
    """
    original_groups = find_near_duplicates(originals, similarity).filter(
        "doc_id IS NOT NULL"
    )
    members = snapshot(
        original_groups.groupBy("doc_id")
        .agg(
            expr(
                "IF(count(1) = 1 AND max(group_size) > 1, max(group_id), NULL) AS group_id"
            )
        )
        .filter("group_id IS NOT NULL")
        .join(docs.select("doc_id"), "doc_id", "left_semi")
    ).frame
    duplicates = with_group_totals(members, "group_id", expr("min(doc_id) AS first_id"))
    duplicates = snapshot(duplicates.filter("doc_id > first_id").select("doc_id")).frame
    packed_docs = docs.select(pack_row(), "doc_id")
    return lookup_join(packed_docs, duplicates, "doc_id", "left_anti").select("row.*")
