"""Detect short benchmark items in long documents using MinHash containment search.

Jaccard similarity approaches zero when a document is a thousand times longer than an item, so the
search estimates containment instead. Items are partitioned by shingle count, in powers of two. An
item's signature is its ``k`` smallest shingle hashes, where ``k`` exceeds the number of missing
shingles allowed for the largest item in its partition. A document's sketch consists of its hashes
up to the largest signature value of the partitions that it is long enough to contain. A pair is a
candidate if the number of signature values missing from the sketch is within the item's allowance
of missing shingles, so there are no false negatives. Candidates are verified by exact containment.
Everything runs in the JVM.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    ceil,
    coalesce,
    col,
    concat,
    count_distinct,
    explode,
    expr,
    isnotnull,
    least,
    length,
    lit,
    lower,
    nvl,
    regexp_extract_all,
    row_number,
    when,
    xxhash64,
)

from linkloom.llm.corpus import pack_row, releasing_shuffles, text_key, text_or_empty
from linkloom.llm.expressions import bind, ngram_hashes
from linkloom.operators.joins import lookup_join, with_group_totals
from linkloom.sources.scratch import Snapshot, snapshot

# Signature values beyond the number allowed to be missing. More of them mean fewer false positives.
_EXTRA_SIGNATURE_VALUES = 3

# Signature values and text keys have a fixed size, so the broadcast threshold is a row count.
_MAX_BROADCAST_ROWS = 1_000_000


def _extract_words() -> Column:
    return regexp_extract_all(lower(text_or_empty()), lit(r"[\p{L}\p{M}\p{N}]+"), 0)


def _hash_shingles(widths: Sequence[int]) -> Column:
    """Return the shingle hashes of ``text`` for all the given widths, including duplicates."""
    return bind(
        _extract_words(),
        lambda words: concat(*(ngram_hashes(words, n) for n in widths)),
    )


@dataclass(frozen=True)
class ContainmentRule:
    """Match an item when a document contains at least ``min_share`` of its distinct shingles.

    A shingle is ``shingle_words`` consecutive lowercased words (runs of letters or digits). An item
    with fewer words is a single shingle, and matches if those words appear consecutively. Items
    with no words, or with fewer than ``min_item_words``, never match. Raise that threshold for
    benchmarks with items such as "yes", which occur in ordinary documents by chance.
    """

    shingle_words: int = 5
    min_share: float = 0.8
    min_item_words: int = 1

    def __post_init__(self) -> None:
        if self.shingle_words < 1 or not 0 < self.min_share <= 1:
            raise ValueError(
                "shingle_words must be positive, and min_share within (0, 1]"
            )

    def item_width(self, words: Column) -> Column:
        """Return the shingle width for an item whose word count is ``words``."""
        return least(words, lit(self.shingle_words))

    def item_shingles(self, width: Column) -> Column:
        """Return the distinct shingle hashes of the item ``text``, or null if it has no words."""
        widths = range(1, self.shingle_words + 1)
        return array_distinct(
            coalesce(*(when(width == n, _hash_shingles([n])) for n in widths))
        )

    def needed(self, size: Column) -> Column:
        """Return the number of matching shingles required for an item with ``size`` shingles."""
        return ceil(size * self.min_share - 1e-9)


def _with_join_hint(table: Snapshot) -> DataFrame:
    """Choose a broadcast or sort-merge join by row count rather than by compressed size."""
    return table.frame.hint(
        "broadcast" if table.rows <= _MAX_BROADCAST_ROWS else "merge"
    )


def _build_item_shingles(items: DataFrame, rule: ContainmentRule) -> DataFrame:
    distinct_items = (
        items.select("item_id", "text")
        .distinct()
        .withColumn("words", F.size(_extract_words()))
        .filter(col("words") >= rule.min_item_words)
        .withColumn("width", rule.item_width(col("words")))
    )
    shingled_items = distinct_items.select(
        xxhash64("item_id", "text").alias("item"),
        "item_id",
        "words",
        "width",
        explode(array(rule.item_shingles(col("width")))).alias("shingles"),
    )
    shingle_cols = F.size("shingles").alias("size"), explode("shingles").alias(
        "shingle"
    )
    return snapshot(
        shingled_items.select("item", "item_id", "words", "width", *shingle_cols)
    ).frame


def _build_signatures(shingles: DataFrame, rule: ContainmentRule) -> Snapshot:
    """Return each item's signature values and the ``min_hits`` required for a candidate pair.

    Shingles shared by many items are selected last. Otherwise, one boilerplate phrase in a document
    would match all of those items.
    """
    size = col("size")
    partition_max_size = F.pow(2, length(F.bin(size))) - 1
    k = partition_max_size - rule.needed(partition_max_size) + _EXTRA_SIGNATURE_VALUES
    shingle_rank = row_number().over(
        Window.partitionBy("item").orderBy("items", "shingle")
    )
    return snapshot(
        with_group_totals(shingles, "shingle", expr("count(1) AS items"))
        .withColumn("place", shingle_rank)
        .filter(col("place") <= k)
        .select(
            "shingle",
            "item",
            "size",
            (least(k, size) - size + rule.needed(size)).cast("int").alias("min_hits"),
        )
    )


def _find_candidate_pairs(
    texts: DataFrame, signatures: Snapshot, widths: Sequence[int], rule: ContainmentRule
) -> DataFrame:
    """Return ``(text_key, item)`` pairs whose sketch and signature share ``min_hits`` or more."""
    partition_stats = (
        signatures.frame.groupBy(length(F.bin("size")))
        .agg(
            rule.needed(F.min("size")).alias("least"), F.max("shingle").alias("ceiling")
        )
        .collect()
    )
    max_hashes = [
        when(F.size("shingles") >= row.least, row.ceiling) for row in partition_stats
    ]
    sketches = (
        texts.select(
            "text_key", explode(array(_hash_shingles(widths))).alias("shingles")
        )
        .withColumn("ceiling", array_max(array(*max_hashes).cast("ARRAY<BIGINT>")))
        .select("text_key", "ceiling", explode("shingles").alias("shingle"))
        .filter("shingle <= ceiling")
    )
    return snapshot(
        sketches.join(_with_join_hint(signatures), "shingle")
        .groupBy("text_key", "item", "min_hits")
        .agg(count_distinct("shingle").alias("hits"))
        .filter("hits >= min_hits")
        .select("text_key", "item")
    ).frame


def _find_contaminated_texts(
    docs: DataFrame, items: DataFrame, rule: ContainmentRule
) -> DataFrame:
    """Return ``item_ids``, ``containment`` and ``item_words`` per contaminated ``text_key``."""
    texts = docs.select(text_key(), "text")
    with releasing_shuffles(docs.sparkSession):
        shingles = _build_item_shingles(items, rule)
        width_rows = shingles.select("width").distinct().collect()
        widths = sorted(row.width for row in width_rows) or [rule.shingle_words]
        candidates = _find_candidate_pairs(
            texts, _build_signatures(shingles, rule), widths, rule
        )
        candidate_keys = _with_join_hint(
            snapshot(candidates.select("text_key").distinct())
        )
        doc_shingles = (
            texts.join(candidate_keys, "text_key", "left_semi")
            .distinct()
            .select(
                "text_key",
                explode(array_distinct(_hash_shingles(widths))).alias("shingle"),
            )
        )
        return snapshot(
            candidates.join(shingles, "item")
            .join(doc_shingles.hint("merge"), ["text_key", "shingle"], "left_semi")
            .groupBy("text_key", "item", "item_id", "words", "size")
            .count()
            .filter(col("count") >= rule.needed(col("size")))
            .groupBy("text_key")
            .agg(
                expr("sort_array(collect_set(item_id)) AS item_ids"),
                expr("max(count / size) AS containment"),
                expr("max(words) AS item_words"),
            )
        ).frame


def find_contamination(
    docs: DataFrame, items: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Return each row's ``doc_id`` and whether it is ``contaminated`` by any of the ``items``.

    ``items`` must have ``item_id`` and ``text`` columns. In the result, ``item_ids`` lists the
    distinct matching ids. ``containment`` is the highest containment score among the matches, and
    ``item_words`` is the word count of the longest match, which distinguishes a leaked passage from
    a coincidental phrase. Both are null for clean rows. An item with a null id counts as
    contamination but is not listed. Null and empty texts never match, as documents or as items.

    Long texts are not truncated. Rows with null or duplicate ids are preserved, and other columns
    are ignored. If ``docs`` is empty the result is empty, and if ``items`` is empty every document
    is clean.
    """
    matches = _find_contaminated_texts(docs, items, rule)
    doc_keys = snapshot(docs.select("doc_id", text_key())).frame
    return lookup_join(doc_keys, matches, "text_key", "left").select(
        "doc_id",
        isnotnull("containment").alias("contaminated"),
        nvl("item_ids", array()).alias("item_ids"),
        "containment",
        "item_words",
    )


def drop_contaminated(
    docs: DataFrame, items: DataFrame, rule: ContainmentRule = ContainmentRule()
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, preserving all columns."""
    contaminated_keys = _with_join_hint(
        snapshot(_find_contaminated_texts(docs, items, rule).select("text_key"))
    )
    packed_docs = docs.select(pack_row(), text_key())
    return packed_docs.join(contaminated_keys, "text_key", "left_anti").select("row.*")
