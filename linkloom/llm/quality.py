"""Filter out documents whose character or word distribution deviates from their language profile.

A language profile has two histograms: character classes, and the most frequent words plus one bin
for all other words. Each document's histograms are compared with the profile using Jensen-Shannon
distance, which ranges from 0 to 1. Evaluation takes a single scan and runs entirely in the JVM.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_contains,
    array_distinct,
    array_remove,
    array_size,
    broadcast,
    coalesce,
    col,
    concat,
    desc,
    explode,
    expr,
    get,
    inline,
    least,
    length,
    lit,
    log2,
    nth_value,
    nvl,
    pmod,
    posexplode_outer,
    regexp_extract_all,
    regexp_replace,
    size,
    sort_array,
    split,
    sqrt,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from linkloom.llm.corpus import pack_row, releasing_shuffles, text_or_empty
from linkloom.llm.expressions import array_sum, bind, ngram_hashes
from linkloom.operators.joins import fits_broadcast, lookup_join
from linkloom.operators.ranking import top_per_group
from linkloom.sources.scratch import Snapshot, snapshot

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOLS = "#*$%&|<>"

# Only fully alphabetic words of at most 40 letters qualify as a language's common words.
_ALPHABETIC_WORD_PATTERN = (
    r"(?<![^\x20\x09-\x0D])[\p{L}\p{M}]{1,40}+(?![^\x20\x09-\x0D])"
)

# Use enough hash buckets that the total count of a bucket's rare words is below a common word's.
_WORD_BUCKETS = 4096

# Lowercase and caseless letters, whitespace, uppercase letters, digits, prose punctuation and
# markup symbols. An implicit final class counts all remaining characters.
_CHARACTER_CLASSES = (
    r"[\p{Ll}\p{Lo}\p{M}]+",
    r"[\x20\x09-\x0D]+",
    r"\p{L}+",
    r"\p{N}+",
    r"""[.,;:!?'"()\p{Pd}\p{Pi}\p{Pf}]+""",
    f"[{_SYMBOLS}]+",
)
_SPACE_CLASS, _SYMBOL_CLASS = 1, 5


@dataclass(frozen=True)
class QualityRules:
    """Thresholds that a document must meet to pass the quality filter.

    Attributes:
        min_words: Minimum word count. Shorter documents fail the base rules.
        max_repeat_percent: Maximum percentage of words in repeated n-grams. Also a base rule.
        repeat_window: N-gram size, in words, used to detect repetition.
        max_char_distance: Maximum character class distance. Applies to documents with at least
            ``min_judged_chars`` non-whitespace characters.
        max_word_distance: Maximum common word distance. Applies to documents with at least
            ``min_judged_words`` words.
        noise_allowance: Tolerance for sampling noise in short documents. Both thresholds are
            relaxed by this multiple of the divergence expected by chance at the document's size.
    """

    min_words: int = 20
    max_repeat_percent: int = 30
    repeat_window: int = 8
    max_char_distance: float = 0.3
    min_judged_chars: int = 80
    max_word_distance: float = 0.18
    min_judged_words: int = 30
    noise_allowance: float = 1.5


def _language_key() -> Column:
    return coalesce("lang", lit("")).alias("lang")


def _extract_words(text: Column) -> Column:
    return regexp_extract_all(text, lit(_WORD_PATTERN), 0)


def _count_character_classes(
    text: Column, patterns: Sequence[str] = _CHARACTER_CLASSES
) -> Column:
    """Count characters per class, removing each class in turn so later regexes scan less text."""
    if not patterns:
        return array(length(text))

    def build_counts(remaining: Column) -> Column:
        return concat(
            array(length(text) - length(remaining)),
            _count_character_classes(remaining, patterns[1:]),
        )

    return bind(regexp_replace(text, patterns[0], ""), build_counts)


def _count_common_words(words: Column, common_words: Column) -> Column:
    """Return the count of each common word, followed by the total count of all other words."""

    def build_counts(matches: Column) -> Column:
        word_counts = transform(
            common_words, lambda word: size(matches) - size(array_remove(matches, word))
        )
        return array_append(word_counts, size(words) - size(matches))

    return bind(
        F.filter(words, lambda word: array_contains(common_words, word)), build_counts
    )


def _count_words_in_repeated_ngrams(words: Column, ngram_size: int) -> Column:
    """Count the words covered by n-grams that occur more than once."""

    def find_repeated_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, i: Column) -> Column:
            return ngram["hash"].isin(
                get(sorted_ngrams, i - 1)["hash"], get(sorted_ngrams, i + 1)["hash"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(starts: Column) -> Column:
        lengths = transform(
            starts, lambda start, i: least(get(starts, i + 1) - start, lit(ngram_size))
        )
        return array_sum(lengths)

    def count_from_hashes(hashes: Column) -> Column:
        ngrams = transform(
            hashes, lambda h, i: struct(h.alias("hash"), i.alias("start"))
        )
        total = bind(
            bind(sort_array(ngrams), find_repeated_starts), count_covered_words
        )
        return when(size(array_distinct(hashes)) < size(hashes), total).otherwise(0)

    return bind(ngram_hashes(words, ngram_size), count_from_hashes)


def _count_duplicate_lines(text: Column) -> Column:
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)
    )
    return bind(
        non_blank_lines, lambda lines: size(lines) - size(array_distinct(lines))
    )


def jensen_shannon_distance(left: Column, right: Column) -> Column:
    """Return the base-2 Jensen-Shannon distance of two count arrays; null if either sums to 0."""

    def normalize(counts: Column) -> Column:
        return bind(
            array_sum(counts),
            lambda total: transform(counts, lambda n: try_divide(n, total)),
        )

    def kl_term(p: Column, q: Column) -> Column:
        return when(p == 0, 0.0).otherwise(p * log2(2 * p / (p + q)) / 2)

    terms = zip_with(
        normalize(left), normalize(right), lambda p, q: kl_term(p, q) + kl_term(q, p)
    )
    return sqrt(F.abs(array_sum(terms)))


def _word_bucket() -> Column:
    return pmod(xxhash64("word"), lit(_WORD_BUCKETS)).alias("bucket")


def _aggregate_bucket_counts(texts: DataFrame) -> DataFrame:
    """Aggregate the word ``count`` and partial ``class_counts`` per language and ``bucket``.

    Each text's character counts are attributed to its first word, so one scan computes both.
    """
    with_class_counts = texts.select(
        "*", explode(array(_count_character_classes(col("text")))).alias("classes")
    )
    words = with_class_counts.select(
        "lang",
        "classes",
        posexplode_outer(_extract_words(col("text"))).alias("position", "word"),
    )
    first_word_classes = expr("IF(position > 0, NULL, classes)")
    return words.groupBy("lang", _word_bucket()).agg(
        F.count("word").alias("count"), _sum_class_counts(first_word_classes)
    )


def _sum_class_counts(counts: Column) -> Column:
    sums = [F.sum(counts[i]) for i in range(len(_CHARACTER_CLASSES) + 1)]
    return array(*sums).alias("class_counts")


def _top_words_per_language(counts: DataFrame, limit: int) -> DataFrame:
    return top_per_group(counts, ["lang"], [desc("count"), "word"], limit)


def _top_words_in_buckets(
    texts: DataFrame, buckets: DataFrame, limit: int
) -> DataFrame:
    """Return each language's most frequent words in the materialized ``buckets``.

    Falls back to counting all words if ``buckets`` is too large to broadcast.
    """
    word_col = explode(
        regexp_extract_all("text", lit(_ALPHABETIC_WORD_PATTERN), 0)
    ).alias("word")
    if fits_broadcast(buckets):
        words = (
            texts.join(broadcast(buckets), "lang", "left_semi")
            .select("lang", word_col)
            .select("*", _word_bucket())
            .join(broadcast(buckets), ["lang", "bucket"], "left_semi")
        )
    else:
        words = texts.select("lang", word_col)
    return _top_words_per_language(words.groupBy("lang", "word").count(), limit)


def _find_top_words(texts: DataFrame, bucket_counts: DataFrame, limit: int) -> Snapshot:
    """Find the exact top ``limit`` words per language without shuffling the full vocabulary.

    A bucket's total is an upper bound on the count of any word in it, so words in heavy buckets are
    counted first. Other buckets are counted only if their total reaches the lowest top-k count.
    """
    count_window = Window.partitionBy("lang").orderBy(desc("count"))
    unbounded_window = count_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Lower the threshold to allow for heavy buckets dominated by numbers or punctuation.
    heavy_threshold = nth_value("count", limit + 1).over(unbounded_window) / 4
    flagged_buckets = bucket_counts.withColumn(
        "is_heavy", col("count") >= nvl(heavy_threshold, lit(0))
    )
    heavy_buckets = snapshot(
        flagged_buckets.filter("is_heavy").select("lang", "bucket")
    )
    top_words = snapshot(_top_words_in_buckets(texts, heavy_buckets.frame, limit))
    heavy_buckets.discard()

    cutoff_counts = top_words.frame.filter(col("place") == limit).selectExpr(
        "lang", "count AS least"
    )
    candidate_buckets = snapshot(
        flagged_buckets.join(cutoff_counts, "lang", "left")
        .filter("NOT is_heavy AND count >= nvl(least, 1)")
        .select("lang", "bucket")
    )
    if candidate_buckets.rows:
        first_pass = top_words
        second_pass = _top_words_in_buckets(texts, candidate_buckets.frame, limit)
        top_words = snapshot(
            _top_words_per_language(
                first_pass.frame.union(second_pass).drop("place").distinct(), limit
            )
        )
        first_pass.discard()
    candidate_buckets.discard()
    return top_words


def build_language_profiles(docs: DataFrame, num_common_words: int = 16) -> DataFrame:
    """Compute and materialize the character and word histograms for each ``lang`` in ``docs``.

    ``docs`` can be a trusted reference set, or the corpus itself if it is mostly clean. Documents
    with a null language share a separate profile.
    """
    texts = docs.select(_language_key(), text_or_empty().alias("text"))
    with releasing_shuffles(docs.sparkSession):
        bucket_counts = snapshot(_aggregate_bucket_counts(texts))
        top_words = _find_top_words(texts, bucket_counts.frame, num_common_words)
    top_words_by_lang = top_words.frame.groupBy("lang").agg(
        expr("sort_array(collect_list(struct(place, word, count))) AS top")
    )
    totals = bucket_counts.frame.groupBy("lang").agg(
        F.sum("count").alias("total"), _sum_class_counts(col("class_counts"))
    )
    other_word_count = col("total") - array_sum(col("top.count")).cast("bigint")
    profiles = snapshot(
        totals.join(top_words_by_lang, "lang", "left").select(
            "lang",
            "class_counts",
            col("top.word").alias("common_words"),
            array_append("top.count", other_word_count).alias("word_counts"),
        )
    )
    bucket_counts.discard()
    top_words.discard()
    return profiles.frame


def _with_quality_metrics(
    docs: DataFrame, profiles: DataFrame, rules: QualityRules
) -> DataFrame:
    text = text_or_empty("row.text")

    def compute_metrics(words: Column, class_counts: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": array_sum(class_counts) - class_counts[_SPACE_CLASS],
            "n_symbols": class_counts[_SYMBOL_CLASS],
            "n_dup_lines": _count_duplicate_lines(text),
            "n_repeat_words": _count_words_in_repeated_ngrams(
                words, rules.repeat_window
            ),
        }
        word_distance = bind(
            _count_common_words(words, col("common_words")),
            lambda doc_counts: jensen_shannon_distance(doc_counts, col("word_counts")),
        )
        return struct(
            *(count.cast("bigint").alias(name) for name, count in counts.items()),
            jensen_shannon_distance(class_counts, col("class_counts")).alias(
                "char_distance"
            ),
            word_distance.alias("word_distance"),
        )

    def exceeds_threshold(
        distance_col: str, histogram_col: str, size_col: str, threshold: float
    ) -> Column:
        sampling_noise = try_divide(
            array_size(histogram_col) - 1, 8 * math.log(2) * col(size_col)
        )
        is_outlier = (
            col(distance_col) ** 2
            > threshold**2 + rules.noise_allowance * sampling_noise
        )
        return nvl(is_outlier, lit(False))

    is_char_outlier = exceeds_threshold(
        "char_distance", "class_counts", "word_chars", rules.max_char_distance
    )
    is_char_outlier &= col("word_chars") >= rules.min_judged_chars
    is_word_outlier = exceeds_threshold(
        "word_distance", "word_counts", "n_words", rules.max_word_distance
    )
    is_word_outlier &= col("n_words") >= rules.min_judged_words
    base_failed = (col("n_words") < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_repeat_percent * col("n_words")
    )
    metrics = bind(
        _extract_words(text),
        lambda words: bind(
            _count_character_classes(text), partial(compute_metrics, words)
        ),
    )
    return (
        lookup_join(docs.select(pack_row(), _language_key()), profiles, "lang", "left")
        .select("*", inline(array(metrics)))
        .withColumns(
            {
                "base_failed": base_failed,
                "kept": ~(base_failed | is_char_outlier | is_word_outlier),
            }
        )
        .drop(*profiles.columns)
    )


def evaluate_quality(
    docs: DataFrame, profiles: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return each row's ``doc_id``, counts, ``base_failed`` and ``kept`` flags, and both distances.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines`` (non-blank lines that
    duplicate an earlier line) and ``n_repeat_words``. Null or empty text has zero counts and null
    distances, and fails the filter. Only the base rules apply to languages without a profile.

    Long texts are not truncated. Rows with null or duplicate ids are preserved, extra columns are
    ignored, and empty input produces an empty result.
    """
    metrics_df = _with_quality_metrics(
        docs.select("doc_id", "text", "lang"), profiles, rules
    )
    distance_cols = "char_distance", "word_distance"
    return metrics_df.select(
        "row.doc_id", *metrics_df.drop("row", *distance_cols).columns, *distance_cols
    )


def drop_low_quality(
    docs: DataFrame, profiles: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, with all their original columns."""
    return _with_quality_metrics(docs, profiles, rules).filter("kept").select("row.*")
