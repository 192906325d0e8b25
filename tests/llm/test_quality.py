"""Test quality counts and distances against a Python reference, and verdicts against labels."""

import math
import re
import unicodedata
from collections import Counter
from itertools import product

import pytest
from pyspark.sql.functions import lit
from pytest import approx

from linkloom.llm import queries
from linkloom.llm.quality import (
    drop_low_quality,
    jensen_shannon_distance,
    evaluate_quality,
    build_language_profiles,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    sort_rows,
    documents,
    random_text_rows,
    read_table_rows,
    windows,
)
from tests.support import LARGE_DATA_SETTINGS, counted_jobs, session_settings

pytestmark = pytest.mark.usefixtures("jvm_only")

WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_quality_counts(doc_id, text):
    words = WORD_PATTERN.findall(text or "")
    lines = list(filter(WORD_PATTERN.search, (text or "").split("\n")))
    ngrams = windows(words, 8)
    ngram_counts = Counter(ngrams)
    n_repeated_words = len(
        {
            i + k
            for i, ngram in enumerate(ngrams)
            if ngram_counts[ngram] > 1
            for k in range(8)
        }
    )
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    failed = len(words) < 20 or 100 * n_repeated_words > 30 * len(words)
    n_duplicate_lines = len(lines) - len(set(lines))
    return (
        doc_id,
        len(words),
        len("".join(words)),
        n_symbols,
        n_duplicate_lines,
        n_repeated_words,
        failed,
    )


def character_class(character):
    category = unicodedata.category(character)
    class_matches = [
        category in ("Ll", "Lo") or category[0] == "M",
        not WORD_PATTERN.match(character),
        category[0] == "L",
        category[0] == "N",
        character in ".,;:!?'\"()" or category in ("Pd", "Pi", "Pf"),
        character in "#*$%&|<>",
        True,
    ]
    return class_matches.index(True)


def plain_distance(first, second):
    if not first.total() or not second.total():
        return None
    probabilities = [
        (first[key] / first.total(), second[key] / second.total())
        for key in first | second
    ]
    divergence_terms = [
        p * math.log2(2 * p / sum(pair)) / 2
        for pair in probabilities
        for p in pair
        if p
    ]
    return math.sqrt(abs(sum(divergence_terms)))


def reference_verdicts(texts):
    """Yield (doc_id, (verdict, class distance, word distance)) for texts in a single language."""
    class_counts = {
        doc_id: Counter(map(character_class, text)) for doc_id, text in texts.items()
    }
    frequencies = Counter(
        word for text in texts.values() for word in WORD_PATTERN.findall(text)
    )
    alphabetic_words = (word for word in frequencies if word.isalpha())
    top_words = sorted(alphabetic_words, key=lambda word: (-frequencies[word], word))[
        :16
    ]
    word_counts = {
        doc_id: Counter(w in top_words and w for w in WORD_PATTERN.findall(t))
        for doc_id, t in texts.items()
    }
    profiles = [
        sum(histograms.values(), Counter())
        for histograms in (class_counts, word_counts)
    ]

    for doc_id, text in texts.items():
        _, n_words, n_chars, *_, failed = reference_quality_counts(doc_id, text)
        class_distance, word_distance = map(
            plain_distance, (class_counts[doc_id], word_counts[doc_id]), profiles
        )
        noise_factor = 1.5 / (8 * math.log(2))
        failed |= (
            n_chars >= 80 and class_distance**2 > 0.3**2 + noise_factor * 6 / n_chars
        )
        failed |= (
            n_words >= 30 and word_distance**2 > 0.18**2 + noise_factor * 16 / n_words
        )
        yield doc_id, (not failed, approx(class_distance), approx(word_distance))


def reference_profile(texts):
    class_counts = Counter(map(character_class, "".join(texts)))
    word_counts = Counter(word for text in texts for word in WORD_PATTERN.findall(text))
    alphabetic_words = (
        w for w in word_counts if len(w) <= 40 and all(is_letter(char) for char in w)
    )
    top_words = sorted(alphabetic_words, key=lambda word: (-word_counts[word], word))[
        :16
    ]
    top_counts = [word_counts[word] for word in top_words]
    histogram = (
        [*top_counts, word_counts.total() - sum(top_counts)] if top_words else None
    )
    return [class_counts[n] for n in range(7)], top_words or None, histogram


def is_letter(character):
    return unicodedata.category(character)[0] in "LM"


def make_synthetic_words(length):
    return list(map("".join, product("abcdefghij", repeat=length)))


@pytest.mark.parametrize("settings", [{}, LARGE_DATA_SETTINGS])
def test_profiles_match_reference_for_ties_edge_cases_and_mostly_numeric_text(
    spark, settings
):
    # All texts and languages are synthetic.
    numbers = " ".join(map(str, range(40))) + " "
    rows = [
        *((*row, None) for row in EDGE_CASE_ROWS[:-1]),
        (
            20,
            numbers * 50
            + " ".join(make_synthetic_words(3) + make_synthetic_words(1) * 2),
            "tables",
        ),
        (21, " ".join(make_synthetic_words(4)), "ties"),
        (22, numbers, "no letters"),
        (23, None, "no text"),
        (
            24,
            f"{'a' * 40} {'b' * 41} {'𝐀' * 40} {'𝐁' * 41} 😀c d😀 e1 1f g-h\x0bi",
            "edges",
        ),
    ]
    with session_settings(spark, settings):
        profiles = build_language_profiles(documents(spark, rows)).collect()

    assert {row.lang: row[1:] for row in profiles} == {
        language
        or "": reference_profile(
            [text or "" for _, text, lang in rows if lang == language]
        )
        for language in {lang for *_, lang in rows}
    }


def test_rare_words_are_not_shuffled(spark):
    rare_words = make_synthetic_words(5)
    common_words = make_synthetic_words(2)[:20]
    texts = [" ".join(rare_words[n::100] + common_words * 10) for n in range(100)]
    with counted_jobs(spark) as jobs:
        profiles_df = build_language_profiles(documents(spark, list(enumerate(texts))))

    tracker = spark.sparkContext.statusTracker()
    store = spark._jsc.sc().statusStore()
    stages = {stage for job in jobs for stage in tracker.getJobInfo(job).stageIds}
    assert (
        sum(store.lastStageAttempt(stage).shuffleWriteRecords() for stage in stages)
        < len(rare_words) / 3
    )
    assert profiles_df.first()[1:] == reference_profile(texts)


def test_query_matches_reference_on_sample(spark, sample):
    rows = read_table_rows(sample, "documents", "doc_id", "text", "lang")
    expected = {}
    for language in {lang for *_, lang in rows}:
        expected.update(
            reference_verdicts({n: t or "" for n, t, lang in rows if lang == language})
        )

    verdicts = sample.run(queries.quality_verdicts).collect()
    assert {row.doc_id: row[-3:] for row in verdicts} == expected


def test_counts_match_reference(spark, mixed_rows):
    rows = mixed_rows + random_text_rows(["a ", "a ", "b ", "a\n", "\n", "<#"], 300, 80)
    docs_df = documents(
        spark, [(*row, None if n % 9 else "en") for n, row in enumerate(rows)]
    )
    verdicts = evaluate_quality(docs_df, build_language_profiles(docs_df)).collect()

    assert sort_rows(row[:7] for row in verdicts) == sort_rows(
        reference_quality_counts(*row) for row in rows
    )
    assert not any(row.kept and row.base_failed or row.kept is None for row in verdicts)


def test_jensen_shannon_distance_matches_known_values(spark):
    pairs = [([1, 3], [2, 6]), ([5, 0], [0, 1]), ([1, 0], [1, 1]), ([0, 0], [1, 1])]
    distances = [
        jensen_shannon_distance(lit(first), lit(second)) for first, second in pairs
    ]
    half_overlap_distance = math.sqrt(1.5 - 0.75 * math.log2(3))
    assert list(spark.range(1).select(distances).first()) == approx(
        [0, 1, half_overlap_distance, None]
    )


def test_each_histogram_filter_rejects_outliers_above_minimum_length(spark, sample):
    rows = read_table_rows(sample, "documents", "doc_id", "text", "lang")
    high_quality_ids = {
        doc_id
        for doc_id, quality in read_table_rows(sample, "labels", "doc_id", "quality")
        if quality
    }
    high_quality_rows = [row for row in rows if row[0] in high_quality_ids and row[1]]
    english, german = (
        max((text for _, text, lang in high_quality_rows if lang == language), key=len)
        for language in ("en", "de")
    )
    # The low-quality test cases are derived from high-quality documents.
    cases = [
        (1, english, "en"),
        (2, german, "de"),
        (3, " ".join(german.split()[:22]), "en"),
        (4, german.upper(), "a language without a profile"),
        (5, german, "en"),
        (6, re.sub(r"(\w{6,})", r"\1#$%&*12345", english), "en"),
    ]
    docs_df = documents(spark, cases + EDGE_CASE_ROWS[:3])
    retained_df = drop_low_quality(
        docs_df, build_language_profiles(documents(spark, high_quality_rows))
    )

    assert retained_df.dtypes == docs_df.dtypes
    assert sorted(
        row.doc_id for row in retained_df.collect() if row.kept == "extra"
    ) == [1, 2, 3, 4]


def test_empty_table_returns_no_verdicts(spark):
    docs_df = documents(spark, [])
    assert evaluate_quality(docs_df, build_language_profiles(docs_df)).collect() == []


def test_query_agrees_with_held_out_labels(spark, sample):
    verdicts = {
        row.doc_id: row for row in sample.run(queries.quality_verdicts).collect()
    }
    confusion_matrix = Counter(
        (quality, verdicts[doc_id].kept)
        for doc_id, quality in read_table_rows(sample, "labels", "doc_id", "quality")
        if not verdicts[doc_id].base_failed
    )

    assert confusion_matrix[1, False] <= 0.02 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
