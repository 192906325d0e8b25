"""Test containment search against a brute-force comparison of documents and benchmark items."""

import random

import pytest
import regex

from linkloom.llm import decontamination, queries
from linkloom.llm.decontamination import (
    ContainmentRule,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import (
    EDGE_CASE_ROWS,
    sort_rows,
    documents,
    random_words,
    read_table_rows,
    windows,
)


def tokenize_words(text):
    return regex.findall(r"[\p{L}\p{M}\p{N}]+", (text or "").lower())


def build_shingles(text):
    return set(windows(tokenize_words(text), 5) or [tuple(tokenize_words(text))])


def reference_contamination_search(rows, items, min_share=0.8):
    shingled_items = [
        (item_id, build_shingles(text), len(tokenize_words(text)))
        for item_id, text in items
        if tokenize_words(text)
    ]
    results = []
    for doc_id, text in rows:
        doc_ngrams = {
            ngram
            for width in range(1, 6)
            for ngram in windows(tokenize_words(text), width)
        }
        scored = [
            (item_id, len(shingles & doc_ngrams) / len(shingles), n)
            for item_id, shingles, n in shingled_items
        ]
        matches = [
            (item_id, score, n) for item_id, score, n in scored if score >= min_share
        ]
        ids, scores, lengths = zip(*(matches or [(None, None, None)]))
        results.append(
            (
                doc_id,
                bool(matches),
                sorted(set(ids) - {None}),
                max(scores),
                max(lengths),
            )
        )
    return results


def make_benchmark_df(spark, items):
    return documents(spark, items).withColumnRenamed("doc_id", "item_id")


def make_contaminated_corpus():
    """Return documents and the benchmark items they contain in full, truncated or edited form.

    Items vary in length, and half of them start with the same boilerplate phrase.
    """
    rng = random.Random(4)
    phrase = "which of the following is true".split()
    items = [
        (n, " ".join(phrase * (n % 2) + random_words(n, 5 + n * n // 8)))
        for n in range(40)
    ]
    rows = []
    for n in range(300):
        passage = rng.choice(items)[1].upper().split()
        del passage[len(passage) - rng.randint(0, len(passage) // 3) :]
        for _ in range(rng.randint(0, 2)):
            passage[rng.randrange(len(passage))] += rng.choice([",", "\n", "x"])
        filler = random_words(1000 + n, 30_000 if n < 3 else 40)
        rows.append((100 + n, " ".join(filler[:20] + passage + filler[20:] + phrase)))
    return rows, items


@pytest.mark.parametrize(
    ("min_share", "broadcast"), [(0.8, True), (0.5, False), (1.0, True)]
)
def test_find_contamination_matches_reference(
    spark, as_if_large, monkeypatch, min_share, broadcast
):
    if not broadcast:
        monkeypatch.setattr(decontamination, "_MAX_BROADCAST_ROWS", 0)
    rows, items = make_contaminated_corpus()
    rows = rows + EDGE_CASE_ROWS + rows[5:9]
    items = items + EDGE_CASE_ROWS + items[:9] + [(None, items[7][1])]
    rule = ContainmentRule(min_share=min_share)
    actual = find_contamination(
        documents(spark, rows), make_benchmark_df(spark, items), rule
    ).collect()

    assert sort_rows(actual) == sort_rows(
        reference_contamination_search(rows, items, min_share)
    )
    assert 10 < sum(row.contaminated for row in actual) < 300


def test_items_shorter_than_a_shingle_match_consecutive_words(spark):
    # Synthetic items and documents.
    texts = ["Zorp", "blue quux", "one two three", "north by north west", "?!"]
    rows = [
        (0, "zorp"),
        (1, "There goes a Blue, quux! And one two three more."),
        (2, "they went north by north west"),
        (3, "zorps quux blue one two and three north by north ?!"),
    ]
    docs_df = documents(spark, rows)
    items_df = make_benchmark_df(spark, list(enumerate(texts)))

    assert sort_rows(find_contamination(docs_df, items_df).collect()) == [
        (0, True, [0], 1.0, 1),
        (1, True, [1, 2], 1.0, 3),
        (2, True, [3], 1.0, 4),
        (3, False, [], None, None),
    ]
    assert [row.doc_id for row in drop_contaminated(docs_df, items_df).collect()] == [3]
    retained_df = drop_contaminated(
        docs_df, items_df, ContainmentRule(min_item_words=4)
    )
    assert sorted(row.doc_id for row in retained_df.collect()) == [0, 1, 3]


def test_drop_contaminated_preserves_clean_rows(spark):
    item = "one two three four five six"
    docs_df = documents(
        spark, [*EDGE_CASE_ROWS, (5, f"Before. {item.title()}! After."), (None, item)]
    )
    clean_df = drop_contaminated(docs_df, make_benchmark_df(spark, [(0, item)]))
    assert sort_rows(clean_df.collect()) == sort_rows(
        documents(spark, EDGE_CASE_ROWS).collect()
    )


def test_empty_tables(spark):
    docs_df = documents(spark, EDGE_CASE_ROWS[:5])
    items_df = make_benchmark_df(spark, EDGE_CASE_ROWS[:5])
    assert find_contamination(docs_df.limit(0), items_df).collect() == []
    assert drop_contaminated(docs_df, items_df.limit(0)).count() == 5


def test_query_matches_reference_on_sample(spark, sample):
    rows = read_table_rows(sample, "documents", "doc_id", "text")
    expected = reference_contamination_search(
        rows, read_table_rows(sample, "benchmark", "item_id", "text")
    )
    assert sort_rows(
        sample.run(queries.benchmark_contamination).collect()
    ) == sort_rows(expected)
