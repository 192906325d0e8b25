"""Test near-duplicate grouping against a brute-force pairwise comparison."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql.functions import count_if

from linkloom.llm import near_duplicates, queries
from linkloom.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from linkloom.llm.weighted_minhash import SimilaritySettings, compute_weighted_minhash
from tests import brute_force
from tests.llm.support import (
    EDGE_CASE_ROWS,
    sort_rows,
    documents,
    random_words,
    read_table_rows,
    windows,
)


def find_similar_pairs(texts):
    words = {text: text.lower().split() for text in texts}
    counts = {
        text: Counter(windows(words[text], 5) or [tuple(words[text])]) for text in texts
    }
    inverted_index = defaultdict(list)
    for text in texts:
        for shingle in counts[text]:
            inverted_index[shingle].append(text)

    def sum_tf_idf(shingles):
        frequencies = (
            (n, len(inverted_index[shingle]) / len(texts))
            for shingle, n in shingles.items()
        )
        return sum(
            n * math.log1p(1 / (doc_freq + SimilaritySettings.idf_smoothing))
            for n, doc_freq in frequencies
        )

    posting_lists = set(map(tuple, inverted_index.values()))
    candidate_pairs = {
        pair for postings in posting_lists for pair in combinations(postings, 2)
    }
    return [
        (a, b, 1)
        for a, b in candidate_pairs
        if sum_tf_idf(counts[a] & counts[b]) >= 0.8 * sum_tf_idf(counts[a] | counts[b])
    ]


def reference_duplicate_groups(rows):
    texts = sorted({text or "" for _, text in rows})
    component_by_text = brute_force.connected_components(
        brute_force.build_adjacency(find_similar_pairs(texts), texts)
    )
    groups = defaultdict(list)
    for doc_id, text in sorted(rows, key=lambda row: (row[0] is None, row[0] or 0)):
        groups[component_by_text[text or ""]].append(doc_id)
    return [
        (doc_id, ids[0], len(ids), index == 0)
        for ids in groups.values()
        for index, doc_id in enumerate(ids)
    ]


def make_mutated_copies(count):
    """Repeatedly copy texts with small edits, so many pairs are near the similarity threshold."""
    rng = random.Random(5)
    texts = [random_words(0, 150)]
    while len(texts) < count:
        words = list(rng.choice(texts))
        for word in random_words(len(texts), rng.randint(0, 4)):
            words[rng.randrange(len(words))] = word
        texts.append(words)
    return [(1000 + n, " ".join(words)) for n, words in enumerate(texts)]


@pytest.mark.parametrize("scale", [1.0, 0.8, 0.3])
def test_minhash_collision_rate_approximates_weighted_jaccard(scale):
    rng = np.random.RandomState(0)
    weights_a, weights_b = rng.uniform(0.1, 9, (2, 300))
    weights_b = scale * np.where(np.arange(300) < 200, weights_a, weights_b)
    shingles = np.tile(np.arange(300), 2)
    weights = np.concatenate([weights_a, weights_b])
    signatures = compute_weighted_minhash(
        shingles, weights, np.array([300, 300]), n_samples=4000, seed=1
    )

    jaccard = (
        np.minimum(weights_a, weights_b).sum() / np.maximum(weights_a, weights_b).sum()
    )
    assert np.mean(signatures[:, 0] == signatures[:, 1]) == pytest.approx(
        jaccard, abs=0.025
    )


def test_minhash_samples_proportionally_under_extreme_weight_skew():
    n_shared = 2_000_000
    shingles = np.concatenate([np.arange(n_shared), np.arange(n_shared + 1)])
    weights = np.append(np.ones(2 * n_shared), n_shared / 4)
    sizes = np.array([n_shared, n_shared + 1])
    signatures = compute_weighted_minhash(
        shingles, weights, sizes, n_samples=120, seed=1
    )

    assert np.mean(signatures[:, 0] == signatures[:, 1]) == pytest.approx(0.8, abs=0.11)


def test_small_tiles_match_reference_on_edge_cases_and_mutated_copies(
    spark, as_if_large
):
    rows = (
        EDGE_CASE_ROWS[:9]
        + EDGE_CASE_ROWS[10:]
        + make_mutated_copies(200)
        + [(99, "A  repeated ROW")]
    )
    actual = find_near_duplicates(documents(spark, rows), tile_shingles=2000).collect()

    assert sort_rows(actual) == sort_rows(reference_duplicate_groups(rows))
    assert 20 < sum(row.kept for row in actual) < 150


def make_templated_pages(count):
    """Generate pages from one template with six fields whose values each occur on a few pages."""
    rng = random.Random(6)
    template = random_words(7, 260)
    values = random_words(8, count // 4)
    texts = []
    while len(texts) < count:
        words = list(rng.choice(texts) if len(texts) % 20 == 19 else template)
        for field_index in range(20, 60 if len(texts) % 20 == 19 else 260, 40):
            words[field_index] = rng.choice(values)
        texts.append(words)
    return [(n, " ".join(words)) for n, words in enumerate(texts)]


def test_comparisons_scale_almost_linearly_on_templated_corpus(spark, monkeypatch):
    original_verify = near_duplicates._verified_links
    comparisons = []

    def count_and_verify(assignments_df, *args):
        pair_count = count_if("is_probe") * count_if("is_target")
        comparisons.append(
            sum(
                n
                for *_, n in assignments_df.groupBy("bucket", "cell")
                .agg(pair_count)
                .collect()
            )
        )
        return original_verify(assignments_df, *args)

    monkeypatch.setattr(near_duplicates, "_verified_links", count_and_verify)
    monkeypatch.setattr(near_duplicates, "_FEW_OUTSIDERS", 5)
    results = [
        find_near_duplicates(documents(spark, make_templated_pages(n))).collect()
        for n in (1000, 2000)
    ]

    print("comparisons:", comparisons)
    assert sum(comparisons[2:]) < 2.5 * sum(comparisons[:2])
    assert [sum(not row.kept for row in rows) for rows in results] == [50, 100]


def test_prefix_bucketing_matches_reference(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "_FEW_OUTSIDERS", 0)
    monkeypatch.setattr(near_duplicates, "_SEAT_COST", 0)
    rows = make_mutated_copies(200) + make_templated_pages(60)
    rows += [(-n, text[: len(text) * 9 // 10]) for n, text in rows[::5]]
    assert sort_rows(
        find_near_duplicates(documents(spark, rows)).collect()
    ) == sort_rows(reference_duplicate_groups(rows))


def test_deduplication_keeps_one_complete_row_per_group(spark):
    base_words = random_words(1, 300)
    rows = EDGE_CASE_ROWS + [
        (20, " ".join(base_words)),
        (21, " ".join([*base_words[:-1], "changed"])),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)

    assert deduplicated_df.dtypes == docs_df.dtypes
    expected = [(doc_id,) for doc_id in (1, 4, 4, 5, None, -7, 8, 9, 10, 11, 2**62, 20)]
    assert sort_rows(
        row[:1] for row in deduplicated_df.collect() if row.keeper == "extra"
    ) == sort_rows(expected)


def test_empty_table_returns_no_groups(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_query_matches_reference_on_sample(spark, sample):
    expected = reference_duplicate_groups(
        read_table_rows(sample, "documents", "doc_id", "text")
    )
    assert sort_rows(sample.run(queries.near_duplicate_groups).collect()) == sort_rows(
        expected
    )
