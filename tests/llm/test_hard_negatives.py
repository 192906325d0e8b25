"""Test hard negative mining and its pruning bounds against brute-force pairwise scoring."""

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql.functions import col

from linkloom.llm import queries
from linkloom.llm.hard_negatives import MiningSettings, mine_hard_negatives
from linkloom.llm.segment_search import LabeledVectors, SegmentLayout, WindowSearch
from linkloom.llm.vectors import VectorShape
from tests.llm.support import (
    EDGE_CASE_VECTORS,
    sort_rows,
    make_embeddings_df,
    to_fixed_point_rows,
    read_table_rows,
)


def reference_triples(rows, dim, anchor_stride, settings):
    valid_rows = [
        row for row in to_fixed_point_rows(rows, settings.scale, dim) if None not in row
    ]
    triples = []
    for anchor_id, anchor, anchor_label in valid_rows:
        if anchor_id % anchor_stride:
            continue
        ranked = sorted(
            (-int(np.dot(anchor, vector)), i, label) for i, vector, label in valid_rows
        )
        positives = [
            (i, -s)
            for s, i, label in ranked
            if label == anchor_label and i != anchor_id
        ]
        negatives = [(i, -s) for s, i, label in ranked if label != anchor_label]
        for positive_id, positive_score in positives[: settings.positives]:
            lower, upper = (
                settings.least_percent * positive_score,
                settings.most_percent * positive_score,
            )
            hard_negatives = [
                (i, score) for i, score in negatives if lower <= 100 * score <= upper
            ]
            for rank, (i, score) in enumerate(hard_negatives[: settings.negatives], 1):
                triples.append((anchor_id, positive_id, rank, i, positive_score, score))
    return sort_rows(triples)


def assert_triples_match_reference(spark, rows, dim, anchor_stride, settings):
    is_anchor = col("vec_id") % anchor_stride == 0
    triples_df = mine_hard_negatives(
        make_embeddings_df(spark, rows), is_anchor, settings
    )
    assert (
        sort_rows(triples_df.collect())
        == reference_triples(rows, dim, anchor_stride, settings)
        != []
    )


def make_random_walk_vectors(count, dim):
    """Generate random walks, whose segments have a small deviation relative to their mean."""
    return np.random.default_rng(2).normal(0, 0.05, (count, dim)).cumsum(axis=1)


@given(
    st.tuples(st.integers(1, 70), st.sampled_from([1, 300, 10**7])).flatmap(
        lambda shape: arrays(
            np.int64, (4, shape[0]), elements=st.integers(-shape[1], shape[1])
        )
    )
)
def test_score_bounds_hold_at_every_level(vectors):
    layout = SegmentLayout(VectorShape(vectors.shape[1], int(np.abs(vectors).max())))
    summaries = layout.summarise(vectors)
    scores = vectors @ vectors.T
    for mean_cols, deviation_cols in layout.columns:
        centre = summaries[:, mean_cols] @ summaries[:, mean_cols].T
        radius = summaries[:, deviation_cols] @ summaries[:, deviation_cols].T
        assert (centre - radius <= scores).all() and (scores <= centre + radius).all()


def test_summaries_prune_most_pairs_of_smooth_vectors():
    vectors = np.floor(256 * make_random_walk_vectors(20_000, 64)).astype(np.int64)
    layout = SegmentLayout(VectorShape(64, int(np.abs(vectors).max())))
    points = LabeledVectors(
        np.arange(20_000), np.zeros(20_000), vectors, layout.summarise(vectors)
    )
    lower_bounds = np.full((20, 1), -(10**9))
    upper_bounds = np.full((20, 1), 10**9)
    search = WindowSearch(points.at(slice(20)), lower_bounds, upper_bounds, 5, layout)
    for start in range(0, 20_000, 500):
        search.offer(points.at(slice(start, start + 500)), np.ones((20, 500), bool))

    assert (search.scores[:, 0] == -np.sort(-vectors[:20] @ vectors.T)[:, :5]).all()
    assert search.scored < 0.05 * 20 * 20_000


@pytest.mark.parametrize(
    "settings",
    [MiningSettings(), MiningSettings(group_components=1000, stripe_rows=900)],
    ids=["whole", "tiled"],
)
def test_pruning_preserves_all_triples(spark, settings):
    rows = [
        (n, vector, n % 7 % 4)
        for n, vector in enumerate(make_random_walk_vectors(2500, 22).tolist())
    ]
    assert_triples_match_reference(spark, rows, 22, 17, settings)


def test_handles_ties_zero_scores_and_heavily_duplicated_vector(spark):
    vectors = (
        np.random.default_rng(3).integers(-2, 3, (300, 5)).tolist()
        + [[1, 1, 0, 0, 0]] * 200
    )
    rows = [
        (n * 7 % 503, vector, n % 3) for n, vector in enumerate([[0] * 5, *vectors])
    ]
    assert_triples_match_reference(spark, rows, 5, 10, MiningSettings(scale=1))


def test_handles_edge_case_rows_and_rare_labels(spark):
    rows = [
        (n, vector, n % 25)
        for n, vector in enumerate(make_random_walk_vectors(40, 7).tolist())
    ]
    assert_triples_match_reference(
        spark, rows + EDGE_CASE_VECTORS, 7, 5, MiningSettings()
    )


@pytest.mark.parametrize(
    "vectors", [[], EDGE_CASE_VECTORS[:4], [(1, [1.0], 1)], [(0, [1.0], 1)]]
)
def test_returns_empty_when_no_triples_exist(spark, vectors):
    assert (
        mine_hard_negatives(
            make_embeddings_df(spark, vectors), col("vec_id") == 0
        ).collect()
        == []
    )


def test_query_matches_reference_on_sample(spark, sample):
    rows = read_table_rows(sample, "embeddings", "vec_id", "embedding", "label")
    actual = sample.run(queries.hard_negatives).collect()
    assert sort_rows(actual) == reference_triples(rows, 64, 100, MiningSettings())
