"""Tests for block-based HITS hub and authority scores."""

from linkloom.operators.graph.blocks import BLOCK_MIN_ARCS_KEY
from linkloom.operators.graph.hubs import compute_hits
from tests.support import (
    assert_same_rows,
    make_clustered_edges,
    make_edges_df,
    collect_rows,
    session_settings,
)


def test_hits_scores_match_without_row_based_passes(spark, in_blocks, passes):
    links_df = make_edges_df(spark, make_clustered_edges())
    scores = collect_rows(compute_hits(links_df, rounds=4))

    assert not passes
    with session_settings(spark, {BLOCK_MIN_ARCS_KEY: "1000000"}):
        assert_same_rows(scores, collect_rows(compute_hits(links_df, rounds=4)))
