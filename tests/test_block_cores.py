"""Tests for block-based k-core decomposition."""

from linkloom.operators.graph.cores import compute_core_numbers
from tests import brute_force
from tests.support import as_dict, make_clustered_edges, make_edges_df


def test_core_numbers_match_reference_without_row_based_passes(
    spark, in_blocks, passes
):
    edges = make_clustered_edges()
    assert as_dict(
        compute_core_numbers(make_edges_df(spark, edges))
    ) == brute_force.core_numbers(edges)
    assert not passes


def test_long_strip_graph_converges_in_few_row_based_passes(spark, in_blocks, passes):
    edges = [(n, n + step, 1) for step in (1, 2) for n in range(200 - step)]
    assert as_dict(
        compute_core_numbers(make_edges_df(spark, edges))
    ) == brute_force.core_numbers(edges)
    assert 0 < len(passes) < 5
