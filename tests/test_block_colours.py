"""Tests for strongly connected components computed by block-based colouring."""

from linkloom.operators.graph.strong_components import strongly_connected_components
from tests import brute_force
from tests.support import make_edges_df, collect_rows


def test_components_match_tarjan_without_large_row_based_passes(
    spark, in_blocks, passes
):
    arcs = [(n, 0) for n in range(1, 80)] + [(0, n) for n in range(40, 120)]
    arcs += [(n, n // 3 * 3 + (n + 1) % 3) for n in (*range(3, 30), *range(90, 150))]
    components_df = strongly_connected_components(make_edges_df(spark, arcs))

    assert sorted(collect_rows(components_df)) == brute_force.strong_components(arcs)
    assert all(arc_count < 150 for arc_count in passes)
