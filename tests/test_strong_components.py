"""Test strongly connected components against Tarjan's algorithm on hard cases for label propagation."""

import random

import pytest

from linkloom.operators.graph.strong_components import strongly_connected_components
from linkloom.operators.joins import HOT_KEY_ROWS_KEY, HotKeys
from tests import brute_force
from tests.support import make_edges_df, collect_rows, session_settings


def ring(start, length):
    return [(start + n, start + (n + 1) % length) for n in range(length)]


def assert_matches_tarjan(spark, arcs):
    components_df = strongly_connected_components(make_edges_df(spark, arcs))
    assert sorted(collect_rows(components_df)) == brute_force.strong_components(arcs)


def test_long_cycle_converges_in_few_passes(spark, passes):
    assert_matches_tarjan(spark, ring(0, 2000))
    assert len(passes) < 100


def test_long_chain_of_cycles_converges_in_few_passes(spark, passes):
    cycle_arcs = [arc for start in range(0, 2000, 4) for arc in ring(start, 4)]
    assert_matches_tarjan(spark, cycle_arcs + [(n - 1, n) for n in range(4, 2000, 4)])
    assert len(passes) < 100


def test_hub_with_incoming_outgoing_and_bidirectional_links(spark):
    arcs = (
        [(n, 0) for n in range(1, 4000)]
        + [(0, n) for n in range(2000, 6000)]
        + [(5999, 5999)]
    )
    assert_matches_tarjan(spark, arcs)


def test_recolours_subgraphs_too_large_for_one_task(spark):
    rng = random.Random(5)
    arcs = [(n, n + rng.randint(-4, 14)) for n in range(150) for _ in range(3)]
    with session_settings(spark, {HOT_KEY_ROWS_KEY: "12"}):
        assert_matches_tarjan(spark, arcs)


@pytest.mark.parametrize("arcs", [[(1, 1)], [(1, 2), (1, 2), (2, 2), (1, 3)]])
def test_lone_self_loop_is_spider_trap_but_dangling_vertex_is_not(spark, arcs):
    assert_matches_tarjan(spark, arcs)


def test_full_arc_set_is_joined_only_to_vertex_ids_and_colours(
    spark, shuffled, monkeypatch
):
    arcs = [(src, dst) for src in range(12) for dst in range(12) if src != dst] + [
        (0, 20),
        *ring(20, 2),
    ]
    row_counts, original_find = [], HotKeys.find

    def spy_find(df, key):
        row_counts.append(df.count())
        return original_find(df, key)

    monkeypatch.setattr(HotKeys, "find", spy_find)
    assert_matches_tarjan(spark, arcs)
    assert row_counts.count(len(arcs)) == 4


def test_null_endpoints_do_not_affect_cycle_or_spider_trap_detection(spark):
    arcs = [(1, 2), (2, 1), (2, 1), (2, None), (3, None), (None, 3), (None, None)]
    arcs += [(4, 4), (4, None)]
    assert set(
        collect_rows(strongly_connected_components(make_edges_df(spark, arcs)))
    ) == {
        (1, 1, 2, True),
        (2, 1, 2, True),
        (3, 3, 1, False),
        (4, 4, 1, True),
        (None, None, 1, False),
    }
