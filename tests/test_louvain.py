"""Tests for Louvain on graphs with known communities, and for saving and resuming the job."""

import random
from fractions import Fraction
from itertools import combinations

import pytest
from pytest import approx

from linkloom.jobs.louvain import LouvainRun
from linkloom.operators.graph import groupings
from linkloom.operators.graph.cycles import (
    MoveCycles,
    build_cycle_arcs,
    build_initial_state,
)
from linkloom.operators.graph.iteration import cached_arcs
from linkloom.operators.graph.weighted_graph import WeightedGraph
from linkloom.sources.scratch import snapshot
from linkloom.sources.tables import create_literal_table
from tests import brute_force
from tests.support import (
    LARGE_DATA_SETTINGS,
    as_dict,
    counted_jobs,
    make_edges_df,
    get_file_mtimes,
    collect_rows,
    session_settings,
    make_text_file,
    written_lines,
)


def make_clique(first_vertex, size):
    return list(combinations(range(first_vertex, first_vertex + size), 2))


# Three pairs of a 5-clique and a 4-clique, connected by two triangles.
SIX_CLIQUES = [
    *(
        e
        for n in (0, 10, 20)
        for e in (*make_clique(n + 1, 5), *make_clique(n + 6, 4), (n + 1, n + 6))
    ),
    *combinations((1, 11, 21), 2),
    *combinations((8, 18, 28), 2),
]
SIX_CLIQUES_LABELS = {
    n + v: n + (4 if v <= 5 else 7) for n in (0, 10, 20) for v in range(1, 10)
}
SIX_CLIQUES_MODULARITY = Fraction(1447, 2166)


@pytest.mark.parametrize(
    "settings", [{}, LARGE_DATA_SETTINGS], ids=["broadcast", "shuffled"]
)
def test_screening_skips_vertices_without_changing_moves(spark, settings):
    rng = random.Random(7)
    pairs = [
        p for p in combinations(range(120), 2) if rng.random() < 0.7 ** (p[1] - p[0])
    ]
    edges = [
        (*pair, rng.randint(1, 3))
        for pair in pairs + [(0, n) for n in range(0, 120, 3)]
    ]
    adjacency = brute_force.build_adjacency(edges)
    expected = brute_force.run_move_cycle(
        adjacency, {vertex: vertex for vertex in adjacency}, min
    )
    graph = WeightedGraph.build(make_edges_df(spark, edges))

    with (
        session_settings(spark, settings),
        cached_arcs(build_cycle_arcs(graph), graph.arc_count, graph.vertices) as arcs,
    ):
        cycles = MoveCycles(arcs, graph.total_weight, resolution=1)
        state = snapshot(cycles.move_all(build_initial_state(graph, None), "<")).frame
        for direction, direction_fn in [(">", max), ("<", min)] * 3:
            screened = snapshot(cycles.screen(state)).frame
            state = snapshot(cycles.move_unsettled(screened, direction)).frame
            expected = brute_force.run_move_cycle(adjacency, expected, direction_fn)
            assert as_dict(state) == expected
    assert screened.filter("settled").count() > len(adjacency) / 3


def test_graph_compression_preserves_modularity(spark):
    edges = make_edges_df(spark, SIX_CLIQUES)
    labels = create_literal_table(
        spark, list(SIX_CLIQUES_LABELS.items()), "vertex_id BIGINT, community BIGINT"
    )
    expected = [(6, 114, approx(float(SIX_CLIQUES_MODULARITY)))]

    assert collect_rows(groupings.modularity(edges, labels)) == expected
    compressed = groupings.compress(edges, labels)
    assert collect_rows(groupings.modularity(compressed, labels.limit(0))) == expected


def test_move_cycle_on_large_graph_triggers_no_spark_jobs(spark, as_if_large):
    graph = WeightedGraph.build(make_edges_df(spark, SIX_CLIQUES))
    with cached_arcs(build_cycle_arcs(graph), graph.arc_count, graph.vertices) as arcs:
        with counted_jobs(spark) as jobs:
            MoveCycles(arcs, graph.total_weight, resolution=1).move_all(
                build_initial_state(graph, None), "<"
            )
    assert not jobs


def test_interrupted_run_resumes_from_saved_levels_without_input(spark, tmp_path):
    source = make_text_file(
        tmp_path, "".join(f"{src} \t{dst}\n" for src, dst in SIX_CLIQUES)
    )
    output_dir = tmp_path / "out"
    LouvainRun(spark, str(output_dir)).run(source, stop_after_level=0)
    first_level_mtimes = get_file_mtimes(output_dir)
    # Simulate partial output from a run that was killed while writing the next level.
    make_text_file(output_dir / "level_1_vertices", "cut off", "part-00000.parquet")

    run = LouvainRun(spark, str(output_dir))
    assert len(run.finished_levels()) == 1
    run.run()

    assert as_dict(run.communities()) == SIX_CLIQUES_LABELS
    assert first_level_mtimes.items() <= get_file_mtimes(output_dir).items()
    assert written_lines(output_dir / "qvalues") == [
        f"({n},{float(SIX_CLIQUES_MODULARITY)})" for n in (0, 1)
    ]
    assert len(list((output_dir / "qvalues").glob("part-*"))) == 1
    assert [level.edges.count() for level in run.finished_levels()] == [57, 15]

    final_mtimes = get_file_mtimes(output_dir)
    run.run(source)
    assert get_file_mtimes(output_dir) == final_mtimes

    run.export_states(1, f"{tmp_path}/text")
    state = "(4,{community:4, communitySigmaTot:23, internalWeight:20, nodeWeight:3})"
    assert state in written_lines(tmp_path / "text")


def test_run_without_saved_levels_requires_input(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        LouvainRun(spark, str(tmp_path)).run()
