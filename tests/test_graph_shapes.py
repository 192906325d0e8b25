"""Stress tests for iterative graph algorithms on long paths, cycles, stars and evolving graphs."""

from datetime import date
from itertools import combinations

import pytest
from pyspark.sql.functions import col, collect_list, sort_array

from linkloom.operators.graph.cohesion import count_triangles
from linkloom.operators.graph.components import connected_components
from linkloom.operators.graph.cores import compute_core_numbers
from linkloom.operators.graph.evolution import (
    track_communities,
    detect_weekly_communities,
)
from linkloom.operators.graph.hubs import compute_hits
from linkloom.operators.graph.spanning_forest import maximum_spanning_forest
from linkloom.operators.graph.traversal import find_nearest_origins, find_roots
from linkloom.operators.learning.ages import estimate_ages
from linkloom.operators.learning.contacts import (
    build_candidate_features,
    suggest_contacts,
)
from linkloom.operators.learning.ranker import fit_ranker
from linkloom.sources.tables import SCHEMAS, create_literal_table
from tests import brute_force
from tests.support import as_dict, make_edges_df, collect_rows

LABELS_SCHEMA = "vertex_id BIGINT, community BIGINT"


def chain(spark, length):
    return spark.range(length).selectExpr("id AS src", "id + 1 AS dst", "1L AS weight")


def strip(length, width):
    return [
        (n, n + step, 1) for step in range(1, width + 1) for n in range(length - step)
    ]


@pytest.mark.parametrize("width", [1, 2], ids=["two-way chain", "strip"])
def test_nearest_origins_converge_quickly_on_bidirectional_chains(spark, passes, width):
    edges = [arc for a, b, _ in strip(2000, width) for arc in ((a, b), (b, a))]
    result = find_nearest_origins(
        make_edges_df(spark, edges), col("vertex_id").isin(0, 1500)
    )

    def get_depth_and_origin(vertex):
        return min((-(-abs(vertex - origin) // width), origin) for origin in (0, 1500))

    assert sorted(collect_rows(result)) == [
        (vertex, *get_depth_and_origin(vertex)) for vertex in range(2000)
    ]
    assert len(passes) < 120


def test_core_numbers_converge_quickly_on_long_strip(spark, passes):
    edges = strip(2000, 2) + [(*pair, 1) for pair in combinations(range(-5, 2), 2)]

    assert as_dict(
        compute_core_numbers(make_edges_df(spark, edges))
    ) == brute_force.core_numbers(edges)
    assert len(passes) < 60


def test_long_path_is_one_connected_component(spark):
    components = (
        connected_components(chain(spark, 5000)).groupBy("component", "members").count()
    )
    assert collect_rows(components) == [(0, 5001, 5001)]


def test_find_roots_resolves_long_thread_and_returns_null_for_cycle(spark):
    thread = chain(spark, 1000).selectExpr("dst AS node", "src AS parent")
    cycle = spark.range(-100, 0).selectExpr(
        "id AS node", "IF(id = -1, -100, id + 1) AS parent"
    )
    roots = {
        node: root_and_depth
        for node, *root_and_depth in collect_rows(find_roots(thread.union(cycle)))
    }

    assert roots == {
        **{node: [1, node - 1] for node in range(1, 1001)},
        **{node: [None, None] for node in range(-100, 0)},
    }


def test_nearest_origins_follow_long_paths_and_break_ties_by_lowest_id(spark):
    path_edges = [(n, n + 1) for n in range(1, 2000)]
    extra_edges = [(0, 2), (4000, 1), (17, 3), (100, 1500), (1600, 900), (1700, 1800)]
    edges = [(*pair, 1) for pair in path_edges + extra_edges]
    result = find_nearest_origins(make_edges_df(spark, edges), col("vertex_id") < 2)
    expected = {**brute_force.find_nearest_sources(edges, [0, 1]), 4000: (None, None)}

    assert {vertex: tuple(rest) for vertex, *rest in collect_rows(result)} == expected


def test_core_numbers_match_brute_force_on_path_cycle_and_clique(spark):
    path_edges = [(n, n + 1) for n in range(4, 1000)]
    cycle_edges = [(2000 + n, 2000 + (n + 1) % 90) for n in range(90)]
    edges = [
        (*pair, 1)
        for pair in (*combinations(range(5), 2), *path_edges, *cycle_edges, (100, 2000))
    ]

    assert as_dict(
        compute_core_numbers(make_edges_df(spark, edges))
    ) == brute_force.core_numbers(edges)


def test_core_numbers_are_exact_when_only_affected_vertices_are_recomputed(
    spark, as_if_large
):
    strip_edges = [(n, n + step) for n in range(5, 17) for step in (1, 2)]
    cycle_edges = [(100 + n, 100 + (n + 1) % 40) for n in range(40)]
    edges = [
        (*pair, 1)
        for pair in (*combinations(range(7), 2), *strip_edges, *cycle_edges, (0, 100))
    ]

    assert as_dict(
        compute_core_numbers(make_edges_df(spark, edges))
    ) == brute_force.core_numbers(edges)


def test_count_triangles_with_high_degree_hub(spark):
    hub_edges = spark.range(50_001).selectExpr(
        "25000L AS src", "id AS dst", "1L AS weight"
    )
    counts = count_triangles(hub_edges.union(chain(spark, 50_000)))
    hub = counts.filter("vertex_id = 25000").first()
    assert (hub.neighbours, hub.triangles) == (50_000, 49_998)


def test_spanning_forest_with_increasing_weights_ties_and_hub(spark):
    increasing_edges = [(n, n + 1, n + 1) for n in range(300)] + [(0, 300, 1)]
    tied_edges = [(1000 + a, 1000 + b, 7) for a, b, _ in strip(60, 3)]
    hub_edges = [(leaf, -1, 2) for leaf in range(0, 1060, 3)] + [(-1, 3, 2), (5, 5, 99)]
    forest = maximum_spanning_forest(
        make_edges_df(spark, increasing_edges + tied_edges + hub_edges)
    )
    assert sorted(collect_rows(forest)) == brute_force.maximum_spanning_forest(
        increasing_edges + tied_edges + hub_edges
    )


def test_hits_score_ratio_between_hubs_quadruples_each_iteration(spark):
    links = [(0, n) for n in range(1, 5)] + [(5, 6), (5, 6), (6, 6)]
    scores = {
        v: rest
        for v, *rest in collect_rows(compute_hits(make_edges_df(spark, links), 6))
    }

    assert scores[0] == pytest.approx([4**6 / (4**6 + 1), 0])
    assert scores[6] == pytest.approx([0, 1 / (4**6 + 1)])


def test_weekly_communities_are_independent_of_weight_scale(spark):
    def make_triangle_edges(groups, weight, seen_at):
        pairs = [*(p for group in groups for p in combinations(group, 2)), (1, 6)]
        return [(*pair, weight, seen_at) for pair in pairs]

    rows = make_triangle_edges([(1, 2, 3), (4, 5, 6)], 1, "2024-03-10 23:59:59")
    rows += make_triangle_edges([(1, 3, 5), (2, 4, 6)], 10_000, "2024-03-11 00:00:00")
    communities = detect_weekly_communities(
        create_literal_table(spark, rows, SCHEMAS["graph_edges"]), "seen_at"
    )
    members = communities.groupBy("week", "community").agg(
        sort_array(collect_list("vertex_id"))
    )

    assert sorted(collect_rows(members.drop("community"))) == [
        (date(2024, 3, 4), [1, 2, 3]),
        (date(2024, 3, 4), [4, 5, 6]),
        (date(2024, 3, 11), [1, 3, 5]),
        (date(2024, 3, 11), [2, 4, 6]),
    ]


def test_track_communities_detects_all_event_types(spark):
    weekly_groups = {
        "2024-03-04": (
            [1, 2, 3],
            [10, 11],
            [12, 13, 14],
            [20, 21, 22, 23, 24],
            [30, 31],
        ),
        "2024-03-11": (
            [2, 3, 4],
            [11, 10, 12, 13, 14],
            [21, 20],
            [22, 23, 24],
            [40, 41],
        ),
    }
    rows = [
        (week, v, group[0])
        for week in weekly_groups
        for group in weekly_groups[week]
        for v in group
    ]
    events = track_communities(
        create_literal_table(spark, rows, f"week DATE, {LABELS_SCHEMA}")
    )

    assert sorted(collect_rows(events.drop("week", "members"))) == [
        (1, "born", None, "continues", 2),
        (2, "continued", 1, None, None),
        (10, "born", None, "merges", 11),
        (11, "merged", 12, None, None),
        (12, "born", None, "merges", 11),
        (20, "born", None, "splits", 22),
        (21, "split", 20, None, None),
        (22, "split", 20, None, None),
        (30, "born", None, "ends", None),
        (40, "born", None, None, None),
    ]


def test_no_contact_is_suggested_for_fully_connected_vertex(spark):
    rows = [(0, leaf, 1, "2024-03-04 00:00:00") for leaf in range(1, 150)]
    edges = create_literal_table(spark, rows, SCHEMAS["graph_edges"])
    suggestions = as_dict(suggest_contacts(edges, "seen_at"))

    assert suggestions.pop(0) is None
    assert all(
        candidate not in (None, 0, leaf) for leaf, candidate in suggestions.items()
    )


def test_estimate_ages_handles_constant_labels(spark):
    known_ages = spark.range(200).selectExpr("id AS vertex_id", "40 AS age")
    targets = spark.range(200, 203).toDF("vertex_id")
    assert as_dict(estimate_ages(chain(spark, 201), known_ages, targets)) == {
        200: 40,
        201: 40,
        202: 40,
    }


def test_shared_hub_counts_in_features_and_yields_one_candidate_per_neighbour(spark):
    hub_edges = [(0, leaf, 9 if leaf == 7 else 1) for leaf in range(1, 102)]
    edges = hub_edges + [(7, 8, 1)] + [(1000, leaf, 1) for leaf in range(1001, 1200)]
    neighbours = brute_force.build_neighbour_sets(edges)
    features = build_candidate_features(make_edges_df(spark, edges)).collect()

    assert len(features) <= 3 * len(neighbours)
    for row in features:
        common_neighbours = neighbours[row.vertex_id] & neighbours[row.candidate]
        assert row.candidate not in {row.vertex_id, *neighbours[row.vertex_id]}
        assert (row.shared, row.popularity) == (
            len(common_neighbours),
            len(neighbours[row.candidate]),
        )
        assert row.allocation == pytest.approx(
            sum(1 / len(neighbours[via]) for via in common_neighbours)
        )

    interactions = [
        (a, b, 1, "2024-03-04 00:00:00")
        for a, b, weight in edges
        for _ in range(weight)
    ]
    edges_df = create_literal_table(spark, interactions, SCHEMAS["graph_edges"])
    suggestions = as_dict(suggest_contacts(edges_df, "seen_at"))
    assert (suggestions[50], suggestions[8]) == (7, 1)


def test_all_two_hop_pairs_are_candidates_without_hub_threshold(spark):
    edges = [(0, leaf, 1) for leaf in range(1, 230)] + [(7, 8, 1), (8, 500, 1)]
    neighbours = brute_force.build_neighbour_sets(edges)
    features = build_candidate_features(
        make_edges_df(spark, edges), hub_neighbours=None
    )

    assert {row[:3] for row in features.collect() if row.shared} == {
        (a, b, len(neighbours[a] & neighbours[b]))
        for a in neighbours
        for b in neighbours.keys() - neighbours[a] - {a}
        if neighbours[a] & neighbours[b]
    }


def test_models_train_on_twenty_examples(spark):
    examples = spark.range(20).selectExpr("id AS candidate", "id < 5 AS is_hit")
    score = fit_ranker(examples, ["candidate"], plain_rule=col("candidate"))
    assert examples.orderBy(score.desc()).first().candidate == 0

    # Ages alternate along the path, so predicting the mean neighbour age is always wrong.
    known_ages = spark.range(20).selectExpr(
        "id AS vertex_id", "IF(id % 2 = 0, 20, 60) AS age"
    )
    estimates = estimate_ages(
        chain(spark, 20), known_ages, spark.range(20, 21).toDF("vertex_id")
    )
    assert as_dict(estimates) == {20: pytest.approx(20, abs=5)}
