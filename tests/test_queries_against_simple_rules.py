"""Evaluate the models against simple baselines on held-out ground truth."""

from collections import Counter
from datetime import timedelta
from statistics import fmean

import pytest

from linkloom.operators.learning.contacts import build_candidate_features
from linkloom.plans import learning
from tests import brute_force
from tests.support import (
    as_dict,
    assert_same_rows,
    covers_queries,
    make_edges_df,
    collect_rows,
)


def load_contact_graph(tables):
    edges = tables.sql("SELECT src, dst, weight FROM graph_edges WHERE weight > 0")
    return brute_force.build_adjacency(edges)


def pick_top_vote(votes):
    return max(votes, key=lambda candidate: (votes[candidate], candidate), default=None)


@covers_queries(learning.group_prediction)
def test_group_prediction_is_competitive_with_weighted_vote_baseline(tables, rows):
    true_groups = as_dict(tables.sql("FROM graph_vertices"))
    adjacency = load_contact_graph(tables)
    train_groups = {
        v: group for v, group in true_groups.items() if group is not None and v % 5
    }

    def predict_by_weighted_vote(vertex):
        votes = Counter()
        for neighbour in adjacency.get(vertex, {}).keys() & train_groups.keys():
            votes[train_groups[neighbour]] += adjacency[vertex][neighbour]
        return pick_top_vote(votes)

    predictions = as_dict(rows)
    assert predictions.keys() == true_groups.keys() - train_groups.keys()
    assert set(predictions.values()) <= {None, *train_groups.values()}
    assert all(
        is_held_out == (true_groups[vertex] is not None)
        for vertex, _, is_held_out in rows
    )
    held_out = [vertex for vertex, _, is_held_out in rows if is_held_out]
    hits = sum(predictions[vertex] == true_groups[vertex] for vertex in held_out)
    baseline_hits = sum(
        predict_by_weighted_vote(vertex) == true_groups[vertex] for vertex in held_out
    )
    print(f"{hits} hits, and {baseline_hits} by vote, of {len(held_out)}")
    assert hits >= 0.9 * baseline_hits - 3


@covers_queries(learning.age_estimate)
def test_age_estimate_is_competitive_with_weighted_mean_baseline(tables, rows):
    true_ages = as_dict(tables.sql("SELECT person_id, age FROM people"))
    adjacency = load_contact_graph(tables)
    train_ages = {
        person: age
        for person, age in true_ages.items()
        if 1 <= age <= 120 and person % 5
    }

    def predict_by_weighted_mean(person):
        labelled_neighbours = list(adjacency.get(person, {}).keys() & train_ages.keys())
        if not labelled_neighbours:
            return fmean(train_ages.values())
        weights = [adjacency[person][neighbour] for neighbour in labelled_neighbours]
        return sum(
            train_ages[neighbour] * w
            for neighbour, w in zip(labelled_neighbours, weights)
        ) / sum(weights)

    predictions = as_dict(rows)
    assert predictions.keys() == true_ages.keys() - train_ages.keys()
    assert all(
        1 <= age <= 120 and is_held_out == (1 <= true_ages[p] <= 120)
        for p, age, is_held_out in rows
    )
    held_out = [person for person, _, is_held_out in rows if is_held_out]
    error = sum(abs(predictions[person] - true_ages[person]) for person in held_out)
    baseline_error = sum(
        abs(predict_by_weighted_mean(person) - true_ages[person]) for person in held_out
    )
    print(
        f"total error {error:.0f}, and {baseline_error:.0f} by the mean, over {len(held_out)}"
    )
    assert error <= 1.1 * baseline_error + 0.5 * len(held_out)


@covers_queries(learning.link_prediction)
def test_link_prediction_is_competitive_with_common_neighbours_baseline(tables, rows):
    interactions = tables.sql(
        "SELECT src, dst, seen_at FROM graph_edges"
        " WHERE weight > 0 AND src <> dst AND seen_at IS NOT NULL"
    )
    cutoff = max((ts - timedelta(days=7) for *_, ts in interactions), default=None)
    neighbours = brute_force.build_neighbour_sets(
        (src, dst, 1) for src, dst, ts in interactions if ts < cutoff
    )
    test_neighbours = brute_force.build_neighbour_sets(
        (src, dst, 1) for src, dst, ts in interactions if ts >= cutoff
    )
    predictions = as_dict(rows)

    def predict_by_common_neighbours(vertex):
        two_hop_sets = (
            neighbours[u] for u in neighbours[vertex] if len(neighbours[u]) <= 100
        )
        excluded = neighbours[vertex] | {vertex}
        return pick_top_vote(
            Counter(
                candidate
                for two_hop in two_hop_sets
                for candidate in two_hop - excluded
            )
        )

    assert predictions.keys() == neighbours.keys()
    assert all(
        candidate in neighbours and candidate not in {v, *neighbours[v]}
        for v, candidate in predictions.items()
    )
    hits = sum(predictions[v] in test_neighbours.get(v, ()) for v in neighbours)
    baseline_hits = sum(
        predict_by_common_neighbours(v) in test_neighbours.get(v, ())
        for v in neighbours
    )
    print(
        f"{hits} hits, and {baseline_hits} by shared neighbours, of {len(neighbours)}"
    )
    assert hits >= 0.9 * baseline_hits - 10


def test_pruning_hub_pairs_preserves_most_predictions(spark, sample):
    pruned = as_dict(learning.link_prediction(spark, sample.folder))
    exact = as_dict(learning.link_prediction(spark, sample.folder, hub_neighbours=None))

    match_count = len(pruned.items() & exact.items())
    print(f"{match_count} of {len(exact)} suggestions are those of scoring every pair")
    assert match_count >= 0.9 * len(exact)


def test_hub_sample_weights_account_for_all_candidate_pairs(spark):
    hub_edges = [(-1, n) for n in range(150)] + [(-2, n) for n in range(100, 250)]
    edges = hub_edges + [(n, n + 1) for n in range(0, 250, 2)]
    adj = brute_force.build_neighbour_sets((*edge, 1) for edge in edges)
    candidate_pairs = [
        (v, u) for v in adj for u in adj if u not in {v, *adj[v]} and adj[v] & adj[u]
    ]
    # The last two pairs have no common neighbour, and one endpoint is not in the graph.
    positive_edges_df = make_edges_df(spark, [(3, 70), (110, 140), (5, 240), (7, 999)])
    examples = (
        build_candidate_features(make_edges_df(spark, edges), 100, positive_edges_df)
        .filter("shared > 0")
        .collect()
    )

    positive_weights = {row[:2]: row.stands_for for row in examples if row.is_hit}
    assert positive_weights == dict.fromkeys(
        [(3, 70), (70, 3), (110, 140), (140, 110)], 1
    )
    assert all(
        row.shared == len(adj[row.vertex_id] & adj[row.candidate]) for row in examples
    )
    assert sum(row.stands_for for row in examples) == pytest.approx(
        len(candidate_pairs), rel=0.02
    )
    assert len(examples) < 0.1 * len(candidate_pairs)


IS_RECENT_EDGE = """seen_at > (SELECT max(seen_at) - INTERVAL 6 DAYS FROM graph_edges
                     WHERE weight > 0 AND src <> dst)"""

# Maps each model to its label table and a SQL expression that alters the held-out labels.
ALTERED_GROUND_TRUTH = {
    learning.group_prediction: (
        "graph_vertices",
        "if(vertex_id % 5, group_id, group_id + 1) AS group_id",
    ),
    learning.age_estimate: (
        "people",
        "if(person_id % 5 OR age NOT BETWEEN 1 AND 120, age, 7) AS age",
    ),
    learning.link_prediction: (
        "graph_edges",
        f"if({IS_RECENT_EDGE} AND src <> dst, src + 1, dst) AS dst",
    ),
}


@pytest.mark.parametrize(
    "model", ALTERED_GROUND_TRUTH, ids=lambda model: model.__name__
)
def test_held_out_labels_do_not_leak_into_predictions(spark, sample, tmp_path, model):
    altered_table, replacement_expr = ALTERED_GROUND_TRUTH[model]
    for name in ("graph_vertices", "people", "graph_edges"):
        columns = f"* REPLACE ({replacement_expr})" if name == altered_table else "*"
        sample.database.sql(
            f"COPY (SELECT {columns} FROM {name}) TO '{tmp_path}/{name}.parquet'"
        )

    assert_same_rows(
        collect_rows(model(spark, str(tmp_path))), collect_rows(sample.run(model)), 1e-6
    )
