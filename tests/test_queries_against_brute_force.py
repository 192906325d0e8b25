"""Test queries that are iterative, approximate or have multiple valid results against plain Python."""

import math
from collections import Counter, defaultdict
from itertools import combinations

from pytest import approx

from linkloom.plans import graph, groups, links, records, text, tweets
from linkloom.plans.graph_sql import LISTED_EDGES
from linkloom.plans.links_sql import LINK_COUNTS, NEWEST_CRAWLS, PAGE_RANKS
from linkloom.plans.text_sql import WORD_COUNTS
from tests import brute_force
from tests.support import as_dict, assert_same_rows, covers_queries

# Enough iterations to keep the reference PageRank error far below any tested tolerance.
CONVERGENCE_ITERATIONS = 200


def load_interactions(tables):
    return tables.sql("SELECT src, dst, weight FROM graph_edges WHERE weight > 0")


def load_vertex_groups(tables):
    return as_dict(tables.sql("FROM graph_vertices"))


def load_full_graph(tables):
    return brute_force.build_adjacency(
        load_interactions(tables), load_vertex_groups(tables)
    )


def load_declared_labels(tables):
    vertex_groups = load_vertex_groups(tables)
    return {
        v: v if vertex_groups.get(v) is None else vertex_groups[v]
        for v in load_full_graph(tables)
    }


def load_edge_list_graph(tables):
    return brute_force.build_adjacency(tables.sql(LISTED_EDGES))


@covers_queries(links.link_strong_components)
def test_strongly_connected_components(tables, rows):
    edges = [(src, dst) for src, dst, _ in tables.sql(LINK_COUNTS)]
    assert_same_rows(rows, brute_force.strong_components(edges))


@covers_queries(graph.graph_backbone)
def test_backbone_is_maximum_spanning_forest(tables, rows):
    assert_same_rows(
        rows, brute_force.maximum_spanning_forest(load_interactions(tables))
    )


@covers_queries(tweets.hashtag_communities)
def test_hashtag_communities(tables, rows):
    hashtag_rows = tables.sql(
        "SELECT DISTINCT ON (tweet_id) coalesce(hashtags, []) FROM tweets"
    )
    edges = [
        (*pair, 1)
        for (tags,) in hashtag_rows
        for pair in combinations(set(tags) - {None}, 2)
    ]
    expected = brute_force.find_best_level(
        brute_force.build_adjacency(edges)
    ).of_original

    assert as_dict(rows) == expected


@covers_queries(links.page_community_leaders)
def test_page_communities_and_top_pages_match_reference(tables, rows):
    edges = tables.sql(LINK_COUNTS)
    ranks_by_community = defaultdict(list)
    ranks = brute_force.page_rank(edges)
    labels = brute_force.find_best_level(brute_force.build_adjacency(edges)).of_original
    for page in sorted(ranks, key=ranks.get, reverse=True):
        ranks_by_community[labels[page]].append(ranks[page])

    assert_same_rows(
        [(*row[:4], row.rank) for row in rows],
        [
            (label, len(member_ranks), sum(member_ranks), *top_entry)
            for label, member_ranks in ranks_by_community.items()
            for top_entry in enumerate(member_ranks[:3], 1)
        ],
    )
    assert all(
        (labels[r.page], ranks[r.page]) == (r.community, approx(r.rank)) for r in rows
    )
    assert len({row.page for row in rows}) == len(rows)


@covers_queries(links.pagerank_converged)
def test_converged_ranks_are_probabilities(tables, rows):
    edges = tables.sql(LINK_COUNTS)
    pages = {endpoint for edge in edges for endpoint in edge[:2]}
    out_degrees = Counter()
    for src, _, count in edges:
        out_degrees[src] += count
    ranks = {page: 1 / len(pages) for page in pages}
    for _ in range(CONVERGENCE_ITERATIONS):
        dangling_mass = sum(ranks[page] for page in pages - out_degrees.keys())
        next_ranks = {
            page: (0.15 + 0.85 * dangling_mass) / len(pages) for page in pages
        }
        for src, dst, count in edges:
            next_ranks[dst] += 0.85 * ranks[src] * count / out_degrees[src]
        ranks = next_ranks

    assert as_dict(rows) == approx(ranks, rel=0.001)


@covers_queries(links.pagerank_refresh)
def test_refreshed_ranks_use_latest_crawls(tables, rows):
    edges = [
        (page, dst, 1)
        for page, _, targets, _ in tables.sql(NEWEST_CRAWLS)
        for dst in targets
    ]
    expected = brute_force.page_rank(edges, iterations=CONVERGENCE_ITERATIONS)

    assert as_dict(rows) == approx(expected, rel=0.001)


@covers_queries(links.top_pages_per_site)
def test_top_pages_per_site(tables, rows):
    ranks = as_dict(tables.sql(PAGE_RANKS))
    ranks_by_site = defaultdict(list)
    for page in sorted(ranks, key=ranks.get, reverse=True):
        ranks_by_site[page.split("/")[0]].append(ranks[page])

    assert_same_rows(
        [(site, position, rank) for site, position, _, rank in rows],
        [
            (site, *top_entry)
            for site, site_ranks in ranks_by_site.items()
            for top_entry in enumerate(site_ranks[:3], 1)
        ],
    )
    assert all(
        page.split("/")[0] == site and ranks[page] == approx(rank)
        for site, _, page, rank in rows
    )
    assert len({row[2] for row in rows}) == len(rows)


@covers_queries(groups.community_leaders)
def test_group_leaders(tables, rows):
    vertex_groups = load_vertex_groups(tables)
    ranks = brute_force.page_rank(load_interactions(tables), vertex_groups)
    ranks_by_group = defaultdict(list)
    for vertex, group in vertex_groups.items():
        ranks_by_group[group].append(ranks[vertex])

    assert_same_rows(
        [row[:3] for row in rows],
        [
            (group, sum(scores), max(scores))
            for group, scores in ranks_by_group.items()
            if group is not None
        ],
    )
    assert all(
        vertex_groups[v] == group and ranks[v] == approx(max_rank)
        for group, _, max_rank, v in rows
    )


@covers_queries(links.link_depth)
def test_link_depth(tables, rows):
    edges = tables.sql(LINK_COUNTS)
    pages = {endpoint for edge in edges for endpoint in edge[:2]}
    nearest_sources = brute_force.find_nearest_sources(
        edges, [page for page in pages if page.endswith("/")]
    )

    assert_same_rows(
        rows, [(page, *nearest_sources.get(page, (None, None))) for page in pages]
    )


@covers_queries(graph.connected_components)
def test_connected_components(tables, rows):
    component_ids = brute_force.connected_components(load_full_graph(tables))
    sizes = Counter(component_ids.values())

    assert_same_rows(rows, [(v, c, sizes[c]) for v, c in component_ids.items()])


@covers_queries(groups.community_split_disconnected)
def test_splits_communities_into_connected_components(tables, rows):
    labels = load_declared_labels(tables)
    internal_edges = [
        edge for edge in load_interactions(tables) if labels[edge[0]] == labels[edge[1]]
    ]
    component_ids = brute_force.connected_components(
        brute_force.build_adjacency(internal_edges, labels)
    )
    component_counts = Counter(labels[root] for root in set(component_ids.values()))

    assert_same_rows(
        rows,
        [
            (vertex, label, component_ids[vertex], component_counts[label])
            for vertex, label in labels.items()
        ],
    )


@covers_queries(graph.core_numbers)
def test_core_numbers(tables, rows):
    assert as_dict(rows) == brute_force.core_numbers(load_interactions(tables))


@covers_queries(tweets.tweet_schema_inference)
def test_schema_inference(tables, rows):
    lines = [line for (line,) in tables.sql("SELECT line FROM tweet_lines")]
    assert_same_rows(rows, brute_force.collect_json_leaves(lines))


@covers_queries(records.people_names_preview)
def test_names_preview(tables, rows):
    name_counts = Counter(tables.sql("SELECT name FROM people"))
    preview_counts = Counter(rows)

    assert preview_counts <= name_counts
    assert preview_counts.total() == min(2, name_counts.total())


@covers_queries(text.approx_vocabulary_size)
def test_vocabulary_estimate(tables, rows):
    words_by_dir = defaultdict(list)
    for file_name, line in tables.sql("SELECT file_name, line FROM text_lines"):
        words_by_dir[file_name.split("/")[0]] += line.encode().split()

    assert as_dict(rows) == {
        directory: len(words) for directory, words in words_by_dir.items() if words
    }
    assert all(
        n == approx(len(set(words_by_dir[directory])), rel=0.05, abs=2)
        for directory, _, n in rows
    )


@covers_queries(text.approx_frequent_words)
def test_frequent_word_estimates(tables, rows):
    counts = as_dict(tables.sql(WORD_COUNTS))
    total = sum(counts.values())

    assert {word for word, n in counts.items() if n >= total / 1000} <= as_dict(
        rows
    ).keys()
    for word, estimate, total_words in rows:
        assert counts[word] >= total / 2000 >= abs(estimate - counts[word])
        assert total_words == total


@covers_queries(graph.approx_degree_quantiles)
def test_degree_quantiles(tables, rows):
    degrees = sorted(
        weights.total()
        for weights in brute_force.build_adjacency(load_interactions(tables)).values()
    )
    estimates = as_dict(rows)

    assert sorted(estimates) == ([100, 500, 900, 990, 999] if degrees else [])
    for permille, degree in estimates.items():
        target_rank = permille / 1000 * len(degrees)
        tolerance = 0.0005 * len(degrees) + 1
        assert (
            degree
            in degrees[
                max(math.ceil(target_rank - tolerance) - 1, 0) : int(
                    target_rank + tolerance
                )
            ]
        )


@covers_queries(graph.approx_two_step_reach)
def test_two_hop_reach(tables, rows):
    neighbours = brute_force.build_neighbour_sets(load_interactions(tables))

    assert as_dict(rows) == {
        vertex: len(adjacent) for vertex, adjacent in neighbours.items()
    }
    pairs = [
        (estimate, len(neighbours[v].union(*(neighbours[u] for u in neighbours[v]))))
        for v, _, estimate in rows
    ]
    assert all(estimate == approx(exact, rel=0.5, abs=2) for estimate, exact in pairs)
    assert sum(
        estimate == approx(exact, rel=0.1, abs=2) for estimate, exact in pairs
    ) >= 0.95 * len(pairs)
