"""Naive reference implementations of algorithms that SQL cannot express.

Edges are (src, dst, weight) tuples.
"""

import json
import math
from collections import Counter, defaultdict
from dataclasses import dataclass
from fractions import Fraction


def build_adjacency(edges, vertices=()):
    """Build an undirected, weighted adjacency map. Self-loops count twice."""
    graph = defaultdict(Counter, {vertex: Counter() for vertex in vertices})
    for src, dst, weight in edges:
        graph[src][dst] += weight
        graph[dst][src] += weight
    return dict(graph)


def build_neighbour_sets(edges):
    return {
        v: set(neighbours)
        for v, neighbours in build_adjacency(e for e in edges if e[0] != e[1]).items()
    }


def community_degrees(graph, labels):
    totals = Counter()
    for vertex, neighbours in graph.items():
        totals[labels[vertex]] += neighbours.total()
    return totals


def modularity(graph, labels):
    totals = community_degrees(graph, labels)
    if not totals.total():
        return Fraction(0)
    internal_weight = sum(
        w
        for v, neighbours in graph.items()
        for u, w in neighbours.items()
        if labels[u] == labels[v]
    )
    return Fraction(internal_weight, totals.total()) - sum(
        Fraction(total, totals.total()) ** 2 for total in totals.values()
    )


def run_move_cycle(graph, labels, choose_label):
    totals = community_degrees(graph, labels)
    total_weight = totals.total()
    new_labels = dict(labels)
    for vertex, neighbours in graph.items():
        weight_by_label, degree, current_label = (
            Counter(),
            neighbours.total(),
            labels[vertex],
        )
        for neighbour in neighbours.keys() - {vertex}:
            weight_by_label[labels[neighbour]] += neighbours[neighbour]
        gains = [
            (
                weight * total_weight
                - degree * (totals[label] - degree * (label == current_label)),
                label,
            )
            for label, weight in weight_by_label.items()
        ]
        if gains and max(gains)[0] > 0:
            new_labels[vertex] = choose_label(current_label, max(gains)[1])
    return new_labels


def run_local_moving(graph, labels=None):
    """Run Louvain's local moving phase and return the final labels and the number of passes."""
    labels = labels or {vertex: vertex for vertex in graph}
    move_counts, stalls = [], 0
    while stalls < 2 and move_counts[-1:] != [0]:
        mid_labels = run_move_cycle(graph, labels, min)
        new_labels = run_move_cycle(graph, mid_labels, max)
        moves = sum(
            (labels[v] != mid_labels[v]) + (mid_labels[v] != new_labels[v])
            for v in graph
        )
        stalls += not move_counts or move_counts[-1] - moves < 2
        move_counts.append(moves)
        labels = new_labels
    return labels, len(move_counts)


@dataclass
class LouvainLevel:
    graph: dict
    labels: dict
    passes: int
    modularity: Fraction
    of_original: dict


def louvain(graph):
    levels, membership, previous_modularity = (
        [],
        {vertex: vertex for vertex in graph},
        -1,
    )
    while True:
        labels, passes = run_local_moving(graph)
        membership = {
            vertex: labels[community] for vertex, community in membership.items()
        }
        levels.append(
            LouvainLevel(graph, labels, passes, modularity(graph, labels), membership)
        )
        if passes <= 2 or levels[-1].modularity - previous_modularity <= Fraction(
            1, 1000
        ):
            return levels
        coarse_graph = {label: Counter() for label in labels.values()}
        for vertex, neighbours in graph.items():
            for neighbour, weight in neighbours.items():
                coarse_graph[labels[vertex]][labels[neighbour]] += weight
        graph, previous_modularity = coarse_graph, levels[-1].modularity


def find_best_level(graph):
    return max(louvain(graph), key=lambda level: level.modularity)


def page_rank(edges, vertices=(), iterations=10):
    """Compute PageRank for every vertex, including those without incoming edges."""
    out_weight = Counter()
    for src, _, weight in edges:
        out_weight[src] += weight
    ranks = dict.fromkeys(
        [*vertices, *(endpoint for edge in edges for endpoint in edge[:2])], 1.0
    )
    for _ in range(iterations):
        contributions = Counter()
        for src, dst, weight in edges:
            contributions[dst] += ranks[src] * weight / out_weight[src]
        ranks = {vertex: 0.15 + 0.85 * contributions[vertex] for vertex in ranks}
    return ranks


def connected_components(graph):
    """Map each vertex to the smallest vertex ID in its connected component."""
    component_ids = {}
    for root in sorted(graph):
        stack = [root]
        while stack:
            vertex = stack.pop()
            if vertex not in component_ids:
                component_ids[vertex] = root
                stack.extend(graph[vertex])
    return component_ids


def strong_components(arcs):
    """Return sorted (vertex, component, size, is_trap) rows using Tarjan's SCC algorithm."""
    successors = defaultdict(set)
    for src, dst in arcs:
        successors[src].add(dst)
    lowlink, stack, rows = {}, [], []

    def visit(vertex):
        stack_index = lowlink[vertex] = len(stack)
        stack.append(vertex)
        for successor in successors[vertex]:
            if successor not in lowlink:
                yield successor
            lowlink[vertex] = min(lowlink[vertex], lowlink[successor])
        if lowlink[vertex] == stack_index:
            members = {stack.pop() for _ in stack[stack_index:]}
            targets = {dst for member in members for dst in successors[member]}
            component_stats = (
                min(members),
                len(members),
                bool(targets) and targets <= members,
            )
            rows.extend((member, *component_stats) for member in members)
            lowlink.update(dict.fromkeys(members, math.inf))

    for root in list(successors):
        call_stack = [] if root in lowlink else [visit(root)]
        while call_stack:
            if (next_vertex := next(call_stack[-1], None)) is None:
                call_stack.pop()
            else:
                call_stack.append(visit(next_vertex))
    return sorted(rows)


def maximum_spanning_forest(edges):
    """Return the sorted edges of the maximum spanning forest, using Kruskal's algorithm."""
    graph, forest_edges = build_adjacency(edges), []
    trees = {vertex: {vertex} for vertex in graph}
    for neg_weight, a, b in sorted(
        (-graph[a][b], a, b) for a in graph for b in graph[a] if a < b
    ):
        if trees[a] is not trees[b]:
            forest_edges.append((a, b, -neg_weight))
            smaller, larger = sorted((trees[a], trees[b]), key=len)
            larger |= smaller
            trees.update(dict.fromkeys(smaller, larger))
    return sorted(forest_edges)


def core_numbers(edges):
    remaining, cores, k = build_neighbour_sets(edges), {}, 1
    while remaining:
        to_remove = [
            vertex for vertex, neighbours in remaining.items() if len(neighbours) <= k
        ]
        for vertex in to_remove:
            cores[vertex] = k
            for neighbour in remaining.pop(vertex):
                remaining[neighbour].discard(vertex)
        k += not to_remove
    return cores


def find_nearest_sources(edges, sources):
    """Map each reachable vertex to its (depth, nearest source)."""
    nearest = {source: (0, source) for source in sources}
    changed = True
    while changed:
        changed = False
        for src, dst, _ in edges:
            if src in nearest:
                candidate = (nearest[src][0] + 1, nearest[src][1])
                if dst not in nearest or candidate < nearest[dst]:
                    nearest[dst], changed = candidate, True
    return nearest


def collect_json_leaves(lines):
    """Return the (path, type name) of each leaf field across all lines that are JSON objects."""

    def infer_leaf_types(path, values):
        values = [value for value in values if value is not None]
        types = {type(value) for value in values}
        if types == {dict}:
            for name in {name for value in values for name in value}:
                yield from infer_leaf_types(
                    f"{path}.{name}", [value.get(name) for value in values]
                )
        elif types == {list}:
            yield from infer_leaf_types(
                f"{path}[]", [item for value in values for item in value]
            )
        elif types in ({bool}, {int}):
            yield path[1:], "boolean" if types == {bool} else "integer"
        else:
            yield path[1:], "double" if types and types <= {int, float} else "string"

    def try_parse(line):
        try:
            return json.loads(line)
        except ValueError:
            return None

    return list(
        infer_leaf_types(
            "", [{}, *(v for v in map(try_parse, lines) if isinstance(v, dict))]
        )
    )
