"""Suggest one new contact for every vertex, by learning which pairs became contacts before.

The model scores a pair by the candidate's popularity and by all the neighbours it shares, each
discounted by its degree. Candidates are put forward in three ways, none of which lists the pairs
around a hub: an ordinary neighbour introduces its whole circle, a hub offers its closest member
that is still a stranger, and the most popular stranger of all is always considered.

Those candidates alone would teach the model too little about pairs that share nothing but hubs. So
it also learns from all such pairs that met, and from a weighted sample of those that did not.

Vertices are numbered by falling popularity. Pairs of quiet vertices, which are nearly all pairs,
are judged in the tasks of :mod:`circles` that make them. Pairs with a busy end are completed by
joins, so that no task needs all the neighbours of a busy vertex.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from functools import partial

import numpy as np
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import ceil, col, desc, expr, least, rank

from linkloom.functions.arrays import Columns, distinct, take_rows, find_run_starts
from linkloom.operators.graph.blocks import create_empty_blocks
from linkloom.operators.graph.edges import to_bidirectional_arcs, build_triplets
from linkloom.operators.joins import lookup_join
from linkloom.operators.learning.circles import (
    DegreeRanking,
    compute_common_neighbour_features,
)
from linkloom.operators.learning.ranker import quantized_score, fit_weights
from linkloom.operators.ranking import with_position
from linkloom.sources.scratch import Snapshot, snapshot

# Tasks carry the code that they run, so executors need no copy of this package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

HUB_DEGREE_THRESHOLD = 100
HUB_SAMPLE_SIZE = 8

# The largest circle that is handled in one piece. A hub or a vertex with a larger one is busy.
_MEMBERS_PER_GROUP = 100

_FEATURES = ("ln(1 + shared)", "sqrt(allocation)", "sqrt(closeness)", "ln(popularity)")
_EVIDENCE_COLUMNS = ("shared", "allocation", "closeness")
_PROPOSAL_COLUMNS = ("offers", "hits", "share")

# Without a model, candidates are ranked by their shared neighbours.
_FALLBACK_WEIGHTS = (1, 0, 0, 0)

# Far more than two ways to compute a score can differ by, and than a step of the coarse score.
_SCORE_MARGIN = 1e-6


def _compute_features(pairs: Columns) -> Columns:
    """The ``_FEATURES`` of pairs within a task."""
    shared, allocation, closeness, popularity = pairs[2:6]
    return (
        np.log(1 + shared),
        np.sqrt(allocation),
        np.sqrt(closeness),
        np.log(popularity),
    )


def _merge_similar_examples(pairs: Columns) -> Columns:
    """Let one example stand for all whose features round to the same decimal, as in the fit."""
    cells = pairs[-2].astype(np.int64)
    for feature in _compute_features(pairs):
        tenths = np.floor(10 * feature)
        rounded = tenths.astype(np.int64) + (feature >= (2 * tenths + 1) / 20)
        cells = cells * (rounded.max(initial=0) + 1) + rounded
    cells, numbers = distinct(cells)
    examples = np.empty_like(cells)
    examples[numbers] = np.arange(len(numbers))
    return [
        *take_rows(pairs[:-1], examples),
        np.bincount(numbers, pairs[-1]).astype(float),
    ]


def _filter_top_candidates(weights: Sequence[float], pairs: Columns) -> Columns:
    """Of pairs in order of ``src``, all that may have their vertex's highest score."""
    scores = sum(
        weight * feature for weight, feature in zip(weights, _compute_features(pairs))
    )
    starts = find_run_starts(pairs[0])
    highest = np.repeat(
        np.maximum.reduceat(scores, starts), np.diff(starts, append=len(scores))
    )
    return take_rows(pairs, np.flatnonzero(scores >= highest - _SCORE_MARGIN))


@dataclass(frozen=True)
class _ContactGraph:
    """Contacts between vertices that are numbered by falling popularity.

    Attributes:
        ranking: The ``position``, ``neighbours`` and ``degree`` of each ``vertex_id``.
        busy: The same for the busy vertices alone.
        arcs: Both directions of each contact, between positions.
        members: Each ``member`` of a busy vertex ``hub``, with the ``position`` of its seat there.
        limit: The most neighbours of a quiet vertex.
        introductions: How many ordered pairs meet in the circles of the vertices that are no hubs.
    """

    ranking: DataFrame
    busy: DataFrame
    arcs: DataFrame
    arc_count: int
    members: Snapshot
    ranks: DegreeRanking
    limit: int
    introductions: float

    @classmethod
    def build(cls, contacts: DataFrame, hub_neighbours: int | None) -> _ContactGraph:
        limit = (
            _MEMBERS_PER_GROUP
            if hub_neighbours is None
            else min(hub_neighbours, _MEMBERS_PER_GROUP)
        )
        is_hub = "false" if hub_neighbours is None else f"neighbours > {hub_neighbours}"
        counts = (
            contacts.selectExpr("explode(array(src, dst)) AS vertex_id", "weight")
            .groupBy("vertex_id")
            .agg(expr("count(1) AS neighbours"), expr("double(sum(weight)) AS degree"))
            .withColumn("order", -col("neighbours"))
        )
        ranking = snapshot(
            with_position(counts, [], ["order", "vertex_id"]).drop("order"),
            introductions=expr(f"nvl(sum(IF({is_hub}, 0, pow(neighbours, 2))), 0)"),
        )
        busy = snapshot(ranking.frame.filter(f"neighbours > {limit}"))
        steps = (
            ranking.frame.filter(f"neighbours <= {limit}")
            .groupBy("neighbours")
            .min("position")
        )
        sizes, firsts = (
            np.array(sorted(steps.collect(), reverse=True), np.int64).reshape(-1, 2).T
        )

        first = "least(src_position, dst_position)"
        second_id = "IF(src_position < dst_position, dst, src)"
        numbered = snapshot(
            build_triplets(
                contacts, ranking.frame.select("vertex_id", "position")
            ).selectExpr(
                f"{first} AS src",
                "greatest(src_position, dst_position) AS dst",
                "double(weight) AS weight",
                f"IF({first} < {busy.rows}, {second_id}, NULL) AS dst_id",
            )
        )
        hubs = busy.frame.selectExpr(
            "position AS src", "vertex_id AS id", "neighbours", "degree"
        )
        among_busy = lookup_join(
            numbered.frame.filter(f"dst < {busy.rows}"), hubs, "src"
        )
        backward = among_busy.select("dst", "src", "weight", "id")
        leaving = numbered.frame.filter(f"src < {busy.rows}").union(backward)
        of_hubs = lookup_join(leaving, hubs, "src").selectExpr("*", "-weight AS order")
        members = snapshot(
            with_position(of_hubs, ["src"], ["order", "dst"])
            .drop("order")
            .withColumnsRenamed({"src": "hub", "dst": "member"})
            .withColumn("is_hub", expr(is_hub))
        )
        return cls(
            ranking=ranking.frame,
            busy=busy.frame,
            arcs=to_bidirectional_arcs(numbered.frame.drop("dst_id")),
            arc_count=2 * numbered.rows,
            members=members,
            ranks=DegreeRanking(ranking.rows, busy.rows, firsts, sizes),
            limit=limit,
            introductions=ranking.metrics["introductions"],
        )

    def named(self, rows: DataFrame, column: str, name: str) -> DataFrame:
        """Replace a column of positions by one of ids."""
        ids = self.ranking.selectExpr(f"position AS {column}", f"vertex_id AS {name}")
        return lookup_join(rows, ids, column).drop(column)


def _find_first_free_position(held: DataFrame, *keys: str) -> DataFrame:
    """For each key, the first ``position`` after those that it holds, which start at -1."""
    with_the_next = "stack(2, position, true, position + 1, false) AS (position, held)"
    return snapshot(
        held.selectExpr(*keys, with_the_next)
        .groupBy(*keys, "position")
        .agg(expr("bool_or(held) AS held"))
        .filter("NOT held")
        .groupBy(*keys)
        .agg(expr("min(position) AS position"))
    ).frame


def _find_most_popular_non_neighbours(network: _ContactGraph) -> DataFrame:
    """Pair each vertex with the first in the ranking that is neither it nor a neighbour.

    With n neighbours that position is at most n + 1, so later ones need not be looked at.
    """
    own = network.ranking.selectExpr(
        "position AS src", "explode(array(-1L, position)) AS position"
    )
    held = network.arcs.filter(f"src < {network.ranks.busy} OR dst <= {network.limit}")
    free = _find_first_free_position(own.union(held.select("src", "dst")), "src")
    return free.filter(f"position < {network.ranks.count}").selectExpr(
        "src", "position AS dst"
    )


def _propose_closest_hub_members(
    network: _ContactGraph, members: DataFrame
) -> DataFrame:
    """Pair each member of a hub with the hub's closest member that is still a stranger to it.

    Only the front seats can matter to a quiet member. The hubs of the end of an arc that has fewer
    neighbours are looked up at the other end.
    """
    in_front = (
        members.filter(f"position <= {network.limit}")
        .selectExpr("member AS dst")
        .distinct()
    )
    is_busy = col("src") < network.ranks.busy
    quiet = lookup_join(
        network.arcs.filter(~is_busy), snapshot(in_front).frame, "dst", "left_semi"
    )
    seats = members.select("hub", "member", "position")
    held = (
        quiet.unionByName(network.arcs.filter(is_busy))
        .selectExpr("src", "greatest(src, dst) AS quiet", "least(src, dst) AS busy")
        .join(seats.toDF("hub", "quiet", "quiet_position"), "quiet")
        .join(seats.toDF("hub", "busy", "busy_position"), ["hub", "busy"])
        .selectExpr("hub", "src", "IF(src = quiet, busy_position, quiet_position)")
    )
    own = members.selectExpr(
        "hub", "member AS src", "explode(array(-1L, position)) AS position"
    )
    wanted = _find_first_free_position(own.union(held), "hub", "src").selectExpr(
        "src", "(hub, position) place"
    )
    holders = members.selectExpr("struct(hub, position) AS place", "member AS dst")
    return lookup_join(wanted, holders, "place").drop("place")


def _sample_hub_pairs(members: DataFrame, draws: int) -> DataFrame:
    """Pair each member of a hub with one from each of so many equal parts of the others.

    A draw's ``share`` is the size of its part, so that every pair expects a total of 1 per hub.
    """
    within = "pmod(xxhash64(id, dst_id, part), neighbours - 1)"
    step = f"1 + (part * (neighbours - 1) + {within}) div {draws}"
    wanted = members.withColumn(
        "part", expr(f"explode(sequence(0, {draws - 1}))")
    ).selectExpr(
        "member AS src",
        f"(neighbours - 1) / {draws} AS share",
        f"struct(hub, (position + {step}) % neighbours AS position) AS place",
    )
    holders = members.selectExpr("struct(hub, position) AS place", "member AS dst")
    return wanted.join(holders, "place").drop("place")


def _enumerate_member_pairs(members: DataFrame) -> DataFrame:
    """Every pair of members of a busy vertex that is no hub.

    Its circle is dealt into groups, and each two of them meet in a task of their own.
    """
    as_host = "transform(sequence(0, groups - 1), other -> array(own, other))"
    as_guest = "transform(sequence(0, groups - 1), other -> array(other, own))"
    return (
        members.withColumn("groups", ceil(col("neighbours") / _MEMBERS_PER_GROUP))
        .withColumn("own", expr("position % groups"))
        .withColumn("meeting", expr(f"explode(array_union({as_host}, {as_guest}))"))
        .groupBy("hub", "meeting")
        .agg(
            expr("collect_list(IF(meeting[0] = own, member, NULL)) AS hosts"),
            expr("collect_list(IF(meeting[1] = own, member, NULL)) AS guests"),
        )
        .selectExpr("guests", "explode(hosts) AS src")
        .selectExpr("src", "explode(guests) AS dst")
        .filter("src != dst")
    )


def _build_proposals(
    network: _ContactGraph, newly_met: DataFrame | None, hub_draws: int
) -> Snapshot:
    """The pairs to describe besides those in quiet circles, with their ``_MARKS``."""
    members = network.members.frame
    rows = (
        _find_most_popular_non_neighbours(network)
        .unionByName(_propose_closest_hub_members(network, members.filter("is_hub")))
        .unionByName(_enumerate_member_pairs(members.filter("NOT is_hub")))
        .selectExpr("dst", "src", "1L AS offers", "0L AS hits", "0D AS share")
    )
    if newly_met is not None:
        ends = "src_position AS src", "dst_position AS dst"
        met = build_triplets(newly_met, network.ranking.select("vertex_id", "position"))
        hits = to_bidirectional_arcs(met.selectExpr(*ends).dropna())
        draws = _sample_hub_pairs(members.filter("is_hub"), hub_draws)
        rows = rows.union(hits.selectExpr("dst", "src", "0L", "1L", "0D"))
        rows = rows.union(draws.selectExpr("dst", "src", "0L", "0L", "share"))
    return snapshot(rows)


def _aggregate_high_degree_pairs(
    network: _ContactGraph, proposals: DataFrame, partitions: int
) -> DataFrame:
    """Add up the proposals of such pairs, and the busy neighbours that their ends share.

    The rows are shuffled to the end with fewer neighbours, whose seats are looked up at the other.
    """
    busy = network.ranks.busy
    keys = ("quiet", "busy", "src")
    acquaintances = network.arcs.filter(f"least(src, dst) < {busy}").selectExpr(
        "src", "dst", "true AS acquainted"
    )
    sums = [
        expr(f"nvl(sum({name}), 0) AS {name}")
        for name in (*_EVIDENCE_COLUMNS, *_PROPOSAL_COLUMNS)
    ]
    strangers = (
        proposals.unionByName(acquaintances, allowMissingColumns=True)
        .selectExpr("*", "greatest(src, dst) AS quiet", "least(src, dst) AS busy")
        .repartition(partitions, "quiet")
        .groupBy(*keys)
        .agg(*sums, expr("count(acquainted) > 0 AS acquainted"))
        .filter("NOT acquainted")
    )
    members = network.members.frame
    tie = "weight / sqrt(degree)"
    among_busy = members.filter(f"member < {busy}").selectExpr(
        "hub", "member AS busy", f"{tie} AS busy_tie", "1 / neighbours AS portion"
    )
    seats = members.selectExpr("hub", "member AS quiet", f"{tie} AS tie")
    described = (
        strangers.join(seats, "quiet", "left")
        .join(snapshot(among_busy).frame, ["hub", "busy"], "left")
        .groupBy(*keys)
        .agg(
            *(F.max(name).alias(name) for name in _PROPOSAL_COLUMNS),
            expr("count(portion) AS hubs"),
            expr("max(shared) + count(portion) AS shared"),
            expr("max(allocation) + nvl(sum(portion), 0) AS allocation"),
            expr("max(closeness) + nvl(sum(tie * busy_tie), 0) AS closeness"),
        )
        .filter("offers + hubs > 0")
        .join(
            network.ranking.selectExpr("position AS quiet", "neighbours AS few"),
            "quiet",
        )
        .join(network.busy.selectExpr("position AS busy", "neighbours AS many"), "busy")
    )
    return described.selectExpr(
        "src",
        "IF(src = quiet, busy, quiet) AS dst",
        *_EVIDENCE_COLUMNS,
        "IF(src = quiet, many, few) AS popularity",
        "hits > 0 AS is_hit",
        "IF(offers + hits > 0, 1, share / hubs) AS stands_for",
    )


def _generate_candidates(
    network: _ContactGraph,
    condense: Callable[[Columns], Columns],
    newly_met: DataFrame | None = None,
    hub_draws: int = HUB_SAMPLE_SIZE,
) -> DataFrame:
    """The candidates ``dst`` of each ``src``, by position. Tasks ``condense`` the quiet pairs."""
    ranks, members = network.ranks, network.members
    proposals = _build_proposals(network, newly_met, hub_draws)
    is_quiet = least("src", "dst") >= ranks.busy
    rows = (network.introductions + proposals.rows) * (
        1 + members.rows / max(ranks.count, 1)
    )
    # Packed, a dozen guests take no more memory than an arc.
    blocks = create_empty_blocks(
        members.frame.sparkSession, max(network.arc_count, int(rows) // 12)
    )
    seats = members.frame.filter(f"member >= {ranks.busy}").select(
        "member", "hub", "weight", "neighbours", "degree"
    )
    arcs = network.arcs.filter(f"src >= {ranks.busy}")
    proposed = proposals.frame.filter(is_quiet)
    met = snapshot(
        compute_common_neighbour_features(
            blocks, ranks, arcs, seats, proposed, rows, condense
        )
    ).frame
    introduced = met.filter(~is_quiet).selectExpr(
        "src", "dst", *_EVIDENCE_COLUMNS, "1L AS offers"
    )
    unfinished = to_bidirectional_arcs(introduced).unionByName(
        proposals.frame.filter(~is_quiet), allowMissingColumns=True
    )
    return met.filter(is_quiet).unionByName(
        _aggregate_high_degree_pairs(network, unfinished, blocks.count)
    )


def build_candidate_features(
    contacts: DataFrame,
    hub_neighbours: int | None = HUB_DEGREE_THRESHOLD,
    newly_met: DataFrame | None = None,
    hub_draws: int = HUB_SAMPLE_SIZE,
) -> DataFrame:
    """One row per ``vertex_id`` and ``candidate`` that is put forward, with the evidence.

    That is the candidate's ``popularity`` and three sums over the ``shared`` neighbours: their
    number, the ``allocation`` of one unit among each one's neighbours, and the ``closeness`` of
    ties. For ``hub_neighbours`` and ``hub_draws``, see :func:`suggest_contacts`.

    Args:
        newly_met: Pairs that became contacts later. With them, the rows are training examples:
            each ``is_hit`` or not, and ``stands_for`` some of all pairs with a shared neighbour.
    """
    network = _ContactGraph.build(contacts, hub_neighbours)
    pairs = snapshot(_generate_candidates(network, list, newly_met, hub_draws)).frame
    named = network.named(network.named(pairs, "src", "vertex_id"), "dst", "candidate")
    outcome = () if newly_met is None else ("is_hit", "stands_for")
    return named.select(
        "vertex_id", "candidate", *_EVIDENCE_COLUMNS, "popularity", *outcome
    )


def build_cutoff_time_sql(rows: DataFrame, time: str, span: timedelta) -> str:
    """SQL for the zone-less time that lies a span before the latest one; null without rows."""
    latest = rows.selectExpr(f"CAST(max({time}) AS STRING)").first()[0]
    if latest is None:
        return "CAST(NULL AS TIMESTAMP_NTZ)"
    return (
        f"(TIMESTAMP_NTZ '{latest}' - INTERVAL {span // timedelta(seconds=1)} SECONDS)"
    )


def suggest_contacts(
    edges: DataFrame,
    time: str,
    horizon: timedelta = timedelta(days=7),
    hub_neighbours: int | None = HUB_DEGREE_THRESHOLD,
    hub_draws: int = HUB_SAMPLE_SIZE,
) -> DataFrame:
    """The ``suggested_id`` that each vertex with a neighbour is likeliest to meet next, or null.

    The model is trained by hiding the last ``horizon`` of the edges, and predicting the pairs that
    first met in it.

    Args:
        hub_neighbours: A vertex with more neighbours is a hub. It counts in every score, but puts
            forward one candidate per member. With ``None`` there are no hubs: each pair with a
            shared neighbour is scored, at a cost that grows with the square of the degrees.
        hub_draws: With how many sampled fellows each member of a hub is paired for training.
    """
    recent_from = build_cutoff_time_sql(edges, time, horizon)
    pairs = snapshot(
        edges.filter("src != dst")
        .groupBy(expr("least(src, dst) AS src"), expr("greatest(src, dst) AS dst"))
        .agg(
            expr("count(1) AS meetings"),
            expr(f"count_if({time} < {recent_from}) AS earlier"),
        )
    ).frame
    earlier = pairs.filter("earlier > 0").selectExpr("src", "dst", "earlier AS weight")
    network = _ContactGraph.build(earlier, hub_neighbours)
    examples = _generate_candidates(
        network, _merge_similar_examples, pairs.filter("earlier = 0"), hub_draws
    )
    weights = (
        fit_weights(examples.drop("src", "dst"), _FEATURES, "stands_for")
        or _FALLBACK_WEIGHTS
    )

    network = _ContactGraph.build(
        pairs.selectExpr("src", "dst", "meetings AS weight"), hub_neighbours
    )
    scored = _generate_candidates(
        network, partial(_filter_top_candidates, weights)
    ).select("src", "dst", quantized_score(_FEATURES, weights).alias("score"))
    place = rank().over(Window.partitionBy("src").orderBy(desc("score")))
    leading = scored.withColumn("place", place).filter("place = 1").select("src", "dst")
    tied = network.named(snapshot(leading).frame, "dst", "candidate")
    best = tied.groupBy(expr("src AS position")).agg(
        expr("max(candidate) AS suggested_id")
    )
    return network.ranking.join(best, "position", "left").select(
        "vertex_id", "suggested_id"
    )
